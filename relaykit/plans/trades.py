"""Trade-log jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaykit.operators import decode as dec
from relaykit.operators import forecast, graph, trades as tr
from relaykit.operators.messages import decoded_messages
from relaykit.operators.quality import quarantined
from relaykit.operators.users import applied_changes
from relaykit.plans.runs import Run
from relaykit.session import use_utc
from relaykit.sources.logs import distinct_records, read_table


TRADE_EVENT = [
    "log_partition", "log_offset", "position", "route", "event_key", "type", "side", "stock", "number", "operation",
]


def _trades(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tr.decoded_trades(read_table(spark, data_dir, "trade_log"))


def decode_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    log = read_table(spark, data_dir, "trade_log")
    cols = ["log_partition", "log_offset", "source_file", "line_no", "ok", *dec.TRADE_FIELDS, "trade_day"]
    return distinct_records(dec.decode_trades(log).select(*cols))


def _new_lines(run: Run, data_dir: str, until: dt.datetime | None) -> tuple[DataFrame, DataFrame]:
    """The lines that no earlier run has read: trades, and quarantine rows of the others.
    They are decoded once and kept for the steps that follow."""
    lines = dec.decode_trades(run.unread(data_dir, "trade_log", until))
    lines = distinct_records(lines.select(*tr.TRADE_COLS, "ok", "payload", "error")).checkpoint()
    return lines.where("ok").select(*tr.TRADE_COLS), quarantined(lines.where(~F.col("ok")), "trade_log", "process")


def trade_events(
    spark: SparkSession, data_dir: str, root: str | None = None, until: dt.datetime | None = None
) -> DataFrame:
    """Buy and sell legs of every trade, and sell alerts over the quota.

    Legs, alerts and the lines that give none are written side by side, one folder for each
    ``route``, and committed together with the input read. Called again with the same
    ``root`` the job goes on with the lines that have arrived since, and with the sales
    counted so far."""
    run = Run(spark, "trade_events", root)
    trades, rejected = _new_lines(run, data_dir, until)
    if run.has_work:
        before = run.state("sales")
        events = tr.trade_events(trades, before=before)
        routed = events.unionByName(rejected.withColumn("route", F.lit("quarantine")), allowMissingColumns=True)
        run.write("events", routed, ["route"])
        run.write("sales", tr.added_sales(before, tr.daily_seller_counts(trades)))
        run.commit()
    return run.log("events").where(F.col("route") != "quarantine").select(*TRADE_EVENT)


def trade_legs(
    spark: SparkSession, data_dir: str, root: str | None = None, until: dt.datetime | None = None
) -> DataFrame:
    """Both legs of every trade, with the JSON record that the leg log stores under the
    user's key.

    Legs, quarantined lines and the input read are committed together: a run that stops
    before that leaves no leg, and the next one with the same ``root`` repeats it."""
    run = Run(spark, "trade_legs", root)
    trades, rejected = _new_lines(run, data_dir, until)
    if run.has_work:
        record = F.to_json(F.struct("type", "user", "stock", "number"))
        run.write("legs", tr.trade_legs(trades).withColumn("record", record))
        run.write("quarantine", rejected)
        run.commit()
    return run.log("legs").drop("record")


def daily_seller_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.daily_seller_counts(_trades(spark, data_dir))


def quota_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.quota_alerts(_trades(spark, data_dir))


def quota_breach_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.quota_breach_summary(tr.daily_seller_counts(_trades(spark, data_dir)))


def false_quota_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sell alerts to withdraw, because only a repeated load of a trade file raised them."""
    use_utc(spark)
    return tr.false_quota_alerts(read_table(spark, data_dir, "trade_log"))


def seller_transaction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.seller_transaction_log(tr.daily_seller_counts(_trades(spark, data_dir)))


def legs_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.legs_per_user(_trades(spark, data_dir))


def user_stock_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.user_stock_positions(_trades(spark, data_dir))


def stock_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.stock_daily_volume(_trades(spark, data_dir))


def reloaded_trade_files(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tr.reloaded_files(read_table(spark, data_dir, "trade_log"))


def approx_daily_active_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.daily_active_traders(_trades(spark, data_dir))


def counterparty_components(spark: SparkSession, data_dir: str) -> DataFrame:
    # Nodes and edges both come from the decoded pairs; decode them once.
    trades = _trades(spark, data_dir).select("buyer", "seller").checkpoint(eager=True)
    nodes = (
        trades.select(F.explode(F.array("buyer", "seller")).alias("user"))
        .where(F.col("user") != "")
        .distinct()
    )
    edges = graph.undirected_edges(trades, "buyer", "seller")
    return graph.connected_components(nodes, edges)


def trade_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day trade count per stock from its daily history."""
    return forecast.forecast_next_day(forecast.daily_trade_counts(_trades(spark, data_dir)))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user key: messages sent and received, trades bought and sold."""
    messages = decoded_messages(read_table(spark, data_dir, "message_log"))
    trades = _trades(spark, data_dir)

    def roles(df: DataFrame, first: str, second: str, names: tuple[str, str]) -> DataFrame:
        pairs = F.array(
            F.struct(F.col(first).alias("user_key"), F.lit(names[0]).alias("role")),
            F.struct(F.col(second).alias("user_key"), F.lit(names[1]).alias("role")),
        )
        return df.select(F.explode(pairs).alias("_r")).select("_r.*")

    acts = roles(messages, "sender", "receiver", ("sent", "received")).unionByName(
        roles(trades, "buyer", "seller", ("bought", "sold"))
    )
    acts = acts.where(F.col("user_key").isNotNull() & (F.col("user_key") != ""))
    return acts.groupBy("user_key").agg(
        *[
            F.count(F.when(F.col("role") == r, True)).cast("bigint").alias(r)
            for r in ("sent", "received", "bought", "sold")
        ]
    )


def repair_trades(
    spark: SparkSession, data_dir: str, root: str | None = None, until: dt.datetime | None = None
) -> DataFrame:
    """Trade lines that do not decode, and what they say once their formatting is repaired.

    Repaired trades go to a table from which they can be replayed, the others stay in
    quarantine with their raw text. Called again with the same ``root`` the job goes on with
    the lines that have arrived since."""
    run = Run(spark, "repair_trades", root)
    lines = dec.decode_trades(run.unread(data_dir, "trade_log", until)).where(~F.col("ok"))
    if run.has_work:
        lines = tr.repaired_lines(distinct_records(lines)).checkpoint()
        run.write("repaired", lines.where("repaired"))
        run.write("quarantine", lines.where("not repaired"))
        run.commit()
    return run.log("repaired").unionByName(run.log("quarantine")).drop("payload")


def trade_register(
    spark: SparkSession, data_dir: str, root: str | None = None, until: dt.datetime | None = None
) -> DataFrame:
    """All trades, with buyer and seller as they were called when the trade arrived.

    Trade lines and user changes that do not decode go to quarantine. Called again with the
    same ``root`` the job adds the trades that have arrived since."""
    run = Run(spark, "trade_register", root)
    trades, rejected = _new_lines(run, data_dir, until)
    changes = distinct_records(dec.decode_users(run.unread(data_dir, "user_changelog", until)).where(~F.col("ok")))
    if run.has_work:
        changelog = read_table(spark, data_dir, "user_changelog")
        if until is not None:
            changelog = changelog.where(F.col("record_ts") < F.lit(until))
        run.write("register", tr.named_trades(trades, applied_changes(changelog)))
        run.write("quarantine", rejected.unionByName(quarantined(changes, "user_changelog", "decode")))
        run.commit()
    return run.log("register")


def round_trip_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who sold the same stock to each other on one day, for spotting sham trades."""
    return tr.round_trips(_trades(spark, data_dir))
