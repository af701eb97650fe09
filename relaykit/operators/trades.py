"""Trades: legs, per-seller daily sale counts and quota alerts.

Each decoded trade line is a buy by its buyer and a sell by its seller of
``number`` shares of ``stock``. A seller's sales are counted per trading day
(the day in the trade file's name); from the third sale of a day on, every
sale also raises a sell alert. Reloaded lines are new records and count
again; names compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaykit.functions.ordered import running_count, time_bucket
from relaykit.functions.text import parse_int, split_fields
from relaykit.operators.decode import decode_trades
from relaykit.operators.greetings import versions_in_force
from relaykit.sources.logs import ARRIVAL, distinct_records

KEY_SLICE_SECONDS = 60
# Sales a seller may make per day before each further sale raises an alert.
DAILY_FREE_SALES = 2

TRADE_COLS = [
    "log_partition",
    "log_offset",
    "record_ts",
    "source_file",
    "line_no",
    "trade_time",
    "buyer",
    "seller",
    "stock",
    "number",
    "trade_day",
]


def decoded_trades(trade_log: DataFrame) -> DataFrame:
    """Decoded, de-duplicated trade lines with their envelope."""
    return distinct_records(decode_trades(trade_log).where("ok").select(*TRADE_COLS))


def with_sale_no(trades: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Adds ``sale_no``: the line's rank among its seller's decoded lines of
    the same trading day, in arrival order. ``before`` holds the sales counted
    earlier, as ``daily_seller_counts``."""
    return running_count(
        trades,
        ["seller", "trade_day"],
        ARRIVAL,
        time_bucket(F.col("record_ts"), KEY_SLICE_SECONDS),
        "sale_no",
        None if before is None else before.withColumnRenamed("sales", "sale_no"),
    )


def trade_events(
    trades: DataFrame, free_sales: int = DAILY_FREE_SALES, before: DataFrame | None = None
) -> DataFrame:
    """Legs and alerts in one pass: per line, position 0 is the buy leg,
    1 the sell leg and 2, if the sale is over the quota, the alert. ``route``
    names the output each event belongs to. ``before`` holds the sales counted
    earlier."""
    ranked = with_sale_no(trades, before)
    leg_type = F.lit("business-transaction")
    buy = F.struct(
        F.lit("legs").alias("route"),
        F.col("buyer").alias("event_key"),
        leg_type.alias("type"),
        F.lit("buy").alias("side"),
        F.col("stock").alias("stock"),
        F.col("number").alias("number"),
        F.lit(None).cast("string").alias("operation"),
    )
    sell = F.struct(
        F.lit("legs").alias("route"),
        F.col("seller").alias("event_key"),
        leg_type.alias("type"),
        F.lit("sell").alias("side"),
        F.col("stock").alias("stock"),
        F.col("number").alias("number"),
        F.lit(None).cast("string").alias("operation"),
    )
    alert = F.struct(
        F.lit("alerts").alias("route"),
        F.col("seller").alias("event_key"),
        F.lit("nonvoluntary-operation").alias("type"),
        F.lit(None).cast("string").alias("side"),
        F.lit(None).cast("string").alias("stock"),
        F.lit(None).cast("int").alias("number"),
        F.lit("sell").alias("operation"),
    )
    events = F.array_compact(
        F.array(buy, sell, F.when(F.col("sale_no") > free_sales, alert))
    )
    return ranked.select(
        "log_partition", "log_offset", F.posexplode(events).alias("position", "_e")
    ).select("log_partition", "log_offset", "position", "_e.*")


def trade_legs(trades: DataFrame) -> DataFrame:
    """Both legs of every line: position 0 buys, position 1 sells."""
    legs = F.array(
        F.struct(
            F.col("buyer").alias("leg_key"),
            F.lit("buy").alias("type"),
            F.col("buyer").alias("user"),
            F.col("stock").alias("stock"),
            F.col("number").alias("number"),
        ),
        F.struct(
            F.col("seller").alias("leg_key"),
            F.lit("sell").alias("type"),
            F.col("seller").alias("user"),
            F.col("stock").alias("stock"),
            F.col("number").alias("number"),
        ),
    )
    return trades.select(
        "log_partition", "log_offset", F.posexplode(legs).alias("position", "_l")
    ).select("log_partition", "log_offset", "position", "_l.*")


def leg_json(legs: DataFrame) -> DataFrame:
    """Legs as the keyed JSON records the leg log stores."""
    return legs.select(
        "log_partition",
        "log_offset",
        "position",
        F.col("leg_key").alias("key"),
        F.to_json(F.struct("type", "user", "stock", "number")).alias("value"),
    )


def daily_seller_counts(trades: DataFrame) -> DataFrame:
    return trades.groupBy("seller", "trade_day").agg(F.count(F.lit(1)).alias("sales"))


def added_sales(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Two tables of ``daily_seller_counts`` over different lines as one."""
    if before is None:
        return after
    every = before.unionByName(after).groupBy("seller", "trade_day")
    return every.agg(F.sum("sales").cast("bigint").alias("sales"))


def quota_alerts(trades: DataFrame, free_sales: int = DAILY_FREE_SALES) -> DataFrame:
    ranked = with_sale_no(trades)
    return ranked.where(F.col("sale_no") > free_sales).select(
        "log_partition",
        "log_offset",
        F.col("seller").alias("user"),
        "trade_day",
        "sale_no",
        F.lit("sell").alias("operation"),
        F.lit("nonvoluntary-operation").alias("type"),
    )


def quota_breach_summary(daily: DataFrame, free_sales: int = DAILY_FREE_SALES) -> DataFrame:
    """Per day, from ``daily_seller_counts``: sellers, sellers over the
    quota, and alerts raised."""
    over = F.col("sales") - F.lit(free_sales)
    return daily.groupBy("trade_day").agg(
        F.count(F.lit(1)).alias("sellers"),
        F.count(F.when(over > 0, True)).cast("bigint").alias("breaching_sellers"),
        F.sum(F.greatest(over, F.lit(0))).cast("bigint").alias("alerts"),
    )


def false_quota_alerts(trade_log: DataFrame, free_sales: int = DAILY_FREE_SALES) -> DataFrame:
    """Alerts that were raised only because a trade file was loaded more than once.

    ``raised`` counts every sale of a seller's day, ``due`` only those in the last load of
    their line, which may no longer decode. Lines without a trading day are left out."""
    cols = [*ARRIVAL, "source_file", "line_no", "ok", "seller", "trade_day"]
    lines = distinct_records(decode_trades(trade_log).select(*cols))
    last = F.max_by(F.struct("ok", "seller", "trade_day"), F.struct(*ARRIVAL))
    current = lines.groupBy("source_file", "line_no").agg(last.alias("_last")).select("_last.*")
    sales = lines.select("ok", "seller", "trade_day", F.lit(0).alias("_due")).unionByName(
        current.withColumn("_due", F.lit(1))
    )
    alerts = lambda due: F.greatest(F.count_if(F.col("_due") == due) - free_sales, F.lit(0))
    days = sales.where("ok and trade_day is not null").groupBy("seller", "trade_day")
    both = days.agg(alerts(0).alias("raised"), alerts(1).alias("due"))
    return both.withColumn("surplus", F.col("raised") - F.col("due")).where("surplus > 0")


def seller_transaction_log(daily: DataFrame) -> DataFrame:
    """Each seller's state: a map from trading day to sales, and its total."""
    return daily.groupBy("seller").agg(
        F.map_from_entries(F.collect_list(F.struct("trade_day", "sales"))).alias("log"),
        F.sum("sales").cast("bigint").alias("total"),
    )


def _sides(trades: DataFrame) -> DataFrame:
    """One row per leg: (user, stock, bought, sold, is_buy)."""
    return trades.select(
        F.posexplode(
            F.array(
                F.struct(F.col("buyer").alias("user"), F.lit(True).alias("is_buy")),
                F.struct(F.col("seller").alias("user"), F.lit(False).alias("is_buy")),
            )
        ).alias("_p", "_s"),
        "stock",
        "number",
    ).select("_s.user", "_s.is_buy", "stock", "number")


def legs_per_user(trades: DataFrame) -> DataFrame:
    legs = _sides(trades)
    return legs.groupBy("user").agg(
        F.count(F.when(F.col("is_buy"), True)).cast("bigint").alias("buy_legs"),
        F.count(F.when(~F.col("is_buy"), True)).cast("bigint").alias("sell_legs"),
        F.count(F.lit(1)).cast("bigint").alias("legs"),
    )


def user_stock_positions(trades: DataFrame) -> DataFrame:
    legs = _sides(trades)
    bought = F.coalesce(F.sum(F.when(F.col("is_buy"), F.col("number"))), F.lit(0)).cast("bigint")
    sold = F.coalesce(F.sum(F.when(~F.col("is_buy"), F.col("number"))), F.lit(0)).cast("bigint")
    return (
        legs.groupBy("user", "stock")
        .agg(bought.alias("bought"), sold.alias("sold"), F.count(F.lit(1)).alias("legs"))
        .select("user", "stock", "bought", "sold", (F.col("bought") - F.col("sold")).alias("net"), "legs")
    )


def added_positions(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Two tables of ``user_stock_positions`` over different trades as one."""
    if before is None:
        return after
    sums = [F.sum(name).cast("bigint").alias(name) for name in ("bought", "sold", "net", "legs")]
    return before.unionByName(after).groupBy("user", "stock").agg(*sums)


def stock_daily_volume(trades: DataFrame) -> DataFrame:
    return trades.groupBy("stock", "trade_day").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("number").cast("bigint").alias("shares"),
        F.countDistinct("buyer").alias("buyers"),
        F.countDistinct("seller").alias("sellers"),
    )


def reloaded_files(trade_log: DataFrame) -> DataFrame:
    """Trade files whose lines entered the log more than once. No decoding:
    a file's loads is the most records any one of its lines has."""
    records = distinct_records(
        trade_log.select("log_partition", "log_offset", "record_ts", "source_file", "line_no")
    )
    per_line = records.groupBy("source_file", "line_no").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("record_ts").alias("_first"),
        F.max("record_ts").alias("_last"),
    )
    per_file = per_line.groupBy("source_file").agg(
        F.max("_n").cast("bigint").alias("loads"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("_n").cast("bigint").alias("records"),
        F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"),
    )
    return per_file.where(F.col("loads") >= 2)


def daily_active_traders(trades: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per day: an HyperLogLog++ estimate of distinct buyers and sellers,
    and the exact number of trade lines."""
    traders = trades.select(
        "trade_day",
        F.explode(F.array("buyer", "seller")).alias("trader"),
        F.lit(1).alias("_half"),
    )
    return traders.groupBy("trade_day").agg(
        F.approx_count_distinct("trader", rsd=relative_error).alias("traders_est"),
        (F.count(F.lit(1)) / 2).cast("bigint").alias("trades"),
    )


def repaired_lines(rejected: DataFrame) -> DataFrame:
    """Trade lines that do not decode, with the fields they have once their formatting is
    repaired: ``;`` in place of every ``,``, white space around the number, and a decimal
    part of zeros. ``repaired`` says whether the line then decodes; else the fields are null."""
    text = F.col("payload")
    fields = split_fields(F.when(text.contains(","), text).otherwise(F.replace(text, F.lit(";"), F.lit(","))), ",")
    number = F.regexp_replace(F.get("_fields", F.lit(4)), r"\A[ \t\r\n]+|[ \t\r\n]+\z", "")
    lines = rejected.withColumn("_fields", fields).withColumn("_number", parse_int(F.regexp_replace(number, r"\.0+\z", "")))
    part = lambda i, name: F.when(F.col("_number").isNotNull(), F.get("_fields", F.lit(i))).alias(name)
    return lines.select(
        "log_partition", "log_offset", "source_file", "line_no", "trade_day", F.col("_number").isNotNull().alias("repaired"),
        part(1, "buyer"), part(2, "seller"), part(3, "stock"), F.col("_number").alias("number"), "payload",
    )


def named_trades(trades: DataFrame, changes: DataFrame) -> DataFrame:
    """Trades with the names that buyer and seller had when the trade arrived; null for
    traders without a live user then."""
    sides = F.explode(F.array(*[F.struct(F.lit(s).alias("side"), F.col(s).alias("receiver")) for s in ("buyer", "seller")]))
    record = ["log_partition", "log_offset"]
    found = versions_in_force(trades.select(*record, "record_ts", sides.alias("_s")).select(*record, "record_ts", "_s.*"), changes)
    name = F.concat("_in_force.first_name", F.lit(" "), "_in_force.last_name")
    names = found.groupBy(*record).agg(
        *[F.max(F.when(F.col("side") == s, name)).alias(f"{s}_name") for s in ("buyer", "seller")]
    )
    return trades.join(names, record).select(
        *record, "trade_day", "buyer", "buyer_name", "seller", "seller_name", "stock", "number"
    )


def round_trips(trades: DataFrame) -> DataFrame:
    """Pairs of users who sold the same stock to each other on one trading day."""
    between = trades.where("trade_day is not null and buyer <> '' and seller <> '' and buyer <> seller")
    pair = [F.least("buyer", "seller").alias("user_a"), F.greatest("buyer", "seller").alias("user_b")]
    first = F.col("seller") < F.col("buyer")
    sums = [
        total
        for name, sold in (("a", first), ("b", ~first))
        for total in (F.count_if(sold).alias(f"{name}_sales"), F.sum(F.when(sold, F.col("number").cast("long"))).alias(f"{name}_shares"))
    ]
    return between.groupBy("trade_day", "stock", *pair).agg(*sums).where("a_sales > 0 and b_sales > 0")
