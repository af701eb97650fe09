"""Stored tables that are brought up to date from new records only."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaykit.operators import decode as dec
from relaykit.operators import messages as msg, quality, trades as tr, users
from relaykit.plans.runs import Run
from relaykit.session import use_utc
from relaykit.sources.logs import distinct_records, read_table

SOURCES = ["message_log", "user_changelog", "trade_log"]
WEEK = dt.timedelta(days=7)

_DECODERS = {
    "message_log": (dec.decode_messages, ["receiver"], "decode"),
    "user_changelog": (dec.decode_users, users.CHANGE_COLS, "decode"),
    "trade_log": (dec.decode_trades, ["buyer", "seller", "stock", "number"], "process"),
}


def _updated(source: str, before: DataFrame | None, accepted: DataFrame) -> DataFrame:
    """A source's stored table after the accepted records of one more run."""
    if source == "message_log":
        return msg.added_counts(before, msg.count_by_key(accepted))
    if source == "trade_log":
        return tr.added_positions(before, tr.user_stock_positions(accepted))
    changes = accepted.select(*users.CHANGE_COLS)
    changes = changes if before is None else changes.unionByName(before)
    return users.latest_values(changes).where(~F.col("is_delete")).select(*users.CHANGE_COLS)


def refresh(spark: SparkSession, data_dir: str, root: str, week_start: dt.datetime) -> Run:
    """Brings the message counts, the user table and the stock positions up to date with
    what has arrived before the end of a week, and reports on each log.

    The three tables, the report and the input positions are committed together. If the
    run stops before that, the same call repeats it. Records that do not decode go to
    quarantine."""
    run = Run(spark, "refresh", root)
    reports, rejected = [], []
    for source in SOURCES:
        decode, columns, stage = _DECODERS[source]
        keep = dict.fromkeys(["log_partition", "log_offset", "record_ts", *columns, "ok", "payload", "error"])
        records = decode(run.unread(data_dir, source, week_start + WEEK)).select(*keep)
        records = distinct_records(records).checkpoint()
        rejected.append(quality.quarantined(records.where(~F.col("ok")), source, stage))
        run.write(source, _updated(source, run.state(source), records.where("ok")))
        counts = records.agg(F.count("*").alias("records"), F.count_if("ok").alias("accepted"))
        size = run.written(source).agg(F.count("*").alias("table_rows"))
        start = F.lit(week_start.date()).alias("week_start")
        reports.append(counts.crossJoin(size).select(start, F.lit(source).alias("source"), "*").where("records > 0"))
    run.write("quarantine", quality.union_all(rejected))
    run.write("report", quality.union_all(reports))
    run.commit()
    return run


def weekly_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One refresh for each calendar week in which records arrived, as if it had run at the
    week's end; weeks that earlier calls have refreshed are left out. Returns the reports:
    per week and log its records, how many decode, and the size of the stored table."""
    use_utc(spark)
    root = Run(spark, "refresh", root).root
    done = Run(spark, "refresh", root)
    last = done.log("report").agg(F.max("week_start")).first()[0] if done.commits else None
    weeks = set()
    for source in SOURCES:
        week = F.to_date(F.date_trunc("week", "record_ts"))
        weeks |= {r[0] for r in read_table(spark, data_dir, source).select(week).distinct().collect()}
    run = done
    for week in sorted(w for w in weeks if last is None or w > last):
        run = refresh(spark, data_dir, root, dt.datetime(week.year, week.month, week.day, tzinfo=dt.timezone.utc))
    return run.log("report")
