"""Bad records and export checks.

Records a decoder rejects, or that would fail inside processing, are not
dropped silently: they become quarantine rows ``(source, log_partition,
log_offset, raw, stage, reason)``. For every log, accepted plus quarantined
records equal the distinct records read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaykit.operators.decode import decode_messages, decode_steps, decode_trades, decode_users
from relaykit.sources.logs import RECORD, distinct_records

QUARANTINE_COLS = ["source", "log_partition", "log_offset", "raw", "stage", "reason"]


def quarantined(rejected: DataFrame, source: str, stage: str | Column, reason: str = "error") -> DataFrame:
    """Rejected records as quarantine rows. ``stage`` is a name, or a column of names."""
    return rejected.select(
        F.lit(source).alias("source"),
        "log_partition",
        "log_offset",
        F.col("payload").alias("raw"),
        (stage if isinstance(stage, Column) else F.lit(stage)).alias("stage"),
        F.col(reason).alias("reason"),
    )


def _quarantine(rejected: DataFrame, source: str, stage: str, reason: str = "error") -> DataFrame:
    return distinct_records(quarantined(rejected, source, stage, reason))


def undecodable_messages(message_log: DataFrame) -> DataFrame:
    return _quarantine(decode_messages(message_log).where(~F.col("ok")), "message_log", "decode")


def undecodable_users(user_changelog: DataFrame) -> DataFrame:
    return _quarantine(decode_users(user_changelog).where(~F.col("ok")), "user_changelog", "decode")


def undecodable_steps(step_log: DataFrame) -> DataFrame:
    return _quarantine(decode_steps(step_log).where(~F.col("ok")), "step_log", "decode")


def unprocessable_trades(trade_log: DataFrame) -> DataFrame:
    """Trade lines that fail while being split into legs: they give no legs
    and do not count toward any seller's day."""
    return _quarantine(decode_trades(trade_log).where(~F.col("ok")), "trade_log", "process")


def rejected_steps(steps: DataFrame) -> DataFrame:
    """Decoded step records that no buffer may see, as quarantine rows: those that failed
    to decode, and those without a process id or an order."""
    reason = F.coalesce(
        "error", F.when(F.col("process_id").isNull(), F.lit("null processId")).otherwise(F.lit("null order"))
    )
    stage = F.when(F.col("ok"), F.lit("process")).otherwise(F.lit("decode"))
    return quarantined(steps.withColumn("reason", reason), "step_log", stage, "reason")


def unprocessable_steps(step_log: DataFrame) -> DataFrame:
    """Steps that decode but cannot be ordered or keyed: a null order or a
    null process id. They are set aside before any buffer sees them."""
    bad = decode_steps(step_log).where(F.col("ok") & (F.col("ord").isNull() | F.col("process_id").isNull()))
    return distinct_records(rejected_steps(bad))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def bad_record_summary(quarantined: DataFrame, distinct_counts: DataFrame) -> DataFrame:
    """Quarantined records per source and stage, with their share of the
    source's distinct records. ``distinct_counts`` is ``(source, records)``."""
    per_stage = quarantined.groupBy("source", "stage").agg(F.count(F.lit(1)).alias("records"))
    return (
        per_stage.join(distinct_counts.withColumnRenamed("records", "_total"), "source")
        .select(
            "source",
            "stage",
            "records",
            (F.col("records") / F.col("_total")).cast("double").alias("share"),
        )
        .where(F.col("records") > 0)
    )


def record_counts(source: str, log: DataFrame) -> DataFrame:
    """``(source, records)``: the number of distinct records of one log."""
    return distinct_records(log.select(*RECORD)).agg(
        F.count(F.lit(1)).alias("records")
    ).select(F.lit(source).alias("source"), "records")


def duplicate_report(source: str, log: DataFrame) -> DataFrame:
    """Stored rows, distinct records, records stored more than once, and
    records whose copies disagree in any column (nulls compare equal).

    Copies agree exactly when the least and the greatest copy are equal, so
    one map-side-combined pass finds conflicts without comparing copies
    pairwise."""
    row = F.struct(*[F.col(c) for c in log.columns if c not in RECORD])
    per_record = log.groupBy(*RECORD).agg(
        F.count(F.lit(1)).alias("copies"),
        (~F.min(row).eqNullSafe(F.max(row))).alias("conflict"),
    )
    return per_record.agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count(F.when(F.col("copies") > 1, True)).cast("bigint").alias("repeated"),
        F.count(F.when(F.col("conflict"), True)).cast("bigint").alias("conflicting"),
    ).select(F.lit(source).alias("source"), "rows", "records", "repeated", "conflicting")
