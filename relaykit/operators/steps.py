"""Re-sorting process steps in groups of three.

Per process, decoded steps join a buffer in arrival order. When the buffer
holds three steps they are emitted sorted by ``ord`` (ties by arrival) and
the buffer is cleared. With idle expiry, a step arriving more than ``ttl``
after the buffer's last addition discards the buffer first (exactly ``ttl``
is kept). A remainder is never emitted.

Expressed over the whole log, the buffers are a grouping: a process's steps
split into *runs* wherever the gap to the previous step exceeds ``ttl``, and
each run into consecutive groups of three. A run is known by the rank of its
first step. Full groups are emitted, the incomplete group of a run is
discarded, or stays buffered if it is the process's last run. Every per-process scan here (previous step, run number,
rank) is a sliced running aggregate, so a busy process is not one task; the
final sort works on groups of at most three rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relaykit.functions.ordered import Running, running, time_bucket
from relaykit.operators.decode import decode_steps
from relaykit.sources.logs import ARRIVAL, distinct_records

GROUP_SIZE = 3
IDLE_SECONDS = 30
KEY_SLICE_SECONDS = 60
GROUP = ["process_id", "_run", "_group"]

STEP_COLS = ["log_partition", "log_offset", "record_ts", "process_id", "ord"]


def valid_steps(step_log: DataFrame) -> DataFrame:
    """Decoded, de-duplicated steps with both an order and a process id."""
    decoded = decode_steps(step_log).where(
        F.col("ok") & F.col("ord").isNotNull() & F.col("process_id").isNotNull()
    )
    return distinct_records(decoded.select(*STEP_COLS))


def _slice():
    return time_bucket(F.col("record_ts"), KEY_SLICE_SECONDS)


def grouped_steps(steps: DataFrame, idle_seconds: float | None = IDLE_SECONDS) -> DataFrame:
    """Every step with its run, its group inside the run, and whether that group
    is ``_full``. ``idle_seconds=None`` turns expiry off: a process is one run."""
    key = ["process_id"]
    scans = {"_rank": Running("sum", F.lit(1).cast("bigint"))}
    if idle_seconds is None:
        ranked = running(steps, key, ARRIVAL, _slice(), scans).withColumn("_run", F.lit(1).cast("bigint"))
    else:
        scans["_prev_ts"] = Running("last", F.col("record_ts"), inclusive=False)
        # The second scan reads its input twice.
        placed = running(steps, key, ARRIVAL, _slice(), scans).checkpoint()
        idle_us = F.unix_micros("record_ts") - F.unix_micros("_prev_ts")
        first = F.when(F.col("_prev_ts").isNull() | (idle_us > int(idle_seconds * 1_000_000)), F.col("_rank"))
        ranked = running(placed, key, ARRIVAL, _slice(), {"_run": Running("max", first)})
    grouped = ranked.withColumn("_group", F.floor((F.col("_rank") - F.col("_run")) / GROUP_SIZE))
    return grouped.withColumn("_full", F.count(F.lit(1)).over(Window.partitionBy(*GROUP)) == GROUP_SIZE)


def with_places(grouped: DataFrame) -> DataFrame:
    """Ranks the steps of each full group by order, ties by arrival, and stamps
    them with its third step's arrival time; both are null in other groups."""
    group = Window.partitionBy(*GROUP)
    rank = F.row_number().over(group.orderBy("ord", *ARRIVAL)) - 1
    return grouped.withColumns(
        {
            "rank": F.when(F.col("_full"), rank).cast("int"),
            "emitted_at": F.when(F.col("_full"), F.max("record_ts").over(group)),
        }
    )


def reorder_steps(steps: DataFrame, idle_seconds: float | None = IDLE_SECONDS) -> DataFrame:
    """Emitted steps: one row each, with rank 0-2 in its group."""
    return emitted_steps(grouped_steps(steps, idle_seconds))


def emitted_steps(grouped: DataFrame) -> DataFrame:
    """The steps of full groups, each with its rank and time of emission."""
    out = with_places(grouped.where("_full"))
    return out.select("log_partition", "log_offset", "process_id", "ord", "emitted_at", "rank")


def open_buffers(grouped: DataFrame, end: datetime, idle_seconds: float = IDLE_SECONDS) -> DataFrame:
    """The steps of ``grouped_steps`` that later ones may still join: those of groups that
    are not full and had their last addition within ``idle_seconds`` before ``end``, the
    latest arrival so far. There are at most two for each process."""
    last = F.max("record_ts").over(Window.partitionBy(*GROUP))
    alive = F.unix_micros("_last") >= F.unix_micros(F.lit(end).cast("timestamp")) - int(idle_seconds * 1_000_000)
    return grouped.where(~F.col("_full")).withColumn("_last", last).where(alive).select(*STEP_COLS)


def reorder_report(steps: DataFrame) -> DataFrame:
    """Without expiry: every step, emitted with its rank and time, or still
    buffered (rank and time null)."""
    return with_places(grouped_steps(steps, None)).select(
        "log_partition", "log_offset", "process_id", "ord", F.col("_full").alias("emitted"), "emitted_at", "rank"
    )


def step_leftovers(steps: DataFrame, idle_seconds: float | None = IDLE_SECONDS) -> DataFrame:
    """Steps never emitted: ``buffered`` in their process's last run, else ``discarded``."""
    grouped = grouped_steps(steps, idle_seconds)
    last = grouped.groupBy("process_id").agg(F.max("_run").alias("_last_run"))
    status = F.when(F.col("_run") < F.col("_last_run"), "discarded").otherwise("buffered")
    return grouped.where(~F.col("_full")).join(last, "process_id").select(
        "log_partition", "log_offset", "process_id", "ord", status.alias("status")
    )


def step_gaps(steps: DataFrame) -> DataFrame:
    stats = steps.groupBy("process_id").agg(
        F.count(F.lit(1)).alias("steps"),
        F.countDistinct("ord").alias("distinct_ords"),
        F.min("ord").alias("min_ord"),
        F.max("ord").alias("max_ord"),
    )
    return stats.select(
        "process_id",
        "steps",
        "distinct_ords",
        "min_ord",
        "max_ord",
        (F.col("max_ord").cast("bigint") - F.col("min_ord") + 1 - F.col("distinct_ords")).alias(
            "missing"
        ),
        (F.col("steps") - F.col("distinct_ords")).alias("repeated"),
    )
