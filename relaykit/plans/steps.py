"""Step-log jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaykit.operators import decode as dec
from relaykit.operators import steps as st
from relaykit.operators.quality import rejected_steps
from relaykit.plans.runs import Run
from relaykit.session import use_utc
from relaykit.sources.logs import distinct_records, read_table


def _steps(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return st.valid_steps(read_table(spark, data_dir, "step_log"))


def decode_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    log = read_table(spark, data_dir, "step_log")
    return distinct_records(dec.decode_steps(log).select("log_partition", "log_offset", "ok", "process_id", "ord"))


def reorder_with_expiry(
    spark: SparkSession, data_dir: str, root: str | None = None, until: dt.datetime | None = None
) -> DataFrame:
    """Steps re-sorted in threes per process; idle buffers expire at 30 s. Records that are
    no steps, or lack an order or a process, go to quarantine.

    Called again with the same ``root`` the job goes on with the steps that have arrived
    since, and with the buffers that were open when it stopped."""
    run = Run(spark, "reorder_steps", root)
    records = dec.decode_steps(run.unread(data_dir, "step_log", until))
    records = distinct_records(records.select(*st.STEP_COLS, "ok", "payload", "error")).checkpoint()
    if run.has_work:
        end = records.agg(F.max("record_ts")).first()[0]
        usable = F.col("ok") & F.col("process_id").isNotNull() & F.col("ord").isNotNull()
        steps, before = records.where(usable).select(*st.STEP_COLS), run.state("buffers")
        grouped = st.grouped_steps(steps if before is None else steps.unionByName(before)).checkpoint()
        run.write("sorted", st.emitted_steps(grouped))
        run.write("buffers", st.open_buffers(grouped, end))
        run.write("quarantine", rejected_steps(records.where(~usable)))
        run.commit()
    return run.log("sorted")


def reorder_without_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.reorder_report(_steps(spark, data_dir))


def step_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.step_leftovers(_steps(spark, data_dir), st.IDLE_SECONDS)


def step_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.step_gaps(_steps(spark, data_dir))
