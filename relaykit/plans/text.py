"""Text jobs: word splitting and text-file ingestion."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from relaykit.plans.runs import Run
from relaykit.sources.logs import distinct_records, read_table
from relaykit.sources.text import keyed, number_across_files, read_lines, split_words


def words(lines: DataFrame) -> DataFrame:
    """One row per word of each line record, with its 0-based position."""
    return lines.select(
        "log_partition",
        "log_offset",
        "record_key",
        F.posexplode(split_words(F.col("payload"))).alias("position", "word"),
    ).select("log_partition", "log_offset", F.col("position").cast("int"), "record_key", "word")


def _split_new_lines(run: Run, data_dir: str, until: dt.datetime | None) -> None:
    """Appends the words of the lines that no earlier run has read. What passes is counted
    on the way, and the counts are committed with the words."""
    read, passed = Observation("lines"), Observation("words")
    lines = distinct_records(run.unread(data_dir, "line_log", until))
    lines = lines.observe(read, F.to_date(F.min("record_ts")).alias("day"), F.count("*").alias("n"))
    if not run.has_work:
        return
    run.write("words", words(lines).observe(passed, F.count("*").alias("n")))
    flow = [(read.get["day"], read.get["n"], passed.get["n"])]
    run.write("flow", run.spark.createDataFrame(flow, "arrival_day date, lines bigint, words bigint"))
    run.commit()


def split_line_log(
    spark: SparkSession, data_dir: str, root: str | None = None, until: dt.datetime | None = None
) -> DataFrame:
    """The words of all lines. Called again with the same ``root`` the job appends those of
    the lines that have arrived since."""
    run = Run(spark, "split_words", root)
    _split_new_lines(run, data_dir, until)
    return run.log("words")


def word_flow(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Splits the lines day by day and returns, for each day on which any arrived, how many
    were read and how many words they gave. Called again with the same ``root`` it goes on
    with the days after the last one."""
    run = Run(spark, "word_flow", root)
    done = run.log("flow")
    last = done.agg(F.max("arrival_day")).first()[0] if done else None
    days = read_table(spark, data_dir, "line_log").select(F.to_date("record_ts")).distinct().collect()
    for day in sorted(d for (d,) in days if last is None or d > last):
        end = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
        run = Run(spark, "word_flow", run.root)
        _split_new_lines(run, data_dir, end)
    return run.log("flow")


def ingest_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Text files as a keyless log: ``(file, line_no, key, value)``."""
    return read_lines(spark, path).withColumn("key", F.lit(None).cast("string"))


def ingest_keyed_text(spark: SparkSession, path: str) -> DataFrame:
    """``key:value`` text lines as keyed records, numbered across files."""
    numbered = number_across_files(read_lines(spark, path), "seq")
    key, value = keyed(F.col("value"))
    return numbered.select(F.col("seq").alias("line_no"), key.alias("key"), value.alias("value"))
