"""Keyed log exports.

Every log row carries the record envelope ``log_partition`` (topic
partition), ``log_offset`` (position inside it) and ``record_ts`` (broker
append time). The export is at-least-once: a record may be stored more than
once, and its copies agree in every column, so ``(log_partition,
log_offset)`` identifies a record. Arrival order of one log is
``(record_ts, log_partition, log_offset)``.

Logs are always read with a fixed schema: no inference, and a changed
export fails loudly instead of silently shifting columns.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relaykit.functions.ordered import Running, running, time_bucket

RECORD = ["log_partition", "log_offset"]
ARRIVAL = ["record_ts", "log_partition", "log_offset"]

_ENVELOPE = [
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
]


def _log(*fields: T.StructField) -> T.StructType:
    return T.StructType(_ENVELOPE + list(fields))


_S = T.StringType()

SCHEMAS: dict[str, T.StructType] = {
    "message_log": _log(T.StructField("record_key", _S), T.StructField("payload", _S)),
    "user_changelog": _log(T.StructField("user_key", _S), T.StructField("payload", _S)),
    "trade_log": _log(
        T.StructField("source_file", _S),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("payload", _S),
    ),
    "step_log": _log(T.StructField("payload", _S)),
    "line_log": _log(T.StructField("record_key", _S), T.StructField("payload", _S)),
    "lookup_requests": T.StructType(
        [
            T.StructField("request_id", T.LongType()),
            T.StructField("requested_at", T.TimestampType()),
            T.StructField("user_key", _S),
        ]
    ),
    "message_reports": T.StructType(
        [
            T.StructField("report_id", T.LongType()),
            T.StructField("log_partition", T.IntegerType()),
            T.StructField("log_offset", T.LongType()),
            T.StructField("reported_at", T.TimestampType()),
            T.StructField("reporter", _S),
            T.StructField("verdict", _S),
        ]
    ),
}

LOGS = ["message_log", "user_changelog", "trade_log", "step_log", "line_log"]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One exported table of ``data_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def distinct_records(df: DataFrame) -> DataFrame:
    """Keeps one copy of each record. Copies agree in every column, so any
    copy will do; the shuffle is on the record id, which has no hot keys."""
    return df.dropDuplicates(RECORD)


def arrival_cols() -> list[Column]:
    return [F.col(c) for c in ARRIVAL]


def with_arrival_seq(
    records: DataFrame, name: str = "seq", bucket_seconds: int = 1
) -> DataFrame:
    """Adds the 1-based rank of each record in arrival order over the whole
    log. The rank is a running count cut into ``bucket_seconds`` slices of
    arrival time, so no task holds more than one slice of the log."""
    return running(
        records,
        [],
        ARRIVAL,
        time_bucket(F.col("record_ts"), bucket_seconds),
        {name: Running("sum", F.lit(1).cast("bigint"))},
    ).withColumn(name, F.col(name).cast("bigint"))


def replay_log(spark: SparkSession, data_dir: str, name: str = "message_log") -> DataFrame:
    """A log read once per record, with its arrival sequence number."""
    records = distinct_records(read_table(spark, data_dir, name))
    ordered = with_arrival_seq(records)
    return ordered.select("seq", *[c for c in records.columns])
