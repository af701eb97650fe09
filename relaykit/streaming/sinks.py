"""Stream sources and sinks with checkpoints.

* ``log_stream`` reads a folder of log segments as a stream with a fixed
  schema; every trigger takes all files that have appeared, unless it is told how many.
* ``append_files`` is an exactly-once file sink: Spark's commit log records
  which files belong to which batch, so a restart neither loses nor
  repeats rows. Readers must read the sink's root folder, where the commit
  log applies.
* ``CompactedTable`` is a last-value-per-key table fed by an update stream.
  Every micro-batch writes its rows to its own ``batch=<id>`` folder,
  replacing that folder if the batch is retried, so the changelog is
  idempotent; ``compact`` keeps the last row per key, like a compacted log, and
  merges only what is new.
* ``commit_batches`` hands every micro-batch to a function that writes tables of a
  resumable job. What a batch writes and the number of the batch are committed in one step.
  It also drops copies of records, by the ids it has stored and without keyed state.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from relaykit.plans.runs import Run
from relaykit.sources.logs import RECORD, SCHEMAS

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keyed state in RocksDB: spills to local disk instead of executor
    heap, and is what the Python state API requires."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def log_stream(
    spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None
) -> DataFrame:
    """A folder of segments of the log ``name``, as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


_SHUFFLE = "spark.sql.shuffle.partitions"
#: Parts of the keyed state of a stream, unless the session asks for fewer.
STATE_PARTITIONS = 64


def _finish(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))
    return query


def run_available(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Processes everything available now, however long that takes, then stops.

    The number of parts of a stream's keyed state is fixed in the checkpoint when it first
    starts. It must suit the stream once it has grown, and not the cores that happen to be
    there at that moment. The session's own setting is restored at once."""
    previous = spark.conf.get(_SHUFFLE)
    parts = max(spark.sparkContext.defaultParallelism, min(int(previous), STATE_PARTITIONS))
    spark.conf.set(_SHUFFLE, str(parts))
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(_SHUFFLE, previous)
    return _finish(query)


def _unseen(batch: DataFrame, earlier: DataFrame | None, ids: Sequence[str]) -> DataFrame:
    """One copy of each record of a batch that is not among the earlier ones. Of these only
    the ids are read, and only where their offsets lie in the range of the batch. Batch and
    ids are grouped together, so a record is moved and sorted once."""
    # The struct is null for earlier records alone, whatever the columns of a new one hold.
    found = batch.select(*ids, F.struct(*[c for c in batch.columns if c not in ids]).alias("_new"))
    if earlier is not None:
        low, high = batch.agg(F.min("log_offset"), F.max("log_offset")).first()
        near = F.col("log_offset").isNull() | F.col("log_offset").between(low, high)
        found = found.unionByName(earlier.where(near).select(*ids), allowMissingColumns=True)
    # Offsets come first, since they differ most: comparing them settles nearly every sort.
    records = found.groupBy(*reversed(ids)).agg(
        F.first("_new", ignorenulls=True).alias("_new"), F.bool_or(F.col("_new").isNull()).alias("_stored")
    )
    return records.where(~F.col("_stored")).select(*ids, "_new.*").select(*batch.columns)


def commit_batches(
    stream: DataFrame,
    root: str,
    job: str,
    step: Callable[[Run, DataFrame], None],
    ids: Sequence[str] = RECORD,
    decode: Callable[[DataFrame], DataFrame] = lambda records: records,
) -> Run:
    """Runs ``step`` on every available micro-batch, with a run of ``job`` to write to, and
    returns the job's tables. A batch that Spark repeats after a stop is not applied again.

    The stream needs no state of its own. The records of a batch are written once to the
    job's table ``records``, without copies of any record stored there before; ``ids``
    tell records apart. ``step`` reads them from there, as often as it needs. Spark computes
    the stream anew for every look at a batch, so what is costly belongs in ``decode``: it
    makes the stored rows, ids included, from the new records alone."""
    folder, checkpoint = os.path.join(root, job), os.path.join(root, "_checkpoints", job)

    def apply(batch: DataFrame, batch_id: int) -> None:
        run = Run(batch.sparkSession, job, folder)
        if run.position.get("batches", {}).get("last", -1) >= batch_id:
            return
        run.write("records", decode(_unseen(batch, run.log("records"), ids)))
        step(run, run.written("records"))
        run.position["batches"] = {"last": batch_id}
        run.commit()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    _finish(writer.trigger(availableNow=True).start())
    return Run(stream.sparkSession, job, folder)


def append_files(
    df: DataFrame,
    out: str,
    checkpoint: str,
    partition_by: Sequence[str] = (),
    name: str | None = None,
) -> DataStreamWriter:
    writer = (
        df.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return writer


class CompactedTable:
    """A changelog folder of per-batch updates and its compaction."""

    def __init__(self, root: str, keys: Sequence[str]):
        self.root = root
        self.keys = list(keys)
        self.changelog = os.path.join(root, "changelog")
        self.table = os.path.join(root, "table")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        target = os.path.join(self.changelog, f"batch={batch_id}")
        batch.write.mode("overwrite").parquet(target)

    def sink(self, updates: DataFrame, checkpoint: str, name: str | None = None) -> DataStreamWriter:
        """An update-mode stream whose every batch is appended to the
        changelog; each key appears at most once per batch."""
        writer = (
            updates.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(self.write_batch)
        )
        if name:
            writer = writer.queryName(name)
        return writer

    def read_changelog(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.changelog)

    def _last(self, updates: DataFrame) -> DataFrame:
        values = [c for c in updates.columns if c not in self.keys]
        last = F.max_by(F.struct(*values), F.col("batch"))
        return updates.groupBy(*self.keys).agg(last.alias("_v")).select(*self.keys, "_v.*")

    def latest(self, spark: SparkSession) -> DataFrame:
        """The last update per key, by batch."""
        return self._last(self.read_changelog(spark)).drop("batch")

    def compact(self, spark: SparkSession) -> DataFrame:
        """Merges the last compaction with the batches written since, and returns the
        table. Earlier compactions stay readable until the new one is committed; no batch
        is read a second time, so merged ones may be archived."""
        run = Run(spark, "compaction", self.table)
        merged = run.position.get("changelog", {}).get("batch", -1)
        newer = self.read_changelog(spark).where(F.col("batch") > merged)
        last = newer.agg(F.max("batch")).first()[0]
        if last is not None:
            before = run.state("rows")
            run.write("rows", self._last(newer if before is None else newer.unionByName(before)))
            run.position["changelog"] = {"batch": last}
            run.commit()
        return run.state("rows").drop("batch")
