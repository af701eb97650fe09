"""Jobs that go on where their last run stopped.

A job keeps its tables below one root folder. Every run writes into folders of its own
and then appends one line to the job's commit log. The line names the run, the tables it
wrote and the highest offset it has read of every log partition. Readers see only what
committed runs wrote, so a run's outputs appear together with its input position, or not
at all. A run that stopped before its commit leaves nothing behind but unused files; the
next one reads the same records again.

A table is either a log, to which every run adds rows, or a state, of which the latest
run's version counts.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relaykit.session import job_folder, use_utc
from relaykit.sources.logs import read_table

_COMMIT = "number bigint, run string, tables map<string,string>, position map<string,map<string,bigint>>"


class Run:
    """One run of the job whose tables lie below ``root``; a job without one starts anew."""

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        use_utc(spark)
        self.spark = spark
        self.root = root or job_folder(spark, job)
        self.id = uuid.uuid4().hex
        self.commits = self._commits()
        self.position: dict[str, dict[str, int]] = dict(self.commits[-1].position) if self.commits else {}
        self.tables: dict[str, str] = {}
        #: Whether there is anything to do: the first run always makes the tables.
        self.has_work = not self.commits

    def _commits(self) -> list[T.Row]:
        try:
            commits = self.spark.read.schema(_COMMIT).json(self._path("commits")).orderBy("number").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        if [c.number for c in commits] != list(range(len(commits))):
            raise RuntimeError(f"two runs of the job in {self.root} have committed at once")
        return commits

    def _path(self, *names: str) -> str:
        return os.path.join(self.root, *names)

    def unread(self, data_dir: str, log: str, until: dt.datetime | None = None) -> DataFrame:
        """The records of a log that no committed run has read, copies included.

        With ``until``, only those that arrived before that time. A run whose result
        depends on the order of arrival over several partitions needs it, so that all of
        them are read up to the same time. The run's end is fixed here: records
        that arrive while it works are left to the next one."""
        records = read_table(self.spark, data_dir, log)
        if until is not None:
            records = records.where(F.col("record_ts") < F.lit(until))
        read = self.position.get(log) or {}
        ends = {str(r[0]): r[1] for r in records.groupBy("log_partition").agg(F.max("log_offset")).collect()}
        bounds = [(int(p), read.get(p, -1), end) for p, end in ends.items() if end > read.get(p, -1)]
        self.position[log] = read | {str(p): end for p, _, end in bounds}
        self.has_work |= bool(bounds)
        # One row for each partition of the log.
        open_ = self.spark.createDataFrame(bounds, "log_partition int, _after bigint, _end bigint")
        first = min((after for _, after, _ in bounds), default=-1)
        new = records.where(F.col("log_offset") > first).join(F.broadcast(open_), "log_partition")
        return new.where("log_offset > _after and log_offset <= _end").select(*records.columns)

    def write(self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Writes this run's rows of a log table, or its version of a state."""
        rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(self._path(table, f"run={self.id}"))
        self.tables[table] = rows.schema.json()

    def written(self, table: str) -> DataFrame:
        """What this run has written to a table, before or after its commit."""
        return self._read(table, {self.id: self.tables[table]})

    def kept(self, rows: DataFrame) -> DataFrame:
        """Rows that several steps of this run read, written once as a compressed table
        that is no part of the job's own."""
        path = self._path("kept", f"run={self.id}")
        rows.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def commit(self) -> None:
        """Makes all that this run wrote visible, and its input read, in one step: the
        file with the new line appears whole or not at all."""
        line = [(len(self.commits), self.id, self.tables, self.position)]
        self.spark.createDataFrame(line, _COMMIT).coalesce(1).write.mode("append").json(self._path("commits"))
        self.commits = self._commits()

    def _read(self, table: str, runs: dict[str, str]) -> DataFrame | None:
        """The rows of some runs, which are given with their schemas."""
        if not runs:
            return None
        schema = T.StructType.fromJson(json.loads(list(runs.values())[-1]))
        paths = [self._path(table, f"run={run}") for run in runs]
        reader = self.spark.read.schema(schema).option("basePath", self._path(table))
        return reader.parquet(*paths).select(*schema.names)

    def _committed(self, table: str) -> dict[str, str]:
        return {c.run: c.tables[table] for c in self.commits if table in c.tables}

    def log(self, table: str) -> DataFrame | None:
        """The rows that all committed runs wrote, or none before the first."""
        return self._read(table, self._committed(table))

    def state(self, table: str) -> DataFrame | None:
        """The latest committed version of a state, or none before the first."""
        return self._read(table, dict(list(self._committed(table).items())[-1:]))
