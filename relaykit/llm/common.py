"""Steps that several corpus operators share."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relaykit.session import stored as stored

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
ARROW_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def use_small_batches(spark: SparkSession, rows: int = 500) -> None:
    """Hands texts to Python in batches of at most ``rows`` from now on. A Python worker
    keeps the memory of its largest batch, and texts may be long."""
    if int(spark.conf.get(ARROW_BATCH)) > rows:
        spark.conf.set(ARROW_BATCH, str(rows))


def letting(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, even where ``body``
    uses it inside a lambda over another array."""
    return F.transform(F.array(value), body)[0]


def running_start(df: DataFrame, group: str, part: str, order: list[str], value: str, out: str) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the rows before each one in its
    ``group``, ordered by ``part`` and then ``order``.

    ``part`` cuts a group into parts that a task can sort; only their totals meet
    in one place, so a group may hold any share of the rows. ``group`` and
    ``part`` must not be null."""
    totals = df.groupBy(group, part).agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(group, part, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.join(starts, [group, part])
        .withColumn(out, F.col("_start") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("_start")
    )


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """True for the rows whose id falls in the fold kept away from training."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


@functools.cache
def single_threaded() -> None:
    """Keeps native libraries in a Python worker to the one core its task has."""
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    os.environ["OMP_NUM_THREADS"] = "1"
