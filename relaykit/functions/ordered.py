"""Running aggregates over a key's rows in arrival order, without one task
per key.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to
one task, so a receiver holding a third of the log would be sorted by a
single core. Here the order of a busy key is cut into time buckets (a coarsening
of the order, so bucket ``b`` holds only rows that come after every row of bucket
``b - 1``), and a running aggregate becomes the combination of

* the aggregate of all earlier buckets of the key, computed on a small table
  of one row per (busy key, bucket) built by a map-side-combined ``groupBy``, and
* the running aggregate inside the row's own bucket, a window partitioned by
  (key, bucket).

All other keys, and there may be millions, have a single bucket and need no totals.

The keys and the bucket travel as one struct, which is never null itself, so null
keys join like any other and the join finds the rows where the window put them.

Both parts are ordinary Spark operators; the widest task holds one bucket of
one key. The buckets must be non-decreasing along the order, e.g. arrival
time truncated to a number of seconds when arrival time leads the order.

Supported aggregates are associative: ``sum``, ``max``, ``min`` and ``last``
(the last non-null value). A null key is a key like any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SLICE = "_rk_slice"
_KEY = "_rk_key"
_BUSY = "_rk_busy"
#: Rows from which on a key's order is cut into buckets.
BUSY_ROWS = 100_000


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` over ``value``. ``inclusive`` counts
    the row itself; otherwise only rows before it."""

    kind: str
    value: Column
    inclusive: bool = True


def time_bucket(ts: Column, seconds: int) -> Column:
    """Bucket id of a timestamp: whole ``seconds``-long slices of epoch time."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("bigint")


def _aggregate(kind: str, value: Column) -> Column:
    """The window function of a running aggregate."""
    if kind == "last":
        return F.last(value, ignorenulls=True)
    return {"sum": F.sum, "max": F.max, "min": F.min}[kind](value)


def _total(kind: str, value: Column, order: Column) -> Column:
    """The same aggregate over a whole bucket, whatever order its rows come in."""
    if kind == "last":
        return F.max_by(value, F.when(value.isNotNull(), order))
    return _aggregate(kind, value)


def _combine(kind: str, earlier: Column, within: Column) -> Column:
    if kind == "sum":
        return F.coalesce(earlier, F.lit(0)) + F.coalesce(within, F.lit(0))
    if kind == "max":
        return F.greatest(earlier, within)
    if kind == "min":
        return F.least(earlier, within)
    return F.coalesce(within, earlier)


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    specs: Mapping[str, Running],
    busy_rows: int = BUSY_ROWS,
) -> DataFrame:
    """Adds one column per entry of ``specs``: the running aggregate over the
    rows of the same ``keys`` in ``order`` (``order`` must be unique within a
    key). ``bucket`` must be non-decreasing along ``order``.

    Only keys with at least ``busy_rows`` rows are cut into buckets; without keys the
    whole order is. The rows themselves are shuffled once, by (keys, bucket). Busy keys
    and bucket totals are counted from the input before that. This reads the input three
    times, so a caller that chains scans should checkpoint between them."""
    rows = df.withColumns({f"_rk_v_{name}": spec.value for name, spec in specs.items()})
    busy = F.lit(True)
    if keys:
        rows = rows.withColumn(_KEY, F.struct(*keys))
        sizes = rows.groupBy(_KEY).agg(F.count(F.lit(1)).alias("_rk_rows"))
        # At most one key in busy_rows rows, so the table stays small.
        found = sizes.where(F.col("_rk_rows") >= busy_rows).select(_KEY, F.lit(True).alias(_BUSY))
        rows = rows.join(F.broadcast(found), _KEY, "left").drop(_KEY)
        busy = F.col(_BUSY)
    rows = rows.withColumn(_SLICE, F.struct(*keys, F.when(busy, bucket).alias("_bucket")))
    place = F.struct(*order)
    totals = rows.where(busy).groupBy(_SLICE).agg(
        *[_total(spec.kind, F.col(f"_rk_v_{name}"), place).alias(f"_rk_t_{name}") for name, spec in specs.items()]
    )
    whole = F.col(_SLICE)
    before = (
        Window.partitionBy(*[whole[k] for k in keys])
        .orderBy(whole["_bucket"])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier = totals.select(
        _SLICE,
        *[_aggregate(spec.kind, F.col(f"_rk_t_{name}")).over(before).alias(f"_rk_e_{name}") for name, spec in specs.items()],
    )

    inside = Window.partitionBy(_SLICE).orderBy(*order)
    within = rows.withColumns(
        {
            f"_rk_w_{name}": _aggregate(spec.kind, F.col(f"_rk_v_{name}")).over(
                inside.rowsBetween(Window.unboundedPreceding, 0 if spec.inclusive else -1)
            )
            for name, spec in specs.items()
        }
    )
    out = within.join(earlier, _SLICE, "left").withColumns(
        {name: _combine(spec.kind, F.col(f"_rk_e_{name}"), F.col(f"_rk_w_{name}")) for name, spec in specs.items()}
    )
    return out.drop(_SLICE, _BUSY, *[f"_rk_{p}_{name}" for name in specs for p in "vwe"])


def running_count(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    name: str,
    before: DataFrame | None = None,
) -> DataFrame:
    """1-based position of each row among its key's rows in ``order``.

    ``before`` holds each key's rows counted earlier, as ``keys`` and ``name``; the count
    goes on from there. They enter the scan as one row per key ahead of all others, so a
    busy key needs no join."""
    rows = df.withColumns({"_rk_n": F.lit(1).cast("bigint"), "_rk_b": bucket, "_rk_new": F.lit(True)})
    if before is not None:
        earlier = before.select(
            *keys, F.col(name).alias("_rk_n"), F.lit(-(2**63)).alias("_rk_b"), F.lit(False).alias("_rk_new")
        )
        rows = rows.unionByName(earlier, allowMissingColumns=True)
    counted = running(rows, keys, order, F.col("_rk_b"), {name: Running("sum", F.col("_rk_n"))})
    return counted.where("_rk_new").withColumn(name, F.col(name).cast("bigint")).drop("_rk_n", "_rk_b", "_rk_new")
