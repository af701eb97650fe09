"""The user changelog as tables: applied changes, the latest table, its
compaction and the version history.

A change with a null payload deletes its key (a tombstone). A change whose
payload does not decode is skipped and leaves the previous value in force.
Changes apply per key in arrival order ``(record_ts, log_partition,
log_offset)``. Keys compare exactly, so look-alike keys are separate users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaykit.functions.ordered import Running, running, time_bucket
from relaykit.operators.decode import decode_users
from relaykit.sources.logs import ARRIVAL, distinct_records

KEY_SLICE_SECONDS = 3600

CHANGE_COLS = [
    "user_key",
    "log_partition",
    "log_offset",
    "record_ts",
    "is_delete",
    "first_name",
    "last_name",
]


def applied_changes(user_changelog: DataFrame) -> DataFrame:
    """Decoded, de-duplicated changes that take effect (sets and deletes)."""
    return distinct_records(decode_users(user_changelog).where("ok").select(*CHANGE_COLS))


def _arrival_struct():
    return F.struct(*[F.col(c) for c in ARRIVAL])


def latest_values(changes: DataFrame) -> DataFrame:
    """The last applied change per key, deletes included. ``max_by`` is a
    map-side-combined aggregate, so a busy key costs one row per task."""
    last = F.max_by(F.struct(*[F.col(c) for c in CHANGE_COLS[1:]]), _arrival_struct())
    return changes.groupBy("user_key").agg(last.alias("_last")).select("user_key", "_last.*")


def latest_user_table(changes: DataFrame) -> DataFrame:
    """The current user table: one row per live key."""
    return (
        latest_values(changes)
        .where(~F.col("is_delete"))
        .select("user_key", "first_name", "last_name", F.col("record_ts").alias("updated_at"))
    )


def compact_changelog(user_changelog: DataFrame) -> DataFrame:
    """Log compaction: the last record per key, raw and undecoded; keys whose
    last record is a tombstone disappear. An empty payload is not one."""
    records = distinct_records(user_changelog)
    last = F.max_by(
        F.struct("log_partition", "log_offset", "record_ts", "payload"), _arrival_struct()
    )
    return (
        records.groupBy("user_key")
        .agg(last.alias("_last"))
        .select("user_key", "_last.*")
        .where(F.col("payload").isNotNull())
    )


def user_versions(changes: DataFrame) -> DataFrame:
    """Slowly changing history: one row per version of a key's name.

    A version starts at a set whose names differ from the state just before
    it (a set after a delete always starts one); identical repeats extend it.
    It ends at the next change that starts a version or deletes. The previous
    state, the version number and the end are running scans over the key's
    changes, cut in time slices so a busy key is not one task. Checkpoints
    between the scans keep each from repeating the ones before it."""
    state = F.struct("is_delete", "first_name", "last_name")
    bucket = time_bucket(F.col("record_ts"), KEY_SLICE_SECONDS)
    with_prev = running(
        changes, ["user_key"], ARRIVAL, bucket, {"_prev": Running("last", state, inclusive=False)}
    )
    starts = ~F.col("is_delete") & (
        F.col("_prev").isNull()
        | F.col("_prev.is_delete")
        | ~F.col("_prev.first_name").eqNullSafe(F.col("first_name"))
        | ~F.col("_prev.last_name").eqNullSafe(F.col("last_name"))
    )
    flagged = with_prev.withColumn("_start", starts).where(F.col("_start") | F.col("is_delete")).checkpoint()

    # Boundaries in reverse arrival order: the next boundary's time is the
    # running last of the boundary times seen so far in that order.
    reverse = flagged.withColumns(
        {
            "_r_ts": -F.unix_micros("record_ts"),
            "_r_part": -F.col("log_partition"),
            "_r_off": -F.col("log_offset"),
        }
    )
    with_next = running(
        reverse,
        ["user_key"],
        ["_r_ts", "_r_part", "_r_off"],
        -time_bucket(F.col("record_ts"), KEY_SLICE_SECONDS),
        {"valid_to": Running("last", F.col("record_ts"), inclusive=False)},
    ).checkpoint()
    numbered = running(
        with_next,
        ["user_key"],
        ARRIVAL,
        bucket,
        {"version_no": Running("sum", F.col("_start").cast("int"))},
    )
    return numbered.where("_start").select(
        "user_key",
        F.col("version_no").cast("int").alias("version_no"),
        "first_name",
        "last_name",
        F.col("record_ts").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def lookalike_keys(user_changelog: DataFrame) -> DataFrame:
    """Distinct keys that share a normalised form (trimmed of surrounding
    white space, lower-cased) with another distinct key."""
    keys = user_changelog.select("user_key").where(F.col("user_key").isNotNull()).distinct()
    normed = keys.withColumn(
        "norm_key", F.lower(F.regexp_replace("user_key", r"\A\s+|\s+\z", ""))
    )
    sizes = normed.groupBy("norm_key").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        normed.join(sizes.where(F.col("group_size") > 1), "norm_key")
        .select("norm_key", "user_key", "group_size")
    )
