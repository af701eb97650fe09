"""Personalised messages and inbox lookups: joins of the message stream
with the user table and with the inbox.

* ``greet_current`` looks each receiver up in the current user
  table (a broadcast hash join when the table's size is proven small).
* ``greet_as_of`` uses the user version in force when the message arrived:
  changes and messages are merged per key in arrival order, a change first
  on equal times, and each message takes the last change before it.
* ``lookup_inboxes`` answers requests with the inbox as it stood at the
  request time, the same merge with requests in place of messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaykit.functions.ordered import Running, running, time_bucket

PLACEHOLDER = "<user>"
KEY_SLICE_SECONDS = 600


def render(body: Column, first_name: Column, last_name: Column) -> Column:
    """Every literal ``<user>`` replaced by "first last"; the replacement is
    literal text, so ``$1`` or a backslash in a name stays as it is."""
    return F.replace(body, F.lit(PLACEHOLDER), F.concat(first_name, F.lit(" "), last_name))


def greet_current(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Messages whose receiver is a live user, rendered with that user's
    current name. Messages without a live user give no row."""
    joined = messages.join(users, messages["receiver"] == users["user_key"], "inner")
    return joined.select(
        messages["log_partition"],
        messages["log_offset"],
        messages["record_key"],
        messages["receiver"],
        render(messages["body"], users["first_name"], users["last_name"]).alias("text"),
    )


_SIDE_CHANGE = 0
_SIDE_EVENT = 1
_MERGE_ORDER = ["_ts", "_side", "_a", "_b"]


def _as_of(events: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """For every event, the last change with the same key at or before it.

    ``events`` and ``changes`` carry ``key``, ``_ts``, ``_a`` and ``_b``
    (the tie-breakers of their own order); changes carry ``_version``."""
    merged = events.withColumn("_side", F.lit(_SIDE_EVENT)).unionByName(
        changes.withColumn("_side", F.lit(_SIDE_CHANGE)), allowMissingColumns=True
    )
    scanned = running(
        merged,
        [key],
        _MERGE_ORDER,
        time_bucket(F.col("_ts"), KEY_SLICE_SECONDS),
        {"_in_force": Running("last", F.col("_version"))},
    )
    return scanned.where(F.col("_side") == _SIDE_EVENT)


def _change_side(changes: DataFrame) -> DataFrame:
    return changes.select(
        F.col("user_key").alias("receiver"),
        F.col("record_ts").alias("_ts"),
        F.col("log_partition").cast("bigint").alias("_a"),
        F.col("log_offset").alias("_b"),
        F.struct("is_delete", "first_name", "last_name").alias("_version"),
    )


def versions_in_force(messages: DataFrame, changes: DataFrame) -> DataFrame:
    """Each message with the receiver's user version in force at its
    arrival (``_in_force``; null if none)."""
    events = messages.select(
        "*",
        F.col("record_ts").alias("_ts"),
        F.col("log_partition").cast("bigint").alias("_a"),
        F.col("log_offset").alias("_b"),
    )
    return _as_of(events, _change_side(changes), "receiver")


def greet_as_of(messages: DataFrame, changes: DataFrame) -> DataFrame:
    """Messages rendered with the name in force when they arrived; none if
    the receiver had no live user then."""
    scanned = versions_in_force(messages, changes)
    live = scanned.where(F.col("_in_force").isNotNull() & ~F.col("_in_force.is_delete"))
    return live.select(
        "log_partition",
        "log_offset",
        "receiver",
        render(
            F.col("body"), F.col("_in_force.first_name"), F.col("_in_force.last_name")
        ).alias("text"),
    )


def greeting_misses(messages: DataFrame, changes: DataFrame) -> DataFrame:
    """Messages ``greet_as_of`` drops, with the reason: ``no_user`` when the
    receiver never had a user before the message, ``deleted`` when its user
    was deleted."""
    scanned = versions_in_force(messages, changes)
    reason = F.when(F.col("_in_force").isNull(), F.lit("no_user")).when(
        F.col("_in_force.is_delete"), F.lit("deleted")
    )
    return scanned.select("log_partition", "log_offset", "receiver", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def lookup_inboxes(messages: DataFrame, requests: DataFrame) -> DataFrame:
    """Answers each request with the requested inbox as of its time: the
    messages with ``record_ts <= requested_at`` (a message first on equal
    times). Null or empty keys never match."""
    valid = F.col("user_key").isNotNull() & (F.col("user_key") != "")
    asks = requests.where(valid).select(
        "request_id",
        F.col("user_key").alias("receiver"),
        F.col("requested_at").alias("_ts"),
        F.lit(0).cast("bigint").alias("_a"),
        F.col("request_id").alias("_b"),
    )
    inbox = messages.select(
        "receiver",
        F.col("record_ts").alias("_ts"),
        F.col("log_partition").cast("bigint").alias("_a"),
        F.col("log_offset").alias("_b"),
        F.lit(1).cast("bigint").alias("_one"),
        F.struct(F.col("sender"), F.col("body").alias("message")).alias("_last"),
    )
    merged = asks.withColumn("_side", F.lit(1)).unionByName(
        inbox.withColumn("_side", F.lit(0)), allowMissingColumns=True
    )
    scanned = running(
        merged,
        ["receiver"],
        _MERGE_ORDER,
        time_bucket(F.col("_ts"), KEY_SLICE_SECONDS),
        {"_size": Running("sum", F.col("_one")), "_latest": Running("last", F.col("_last"))},
    ).where(F.col("_side") == 1)
    answered = scanned.select(
        "request_id",
        F.col("receiver").alias("user_key"),
        F.coalesce(F.col("_size"), F.lit(0)).cast("bigint").alias("inbox_size"),
        F.col("_latest.sender").alias("last_sender"),
        F.col("_latest.message").alias("last_message"),
    )
    unmatched = requests.where(~valid | F.col("user_key").isNull()).select(
        "request_id",
        "user_key",
        F.lit(0).cast("bigint").alias("inbox_size"),
        F.lit(None).cast("string").alias("last_sender"),
        F.lit(None).cast("string").alias("last_message"),
    )
    out = answered.unionByName(unmatched)
    return out.select(
        "request_id",
        "user_key",
        (F.col("inbox_size") > 0).alias("found"),
        "inbox_size",
        "last_sender",
        "last_message",
    )
