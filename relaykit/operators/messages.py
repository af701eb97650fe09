"""Per-receiver message state: counts, inboxes and their update streams.

Inputs are decoded, de-duplicated message rows with the envelope
(``log_partition``, ``log_offset``, ``record_ts``) and the fields ``ts_ms``,
``sender``, ``receiver`` and ``body``. Arrival order is ``(record_ts,
log_partition, log_offset)``; an inbox message's ``inbox_time`` is its
arrival time in epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaykit.functions.ordered import Running, running, running_count, time_bucket
from relaykit.sources.logs import ARRIVAL, distinct_records
from relaykit.operators.decode import decode_messages

# Seconds of arrival time per slice in per-key running scans. A hot key's
# rows are spread over one task per slice.
KEY_SLICE_SECONDS = 600



def decoded_messages(log: DataFrame, *extra: str) -> DataFrame:
    """Decoded, de-duplicated messages with their envelope. Decoding runs
    before the copies are dropped so that only the decoded columns shuffle."""
    cols = ["log_partition", "log_offset", "record_ts", "ts_ms", "sender", "receiver", "body"]
    return distinct_records(decode_messages(log).where("ok").select(*cols, *extra))


def inbox_item() -> Column:
    """One inbox entry: the message's own time, its arrival, sender, body."""
    return F.struct(
        F.col("ts_ms").alias("sender_time"),
        F.unix_millis(F.col("record_ts")).alias("inbox_time"),
        F.col("sender").alias("sender"),
        F.col("body").alias("message"),
    )


def count_by_key(messages: DataFrame, key: str = "receiver") -> DataFrame:
    """Messages per key over all time; map-side combined, so a hot key costs
    one row per task before the shuffle."""
    return messages.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("message_count")
    )


def inbox_by_key(messages: DataFrame, key: str = "receiver") -> DataFrame:
    """Each key's messages in arrival order, repeats kept, as one list.

    The list is one row per key by definition; ``inbox_flat`` is the form
    without a huge row for a hot key."""
    keyed = F.struct(*[F.col(c) for c in ARRIVAL], inbox_item().alias("item"))
    grouped = messages.groupBy(key).agg(F.collect_list(keyed).alias("_items"))
    return grouped.select(
        key,
        F.size("_items").cast("bigint").alias("message_count"),
        F.transform(F.array_sort("_items"), lambda x: x["item"]).alias("messages"),
    )


def inbox_flat(messages: DataFrame, key: str = "receiver") -> DataFrame:
    """One row per message with its 1-based position in its key's inbox."""
    positioned = running_count(
        messages, [key], ARRIVAL, time_bucket(F.col("record_ts"), KEY_SLICE_SECONDS), "position"
    )
    return positioned.select(
        key,
        "position",
        "log_partition",
        "log_offset",
        F.col("ts_ms").alias("sender_time"),
        F.unix_millis("record_ts").alias("inbox_time"),
        "sender",
        F.col("body").alias("message"),
    )


def inbox_changes(messages: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """The changelog of all inboxes: one entry per message under its receiver, with its
    position in the inbox and the added item as JSON. ``before`` holds the length of every
    inbox so far, as ``count_by_key``."""
    placed = running_count(
        messages.withColumn("entry", item_json()),
        ["receiver"],
        ARRIVAL,
        time_bucket(F.col("record_ts"), KEY_SLICE_SECONDS),
        "position",
        None if before is None else before.withColumnRenamed("message_count", "position"),
    )
    return placed.select("receiver", "position", *ARRIVAL, "entry")


def changed_messages(changes: DataFrame) -> DataFrame:
    """The messages that entries of ``inbox_changes`` added."""
    item = F.from_json("entry", "senderTime bigint, inboxTime bigint, sender string, message string")
    return changes.withColumn("_item", item).select(
        "receiver",
        "position",
        *ARRIVAL,
        F.col("_item.senderTime").alias("ts_ms"),
        F.col("_item.sender").alias("sender"),
        F.col("_item.message").alias("body"),
    )


def added_counts(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Two tables of ``count_by_key`` over different messages as one."""
    if before is None:
        return after
    every = before.unionByName(after).groupBy("receiver")
    return every.agg(F.sum("message_count").cast("bigint").alias("message_count"))


def inbox_pages(messages: DataFrame, page_size: int = 100) -> DataFrame:
    """Every receiver's inbox cut into numbered pages of ``page_size`` messages;
    only a receiver's last page may be shorter."""
    flat = inbox_flat(messages).withColumn("page", F.expr(f"(position - 1) div {page_size} + 1"))
    item = F.struct("position", F.struct("sender_time", "inbox_time", "sender", "message").alias("item"))
    pages = flat.groupBy("receiver", "page").agg(F.array_sort(F.collect_list(item)).alias("_items"))
    return pages.select(
        "receiver", "page", F.size("_items").alias("message_count"), F.col("_items.item").alias("messages")
    )


def count_updates(messages: DataFrame, key: str = "receiver") -> DataFrame:
    """The key's new running count after every message, as a table's
    update stream emits it with caching off."""
    counted = running_count(
        messages,
        [key],
        ARRIVAL,
        time_bucket(F.col("record_ts"), KEY_SLICE_SECONDS),
        "running_count",
    )
    return counted.select("log_partition", "log_offset", key, "running_count")


def count_as_bytes(count: Column) -> Column:
    """A count as the 8-byte big-endian long the count log stores."""
    return F.unhex(F.lpad(F.hex(count.cast("bigint")), 16, "0"))


def inbox_document(messages: Column) -> Column:
    """The stored JSON form of an inbox: ``{"messages": [{senderTime,
    inboxTime, sender, message}, ...]}``."""
    renamed = F.transform(
        messages,
        lambda m: F.struct(
            m["sender_time"].alias("senderTime"),
            m["inbox_time"].alias("inboxTime"),
            m["sender"].alias("sender"),
            m["message"].alias("message"),
        ),
    )
    return F.to_json(F.struct(renamed.alias("messages")))


def export_inbox_json(inboxes: DataFrame, key: str = "receiver") -> DataFrame:
    return inboxes.select(key, inbox_document(F.col("messages")).alias("inbox_json"))


# Bytes of the compact JSON text around the list items: {"messages":[ and ]}.
_DOC_OPEN = len('{"messages":[')
_DOC_CLOSE = len("]}")


def item_json() -> Column:
    """Compact JSON of one inbox item, as the inbox log stores it."""
    return F.to_json(
        F.struct(
            F.col("ts_ms").alias("senderTime"),
            F.unix_millis(F.col("record_ts")).alias("inboxTime"),
            F.col("sender").alias("sender"),
            F.col("body").alias("message"),
        )
    )


def inbox_update_sizes(messages: DataFrame, key: str = "receiver") -> DataFrame:
    """UTF-8 size of the inbox JSON written after every message.

    The document after ``k`` messages is the open text, the items joined by
    commas and the close text, so its size is a running sum of item sizes.
    That avoids building ``k`` documents per key, which is quadratic."""
    sized = messages.withColumn("_item_bytes", F.octet_length(item_json()).cast("bigint"))
    summed = running(
        sized,
        [key],
        ARRIVAL,
        time_bucket(F.col("record_ts"), KEY_SLICE_SECONDS),
        {
            "_bytes": Running("sum", F.col("_item_bytes")),
            "_items": Running("sum", F.lit(1).cast("bigint")),
        },
    )
    value_bytes = F.lit(_DOC_OPEN + _DOC_CLOSE - 1) + F.col("_bytes") + F.col("_items")
    return summed.select(
        "log_partition", "log_offset", key, value_bytes.cast("bigint").alias("value_bytes")
    )


def oversized_updates(messages: DataFrame, max_bytes: int = 1_048_576) -> DataFrame:
    """Inbox updates a sink with a ``max_bytes`` record limit would refuse.
    The refused update still counts toward later ones."""
    return inbox_update_sizes(messages).where(F.col("value_bytes") > max_bytes)


def sender_receiver_pairs(messages: DataFrame) -> DataFrame:
    return messages.groupBy("sender", "receiver").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("record_ts").alias("first_arrival"),
        F.max("record_ts").alias("last_arrival"),
    )


def resent_messages(messages: DataFrame) -> DataFrame:
    """(sender, receiver, body) carried by two or more distinct records."""
    grouped = messages.groupBy("sender", "receiver", "body").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("record_ts").alias("first_arrival"),
        F.max("record_ts").alias("last_arrival"),
    )
    return grouped.where(F.col("copies") >= 2)
