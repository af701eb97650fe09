"""The continuous jobs: a log folder in, checkpointed outputs out.

Every job reads its input as a stream of segment files and keeps its
checkpoints and outputs below one ``root`` folder. Calling a job again
with the same root resumes from the checkpoint: files already processed are
skipped, state is restored, and outputs are neither lost nor repeated. Each
call processes what is available and returns, which suits scheduled runs;
the same writers run continuously with a processing-time trigger.

The transformations are the batch operators of ``relaykit.operators``. State that spans
micro-batches is a table that every batch replaces, or is kept by the processors of
``relaykit.streaming.state``. Segments must appear in arrival order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaykit.functions.ordered import time_bucket
from relaykit.operators import decode as dec
from relaykit.operators import messages as msg
from relaykit.operators.greetings import greet_as_of, greet_current
from relaykit.operators.quality import quarantined
from relaykit.operators.users import CHANGE_COLS, latest_values
from relaykit.operators.windows import DAY_MS, with_event_time
from relaykit.plans.runs import Run
from relaykit.plans.text import words
from relaykit.sources.logs import ARRIVAL, RECORD
from relaykit.streaming import state
from relaykit.streaming.sinks import (
    CompactedTable,
    append_files,
    commit_batches,
    log_stream,
    run_available,
    use_rocksdb_state,
)


def _paths(root: str, name: str) -> tuple[str, str]:
    return os.path.join(root, name), os.path.join(root, "_checkpoints", name)


def _routed_quarantine(decoded: DataFrame, source: str, stage: str) -> DataFrame:
    return decoded.where(~F.col("ok")).select(
        F.lit(source).alias("source"),
        "log_partition",
        "log_offset",
        F.col("payload").alias("raw"),
        F.lit(stage).alias("stage"),
        F.col("error").alias("reason"),
    )


def _quarantine_query(decoded: DataFrame, root: str, source: str, stage: str):
    out, ckpt = _paths(root, "quarantine")
    rejected = _routed_quarantine(decoded, source, stage).dropDuplicates(RECORD)
    return run_available(decoded.sparkSession, append_files(rejected, out, ckpt))


# Word splitting ---------------------------------------------------------------------------


def split_words_stream(spark: SparkSession, lines: str, root: str) -> dict:
    """Words of every line record, appended to ``root/words``; the number
    of rows passed per batch is an observed metric (``lines``)."""
    stream = log_stream(spark, lines, "line_log").dropDuplicates(RECORD)
    observed = stream.observe("lines", F.count(F.lit(1)).alias("rows"))
    out, ckpt = _paths(root, "words")
    query = run_available(spark, append_files(words(observed), out, ckpt))
    progress = query.recentProgress
    return {"batches": len(progress), "observed": [p.observedMetrics for p in progress]}


_MESSAGE = ["log_partition", "log_offset", "record_ts", "record_key", "ts_ms", "sender", "receiver", "body"]


def _messages(log: DataFrame) -> DataFrame:
    """The decoded log. Only records that do not decode keep their payload."""
    decoded = dec.decode_messages(log)
    failed = F.when(~F.col("ok"), F.col("payload")).alias("payload")
    return decoded.select(*_MESSAGE, "ok", failed, "error")


def _decoded_messages(spark: SparkSession, messages: str, *columns: str) -> DataFrame:
    """Some columns of every record, once. The ids of those seen are kept in keyed state on disk."""
    use_rocksdb_state(spark)
    decoded = _messages(log_stream(spark, messages, "message_log"))
    return decoded.select(*RECORD, *columns).dropDuplicates(RECORD)


# Message archive ---------------------------------------------------------------------------


def archive_messages_stream(spark: SparkSession, messages: str, root: str) -> None:
    """Decoded messages appended to the archive below ``root``, undecodable records to its
    quarantine. Both are committed together, per batch."""

    def add(run: Run, batch: DataFrame) -> None:
        run.write("quarantine", quarantined(batch.where(~F.col("ok")), "message_log", "decode"))

    commit_batches(log_stream(spark, messages, "message_log"), root, "archive", add, decode=_messages)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    records = Run(spark, "archive", os.path.join(root, "archive")).log("records")
    return records.where("ok").select(
        "log_partition", "log_offset", "record_ts", "ts_ms", "sender", "receiver", "body"
    )


# Receiver counts and inboxes ---------------------------------------------------------------


def count_receivers_stream(spark: SparkSession, messages: str, root: str) -> CompactedTable:
    """Running message counts per receiver into a compacted table; counts
    are also kept as the 8-byte big-endian values of the count log."""
    decoded = _decoded_messages(spark, messages, "receiver", "ok", "payload", "error")
    _quarantine_query(decoded, root, "message_log", "decode")
    counts = msg.count_by_key(decoded.where("ok")).withColumn(
        "value", msg.count_as_bytes(F.col("message_count"))
    )
    table = CompactedTable(os.path.join(root, "counts"), ["receiver"])
    run_available(spark, table.sink(counts, os.path.join(root, "_checkpoints", "counts")))
    return table


#: Seconds of arrival time whose messages to one receiver make one entry of the changelog.
PAGE_SECONDS = 3600


def inbox_stream(spark: SparkSession, messages: str, root: str) -> DataFrame:
    """The changelog of all inboxes, keyed by receiver: what every batch added, stored as
    JSON ``{messages: [...]}`` in pages of an hour. An inbox is its pages in order, so no
    update repeats what was stored before and none has to hold a whole inbox."""

    def add(run: Run, batch: DataFrame) -> None:
        place = F.struct(*ARRIVAL)
        page = F.array_sort(F.collect_list(F.struct(place.alias("at"), msg.inbox_item().alias("item"))))
        hour = time_bucket(F.col("record_ts"), PAGE_SECONDS)
        pages = batch.where("ok").groupBy("receiver", hour.alias("_hour")).agg(page.alias("_page"))
        value = msg.inbox_document(F.col("_page.item")).alias("value")
        run.write("changes", pages.select("receiver", F.col("_page")[0]["at"].alias("first"), value))
        run.write("quarantine", quarantined(batch.where(~F.col("ok")), "message_log", "decode"))

    log = log_stream(spark, messages, "message_log")
    return commit_batches(log, root, "inboxes", add, decode=_messages).log("changes")


def inbox_table(changes: DataFrame) -> DataFrame:
    """The queryable inbox table rebuilt from the JSON changelog."""
    schema = "struct<messages:array<struct<senderTime:bigint,inboxTime:bigint,sender:string,message:string>>>"
    items = F.transform(
        F.from_json("value", schema)["messages"],
        lambda m: F.struct(
            m["senderTime"].alias("sender_time"),
            m["inboxTime"].alias("inbox_time"),
            m["sender"].alias("sender"),
            m["message"].alias("message"),
        ),
    )
    pages = changes.select("receiver", F.struct("first", items.alias("items")).alias("_page"))
    inboxes = pages.groupBy("receiver").agg(F.array_sort(F.collect_list("_page")).alias("_pages"))
    return inboxes.select("receiver", F.flatten("_pages.items").alias("messages")).select(
        "receiver", F.size("messages").cast("bigint").alias("message_count"), "messages"
    )


# Hopping windows ---------------------------------------------------------------------------


def hopping_watermark_stream(spark: SparkSession, messages: str, root: str) -> CompactedTable:
    """Message counts in three-day windows advancing daily on event time, with a zero-delay
    watermark, in update mode. Windows behind the watermark are dropped from
    state; late messages for them are ignored."""
    events = with_event_time(_decoded_messages(spark, messages, "receiver", "ts_ms", "ok").where("ok"))
    timed = events.withColumn("event_ts", F.timestamp_millis("event_ms")).withWatermark("event_ts", "0 seconds")
    window = F.window("event_ts", f"{3 * DAY_MS // 1000} seconds", f"{DAY_MS // 1000} seconds")
    updates = timed.groupBy("receiver", window).agg(F.count("*").alias("message_count")).select(
        "receiver",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "message_count",
    )
    table = CompactedTable(os.path.join(root, "windows"), ["receiver", "window_start"])
    run_available(spark, table.sink(updates, os.path.join(root, "_checkpoints", "windows")))
    return table


# Latest user table -------------------------------------------------------------------------


def _apply_changes(run: Run, changes: DataFrame) -> DataFrame:
    """Brings the job's ``users`` up to date: one row per live key, and none for a key once
    it is deleted. Returns the changes together with the users as they were before."""
    before = run.state("users")
    known = changes if before is None else changes.unionByName(before)
    run.write("users", latest_values(known).where(~F.col("is_delete")))
    return known


def latest_users_stream(spark: SparkSession, changes: str, root: str) -> DataFrame:
    """The current user table, which every batch of changes replaces."""

    def apply(run: Run, batch: DataFrame) -> None:
        _apply_changes(run, batch.where("ok").select(*CHANGE_COLS))
        run.write("quarantine", quarantined(batch.where(~F.col("ok")), "user_changelog", "decode"))

    commit_batches(log_stream(spark, changes, "user_changelog"), root, "users", apply, decode=dec.decode_users)
    return live_users(spark, root)


def live_users(spark: SparkSession, root: str) -> DataFrame:
    """The table that ``latest_users_stream`` keeps below ``root``."""
    users = Run(spark, "users", os.path.join(root, "users")).state("users")
    return users.select("user_key", "first_name", "last_name", F.col("record_ts").alias("updated_at"))


# Trades ------------------------------------------------------------------------------------


def trade_events_stream(spark: SparkSession, trades: str, root: str) -> None:
    """Legs, quota alerts and quarantined lines through one file sink
    partitioned by route, so each batch commits all three together. Sales
    per seller and day are counted in keyed state."""
    use_rocksdb_state(spark)
    decoded = dec.decode_trades(log_stream(spark, trades, "trade_log")).dropDuplicates(RECORD)
    good = decoded.where("ok")
    numbered = good.select(
        "seller", "trade_day", "log_partition", "log_offset", "record_ts"
    ).groupBy("seller", "trade_day").transformWithStateInPandas(
        statefulProcessor=state.SaleCounter(),
        outputStructType=state.SALE_OUTPUT,
        outputMode="Append",
        timeMode="None",
    )
    alerts = numbered.where(F.col("sale_no") > 2).select(
        "log_partition",
        "log_offset",
        F.lit(2).alias("position"),
        F.lit("alerts").alias("route"),
        F.col("seller").alias("event_key"),
        F.lit("nonvoluntary-operation").alias("type"),
        F.lit(None).cast("string").alias("side"),
        F.lit(None).cast("string").alias("stock"),
        F.lit(None).cast("int").alias("number"),
        F.lit("sell").alias("operation"),
        F.lit(None).cast("string").alias("raw"),
    )
    legs = good.select(
        "log_partition",
        "log_offset",
        F.posexplode(
            F.array(
                F.struct(F.col("buyer").alias("k"), F.lit("buy").alias("side")),
                F.struct(F.col("seller").alias("k"), F.lit("sell").alias("side")),
            )
        ).alias("position", "_l"),
        "stock",
        "number",
    ).select(
        "log_partition",
        "log_offset",
        "position",
        F.lit("legs").alias("route"),
        F.col("_l.k").alias("event_key"),
        F.lit("business-transaction").alias("type"),
        F.col("_l.side").alias("side"),
        "stock",
        "number",
        F.lit(None).cast("string").alias("operation"),
        F.lit(None).cast("string").alias("raw"),
    )
    bad = decoded.where(~F.col("ok")).select(
        "log_partition",
        "log_offset",
        F.lit(-1).alias("position"),
        F.lit("quarantine").alias("route"),
        F.lit(None).cast("string").alias("event_key"),
        F.lit(None).cast("string").alias("type"),
        F.lit(None).cast("string").alias("side"),
        F.lit(None).cast("string").alias("stock"),
        F.lit(None).cast("int").alias("number"),
        F.col("error").alias("operation"),
        F.col("payload").alias("raw"),
    )
    out, ckpt = _paths(root, "events")
    routed = legs.unionByName(alerts).unionByName(bad)
    run_available(spark, append_files(routed, out, ckpt, partition_by=["route"]))


def read_trade_events(spark: SparkSession, root: str) -> DataFrame:
    events = spark.read.parquet(os.path.join(root, "events"))
    return events.where(F.col("route") != "quarantine").select(
        "log_partition", "log_offset", "position", "route", "event_key", "type", "side",
        "stock", "number", "operation",
    )


def trade_legs_stream(spark: SparkSession, trades: str, root: str) -> None:
    """Both legs of every line as JSON keyed by user, and quarantined lines,
    in one exactly-once file sink: a line's legs commit together."""
    decoded = dec.decode_trades(log_stream(spark, trades, "trade_log")).dropDuplicates(RECORD)
    from relaykit.operators.trades import trade_legs

    legs = trade_legs(decoded.where("ok")).select(
        F.lit("legs").alias("route"),
        "log_partition",
        "log_offset",
        "position",
        "leg_key",
        "type",
        "user",
        "stock",
        "number",
        F.to_json(F.struct("type", "user", "stock", "number")).alias("value"),
        F.lit(None).cast("string").alias("raw"),
    )
    bad = decoded.where(~F.col("ok")).select(
        F.lit("quarantine").alias("route"),
        "log_partition",
        "log_offset",
        F.lit(-1).alias("position"),
        *[F.lit(None).cast(t).alias(c) for c, t in
          [("leg_key", "string"), ("type", "string"), ("user", "string"), ("stock", "string"),
           ("number", "int"), ("value", "string")]],
        F.col("payload").alias("raw"),
    )
    out, ckpt = _paths(root, "legs")
    run_available(spark, append_files(legs.unionByName(bad), out, ckpt, partition_by=["route"]))


def read_trade_legs(spark: SparkSession, root: str) -> DataFrame:
    legs = spark.read.parquet(os.path.join(root, "legs"))
    return legs.where(F.col("route") == "legs").select(
        "log_partition", "log_offset", "position", "leg_key", "type", "user", "stock", "number"
    )


# Steps -------------------------------------------------------------------------------------


def reorder_steps_stream(
    spark: SparkSession, steps: str, root: str, idle_seconds: int = 30
) -> None:
    """Steps re-sorted in threes per process in keyed state. Idle buffers
    are discarded on arrival gaps."""
    use_rocksdb_state(spark)
    decoded = dec.decode_steps(log_stream(spark, steps, "step_log")).dropDuplicates(RECORD)
    unprocessable = decoded.where("ok").where(F.col("ord").isNull() | F.col("process_id").isNull())
    bad = decoded.where(~F.col("ok")).unionByName(unprocessable).select(
        "log_partition", "log_offset", F.col("payload").alias("raw"),
        F.coalesce("error", F.lit("null order or processId")).alias("reason"),
    )
    out_q, ckpt_q = _paths(root, "quarantine")
    run_available(spark, append_files(bad, out_q, ckpt_q))
    valid = decoded.where(F.col("ok") & F.col("ord").isNotNull() & F.col("process_id").isNotNull())
    sorted_steps = valid.select(
        "process_id", "log_partition", "log_offset", "record_ts", "ord"
    ).groupBy("process_id").transformWithStateInPandas(
        statefulProcessor=state.StepBuffer(idle_seconds * 1000, 3),
        outputStructType=state.STEP_OUTPUT,
        outputMode="Append",
        timeMode="None",
    )
    out, ckpt = _paths(root, "sorted")
    run_available(spark, append_files(sorted_steps, out, ckpt))


# Greetings ---------------------------------------------------------------------------------


def greetings_reload_stream(spark: SparkSession, messages: str, users_root: str, root: str) -> DataFrame:
    """Personalises each batch of messages against the user table as it
    stands when the batch runs: the table that ``latest_users_stream`` keeps under
    ``users_root`` is re-read per batch, so updates reach the next batch. Spark copies it
    to every task when it measures small."""

    def needed(records: DataFrame) -> DataFrame:
        return _messages(records).select(*RECORD, "record_key", "receiver", "body", "ok")

    def personalise(run: Run, batch: DataFrame) -> None:
        run.write("greetings", greet_current(batch.where("ok"), live_users(batch.sparkSession, users_root)))

    log = log_stream(spark, messages, "message_log")
    return commit_batches(log, root, "greetings", personalise, decode=needed).log("greetings")


def greetings_versioned_stream(spark: SparkSession, messages: str, changes: str, root: str) -> DataFrame:
    """Messages and user changes, both as streams; each message takes the version in force
    at its arrival. The versions in force at the end of a batch are kept for the next."""
    sent = _messages(log_stream(spark, messages, "message_log")).where("ok").drop("record_key", "payload", "error", "ok")
    changed = dec.decode_users(log_stream(spark, changes, "user_changelog")).where("ok").select(*CHANGE_COLS)
    merged = sent.withColumn("sent", F.lit(True)).unionByName(
        changed.withColumn("sent", F.lit(False)), allowMissingColumns=True
    )

    def greet(run: Run, batch: DataFrame) -> None:
        known = _apply_changes(run, batch.where(~F.col("sent")).select(*CHANGE_COLS))
        arrived = batch.where("sent").select(*RECORD, "record_ts", "receiver", "body")
        run.write("greetings", greet_as_of(arrived, known))

    return commit_batches(merged, root, "greetings", greet, ["sent", *RECORD]).log("greetings")
