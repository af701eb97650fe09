"""Message-log jobs: each function takes a session and the folder holding
the exported tables, and returns the job's result as a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relaykit.operators import decode as dec
from relaykit.operators import graph, learning, messages as msg, sketches, windows
from relaykit.operators.greetings import lookup_inboxes
from relaykit.operators.quality import quarantined
from relaykit.plans import outputs
from relaykit.plans.runs import Run
from relaykit.session import use_utc
from relaykit.sources.logs import distinct_records, read_table, replay_log


def _messages(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    use_utc(spark)
    return msg.decoded_messages(read_table(spark, data_dir, "message_log"), *extra)


def replay_log_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message log once per record, with its arrival sequence number."""
    use_utc(spark)
    return replay_log(spark, data_dir, "message_log")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct message record, decoded or marked with its error."""
    use_utc(spark)
    log = read_table(spark, data_dir, "message_log")
    cols = ["log_partition", "log_offset", "record_key", "ok", *dec.MESSAGE_FIELDS, "error"]
    return distinct_records(dec.decode_messages(log).select(*cols))


def export_messages_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages back to ``#``-delimited wire lines, written as UTF-8
    text to the job's output folder."""
    lines = outputs.replace(spark, "export_messages_delimited", dec.export_delimited(_messages(spark, data_dir)))
    outputs.write_text(spark, "export_messages_delimited", lines, "line")
    return lines


_MESSAGE = ["log_partition", "log_offset", "record_ts", "ts_ms", "sender", "receiver", "body"]


def new_messages(
    run: Run, data_dir: str, until: dt.datetime | None, *extra: str
) -> tuple[DataFrame, DataFrame]:
    """The records that no earlier run has read: messages, and quarantine rows of those
    that do not decode. They are decoded once and kept for the steps that follow."""
    records = dec.decode_messages(run.unread(data_dir, "message_log", until))
    failed = F.when(~F.col("ok"), F.col("payload")).alias("payload")
    records = run.kept(distinct_records(records.select(*_MESSAGE, *extra, "ok", failed, "error")))
    good = records.where("ok").select(*_MESSAGE, *extra)
    return good, quarantined(records.where(~F.col("ok")), "message_log", "decode")


def receiver_counts(
    spark: SparkSession, data_dir: str, root: str | None = None, until: dt.datetime | None = None
) -> DataFrame:
    """Decoded messages per receiver over all time; records that do not decode go to
    quarantine. Called again with the same ``root`` the job adds what has arrived since."""
    run = Run(spark, "receiver_counts", root)
    messages, rejected = new_messages(run, data_dir, until)
    if run.has_work:
        run.write("counts", msg.added_counts(run.state("counts"), msg.count_by_key(messages)))
        run.write("quarantine", rejected)
        run.commit()
    return run.state("counts")


#: Folders of the inbox changelog, by a hash of the receiver.
INBOX_BUCKETS = 64
#: Entries of one receiver that are sorted and written together.
INBOX_STRETCH = 100_000


def _bucket(receiver: Column) -> Column:
    return F.pmod(F.xxhash64(receiver), F.lit(INBOX_BUCKETS)).cast("int")


def inbox_changelog(
    spark: SparkSession, data_dir: str, root: str | None = None, until: dt.datetime | None = None
) -> DataFrame:
    """Brings the stored inbox changelog up to date and returns it: one entry per message
    with its receiver, its position in the inbox and the added item as JSON.

    A receiver's entries lie in one folder, sorted by position, so a question about one
    inbox reads little else. Long inboxes are written by several tasks."""
    run = Run(spark, "inbox_changelog", root)
    messages, rejected = new_messages(run, data_dir, until)
    if run.has_work:
        lengths = run.state("lengths")
        changes = msg.inbox_changes(messages, lengths).withColumn("bucket", _bucket(F.col("receiver")))
        stretch = F.expr(f"position div {INBOX_STRETCH}")
        placed = changes.repartition("bucket", stretch).sortWithinPartitions("bucket", "receiver", "position")
        run.write("changes", placed, ["bucket"])
        run.write("lengths", msg.added_counts(lengths, msg.count_by_key(messages)))
        run.write("quarantine", rejected)
        run.commit()
    return run.log("changes")


def receiver_inbox_at(
    spark: SparkSession,
    data_dir: str,
    receiver: str = "helpdesk",
    as_of: dt.datetime = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc),
    root: str | None = None,
) -> DataFrame:
    """One receiver's inbox as it stood at a time, from the stored changelog alone."""
    own = F.col("receiver") == receiver
    changes = inbox_changelog(spark, data_dir, root).where(own & (F.col("bucket") == _bucket(F.lit(receiver))))
    return msg.changed_messages(changes.where(F.col("record_ts") <= F.lit(as_of))).select(
        "position",
        "log_partition",
        "log_offset",
        F.col("ts_ms").alias("sender_time"),
        F.unix_millis("record_ts").alias("inbox_time"),
        "sender",
        F.col("body").alias("message"),
    )


def receiver_inboxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each receiver's inbox: its messages in arrival order."""
    return msg.inbox_by_key(_messages(spark, data_dir))


def inbox_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.inbox_flat(_messages(spark, data_dir))


def _set_aside(spark: SparkSession, data_dir: str, job: str, late: bool = False) -> None:
    """Writes the records that a job cannot use to its quarantine table; with
    ``late`` also those whose event time is after the last usable year."""
    decoded = dec.decode_messages(read_table(spark, data_dir, "message_log"))
    after = F.coalesce(F.col("ts_ms") > windows.LAST_EVENT_MS, F.lit(False)) & F.lit(late)
    bad = decoded.where(~F.col("ok") | after).select(
        "log_partition", "log_offset", F.col("payload").alias("raw"),
        F.coalesce("error", F.lit("event time out of range")).alias("reason"),
    )
    outputs.replace(spark, job, distinct_records(bad), "quarantine")


def hopping_inbox_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-day inboxes under the zero-grace rule, one row per window and message,
    written to the job's table; unusable records go to its quarantine."""
    messages = _messages(spark, data_dir)
    _set_aside(spark, data_dir, "hopping_inbox_flat", late=True)
    return outputs.replace(spark, "hopping_inbox_flat", windows.hopping_inbox_flat(messages))


def inbox_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inboxes in pages of 100 messages. Each page is also stored as a JSON
    document under its receiver and number."""
    pages = msg.inbox_pages(_messages(spark, data_dir))
    _set_aside(spark, data_dir, "inbox_pages")
    stored = outputs.replace(spark, "inbox_pages", pages)
    documents = stored.select("receiver", "page", msg.inbox_document(F.col("messages")).alias("document"))
    outputs.replace(spark, "inbox_pages", documents, "documents")
    return stored


def count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every receiver's new count after each message, written with the count in the
    8-byte form that the count log stores."""
    updates = msg.count_updates(_messages(spark, data_dir))
    record = msg.count_as_bytes(F.col("running_count"))
    return outputs.replace(spark, "count_updates", updates.withColumn("record", record)).drop("record")


def export_inbox_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.export_inbox_json(msg.inbox_by_key(_messages(spark, data_dir)))


def oversized_inbox_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbox updates over the sink's 1 MiB record limit, written to their
    quarantine table."""
    refused = msg.oversized_updates(_messages(spark, data_dir))
    return outputs.replace(spark, "oversized_inbox_quarantine", refused, "quarantine")


def sender_receiver_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.sender_receiver_pairs(_messages(spark, data_dir))


def resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.resent_messages(_messages(spark, data_dir))


def receiver_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.daily_counts(_messages(spark, data_dir))


def hopping_inbox_zero_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-day inboxes advancing daily, under the zero-grace rule."""
    return windows.hopping_inbox(_messages(spark, data_dir), zero_grace=True)


def hopping_inbox_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-day inboxes advancing daily, every message in all its windows."""
    return windows.hopping_inbox(_messages(spark, data_dir), zero_grace=False)


def late_window_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.late_window_drops(_messages(spark, data_dir))


def inbox_lookups(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each lookup request answered with the inbox as of its time, from the stored
    changelog. A job with a ``root`` first adds the messages that have arrived since."""
    requests = read_table(spark, data_dir, "lookup_requests")
    return lookup_inboxes(msg.changed_messages(inbox_changelog(spark, data_dir, root)), requests)


def approx_distinct_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.distinct_senders(_messages(spark, data_dir))


def approx_top_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.top_receivers(_messages(spark, data_dir))


def approx_body_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.body_length_quantiles(_messages(spark, data_dir))


def _message_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    # Nodes and edges both come from the decoded pairs; decode them once.
    messages = _messages(spark, data_dir).select("sender", "receiver").checkpoint(eager=True)
    nodes = (
        messages.select(F.explode(F.array("sender", "receiver")).alias("user"))
        .where(F.col("user") != "")
        .distinct()
    )
    return nodes, messages


def message_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes, messages = _message_graph(spark, data_dir)
    edges = graph.undirected_edges(messages, "sender", "receiver")
    return graph.connected_components(nodes, edges)


def receiver_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank over the sender-to-receiver graph weighted by message count."""
    nodes, messages = _message_graph(spark, data_dir)
    weighted = (
        messages.where(
            (F.col("sender") != "") & (F.col("receiver") != "") & (F.col("sender") != F.col("receiver"))
        )
        .groupBy(F.col("sender").alias("src"), F.col("receiver").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )
    return graph.pagerank(nodes, weighted)


def spam_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains on the message reports, then scores every decoded message."""
    messages = _messages(spark, data_dir)
    reports = read_table(spark, data_dir, "message_reports")
    model = learning.train_spam_model(messages, reports)
    return outputs.replace(spark, "spam_score", learning.score_messages(model, messages), "scores")
