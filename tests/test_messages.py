import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import BASE
from relaykit.operators import greetings
from relaykit.operators import messages as msg
from relaykit.operators.users import applied_changes, latest_user_table

# All payloads, names and times below are made up for the tests, including the
# deliberately broken payloads.

RECEIVERS = "kim lee kim ira lee kim kim ira kim lee noa".split()
LOG = [f"{5000 - 7 * i}#desk{i % 4}#{r}#note {i // 2}" for i, r in enumerate(RECEIVERS)]


def _inboxes(payloads):
    """What each receiver got, in order, worked out without Spark."""
    inboxes = {}
    for payload in payloads:
        _, _, receiver, body = payload.split("#")
        inboxes.setdefault(receiver, []).append(body)
    return inboxes


def test_counts_and_inboxes(spark, message_log):
    messages = msg.decoded_messages(message_log(LOG))
    expected = _inboxes(LOG)
    counts = {r.receiver: r.message_count for r in msg.count_by_key(messages).collect()}
    assert counts == {k: len(v) for k, v in expected.items()}
    inbox = {r.receiver: [m.message for m in r.messages] for r in msg.inbox_by_key(messages).collect()}
    assert inbox == expected


@pytest.mark.parametrize("gap", [1, 4000])
def test_running_counts(spark, message_log, gap):
    # With arrivals hours apart, a receiver's messages lie in several time slices.
    messages = msg.decoded_messages(message_log(LOG, seconds=[gap * i for i in range(len(LOG))]))
    updates = msg.count_updates(messages).orderBy("log_offset").collect()
    assert [r.running_count for r in updates] == [RECEIVERS[: i + 1].count(r) for i, r in enumerate(RECEIVERS)]


def test_pages_joined_equal_the_flat_inbox(spark, message_log):
    messages = msg.decoded_messages(message_log(LOG))
    pages = msg.inbox_pages(messages, page_size=2).orderBy("receiver", "page").collect()
    joined = {}
    for page in pages:
        joined.setdefault(page.receiver, []).extend(m.message for m in page.messages)
    assert joined == _inboxes(LOG)
    assert [(p.page, p.message_count) for p in pages if p.receiver == "kim"] == [(1, 2), (2, 2), (3, 1)]
    flat = msg.inbox_flat(messages).orderBy("receiver", "position").collect()
    assert [r.message for r in flat] == [m for _, inbox in sorted(joined.items()) for m in inbox]


def test_inbox_document_and_sizes(spark, message_log):
    messages = msg.decoded_messages(message_log(['1#a#b#say "hi"\\', "2#c#b#x\ty"]))
    doc = msg.export_inbox_json(msg.inbox_by_key(messages)).collect()[0].inbox_json
    assert doc.startswith('{"messages":[{"senderTime":1,"inboxTime":')
    sizes = msg.inbox_update_sizes(messages).orderBy("log_offset").collect()
    docs = [
        msg.export_inbox_json(msg.inbox_by_key(messages.where(F.col("log_offset") <= i))).collect()[0].inbox_json
        for i in range(2)
    ]
    assert [r.value_bytes for r in sizes] == [len(d.encode("utf-8")) for d in docs]
    assert msg.oversized_updates(messages, max_bytes=len(docs[0].encode())).count() == 1


def test_lookup_requests(spark, message_log):
    messages = msg.decoded_messages(message_log(LOG))
    requests = spark.createDataFrame(
        [(1, BASE + dt.timedelta(seconds=5), "kim"), (2, BASE + dt.timedelta(hours=1), "kim"),
         (3, BASE + dt.timedelta(hours=1), "Kim"), (4, BASE, None), (5, BASE, "")],
        "request_id bigint, requested_at timestamp, user_key string",
    )
    got = {r.request_id: (r.found, r.inbox_size, r.last_message)
           for r in greetings.lookup_inboxes(messages, requests).collect()}
    assert got == {1: (True, 3, "note 2"), 2: (True, 5, "note 4"), 3: (False, 0, None),
                   4: (False, 0, None), 5: (False, 0, None)}


USER_SCHEMA = "log_partition int, log_offset bigint, record_ts timestamp, user_key string, payload string"


def _users(spark, rows):
    return spark.createDataFrame(
        [(0, i, BASE + dt.timedelta(seconds=s), k, p) for i, (s, k, p) in enumerate(rows)], USER_SCHEMA
    )


def test_lookup_join_renders_placeholders(spark, message_log):
    names = {"ira": "Ira#$1 \\\\", "noa": "Noa#de la Cruz"}
    users = latest_user_table(applied_changes(_users(spark, [(0, k, v) for k, v in names.items()])))
    bodies = ["<user>,<user><user>", "< user > or <USER>", "none", "ends with <user>"]
    log = [f"{i}#desk#{r}#{b}" for i, (b, r) in enumerate((b, r) for b in bodies for r in ("ira", "noa", "IRA"))]
    messages = msg.decoded_messages(message_log(log), "record_key")
    got = sorted(r.text for r in greetings.greet_current(messages, users).collect())
    assert got == sorted(b.replace("<user>", n.replace("#", " ")) for b in bodies for n in names.values())


def test_changing_table_as_of(spark, message_log):
    changes = applied_changes(_users(spark, [(10, "bob", "Bob#Stone"), (20, "bob", "Bob#Hill"), (30, "bob", None)]))
    messages = msg.decoded_messages(
        message_log(["1#a#bob#<user>"] * 4, seconds=[5, 15, 20, 35])
    )
    got = {r.log_offset: r.text for r in greetings.greet_as_of(messages, changes).collect()}
    assert got == {1: "Bob Stone", 2: "Bob Hill"}
    misses = {r.log_offset: r.reason for r in greetings.greeting_misses(messages, changes).collect()}
    assert misses == {0: "no_user", 3: "deleted"}
    assert latest_user_table(changes).count() == 0


def test_running_scan_keeps_null_keys(spark):
    from relaykit.functions.ordered import running_count, time_bucket

    rows = spark.createDataFrame(
        [(None, BASE), (None, BASE + dt.timedelta(seconds=1)), ("k", BASE)], "key string, ts timestamp"
    )
    counted = running_count(rows, ["key"], ["ts"], time_bucket(F.col("ts"), 60), "n")
    assert sorted((r.key or "", r.n) for r in counted.collect()) == [("", 1), ("", 2), ("k", 1)]
