"""Streaming jobs on small made-up logs that arrive in parts."""

import json

import pytest
from builders import LOG_SCHEMA, log_rows

from relaykit.streaming import jobs
from relaykit.streaming.sinks import commit_batches, log_stream

USER_SCHEMA = LOG_SCHEMA.replace("record_key", "user_key")
MESSAGES = [f"{i}#ann#{'bo' if i % 3 else 'cy'}#text {i} <user>" for i in range(12)] + ["broken"]


@pytest.fixture()
def arrive(spark, tmp_path):
    """Adds rows to a log folder, in two files."""

    def write(name, rows, schema=LOG_SCHEMA):
        folder = str(tmp_path / name)
        spark.createDataFrame(rows, schema).repartition(2).write.mode("append").parquet(folder)
        return folder

    return write


def test_inbox_changelog_stores_every_message_once(spark, tmp_path, arrive):
    rows = log_rows(MESSAGES, [i * 900 for i in range(len(MESSAGES))])
    for part in (rows[:6], rows[5:]):
        changes = jobs.inbox_stream(spark, arrive("messages", part), str(tmp_path / "job"))
    stored = [m["message"] for r in changes.collect() for m in json.loads(r.value)["messages"]]
    assert sorted(stored) == sorted(p.split("#")[3] for p in MESSAGES[:-1])
    inboxes = {r.receiver: [m.message for m in r.messages] for r in jobs.inbox_table(changes).collect()}
    assert inboxes["cy"] == [f"text {i} <user>" for i in (0, 3, 6, 9)]


def _changes(*changes):
    return [(0, i, ts, key, name) for i, ((_, _, ts, _, _), (key, name)) in enumerate(zip(log_rows(changes), changes))]


def test_deleted_users_leave_no_state(spark, tmp_path, arrive):
    rows = _changes(("bo", "Bo#A"), ("cy", "Cy#A"), ("bo", None), ("cy", "Cy#B"))
    for part in (rows[:2], rows[1:]):
        users = jobs.latest_users_stream(spark, arrive("users", part, USER_SCHEMA), str(tmp_path / "job"))
    assert [(r.user_key, r.last_name) for r in users.collect()] == [("cy", "B")]


def _greeted(rows):
    return sorted((r.log_offset, r.text) for r in rows.collect())


def test_greetings_need_no_keyed_state(spark, tmp_path, arrive):
    """Copies arrive again in a later part, where their ids are known from what is stored."""
    rows, changes = log_rows(MESSAGES), _changes(("bo", "Bo#A"), ("cy", "Cy#A"))
    for part in (rows[:7], rows[4:]):
        sent, changed = arrive("messages", part), arrive("users", changes, USER_SCHEMA)
        users = jobs.latest_users_stream(spark, changed, str(tmp_path / "users-job"))
        current = jobs.greetings_reload_stream(spark, sent, str(tmp_path / "users-job"), str(tmp_path / "current"))
        versioned = jobs.greetings_versioned_stream(spark, sent, changed, str(tmp_path / "versioned"))
    name = {"bo": "Bo A", "cy": "Cy A"}
    expected = [(i, f"text {i} {name['bo' if i % 3 else 'cy']}") for i in range(12)]
    assert _greeted(current) == expected
    # The first message came before its receiver had a name.
    assert _greeted(versioned) == expected[1:]
    assert users.count() == 2
    assert not list(tmp_path.glob("*/_checkpoints/*/state"))


def test_archive_keeps_records_once_even_without_an_offset(spark, tmp_path, arrive):
    rows = log_rows(MESSAGES)
    nameless = (0, None, *rows[3][2:])
    for part in ([*rows[:6], nameless], [nameless, *rows[3:]], rows[:2]):
        jobs.archive_messages_stream(spark, arrive("messages", part), str(tmp_path / "job"))
    archive = jobs.read_archive(spark, str(tmp_path / "job"))
    found = sorted((r.log_offset is None, r.log_offset or 0) for r in archive.collect())
    assert found == [*[(False, i) for i in range(12)], (True, 0)]
    assert not list(tmp_path.glob("job/_checkpoints/*/state"))


def test_only_new_records_are_decoded(spark, tmp_path, arrive):
    rows, decoded = log_rows(MESSAGES), []
    nameless = (0, None, *rows[3][2:])

    def decode(records):
        decoded.append(sorted((r.log_offset is None, r.log_offset or 0) for r in records.collect()))
        return records

    for part in ([*rows[:6], rows[2], nameless], [nameless, *rows[3:]]):
        log = log_stream(spark, arrive("messages", part), "message_log")
        run = commit_batches(log, str(tmp_path / "job"), "kept", lambda run, batch: None, decode=decode)
    assert decoded == [[*[(False, i) for i in range(6)], (True, 0)], [(False, i) for i in range(6, len(rows))]]
    assert sorted(r.payload for r in run.log("records").collect()) == sorted([*MESSAGES, MESSAGES[3]])


def test_keyed_state_has_more_parts_than_cores_where_the_session_asks_for_them(spark, tmp_path, arrive):
    before, parts = spark.conf.get("spark.sql.shuffle.partitions"), min(64, spark.sparkContext.defaultParallelism + 1)
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        table = jobs.hopping_watermark_stream(spark, arrive("messages", log_rows(MESSAGES)), str(tmp_path / "job"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert table.latest(spark).count() == 6
    assert len([p for p in tmp_path.glob("job/_checkpoints/windows/state/0/*") if p.name.isdigit()]) >= parts
