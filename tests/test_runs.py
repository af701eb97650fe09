"""Jobs that are stopped and go on: the same rows as one run over the whole log."""

import datetime as dt

import pytest

from compare import duck, rows_of_spark, rows_of_sql
from relaykit.plans import messages, reference_sql as sql, refresh, steps, text, trades, users
from relaykit.plans.runs import Run
from relaykit.streaming.sinks import CompactedTable

JOBS = [
    (trades.trade_events, sql.TRADE_EVENTS_SQL),
    (trades.trade_legs, sql.TRADE_LEGS_SQL),
    (trades.repair_trades, sql.REPAIRED_TRADES_SQL),
    (trades.trade_register, sql.TRADE_REGISTER_SQL),
    (steps.reorder_with_expiry, sql.STEP_REORDER_SQL),
    (messages.receiver_counts, sql.RECEIVER_COUNTS_SQL),
    (text.split_line_log, sql.WORDS_SQL),
    (users.greetings_as_of, sql.GREETINGS_AS_OF_SQL),
]
NAMES = [job.__name__ for job, _ in JOBS]


def _times(*days):
    return [dt.datetime(2026, 3, 2, 9, 30, tzinfo=dt.timezone.utc) + dt.timedelta(days=d) for d in days]


@pytest.mark.parametrize("job,statement", JOBS, ids=NAMES)
def test_runs_in_parts_equal_one_run(spark, small_dir, tmp_path, monkeypatch, job, statement):
    root = str(tmp_path / "job")
    first, second = _times(5, 14)
    job(spark, small_dir, root, first)

    def stopped(self):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(Run, "commit", stopped)
        with pytest.raises(InterruptedError):
            job(spark, small_dir, root, second)
    job(spark, small_dir, root, second)
    result = job(spark, small_dir, root)
    assert len(Run(spark, "any", root).commits) == 3
    expected = rows_of_sql(duck(small_dir), statement, result.columns)
    assert rows_of_spark(result) == expected
    # Nothing has arrived since, so this run has nothing to do.
    assert rows_of_spark(job(spark, small_dir, root)) == expected
    assert len(Run(spark, "any", root).commits) == 3


def test_routes_and_quarantine_lie_apart(spark, small_dir, tmp_path):
    root = str(tmp_path / "job")
    alerts = trades.trade_events(spark, small_dir, root).where("route = 'alerts'")
    plan = alerts._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(route" in plan and "route=alerts" not in plan
    rejected = Run(spark, "any", root).log("events").where("route = 'quarantine'")
    expected = rows_of_sql(duck(small_dir), sql.QUARANTINE_UNPROCESSABLE_SQL, ["source", "log_offset", "raw"])
    assert rows_of_spark(rejected.select("source", "log_offset", "raw")) == [r for r in expected if r[0] == "trade_log"]


def test_two_runs_at_once_are_refused(spark, small_dir, tmp_path):
    root = str(tmp_path / "job")
    one, other = Run(spark, "any", root), Run(spark, "any", root)
    one.commit()
    with pytest.raises(RuntimeError):
        other.commit()


def test_inbox_changelog_answers_for_any_receiver_and_time(spark, small_dir, tmp_path):
    root = str(tmp_path / "inboxes")
    messages.inbox_changelog(spark, small_dir, root, _times(9)[0])
    flat = duck(small_dir).execute(sql.INBOX_FLAT_SQL).fetchdf()
    for receiver in ["helpdesk", "news.digest", "", "nobody"]:
        for as_of in _times(3, 14):
            found = messages.receiver_inbox_at(spark, small_dir, receiver, as_of, root)
            own = flat[(flat["receiver"] == receiver) & (flat["inbox_time"] <= as_of.timestamp() * 1000)]
            expected = own.sort_values("position")[found.columns].values.tolist()
            assert [list(r) for r in found.orderBy("position").collect()] == expected
    plan = found._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan


def test_weekly_refresh_ends_with_the_whole_tables(spark, small_dir, tmp_path, monkeypatch):
    root, con = str(tmp_path / "tables"), duck(small_dir)
    commit, left = Run.commit, iter([True, True, False])

    def stops_once(self):
        if not next(left, True):
            raise InterruptedError
        commit(self)

    monkeypatch.setattr(Run, "commit", stops_once)
    with pytest.raises(InterruptedError):
        refresh.weekly_refresh(spark, small_dir, root)
    report = refresh.weekly_refresh(spark, small_dir, root)
    assert rows_of_spark(report) == rows_of_sql(con, sql.WEEKLY_REFRESH_SQL, report.columns)
    run = Run(spark, "any", root)
    for source, columns, statement in [
        ("message_log", ["receiver", "message_count"], sql.RECEIVER_COUNTS_SQL),
        ("user_changelog", ["user_key", "first_name", "last_name"], sql.LATEST_USERS_SQL),
        ("trade_log", ["user", "stock", "bought", "sold", "net", "legs"], sql.USER_STOCK_POSITIONS_SQL),
    ]:
        assert rows_of_spark(run.state(source), columns) == rows_of_sql(con, statement, columns)


def test_flow_of_words_by_day(spark, small_dir, tmp_path):
    root = str(tmp_path / "words")
    flow = text.word_flow(spark, small_dir, root)
    con = duck(small_dir)
    assert rows_of_spark(flow) == rows_of_sql(con, sql.WORD_FLOW_SQL, flow.columns)
    assert text.word_flow(spark, small_dir, root).count() == flow.count()
    words = text.split_line_log(spark, small_dir, root)
    assert rows_of_spark(words) == rows_of_sql(con, sql.WORDS_SQL, words.columns)


def test_compaction_reads_only_newer_batches(spark, tmp_path):
    table = CompactedTable(str(tmp_path / "table"), ["k"])

    def write(batch, rows):
        table.write_batch(spark.createDataFrame(rows, "k string, v int"), batch)

    write(0, [("a", 1), ("b", 1)])
    write(1, [("b", 2), ("c", None)])
    assert rows_of_spark(table.compact(spark)) == [("a", 1), ("b", 2), ("c", None)]
    # A merged batch is not read again, whatever becomes of its files.
    write(0, [("a", 7), ("d", 7)])
    write(2, [("c", 3)])
    assert rows_of_spark(table.compact(spark)) == [("a", 1), ("b", 2), ("c", 3)]
    assert rows_of_spark(table.compact(spark)) == [("a", 1), ("b", 2), ("c", 3)]


def test_erasure_rewrites_only_the_files_of_deleted_users(spark, tmp_path):
    log = "log_partition int, log_offset long, record_ts timestamp, record_key string, payload string"
    changes = "log_partition int, log_offset long, record_ts timestamp, user_key string, payload string"
    at = [dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc) for day in range(1, 6)]
    data, root = str(tmp_path / "data"), str(tmp_path / "job")

    def save(rows, schema, name):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{data}/{name}.parquet")

    def run(until):
        rows = users.erase_deleted_users(spark, data, root, until)
        return {r.log_offset for r in rows.collect()}, set(rows.inputFiles())

    save([(0, 0, at[0], None, "1#ann#bob#hi"), (0, 1, at[1], None, "2#cy#dee#hi"), (0, 2, at[1], None, "3#cy#ann#hi")], log, "message_log")
    save([(0, 0, at[0], "ann", "Ann#A"), (0, 1, at[3], "ann", None), (0, 2, at[3], "Cy", None)], changes, "user_changelog")
    assert run(at[1])[0] == {0}
    assert run(at[2])[0] == {0, 1, 2}
    before = {r.path for r in Run(spark, "", root).state("files").collect()}
    assert run(at[4])[0] == {1}
    after = {r.path for r in Run(spark, "", root).state("files").collect()}
    replaced = {r.path for r in Run(spark, "", root).log("replaced").collect()}
    assert replaced == before - after
    assert run(at[4])[0] == {1}
    assert after == {r.path for r in Run(spark, "", root).state("files").collect()}
