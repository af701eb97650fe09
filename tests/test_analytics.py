"""Queries without an exact SQL statement, checked against brute force,
round trips and held-out quality."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from relaykit.functions.ordered import Running, running
from relaykit.operators import graph, learning, sketches
from relaykit.operators.messages import decoded_messages
from relaykit.operators.trades import daily_active_traders, decoded_trades
from relaykit.plans import messages as message_jobs
from relaykit.plans import text as text_jobs
from relaykit.plans import trades as trade_jobs
from relaykit.sources import text as text_source
from relaykit.sources.logs import read_table


@pytest.fixture(scope="module")
def decoded(spark, small_dir):
    return decoded_messages(read_table(spark, small_dir, "message_log")).cache()


def test_distinct_sender_estimates(decoded):
    exact = {r.receiver: r.n for r in decoded.groupBy("receiver").agg(F.countDistinct("sender").alias("n")).collect()}
    for r in sketches.distinct_senders(decoded).collect():
        assert abs(r.senders_est - exact[r.receiver]) <= max(2, 0.05 * exact[r.receiver])


def test_top_receivers(decoded):
    total = decoded.count()
    exact = {r.receiver: r["count"] for r in decoded.groupBy("receiver").count().collect()}
    got = {r.receiver: r.count_est for r in sketches.top_receivers(decoded).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * total} <= set(got)
    assert all(exact[k] >= 0.009 * total and abs(c - exact[k]) <= 0.001 * total for k, c in got.items())


def test_length_quantiles_within_rank_error(decoded):
    lengths = defaultdict(list)
    for r in decoded.select("receiver", F.char_length("body").alias("n")).collect():
        lengths[r.receiver].append(r.n)
    for r in sketches.body_length_quantiles(decoded).collect():
        values = sorted(lengths[r.receiver])
        n = len(values)
        assert r.messages == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            slack = max(1, 0.01 * n)
            assert any(abs(k - q * n) <= slack + 1 for k in ranks)


def test_daily_traders(spark, small_dir):
    trades = decoded_trades(read_table(spark, small_dir, "trade_log"))
    exact = {
        r.trade_day: r.n
        for r in trades.select("trade_day", F.explode(F.array("buyer", "seller")).alias("u"))
        .groupBy("trade_day").agg(F.countDistinct("u").alias("n")).collect()
    }
    for r in daily_active_traders(trades).collect():
        assert abs(r.traders_est - exact[r.trade_day]) <= max(2, 0.05 * exact[r.trade_day])


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g, key=lambda s: s.encode()), len(g)) for g in groups.values() for n in g}


def test_components_match_union_find(spark, small_dir):
    result = {r.user: (r.component, r.component_size)
              for r in trade_jobs.counterparty_components(spark, small_dir).collect()}
    trades = decoded_trades(read_table(spark, small_dir, "trade_log")).select("buyer", "seller").collect()
    nodes = {n for t in trades for n in t if n}
    pairs = [(t.buyer, t.seller) for t in trades if t.buyer and t.seller and t.buyer != t.seller]
    assert result == _union_find(pairs, nodes)


def test_components_on_made_up_chain(spark):
    # A made-up graph: a chain of four, a single node and a pair.
    nodes = spark.createDataFrame([(x,) for x in "abcdefg"], "user string")
    edges = graph.undirected_edges(
        spark.createDataFrame([("d", "c"), ("c", "b"), ("b", "a"), ("f", "g")], "src string, dst string")
    )
    got = {r.user: (r.component, r.component_size) for r in graph.connected_components(nodes, edges).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4), "e": ("e", 1),
                   "f": ("f", 2), "g": ("f", 2)}


def test_pagerank_matches_power_iteration(spark, small_dir):
    ranks = {r.user: r.rank for r in message_jobs.receiver_rank(spark, small_dir).collect()}
    msgs = decoded_messages(read_table(spark, small_dir, "message_log")).select("sender", "receiver").collect()
    nodes = sorted({n for m in msgs for n in m if n})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for m in msgs:
        if m.sender and m.receiver and m.sender != m.receiver:
            w[index[m.sender], index[m.receiver]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        dangling = r[out == 0].sum()
        flow = (r[out > 0] / out[out > 0]) @ w[out > 0]
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    assert abs(sum(ranks.values()) - 1.0) < 1e-9
    assert max(abs(ranks[k] - r[index[k]]) for k in nodes) < 1e-9


def test_spam_scores_rank_labeled_messages(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    messages = decoded_messages(read_table(spark, folder, "message_log"))
    reports = read_table(spark, folder, "message_reports")
    labels = learning.majority_labels(reports)
    train, held = labels.randomSplit([0.7, 0.3], seed=7)
    model = learning.train_spam_model(messages, reports.join(train.select("log_partition", "log_offset"),
                                                              ["log_partition", "log_offset"]))
    scored = learning.score_messages(model, messages).join(held, ["log_partition", "log_offset"]).collect()
    pos = [r.spam_score for r in scored if r.label == 1]
    neg = [r.spam_score for r in scored if r.label == 0]
    auc = np.mean([(p > q) + 0.5 * (p == q) for p in pos for q in neg])
    assert auc >= 0.85
    assert all(0.0 <= r.spam_score <= 1.0 for r in scored)


def test_text_lines_round_trip(spark, tmp_path):
    # Made-up note files for the test.
    folder = tmp_path / "notes"
    folder.mkdir()
    lines = ["first line", "", "  ", "key:value:extra", "last"]
    (folder / "a.txt").write_text("\n".join(lines) + "\n", encoding="utf-8")
    (folder / "b.txt").write_text("k2:v2\n", encoding="utf-8")
    got = text_jobs.ingest_text_files(spark, str(folder)).orderBy("file", "line_no").collect()
    assert [r.value for r in got] == lines + ["k2:v2"]
    assert [r.line_no for r in got] == [1, 2, 3, 4, 5, 1]
    keyed = text_jobs.ingest_keyed_text(spark, str(folder)).orderBy("line_no").collect()
    assert [(r.line_no, r.key, r.value) for r in keyed][3:] == [(4, "key", "value"), (5, "last", None), (6, "k2", "v2")]


def test_components_of_a_long_chain(spark):
    order = [f"n{(i * 7) % 300:03}" for i in range(300)]
    links = spark.createDataFrame(list(zip(order, order[1:])) + [("x1", "x2")], "a string, b string")
    labels = graph.component_labels(links).collect()
    assert {r.node for r in labels} == {*order, "x2"} - {"n000"}
    assert {r.label for r in labels} == {"n000", "x1"}


def test_component_search_leaves_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    folders = [Path(f) for f in disk.localDirsString()]
    shuffles = lambda: {f for folder in folders for f in folder.rglob("shuffle_*.data")}
    links = spark.createDataFrame([(i, i + 1) for i in range(20)], "a long, b long")
    before = shuffles()
    labels = graph.component_labels(links)
    assert not shuffles() - before
    assert labels.count() == 20


def test_lines_of_a_file_in_many_splits(spark, tmp_path):
    lines = [f"{i} " + "x" * (i % 37) for i in range(400)]
    (tmp_path / "a.txt").write_text("\n".join(lines))
    (tmp_path / "b.txt").write_text("last\n\n")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "300b")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
        read = text_source.read_lines(spark, str(tmp_path))
        got = text_source.number_across_files(read).orderBy("seq").collect()
    finally:
        spark.conf.set(key, before)
    assert [(r.seq, r.value) for r in got] == list(enumerate([*lines, "last", ""], 1))
    assert [r.line_no for r in got] == [*range(1, 401), 1, 2]


def test_running_scan_with_null_keys(spark):
    rng = random.Random(4)
    rows = [(rng.choice([None, "a", "b"]), rng.choice([None, 1]), i, rng.choice([None, i])) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, j int, at int, v int")
    specs = {"n": Running("sum", F.lit(1)), "seen": Running("last", F.col("v"), inclusive=False), "top": Running("max", F.col("v"))}
    got = {r["at"]: r for r in running(df, ["k", "j"], ["at"], F.floor(F.col("at") / 20), specs).collect()}
    count, seen = Counter(), {}
    for k, j, at, v in rows:
        count[k, j] += 1
        assert (got[at].n, got[at].seen) == (count[k, j], seen.get((k, j)))
        seen[k, j] = seen.get((k, j)) if v is None else v
        assert got[at].top == seen[k, j]
