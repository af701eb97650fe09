"""Running scans and the admission to windows, against plain Python."""

import random
from pyspark.sql import functions as F

from relaykit.functions.ordered import running_count, time_bucket, running, Running


def test_busy_and_quiet_keys_are_counted_alike(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["hot"] * 8 + ["a", "b", None]), i) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, i int")
    bucket = F.expr("i div 20")
    specs = {"n": Running("sum", F.lit(1)), "last": Running("last", F.when(F.col("i") % 7 == 0, F.col("i")), False)}
    seen, last, expected = {}, {}, set()
    for k, i in rows:
        seen[k] = seen.get(k, 0) + 1
        expected.add((k, i, seen[k], last.get(k)))
        if i % 7 == 0:
            last[k] = i
    for busy_rows in (1, 100, 1000):
        found = running(df, ["k"], ["i"], bucket, specs, busy_rows).select("k", "i", "n", "last")
        assert {tuple(r) for r in found.collect()} == expected


def test_quiet_keys_need_no_totals(spark):
    df = spark.range(1000).select(F.col("id").alias("k"), F.timestamp_seconds("id").alias("t"))
    placed = running_count(df, ["k"], ["t"], time_bucket(F.col("t"), 1), "n")
    assert placed.where("n = 1").count() == 1000
    plan = placed._jdf.queryExecution().optimizedPlan().toString()
    assert "_rk_busy" in plan
