import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from builders import BASE
from relaykit.operators import steps as st
from relaykit.operators import trades as tr
from relaykit.operators.messages import decoded_messages

# All payloads, names and times below are made up for the tests, including the
# deliberately broken payloads.

DAY = 86_400_000


def _wandering_log(count=150):
    """Messages whose event times wander over two weeks, many of them late."""
    rng = random.Random(4)
    times = [int((20_000 + i / 12 - rng.expovariate(0.7)) * DAY) for i in range(count)]
    return [(t, f"r{rng.randrange(4)}") for t in times]


def _expected_windows(log, zero_grace):
    """Every (receiver, first day) with its message numbers, worked out one by one."""
    found, dropped, latest = {}, Counter(), 0
    for i, (t, receiver) in enumerate(log):
        latest = max(latest, t)
        for day in range(t // DAY - 2, t // DAY + 1):
            if zero_grace and (day + 3) * DAY <= latest:
                dropped[receiver] += 1
            else:
                found.setdefault((receiver, day), []).append(f"m{i}")
    return found, dropped


def _first_day(row):
    return (row.window_start - dt.datetime(1970, 1, 1)).days


TRADE_SCHEMA = "log_partition int, log_offset bigint, record_ts timestamp, source_file string, line_no int, payload string"


def _trades(spark, lines, day="24-10-2023"):
    return spark.createDataFrame(
        [(0, i, BASE + dt.timedelta(seconds=i), f"desk_{day}.csv", i + 1, p) for i, p in enumerate(lines)],
        TRADE_SCHEMA,
    )


def _random_trades(seed, count=40):
    rng = random.Random(seed)
    return [(f"b{rng.randrange(5)}", f"s{rng.randrange(4)}", f"k{rng.randrange(3)}", rng.randrange(1, 99)) for _ in range(count)]


def test_trades_and_alerts(spark):
    made = _random_trades(1)
    lines = [f"10:{i:02},{','.join(map(str, t))}" for i, t in enumerate(made)]
    trades = tr.decoded_trades(_trades(spark, [*lines, "bad,line"]))
    events = tr.trade_events(trades).collect()
    legs = Counter(e.event_key for e in events if e.route == "legs")
    assert legs == Counter(b for b, *_ in made) + Counter(s for _, s, *_ in made)
    sellers = [s for _, s, *_ in made]
    late_sales = {i for i, s in enumerate(sellers) if sellers[:i].count(s) >= 2}
    assert {e.log_offset for e in events if e.route == "alerts"} == late_sales
    positions = tr.user_stock_positions(trades)
    assert positions.groupBy("stock").agg(F.sum("net").alias("n")).where("n != 0").count() == 0


def test_each_day_has_its_own_quota(spark):
    logs = []
    for day in range(3):
        lines = [f"10:00,{','.join(map(str, t))}" for t in _random_trades(day, 12)]
        logs.append(tr.decoded_trades(_trades(spark, lines, day=f"0{day + 3}-02-2025")).withColumn("log_partition", F.lit(day)))
    alerts = Counter(a.log_partition for a in tr.quota_alerts(logs[0].unionByName(logs[1]).unionByName(logs[2])).collect())
    sales = [Counter(s for _, s, *_ in _random_trades(day, 12)) for day in range(3)]
    assert alerts == Counter({day: sum(max(0, n - 2) for n in c.values()) for day, c in enumerate(sales)})


STEP_SCHEMA = "log_partition int, log_offset bigint, record_ts timestamp, process_id string, ord int"


def _steps(spark, groups):
    rows, offset = [], 0
    for pid, steps in groups.items():
        for ord_, second in steps:
            rows.append((0, offset, BASE + dt.timedelta(seconds=second), pid, ord_))
            offset += 1
    return spark.createDataFrame(rows, STEP_SCHEMA)


def test_reorder_in_threes(spark):
    steps = _steps(spark, {
        "p1": [(3, 0), (1, 1), (2, 2)],
        "p2": [(2, 0), (2, 1), (1, 2)],
        "p3": [(9, 0), (8, 1), (7, 2), (3, 3), (2, 4), (1, 5), (5, 6)],
        "p4": [(2, 0), (1, 1)],
    })
    out = st.reorder_steps(steps, None).orderBy("process_id", "emitted_at", "rank").collect()
    by_process = {}
    for r in out:
        by_process.setdefault(r.process_id, []).append(r.ord)
    assert by_process == {"p1": [1, 2, 3], "p2": [1, 2, 2], "p3": [7, 8, 9, 1, 2, 3]}
    p2 = [r.log_offset for r in out if r.process_id == "p2"]
    assert p2 == [5, 3, 4]
    report = st.reorder_report(steps).where(~F.col("emitted")).collect()
    assert sorted((r.process_id, r.ord) for r in report) == [("p3", 5), ("p4", 1), ("p4", 2)]


def test_idle_expiry(spark):
    steps = _steps(spark, {
        "a": [(3, 0), (2, 30), (1, 60)],
        "b": [(9, 0), (3, 31), (2, 32), (1, 33)],
        "c": [(3, 0), (2, 1), (1, 40)],
    })
    out = st.reorder_steps(steps, 30).orderBy("process_id", "rank").collect()
    assert [(r.process_id, r.ord) for r in out] == [("a", 1), ("a", 2), ("a", 3), ("b", 1), ("b", 2), ("b", 3)]
    left = {(r.process_id, r.ord): r.status for r in st.step_leftovers(steps, 30).collect()}
    assert left == {("b", 9): "discarded", ("c", 3): "discarded", ("c", 2): "discarded", ("c", 1): "buffered"}
