"""Approximate statistics with bounded error, from Spark's sketches.

Each estimate is a mergeable sketch built map-side and merged after the
shuffle, so memory per key is fixed however hot the key is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Logarithm of a sketch's buckets: estimates deviate by about 0.7%.
DISTINCT_LOG_BUCKETS = 14
# Rank error of percentile_approx is 1 / accuracy of the group's size.
QUANTILE_ACCURACY = 10_000


def distinct_senders(messages: DataFrame) -> DataFrame:
    """Senders per receiver. A sketch starts as a short list, so the many receivers
    with few senders cost little."""
    sketch = F.hll_sketch_agg("sender", DISTINCT_LOG_BUCKETS)
    return messages.groupBy("receiver").agg(F.hll_sketch_estimate(sketch).alias("senders_est"))


def top_receivers(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Receivers holding at least ``min_share`` of all messages.

    Per-receiver counts are a map-side-combined aggregate (each task sends
    one partial count per receiver it saw), so the counts are exact at the
    cost of one row per receiver; the total reaches the driver as a number."""
    counts = messages.groupBy("receiver").agg(F.count(F.lit(1)).alias("count_est")).checkpoint()
    total = counts.agg(F.sum("count_est")).first()[0] or 0
    return counts.where(F.col("count_est") >= F.lit(total * min_share)).select(
        "receiver", "count_est", (F.col("count_est") / F.lit(max(total, 1))).alias("share_est")
    )


def body_length_quantiles(messages: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of body length in code points, from
    a quantile summary per receiver; each is a length that occurs."""
    length = F.char_length("body")
    q = F.percentile_approx(length, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return messages.groupBy("receiver").agg(
        F.count(F.lit(1)).alias("messages"), q.alias("_q")
    ).select(
        "receiver",
        "messages",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )
