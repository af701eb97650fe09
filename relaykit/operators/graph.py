"""Graph analytics over who-deals-with-whom edges.

Both algorithms iterate joins and aggregates on DataFrames. Every few
rounds the working tables are checkpointed to the session's checkpoint
folder, which cuts the lineage (a long lineage makes plans slow to build
and a lost executor expensive to recover). Convergence is tested with one
small aggregate per round; nothing but a number reaches the driver.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaykit.session import dropping_shuffles, stored

CHECKPOINT_EVERY = 4


def _materialise(df: DataFrame, round_no: int) -> DataFrame:
    """Keeps a round's table for the next round: cached, and written to the
    checkpoint folder every few rounds to cut the lineage."""
    if round_no % CHECKPOINT_EVERY == 0:
        return df.checkpoint(eager=True)
    return df.persist()


def undirected_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every link between distinct non-empty nodes, once."""
    clean = edges.where(
        F.col(src).isNotNull()
        & F.col(dst).isNotNull()
        & (F.col(src) != "")
        & (F.col(dst) != "")
        & (F.col(src) != F.col(dst))
    ).select(F.col(src).alias("a"), F.col(dst).alias("b"))
    both = clean.unionByName(clean.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.distinct()


def _nearest_root(links: DataFrame) -> DataFrame:
    """For every node of ``links (a, b)``, read in both directions, the least node
    among it and its neighbours: ``(a, root)``."""
    return links.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("root"))


def component_labels(links: DataFrame) -> DataFrame:
    """The least node of its component, for every node that is not that node itself.

    ``links (a, b)`` holds each link at least once, in any direction; the result is
    ``(node, label)``. Two steps alternate: first every node hands its larger
    neighbours to the least node it knows, then its smaller ones. Both keep the
    components and pull them together into stars, in a number of rounds that grows
    with the logarithm of the longest chain. It ends when a round changes nothing.
    Minima are combined before they are shuffled. Each round's links are stored as
    tables, so that a few links take few tasks however many partitions the session
    has, and no round leaves shuffle files behind."""
    turned = lambda df: df.select(F.col("b").alias("a"), F.col("a").alias("b"))
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    down = stored(down.where(F.col("a") != F.col("b")).distinct(), "component-links")
    state = None
    while True:
        both = down.unionByName(turned(down))
        large = both.join(_nearest_root(both), "a").where(F.col("b") > F.col("a")).select(
            F.col("b").alias("a"), F.col("root").alias("b")
        )
        large = stored(large.distinct(), "component-links")
        roots = _nearest_root(large)
        handed = large.join(roots, "a").where(F.col("b") != F.col("root")).select(
            F.col("b").alias("a"), F.col("root").alias("b")
        )
        down = stored(handed.unionByName(roots.withColumnRenamed("root", "b")).distinct(), "component-links")
        with dropping_shuffles(down.sparkSession):
            found = down.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state:
            return down.select(F.col("a").alias("node"), F.col("b").alias("label"))
        state = found


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Labels every node with the least node name of its component.

    ``nodes`` has ``user``; ``edges`` has the links ``(a, b)``."""
    labels = component_labels(edges)
    named = nodes.select("user").distinct().join(labels, F.col("user") == labels["node"], "left").select(
        "user", F.coalesce("label", "user").alias("component")
    )
    sizes = named.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return named.join(sizes, "component").select("user", "component", "component_size")


def pagerank(
    nodes: DataFrame,
    weighted_edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
) -> DataFrame:
    """PageRank with weighted out-links; rank of dangling nodes is spread
    evenly over all nodes, so ranks sum to one.

    ``nodes`` has ``user``; ``weighted_edges`` has ``(src, dst, w)`` with
    ``src != dst``. Iterates until the L1 change of the rank vector is below
    ``tolerance``."""
    # Numbers stand for the names while ranks are passed on, and links stay where their
    # source is, so that a round moves no more than one short row per link.
    nodes = nodes.select("user").distinct().withColumn("id", F.monotonically_increasing_id()).checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.select("user", F.lit(None).cast("double").alias("rank"))
    out_w = weighted_edges.groupBy("src").agg(F.sum("w").alias("_out"))
    sources = nodes.join(out_w, nodes["user"] == out_w["src"]).select("src", F.col("id").alias("from"), "_out")
    targets = nodes.select(F.col("user").alias("dst"), F.col("id").alias("to"))
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = (
        weighted_edges.join(sources, "src")
        .join(targets, "dst")
        .select("from", "to", (F.col("w") / F.col("_out")).alias("share"))
        .repartition(parts, "from")
        .sortWithinPartitions("from")
        .persist()
    )
    ranks = (
        nodes.join(out_w, nodes["user"] == out_w["src"], "left")
        .select("id", F.col("_out").isNotNull().alias("has_out"), F.lit(1.0 / n).alias("rank"))
        .checkpoint(eager=True)
    )
    base = (1.0 - damping) / n
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    previous = None
    for round_no in itertools.count(1):
        flow = (
            shares.join(ranks.select(F.col("id").alias("from"), "rank"), "from")
            .groupBy("to")
            .agg(F.sum(F.col("share") * F.col("rank")).alias("_in"))
        )
        spread = damping * dangling / n
        updated = ranks.join(flow, ranks["id"] == flow["to"], "left").select(
            "id",
            "has_out",
            (F.lit(base + spread) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias(
                "rank"
            ),
            ranks["rank"].alias("_old"),
        )
        updated = _materialise(updated, round_no)
        delta, dangling = updated.agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0)),
        ).first()
        if previous is not None:
            previous.unpersist()
        previous = updated
        ranks = updated.drop("_old")
        if delta is None or delta < tolerance:
            break
    shares.unpersist()
    return nodes.join(ranks, "id").select("user", "rank")
