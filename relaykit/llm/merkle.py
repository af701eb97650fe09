"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf. The leaves of a group (a source), in the order of their ids, are
hashed in runs of three, then the results in runs of three, until one digest is left. The
groups' digests are hashed in the same way into the root. A row's proof is the list of the
digests beside its own on the way up: whoever holds the root can check a row with its
proof alone.

The built levels are stored as node rows. Each holds the digests to its left and right and
the link to its parent. A recursive query climbs them from every leaf at once, appends the
siblings it passes and folds the leaf's digest with them into a root.

Near the top many leaves share a node. Above level ``BLOCK_LEVEL`` the nodes are therefore
copied for every block of ``3 ** BLOCK_LEVEL`` leaves, so that no join key has more leaves
than a block, whatever share of the rows one group holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relaykit.llm.common import stored

#: Digests hashed together.
FAN = 3
BLOCK_LEVEL = 6
#: The levels above a group's own digest are counted from here.
TOP = 1000
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each written as its UTF-8 length, a colon and its text,
    and a null one as a dash, so that no two different rows give the same bytes."""
    texts = [field.cast("string") for field in fields]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*written), 256))


def _hashed(*digests: Column) -> Column:
    """The digest of other digests, taken over their hexadecimal text."""
    return F.unhex(F.sha2(_hex(F.concat(*digests)), 256))


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _placed(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Adds ``place``, the rank (from 0) of each row in its ``tree``, and the tree's
    ``size``. Spark sorts the rows into ranges; only the ranges' counts meet."""
    ranges = stored(rows.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id()), name)
    tree = Window.partitionBy("tree")
    before = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranges.groupBy("tree", "range").agg(F.count("*").alias("rows")).select(
        "tree", "range", F.sum("rows").over(tree).alias("size"), F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")
    )
    rank = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order)) - 1
    return ranges.join(counts, ["tree", "range"]).withColumn("place", F.col("start") + rank).drop("range", "start")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Adds the digests to the ``left`` and ``right`` of each node in its run."""
    run = Window.partitionBy("tree", F.expr(f"place div {FAN}")).orderBy("place")
    near = lambda step, distances: F.concat(*[F.coalesce(step("digest", d).over(run), F.lit(b"")) for d in distances])
    return nodes.withColumns({"left": near(F.lag, range(FAN - 1, 0, -1)), "right": near(F.lead, range(1, FAN))})


def _levels(leaves: DataFrame, name: str) -> list[DataFrame]:
    """The levels of all trees, leaves first, each a stored table a third as long as the
    one below. A tree's last node has size 1."""
    levels = [stored(_with_siblings(leaves), f"{name}-0")]
    size = levels[0].agg(F.max("size")).first()[0] or 1
    while size > 1:
        # A run's first node has all others to its right.
        parents = levels[-1].filter(f"size > 1 and place % {FAN} = 0").select(
            "tree",
            F.expr(f"place div {FAN}").alias("place"),
            F.ceil(F.col("size") / FAN).alias("size"),
            _hashed(F.col("digest"), F.col("right")).alias("digest"),
        )
        levels.append(stored(_with_siblings(parents), f"{name}-{len(levels)}"))
        size = -(-size // FAN)
    return levels


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _linked(nodes: DataFrame, level: int, part: str = "place") -> DataFrame:
    """Adds where each node's row is found, and its parent's: a level and a part of it."""
    up = F.expr(f"{part} div {FAN}") if level < BLOCK_LEVEL else F.col(part)
    return nodes.withColumns(
        {
            "level": F.lit(level),
            "part": F.col(part),
            "up_level": F.when(F.col("size") <= FAN, TOP).otherwise(level + 1),
            "up_part": up,
        }
    )


def _groups(levels: list[DataFrame], tops: list[DataFrame]) -> DataFrame:
    """Every group's digest and place among the groups, once for each block of leaves."""
    groups = tops[0].select(F.col("name").alias("tree"), F.col("place").alias("group"), F.col("digest").alias("subroot"))
    if len(levels) <= BLOCK_LEVEL:
        return groups.withColumn("part", F.lit(0).cast("long"))
    blocks = levels[BLOCK_LEVEL].filter("size > 1").select("tree", F.col("place").alias("part"))
    return groups.join(blocks, "tree", "left").fillna(0, ["part"])


def _node_rows(levels: list[DataFrame], tops: list[DataFrame], groups: DataFrame) -> DataFrame:
    """All nodes between the leaves and the root, the upper ones once for every block."""
    rows = [_linked(nodes.filter("size > 1"), i) for i, nodes in enumerate(levels) if 0 < i <= BLOCK_LEVEL]
    for i in range(BLOCK_LEVEL + 1, len(levels)):
        block = groups.select("tree", F.col("part").alias("block"), F.expr(f"part div {FAN ** (i - BLOCK_LEVEL)}").alias("place"))
        rows.append(_linked(levels[i].filter("size > 1").join(block, ["tree", "place"]), i, "block"))
    for i, nodes in enumerate(tops):
        beside = nodes.filter("size > 1").select("place", "left", "right")
        above = groups.withColumn("place", F.expr(f"group div {FAN ** i}")).join(beside, "place")
        rows.append(
            above.withColumns({"level": F.lit(TOP + i), "up_level": F.lit(TOP + i + 1), "up_part": F.col("part")})
        )
    return _union([row.select("tree", "level", "part", "left", "right", "up_level", "up_part") for row in rows])


_CLIMB = """
WITH RECURSIVE climb AS (
    SELECT tree, place, 0 AS step, folded, siblings, up_level, up_part FROM {leaves}
    UNION ALL
    SELECT c.tree, c.place, c.step + 1,
           unhex(sha2(lower(hex(concat(n.left, c.folded, n.right))), 256)),
           concat(n.left, n.right), n.up_level, n.up_part
    FROM climb c JOIN {nodes} n ON n.tree = c.tree AND n.level = c.up_level AND n.part = c.up_part
)
SELECT tree, place, max_by(folded, step) AS folded,
       array_sort(collect_list(struct(step, siblings))).siblings AS siblings
FROM climb GROUP BY tree, place
"""


def _climbed(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """Climbs from all leaves. Spark's limit on a recursion's rows, a guard against
    endless ones, is lifted for it: this one ends at the root. Returns the root that each leaf's ``folded`` digest leads to, and all siblings passed."""
    spark = leaves.sparkSession
    before = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        return stored(spark.sql(_CLIMB, leaves=leaves, nodes=nodes), "manifest-proofs")
    finally:
        spark.conf.set(ROW_LIMIT, before)


def manifest(rows: DataFrame, group: Column, order: Column, digest: Column, found: Column) -> DataFrame:
    """The manifest of ``rows``, and the check of every row against it.

    ``digest`` is a row's leaf as it was recorded and ``found`` the leaf of the row as it is
    now. Groups and rows are sorted by ``group`` and ``order``, nulls first; rows of equal
    order, repeated ones too, by their digests. Returns one row per input row: ``order``, ``leaf``, the
    group's digest ``subroot``, ``root``, ``proof_sha256`` (of all siblings, from the leaf
    up), ``folded_root`` (from ``found`` and the siblings) and ``verified``. A single row
    is its own root and has an empty proof. An empty table gives no rows.
    """
    # A null group sorts before, and differs from, one named by the empty text.
    tree = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), order.alias("order"), digest.alias("digest"), found.alias("found"))
    levels = _levels(_placed(leaves, ["order", "digest"], "manifest-order"), "manifest-level")
    subroots = _union([nodes.filter("size = 1").select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest") for nodes in levels])
    tops = _levels(_placed(subroots, ["name"], "manifest-groups"), "manifest-top")
    root = tops[-1].select(F.col("digest").alias("root"))
    groups = stored(_groups(levels, tops), "manifest-blocks")

    alone = F.col("size") == 1
    first = F.when(alone, F.col("found")).otherwise(_hashed(F.col("left"), F.col("found"), F.col("right")))
    start = _linked(levels[0], 0).select(
        "tree", "place", first.alias("folded"), F.concat("left", "right").alias("siblings"), "up_level", "up_part"
    )
    proofs = _climbed(start, stored(_node_rows(levels, tops, groups), "manifest-nodes"))
    return (
        levels[0]
        .select("tree", "place", F.expr(f"place div {FAN ** BLOCK_LEVEL}").alias("part"), "order", "digest")
        .join(proofs, ["tree", "place"])
        .join(groups, ["tree", "part"])
        .crossJoin(F.broadcast(root))
        .select(
            "order",
            _hex(F.col("digest")).alias("leaf"),
            _hex(F.col("subroot")).alias("subroot"),
            _hex(F.col("root")).alias("root"),
            F.sha2(F.lower(F.array_join(F.transform("siblings", F.hex), "")), 256).alias("proof_sha256"),
            _hex(F.col("folded")).alias("folded_root"),
            (F.col("folded") == F.col("root")).alias("verified"),
        )
    )
