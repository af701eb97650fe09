"""Mixing sources to target weights by a low-discrepancy schedule.

Every source gets a target number of words. The mix is a long row of slots, and
the golden-ratio sequence decides which source fills each slot: its points,
mapped through the cumulative weights, spread every source evenly over the mix
whatever its weight. A source's documents are shuffled, laid on a line and cut
into blocks of equal length, and its k-th slot takes its k-th block. A line is
read again from its start when the target exceeds it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relaykit.llm.common import WORD, running_start, stored

#: The sequence runs on a circle of this many points; the odd step next to
#: circle / golden ratio visits every point once.
CIRCLE = 1 << 31
STEP = 1_327_217_885
#: Arcs of the circle by which points find their source.
ARCS = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_repeat: float) -> DataFrame:
    """One row per source with its number, size and target.

    Sources, ordered by code point with null last, take the ``weights`` in turn and
    divide ``share`` times all words among them. No target exceeds ``max_repeat``
    times the source; what is cut off goes to the others by weight.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("number", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.array(*map(F.lit, map(float, weights)))[F.col("number") % len(weights)])
        .withColumn("most", F.col("source_size") * F.lit(float(max_repeat)))
    )
    # The sources that reach their limit are the first ones by limit per weight.
    everyone = Window.partitionBy()
    filling = Window.orderBy(F.col("most") / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everyone) * F.lit(float(share))
    left = total - F.coalesce(F.sum("most").over(filling), F.lit(0.0))
    weight_left = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(filling), F.lit(0.0))
    return (
        sources.withColumn("level", left / weight_left)
        .withColumn("full", F.col("level") * F.col("weight") >= F.col("most"))
        .withColumn("level", F.max(F.when(~F.col("full"), F.col("level"))).over(everyone))
        .withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(F.col("level") * F.col("weight")))
        .select("number", "source", "source_size", "target", F.round("target").cast("long").alias("words"))
    )


def slot_schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """The mix's slots: ``position`` in the mix, the source's ``number`` and
    ``rank``, the slot's place among those of its source."""
    spark = sources.sparkSession
    total = sources.agg(F.sum("words")).first()[0] or 0
    slots = max(1, math.ceil(total / block_words))
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    upto = F.sum("words").over(before)
    bound = lambda words: F.floor(words / F.lit(float(max(total, 1))) * CIRCLE).cast("long")
    arcs = (
        sources.filter("words > 0")
        .select("number", bound(upto - F.col("words")).alias("low"), bound(upto).alias("high"))
        .filter("low < high")
        .withColumn("arc", F.explode(F.expr(f"sequence(low div {CIRCLE // ARCS}, (high - 1) div {CIRCLE // ARCS})")))
    )
    points = (
        spark.range(slots)
        .withColumnRenamed("id", "position")
        .withColumn("point", F.col("position") % CIRCLE * STEP % CIRCLE)
        .withColumn("arc", F.floor(F.col("point") / (CIRCLE // ARCS)))
    )
    drawn = points.join(arcs, "arc").filter("low <= point and point < high").select("position", "number")
    # A source too small for the sequence to meet it gets one slot at the end.
    missed = (
        sources.filter("words > 0")
        .join(drawn.select("number").distinct(), "number", "left_anti")
        .select((F.lit(slots) + F.col("number")).alias("position"), "number")
    )
    placed = drawn.unionByName(missed).withColumn("one", F.lit(1)).withColumn("part", F.floor(F.col("position") / 50_000))
    return running_start(placed, "number", "part", ["position"], "one", "rank").select("position", "number", "rank")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    max_repeat: float = 2.0,
    block_words: int = 2048,
    seed: int = 17,
) -> tuple[DataFrame, DataFrame]:
    """Plans the mix and returns ``(documents, pieces)``.

    ``documents`` has one row per input row: ``id``, ``size`` in words (null text: 0),
    ``source``, ``source_size``, ``target``. ``pieces`` says what the mix takes:
    ``position`` (the slot), ``id``, ``start`` (in words) and ``length``; a document
    appears again when its source is read again. Equal input gives an equal mix.
    Rows that share an id are taken as pieces of one document.
    """
    sizes = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "document-sizes",
    )
    sources = stored(source_targets(sizes, weights, share, max_repeat), "source-targets")
    slots = stored(slot_schedule(sources, block_words), "mix-slots")
    blocks = slots.groupBy("number").agg(F.count("*").alias("blocks"))
    cuts = sources.join(blocks, "number", "left").withColumn("block", F.ceil(F.col("words") / F.col("blocks")))

    known = sizes.join(cuts, sizes["source"].eqNullSafe(cuts["source"])).drop(cuts["source"])
    parts = max(1, math.ceil(sizes.count() / 20_000))
    shuffled = known.withColumn("order", F.xxhash64("id", F.lit(seed))).withColumn("part", F.pmod("order", F.lit(parts)))
    line = running_start(shuffled, "number", "part", ["order", "id", "size"], "size", "begin")
    readings = F.sequence(F.lit(0), F.lit(math.ceil(max_repeat) - 1))
    taken = (
        line.filter("size > 0")
        .withColumn("reading", F.explode(readings))
        .withColumn("begin", F.col("begin") + F.col("reading") * F.col("source_size"))
        .withColumn("end", F.least(F.col("begin") + F.col("size"), F.col("words")))
        .filter("begin < end")
        .withColumn("rank", F.explode(F.expr("sequence(begin div block, (end - 1) div block)")))
        .withColumn("low", F.greatest("begin", F.col("rank") * F.col("block")))
        .withColumn("high", F.least("end", (F.col("rank") + 1) * F.col("block")))
    )
    pieces = taken.join(slots, ["number", "rank"]).select(
        "position", "id", (F.col("low") - F.col("begin")).alias("start"), (F.col("high") - F.col("low")).alias("length")
    )
    return known.select("id", "size", "source", "source_size", "target"), pieces


def words_taken(documents: DataFrame, pieces: DataFrame) -> DataFrame:
    """Adds ``taken``: how many of a document's words the mix takes, repeats
    counted; 0 for documents it leaves out. ``all_words`` is the size of all rows that
    share the id, to which ``taken`` refers."""
    none = documents.select("id", "size", "source_size", "target", F.lit(0).cast("long").alias("length"))
    used = pieces.select("id", "length")
    return (
        none.unionByName(used, allowMissingColumns=True)
        .groupBy("id")
        .agg(*[F.max(c).alias(c) for c in ("size", "source_size", "target")], F.sum("size").alias("all_words"), F.sum("length").alias("taken"))
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """The mix as whole documents, with the input's columns: a document appears as
    often as the mix reads it, rounded. Documents without a word stay once. Only rows
    that share both id and text count as one document, so rows without an id are mixed
    each by itself."""
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    keyed = docs.withColumn("_id", key)
    counts = words_taken(*mix_sources(keyed, "_id", text_col, **settings)).select(
        F.col("id").alias("_id"),
        F.when(F.col("all_words") == 0, 1).otherwise(F.round(F.col("taken") / F.col("all_words"))).cast("int").alias("_times"),
    )
    rows = docs.select(key.alias("_id"), F.struct("*").alias("_row"))
    return (
        rows.join(counts.filter("_times > 0"), rows["_id"].eqNullSafe(counts["_id"]))
        .select("_row", F.explode(F.sequence(F.lit(1), "_times")))
        .select("_row.*")
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix of 150 % of all words takes, with the
    sources weighing 5, 2 and 1 in turn and none read more than twice."""
    taken = words_taken(*mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet")))
    return taken.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")
