"""Exact duplicates of whole texts, found with a two-pass Bloom filter.

The first pass hashes every text into a bit filter that remembers only the
positions hit at least twice. A text whose positions are not all in it has no
copy. The second pass tests every row against the filter: rows without a copy
pass straight through, and only the possibly repeated ones are shuffled and
compared by their SHA-256 digest. A false positive costs a shuffled row and never
changes a result.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relaykit.llm.common import stored


def folded(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is; null
    counts as empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _positions(digest: Column, bits: int) -> Column:
    return F.array(*[F.pmod(F.xxhash64(digest, F.lit(seed)), F.lit(bits)) for seed in (1, 2)])


def _repeated_positions(digests: DataFrame, bits: int) -> DataFrame:
    """The filter's second level: the positions hit more than once, as bitmaps
    of 4 KB each."""
    return (
        digests.select(F.explode(_positions(F.col("digest"), bits)).alias("position"))
        .groupBy("position")
        .agg(F.count("*").alias("hits"))
        .filter("hits > 1")
        .groupBy(F.bitmap_bucket_number("position").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("position")).alias("bitmap"))
    )


def _is_set(bitmap: Column, position: Column) -> Column:
    bit = F.bitmap_bit_position(position)
    byte = F.conv(F.hex(F.substring(bitmap, (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))


def mark_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    bits_per_row: int = 16,
    broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Groups rows with equal texts and says which row of each group stays.

    Returns one row per input row: the id, ``keep_id`` (the largest id of the
    group), ``group_size``, ``kept``, ``text_sha256``, and ``row``, a struct of the
    whole input row, so that no input column can clash with a result. Null texts
    are equal to empty ones. Rows that share both text and id are marked
    alike; ``without_copies`` keeps one of them.

    The filter takes ``bits_per_row`` bits for every row. It is broadcast while
    that is at most ``broadcast_bytes``; a larger one is joined by bucket.
    """
    keyed = docs.select(
        F.col(id_col).alias("id"),
        F.sha2(folded(F.col(text_col)), 256).alias("digest"),
        F.struct("*").alias("row"),
    )
    bits = 1 << max(15, (docs.count() * bits_per_row - 1).bit_length())
    repeated = stored(_repeated_positions(keyed, bits), "repeated-texts")
    if bits // 8 <= broadcast_bytes:
        repeated = F.broadcast(repeated)

    tested = keyed.withColumn("positions", _positions(F.col("digest"), bits))
    for i in (0, 1):
        position = F.col("positions")[i]
        level = repeated.select(F.col("bucket").alias(f"bucket{i}"), F.col("bitmap").alias(f"bitmap{i}"))
        tested = tested.join(level, F.bitmap_bucket_number(position) == F.col(f"bucket{i}"), "left")
    maybe = _is_set(F.col("bitmap0"), F.col("positions")[0]) & _is_set(F.col("bitmap1"), F.col("positions")[1])
    tested = tested.select("id", "digest", "row", maybe.alias("maybe"))

    single = tested.filter(~F.col("maybe")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest", "row"
    )
    candidates = tested.filter("maybe")
    groups = candidates.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    compared = candidates.join(groups, "digest").select("id", "keep_id", "group_size", "digest", "row")
    return single.unionByName(compared).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
        "row",
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of equal texts, with the input's columns."""
    kept = mark_copies(docs, id_col, text_col).filter("kept")
    repeated = kept.filter("group_size > 1").groupBy("text_sha256").agg(F.max_by("row", F.to_json("row")).alias("row"))
    return kept.filter("group_size = 1").select("row").unionByName(repeated.select("row")).select("row.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies among all documents, one row per document."""
    return mark_copies(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("row")
