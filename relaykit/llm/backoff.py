"""Language-model scores by stupid backoff, computed with joins.

The model is one table of counts over all texts: of words, and of pairs of neighbours.
A word scores its share among the followers of the word before it; where that pair was
not found at least twice, it scores its share of all words times a penalty. A text's
score is the mean logarithm over its words.

Texts are first cut into chunks of some million words. A chunk sends each of its words
and pairs once, with its count, to the part of the table that the hash belongs to. The
part adds the counts up and sends the totals back, and the chunk sums its texts' scores.
So a very frequent word costs a few bytes per chunk and not a row per use, and no task
holds more than one chunk or one part of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaykit.llm.common import stored, use_small_batches

#: Words after which a chunk ends. A text is never cut.
CHUNK_WORDS = 1 << 19
#: Characters of text for each part of the count table.
PART_CHARACTERS = 8 << 20
CHUNK = "chunk long, part int, grams binary, numbers binary, ids array<string>, lengths array<long>"


#: Hashes have 48 bits. Among a trillion different pairs one in 280 shares its hash.
HASH_SHIFT = np.uint64(16)


class WordHashes(dict):
    """Hashes of words, kept for the words seen in this task."""

    def __missing__(self, word: str) -> int:
        code = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass")) >> 16
        return code


def by_byte(numbers: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second ones, and so on: high bytes are
    mostly alike, and together they compress to little."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def from_bytes(data: bytes, kind: type) -> np.ndarray:
    """The inverse of ``by_byte``."""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def pair_hashes(words: np.ndarray) -> np.ndarray:
    """One hash for every word but the first, together with the word before it."""
    mixed = (words[:-1] ^ (words[:-1] >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + words[1:]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ (mixed >> np.uint64(32))) >> HASH_SHIFT


def _inner_pairs(lengths: np.ndarray) -> np.ndarray:
    """Which of a chunk's neighbours lie in the same text."""
    inner = np.ones(max(0, int(lengths.sum()) - 1), bool)
    ends = np.cumsum(lengths) - 1
    inner[ends[(ends >= 0) & (ends < len(inner))]] = False
    return inner


def _chunk(number: int, ids: list, texts: list[np.ndarray], parts: int) -> pd.DataFrame:
    """A row with the chunk's texts as numbers of words, and a row for each part
    of the count table with the words and pairs that belong there."""
    lengths = np.array([len(words) for words in texts], np.int64)
    every = np.concatenate(texts)
    words, places, uses = np.unique(every, return_inverse=True, return_counts=True)
    pairs, pair_uses = np.unique(pair_hashes(every)[_inner_pairs(lengths)], return_counts=True)
    grams, counts = np.concatenate([words, pairs]), np.concatenate([uses, pair_uses]).astype(np.uint32)
    order = np.argsort(grams, kind="stable")
    grams, counts = grams[order], counts[order]
    cuts = np.searchsorted((grams >> HASH_SHIFT) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1, dtype=np.uint64))
    # Frequent words get small numbers.
    ranked = np.argsort(-uses, kind="stable")
    ranks = np.empty(len(words), np.uint32)
    ranks[ranked] = np.arange(len(words))
    rows = [(number, -1, by_byte(words[ranked]), by_byte(ranks[places]), ids, lengths.tolist())]
    for part, (start, end) in enumerate(zip(cuts[:-1], cuts[1:])):
        if end > start:
            gaps = np.diff(grams[start:end], prepend=np.uint64(0))
            rows.append((number, part, by_byte(gaps), by_byte(counts[start:end]), None, None))
    return pd.DataFrame(rows, columns=["chunk", "part", "grams", "numbers", "ids", "lengths"])


def _totals(asked: pd.DataFrame) -> pd.DataFrame:
    """Answers every chunk's list of grams with their counts over all chunks."""
    lists = [np.cumsum(from_bytes(gaps, np.uint64), dtype=np.uint64) for gaps in asked["grams"]]
    counts = np.concatenate([from_bytes(numbers, np.uint32) for numbers in asked["numbers"]])
    grams, places = np.unique(np.concatenate(lists), return_inverse=True)
    totals = np.bincount(places, counts, len(grams)).astype(np.int64)[places]
    answers = np.split(totals, np.cumsum([len(one) for one in lists])[:-1])
    return pd.DataFrame({"chunk": asked["chunk"], "part": asked["part"], "totals": [by_byte(a) for a in answers]})


def backoff_scores(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", penalty: float = 0.4, least_pairs: int = 2
) -> DataFrame:
    """One row per input row: the id, ``n_words``, ``known_pairs`` (how many words were
    scored by their pair) and ``score``, the mean natural logarithm, null for texts
    without a word. Null texts have none.

    Words are separated by white space and compared in lower case, by their hashes."""
    use_small_batches(docs.sparkSession)
    kind = docs.schema[id_col].dataType
    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    parts = 1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_CHARACTERS

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, number = WordHashes(), TaskContext.get().partitionId() << 32
        ids, found, size = [], [], 0
        for batch in batches:
            for doc, text in zip(batch["id"], batch["text"]):
                words = (text or "").lower().split()
                ids.append(doc)
                found.append(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)))
                size += len(words)
                if size >= CHUNK_WORDS:
                    yield _chunk(number, ids, found, parts)
                    hashes.clear()
                    ids, found, size, number = [], [], 0, number + 1
        if ids:
            yield _chunk(number, ids, found, parts)

    chunks = stored(texts.mapInPandas(cut, CHUNK), "word-chunks")
    coded = chunks.filter("part = -1").select("chunk", "grams", "numbers", "ids", "lengths")
    asked = chunks.filter("part >= 0").select("chunk", "part", "grams", "numbers")
    answers = stored(asked.groupBy("part").applyInPandas(_totals, "chunk long, part int, totals binary"), "gram-totals")
    every_word = coded.select(F.explode("lengths").alias("n")).agg(F.sum("n")).first()[0] or 1

    def score(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        text = texts.iloc[0]
        lengths = np.asarray(text["lengths"], np.int64)
        words, places = from_bytes(text["grams"], np.uint64), from_bytes(text["numbers"], np.uint32)
        inner = _inner_pairs(lengths)
        pairs, pair_places = np.unique(pair_hashes(words[places])[inner], return_inverse=True)
        # The answers come in the order of the hashes, over words and pairs together.
        order = np.argsort(np.concatenate([words, pairs]), kind="stable")
        totals = np.zeros(len(order), np.int64)
        if len(order):
            totals[order] = np.concatenate([from_bytes(t, np.int64) for t in answers.sort_values("part")["totals"]])
        alone, both = totals[: len(words)][places], totals[len(words) :][pair_places]

        logs, known = np.log(penalty * alone / every_word), np.zeros(len(places), bool)
        found = both >= least_pairs
        seconds = np.flatnonzero(inner)[found] + 1
        logs[seconds], known[seconds] = np.log(both[found] / alone[seconds - 1]), True
        owner = np.repeat(np.arange(len(lengths)), lengths)
        sums = np.bincount(owner, logs, len(lengths))
        means = [float(s / n) if n else None for s, n in zip(sums, lengths)]
        return pd.DataFrame(
            {
                "id": list(text["ids"]),
                "n_words": lengths,
                "known_pairs": np.bincount(owner, known, len(lengths)).astype(np.int64),
                "score": pd.Series(means, dtype=object),
            }
        )

    scored = coded.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(
        score, "id string, n_words long, known_pairs long, score double"
    )
    return scored.select(F.col("id").cast(kind).alias(id_col), "n_words", "known_pairs", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How predictable every document is, given the whole corpus."""
    return backoff_scores(spark.read.parquet(f"{data_dir}/documents.parquet"))
