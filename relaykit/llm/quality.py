"""A quality classifier: logistic regression on hashed word n-grams.

Texts are cut into words and runs of symbols. Single ones and pairs of neighbours
are hashed into a fixed number of weights. The weights are learned with
follow-the-regularised-leader updates, which keep most of them at zero, on several
shards of a bounded sample of labelled rows, and averaged. A score is the sparse dot
product of a text's n-grams with the weights.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaykit.llm.common import held_out, stored, use_small_batches

TOKEN = re.compile(r"\w+|[^\w\s]+")
#: Number of weights; the model's size whatever the corpus.
BUCKETS = 1 << 18
SHARDS = 4
#: Tokens whose codes a Python worker keeps. It keeps that memory as long as it lives.
KEPT_CODES = 200_000


class Codes(dict):
    """Hash codes of tokens, kept for the tokens seen in this worker."""

    def __missing__(self, token: str) -> int:
        code = zlib.crc32(token.encode("utf-8", "surrogatepass"))
        if len(token) < 100:
            self[token] = code
        return code


@functools.cache
def token_codes() -> Codes:
    """This worker's codes, kept from one task to the next."""
    return Codes()


def features(text: str | None, codes: Codes) -> np.ndarray:
    """The buckets of a text's single tokens and pairs, with repeats.

    A token equal to the one before it counts as the mark of a repeat, whatever
    the word, so that stuttering texts look alike."""
    if len(codes) > KEPT_CODES:
        codes.clear()
    tokens = TOKEN.findall(text or "")
    one = np.fromiter(map(codes.__getitem__, tokens), np.uint64, len(tokens))
    if len(one) > 1:
        one[1:][one[1:] == one[:-1]] = 1
    pairs = one[:-1] * np.uint64(0x9E3779B1) + one[1:] * np.uint64(0x85EBCA77)
    pairs ^= pairs >> np.uint64(29)
    return (np.concatenate([one, pairs]) % np.uint64(BUCKETS)).astype(np.int64)


def fit_ftrl(
    texts: pd.Series, labels: pd.Series, alpha: float = 0.3, beta: float = 1.0, l1: float = 0.05, l2: float = 0.1, epochs: int = 3
) -> tuple[np.ndarray, float]:
    """Learns weights and a bias with follow-the-regularised-leader updates, one
    text at a time. The last place of the arrays is the bias."""
    z, n, codes = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1), Codes()
    rows = []
    for text in texts:
        found, count = np.unique(features(text, codes), return_counts=True)
        rows.append((np.append(found, BUCKETS), np.append(count / np.sqrt(max(1, count.sum())), 1.0)))

    def weights(at):
        w = -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2)
        return np.where(np.abs(z[at]) <= l1, 0.0, w)

    for _ in range(epochs):
        for (at, x), label in zip(rows, labels):
            w = weights(at)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            sigma = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha
            z[at] += g - sigma * w
            n[at] += g * g
    every = weights(slice(None))
    return every[:-1].astype(np.float32), float(every[-1])


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", most_rows: int = 20_000
) -> tuple[np.ndarray, float]:
    """Fits the classifier on at most ``most_rows`` labelled rows, picked by a hash of
    their id. Rows without a label are left out. Without any row, all scores are 0.5."""
    picked = stored(
        labels.filter(F.col(label_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(most_rows),
        "labelled-sample",
    )
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(picked), "id")

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id", key=lambda ids: ids.map(lambda i: zlib.crc32(str(i).encode())))
        weights, bias = fit_ftrl(group["text"], group["label"])
        return pd.DataFrame({"weights": [weights.tobytes()], "bias": [bias]})

    shards = rows.groupBy(F.pmod(F.xxhash64("id", F.lit(3)), F.lit(SHARDS))).applyInPandas(fit, "weights binary, bias double")
    models = sorted(shards.collect(), key=lambda m: m["bias"])
    if not models:
        return np.zeros(BUCKETS, np.float32), 0.0
    return (
        np.mean([np.frombuffer(m["weights"], np.float32) for m in models], axis=0, dtype=np.float64).astype(np.float32),
        float(np.mean([m["bias"] for m in models])),
    )


def with_quality(docs: DataFrame, model: tuple[np.ndarray, float], text_col: str = "text", out: str = "score") -> DataFrame:
    """Adds the probability that a text is good, replacing a column of that name.
    Null and empty texts get the score of a text without words."""
    use_small_batches(docs.sparkSession)
    weights, bias = model

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codes = token_codes()
        for texts in batches:
            found = (features(text, codes) for text in texts)
            margins = [bias + float(weights[at].sum(dtype=np.float64)) / np.sqrt(max(1, len(at))) for at in found]
            yield pd.Series(1 / (1 + np.exp(-np.clip(margins, -30, 30))), dtype="float64")

    return docs.withColumn(out, score(F.col(text_col)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out("doc_id", 5, 0))
    return with_quality(docs, train(docs, labels)).select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
