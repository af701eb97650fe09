"""Language identification in two steps: family first, then the language.

Texts are described by the letter n-grams of their words. One linear support vector
machine per family separates it from the others; within the chosen family, one machine
for each pair of languages votes.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaykit.llm.common import held_out, stored

#: Families of common languages, by ISO 639-1 code. Others are families of their own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "af", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "pt", "it", "ca", "gl", "ro"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk"),
}
BITS = 12
DIMENSIONS = 1 << BITS
SCALE = np.float32(30)
UNKNOWN = "und"


def family_of(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


@functools.cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def describe(text: str | None) -> np.ndarray | None:
    """The shares of the buckets among a text's letter n-grams, times ``SCALE``.

    N-grams have one to four characters; all characters that are no letters are alike
    and stand only at an end, where they mark that a word begins or ends there. None
    for a text without letters."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return None
    codes = np.pad(np.where(letter, codes, 0), 1)
    counts, shown, hashes = np.zeros(DIMENSIONS, np.int64), codes != 0, np.zeros(len(codes), np.uint32)
    inner = shown
    for n in range(1, 5):
        size = len(codes) - n + 1
        if size < 1:
            break
        hashes = hashes[:size] * np.uint32(0x9E3779B1) + codes[n - 1 :] + np.uint32(n)
        if n > 2:  # all characters between the ends are letters
            inner = inner[:size] & shown[n - 2 : n - 2 + size]
        keep = shown if n == 1 else shown[:size] | shown[1 : size + 1] if n == 2 else inner
        if n == 2:
            inner = np.ones(size, bool)
        mixed = hashes[keep] * np.uint32(0x85EBCA6B)
        counts += np.bincount(mixed >> np.uint32(32 - BITS), minlength=DIMENSIONS)
    return counts.astype(np.float32) * (SCALE / np.float32(counts.sum()))


def fit_svm(x: np.ndarray, y: np.ndarray, strength: float = 1e-4, steps: int = 2000, batch: int = 64) -> np.ndarray:
    """A linear support vector machine: hinge loss, trained by averaged
    sub-gradient steps with balanced classes. The last weight is the bias."""
    rng = np.random.default_rng(7)
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    sides = np.flatnonzero(y > 0), np.flatnonzero(y < 0)
    w, mean = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for step in range(1, steps + 1):
        at = np.concatenate([rng.choice(side, batch // 2) for side in sides])
        wrong = at[y[at] * (x[at] @ w) < 1]
        rate = 1 / (strength * (step + 1000))
        w = (1 - rate * strength) * w + rate / batch * (y[wrong] @ x[wrong]) * 0.1
        mean += w / steps
    return mean


class LanguageModel:
    """The machines, as columns of ``weights``: one for each family in ``families``,
    then one for each pair in ``pairs``."""

    def __init__(self, languages: list[str], machines: dict[str, np.ndarray]):
        self.languages = languages
        self.families = sorted({family_of(x) for x in languages})
        self.pairs = [(a, b) for a, b in combinations(languages, 2) if family_of(a) == family_of(b)]
        names = [*self.families, *(f"{a} {b}" for a, b in self.pairs)]
        none = np.zeros(DIMENSIONS + 1)
        self.weights = np.stack([machines.get(name, none) for name in names], axis=1) if names else none[:, None]

    def decide(self, outputs: np.ndarray) -> tuple[str, float]:
        """The language for a text's outputs, and how sure the closest decision
        on the way to it was."""
        by_family = dict(zip(self.families, outputs))
        family = max(self.families, key=by_family.get)
        others = [v for k, v in by_family.items() if k != family]
        margin = by_family[family] - max(others) if others else 4.0
        votes = {x: [0, 0.0] for x in self.languages if family_of(x) == family}
        for (a, b), output in zip(self.pairs, outputs[len(self.families) :]):
            if a in votes:
                for language, side in ((a, output), (b, -output)):
                    votes[language][0] += side > 0
                    votes[language][1] += side
        language = max(votes, key=lambda x: (votes[x], x))
        closest = [abs(o) for p, o in zip(self.pairs, outputs[len(self.families) :]) if language in p]
        return language, float(1 / (1 + np.exp(-2 * min([margin, *closest]))))


def train(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = 500
) -> LanguageModel:
    """Fits the machines on about ``per_language`` rows of each language, picked by a
    hash of their id. Rows without a language or a letter are left out."""
    known = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    )
    counts = stored(known.groupBy("lang").agg(F.count("*").alias("rows")), "language-counts")
    languages = sorted(r["lang"] for r in counts.collect())
    draw = F.pmod(F.xxhash64("id", F.lit(11)), F.lit(1 << 30)) / (1 << 30)
    families = sorted({family_of(x) for x in languages})
    sides = [(x, f, 1 if f == family_of(x) else -1) for x in languages for f in families]
    for a, b in combinations(languages, 2):
        if family_of(a) == family_of(b):
            sides += [(a, f"{a} {b}", 1), (b, f"{a} {b}", -1)]
    problems = docs.sparkSession.createDataFrame(sides, "lang string, problem string, side int")

    @F.pandas_udf("binary")
    def described(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: b"" if (x := describe(text)) is None else x.tobytes())

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["id", "x"])
        y = group["side"].to_numpy(np.float32)
        x = np.stack([np.frombuffer(b, np.float32) for b in group["x"]])
        w = fit_svm(x, y) if len(set(y)) == 2 else np.append(np.zeros(DIMENSIONS), y[0])
        return pd.DataFrame({"problem": group["problem"].iloc[:1], "weights": [w.tobytes()]})

    sample = (
        known.join(counts, "lang")
        .filter(draw * F.col("rows") < per_language)
        .select("id", "lang", described("text").alias("x"))
        .filter("octet_length(x) > 0")
        .join(F.broadcast(problems), "lang")
    )
    machines = sample.groupBy("problem").applyInPandas(fit, "problem string, weights binary").collect()
    return LanguageModel(languages, {m["problem"]: np.frombuffer(m["weights"]) for m in machines})


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1), replacing columns of these names.
    Texts without a letter get ``und`` and 0."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        def one(text: str | None) -> tuple[str, float]:
            x = describe(text) if model.languages else None
            return (UNKNOWN, 0.0) if x is None else model.decide(x @ model.weights[:-1] + model.weights[-1])

        for texts in batches:
            yield pd.DataFrame([one(text) for text in texts], columns=["lang_pred", "score"])

    found = docs.withColumn("lang_pred", predict(F.col(text_col)))
    return found.withColumn("score", F.col("lang_pred.score")).withColumn("lang_pred", F.col("lang_pred.lang_pred"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of all documents, learned from three quarters of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = train(docs.filter(~held_out("doc_id", 4, 2)))
    return with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score"
    )
