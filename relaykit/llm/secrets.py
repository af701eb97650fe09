"""Finds passwords, tokens and keys in texts.

Three plain patterns find secrets in their usual forms. A linear-chain conditional random
field then adds those in other forms. It tags tokens as the begin of a secret, its inside,
or outside, by the token's shape, the words around it and a feature of the whole text, and
the best sequence of tags for all tokens of a text is decoded with the Viterbi algorithm.
Where the scores leave no choice but outside, the text falls into parts that are decoded
on their own. The field learns from what the patterns find in a bounded sample of the same
texts.
"""

from __future__ import annotations

import bisect
import functools
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relaykit.llm.common import stored

#: What the patterns find, and the least length of a match or, for assignments, its value.
PATTERNS = {
    "assign": (re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
#: The kind of the secrets that only the random field finds.
TAGGED = "tagged"

_BREAKS = r"\s!-*,.:-@\[-^`{-~"
#: A run of letters, digits and the signs + / - _, or a single other mark.
TOKEN = re.compile(rf"[^{_BREAKS}]+|[^\s]")
OUTSIDE, BEGIN, INSIDE = range(3)
BUCKETS = 1 << 16
#: Where the tokens stand that describe a token: itself, the three before it, the one after.
PLACES = (0, -3, -2, -1, 1)
#: Longest part of a text to learn from, in tokens, and what it holds around a secret.
STRETCH, AROUND = 16, 4
#: Parts without a secret to learn from in one text.
CLEAN_STRETCHES = 4
#: Tokens whose scores a worker keeps from one text to the next, and their characters.
MOST_TOKENS, MOST_CHARACTERS = 200_000, 20_000_000


def plain_secrets(text: str) -> list[tuple[int, int, str, int]]:
    """Start, end and kind of every match of the patterns, and where its value begins."""
    found = []
    for kind, (pattern, value, least) in PATTERNS.items():
        found += [(*m.span(), kind, m.start(value)) for m in pattern.finditer(text) if len(m[value]) >= least]
    kinds = list(PATTERNS)
    return sorted(found, key=lambda s: (s[0], kinds.index(s[2])))


def _shape(token: str) -> list[str]:
    """A token's word, if it is a short one, and its kind, length and variety."""
    size = min(len(token).bit_length(), 7)
    if len(token) == 1 or token.isalpha():
        return [f"letters {size}", *([token.lower()] if len(token) <= 12 else [])]
    digits = 4 * sum(c.isdigit() for c in token) // len(token)
    hexadecimal = not token.lower().strip("0123456789abcdef")
    return [
        f"size {size}",
        f"digits {size} {digits}",
        f"varied {size} {4 * len(set(token)) // len(token)}",
        f"hexadecimal {size} {hexadecimal}",
        f"cases {size} {token.upper() != token} {token.lower() != token}",
    ]


#: Checksums of the places, which those of the features there go on from.
_PLACED = [zlib.crc32(b"%d " % place) for place in PLACES]


@functools.lru_cache(20_000)
def _buckets(token: str) -> tuple[tuple[int, ...], ...]:
    """The features of a token for each of the places where it may stand."""
    shape = [f.encode("utf-8", "replace") for f in _shape(token)]
    return tuple(tuple(zlib.crc32(f, placed) % BUCKETS for f in shape) for placed in _PLACED)


def _whole(text: str) -> int:
    """The feature of a whole text: how much of it is code-like marks."""
    marks = sum(text.count(c) for c in "={}[]();\"'")
    return zlib.crc32(f"marks {min(9, 200 * marks // max(1, len(text)))}".encode()) % BUCKETS


def described(tokens: list[str], whole: int, start: int, end: int) -> list[list[int]]:
    """The features of the tokens from ``start`` to ``end``: of each one itself, of those
    around it and of the whole text."""
    return [
        [whole, *(f for k, place in enumerate(PLACES) if 0 <= i + place < len(tokens) for f in _buckets(tokens[i + place])[k])]
        for i in range(start, end)
    ]


@dataclass(frozen=True)
class Field:
    """A fitted random field: weights of features by tag, and of neighbouring tags."""

    features: np.ndarray
    steps: np.ndarray

    @functools.cached_property
    def tokens(self) -> TokenScores:
        return TokenScores(self.features)


class TokenScores(dict):
    """What each token adds to the scores of the tags, by the place where it stands. As a
    mapping it holds the tokens' rows in ``values``."""

    def __init__(self, features: np.ndarray):
        super().__init__()
        self.features = features
        self.characters = 0
        self.values = np.zeros((1024, len(PLACES), 3), np.float32)

    def _add(self, tokens: list[str]) -> None:
        """Gives new tokens their rows, all at once."""
        shapes = [[f.encode("utf-8", "replace") for f in _shape(token)] for token in tokens]
        found = np.array([zlib.crc32(f, placed) for shape in shapes for f in shape for placed in _PLACED]) % BUCKETS
        starts = np.cumsum([0, *map(len, shapes[:-1])])
        first = len(self)
        while first + len(tokens) > len(self.values):
            self.values = np.concatenate([self.values, np.zeros_like(self.values)])
        added = self.features[found.reshape(-1, len(PLACES))]
        self.values[first : first + len(tokens)] = np.add.reduceat(added, starts)
        self.update(zip(tokens, range(first, first + len(tokens))))
        self.characters += sum(map(len, tokens))

    def of(self, text: str, tokens: list[str]) -> np.ndarray:
        """The scores of every token of a text for each tag."""
        if len(self) > MOST_TOKENS or self.characters > MOST_CHARACTERS:
            self.clear()
            self.characters = 0
        if new := [token for token in set(tokens) if token not in self]:
            self._add(new)
        rows = np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))
        scores = self.values[rows, 0] + self.features[_whole(text)]
        for k, place in enumerate(PLACES[1:], 1):
            if place < 0:
                scores[-place:] += self.values[rows[:place], k]
            else:
                scores[:-place] += self.values[rows[place:], k]
        return scores


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis, keepdims=True)
    return np.log(np.exp(x - most).sum(axis)) + most.squeeze(axis)


def fit_field(described: list[list[list[int]]], tags: list[list[int]], rounds: int = 80, rate: float = 0.3, decay: float = 1e-3) -> Field:
    """Fits a field to tagged chains by gradient steps on their likelihood.

    Every chain begins and ends next to tokens that are outside. All have part in every
    step, laid out in one array with such tokens around them."""
    n, length = len(described), max(map(len, described)) + 2
    y, scores_fixed = np.zeros((n, length), np.int64), np.tile([0.0, -1e4, -1e4], (n, length, 1))
    row, feature = [], []
    for i, (chain, own) in enumerate(zip(described, tags)):
        y[i, 1 : len(own) + 1] = own
        scores_fixed[i, 1 : len(own) + 1] = 0
        for j, found in enumerate(chain, 1):
            row += [i * length + j] * len(found)
            feature += found
    known, feature = np.unique(np.array(feature), return_inverse=True)
    row, truth = np.array(row), np.eye(3)[y]
    pairs = np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:])
    weights, steps = np.zeros((len(known), 3)), np.zeros((3, 3))
    squares = [np.full_like(weights, 1e-8), np.full_like(steps, 1e-8)]
    sums = lambda at, values, size: np.stack([np.bincount(at, values[:, tag], size) for tag in range(3)], 1)

    for _ in range(rounds):
        scores = scores_fixed + sums(row, weights[feature], n * length).reshape(n, length, 3)
        forward, backward = scores.copy(), np.zeros_like(scores)
        for i in range(1, length):
            forward[:, i] += _log_sum(forward[:, i - 1, :, None] + steps, 1)
        for i in reversed(range(length - 1)):
            backward[:, i] = _log_sum(steps + (scores[:, i + 1] + backward[:, i + 1])[:, None], 2)
        total = _log_sum(forward[:, -1], 1)[:, None, None]
        wrong = (truth - np.exp(forward + backward - total)).reshape(-1, 3)
        both = forward[:, :-1, :, None] + steps + (scores[:, 1:] + backward[:, 1:])[:, :, None]
        gradients = sums(feature, wrong[row], len(known)), pairs - np.exp(both - total[..., None]).sum((0, 1))
        for values, gradient, square in zip((weights, steps), gradients, squares):
            gradient = gradient / n - decay * values
            square += gradient**2
            values += rate * gradient / np.sqrt(square)
    every = np.zeros((BUCKETS, 3), np.float32)
    every[known] = weights
    return Field(every, steps)


def best_tags(scores: np.ndarray, steps: np.ndarray) -> list[int]:
    """The best sequence of tags (Viterbi) between two outside tokens."""
    # Plain numbers: for three tags they are faster than arrays.
    into = steps.T.tolist()
    best, back = [reach[OUTSIDE] + own for reach, own in zip(into, scores[0].tolist())], []
    for own in scores[1:].tolist():
        reached = [[b + step for b, step in zip(best, reach)] for reach in into]
        best = [max(r) for r in reached]
        back.append([r.index(m) for r, m in zip(reached, best)])
        best = [m + o for m, o in zip(best, own)]
    ends = [b + step for b, step in zip(best, into[OUTSIDE])]
    tags = [ends.index(max(ends))]
    for before in reversed(back):
        tags.append(before[tags[-1]])
    return tags[::-1]


def tagged_secrets(text: str, field: Field) -> list[tuple[int, int]]:
    """The spans that the field takes for secrets."""
    tokens = TOKEN.findall(text)
    if not tokens:
        return []
    scores, steps = field.tokens.of(text, tokens), field.steps
    # The most that neighbours can add to a tag beyond what they add to outside. A token
    # that stays behind by more is outside in the best sequence, whatever the others are.
    around = steps[:, :, None] + steps[None]
    most = (around - around[:, OUTSIDE, None]).max((0, 2))
    open_ = np.flatnonzero((scores + most - scores[:, :1])[:, 1:].max(1) >= 0)
    tags = {}
    for part in np.split(open_, np.flatnonzero(np.diff(open_) > 1) + 1) if len(open_) else []:
        tags |= {i: tag for i, tag in zip(part.tolist(), best_tags(scores[part], steps)) if tag != OUTSIDE}
    found = []
    for i, match in enumerate(TOKEN.finditer(text)) if tags else []:
        if tags.get(i) == INSIDE and i - 1 in tags:
            found[-1] = (found[-1][0], match.end())
        elif i in tags:
            found.append(match.span())
    return found


def _lessons(text: str) -> Iterator[tuple[bool, list[list[int]], list[int]]]:
    """Parts of a text: whether there is a secret in them, their tokens' features and tags.

    They are those around what the patterns find, and a few others: with digits, which look
    most like secrets, and without."""
    spans = [m.span() for m in TOKEN.finditer(text)]
    tokens, whole = [text[a:b] for a, b in spans], _whole(text)
    tags, starts, secret = [OUTSIDE] * len(spans), [a for a, _ in spans], []
    for value, end in sorted({(value, end) for _, end, _, value in plain_secrets(text)}):
        first, last = max(0, bisect.bisect_right(starts, value) - 1), bisect.bisect_left(starts, end)
        if tags[first] == OUTSIDE:
            tags[first:last] = [BEGIN] + [INSIDE] * (last - first - 1)
            secret.append((max(0, first - AROUND), min(len(tokens), last + AROUND, first + STRETCH)))
    for start, end in secret:
        yield True, described(tokens, whole, start, end), tags[start:end]
    clean = [i for i in range(0, len(tokens), STRETCH) if not any(tags[i : i + STRETCH])]
    numbered = [i for i in clean if any(c.isdigit() for t in tokens[i : i + STRETCH] for c in t)]
    for i in {*numbered[: CLEAN_STRETCHES - 1], *clean[-1:]}:
        end = min(len(tokens), i + STRETCH)
        yield False, described(tokens, whole, i, end), tags[i:end]


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_texts: int = 20_000, most_chains: int = 3_000) -> Field | None:
    """Fits the field to what the patterns find in at most ``most_texts`` texts, picked by
    a hash of their id: at most ``most_chains`` chains with a secret and as many without.
    Returns none if there is no secret to learn from."""
    ids = docs.select(F.col(id_col).alias("id")).filter("id is not null").orderBy(F.xxhash64("id"), "id").limit(most_texts)
    picked = stored(ids.distinct(), "secret-sample")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(picked), "id")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [lesson for text in batch["text"] for lesson in _lessons(text or "")]
            yield pd.DataFrame(rows, columns=["secret", "features", "tags"])

    lessons = stored(texts.select("text").mapInPandas(cut, "secret boolean, features array<array<int>>, tags array<int>"), "secret-chains")
    order = [F.xxhash64("features"), "features", "tags"]
    rows = [r for kind in ("secret", "not secret") for r in lessons.filter(kind).orderBy(*order).limit(most_chains).collect()]
    if not rows or not rows[0].secret:
        return None
    return fit_field([r.features for r in rows], [r.tags for r in rows])


def secrets_in(text: Column, field: Field | None) -> Column:
    """All secrets of a text: an array of ``kind``, ``start`` and ``end`` (in characters,
    end exclusive), by start and then in the order of the patterns. What the field finds
    is added where no pattern's match overlaps it, as kind ``tagged``; without a field
    only the patterns count. Null and empty texts have none."""

    def spelled(text: str) -> list[str]:
        plain = plain_secrets(text)
        added = tagged_secrets(text, field) if field else []
        more = [(a, b, TAGGED, a) for a, b in added if all(b <= start or end <= a for start, end, *_ in plain)]
        return [f"{kind}:{a}:{b}" for a, b, kind, _ in sorted(plain + more, key=lambda s: s[0])]

    @F.pandas_udf("array<string>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([spelled(text or "") for text in texts], dtype=object)

    part = lambda s, i: F.split(s, ":")[i]
    return F.transform(
        find(text),
        lambda s: F.struct(
            part(s, 0).alias("kind"), part(s, 1).cast("long").alias("start"), part(s, 2).cast("long").alias("end")
        ),
    )


def with_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", out: str = "secrets") -> DataFrame:
    """Adds the secrets of every text, found with a field learned from the same texts,
    and replaces a column named ``out``."""
    return docs.withColumn(out, secrets_in(F.col(text_col), train(docs, id_col, text_col)))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in all documents: how many each pattern finds, a digest of those, and
    all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    spelled = F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    found = with_secrets(docs).select("doc_id", spelled.alias("spans"))
    of = lambda kind: F.filter("spans", lambda s: s.startswith(f"{kind}:"))
    plain = F.filter("spans", lambda s: ~s.startswith(f"{TAGGED}:"))
    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(F.array_join(plain, ","), 256).alias("base_sha256"),
        F.array_join("spans", ",").alias("spans"),
    )
