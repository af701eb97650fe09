"""Near-duplicate texts by consistent weighted sampling.

A text is the set of its five-word shingles, weighted by their frequency in the text
and their rarity in the corpus. Improved consistent weighted sampling draws samples
that two texts share with a probability equal to their weighted Jaccard similarity.
Samples are combined into bands; texts that share a band are candidates, and their
similarity is then computed in full.

Equal texts are grouped beforehand. Within a band's group the members are compared
with one leader, not with each other, and only what links have not yet joined goes on to
a further round. So a group of copies costs a few comparisons per member. What is still
separate in the end is compared member by member, in large groups by blocks, as products
of small matrices.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaykit.llm.common import stored, use_small_batches
from relaykit.llm.quality import Codes, KEPT_CODES, token_codes
from relaykit.operators.graph import component_labels

WORDS = 5
BANDS, ROWS = 24, 5
#: Rounds in which each group has one leader.
ROUNDS = 3
#: Members of a block, and the comparisons in a group from which on it is compared in blocks.
BLOCK, MANY = 512, 1_000
#: Rows of the table of random numbers; shingles that share one share its numbers.
DRAWS = 1 << 14
#: Counters in each of the two rows of the frequency sketch.
WIDTH = 1 << 17
#: Slices in which the counters travel, and the tasks whose slices are summed first.
SLICES, TASKS = 16, 256
#: Shingles in at most this share of the texts weigh 1, commoner ones less.
RARE, LEAST_WEIGHT = 0.02, 0.8


def shingles(text: str | None, codes: Codes) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of a text's shingles in ascending order, and how often each occurs.
    A text of fewer than five words is one shingle, one without words none."""
    if len(codes) > KEPT_CODES:
        codes.clear()
    words = (text or "").lower().split()
    one = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    count = max(1, len(one) - WORDS + 1) if len(one) else 0
    mixed = np.zeros(count, np.uint64)
    for i in range(min(WORDS, len(one))):
        mixed = (mixed ^ one[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed, return_counts=True)


def _slots(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (hashes % np.uint64(WIDTH)).astype(np.int64), (hashes >> np.uint64(40)).astype(np.int64) % WIDTH


def shingle_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many texts the shingles occur, as a count-min sketch over all of them.

    The sketch has a fixed size. It overstates a share of texts by about the mean
    number of shingles in a text divided by ``WIDTH``, however many texts there are.
    Every task sends its counters in slices, which are summed in two steps, so that no
    task adds up more than a fraction of what all the others sent."""
    wide = 2 * WIDTH // SLICES

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, counts = token_codes(), np.zeros((2, WIDTH), np.int64)
        for batch in batches:
            for text in batch["text"]:
                for row, slots in zip(counts, _slots(shingles(text, codes)[0])):
                    np.add.at(row, slots, 1)
        slices = [row.tobytes() for row in counts.reshape(SLICES, wide)]
        yield pd.DataFrame({"slice": range(SLICES), "task": TaskContext.get().partitionId(), "counts": slices})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(wide, np.int64)
        for counts in group["counts"]:
            total += np.frombuffer(counts, np.int64)
        return pd.DataFrame({"slice": group["slice"][:1], "task": 0, "counts": [total.tobytes()]})

    schema = "slice int, task int, counts binary"
    parts = texts.select("text").mapInPandas(count, schema)
    for batch in (F.expr(f"task div {TASKS}"), F.lit(0)):
        parts = parts.groupBy("slice", batch.alias("batch")).applyInPandas(add, schema)
    total = {row["slice"]: np.frombuffer(row["counts"], np.int64) for row in parts.collect()}
    return np.concatenate([total.get(i, np.zeros(wide, np.int64)) for i in range(SLICES)]).reshape(2, WIDTH)


class Sampler:
    """Weighs and samples texts, given the ``frequencies`` of shingles in ``texts``
    texts. Equal seeds make equal draws in every worker."""

    def __init__(self, frequencies: np.ndarray, texts: int):
        idf = np.log(max(2, texts) / np.maximum(1, frequencies)) / np.log(1 / RARE)
        self.rarity = np.clip(np.round(idf * 20) / 20, LEAST_WEIGHT, 1).astype(np.float32)
        self.codes, self.last = Codes(), (None, None)

    def __getstate__(self):
        return self.rarity

    def __setstate__(self, rarity):
        self.rarity, self.codes, self.last = rarity, token_codes(), (None, None)
        rng, shape = np.random.default_rng(2010), (DRAWS, BANDS * ROWS)
        self.r = rng.gamma(2, 1, shape).astype(np.float32)
        self.log_c = np.log(rng.gamma(2, 1, shape)).astype(np.float32)
        self.beta = rng.random(shape, np.float32)
        self.usual = self.log_c + self.r * self.beta - self.r  # for weight 1

    def weigh(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        hashes, counts = shingles(text, self.codes)
        return hashes, counts * self._rarities(hashes)

    def _rarities(self, hashes: np.ndarray) -> np.ndarray:
        first, second = _slots(hashes)
        return np.maximum(self.rarity[0][first], self.rarity[1][second])

    def bands(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One number per band; none for a text without shingles."""
        if not len(hashes):
            return np.zeros(0, np.int64)
        columns = np.arange(BANDS * ROWS)
        best = np.full(len(columns), np.inf, np.float32)
        sample = np.zeros(len(columns), np.uint64)
        for unusual in (False, True):
            chosen = np.flatnonzero((weights != 1) == unusual)
            for at in np.array_split(chosen, len(chosen) // 4096 + 1):
                if not len(at):
                    continue
                rows = (hashes[at] % np.uint64(DRAWS)).astype(np.int64)
                level = None
                if unusual:
                    r, beta = self.r[rows], self.beta[rows]
                    level = np.floor(np.log(weights[at], dtype=np.float32)[:, None] / r + beta)
                    values = self.log_c[rows] - r * (level - beta) - r
                else:
                    values = self.usual[rows]
                least = values.argmin(axis=0)
                found = values[least, columns]
                steps = 0 if level is None else level[least, columns].astype(np.int64).astype(np.uint64)
                drawn = hashes[at][least] + np.uint64(0x9E3779B97F4A7C15) * steps
                closer = found < best
                best[closer], sample[closer] = found[closer], drawn[closer]
        mixed = np.zeros(BANDS, np.uint64)
        for column in sample.reshape(BANDS, ROWS).T:
            mixed = (mixed ^ column) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return mixed.view(np.int64)

    def similarity(self, a: str, b: str) -> float:
        """The weighted or the plain Jaccard similarity of two texts, whichever is
        larger: copies of a very common text have common shingles, and weights alone
        would make too much of their few differences."""
        if self.last[0] != a:
            self.last = a, self.weigh(a)
        (ha, wa), (hb, wb) = self.last[1], self.weigh(b)
        shared, ia, ib = np.intersect1d(ha, hb, assume_unique=True, return_indices=True)
        least = float(np.minimum(wa[ia], wb[ib]).sum())
        weighted = least / max(1e-9, float(wa.sum()) + float(wb.sum()) - least)
        return max(weighted, len(shared) / max(1, len(ha) + len(hb) - len(shared)))

    def similarities(self, left: list[str], right: list[str]) -> np.ndarray:
        """``similarity`` of each text on the left with each on the right.

        The n-th use of a shingle in a text is a column of its own, so that the shared
        weight of two texts is the product of their rows."""
        owners, columns, weights, firsts = [], [], [], []
        for i, text in enumerate([*left, *right]):
            hashes, counts = shingles(text, self.codes)
            use = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            columns.append(np.repeat(hashes, counts) + use.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            weights.append(np.repeat(self._rarities(hashes), counts))
            firsts.append((use == 0).astype(np.float32))
            owners.append(np.full(len(use), i))
        owner = np.concatenate(owners)
        _, column, uses = np.unique(np.concatenate(columns), return_inverse=True, return_counts=True)
        shared = np.flatnonzero(uses[column] > 1)
        shared = shared[np.argsort(column[shared], kind="stable")]
        column = np.unique(column[shared], return_inverse=True)[1]
        best = np.zeros((len(left), len(right)))
        for values in (np.concatenate(weights), np.concatenate(firsts)):
            sums, common = np.bincount(owner, values, len(left) + len(right)), np.zeros(best.shape)
            for start in range(0, int(column.max(initial=-1)) + 1, 4096):
                low, high = np.searchsorted(column, [start, start + 4096])
                at, rows = shared[low:high], np.zeros((len(sums), 4096), np.float32)
                rows[owner[at], column[low:high] - start] = np.sqrt(values[at])
                common += rows[: len(left)] @ rows[len(left) :].T
            union = sums[: len(left), None] + sums[None, len(left) :] - common
            best = np.maximum(best, common / np.maximum(union, 1e-9))
        return best


def joining_pairs(left: np.ndarray, right: np.ndarray) -> list[int]:
    """The places of those pairs of parts that suffice to connect all that ``left`` and
    ``right`` connect pair by pair."""
    above, found = {}, []

    def top(part):
        while (up := above.get(part, part)) != part:
            above[part] = above.get(up, up)
            part = up
        return part

    for place, (x, y) in enumerate(zip(left, right)):
        x, y = top(x), top(y)
        if x != y:
            above[x] = y
            found.append(place)
    return found


def similar_in_blocks(texts: DataFrame, parts: DataFrame, sampler, similarity: float) -> DataFrame:
    """Links ``(a, b)`` between similar members of different parts, in the groups of
    ``parts (band, key, id, part)``.

    Groups are cut into blocks. Every two blocks meet in a task of their own, which
    compares all their members. Of the links between parts that a task has already
    joined it returns none, since they would not change a class."""
    group, kind = ["band", "key"], texts.schema["id"].dataType.simpleString()
    sizes = parts.groupBy(*group).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = (
        parts.join(sizes, group)
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(*group, "part", "id", "own", F.least("own", "other").alias("row"), F.greatest("own", "other").alias("column"))
    )

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        own = sampler.value
        left, right = block[block["own"] == block["row"]], block[block["own"] == block["column"]]
        (x, p, a), (y, q, b) = ([side[c].to_numpy() for c in ("id", "part", "text")] for side in (left, right))
        apart = p[:, None] != q[None, :]
        if not apart.any():
            return pd.DataFrame({"a": x[:0], "b": y[:0]})
        alike = own.similarities(list(a), list(b))
        for i, j in np.argwhere(apart & (np.abs(alike - similarity) < 1e-4)):  # too close for products of floats
            alike[i, j] = own.similarity(a[i], b[j])
        i, j = np.nonzero(apart & (alike >= similarity))
        chosen = joining_pairs(p[i], q[j])
        return pd.DataFrame({"a": x[i[chosen]], "b": y[j[chosen]]})

    found = placed.join(texts, "id").groupBy(*group, "row", "column").applyInPandas(compare, f"a {kind}, b {kind}")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def near_copy_links(texts: DataFrame, members: DataFrame, sampler, similarity: float) -> DataFrame:
    """Links ``(a, b)`` between similar texts that share a band.

    ``texts (id, text)``; ``members (band, key, id)``. In each round a member of every
    group leads and is compared with those that no links join to it yet; first the
    least one, then the least of a part picked at random. In the last round all members
    of parts that are still separate are compared with each other, so no two similar
    texts of a group stay apart. A group that links already hold together needs no
    further comparison."""

    @F.pandas_udf("double")
    def compare(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        own = sampler.value
        for a, b in batches:
            yield pd.Series([own.similarity(x, y) for x, y in zip(a, b)], dtype="float64")

    group = ["band", "key"]
    side = lambda name: texts.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))
    compared, parts = None, members.withColumn("part", F.col("id"))
    for turn in range(ROUNDS + 1):
        if turn < ROUNDS:
            leaders = parts.groupBy(*group, "part").agg(F.min("id").alias("leader")) if turn else parts.withColumn("leader", F.col("id"))
            order = F.xxhash64("part", F.lit(turn)) if turn else F.col("id")
            leaders = leaders.groupBy(*group).agg(F.min(F.struct(order.alias("order"), "part", "leader")).alias("first"))
            leaders = leaders.select(*group, "first.part", "first.leader")
        else:
            large = parts.groupBy(*group).agg(F.count("*").alias("n")).filter(F.col("n") * F.col("n") >= MANY).select(*group)
            large = stored(large, "large-groups")
            leaders = parts.join(large, group, "left_anti").withColumnRenamed("id", "leader")
        met = parts.join(leaders.withColumnRenamed("part", "led"), group).filter("part != led")
        pairs = met.select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b"))
        pairs = pairs.distinct()
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        judged = stored(
            pairs.join(side("b"), "b").join(side("a"), "a").select(
                "a", "b", (compare("text_a", "text_b") >= similarity).alias("alike")
            ),
            "near-copy-comparisons",
        )
        compared = judged if compared is None else compared.unionByName(judged)
        links = compared.filter("alike").select("a", "b")
        if turn == ROUNDS:
            blocks = similar_in_blocks(texts, parts.join(large, group, "left_semi"), sampler, similarity)
            return links.unionByName(stored(blocks, "links-in-blocks"))
        labels = component_labels(links)
        parts = members.join(labels, members["id"] == labels["node"], "left").select(
            *members.columns, F.coalesce("label", "id").alias("part")
        )
        open_groups = parts.groupBy(*group).agg(F.min("part").alias("low"), F.max("part").alias("high")).filter("low < high")
        parts = stored(parts.join(open_groups.select(*group), group, "left_semi"), "separate-members")


def _near_classes(texts: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The class of every row of ``texts (id, name, text)``, whose ``id`` is unique.

    Returns ``name``, ``class_size``, ``copies`` and ``kept``, a struct with the ``name``
    and ``id`` of the class's row with the smallest name, null last."""
    use_small_batches(texts.sparkSession)
    named, texts = texts, texts.select("id", "text")
    sampler = texts.sparkSession.sparkContext.broadcast(Sampler(shingle_frequencies(texts), texts.count()))

    @F.pandas_udf("print binary, bands array<long>")
    def sample(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = sampler.value
        for batch in batches:
            rows = []
            for text in batch:
                hashes, weights = own.weigh(text)
                mark = hashlib.blake2b(hashes.tobytes() + weights.tobytes(), digest_size=16).digest()
                rows.append((mark, own.bands(hashes, weights)))
            yield pd.DataFrame(rows, columns=["print", "bands"])

    sampled = stored(named.select("id", "name", sample("text").alias("s")).select("id", "name", "s.*"), "text-samples")
    least = F.min(F.struct(F.isnull("name").alias("unnamed"), "name", "id"))
    twins = stored(
        sampled.groupBy("print").agg(F.min("id").alias("first"), least.alias("kept"), F.count("*").alias("copies")), "equal-texts"
    )
    firsts = sampled.join(twins.select(F.col("first").alias("id")), "id")
    members = firsts.select("id", F.posexplode("bands").alias("band", "key"))
    shared = members.groupBy("band", "key").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    links = near_copy_links(texts, stored(members.join(shared, ["band", "key"]), "band-members"), sampler, similarity)
    labels = component_labels(links)
    classes = twins.join(labels, twins["first"] == labels["node"], "left").select(
        "print", "copies", "kept", F.coalesce("label", "first").alias("class")
    )
    sizes = classes.groupBy("class").agg(F.sum("copies").alias("class_size"), F.min("kept").alias("kept"))
    found = stored(classes.drop("kept").join(sizes, "class"), "text-classes")
    return sampled.select("name", "print").join(found, "print").select("name", "class_size", "copies", "kept")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """The class of near copies that each text belongs to.

    Returns one row per input row: the id, ``class_id`` (the smallest id in the class,
    null if no row of it has one), ``class_size`` and ``copies``, how many rows have
    exactly the same shingles. Texts are linked when they are similar by at least
    ``similarity``, and a class is all that links connect. Letter case and white space
    do not count. Texts without a word form one class.
    """
    texts = docs.select(F.col(id_col).alias("name"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = stored(texts.withColumn("id", F.monotonically_increasing_id()), "numbered-texts")
    return _near_classes(texts, similarity).select(
        F.col("name").alias(id_col), F.col("kept.name").alias("class_id"), "class_size", "copies"
    )


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each class, with the input's columns: the one with the smallest id.
    Rows without an id are compared like all others, and stay if no row of their class
    has an id and they come first."""
    rows = stored(docs.select(F.monotonically_increasing_id().alias("id"), F.struct("*").alias("row")), "numbered-rows")
    text = F.coalesce(F.col("row")[text_col], F.lit(""))
    classes = _near_classes(rows.select("id", F.col("row")[id_col].alias("name"), text.alias("text")))
    return rows.join(classes.select("kept.id").distinct(), "id", "left_semi").select("row.*")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near copies among all documents."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
