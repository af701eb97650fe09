"""Quality rules: plain counts, and how far a text is from ordinary language.

A text is described by two histograms: its characters by class, and the common words
of its language. Both are compared with a reference for that language, the median
over all texts that pass the plain rules, by the Jensen-Shannon distance. Short texts
are not judged by histograms, which say little about them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relaykit.llm.common import WORD, letting, stored

#: The most common words of each language.
COMMON_WORDS = {
    "de": ("der", "die", "und", "den", "von", "zu", "das", "mit", "ist", "des", "im", "für"),
    "en": ("the", "of", "and", "to", "a", "in", "that", "is", "was", "for", "with", "on"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "del", "las", "un", "con"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"),
    "it": ("di", "e", "il", "la", "che", "in", "un", "per", "non", "è", "una", "con"),
    "nl": ("de", "van", "het", "een", "en", "in", "is", "dat", "op", "te", "met", "voor"),
    "pt": ("de", "a", "o", "que", "e", "do", "da", "em", "um", "para", "com", "não"),
}
#: Least share of common words in a text that stands for its language.
COMMON_SHARE = 0.05
SYMBOLS = r"[#*$%&|<>]"
#: Character classes, white space second; what matches none is the last bin.
CLASSES = (r"[\p{Ll}\p{Lo}\p{M}]+", r"\s+", r"[\p{Lu}\p{Lt}]+", r"[.,;:!?'\"()-]+", r"\p{N}+")


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more in ``words``.

    Most texts have none, which comparing the windows' hashes shows at once. In the
    others every window becomes one number, its hash in the high bits and its position
    in the low ones, so that sorting brings equal windows together."""

    def count(windows: Column) -> Column:
        bits = F.length(F.bin(F.size(windows))).cast("int")
        up, down = (lambda x, name=name: F.call_function(name, x, bits) for name in ("shiftleft", "shiftright"))
        placed = F.sort_array(F.transform(windows, lambda x, i: up(x).bitwiseOR(i.cast("long"))))
        again = lambda s: F.filter(
            s, lambda x, i: (down(x) == down(F.get(s, i - 1))) | (down(x) == down(F.get(s, i + 1)))
        )
        mask = up(F.lit(1).cast("long")) - 1
        starts = F.sort_array(F.transform(letting(placed, again), lambda x: x.bitwiseAND(mask)))
        covered = F.aggregate(
            starts,
            F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("words")),
            lambda seen, at: F.struct(
                (at + 3).alias("end"), (seen["words"] + at + 3 - F.greatest(seen["end"], at)).alias("words")
            ),
            lambda seen: seen["words"],
        )
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(covered)

    def windows(hashes: Column) -> Column:
        return F.transform(
            F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
            lambda x, i: F.xxhash64(x, F.get(hashes, i + 1), F.get(hashes, i + 2)),
        )

    return letting(letting(F.transform(words, lambda word: F.xxhash64(word)), windows), count)


def _characters(text: Column) -> Column:
    """Characters by class, and ``symbols``, those of them that are markup-like. Each
    class is cut out before the next one is counted, so only the first cut reads the
    whole text."""

    def count(left: Column, counts: list[Column], patterns: tuple[str, ...]) -> Column:
        if not patterns:
            symbols = F.length(left) - F.length(F.regexp_replace(left, SYMBOLS, ""))
            return F.struct(F.array(*counts, F.length(left)).alias("classes"), symbols.cast("long").alias("symbols"))
        cut = F.regexp_replace(left, patterns[0], "")
        return letting(cut, lambda rest: count(rest, [*counts, F.length(left) - F.length(rest)], patterns[1:]))

    return count(text, [], CLASSES)


def profile(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The plain counts and both histograms of every text (null: empty).

    ``language`` is the one whose common words the text has most of; null if it has
    none. Returns ``id`` and the counts described in ``judge_texts``."""
    every = sorted({word for words in COMMON_WORDS.values() for word in words})
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id", "text", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "").alias("words"), _characters(F.col("text")).alias("chars")
    )
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(WORD))
    counted = rows.select(
        "id",
        F.size("words").cast("long").alias("n_words"),
        (F.length("text") - F.col("chars.classes")[1]).cast("long").alias("word_chars"),
        F.col("chars.symbols").alias("n_symbols"),
        letting(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.col("chars.classes").alias("classes"),
        F.filter(F.transform("words", F.lower), lambda word: word.isin(every)).alias("common"),
    )
    def hits(name: str) -> Column:
        among = F.filter("common", lambda word: word.isin(*COMMON_WORDS[name]))
        return F.struct(F.size(among).alias("hits"), F.lit(name).alias("name"))

    found = counted.withColumn("best", F.array_max(F.array(*map(hits, COMMON_WORDS))))
    lists = F.create_map(*[x for k, v in COMMON_WORDS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    own = F.transform(F.element_at(lists, F.col("best.name")), lambda c: F.size(F.filter("common", lambda w: w == c)))
    return found.select(
        *[c for c in counted.columns if c != "common"],
        F.when(F.col("best.hits") > 0, F.col("best.name")).alias("language"),
        F.concat(own, F.array(F.col("n_words").cast("int") - F.col("best.hits"))).alias("common_words"),
    )


def js_distance(p: Column, q: Column) -> Column:
    """The Jensen-Shannon distance (0 to 1) of two arrays of counts or weights."""
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda a, b: a + b)
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    def distance(both: Column) -> Column:
        p, q = both["p"], both["q"]
        terms = F.zip_with(p, q, lambda a, b: (part(a, b) + part(b, a)) / 2)
        return F.sqrt(F.greatest(total(terms), F.lit(0.0)))

    share = lambda x: letting(total(x), lambda sum_: F.transform(x, lambda a: a / F.greatest(sum_, F.lit(1e-9))))
    return letting(F.struct(share(p).alias("p"), share(q).alias("q")), distance)


def judge_texts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_words: int = 100,
    class_distance: float = 0.22,
    word_distance: float = 0.26,
    strange_distance: float = 0.15,
) -> DataFrame:
    """One row per text with its counts and verdict.

    ``n_words`` and ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier line) and ``n_repeat_words`` (words in
    three-word windows found twice or more). ``base_failed``: fewer than 50 words, or
    more than half of them repeated. ``kept``: not failed, and for texts of at least
    ``least_words`` words both distances are within their limits. References come
    from texts with at least ``COMMON_SHARE`` common words, since stray ones show no
    language. A text with fewer of them is in a language without a list, or in none: it is
    compared with every reference, and only its characters count, within
    ``strange_distance``. Distances are null, and only the plain rules count, if the whole
    corpus gives no reference.
    """
    profiles = stored(
        profile(docs, id_col, text_col).withColumn(
            "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
        ),
        "text-profiles",
    )
    median = lambda name, size, over: F.array(
        *[F.percentile_approx(F.col(name)[i] / F.col(over), 0.5).cast("double") for i in range(size)]
    )
    familiar = F.col("common_words")[12] <= (1 - COMMON_SHARE) * F.col("n_words")
    references = stored(
        profiles.filter("not base_failed and language is not null")
        .filter(familiar)
        .withColumn("chars", reduce(lambda a, b: a + b, [F.col("classes")[i] for i in range(len(CLASSES) + 1)]))
        .groupBy(F.col("language").alias("of"))
        .agg(median("classes", len(CLASSES) + 1, "chars").alias("q1"), median("common_words", 13, "n_words").alias("q2")),
        "language-references",
    )
    every = references.agg(F.collect_list(F.struct("of", "q1", "q2")).alias("references"))
    own = lambda r: r["of"].eqNullSafe(F.col("language"))
    fitting = F.when(familiar & F.exists("references", own), F.filter("references", own)).otherwise(F.col("references"))
    least = lambda name, q: F.array_min(
        F.transform("fitting", lambda r: js_distance(F.col(name).cast("array<double>"), r[q]))
    )
    judged = profiles.crossJoin(F.broadcast(every)).withColumn("fitting", fitting).select(
        "*", least("classes", "q1").alias("class_distance"), least("common_words", "q2").alias("word_distance")
    )
    ordinary = (F.col("class_distance") <= class_distance) & (F.col("word_distance") <= word_distance)
    near = F.when(familiar, ordinary).otherwise(F.col("class_distance") <= strange_distance)
    return judged.select(
        F.col("id").alias(id_col),
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ((F.col("n_words") < least_words) | F.coalesce(near, F.lit(True)))).alias("kept"),
        "language", "class_distance", "word_distance",
    )


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdicts for all documents."""
    return judge_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
