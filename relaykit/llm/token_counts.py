"""Token counts of a unigram tokenizer, without its tokens.

A unigram tokenizer cuts a word into the vocabulary pieces with the highest sum of
scores. For a count, only that sum and the number of pieces have to be carried from
character to character. An Aho-Corasick automaton lists the pieces that end at each
one. Ties are settled as the tokenizer does: of equal sums, the piece that starts first
wins, and unknown characters in a row are one piece.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
#: How much worse than the worst piece an unknown character scores.
UNKNOWN_PENALTY = 10.0


def read_pieces(model_file: str) -> list[tuple[str, float]]:
    """The text pieces of a vocabulary file, with their scores."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size()) if not special(i)]


class PieceCounter(dict):
    """Counts the pieces of texts. As a mapping it holds the counts of words."""

    def __init__(self, pieces: list[tuple[str, float]], most: int = 1_000_000):
        import ahocorasick

        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.most = most

    def __missing__(self, word: str) -> int:
        size = len(word)
        ending: list[list] = [[] for _ in range(size)]
        for end, piece in self.automaton.iter(word):
            ending[end].append(piece)
        # For each end: best sum, pieces, whether the last one is unknown.
        best = [(0.0, 0, False)]
        for end, found in enumerate(ending, 1):
            top, single = None, False
            for length, score in sorted(found, reverse=True):
                total, count, _ = best[end - length]
                single |= length == 1
                if top is None or total + score > top[0]:
                    top = total + score, count + 1, False
            if not single:
                total, count, joined = best[end - 1]
                if top is None or total + self.unknown > top[0]:
                    top = total + self.unknown, count + (not joined), True
            best.append(top)
        if size < 100:
            self[word] = best[-1][1]
        return best[-1][1]

    def count(self, text: str | None) -> int:
        """The pieces of a whole text; null and empty texts have none."""
        if not text:
            return 0
        if len(self) > self.most:
            self.clear()
        words = text.replace(SPACE, " ").removeprefix(" ").split(" ")
        return sum(map(self.__getitem__, [SPACE + word for word in words]))


@functools.cache
def _counter(model_file: str) -> PieceCounter:
    return PieceCounter(read_pieces(model_file))


def with_token_count(docs: DataFrame, model_file: str, text_col: str = "text", out: str = "n_tokens") -> DataFrame:
    """Adds the number of tokens of every whole text, replacing a column of that name."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(model_file)
        for texts in batches:
            yield pd.Series([counter.count(text) for text in texts], dtype="int64")

    return docs.withColumn(out, count(F.col(text_col)))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of all documents under the 32k-piece vocabulary and its scores."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return with_token_count(docs, model_file).select("doc_id", "n_tokens")
