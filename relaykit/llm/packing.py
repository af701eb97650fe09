"""Packing documents into training sequences of several lengths.

Documents are routed to context tiers by their number of tokens. The longest tier
is packed first: windows that long documents leave partly empty are filled with
whole documents from shorter tiers, and the last gap with a cut one. What is left
fills windows of its own tier. Every window is full, so only the rest of each
task's documents, fewer tokens than one long window, is open; these rests are
packed together afterwards. Windows of a tier then form training steps of equal
token counts.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaykit.llm.common import running_start, stored, use_small_batches
from relaykit.llm.tokens import text_encoder

TIERS = (256, 512, 1024, 2048)
#: The token that ends every document.
END = (1).to_bytes(4, "little")
PIECES = (
    "id {id}, start long, length long, ids_crc32 long, doc_tokens long,"
    " sequence_id long, offset long, sequence_tokens long, ids binary"
)
#: Tasks whose rests are packed together.
RESTS = 256


class Packer:
    """Packs pieces ``(id, start, ids, tokens of the document)`` into full windows.

    ``rows`` collects finished pieces; ``queues`` holds what waits, by tier."""

    def __init__(self, tiers: tuple[int, ...], first: int):
        self.tiers, self.sequence = sorted(tiers, reverse=True), first
        self.queues = {tier: deque() for tier in self.tiers}
        self.rows: list[tuple] = []

    def add(self, doc, start: int, ids: bytes, total: int) -> None:
        longest = self.tiers[0]
        while len(ids) >= 4 * longest:
            self._close([(doc, start, ids[: 4 * longest], total)])
            start, ids = start + longest, ids[4 * longest :]
        if ids:
            self._queue((doc, start, ids, total))

    def pack(self) -> None:
        """Fills windows until fewer tokens wait than the next window needs."""
        for tier in self.tiers:
            queue = self.queues[tier]
            while queue:
                window, room = [queue.popleft()], tier
                room -= len(window[0][2]) // 4
                while room and (piece := self._filler(room, tier)):
                    window.append(piece)
                    room -= len(piece[2]) // 4
                if room:
                    for piece in window:
                        self._queue(piece)
                    return
                self._close(window)

    def rest(self) -> list[tuple]:
        return [piece for queue in self.queues.values() for piece in queue]

    def close_rest(self) -> None:
        """Puts what waits into one last window, which stays partly empty."""
        if rest := self.rest():
            self._close(rest)

    def _queue(self, piece: tuple) -> None:
        self.queues[min(t for t in self.tiers if 4 * t >= len(piece[2]))].append(piece)

    def _filler(self, room: int, tier: int) -> tuple | None:
        """The longest waiting piece of a shorter tier that fits, else the head of
        the shortest one, cut to the room."""
        waiting = [self.queues[t] for t in self.tiers if t <= tier and self.queues[t]]
        if not waiting:
            return None
        for queue in waiting:
            if len(queue[0][2]) <= 4 * room:
                return queue.popleft()
        doc, start, ids, total = waiting[-1].popleft()
        self._queue((doc, start + room, ids[4 * room :], total))
        return doc, start, ids[: 4 * room], total

    def _close(self, window: list[tuple]) -> None:
        offset, tokens = 0, sum(len(piece[2]) for piece in window) // 4
        for doc, start, ids, total in window:
            self.rows.append((doc, start, len(ids) // 4, zlib.crc32(ids), total, self.sequence, offset, tokens, None))
            offset += len(ids) // 4
        self.sequence += 1

    def take(self, columns: list[str]) -> pd.DataFrame:
        """The finished pieces so far."""
        rows, self.rows = self.rows, []
        return pd.DataFrame(rows, columns=columns)


def _columns(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(",")]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    tiers: tuple[int, ...] = TIERS,
    step_tokens: int = 1 << 16,
) -> DataFrame:
    """Packs every token of every document and returns one row per piece.

    A document's tokens are those of its whole text (null: none) and an end token.
    A piece is ``length`` tokens from ``start`` on, at ``offset`` in the sequence
    ``sequence_id``; ``ids_crc32`` is the checksum of its ids. A sequence is as long as
    a tier, but for one in every 256 tasks, which holds the rests. ``step`` numbers
    the training steps: each has sequences of one length with ``step_tokens`` tokens
    together, spread evenly so that no step of a length is over one sequence short.
    Documents without an id are packed like all others, and their pieces have none.
    """
    use_small_batches(docs.sparkSession)
    schema = PIECES.format(id="string")  # pandas would round large integers beside a null
    names = _columns(schema)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(tokenizer_file)
        packer = Packer(tiers, TaskContext.get().partitionId() << 32)
        for batch in batches:
            for doc, text in zip(batch["id"], batch["text"]):
                ids = encoder.encode(text) + END
                packer.add(doc, 0, ids, len(ids) // 4)
            packer.pack()
            yield packer.take(names)
        rest = [(doc, start, 0, 0, total, packer.sequence, 0, 0, ids) for doc, start, ids, total in packer.rest()]
        yield pd.DataFrame(rest, columns=names)

    def pack_rests(key: tuple, rests: pd.DataFrame) -> pd.DataFrame:
        packer = Packer(tiers, (1 << 30 | int(key[0])) << 32)
        rests = rests.sort_values(["sequence_id", "id", "start"])
        for doc, start, ids, total in zip(rests["id"], rests["start"], rests["ids"], rests["doc_tokens"]):
            packer.add(doc, start, ids, total)
        packer.pack()
        packer.close_rest()
        return packer.take(names)

    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    packed = stored(texts.mapInPandas(pack, schema), "packed-pieces")
    rests = packed.filter("ids is not null").groupBy(F.expr(f"shiftright(sequence_id, 32) div {RESTS}"))
    pieces = stored(
        packed.filter("ids is null").unionByName(rests.applyInPandas(pack_rests, schema)).drop("ids"), "pieces"
    )
    return pieces.join(_steps(pieces, step_tokens), "sequence_id").select(
        F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), *[c for c in names if c not in ("id", "ids")], "step"
    )


def _steps(pieces: DataFrame, step_tokens: int) -> DataFrame:
    """Deals the sequences of each length to steps: ``sequence_id``, ``step``."""
    sequences = (
        pieces.filter("offset = 0")
        .select("sequence_id", F.col("sequence_tokens").alias("tokens"), F.lit(1).alias("one"))
        .withColumn("part", F.expr("shiftright(sequence_id, 32)"))
    )
    lengths = sequences.groupBy("tokens").agg(
        F.count("*").alias("sequences"), F.ceil(F.sum("tokens") / step_tokens).alias("steps")
    )
    ranked = running_start(sequences, "tokens", "part", ["sequence_id"], "one", "rank")
    return ranked.join(lengths, "tokens").select(
        "sequence_id",
        F.struct("tokens", F.expr("cast(rank * steps div sequences as long)").alias("number")).alias("step"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens of the word-level tokenizer."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
