"""Keyed state processors for the streaming jobs.

Each processor keeps per-key state in Spark's state store (RocksDB) across
micro-batches, through ``transformWithStateInPandas``. Spark does not order
a key's rows inside a batch, so every processor first sorts them by their
explicit arrival order; the stream's source must deliver batches in
arrival order.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

# Executors receive these classes by value, so they need no copy of the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ARRIVAL = ["record_ts", "log_partition", "log_offset"]


def _gather(rows: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    frames = list(rows)
    if not frames:
        return pd.DataFrame()
    batch = pd.concat(frames, ignore_index=True)
    return batch.sort_values(order, kind="stable").reset_index(drop=True)


SALE_OUTPUT = "seller string, trade_day date, log_partition int, log_offset long, sale_no long"


class SaleCounter(StatefulProcessor):
    """Numbers a seller's sales of one trading day across batches."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.sales = handle.getValueState("sales", "n long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _gather(rows, ARRIVAL)
        if batch.empty:
            return
        before = self.sales.get()[0] if self.sales.exists() else 0
        numbers = range(before + 1, before + 1 + len(batch))
        self.sales.update((before + len(batch),))
        yield pd.DataFrame(
            {
                "seller": key[0],
                "trade_day": key[1],
                "log_partition": batch["log_partition"].astype("int32"),
                "log_offset": batch["log_offset"].astype("int64"),
                "sale_no": list(numbers),
            }
        )

    def close(self) -> None:
        pass


STEP_OUTPUT = (
    "log_partition int, log_offset long, process_id string, ord int, emitted_at timestamp, rank int"
)


class StepBuffer(StatefulProcessor):
    """A process's buffer of steps: emitted sorted in threes, discarded when
    idle. Idleness is checked on arrival gaps, so a replay gives the same result."""

    def __init__(self, idle_ms: int = 30_000, group_size: int = 3):
        self.idle_ms = idle_ms
        self.group_size = group_size

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.buffer = handle.getListState("buffer", "part int, off long, ts long, ord int")
        self.last_added = handle.getValueState("last_added", "ts long")

    def _clear(self) -> None:
        self.buffer.clear()
        self.last_added.clear()

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _gather(rows, ARRIVAL)
        if batch.empty:
            return
        held = list(self.buffer.get()) if self.buffer.exists() else []
        last = self.last_added.get()[0] if self.last_added.exists() else None
        out = []
        for _, row in batch.iterrows():
            ts_us = pd.Timestamp(row["record_ts"]).value // 1000
            if held and last is not None and ts_us - last > self.idle_ms * 1000:
                held = []
            held.append((int(row["log_partition"]), int(row["log_offset"]), ts_us, int(row["ord"])))
            last = ts_us
            if len(held) == self.group_size:
                emitted_at = pd.Timestamp(ts_us * 1000, tz="UTC")
                ranked = sorted(held, key=lambda s: (s[3], s[2], s[0], s[1]))
                for rank, (part, off, _, ord_) in enumerate(ranked):
                    out.append((part, off, key[0], ord_, emitted_at, rank))
                held = []
        self._clear()
        if held:
            self.buffer.put(held)
            self.last_added.update((last,))
        if out:
            yield pd.DataFrame(
                out,
                columns=["log_partition", "log_offset", "process_id", "ord", "emitted_at", "rank"],
            ).astype({"log_partition": "int32", "ord": "int32", "rank": "int32"})

    def close(self) -> None:
        pass
