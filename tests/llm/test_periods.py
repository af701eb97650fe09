"""Periodic runs against a search of every period."""

import random

import numpy as np
import pytest

from relaykit.llm import periods

SCHEMA = "doc_id long, text string, repeats string, starts int"


def _every_run(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - period:
            start = i
            while i < len(words) - period and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(12, 2 * period) and i > start:
                found.setdefault((start, i + period - start), period)
            i += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def _made_up(rng):
    size, letters = rng.randint(0, 90), rng.choice([1, 2, 3, 20])
    words = [rng.randrange(letters) for _ in range(size)]
    for _ in range(rng.randint(0, 3) if size > 12 else 0):
        start = rng.randrange(size - 4)
        period = rng.randint(1, (size - start) // 2)
        for i in range(start + period, rng.randint(start + period, size)):
            words[i] = words[i - period]
    if rng.random() < 0.1:
        words = (([0, 1] * rng.randint(2, 9) + [0]) * 6)[:size]
    return words


def test_runs_equal_those_of_an_exhaustive_search():
    rng = random.Random(4)
    for _ in range(400):
        words = _made_up(rng)
        starts, ends, found = periods.find_runs(np.array(words, np.int64))
        assert list(zip(starts.tolist(), (ends - starts).tolist(), found.tolist())) == _every_run(words)


@pytest.mark.parametrize("batch_words", [50, 200_000])
def test_runs_and_collapsed_texts(spark, monkeypatch, batch_words):
    monkeypatch.setattr(periods, "BATCH_WORDS", batch_words)
    rng = random.Random(5)
    texts = [" ".join(f"w{x}" for x in _made_up(rng)) for _ in range(60)]
    texts += [None, "", " \n", "a b " * 20, "é " * 12, "x" * 5000, "the same " * 3000, *texts[:3]]
    docs = spark.createDataFrame([(i, t, "r", 1) for i, t in enumerate(texts)] + [(None, "a " * 11, None, None)], SCHEMA)
    found = periods.with_word_runs(docs)
    assert found.columns == docs.columns
    for row in found.collect():
        text = "a " * 11 if row.doc_id is None else texts[row.doc_id] or ""
        words = [w.decode() for w in text.encode().split()]
        runs = [tuple(r) for r in row.repeats.runs]
        assert runs == (_every_run(words) if len(words) < 1000 else [(0, 6000, 2)])
        assert row.repeats.collapsed == _collapsed(words, runs)
    assert periods.with_word_runs(docs.limit(0)).count() == 0
