"""Secret scans. All credentials here are made up for the tests."""

import itertools
import random
import re

import numpy as np

from relaykit.llm import secrets

SCHEMA = "doc_id long, text string, secrets string, id int"
LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"


def _key(rng):
    return "7" + "".join(rng.choices(LETTERS, k=rng.randint(18, 30))) + "Q"


def _texts(count=400):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(200)]
    for i in range(count):
        text = rng.choices(words, k=30)
        text.insert(9, f"order {rng.randrange(10**9)} of 2024-0{rng.randint(1, 9)}-11")
        if i % 2:
            text.insert(20, rng.choice(["token = \"{}\"", "password: {}", "api_key='{}'"]).format(_key(rng)))
        yield " ".join(text)


def test_patterns_drop_short_matches():
    text = "Token='abcdefg' PASSWD : 1234567 token=secret: abcdefgh AKIA12345 AKIA0123456789AB " + "0af9" * 8 + "g"
    spans = [(text[a:b], kind) for a, b, kind, _ in secrets.plain_secrets(text)]
    # The short value in the third assignment takes the word before the colon with it.
    assert spans == [("AKIA0123456789AB", "access"), ("0af9" * 8, "hex")]
    (found,) = secrets.plain_secrets("PASSWD= 12345678")
    assert found[:3] == (0, 16, "assign")


def test_best_tags_equal_an_exhaustive_search():
    rng = np.random.default_rng(2)
    for _ in range(50):
        scores, steps = rng.normal(size=(5, 3)), rng.normal(size=(3, 3))

        def total(tags):
            path = [0, *tags, 0]
            return sum(s[t] for s, t in zip(scores, tags)) + sum(steps[a, b] for a, b in zip(path, path[1:]))

        assert secrets.best_tags(scores, steps) == list(max(itertools.product(range(3), repeat=5), key=total))


def test_every_token_of_a_text_has_part_in_the_search():
    rng = np.random.default_rng(3)
    for text in ["to be or not", "a.b-c", "x1 = \"word\" y", "one " * 40, ""] * 4:
        field = secrets.Field(rng.normal(size=(secrets.BUCKETS, 3)), rng.normal(size=(3, 3)))
        spans = [m.span() for m in secrets.TOKEN.finditer(text)]
        if not spans:
            assert secrets.tagged_secrets(text, field) == []
            continue
        features = secrets.described([text[a:b] for a, b in spans], secrets._whole(text), 0, len(spans))
        tags = secrets.best_tags(np.array([field.features[own].sum(0) for own in features]), field.steps)
        covered = {i for a, b in secrets.tagged_secrets(text, field) for i, (c, d) in enumerate(spans) if a <= c and d <= b}
        assert covered == {i for i, tag in enumerate(tags) if tag != secrets.OUTSIDE}


def test_field_finds_secrets_in_other_forms(spark):
    rng = random.Random(9)
    texts = list(_texts())
    docs = spark.createDataFrame([(i, t, "r", i) for i, t in enumerate(texts)], SCHEMA)
    field = secrets.train(docs)
    unseen = [_key(rng) for _ in range(40)]
    found = [secrets.tagged_secrets(f'the credential is "{key}" from order 123456789', field) for key in unseen]
    assert sum(spans == [(19, 19 + len(key))] for spans, key in zip(found, unseen)) >= 36
    clean = [re.sub(r"(token|password|api_key).*", "", t) for t in texts]
    assert sum(bool(secrets.tagged_secrets(t, field)) for t in clean) <= 4


def test_spans_of_a_table(spark):
    odd = [None, "", " ", "x" * 5000, "x9" * 5000, "é token=abcdefgh é", "token=abcdefgh"]
    texts = [*_texts(60), *odd]
    rows = [(i, t, "r", i) for i, t in enumerate(texts)] + [(None, "token=abcdefgh", None, None)] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    found = secrets.with_secrets(docs)
    assert found.columns == docs.columns and found.count() == len(rows)
    for row in found.collect():
        text = row.text or ""
        plain = [(s.start, s.end, s.kind) for s in row.secrets if s.kind != "tagged"]
        assert plain == [s[:3] for s in secrets.plain_secrets(text)]
        assert all(0 <= s.start < s.end <= len(text) for s in row.secrets)
        assert [s.start for s in row.secrets] == sorted(s.start for s in row.secrets)
    assert secrets.with_secrets(docs.limit(0)).count() == 0
    nothing = secrets.with_secrets(docs.filter("doc_id >= 60 and doc_id < 63"))
    assert all(row.secrets == [] for row in nothing.collect())


def test_new_tokens_of_a_text_are_scored_together(monkeypatch):
    features = np.random.default_rng(5).normal(size=(secrets.BUCKETS, 3)).astype(np.float32)
    tokens = [f"{word}{i}" for i in range(700) for word in ("Word", "0x", "é", "key=")] + ["a", "b", "a"]
    expected = [sum(features[f] for f in found) for found in secrets.described(tokens, secrets._whole("a"), 0, len(tokens))]
    monkeypatch.setattr(secrets, "_buckets", None)  # one call per new token would be slow
    scores = secrets.TokenScores(features)
    for _ in range(2):
        np.testing.assert_allclose(scores.of("a", tokens), expected, atol=1e-4)
