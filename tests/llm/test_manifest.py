"""The dataset manifest against one computed row by row in Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from relaykit.llm import merkle

SCHEMA = "doc_id long, text string, source string, digest string, place int"


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(*values):
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_hash("".join(below[i : i + 3])) for i in range(0, len(below), 3)])
    return levels


def _siblings(levels, place):
    for level in levels[:-1]:
        first = place // 3 * 3
        yield level[first:place], level[place + 1 : first + 3]
        place //= 3


def _expected(rows):
    groups = {}
    for doc_id, text, source, *_ in rows:
        groups.setdefault(source, []).append((doc_id is not None, doc_id or 0, _leaf(doc_id, text), text))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: _tree([leaf for _, _, leaf, _ in sorted(groups[name])]) for name in names}
    top = _tree([trees[name][-1][0] for name in names])
    for n, name in enumerate(names):
        for i, (known, doc_id, leaf, text) in enumerate(sorted(groups[name], key=lambda g: g[:3])):
            path = [*_siblings(trees[name], i), *_siblings(top, n)]
            folded = _leaf(doc_id if known else None, text and text.replace("x", ""))
            for left, right in path:
                folded = _hash("".join([*left, folded, *right]))
            proof = _hash("".join(d for left, right in path for d in left + right))
            root = top[-1][0]
            yield doc_id if known else None, leaf, trees[name][-1][0], root, proof, folded, folded == root


def _manifest(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    leaf = merkle.leaf_digest(F.col("doc_id"), F.col("text"))
    edited = merkle.leaf_digest(F.col("doc_id"), F.replace("text", F.lit("x"), F.lit("")))
    return merkle.manifest(docs, F.col("source"), F.col("doc_id"), leaf, edited)


def _ordered(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize("block_level", [1, 6])
def test_manifest_equals_one_built_by_hand(spark, monkeypatch, block_level):
    monkeypatch.setattr(merkle, "BLOCK_LEVEL", block_level)
    sources = ["hot"] * 7 + [None, "", "é", "z"]
    rows = [(3 * i, f"text {i}" + "x" * (i % 2), sources[i % 11], "d", i) for i in range(60)]
    rows += [(None, None, "hot", "d", 1), (None, "x", None, None, None), (5000, "", "alone", "d", 1)]
    rows += [(0, "text 0", "hot", "d", 9)] * 2
    assert _ordered(_manifest(spark, rows).collect()) == _ordered(_expected(rows))


def test_smallest_manifests(spark):
    (only,) = _manifest(spark, [(1, "a", None, None, None)]).collect()
    assert only.leaf == only.subroot == only.root == only.folded_root == _leaf(1, "a")
    assert only.verified and only.proof_sha256 == _hash("")
    assert _manifest(spark, []).count() == 0
