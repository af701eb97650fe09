"""The whole corpus pipeline on a small made-up corpus."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


def test_pipeline_keeps_each_good_text_once(spark, tmp_path):
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(300)]
    good = [" ".join(rng.choices(vocabulary, k=60)) for _ in range(90)]
    # Corrupted on purpose.
    bad = [" ".join(f"{w}%%" for w in rng.choices(vocabulary, k=60)) for _ in range(45)]
    near = [f"{text} {rng.choice(vocabulary)}" for text in good[:5]]
    texts = [*good, *bad, *near, *good[5:10], None, ""]
    rows = [(i, t, "en", ["a", "b", None][i % 3], len(t or ""), "own") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, int(i < 90), 0) for i in range(0, 135, 2)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    kept = {r.doc_id for r in docs.collect()}
    assert all(len(kept & {i, j}) == 1 for i, j in zip(range(5), range(135, 140)))
    assert all(len(kept & {i, j}) == 1 for i, j in zip(range(5, 10), range(140, 145)))
    assert set(range(10, 90)) <= kept
    assert len(kept & set(range(90, 135))) <= 2

    packed = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    assert packed <= kept and len(packed) > 0.9 * len(kept)
