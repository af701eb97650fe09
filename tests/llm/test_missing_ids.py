"""Rows without an id, next to ids too large for floating-point numbers."""

import os

import numpy as np

from relaykit.llm import near_copies, packing, warc

LARGE = 9007199254740993


def test_pieces_keep_large_ids(spark):
    docs = spark.createDataFrame([(LARGE, "one two"), (None, "three"), (LARGE + 2, None)], "doc_id long, text string")
    rows = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert rows.schema["doc_id"].dataType == docs.schema["doc_id"].dataType
    assert {r.doc_id for r in rows.collect()} == {LARGE, None, LARGE + 2}


def test_pages_without_an_id_are_stored_whole(spark, tmp_path):
    pages = [(LARGE, "u", "same"), (LARGE + 2, "u", "same"), (None, "u", "same"), (None, None, None)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    paths = warc.write_archives(df, f"file://{tmp_path}/archive")
    got = [(r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_archives(paths).collect()]
    assert sorted(got, key=str) == sorted(
        [(LARGE, "response", None, 4), (LARGE + 2, "revisit", LARGE, 4), (None, "response", None, 4), (None, "response", None, 0)], key=str
    )
    assert warc.read_archives(warc.write_archives(df.limit(0), f"file://{tmp_path}/empty")).count() == 0


def test_shingle_frequencies_count_every_text(spark):
    texts = [f"{i} common words that all of these texts have" for i in range(40)]
    df = spark.createDataFrame([(t,) for t in texts], "text string").repartition(7)
    expected = np.zeros((2, near_copies.WIDTH), np.int64)
    for text in texts:
        for row, slots in zip(expected, near_copies._slots(near_copies.shingles(text, near_copies.Codes())[0])):
            np.add.at(row, slots, 1)
    assert (near_copies.shingle_frequencies(df) == expected).all()
    assert not near_copies.shingle_frequencies(df.limit(0)).any()
