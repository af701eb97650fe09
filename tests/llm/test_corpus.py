"""Corpus operators on small made-up texts, against brute force or exact round trips."""

import io
import os
import random
import zlib
from array import array
from collections import Counter, defaultdict

import pytest

from relaykit.llm import backoff, copies, language, mixing, near_copies, packing, quality, rules, token_counts, warc

SCHEMA = "doc_id long, text string, lang string, source string, rank string, _row int"
ODD = [None, "", " ", "\n\t ", "a", "É ß 中文 \U0001f600", "<|endoftext|> it's 12", "x" * 5000, "the same " * 3000]


def _texts(seed=3, count=60, words=80):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(400)]
    return [" ".join(rng.choices(vocabulary, k=rng.randint(5, words))) for _ in range(count)]


def _docs(spark, texts):
    rows = [(i, t, ["en", None][i % 2], [None, "b", "a"][i % 3], "r", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    made = _texts()
    return [*ODD, *made, made[0].upper(), made[0], made[1]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return _docs(spark, texts)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, texts, no_docs):
    groups = defaultdict(list)
    fold = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    for i, text in enumerate(texts):
        groups[(text or "").translate(fold)].append(i)
    rows = copies.mark_copies(docs).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows} == {
        (i, max(g), len(g), i == max(g)) for g in groups.values() for i in g
    }
    kept = copies.without_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert copies.mark_copies(no_docs).count() == 0


def test_mix_meets_its_targets(docs, texts, no_docs):
    documents, pieces = mixing.mix_sources(docs, block_words=50)
    rows = mixing.words_taken(documents, pieces).collect()
    sizes = {i: len((t or "").split()) for i, t in enumerate(texts)}
    assert {r.id: r.size for r in rows} == sizes
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r.id % 3] += r.taken
        target[r.id % 3] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(no_docs).count() == 0


def test_rows_that_repeat_id_and_text(spark):
    made = _texts(6, 40)
    rows = [(i if i % 4 else None, t, "en", "a", "r", i) for i, t in enumerate(made)]
    docs = spark.createDataFrame(rows + rows[:8] * 3, SCHEMA)
    assert sorted(r._row for r in copies.without_copies(docs).collect()) == list(range(40))
    times = Counter(r._row for r in mixing.mixed_documents(docs, share=2.0).collect())
    assert times == {i: 8 if i < 8 else 2 for i in range(40)}


def test_packed_tokens_are_those_of_the_tokenizer(docs, texts, no_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], 0
        for piece in sorted(pieces[i], key=lambda r: r.start):
            own = array("I", ids[at : at + piece.length]).tobytes()
            assert (piece.start, piece.ids_crc32, piece.doc_tokens) == (at, zlib.crc32(own), len(ids))
            at += piece.length
        assert at == len(ids)
    open_ones = 0
    for members in sequences.values():
        at = 0
        for piece in sorted(members, key=lambda r: r.offset):
            assert piece.offset == at
            at += piece.length
        open_ones += at not in packing.TIERS
    assert open_ones <= 1
    assert packing.pack_documents(no_docs, path).count() == 0


def test_quality_is_learned_from_labels(spark, no_docs):
    made = _texts(5, 240)
    made = [" ".join(w + "%%" for w in t.split()) if i % 3 == 0 else t for i, t in enumerate(made)]
    docs = _docs(spark, made + ODD)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(160)] + [(161, None)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    scores = {r.doc_id: r.score for r in quality.with_quality(docs, model).collect()}
    assert len(scores) == len(made) + len(ODD) and all(0 <= s <= 1 for s in scores.values())
    unseen = range(160, 240)
    assert max(scores[i] for i in unseen if i % 3 == 0) < min(scores[i] for i in unseen if i % 3)
    assert quality.with_quality(no_docs, quality.train(no_docs, labels)).count() == 0


def test_languages(spark, no_docs):
    rng = random.Random(2)
    syllables = {"en": "the ing ough wh th", "de": "sch ung ch eit pf", "fr": "eau oux que ai ê", "es": "ción ñ ll rr os"}
    langs = [sorted(syllables)[i % 4] for i in range(200)]
    made = [" ".join("".join(rng.choices(syllables[x].split(), k=3)) for _ in range(40)) for x in langs]
    rows = [(i, t, x if i < 120 else None) for i, (t, x) in enumerate(zip(made, langs))]
    docs = spark.createDataFrame(rows + [(900, "12 +", "en"), (901, None, "de")], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.with_language(docs, language.train(docs)).collect()}
    assert [got[i].lang_pred for i in range(200)] == langs
    assert (got[900].lang_pred, got[901].lang_pred) == ("und", "und")
    assert language.with_language(no_docs, language.train(no_docs)).count() == 0


def test_near_copies(spark, no_docs):
    rng, made = random.Random(1), _texts(8, 20, 120)
    made = [t for t in made if len(t.split()) > 60][:8]
    edited = []
    for text in made:  # one changed word in each copy
        for _ in range(4):
            words = text.split()
            words[rng.randrange(len(words))] = "changed"
            edited.append(" ".join(words))
    all_texts = made + edited + [made[0].upper(), None, "", "one two"]
    rows = {r.doc_id: r for r in near_copies.near_copies(_docs(spark, all_texts)).collect()}
    n = len(made)
    assert [rows[i].class_id for i in range(5 * n)] == [*range(n), *(i // 4 for i in range(4 * n))]
    assert rows[5 * n].class_id == 0 and rows[0].copies == 2 and rows[0].class_size == 6
    assert rows[5 * n + 1].class_id == rows[5 * n + 2].class_id != rows[5 * n + 3].class_id
    assert near_copies.near_copies(no_docs).count() == 0


def test_rows_without_an_id_take_part_in_near_dedup(spark):
    made = [t for t in _texts(8, 20, 120) if len(t.split()) > 60][:4]
    rows = [(None, made[0]), (None, made[1]), (None, made[1] + " more"), (5, made[2] + " more"), (None, made[2]), (7, made[3]), (7, made[3])]
    docs = spark.createDataFrame([(i, t, "en", "a", "r", n) for n, (i, t) in enumerate(rows)], SCHEMA)
    kept = [r._row for r in near_copies.without_near_copies(docs).collect()]
    assert len(kept) == 4 and {0, 3} < set(kept)
    assert len({1, 2} & set(kept)) == len({5, 6} & set(kept)) == 1


@pytest.mark.parametrize("many, block", [(1000, 512), (0, 512), (0, 2)])
def test_families_joined_only_by_later_members(spark, monkeypatch, many, block):
    import numpy as np

    monkeypatch.setattr(near_copies, "MANY", many)
    monkeypatch.setattr(near_copies, "BLOCK", block)
    words, chain = [f"w{i}" for i in range(104)], []
    for step in range(4):  # only neighbours in the chain are similar by 0.8
        chain.append(" ".join(words))
        words[10 + 20 * step] = words[20 + 20 * step] = f"changed{step}"
    texts = spark.createDataFrame(list(zip([0, 2, 3, 1], chain)), "id long, text string")
    groups = [(0, 7, 0), (0, 7, 2), (1, 7, 1), (1, 7, 3), *[(2, 7, i) for i in range(4)]]
    members = spark.createDataFrame(groups, "band int, key long, id long")
    sampler = spark.sparkContext.broadcast(near_copies.Sampler(np.zeros((2, near_copies.WIDTH), np.int64), 4))
    links = near_copies.near_copy_links(texts, members, sampler, 0.8)
    assert {(r.a, r.b) for r in links.collect()} == {(0, 2), (1, 3), (2, 3)}


def test_blocks_give_the_similarities_of_single_comparisons():
    import numpy as np

    made = ["", "a b", "a b c d e f " * 50, *_texts(5, 12), *[t + " more words" for t in _texts(5, 12)]]
    sampler = near_copies.Sampler(np.random.default_rng(0).integers(1, 400, (2, near_copies.WIDTH)), 1000)
    sampler.__setstate__(sampler.rarity)
    expected = [[sampler.similarity(a, b) for b in made[5:]] for a in made]
    assert np.allclose(sampler.similarities(made, made[5:]), expected, atol=1e-4)


def test_token_counts_equal_the_tokenizer(docs, texts):
    from tokenizers import Tokenizer, models, pre_tokenizers

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *token_counts.read_pieces(path)], 0, False))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    got = {r.doc_id: r.n_tokens for r in token_counts.with_token_count(docs, path).collect()}
    assert got == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_backoff_scores(docs, texts, no_docs):
    from math import log

    words = [(t or "").lower().split() for t in texts]
    single = Counter(w for ws in words for w in ws)
    double = Counter(p for ws in words for p in zip(ws, ws[1:]))
    total = sum(single.values())
    got = {r.doc_id: r.score for r in backoff.backoff_scores(docs).collect()}
    for i, ws in enumerate(words):
        known = [double[p] >= 2 for p in zip(ws, ws[1:])]
        scores = [log(double[p] / single[p[0]]) if k else log(0.4 * single[p[1]] / total) for k, p in zip(known, zip(ws, ws[1:]))]
        expected = (log(0.4 * single[ws[0]] / total) + sum(scores)) / len(ws) if ws else None
        assert got[i] == (None if expected is None else pytest.approx(expected))
    assert backoff.backoff_scores(no_docs).count() == 0


def test_archives_give_back_every_page(spark, tmp_path):
    payloads = [None, "", "<p>é</p>", "<p>é</p>", "x" * 200_000, "\r\n\r\n", "<p>é</p>"]
    rows = [(i + 10, [None, "http://a.example/ü b\r\n"][i % 2], p, "v") for i, p in enumerate(payloads)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, refers_to string")
    paths = warc.write_archives(pages.drop("refers_to"), f"file://{tmp_path}/archive", file_bytes=1000)
    got = {r.page_id: r for r in warc.read_archives(paths).collect()}
    first = {}
    for i, payload in enumerate(payloads):
        data = (payload or "").encode()
        origin = first.setdefault(data, i + 10)
        row = got.pop(i + 10)
        assert (row.payload_bytes, row.payload_digest) == (len(data), warc.payload_digest(data))
        assert (row.record_type, row.refers_to) == (("response", None) if origin == i + 10 else ("revisit", origin))
    assert not got
    broken = warc.record(1, "u", b"text", None, "2026-01-01T00:00:00Z")[:-9]
    with pytest.raises(ValueError):
        list(warc.members(io.BytesIO(broken)))


def test_rule_counts(docs, texts, no_docs):
    for r in rules.judge_texts(docs).collect():
        text = texts[r.doc_id] or ""
        words, places = text.split(), defaultdict(list)
        for i in range(len(words) - 2):
            places[tuple(words[i : i + 3])].append(i)
        repeated = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
    assert rules.judge_texts(no_docs).count() == 0


def test_texts_without_common_words_are_judged_by_the_nearest_language(spark):
    rng = random.Random(4)
    names = ["en", "de"]
    others = ["".join(rng.choices("bcdfgklm", k=5)) for _ in range(300)]
    plain = [
        " ".join(rng.choice(others if k % 3 else rules.COMMON_WORDS[names[i % 2]]) for k in range(150)) for i in range(20)
    ]
    glued = " ".join(w + "&&&" for w in plain[0].split())  # damaged text, made up for the test
    short = " ".join(glued.split()[:60])
    stray = glued + " het"  # the only text with a Dutch word
    got = {r.doc_id: r for r in rules.judge_texts(_docs(spark, [*plain, glued, short, stray])).collect()}
    assert all(got[i].kept and got[i].language == names[i % 2] for i in range(20))
    assert not got[20].base_failed and got[20].language is None
    assert got[20].word_distance > 0.26 and not got[20].kept
    assert got[21].kept
    assert got[22].language == "nl" and not got[22].kept
