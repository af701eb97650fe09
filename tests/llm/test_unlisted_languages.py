"""Quality rules for texts in languages without a list of common words."""

import random

from relaykit.llm import rules


def _text(rng, letters, common=(), size=200):
    words = ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(size)]
    for i in range(0, size if common else 0, 4):
        words[i] = rng.choice(common)
    return " ".join(f"{w}." if i % 12 == 11 else w for i, w in enumerate(words)).capitalize()


def test_good_texts_stay_and_glued_ones_go(spark):
    rng = random.Random(7)
    latin, cyrillic = "abcdefghijklmnoprstuvwyz", "абвгдежзийклмнопрстуфхцчшщыьэюя"
    english = [_text(rng, latin, rules.COMMON_WORDS["en"]) for _ in range(30)]
    unlisted = [_text(rng, cyrillic) for _ in range(3)] + [_text(rng, latin + "äöäö") for _ in range(3)]
    # Corrupted on purpose: every word is glued to marks.
    glued = [" ".join(f"{w}&&&##" for w in t.split()) for t in english[:3]]
    docs = spark.createDataFrame(list(enumerate(english + unlisted + glued)), "doc_id long, text string")
    kept = {r.doc_id for r in rules.judge_texts(docs).collect() if r.kept}
    assert kept == set(range(len(english) + len(unlisted)))
