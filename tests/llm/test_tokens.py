"""Words encoded one by one against the tokenizer on whole texts."""

import os
import random
from array import array

import pytest

pytest.importorskip("tokenizers")

from relaykit.llm.tokens import TextEncoder


def test_latin_words_skip_the_whole_way():
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pick, letters = random.Random(3), [chr(c) for c in range(0x21, 0x250)]
    words = letters + ["".join(pick.choices(letters, k=6)) for _ in range(2000)] + ["\u0130a", "a\u0301", "x<|endoftext|>y"]
    ids = {w: array("I", encoder.tokenizer.encode(w, add_special_tokens=False).ids).tobytes() for w in words}
    assert {w: encoder[w] for w in words} == ids
    # Words with an accent share the ids of their letters with other spellings.
    encoder.encode("Caf\u00e9 caf\u00e9! CAF\u00c9")
    assert "caf\u00e9" in encoder.runs
