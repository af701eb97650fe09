"""Token ids of whole texts, with repeated words encoded once.

For a tokenizer that drops white space and never merges across it, a text's ids
are those of its words in order. Each Python worker keeps the ids of the words it
has met, so that most of a text is looked up and not encoded again.
"""

from __future__ import annotations

import functools
import json
from array import array

import regex

from relaykit.llm.common import single_threaded


#: The characters in which a byte-level model writes bytes that do not print as themselves.
_UNPRINTED = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}


class _RunIds(dict):
    """The ids of runs, which are what a tokenizer's pattern splits words into."""

    def __init__(self, model):
        super().__init__()
        self.tokenize = model.tokenize

    def __missing__(self, run: str) -> bytes:
        written = run if run.isascii() else run.encode().decode("latin-1").translate(_UNPRINTED)
        ids = self[run] = array("I", [t.id for t in self.tokenize(written)]).tobytes()
        return ids


class TextEncoder(dict):
    """Encodes texts with the tokenizer in ``tokenizer_file``. As a mapping it
    holds the ids of words, as little-endian unsigned 32-bit integers.

    The file must describe a tokenizer that lower-cases, splits by a pattern without
    white space and works on bytes. ``most`` bounds the words kept in memory."""

    def __init__(self, tokenizer_file: str, most: int = 200_000):
        single_threaded()
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        special = "|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or "(?!)"
        # Latin letters but one have the same small letter everywhere, so the model can take
        # the runs of such words directly; everything else goes the whole way.
        self.latin = regex.compile(rf"(?!.*(?:{special}))[!-~\xa1-\u012f\u0131-\u024f]{{1,99}}").fullmatch
        self.most = most
        self.runs = _RunIds(self.tokenizer.model)

    def __missing__(self, word: str) -> bytes:
        if self.latin(word):
            small = word.lower()
            ids = self.runs[small] if small.isalpha() else b"".join(map(self.runs.__getitem__, self.split(small)))
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) < 100:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; null counts as empty."""
        for kept in (self, self.runs):
            if len(kept) > self.most:
                kept.clear()
        words = (text or "").replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        return b"".join(map(self.__getitem__, words))


@functools.cache
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """This worker's encoder, which keeps its words from one task to the next."""
    return TextEncoder(tokenizer_file)
