"""Whole texts to token ids with a public tokenizer file.

White space never joins tokens of the word-level vocabulary, so a text's ids
are those of its words in a row.  Each worker process remembers the ids of the
words it has met, because most of a corpus repeats them.
"""

from __future__ import annotations

import os
import struct
from functools import lru_cache
from itertools import islice
from string import punctuation
from unicodedata import normalize

from tokenizers import Tokenizer

#: Characters that ``str.split`` takes for white space and the tokenizer doesn't.
SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")


def byte_letters() -> dict[int, int]:
    """How byte-level vocabularies spell bytes: printable ones as themselves, the others from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {b: 256 + i for i, b in enumerate(others)}


def tokenizer_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def piece_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def pack_ids(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """Word -> its packed ids, filled on demand.

    When it holds ``limit`` words, only the quarter that came first stays: common words come early.
    """

    def __init__(self, path: str, limit: int = 400_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.limit = limit
        self.letters = byte_letters()

    def whole(self, text: str) -> bytes:
        return pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(punctuation)
        if not stem.isalpha() or "Σ" in word or "İ" in word:  # the two letters that Python lowers in its own way
            ids = self.whole(word)
        elif len(stem) < len(word):  # a run of letters and the marks behind it are tokenized apart
            ids = self[stem] + self[word[len(stem) :]]
        elif word.isascii():
            ids = pack_ids([t.id for t in self.model.tokenize(word.lower())])
        else:
            spelled = normalize("NFC", word).lower().encode().decode("latin-1").translate(self.letters)
            ids = pack_ids([t.id for t in self.model.tokenize(spelled)])
        if len(word) <= 64:
            if len(self) >= self.limit:
                common = dict(islice(self.items(), self.limit // 4))
                self.clear()
                self.update(common)
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a whole text without special tokens; a null text has none."""
        if not text:
            return b""
        if any(c in text for c in SEPARATORS):
            return self.whole(text)
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The process's encoder, kept between tasks."""
    return WordIds(path)
