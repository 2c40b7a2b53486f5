"""Token ids of whole texts, for word tokenizers that drop white space.

Encoding is slow and most words of a corpus are repeats, so a worker keeps the
ids of the words it has seen and joins them.  The result equals encoding the
whole text, because tokens of such a tokenizer never span white space.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

MAX_STORED_WORDS = 400_000

#: Western letters, then ASCII marks other than those that can start a contraction or a special token.
LETTERS_THEN_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-;=-@\[-`{}~]*)")

# Byte-level vocabularies write bytes that have no visible character as the characters from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_SPELLING = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _VISIBLE)}


class WordIds(dict):
    """Maps a word to its ids as little-endian unsigned 32-bit numbers; computes and keeps missing ones.

    When it is full, further words are encoded anew each time.  Frequent words
    come early, so that concerns rare ones.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.stems: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        parts = LETTERS_THEN_MARKS.fullmatch(word)
        if parts is None:
            ids = self._packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        else:
            ids = self._of_letters(parts[1].lower()) + (self[parts[2]] if parts[2] else b"")
        if len(self) < MAX_STORED_WORDS:
            self[word] = ids
        return ids

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return np.array(ids, "<u4").tobytes()

    def _of_letters(self, stem: str) -> bytes:
        """Letters are a token run of their own, so the model can take them without the steps before it."""
        ids = self.stems.get(stem)
        if ids is None:
            spelled = stem if stem.isascii() else stem.encode().decode("latin-1").translate(_SPELLING)
            ids = self._packed([token.id for token in self.model.tokenize(spelled)])
            if len(self.stems) < MAX_STORED_WORDS:
                self.stems[stem] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The worker's ids for the tokenizer in ``path``, kept between tasks."""
    return WordIds(path)
