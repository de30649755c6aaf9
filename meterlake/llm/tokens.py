"""Token ids of whole texts, fast enough for a corpus, from a public tokenizer file."""

from __future__ import annotations

import os
import string
from functools import lru_cache
from itertools import compress
from operator import not_

import numpy as np
from tokenizers import Tokenizer

#: A tokenizer whose tokens never cross white space, as this module needs.
DEFAULT_FILE = "word_bpe_49k.json"
KNOWN_WORDS = 600_000
ID_BYTES = 4
#: What the last token of a word ends with, and how special tokens begin.
WORD_END = "</w>"
SPECIAL = "<|"
#: ASCII signs that can end a word.
SIGNS = string.punctuation


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the default tokenizer in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def read_definition(path: str | None = None) -> str:
    """The tokenizer's JSON text, small enough to send to every task."""
    with open(tokenizer_file(path), encoding="utf-8") as file:
        return file.read()


class WordTokens:
    """Little-endian 32-bit ids of each word, remembered up to a bound.

    The tokenizer lower-cases, drops white space and never joins what white
    space parts, so a text's ids are those of its words in a row. Each new
    word is encoded once by the tokenizer itself.
    """

    def __init__(self, definition: str):
        self.known: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True

    def _encode(self, word: str) -> bytes:
        value = self.known.get(word)
        if value is None:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            value = self.known[word] = np.array(ids, "<u4").tobytes()
        return value

    def _learn(self, words: set[str]) -> None:
        """Encode new words: letters and the signs behind them apart, and all words of letters together."""
        known = self.known
        parts = [(word, word.rstrip(SIGNS) if SPECIAL not in word else word) for word in words]
        new = list({letters for _, letters in parts if letters.isalpha()}.difference(known))
        if new:
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(new)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(new):
                joined, bounds = ids.tobytes(), [0, *(ends * ID_BYTES).tolist()]
                known.update((w, joined[i:j]) for w, i, j in zip(new, bounds, bounds[1:]))
        for word, letters in parts:
            if len(letters) < len(word) and letters[-1:].isalpha():
                known[word] = self._encode(letters) + self._encode(word[len(letters) :])

    def ids(self, text: str | None) -> bytes:
        """Ids of a whole text; none for an empty or NULL one."""
        if not text:
            return b""
        if SPECIAL not in text:
            try:
                text.encode("latin-1")
                text = text.lower()  # these letters lower-case one by one, as the tokenizer does it
            except UnicodeEncodeError:
                pass
        words = text.replace("\n", " ").split(" ")
        if len(self.known) >= KNOWN_WORDS:
            self.known.clear()
        found = list(map(self.known.get, words))
        if None in found:
            self._learn(set(compress(words, map(not_, found))))
            found = [self._encode(word) if ids is None else ids for word, ids in zip(words, found)]
        return b"".join(found)


@lru_cache(maxsize=2)
def word_tokens(definition: str) -> WordTokens:
    """The tokenizer of this Python process, with the words it has met."""
    return WordTokens(definition)
