"""Token ids of whole texts for a tokenizer that drops white space, word by word."""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Callable

from tokenizers import Tokenizer

_MARKS = frozenset(".,;:!?")
_KEPT_WORDS, _KEPT_LETTERS = 1_500_000, 60


class _Words(dict):
    """The ids of each word seen so far, as 32-bit little-endian numbers."""

    def __init__(self, definition: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if word[-1:] in _MARKS and word[:-1].isascii() and word[:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        elif word.isascii() and word.isalpha():
            ids = array("I", [token.id for token in self._model.tokenize(word.lower())]).tobytes()
        else:
            ids = array("I", self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) <= _KEPT_LETTERS:
            self[word] = ids
        return ids


@functools.lru_cache(maxsize=1)
def word_encoder(definition: str) -> Callable[[str], bytes]:
    """Gives a text's ids, 4 bytes each; this Python process keeps the words from task to task.

    The tokenizer never joins ids across white space, so a text is cut at
    spaces and line feeds, and each distinct word is encoded once.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    known = _Words(definition)

    def encode(text: str) -> bytes:
        if len(known) > _KEPT_WORDS:
            known.clear()
        return b"".join(map(known.__getitem__, text.replace("\n", " ").split(" ")))
    return encode
