"""Token ids of whole texts, with a cache of words in front of the tokenizer."""

from __future__ import annotations

import functools
import os

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from erario.llm.words import hash_runs

TOKENIZER_FILE = "byte_bpe_50k.json"
_CACHED_PIECES = 700_000
_WORDS_AT_ONCE = 10_000
_SPACE = "\u0120"  # how byte-level vocabularies write a space
_OTHER_SPACES = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]
_LETTER, _MARK = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK[[ord(c) for c in ".,;:!?%&$#*-"]] = True


def tokenizer_json(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The definition of the tokenizer ``name``, read where the job starts, so that tasks need no file.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as source:
        return source.read()


class TokenEncoder:
    """Encodes texts to ids.

    Byte-level BPE never joins ids across a single space or line feed between
    words, nor from a letter to a mark. Texts are cut there, and each distinct
    piece is encoded once and looked up from then on.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        vocabulary = self._tokenizer.get_vocab()
        self._opens_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._opens_word[[i for token, i in vocabulary.items() if token[0] == _SPACE]] = True
        self._known: dict[int, bytes] = {}

    def encode(self, texts: list[bytes], end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, ``end`` after each, and each text's number of ids."""
        plain = [self._is_plain(text) for text in texts]
        ids, counts = self._pieces([text + b"\n" if ok else b"\n" for text, ok in zip(texts, plain)])
        stops = np.cumsum(counts) - 1  # the line feed that closes each text
        ids[stops] = end
        if all(plain):
            return ids, counts
        parts, start = [], 0
        for i in np.flatnonzero(~np.array(plain)):
            whole = self._tokenizer.encode(texts[i].decode(), add_special_tokens=False).ids
            parts += [ids[start:stops[i]], np.array(whole, dtype=np.uint32)]
            start, counts[i] = stops[i], len(whole) + 1
        return np.concatenate([*parts, ids[start:]]), counts

    @staticmethod
    def _is_plain(text: bytes) -> bool:
        """True if all white space is a single space or line feed between two words."""
        words = text.decode().replace("\n", " ")
        return not (words[:1] == " " or words[-1:] == " " or "  " in words or any(space in words for space in _OTHER_SPACES))

    def _pieces(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        cut = (data == 32) | (data == 10)
        cut[1:] |= (data[:-1] == 10) | (_LETTER[data[:-1]] & _MARK[data[1:]])
        cut[0] = True
        starts = np.flatnonzero(cut)
        sizes = np.diff(starts, append=len(data))
        which, hashes = pd.factorize(hash_runs(data, sizes))
        place = np.empty(len(hashes), dtype=np.int64)
        place[which] = np.arange(len(which))  # any place where the piece stands
        found = list(map(self._known.get, hashes.tolist()))
        if len(self._known) > _CACHED_PIECES:
            self._known.clear()
        new = [i for i, known in enumerate(found) if known is None]
        spans = [(starts[at], starts[at] + sizes[at]) for at in place[new]]
        for i, ids in zip(new, self._encode([data[a:b].tobytes() for a, b in spans])):
            found[i] = self._known[int(hashes[i])] = ids
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        offsets = (np.cumsum(lengths) - lengths)[which]
        lengths = lengths[which]
        ends = np.cumsum(lengths)
        ids = np.frombuffer(b"".join(found), dtype="<u4")[
            np.repeat(offsets - ends + lengths, lengths) + np.arange(ends[-1])]
        last = np.searchsorted(starts, np.cumsum([len(text) for text in texts])) - 1
        return ids, np.diff(ends[last], prepend=0)

    def _encode(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece. Plain words go to the tokenizer together, since their first ids tell them apart."""
        texts = [piece.decode() for piece in pieces]
        found = [b""] * len(texts)
        plain = [text[0] == " " and text[1:].isalpha() for text in texts]
        words, others = ([i for i, is_word in enumerate(plain) if is_word == wanted] for wanted in (True, False))
        for i, ids in zip(others, self._ids([texts[i] for i in others])):
            found[i] = ids.tobytes()
        for start in range(0, len(words), _WORDS_AT_ONCE):
            some = words[start:start + _WORDS_AT_ONCE]
            ids, = self._ids(["".join(texts[i] for i in some)])
            firsts = np.flatnonzero(self._opens_word[ids])
            packed, edges = ids.tobytes(), [*(4 * firsts).tolist(), 4 * len(ids)]
            for i, a, b in zip(some, edges[:-1], edges[1:], strict=True):
                found[i] = packed[a:b]
        return found

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, dtype="<u4") for found in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@functools.lru_cache(maxsize=1)
def token_encoder(definition: str) -> TokenEncoder:
    """The encoder of this Python process, which keeps its pieces from task to task."""
    return TokenEncoder(definition)
