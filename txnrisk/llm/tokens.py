"""Token ids of many texts at once, by a tokenizer file of the tokenizers library.

The byte-level pattern never joins a word to the white space behind it, nor a
letter to the punctuation behind it. Texts are cut at such places, each distinct
part is encoded once, and the ids are put together again; the ids equal those of
the whole text. A special token written in a text, such as <|endoftext|>, is a part
of its own and has that token's id.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from .words import _base, _powers, mix, text_buffers

#: Parts whose ids a Python worker keeps; with more it starts anew.
KEPT_PARTS = 250_000
END_OF_TEXT = 0


def default_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each Python worker."""
    return Encoder(path)


def _classes() -> np.ndarray:
    """Of bytes: 0 white space, 1 ASCII letter or digit, 2 other ASCII, 3 part of a longer character."""
    kind = np.full(256, 2, np.uint8)
    kind[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32]] = 0
    kind[[*range(48, 58), *range(65, 91), *range(97, 123)]] = 1
    kind[128:] = 3
    return kind


KIND = _classes()


class Encoder:
    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores
        self.tokenizer = Tokenizer.from_file(path)
        added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        added.sort(key=len, reverse=True)
        self.special = re.compile(b"|".join(map(re.escape, added)) or b"(?!)")
        self.known: dict[bytes, bytes] = {}

    def token_bytes(self) -> np.ndarray:
        """How many bytes of text each id stands for."""
        size = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for name, i in self.tokenizer.get_vocab().items():
            size[i] = len(name)  # a byte-level vocabulary writes each byte as one character
        return size

    def _parts(self, ends: np.ndarray, data: np.ndarray, raw: bytes) -> np.ndarray:
        """Where parts begin: behind a visible character, white space; behind a letter, punctuation."""
        kind = KIND[data]
        cut = np.zeros(len(data), bool)
        before, now = kind[:-1], kind[1:]
        cut[1:] = (now == 0) & ((before == 1) | (before == 2)) | (now == 2) & (before == 1)
        # A two-byte letter before white space; the leading byte 0xC2 also begins two kinds of space.
        cut[2:] |= (kind[2:] == 0) & (kind[1:-1] == 3) & (data[:-2] > 0xC2) & (data[:-2] < 0xE0)
        cut[ends[:-1][ends[:-1] < len(data)]] = True
        for a, b in (found.span() for found in self.special.finditer(raw)):
            if b <= ends[np.searchsorted(ends, a, "right")]:  # not put together from two texts
                cut[a:b] = False
                cut[a] = True
                cut[b:b + 1] = True
        return np.flatnonzero(cut)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array (unsigned 32 bits), and how many each text has."""
        ends, data = text_buffers(column)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(column), np.int64)
        raw = data.tobytes()
        begin = self._parts(ends, data, raw)
        size = np.diff(np.append(begin, len(data)))
        place = np.arange(len(data)) - np.repeat(begin, size)
        letters = data.astype(np.uint64) + np.uint64(1)
        longest = int(size.max()) + 1
        hashed = []
        for seed in (0, 1):
            value = _powers(_base(seed), longest)[place]
            value *= letters
            hashed.append(mix(np.add.reduceat(value, begin)))
        del letters, place, value  # 24 bytes for each of the text, not needed while parts are encoded
        one, two = hashed
        _, at, which = np.unique(one, return_index=True, return_inverse=True)
        if (two[at][which] != two).any():  # two parts with one hash: keep all parts apart
            at = which = np.arange(len(begin))
        parts = [raw[a:b] for a, b in zip(begin[at].tolist(), (begin + size)[at].tolist())]
        known = self.known
        if new := [p for p in parts if p not in known]:
            if len(known) + len(new) > KEPT_PARTS:  # keep those that are in use
                self.known = known = {p: known[p] for p in parts if p in known}
            found = self.tokenizer.encode_batch_fast([p.decode() for p in new], add_special_tokens=False)
            known.update(zip(new, [array("I", x.ids).tobytes() for x in found]))
        coded = [known[p] for p in parts]
        length = np.array([len(x) // 4 for x in coded])
        pool, first = np.frombuffer(b"".join(coded), np.uint32), np.cumsum(length) - length
        n = length[which]
        total = np.cumsum(n)
        ids = pool[np.arange(total[-1]) + np.repeat(first[which] - total + n, n)]
        upto = np.concatenate([[0], total])[np.searchsorted(begin, ends)]
        return ids, np.diff(upto)

    def documents(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, with END_OF_TEXT behind each text."""
        ids, n = self.encode(column)
        return np.insert(ids, np.cumsum(n), np.uint32(END_OF_TEXT)), n + 1
