"""Token ids of whole texts from the ids of their space-separated chunks, each encoded once.

Byte-level tokenizers split a text before they merge bytes, and never inside "character, space":
where a space follows a character that isn't white space, a new piece begins.  So the ids of a text
are the ids of its chunks in order, and a chunk that occurs a thousand times is encoded once.
Texts with white space before a space are one chunk: there the split depends on what follows.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from itertools import chain, count, islice

import numpy as np

# Distinct chunks, and ids of chunks, kept before the memory is emptied; this bounds memory and changes no result.
KEPT_CHUNKS = 600_000
KEPT_IDS = 8 * KEPT_CHUNKS
LONGEST_KEPT = 100

_JOINED = re.compile(r"\s ")


def chunks_of(text: str) -> list[str]:
    """Keys of the text's chunks: those after a space without it, the first with a space before it."""
    if _JOINED.search(text):
        return [" " + text]
    keys = text.split(" ")
    keys[0] = " " + keys[0]
    return keys


def chunk_text(key: str) -> str:
    """The piece of text that a key of ``chunks_of`` stands for."""
    return key[1:] if key[:1] == " " else " " + key


def runs(ids: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The ``size`` ids from each ``first`` on, end to end."""
    ends = np.cumsum(size)
    return ids[np.repeat(first - ends + size, size) + np.arange(size.sum())]


class ChunkEncoder:
    """Encodes texts with ``encode``, a function from distinct chunks to their ids, end to end, and each one's number of ids."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        # A new chunk takes the next number when it is looked up: the place of its size.
        self.numbers = defaultdict(count().__next__)
        self.known, self.sizes = np.zeros(0, dtype="<u4"), np.zeros(0, dtype=np.int64)

    def ids(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        parts, before = [chunks_of(x) for x in texts], len(self.numbers)
        lengths = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
        chunk = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(parts)), dtype=np.int64, count=lengths.sum())
        new = [*islice(reversed(self.numbers), len(self.numbers) - before)][::-1]
        if new:
            ids, sizes = self.encode([chunk_text(x) for x in new])
            self.known, self.sizes = np.concatenate([self.known, ids]), np.concatenate([self.sizes, sizes])
        size = self.sizes[chunk]
        raw = runs(self.known, (np.cumsum(self.sizes) - self.sizes)[chunk], size).tobytes()
        ends = 4 * np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(lengths)])]
        if len(self.numbers) > KEPT_CHUNKS or len(self.known) > KEPT_IDS:
            self._forget()
        else:
            for x in new:
                if len(x) > LONGEST_KEPT:
                    del self.numbers[x]
        return [raw[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())]
