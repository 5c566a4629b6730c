"""Words and word hashes of whole batches of texts, computed with numpy inside Spark tasks.

A text is UTF-8 bytes; a table of 256 entries says which bytes separate words and
which letters count as equal. Hashes have 64 bits and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
#: Texts are hashed in pieces of about this many bytes, to bound the arrays in memory.
CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def _odd(n: int, seed: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


class Alphabet:
    """Which bytes make words, and which of them are equal.

    ``separators`` are the byte values between words; ``fold`` makes A-Z equal a-z.
    """

    def __init__(self, separators: bytes = b"\t\n\x0b\x0c\r ", fold: bool = True):
        self.table = bytearray(range(256))
        if fold:
            for upper in range(65, 91):
                self.table[upper] = upper + 32
        for b in separators:
            self.table[b] = 32
        self.table = bytes(self.table)
        self.is_word = np.ones(256, bool)
        self.is_word[list(separators)] = False
        self.codes = _odd(256, 1)[np.frombuffer(self.table, np.uint8)]

    def split(self, text: bytes) -> list[bytes]:
        """The words of one text, letters folded."""
        return text.translate(self.table).split()


#: Words between ASCII white space, with A-Z lowered, and as written.
FOLDED, AS_WRITTEN = Alphabet(), Alphabet(fold=False)


def hash_words(texts: list[bytes | None], alphabet: Alphabet = FOLDED):
    """Hashes of all words of ``texts`` in order, each word's first and end byte in
    its own text, and for each text the index of its first word (one more at the end)."""
    lengths = np.fromiter((len(t) + 1 if t else 1 for t in texts), np.int64, len(texts))
    at = np.concatenate(([0], np.cumsum(lengths)))
    data = np.frombuffer(b" ".join([t or b"" for t in texts]) + b" ", np.uint8)
    inside = alphabet.is_word[data]
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=np.int8(0)))
    starts, ends = edges[0::2], edges[1::2]
    first = np.searchsorted(starts, at)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends, first
    sizes = ends - starts
    before = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    offset = np.arange(int(sizes.sum())) - np.repeat(before, sizes)
    powers = _odd(int(sizes.max()), 2)
    hashes = mix(np.add.reduceat(alphabet.codes[data[inside]] * powers[offset], before))
    shift = np.repeat(at[:-1], np.diff(first))
    return hashes, starts - shift, ends - shift, first


def hash_runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of the ``n`` words that begin at each word, as far as there are ``n``."""
    m = len(hashes) - n + 1
    if m <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(m, np.uint64)
    for j, c in enumerate(_odd(n, 3)):
        out += hashes[j : j + m] * c
    return mix(out)


def shingle_set(hashes: np.ndarray, runs: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct shingle hashes of one text: its word hashes and their runs of ``n``.

    A text of fewer words is one shingle; one without words has none.
    """
    if 0 < len(hashes) < n:
        return hash_runs(hashes, len(hashes)) ^ np.uint64(len(hashes))
    return np.unique(runs)


def text_batches(
    batches: Iterator[pa.RecordBatch], column: str = "text"
) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Arrow batches cut so that their texts come to about ``CHUNK_BYTES``, with the texts as bytes."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_binary()).to_pylist()
        start = size = 0
        for i, t in enumerate(texts):
            size += len(t or b"")
            if size >= CHUNK_BYTES or i + 1 == len(texts):
                yield batch.slice(start, i + 1 - start), texts[start : i + 1]
                start, size = i + 1, 0
