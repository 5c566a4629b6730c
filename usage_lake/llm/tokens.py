"""Token ids of whole texts, with a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from .words import FOLDED, text_batches

#: A worker remembers the ids of at most this many words of at most this many bytes.
REMEMBERED_WORDS, REMEMBERED_BYTES = 1_000_000, 40

#: ASCII letters, then ASCII punctuation without apostrophes.
LETTERS_THEN_MARKS = re.compile(rb"([a-z]+)([!-&(-/:-@\[-`{-~]+)")

_encoders: dict[int, "Encoder"] = {}


class Encoder:
    """Encodes texts word by word, remembering the ids of words it has seen.

    It suits tokenizers that drop white space, take A-Z for a-z and never join what
    stands on either side of white space, or letters with punctuation other than an
    apostrophe. The ids of a text are then those of its words in order. Most words of
    a corpus are repeated, so this saves most of the merging. Ids are held as
    little-endian unsigned 32-bit integers.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {}

    def _encode_word(self, word: bytes) -> bytes:
        if len(word) <= REMEMBERED_BYTES:
            if word.isalpha():  # ASCII letters: one piece, as it stands, for the model
                return b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(word.decode())])
            if m := LETTERS_THEN_MARKS.fullmatch(word):
                return self._word(m[1]) + self._word(m[2])
        ids = self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
        return b"".join([i.to_bytes(4, "little") for i in ids])

    def _word(self, word: bytes) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            ids = self._encode_word(word)
            if len(word) <= REMEMBERED_BYTES:
                self.known[word] = ids
        return ids

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        out = []
        for text in texts:
            if text and b"<|" in text:  # may name a special token, whose case counts
                ids = self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids
                out.append(np.array(ids, "<u4").tobytes())
                continue
            words = FOLDED.split(text or b"")
            ids = list(map(self.known.get, words))
            if None in ids:
                ids = [self._word(w) if i is None else i for w, i in zip(words, ids)]
            out.append(b"".join(ids))
        return out


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file's contents for every task; a vocabulary takes a few MB at most."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encoder(definition: Broadcast) -> Encoder:
    """This worker's encoder, kept between tasks."""
    key = hash(definition.value)
    if key not in _encoders:
        _encoders[key] = Encoder(definition.value)
    return _encoders[key]


def default_tokenizer() -> str:
    """The lower-case word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def id_arrays(ids: list[bytes]) -> pa.Array:
    """Encoded ids as Arrow lists of 32-bit integers."""
    offsets = [0]
    for x in ids:
        offsets.append(offsets[-1] + len(x) // 4)
    values = pa.Array.from_buffers(pa.int32(), offsets[-1], [None, pa.py_buffer(b"".join(ids))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def encode_documents(
    batches: Iterator[pa.RecordBatch], definition: Broadcast, end: int
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Batches of documents with each text's ids and the end id after them."""
    coder, tail = encoder(definition), end.to_bytes(4, "little")
    for batch, texts in text_batches(batches):
        yield batch, [x + tail for x in coder.encode(texts)]
