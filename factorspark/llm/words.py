"""Vectorised word splitting and hashing over Arrow text columns.

A word is a run of characters other than the six ASCII spaces (0x20 and
0x09-0x0D).  Those are single bytes in UTF-8 and never part of a longer
character, so splitting and hashing work on the raw bytes of whole batches
with NumPy, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; temporary arrays take about 40 times as much.
PIECE_BYTES = 2_000_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODES = np.random.Generator(np.random.PCG64(20_240_501)).integers(
    0, 2**64, size=256, dtype=np.uint64
)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C13
_STEP = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Words:
    """The words of some documents, in order.

    ``hashes`` has one 64-bit hash a word, ``counts`` the words of each
    document, ``starts`` and ``ends`` each word's place in ``data``, the
    documents' joined UTF-8 bytes.
    """

    hashes: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    @property
    def offsets(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.counts)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pieces(batch: pa.RecordBatch, column: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text each.

    A longer text is a piece by itself.
    """
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes of a text column and each row's offsets; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash every word; ``lower`` folds A-Z to a-z in the hashes."""
    data, offsets = text_bytes(texts)
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[cuts] = inside[cuts]  # a word never runs on into the next document
    starts = np.flatnonzero(first)
    counts = np.diff(np.searchsorted(starts, offsets))
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), counts, none, none, data)
    codes = (_LOWER_CODES if lower else _BYTE_CODES)[data[inside]]
    begins = np.flatnonzero(first[inside])
    lengths = np.diff(np.append(begins, len(codes)))
    powers = np.full(int(lengths.max()), _BASE, dtype=np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    codes *= powers[np.arange(len(codes)) - np.repeat(begins, lengths)]
    hashes = mix(np.add.reduceat(codes, begins) + lengths.astype(np.uint64))
    return Words(hashes, counts, starts, starts + lengths, data)


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values, also across documents."""
    count = max(0, len(hashes) - size + 1)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        out *= _STEP
        out += hashes[k : k + count]
    return mix(out)


def row_of(counts: np.ndarray) -> np.ndarray:
    """The row number of every item when row ``i`` has ``counts[i]`` items."""
    return np.repeat(np.arange(len(counts)), counts)
