"""Cut passages that repeat across documents.

A word is cut if it lies in a window of words that also stands in an earlier
document.  Windows are found by joining their hashes; texts are not parsed into
factors relative to reference blocks.  A word lies in a repeated stretch of at
least a window's length exactly if such a window covers it, and windows can be
looked up independently of each other.

The reference is an index of windows, spread over hash blocks, that names the
first document of each.  Most windows occur once and never reach it: each
window is represented by the least hash among its short word runs (its
anchor), which equal windows have in common, and only windows whose anchor
stands in several documents are indexed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorspark.llm.words import Words, pieces, row_of, shingle_hashes, split_words
from factorspark.llm.workers import map_batches
from factorspark.session import shuffle_partitions

WINDOW = 13
ANCHOR_WORDS = 5
#: 48 bits tell anchors apart well enough; the cleared ones take no room in compressed shuffles.
ANCHOR_BITS = np.uint64(2**64 - 2**16)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[: len(values) - span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def window_starts(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where whole windows inside one document start, and each one's row."""
    rows = row_of(words.counts)
    at = np.arange(len(rows))
    whole = at + size <= words.offsets[1:][rows] if len(rows) else at.astype(bool)
    return at[whole], rows[whole]


def window_anchors(words: Words, starts: np.ndarray, size: int) -> np.ndarray:
    if not len(starts):
        return np.zeros(0, np.int64)
    short = min(ANCHOR_WORDS, size)
    least = sliding_least(shingle_hashes(words.hashes, short), size - short + 1)[starts]
    return (least & ANCHOR_BITS).view(np.int64)


def _anchors(docs: DataFrame, size: int) -> DataFrame:
    """(anchor, doc_id) of every document's windows, each once."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                words = split_words(piece.column("text"))
                starts, rows = window_starts(words, size)
                anchors = window_anchors(words, starts, size)
                new = np.ones(len(rows), dtype=bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
                pairs = np.unique(np.column_stack([rows[new], anchors[new]]), axis=0)
                yield pa.record_batch({
                    "anchor": pa.array(pairs[:, 1]), "doc_id": piece.column("doc_id").take(pa.array(pairs[:, 0])),
                })

    return map_batches(docs, found, "anchor bigint, doc_id bigint")


def _indexed_windows(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, window, place) of the windows whose anchor is in the row's list of shared ones."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                piece = piece.filter(piece.column("shared").is_valid())
                words = split_words(piece.column("text"))
                starts, rows = window_starts(words, size)
                anchors = window_anchors(words, starts, size)
                lists, offsets = piece.column("shared"), words.offsets
                known = np.unique(np.asarray(lists.flatten()))
                # Another row's shared anchor only adds a window to look up.
                near = np.searchsorted(known, anchors).clip(max=max(0, len(known) - 1))
                hit = known[near] == anchors if len(known) else np.zeros(len(anchors), bool)
                starts, rows = starts[hit], rows[hit]
                yield pa.record_batch({
                    "doc_id": piece.column("doc_id").take(pa.array(rows)),
                    "window": pa.array(shingle_hashes(words.hashes, size)[starts].view(np.int64)),
                    "place": pa.array((starts - offsets[rows]).astype(np.int32)),
                })

    return map_batches(docs, found, "doc_id bigint, window bigint, place int")


def find_repeats(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, rest) with two more columns.

    ``places`` has the windows, by the number of their first word, that start
    in an earlier document too; ``copied`` says that an earlier document has
    the same text, so that all windows do.
    """
    parts = shuffle_partitions(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    # Both joins below read all columns of this, so that it is dealt out once.
    keyed = docs.repartition(parts, "doc_id")
    anchors = _anchors(texts, size)
    several = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("documents")).where("documents > 1")
    shared = (
        anchors.join(several.select("anchor"), "anchor")
        .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list("anchor").alias("shared"))
    )
    digests = texts.where("text is not null").select("doc_id", F.unhex(F.md5("text")).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copies = (
        digests.join(first.where("first < last"), "digest").where(F.col("doc_id") > F.col("first"))
        .select(F.col("doc_id").alias("_copy")).distinct()
    )
    originals = shared.join(copies, F.col("_id") == F.col("_copy"), "left_anti")
    windows = _indexed_windows(
        keyed.join(originals, F.col("doc_id") == F.col("_id"), "left").select(*docs.columns, "shared"), size
    )
    index = windows.groupBy("window").agg(F.min("doc_id").alias("first"))
    repeats = (
        windows.join(index, "window")
        .where(F.col("doc_id") > F.col("first"))
        .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list("place").alias("places"))
    )
    return (
        keyed.join(repeats, F.col("doc_id") == F.col("_id"), "left")
        .join(copies, F.col("doc_id") == F.col("_copy"), "left")
        .select(*docs.columns, "places", F.col("_copy").isNotNull().alias("copied"))
    )


def covered_words(words: Words, piece: pa.RecordBatch, size: int) -> np.ndarray:
    """Whether each word lies in a factor of at least ``size`` words."""
    offsets = words.offsets
    lists = piece.column("places")
    counts = np.asarray(lists.value_lengths().fill_null(0))
    starts = np.asarray(lists.flatten()).astype(np.int64) + np.repeat(offsets[:-1], counts)
    copied = np.asarray(piece.column("copied").to_numpy(zero_copy_only=False), dtype=bool)
    all_starts, rows = window_starts(words, size)
    starts = np.concatenate([starts, all_starts[copied[rows]]])
    change = np.zeros(offsets[-1] + size + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    return np.cumsum(change)[: offsets[-1]] > 0


def cut_piece(piece: pa.RecordBatch, size: int) -> dict[str, pa.Array]:
    """Cut the factors out of a few texts; see ``cut_repeats`` for what it returns."""
    words = split_words(piece.column("text"))
    gone, offsets = covered_words(words, piece, size), words.offsets.tolist()
    removed = np.concatenate([[0], np.cumsum(gone)])
    texts, spans = piece.column("text").to_pylist(), []
    for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
        edges = np.zeros((0, 2), dtype=np.int64)
        if removed[b] > removed[a]:
            edges = np.flatnonzero(np.diff(gone[a:b].astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
            kept, at = [], words.starts[a]
            for start, end in edges + a:
                kept.append(words.data[at : words.starts[start]])
                at = words.starts[end] if end < b else words.ends[b - 1]
            kept.append(words.data[at : words.ends[b - 1]])
            texts[i] = b"".join(k.tobytes() for k in kept).decode()
        spans.append([{"start": int(start), "end": int(end)} for start, end in edges])
    return {
        "n_words": pa.array(words.counts.astype(np.int64)),
        "n_removed": pa.array(np.diff(removed[offsets]).astype(np.int64)),
        "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        "text": pa.array(texts, pa.string()),
    }


def cut_repeats(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """Remove every word of a window that an earlier document has too.

    ``docs`` needs doc_id and text.  A document is earlier if its doc_id is
    smaller; windows are judged on the texts as given.  Returns doc_id,
    n_words, n_removed, spans (the factors cut, from word ``start`` to before
    word ``end``), text (what is left, with the white space that followed each
    kept word) and rest, a struct of the other columns of ``docs``.  Texts of
    fewer than ``size`` words stay whole, null texts stay null, and repeated
    rows are treated alike.
    """
    others = [docs[c] for c in docs.columns if c not in ("doc_id", "text")]
    rest = F.struct(*others, F.lit(0).alias("_")).alias("rest")
    packed = docs.select("doc_id", "text", rest)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                yield pa.record_batch({
                    "doc_id": piece.column("doc_id"), **cut_piece(piece, size), "rest": piece.column("rest"),
                })

    kind = packed.schema["rest"].dataType.simpleString()
    return map_batches(
        find_repeats(packed, size), cut,
        f"doc_id bigint, n_words bigint, n_removed bigint, spans array<struct<start:int,end:int>>, text string, rest {kind}",
    )
