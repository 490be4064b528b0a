"""Find near-duplicate documents by their word shingles.

Each document's set of shingles is condensed by fast similarity sketching: in
rounds, every shingle is thrown into a random bin, and later rounds have a bin
of their own, so that all bins fill and two sketches agree in as large a share
of bins as the sets do.  Documents that agree in a whole band of bins meet in a
bucket, where their full sets are compared.

Documents with equal sets are one class and are compared once.  Buckets with
the same members are compared once.  A large bucket is cut into blocks that
are compared pair by pair of blocks, each in a task of its own; from each only
as many links come out as are needed to keep its documents connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorspark.llm.storage import stored
from factorspark.llm.words import mix, pieces, shingle_hashes, split_words
from factorspark.llm.workers import map_batches, map_groups
from factorspark.operators.components import connected_components

#: 20 bands of 5 bins find a pair of similarity 0.85 but for 1 in 100,000, one of 0.8 but for 1 in 2,700.
BINS, BAND = 100, 5
#: Shingles in a block of a bucket, about.
BLOCK_SHINGLES = 1_000_000
#: Bits of a set's bitmap, which bounds from below how many shingles two sets don't share.
BITMAP = 2048
EMPTY = np.uint64(2**64 - 1)
_SEEDS = mix(np.arange(1, 2 * BINS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def sketch(values: np.ndarray, bins: int = BINS) -> np.ndarray:
    """Fast similarity sketch of a non-empty set of 64-bit hashes.

    A bin keeps the least value thrown into it; values of earlier rounds are
    less than those of later ones.  If ``bins`` random rounds leave a bin
    empty, a round of its own fills it.
    """
    out = np.full(bins, EMPTY, dtype=np.uint64)
    done = 0
    while done < bins and (out == EMPTY).any():
        rounds = np.arange(done, min(bins, done + 1 + 6 * bins // len(values)))
        thrown = mix(values[None, :] ^ _SEEDS[rounds][:, None])
        worth = (thrown >> np.uint64(8)) | (rounds.astype(np.uint64) << np.uint64(56))[:, None]
        np.minimum.at(out, (thrown % np.uint64(bins)).astype(np.intp).ravel(), worth.ravel())
        done = int(rounds[-1]) + 1
    for b in np.flatnonzero(out == EMPTY):
        out[b] = (mix(values ^ _SEEDS[bins + b]) >> np.uint64(8)).min() | np.uint64((bins + int(b)) << 56)
    return out


def bitmap(values: np.ndarray) -> np.ndarray:
    """A set as bits, one for each value of some of its hashes' bits."""
    bits = np.zeros(BITMAP, dtype=np.uint8)
    bits[(values % np.uint64(BITMAP)).astype(np.intp)] = 1
    return np.packbits(bits).view(np.uint64)


def shingle_sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each row's text, A-Z lower-cased.

    A text of fewer than ``size`` words has one shingle, all of it; one
    without words has none.
    """
    words = split_words(batch.column("text"), lower=True)
    every, offsets = shingle_hashes(words.hashes, size), words.offsets
    for a, b in zip(offsets.tolist(), offsets[1:].tolist()):
        if b - a >= size:
            yield np.unique(every[a : b - size + 1])
        else:
            yield shingle_hashes(words.hashes[a:b], b - a) if b > a else every[:0]


def _band_keys(values: np.ndarray) -> np.ndarray:
    bins = sketch(values)
    return mix(shingle_hashes(bins, BAND)[::BAND] + np.arange(BINS // BAND, dtype=np.uint64)).view(np.int64)


def sketch_documents(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, bands) of every row; set_key tells sets apart."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                sets = list(shingle_sets(piece, size))
                yield pa.record_batch({
                    "doc_id": piece.column("doc_id"),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_key": pa.array([blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
                    "bands": pa.array([_band_keys(s) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                })

    return map_batches(
        docs.select("doc_id", "text"), sketched, "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>"
    )


def _buckets(classes: DataFrame) -> DataFrame:
    """(doc_id, tasks): for each class that shares a bucket, the comparisons it takes part in."""
    members = classes.select("doc_id", "n_shingles", F.explode("bands").alias("key"))
    shared = (
        members.groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("size"),
            F.bit_xor(F.xxhash64("doc_id")).alias("mark"), F.min("doc_id").alias("least"),
        )
        .where("n > 1")
        .groupBy("n", "mark", "least").agg(F.min_by("key", "key").alias("key"), F.first("size").alias("size"))
        .select("key", F.ceil(F.col("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64("doc_id", "key"), F.col("blocks")).cast("int")
    return (
        members.select("doc_id", "key").join(shared, "key")
        .withColumn("block", block)
        .select("doc_id", F.explode(F.transform(
            F.sequence(F.lit(0), F.col("blocks") - 1),
            lambda other: F.struct(
                "key", F.least("block", other).alias("a"), F.greatest("block", other).alias("b"), "block"
            ),
        )).alias("task"))
        .groupBy("doc_id").agg(F.collect_list("task").alias("tasks"))
    )


class _Group:
    """Documents that meet in one comparison of blocks."""

    def __init__(self, rows: pa.Table, least: float):
        self.ids = rows.column("doc_id").to_pylist()
        self.blocks = np.asarray(rows.column("block"))
        self.same_block = rows.column("a")[0] == rows.column("b")[0]
        self.sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in rows.column("shingles")]
        self.sizes = np.array([len(s) for s in self.sets])
        self.least = least
        self.root = list(range(len(self.ids)))

    def find(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = self.root[self.root[i]]
            i = self.root[i]
        return i

    def links(self) -> Iterator[tuple[int, int]]:
        """Links that connect all documents which similar pairs of this group connect."""
        n = len(self.ids)
        bits = np.stack([bitmap(s) for s in self.sets]) if n > 4 else None
        # Similar sets differ in at most this share of all their shingles.
        apart = (1 - self.least) / (1 + self.least) + 1e-9
        for i in range(n - 1):
            small, large = np.minimum(self.sizes[i], self.sizes[i + 1 :]), np.maximum(self.sizes[i], self.sizes[i + 1 :])
            likely = small >= self.least * large
            if not self.same_block:
                likely &= self.blocks[i + 1 :] != self.blocks[i]
            found = np.flatnonzero(likely)
            if bits is not None:
                # A bit that only one of two sets has is a shingle that the other lacks.
                differ = np.bitwise_count(bits[i + 1 :][found] ^ bits[i]).sum(axis=1, dtype=np.int64)
                order = np.argsort(differ, kind="stable")
                found = found[order[differ[order] <= apart * (small + large)[found[order]]]]
            for j in (found + i + 1).tolist():
                a, b = self.find(i), self.find(j)
                if a != b and self.similar(i, j):
                    self.root[b] = a
                    yield self.ids[i], self.ids[j]

    def similar(self, i: int, j: int) -> bool:
        both = len(np.intersect1d(self.sets[i], self.sets[j], assume_unique=True))
        return 100 * both >= round(100 * self.least) * (self.sizes[i] + self.sizes[j] - both)


def similar_links(docs: DataFrame, classes: DataFrame, size: int, least: float) -> DataFrame:
    """(src, dst) links between classes, each confirmed on the full sets."""
    tasks = _buckets(classes).withColumnRenamed("doc_id", "_id")

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                counts = np.diff(np.asarray(piece.column("tasks").offsets))
                rows = pa.array(np.repeat(np.arange(piece.num_rows), counts))
                sets = pa.array([s.tobytes() for s in shingle_sets(piece, size)], pa.binary())
                flat = piece.column("tasks").flatten()
                # A few rows at a time: one document may go to many comparisons.
                for i in range(0, len(rows), 500):
                    some, part = rows.slice(i, 500), flat.slice(i, 500)
                    yield pa.record_batch({
                        **{name: part.field(k) for k, name in enumerate(("key", "a", "b", "block"))},
                        "doc_id": piece.column("doc_id").take(some), "shingles": sets.take(some),
                    })

    met = map_batches(
        docs.select("doc_id", "text").join(tasks, F.col("doc_id") == F.col("_id")).select("doc_id", "text", "tasks"),
        dealt, "key bigint, a int, b int, block int, doc_id bigint, shingles binary",
    )

    def compared(group: pa.Table) -> pa.RecordBatch:
        pairs = list(_Group(group, least).links())
        return pa.record_batch({
            "src": pa.array([a for a, _ in pairs], pa.int64()), "dst": pa.array([b for _, b in pairs], pa.int64()),
        })

    return map_groups(met, ("key", "a", "b"), compared, "src bigint, dst bigint")


def near_duplicates(docs: DataFrame, size: int = 5, least: float = 0.8) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others.

    ``docs`` needs doc_id and text; other columns are ignored.  ``size`` is the
    words of a shingle, ``least`` the similarity (intersection over union, in
    whole hundredths) of a link.  Returns one row a document: doc_id,
    n_shingles, component_id (the group's smallest doc_id) and kept (whether
    it is that one).  Null texts and texts without words are alone.  Of rows
    that repeat a doc_id, the one with the most shingles counts.
    """
    sketched = stored(
        sketch_documents(docs, size).groupBy("doc_id")
        .agg(F.max(F.struct("n_shingles", "set_key", "bands")).alias("s")).select("doc_id", "s.*"),
        "sketches",
    )
    classes = stored(
        sketched.where("n_shingles > 0").groupBy("set_key").agg(
            F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")
        ),
        "classes",
    )
    links = stored(similar_links(docs, classes, size, least), "links")
    linked = links.select(F.col("src").alias("variable_id")).union(links.select("dst"))
    components = connected_components(links, linked).select(F.col("variable_id").alias("_class"), "component_id")
    members = classes.select(F.col("set_key").alias("_key"), F.col("doc_id").alias("_class"))
    members = members.join(components, "_class", "left").select(
        "_key", F.coalesce("component_id", "_class").alias("_component")
    )
    component = F.coalesce("_component", "doc_id")
    return sketched.join(members, (F.col("set_key") == F.col("_key")) & (F.col("n_shingles") > 0), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )
