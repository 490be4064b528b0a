"""Approximate nearest neighbours by an adaptive scan of dimensions.

Vectors are dealt into lists around centroids.  A query visits the lists whose
centroids are nearest.  There, all vectors are turned by one random rotation,
after which any few columns are a fair sample of the whole distance: the scan
adds up distances column block by column block and gives a candidate up as soon
as a test on its partial distance says that it can't be among the nearest.
Survivors are measured in full on the original vectors.  Queries whose lists hold
fewer vectors than were asked for go on to all lists.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorspark.llm.storage import stored
from factorspark.llm.vectors import matrix, usable_vectors
from factorspark.llm.workers import map_batches, send_library

#: Vectors that the centroids and the number of lists to visit are fitted on, at most.
SAMPLE = 20_000
#: Share of true neighbours that the visited lists hold in the sample.
COVERAGE = 0.97
MAX_LISTS = 4096
#: Vectors of one list that a task scans at once; longer lists are dealt to several tasks.
BLOCK = 4_000
COLUMNS = 16
#: Strictness of the test; a true neighbour fails it about once in 10,000 times.
CERTAINTY = 2.1


def rotation(size: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0)


def fit_centroids(sample: np.ndarray, lists: int, turns: int = 8, seed: int = 7) -> np.ndarray:
    """k-means centres of a sample; a centre that loses all its vectors stays where it is."""
    centres = np.random.default_rng(seed).permutation(sample)[:lists].copy()
    for _ in range(turns):
        own = squared_distances(sample, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        n = np.bincount(own, minlength=len(centres))
        centres[n > 0] = sums[n > 0] / n[n > 0, None]
    return centres


def lists_to_visit(sample: np.ndarray, centres: np.ndarray, k: int, coverage: float) -> int:
    """Visits that reach ``coverage`` of the k nearest of some sampled queries, found by brute force."""
    queries = sample[:300]
    near = np.argsort(squared_distances(queries, sample), axis=1)[:, 1 : k + 1]
    order = np.argsort(np.argsort(squared_distances(queries, centres), axis=1), axis=1)
    own = squared_distances(sample, centres).argmin(1)
    ranks = np.take_along_axis(order, own[near], axis=1)
    return int(np.quantile(ranks, coverage)) + 1 if ranks.size else 1


def scan(query: np.ndarray, turned: np.ndarray, k: int, columns: int = COLUMNS) -> np.ndarray:
    """Rows of ``turned`` that may be among the ``k`` nearest to ``query``, both rotated."""
    size = turned.shape[1]
    if len(turned) <= k:
        return np.arange(len(turned))
    # The first k block by block tighten the bound for the rest.
    first = ((turned[: 8 * k] - query) ** 2).sum(1)
    bound = np.partition(first, k - 1)[k - 1]
    alive, partly = np.arange(len(turned)), np.zeros(len(turned))
    for start in range(0, size, columns):
        end = min(size, start + columns)
        partly += ((turned[alive, start:end] - query[start:end]) ** 2).sum(1)
        slack = (1 + CERTAINTY / np.sqrt(end)) ** 2 if end < size else 1 + 1e-9
        stay = partly * (size / end) <= bound * slack
        alive, partly = alive[stay], partly[stay]
    return np.union1d(alive, np.argpartition(first, k - 1)[:k])  # k at least, whatever the test says


def nearest(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors of ``rows`` nearest to each of ``queries`` by Euclidean distance.

    Both need vec_id and embedding; other columns are ignored.  Returns
    query_id, rank (from 1), vec_id and score, the distance in double
    precision; equal distances go by vec_id.  Null, empty and zero vectors and
    those with null or non-finite numbers take no part, nor do vectors of
    another length than most.  A query doesn't find its own vec_id.
    """
    spark = rows.sparkSession
    vectors = usable_vectors(rows)
    sizes = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").collect()
    size, count = (sizes[0]["size"], sum(r["count"] for r in sizes)) if sizes else (1, 0)
    vectors = vectors.where(F.size("vector") == size)
    drawn = vectors.select("vector", F.xxhash64("vec_id").alias("_order")).orderBy("_order").limit(SAMPLE)
    sample = np.array([r["vector"] for r in drawn.collect()] or [[0.0] * size])
    centres = fit_centroids(sample, max(1, min(MAX_LISTS, int(np.sqrt(count)), len(sample) // 4)))
    visits = lists_to_visit(sample, centres, k, COVERAGE)

    def listed(batches):
        for batch in batches:
            if batch.num_rows:
                own = squared_distances(matrix(batch.column("vector")), centres).argmin(1)
                yield batch.append_column("list", pa.array(own.astype(np.int32)))

    def asked(batches, visits):
        for batch in batches:
            if batch.num_rows:
                near = np.argsort(squared_distances(matrix(batch.column("vector")), centres), axis=1)[:, :visits]
                yield batch.append_column("lists", pa.array(list(near.astype(np.int32)), pa.list_(pa.int32())))

    kind = "vec_id bigint, vector array<double>"
    members = stored(map_batches(vectors, listed, f"{kind}, list int"), "vector-lists")
    blocks = members.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = members.join(blocks, "list").select(
        "list", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int").alias("block"), "vec_id", "vector"
    )

    def visiting(asking: DataFrame, visits: int) -> DataFrame:
        """A row for each block of the lists nearest to each query."""
        return (
            map_batches(asking, partial(asked, visits=visits), f"{kind}, lists array<int>")
            .select("vec_id", "vector", F.explode("lists").alias("list")).join(blocks, "list")
            .select("list", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "vec_id", "vector")
        )

    def searched(asking: pa.Table, block: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if asking.num_rows and block.num_rows:
            ids, plain = np.asarray(block.column("vec_id")), matrix(block.column("vector"))
            wanted, turn = matrix(asking.column("vector")), rotation(size)
            turned = plain @ turn
            for query_id, query in zip(asking.column("vec_id").to_pylist(), wanted):
                likely = scan(query @ turn, turned, k + 1)
                likely = likely[ids[likely] != query_id]
                score = np.sqrt(((plain[likely] - query) ** 2).sum(1))
                best = np.lexsort((ids[likely], score))[:k]
                found["query_id"] += [query_id] * len(best)
                found["vec_id"] += ids[likely][best].tolist()
                found["score"] += score[best].tolist()
        return pa.table({
            "query_id": pa.array(found["query_id"], pa.int64()), "vec_id": pa.array(found["vec_id"], pa.int64()),
            "score": pa.array(found["score"], pa.float64()),
        })

    send_library(spark)

    def results(visitors: DataFrame, label: str) -> DataFrame:
        return stored(visitors.groupBy("list", "block").cogroup(members.groupBy("list", "block")).applyInArrow(
            searched, "query_id bigint, vec_id bigint, score double"
        ).distinct(), label)

    wanted = usable_vectors(queries).where(F.size("vector") == size)
    found = results(visiting(wanted, visits), "neighbours")
    if visits < len(centres):
        enough = found.groupBy(F.col("query_id").alias("vec_id")).count().where(F.col("count") >= k)
        left = stored(wanted.join(enough, "vec_id", "left_anti"), "unserved-queries")
        if not left.isEmpty():
            found = found.union(results(visiting(left, len(centres)), "further-neighbours"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
