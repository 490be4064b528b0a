"""The tree of shared openings of conversations, with totals for every branch.

A node stands for a sequence of first turns; the conversations that begin with it
are its members.  Sorted by a chain of digests, one per turn, conversations lie in
the tree's depth-first order.  Spark deals them out by ranges, so that a task holds
a piece of the tree with the way from the root to it, however many conversations
are alike or share an opening.

Totals over branches are found by centroid decomposition of a piece's edges from
parent to child.  Every component has a node with at most half of it below any of
its children and at most half of it outside its branch; the component is cut
there, the total of the branch is added to the nodes from the centroid up to the
component's top, and the parts are cut in turn.  A tree as deep as it is large
takes no more steps than a flat one.  The few nodes that several pieces share
have partial totals, which are put together last.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorspark.llm.storage import stored
from factorspark.llm.workers import map_batches
from factorspark.session import cut_lineage, shuffle_partitions

#: Turns that a piece holds, about.
PIECE_TURNS = 500_000
DIGEST = 16

NODES = pa.schema([
    ("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()),
    ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved", pa.int64()), ("ends_sha256", pa.string()), ("ends", pa.string()), ("piece", pa.int64()),
])
NODE_COLUMNS = (
    "node binary, parent binary, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint,"
    " n_children bigint, n_leaves bigint, saved bigint, ends_sha256 string, ends string, piece bigint"
)


def shared_turns(one: bytes, other: bytes) -> int:
    """How many first turns two paths have in common; each digest tells of all turns up to its own."""
    low, high = 0, min(len(one), len(other)) // DIGEST
    while low < high:
        middle = (low + high + 1) // 2
        place = slice((middle - 1) * DIGEST, middle * DIGEST)
        low, high = (middle, high) if one[place] == other[place] else (low, middle - 1)
    return low


def branch_totals(parents: np.ndarray, ends: np.ndarray, values: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of ``values`` and minimum of ``least`` over every node's branch.

    Nodes are numbered depth first from the root; ``ends`` has the number after
    the last node of each branch.
    """
    n = len(parents)
    size, top, live = ends - np.arange(n), np.zeros(n, dtype=np.int64), np.arange(n)
    sums, smallest = np.zeros_like(values), least.copy()
    while len(live):
        tops = top[live]
        centroid = np.zeros(n, dtype=np.int64)
        heavy = 2 * size[live] >= size[tops]
        np.maximum.at(centroid, tops[heavy], live[heavy])  # heavy nodes lie on one way down: the last is the deepest
        own = centroid[tops]
        below = (live >= own) & (live < ends[own])
        total, low = np.zeros_like(values), np.full(n, np.iinfo(np.int64).max)
        np.add.at(total, tops[below], values[live[below]])
        np.minimum.at(low, tops[below], least[live[below]])
        way = (live <= own) & (ends[live] > own)
        path, cut = live[way], size[own[way]]
        sums[path] += total[tops[way]]
        smallest[path] = np.minimum(smallest[path], low[tops[way]])
        size[path] -= cut
        heads = live[parents[live] == own]
        heads = heads[np.argsort(top[heads] * n + heads)]
        under = below & (live != own)
        found = np.searchsorted(top[heads] * n + heads, tops[under] * n + live[under], side="right") - 1
        top[live[under]] = heads[found]
        live = live[live != own]
    return sums, smallest


def piece_nodes(conversations: list[tuple[int, bytes, list[int]]], before: int, after: int, piece: int) -> pa.RecordBatch:
    """The nodes of some conversations that follow each other.

    Of the first one's path, ``before`` nodes are in an earlier piece too, and of
    the last one's, ``after`` are in a later one, the root included.
    """
    nodes, parents, depths, lengths, first, last, ends = [], [], [], [], [], [], []
    members: dict[int, list[int]] = {}
    way, earlier = [], b""

    def leave(depth: int, conversation: int) -> None:
        for node in way[depth:]:
            last[node], ends[node] = conversation, len(nodes)
        del way[depth:]

    for i, (conv_id, path, sizes) in enumerate(conversations):
        leave(shared_turns(earlier, path) + 1 if i else 0, i)
        for depth in range(len(way), len(sizes) + 1):
            parents.append(way[-1] if way else -1)
            way.append(len(nodes))
            nodes.append(path[(depth - 1) * DIGEST : depth * DIGEST] if depth else b"")
            depths.append(depth)
            lengths.append(sizes[depth - 1] if depth else 0)
            first.append(i)
            last.append(0)
            ends.append(0)
        members.setdefault(way[-1], []).append(conv_id)
        earlier = path
    shared = np.zeros(len(nodes), dtype=bool)
    going_on = np.array(way[:after], dtype=np.int64)
    leave(0, len(conversations))
    parents, ends, depths = np.array(parents), np.array(ends), np.array(depths)
    begun = np.ones(len(nodes), dtype=bool)
    begun[:before] = False  # the first conversation's nodes come first
    shared[:before] = True
    shared[going_on] = True
    convs = np.array(last) - np.array(first)
    childless = ends == np.arange(len(nodes)) + 1
    childless[going_on] = False  # a later piece knows
    least = np.full(len(nodes), np.iinfo(np.int64).max)
    for node, ids in members.items():
        least[node] = ids[0]
    totals, smallest = branch_totals(parents, ends, np.column_stack([
        childless.astype(np.int64), (convs - begun) * np.array(lengths, dtype=np.int64)
    ]), least)
    has_parent = parents >= 0
    children = np.bincount(parents[has_parent & begun], minlength=len(nodes))
    joined = [",".join(map(str, members.get(node, ()))) for node in range(len(nodes))]
    known = has_parent & ~shared[parents]
    return pa.record_batch([
        pa.array(nodes, pa.binary()),
        pa.array([nodes[p] if p >= 0 else None for p in parents.tolist()], pa.binary()),
        pa.array(depths, pa.int64()), pa.array(smallest, pa.int64()),
        pa.array(smallest[parents], pa.int64(), mask=~known),
        pa.array(convs, pa.int64()), pa.array(children, pa.int64()), pa.array(totals[:, 0]), pa.array(totals[:, 1]),
        pa.array([None if open_ else sha256(ids.encode()).hexdigest() for ids, open_ in zip(joined, shared)], pa.string()),
        pa.array([ids if open_ else None for ids, open_ in zip(joined, shared)], pa.string()),
        pa.array(np.full(len(nodes), piece), pa.int64(), mask=~shared),
    ], schema=NODES)


def merged_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the parts of shared nodes together; they come sorted by node and piece."""
    node, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([node | {"ends_sha256": digest.hexdigest(), "ends": None, "piece": None}], schema=NODES)

    for batch in batches:
        for part in batch.to_pylist():
            if node is None or part["node"] != node["node"]:
                if node is not None:
                    yield row()
                node, digest, some = part, sha256(part["ends"].encode()), part["ends"] != ""
                continue
            node["conv_id"] = min(node["conv_id"], part["conv_id"])
            for column in ("n_convs", "n_children", "n_leaves", "saved"):
                node[column] += part[column]
            if part["ends"]:
                digest.update(("," if some else "").encode() + part["ends"].encode())
                some = True
    if node is not None:
        yield row()


def _with_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths, sizes = [], []
        for turns in batch.column("turns").to_pylist():
            digest, path = b"", []
            for turn in turns or ():
                digest = blake2b(digest + turn["content"], digest_size=DIGEST).digest()
                path.append(digest)
            paths.append(b"".join(path))
            sizes.append([turn["size"] for turn in turns or ()])
        yield pa.record_batch({
            "conv_id": batch.column("conv_id"), "path": pa.array(paths, pa.binary()),
            "sizes": pa.array(sizes, pa.list_(pa.int32())),
        })


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last path of a partition."""
    first = last = None
    for batch in batches:
        if batch.num_rows:
            first = first if first is not None else batch.column("path")[0].as_py()
            last = batch.column("path")[-1].as_py()
    if first is not None:
        yield pa.record_batch({
            "part": pa.array([TaskContext.get().partitionId()]), "first": pa.array([first], pa.binary()),
            "last": pa.array([last], pa.binary()),
        })


def shared_openings(turns: DataFrame, conversations: DataFrame | None = None, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """Every distinct sequence of first turns, with its members and totals of its branch.

    ``turns`` needs conv_id, turn, role and text.  Null roles and texts count as
    empty, turns go by number, null first, and those of equal number by a digest of
    what they say; rows without a conv_id belong to no conversation.
    ``conversations`` (conv_id) names further ones, which may have no turns.  About
    ``piece_turns`` turns are handled at once.

    Returns per node: conv_id, the smallest member, and depth, which name it;
    parent_conv_id (null for the root, which has no turns); n_convs, its members;
    n_children; n_leaves, nodes without children in its branch; saved_tokens, the
    characters that writing shared turns once saves in its branch; and ends_sha256,
    a digest of the members that end there, ascending and joined by commas.  One
    conversation's digests, some 30 bytes a turn, have to fit a task.
    """
    spark = turns.sparkSession
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256))
    said = turns.where("conv_id is not null").select("conv_id", F.struct(
        F.col("turn").cast("bigint").alias("turn"), content.alias("content"), F.length(text).alias("size")
    ).alias("said"))
    if conversations is not None:
        said = said.unionByName(conversations.where("conv_id is not null").select(
            "conv_id", F.lit(None).cast(said.schema["said"].dataType).alias("said")
        ))
    whole = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns"))  # leaves out nulls
    ordered = cut_lineage(
        map_batches(whole, _with_paths, "conv_id bigint, path binary, sizes array<int>")
        .repartitionByRange(shuffle_partitions(spark), "path", "conv_id").sortWithinPartitions("path", "conv_id")
    )
    borders, parts, earlier = {}, [], None
    for row in map_batches(ordered, _borders, "part bigint, first binary, last binary").toLocalIterator():
        shared = 0 if earlier is None else shared_turns(earlier, bytes(row["first"])) + 1
        borders[row["part"]] = [shared, 0]
        if parts:
            borders[parts[-1]][1] = shared
        parts.append(row["part"])
        earlier = bytes(row["last"])

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        before, after = borders.get(part, (0, 0))
        held, turns_held, piece = [], 0, part << 32
        for batch in batches:
            for conversation in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "path", "sizes"))):
                if turns_held >= piece_turns:
                    shared = shared_turns(held[-1][1], conversation[1]) + 1
                    yield piece_nodes(held, before, shared, piece)
                    held, turns_held, before, piece = [], 0, shared, piece + 1
                held.append(conversation)
                turns_held += len(conversation[2]) + 1
        if held:
            yield piece_nodes(held, before, after, piece)

    nodes = stored(map_batches(ordered, built, NODE_COLUMNS), "turn-tree")
    parts = nodes.where("piece is not null").repartition(shuffle_partitions(spark), "node").sortWithinPartitions("node", "piece")
    merged = stored(map_batches(parts, merged_nodes, NODE_COLUMNS), "turn-tree-shared")
    whole = nodes.where("piece is null").unionByName(merged)
    above = merged.select(F.col("node").alias("_node"), F.col("conv_id").alias("_conv_id"))
    missing = F.when(F.col("parent_conv_id").isNull(), F.col("parent"))
    return whole.join(above, missing == F.col("_node"), "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "_conv_id").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", F.col("saved").alias("saved_tokens"), "ends_sha256",
    )
