"""Group near-duplicate embeddings through a neighbour graph.

The graph comes from NN-descent.  Random hyperplanes cut the vectors into small
blocks, whose nearest pairs are the first neighbour lists.  Then neighbours of
neighbours are compared: around every vector, all that it lists and all that
list it meet in one task, and better neighbours replace worse ones.  A list
that holds links only is saturated and may grow.

Lists have an end, so links can be missing from them.  Vectors of different
groups are therefore compared exactly, block by block; only blocks and vectors
that the triangle inequality keeps apart are left out.  Links inside a group are
then counted block by block, without listing them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from factorspark.llm.storage import map_array, save_array, stored
from factorspark.llm.vectors import matrix, usable, usable_vectors
from factorspark.llm.workers import map_batches, map_groups
from factorspark.operators.components import connected_components
from factorspark.session import new_run_dir, shuffle_partitions

NEIGHBOURS = 10
CUTS = 6
BLOCK = 500
TURNS = 2
#: Vectors in a block of the exact comparison, about.
SIDE = 2000
LIST = "vec_id bigint, other bigint, cosine double"


def _best(ids: np.ndarray, units: np.ndarray, k: int, worst: np.ndarray | None = None) -> pa.RecordBatch:
    """The k nearest of every row among the others; only those nearer than ``worst``, if given."""
    cosine = units @ units.T
    np.fill_diagonal(cosine, -2)
    k = min(k, len(ids) - 1)
    near = np.argpartition(-cosine, k - 1, axis=1)[:, :k] if k else np.zeros((len(ids), 0), np.int64)
    value = np.take_along_axis(cosine, near, axis=1)
    row, column = np.nonzero(value > (-1.5 if worst is None else worst[:, None]))
    return pa.record_batch({"vec_id": ids[row], "other": ids[near[row, column]], "cosine": value[row, column]})


def _first_lists(classes: DataFrame, k: int, seed: int) -> DataFrame:
    """Neighbours inside blocks that random hyperplanes cut, for several sets of planes."""
    sizes = classes.groupBy(F.col("label").alias("_label"), F.size("unit").alias("_size")).count()
    bits = F.greatest(F.ceil(F.log2(F.col("count") / BLOCK)), F.lit(0)).cast("int")
    sized = classes.join(sizes.select("_label", "_size", bits.alias("bits")), (F.col("label") == F.col("_label")) & (F.size("unit") == F.col("_size")))

    def cut(batches):
        for batch in batches:
            rows = [(i, u) for i, u in enumerate(batch.column("unit").to_pylist())]
            out = {"row": [], "part": []}
            for size in {len(u) for _, u in rows}:
                places = np.array([i for i, u in rows if len(u) == size])
                units = np.array([u for _, u in rows if len(u) == size])
                bits = np.asarray(batch.column("bits"))[places]
                for turn in range(CUTS):
                    planes = np.random.default_rng((seed, turn, size)).standard_normal((size, 30))
                    code = ((units @ planes > 0) << np.arange(30)).cumsum(axis=1)
                    code = np.where(bits > 0, code[np.arange(len(code)), np.clip(bits, 1, 30) - 1], 0)
                    out["row"].append(places)
                    out["part"].append(code * CUTS + turn)
            if rows:
                row, part = (np.concatenate(out[c]) for c in ("row", "part"))
                yield pa.record_batch({
                    "label": batch.column("label").take(pa.array(row)), "size": batch.column("unit").value_lengths().take(pa.array(row)).cast(pa.int64()),
                    "part": part.astype(np.int64), "vec_id": batch.column("vec_id").take(pa.array(row)),
                })

    parts = stored(map_batches(
        sized.select("vec_id", "label", "unit", "bits"), cut, "label bigint, size bigint, part bigint, vec_id bigint"
    ), "vector-parts")
    keys = ["label", "size", "part"]
    # Vectors that no plane parts are alike: any block of them has near ones.
    blocks = parts.groupBy(keys).agg(F.ceil(F.count(F.lit(1)) / (2 * BLOCK)).alias("blocks"))
    dealt = parts.join(blocks, keys).withColumn("block", F.pmod(F.xxhash64("vec_id", "part"), F.col("blocks")))
    dealt = dealt.join(classes.select("vec_id", "unit"), "vec_id").select(*keys, "block", "vec_id", "unit")
    return map_groups(
        dealt, (*keys, "block"), lambda g: _best(g.column("vec_id").to_numpy(), matrix(g.column("unit")), k), LIST
    )


def _kept(lists: DataFrame, k: int, least: float) -> DataFrame:
    """The k best of each list; if all of them are links, four times as many."""
    order = Window.partitionBy("vec_id").orderBy(F.desc("cosine"), "other")
    ranked = lists.groupBy("vec_id", "other").agg(F.max("cosine").alias("cosine"))
    return ranked.withColumn("rank", F.row_number().over(order)).where(
        (F.col("rank") <= k) | (F.col("rank") <= 4 * k) & (F.col("cosine") >= least)
    ).drop("rank")


def _descend(lists: DataFrame, classes: DataFrame, k: int) -> DataFrame:
    """Better neighbours found among the neighbours of neighbours."""
    around = lists.select(F.col("vec_id").alias("centre"), F.col("other").alias("vec_id")).union(
        lists.select(F.col("other").alias("centre"), "vec_id")
    ).distinct()
    sizes = around.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    worst = lists.groupBy("vec_id").agg(F.min("cosine").alias("worst"))
    met = (
        around.join(sizes, "centre").withColumn("block", F.pmod(F.xxhash64("vec_id", "centre"), F.col("blocks")))
        .join(classes.select("vec_id", "unit").join(worst, "vec_id"), "vec_id")
        .select("centre", "block", "vec_id", "unit", "worst")
    )
    return map_groups(met, ("centre", "block"), lambda g: _best(
        g.column("vec_id").to_numpy(), matrix(g.column("unit")), k, g.column("worst").to_numpy() + 1e-12
    ), LIST)


def _groups(lists: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    links = lists.where(F.col("cosine") >= least).select(F.col("vec_id").alias("src"), F.col("other").alias("dst"))
    nodes = classes.select(F.col("vec_id").alias("variable_id"))
    return stored(connected_components(links, nodes).withColumnRenamed("variable_id", "vec_id"), "vector-groups")


def _blocks(classes: DataFrame, groups: DataFrame, folder: str) -> list[Row]:
    """Write the vectors to ``folder`` in blocks of near ones and describe each block.

    Some vectors of every label serve as pivots; a vector belongs to the
    nearest pivot, and the vectors of a pivot fill one block or more.
    """
    pivots: dict = {}
    sample = classes.where(F.pmod(F.xxhash64("vec_id"), F.lit(SIDE)) == 0).select("label", "unit", "vec_id")
    for row in sample.orderBy("vec_id").collect():
        pivots.setdefault((row["label"], len(row["unit"])), []).append(row["unit"])
    pivots = {key: np.array(units) for key, units in pivots.items()}

    def placed(batches):
        for batch in batches:
            labels, sizes = np.asarray(batch.column("label")), np.asarray(batch.column("unit").value_lengths())
            cell = np.zeros(batch.num_rows, np.int64)
            for label, size in set(zip(labels.tolist(), sizes.tolist())) & pivots.keys():
                at = np.flatnonzero((labels == label) & (sizes == size))
                cell[at] = np.argmax(matrix(batch.column("unit").take(pa.array(at))) @ pivots[label, size].T, axis=1)
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "label": labels, "size": sizes.astype(np.int64), "cell": cell})

    cells = stored(map_batches(
        classes.select("vec_id", "label", "unit"), placed, "vec_id bigint, label bigint, size bigint, cell bigint"
    ), "vector-cells")
    keys = ["label", "size", "cell"]
    parts = cells.groupBy(keys).agg(F.ceil(F.count(F.lit(1)) / SIDE).alias("parts"))
    dealt = (
        cells.join(parts, keys).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")))
        .join(groups, "vec_id").join(classes.select("vec_id", "unit"), "vec_id").select(*keys, "part", "component_id", "unit")
    )

    def written(block: pa.Table) -> pa.RecordBatch:
        units, own = matrix(block.column("unit")), block.column("component_id").to_numpy()
        key = {k: block.column(k)[0].as_py() for k in (*keys, "part")}
        name = "-".join(map(str, key.values()))
        save_array(folder, f"units-{name}", units.ravel())
        save_array(folder, f"groups-{name}", own)
        centre = units.mean(axis=0)
        return pa.record_batch({
            "label": [key["label"]], "size": [key["size"]], "name": [name], "centre": [centre],
            "radius": [np.linalg.norm(units - centre, axis=1).max()], "component_id": [own[0] if (own == own[0]).all() else None],
        }, schema=pa.schema([
            ("label", pa.int64()), ("size", pa.int64()), ("name", pa.string()), ("centre", pa.list_(pa.float64())),
            ("radius", pa.float64()), ("component_id", pa.int64()),
        ]))

    return stored(map_groups(
        dealt, (*keys, "part"), written,
        "label bigint, size bigint, name string, centre array<double>, radius double, component_id bigint",
    ), "vector-blocks").orderBy("label", "size", "name").collect()


def _links_between(classes: DataFrame, groups: DataFrame, least: float) -> DataFrame:
    """Every two groups that a link joins, each named by its component_id."""
    spark = classes.sparkSession
    folder = new_run_dir(spark, "vector-block-arrays")
    alike: dict = {}
    for block in _blocks(classes, groups, folder):
        alike.setdefault((block["label"], block["size"]), []).append(block)
    # The greatest distance of two linked unit vectors, and some room for rounding.
    reach = max(2 - 2 * least, 0) ** 0.5 + 1e-6
    tasks = []
    for blocks in alike.values():
        centres, radii = np.array([b["centre"] for b in blocks]), np.array([b["radius"] for b in blocks])
        for i, block in enumerate(blocks):
            # Each block meets the half of the circle that follows it, so that all have equally much to do.
            others = (i + np.arange(len(blocks) // 2 + 1)) % len(blocks)
            apart = np.linalg.norm(centres[others] - centres[i], axis=1) - radii[others] - radii[i]
            others = [
                blocks[j] for j in others[apart <= reach]
                if block["component_id"] is None or blocks[j]["component_id"] != block["component_id"]
            ]
            if others:
                tasks.append((len(tasks), block["size"], block["name"], [b["name"] for b in others]))

    def read(name: str, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        units = map_array(folder, f"units-{name}", np.dtype(np.float64)).reshape(-1, size)
        centre = units.mean(axis=0)
        return units, map_array(folder, f"groups-{name}", np.dtype(np.int64)), centre, np.linalg.norm(units - centre, axis=1).max()

    def compared(batches):
        for batch in batches:
            for task in batch.to_pylist():
                units, own, centre, radius = read(task["name"], task["size"])
                for name in task["others"]:
                    units_b, own_b, centre_b, radius_b = read(name, task["size"])
                    a = np.flatnonzero(np.linalg.norm(units - centre_b, axis=1) <= radius_b + reach)
                    b = np.flatnonzero(np.linalg.norm(units_b - centre, axis=1) <= radius + reach)
                    near = (units[a] @ units_b[b].T >= least) & (own[a][:, None] != own_b[b])
                    row, column = np.nonzero(near)
                    pairs = np.unique(np.column_stack([own[a][row], own_b[b][column]]), axis=0)
                    yield pa.record_batch({"vec_id": pairs[:, 0], "other": pairs[:, 1], "cosine": np.full(len(pairs), float(least))})

    todo = spark.createDataFrame(tasks, "task bigint, size bigint, name string, others array<string>")
    return map_batches(todo.repartition(shuffle_partitions(spark), "task"), compared, LIST)


def _count_links(classes: DataFrame, groups: DataFrame, least: float) -> DataFrame:
    """(vec_id, links): vectors of the same group that each class links with, block against block."""
    sizes = groups.groupBy("component_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    dealt = (
        groups.join(sizes.withColumn("blocks", F.ceil(F.col("n") / (2 * BLOCK))), "component_id")
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
        .withColumn("task", F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
            F.least("block", other).alias("a"), F.greatest("block", other).alias("b")
        ))))
        .join(classes, "vec_id").select("component_id", "task.a", "task.b", "block", "vec_id", "unit", "copies")
    )

    def counted(group: pa.Table) -> pa.RecordBatch:
        units, block = matrix(group.column("unit")), group.column("block").to_numpy()
        near = units @ units.T >= least
        np.fill_diagonal(near, False)
        if group.column("a")[0] != group.column("b")[0]:
            near &= block[:, None] != block
        return pa.record_batch({
            "vec_id": group.column("vec_id").combine_chunks(), "links": near @ group.column("copies").to_numpy(),
        })

    return map_groups(dealt, ("component_id", "a", "b"), counted, "vec_id bigint, links bigint").groupBy("vec_id").agg(
        F.sum("links").alias("links")
    )


def group_vectors(rows: DataFrame, least: float = 0.98, neighbours: int = NEIGHBOURS, seed: int = 7) -> DataFrame:
    """Group vectors of equal label whose cosine is ``least`` or more, directly or through others.

    ``rows`` needs vec_id, embedding and label; other columns are ignored.
    Returns one row per input row: vec_id, n_links (other vectors linked
    directly), component_id (the group's smallest vec_id) and kept (whether it
    is that one).  Vectors without a label, null, empty and zero ones and those
    with null or non-finite numbers link with nothing.  Equal vectors are one
    class, which is compared once.
    """
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    vectors = stored(
        usable_vectors(rows, "label").where("label is not null")
        .select("vec_id", F.col("label").cast("bigint").alias("label"), F.transform("vector", lambda x: x / norm).alias("unit"))
        .where(usable(F.col("unit"))).withColumn("class", F.xxhash64("label", "unit")),
        "unit-vectors",
    )
    classes = stored(vectors.groupBy("class", "label", "unit").agg(
        F.min("vec_id").alias("vec_id"), F.count_distinct("vec_id").alias("copies")
    ), "vector-classes")
    k = neighbours
    lists = stored(_kept(_first_lists(classes, k, seed), k, least), "neighbour-lists")
    for _ in range(TURNS):
        lists = stored(_kept(lists.union(_descend(lists, classes, k)), k, least), "neighbour-lists")
    groups = _groups(lists, classes, least)
    between = stored(_links_between(classes, groups, least), "links-between-groups")
    if not between.isEmpty():
        groups = _groups(lists.union(between), classes, least)
    links = _count_links(classes, groups, least)
    found = classes.join(groups, "vec_id").join(links, "vec_id", "left").select(
        F.col("class").alias("_class"), F.col("label").alias("_label"), F.col("unit").alias("_unit"), "component_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    own = vectors.join(
        found, (F.col("class") == F.col("_class")) & (F.col("label") == F.col("_label")) & (F.col("unit") == F.col("_unit"))
    ).groupBy(F.col("vec_id").alias("_id")).agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id").join(own, F.col("vec_id") == F.col("_id"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )
