"""Connected components of the variable graph (variables linked by shared factors).

Uses the alternating large-star / small-star algorithm of Kiveris et al.
("Connected Components in MapReduce and Beyond", SoCC 2014): each node
repeatedly re-points its larger neighbours (large-star) and its smaller
neighbours (small-star) at the least node it knows, until every component is
a star around its smallest id.  Each step is one group-by (a partially
aggregated ``min``) and one join on the node id; the number of rounds grows
with log² of the graph size, not with its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorspark.operators.joins import find_hot_keys, join_split_hot
from factorspark.session import new_run_dir

DEFAULT_MAX_ROUNDS = 100


def _undirected(links: DataFrame) -> DataFrame:
    a = links.select(F.col("src").alias("u"), F.col("dst").alias("v"))
    b = links.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    return a.unionByName(b).where(F.col("u") != F.col("v")).distinct()


def _large_star(edges: DataFrame, hot: list) -> DataFrame:
    """For each node u with m = min(u, N(u)): link every neighbour v > u to m."""
    m = edges.groupBy("u").agg(F.min("v").alias("_m")).select(
        "u", F.least(F.col("u"), F.col("_m")).alias("m")
    )
    return (
        join_split_hot(edges.where(F.col("v") > F.col("u")), m, "u", "inner", hot)
        .select(F.col("v").alias("src"), F.col("m").alias("dst"))
    )


def _small_star(edges: DataFrame, hot: list) -> DataFrame:
    """For each node u with smaller neighbours N-(u): link N-(u) and u to m = min(N-(u)).

    Every edge belongs to its larger end, so this covers all edges.
    """
    smaller = edges.where(F.col("v") < F.col("u"))
    m = smaller.groupBy("u").agg(F.min("v").alias("m"))
    linked = join_split_hot(smaller, m, "u", "inner", hot).select(
        F.col("v").alias("src"), F.col("m").alias("dst")
    )
    own = m.select(F.col("u").alias("src"), F.col("m").alias("dst"))
    return linked.unionByName(own)


def connected_components(
    links: DataFrame,
    nodes: DataFrame,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
    run_dir: str | None = None,
    hot_rows: int | None = None,
) -> DataFrame:
    """(variable_id, component_id) with component_id the least id of the component.

    ``links`` has (src, dst) pairs of linked nodes, ``nodes`` a
    ``variable_id`` column; nodes without links form their own component.
    """
    spark = links.sparkSession
    run_dir = run_dir or new_run_dir(spark, "components")
    hot_kwargs = {} if hot_rows is None else {"min_rows": hot_rows}
    path = f"{run_dir.rstrip('/')}/edges/round=0"
    _undirected(links).write.mode("overwrite").parquet(path)
    edges = spark.read.parquet(path)
    previous = None
    for rnd in range(1, max_rounds + 1):
        hot = find_hot_keys(edges, "u", **hot_kwargs)
        star = _undirected(_large_star(edges, hot))
        star_path = f"{run_dir.rstrip('/')}/edges/round={rnd}a"
        star.write.mode("overwrite").parquet(star_path)
        star = spark.read.parquet(star_path)
        hot = find_hot_keys(star, "u", **hot_kwargs)
        small = _undirected(_small_star(star, hot))
        small_path = f"{run_dir.rstrip('/')}/edges/round={rnd}b"
        small.write.mode("overwrite").parquet(small_path)
        edges = spark.read.parquet(small_path)
        signature = edges.agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.xxhash64("u", "v") % F.lit(1_000_003)).alias("h"),
        ).collect()[0]
        sig = (signature["n"], signature["h"])
        if sig == previous:
            break
        previous = sig
    else:
        raise RuntimeError(f"components did not converge within {max_rounds} rounds")
    parent = edges.groupBy("u").agg(F.min("v").alias("m")).select(
        F.col("u").alias("variable_id"), F.least(F.col("u"), F.col("m")).alias("component_id")
    )
    return (
        nodes.select("variable_id")
        .distinct()
        .join(parent, "variable_id", "left")
        .select("variable_id", F.coalesce(F.col("component_id"), F.col("variable_id")).alias("component_id"))
    )


def factor_links(edges: DataFrame) -> DataFrame:
    """Links that connect a factor's variables: each variable to the least one of its factor.

    A star per factor has arity - 1 links instead of arity² pairs and gives
    the same components.
    """
    first = edges.groupBy("factor_id").agg(F.min("variable_id").alias("dst"))
    return (
        edges.select("factor_id", F.col("variable_id").alias("src"))
        .join(first, "factor_id")
        .where(F.col("src") != F.col("dst"))
        .select("src", "dst")
        .distinct()
    )


def graph_components(edges: DataFrame, variables: DataFrame, **kwargs) -> DataFrame:
    """Component of every variable, linked through shared factors, with its size."""
    comp = connected_components(factor_links(edges), variables, **kwargs)
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component_id").select("variable_id", "component_id", "component_size")
