"""Proper colouring of variables for parallel (chromatic) Gibbs sampling.

Variables that share a factor must get different colours; then all
variables of one colour can be resampled at once.  The colouring follows
a speculative parallel greedy scheme (after Jones and Plassmann's
priority rule and Gebremedhin and Manne's speculative colouring): every
variable gets a random priority keyed by the seed; each round all
uncoloured variables propose a colour and conflicts are settled by
priority.  A round is two joins of the neighbour pairs with the current
status and partially aggregated groups by variable, so a hub's neighbours
are combined map-side.  Least-free colouring uses at most
1 + (largest number of distinct neighbours) colours.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorspark.operators.joins import find_hot_keys, join_split_hot
from factorspark.session import new_run_dir, once

DEFAULT_MAX_ROUNDS = 500


def neighbor_pairs(edges: DataFrame) -> DataFrame:
    """Distinct ordered pairs of different variables that share a factor."""
    left = edges.select("factor_id", "variable_id")
    right = edges.select("factor_id", F.col("variable_id").alias("neighbor_id"))
    return (
        left.join(right, "factor_id")
        .where(F.col("variable_id") != F.col("neighbor_id"))
        .select("variable_id", "neighbor_id")
        .distinct()
    )


def color_variables(
    edges: DataFrame,
    variables: DataFrame,
    seed: int = 0,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
    run_dir: str | None = None,
    hot_rows: int | None = None,
) -> DataFrame:
    """(variable_id, color) for every variable; colours are 0, 1, 2, ...

    Each round every uncoloured variable proposes the r-th colour unused by
    its coloured neighbours, r being the number of its uncoloured neighbours
    that outrank it (so the members of a clique propose different colours);
    a proposal is kept unless an outranking neighbour proposed the same
    colour.  A proposal never exceeds the variable's number of distinct
    neighbours.  The uncoloured
    variable of highest priority always keeps its proposal, so every round
    makes progress, and most rounds colour most of what is left.  Raises
    ``RuntimeError`` if variables remain uncoloured after ``max_rounds``.
    """
    spark = edges.sparkSession
    run_dir = (run_dir or new_run_dir(spark, "coloring")).rstrip("/")
    hot_kwargs = {} if hot_rows is None else {"min_rows": hot_rows}

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{run_dir}/{name}")
        return spark.read.parquet(f"{run_dir}/{name}")

    pairs = kept(neighbor_pairs(edges), "neighbors")
    # Pairs stand in both orders, so both columns have the same hot keys.
    hot = find_hot_keys(pairs, "variable_id", **hot_kwargs)
    ranked = variables.select("variable_id").distinct()
    order = [F.xxhash64(F.lit(int(seed)), F.col("variable_id")).alias("h"), F.col("variable_id").alias("id")]
    status = kept(
        ranked.select("variable_id", F.struct(*order).alias("prio"), F.lit(None).cast("int").alias("color")), "status/round=0"
    )

    # Static pairs, each marked with whether the neighbour outranks the variable.
    ranks = status.select("variable_id", "prio")
    pairs = join_split_hot(pairs, ranks, "variable_id", "inner", hot)
    pairs = kept(join_split_hot(
        pairs, ranks.withColumnRenamed("variable_id", "neighbor_id").withColumnRenamed("prio", "nb_prio"),
        "neighbor_id", "inner", hot,
    ).select("variable_id", "neighbor_id", (F.col("nb_prio") > F.col("prio")).alias("outranked")), "pairs")

    remaining = status.count()
    for rnd in range(1, max_rounds + 1):
        if remaining == 0:
            return status.select("variable_id", F.col("color").cast("int").alias("color"))
        nb_color = status.select(F.col("variable_id").alias("neighbor_id"), F.col("color").alias("nb_color"))
        seen = (
            join_split_hot(pairs, nb_color, "neighbor_id", "inner", hot)
            .groupBy("variable_id")
            .agg(
                F.collect_set("nb_color").alias("used"),
                F.sum((F.col("outranked") & F.col("nb_color").isNull()).cast("int")).alias("ahead"),
            )
        )
        used_col = F.coalesce(F.col("used"), F.array().cast("array<int>"))
        ahead = F.coalesce(F.col("ahead"), F.lit(0)).cast("int")
        # The r-th unused colour is at most the number of used ones plus r.
        free = F.array_except(F.sequence(F.lit(0), F.size(used_col) + ahead), used_col)
        pick = F.element_at(free, ahead + 1)
        proposals = status.join(seen, "variable_id", "left").select(
            "variable_id", "prio", "color", F.when(F.col("color").isNull(), pick).cast("int").alias("proposal")
        )
        rival = proposals.where(F.col("proposal").isNotNull()).select(
            F.col("variable_id").alias("neighbor_id"), F.col("proposal").alias("rival")
        )
        blocked = (
            join_split_hot(pairs.where(F.col("outranked")), rival, "neighbor_id", "inner", hot)
            .groupBy("variable_id")
            .agg(F.collect_set("rival").alias("blocked"))
        )
        proposals = proposals.join(blocked, "variable_id", "left")
        clash = F.coalesce(F.array_contains("blocked", F.col("proposal")), F.lit(False))
        keep = F.col("proposal").isNotNull() & ~clash
        status = kept(proposals.select(
            "variable_id", "prio", F.when(keep, F.col("proposal")).otherwise(F.col("color")).cast("int").alias("color")
        ), f"status/round={rnd}")
        remaining = status.where(F.col("color").isNull()).count()
    raise RuntimeError(f"colouring did not finish within {max_rounds} rounds")


def palette_colors(
    edges: DataFrame, variables: DataFrame, seed: int, run_dir: str, most: int = 8, max_rounds: int = 10
) -> DataFrame:
    """(variable_id, color) of the linked variables, in at most ``most`` colours that neighbours seldom share.

    A proper colouring of a graph with hubs needs a colour for each of the many
    hubs that are linked to one another, and finds them one after the other.
    Here every variable starts with a random colour and goes over to the one that
    the fewest neighbours have, until none gains by that or ``max_rounds`` are
    over.  Then only variables with at least as many neighbours as there are
    colours share theirs with a neighbour.
    """
    spark = edges.sparkSession
    pairs = once(lambda: neighbor_pairs(edges), spark, f"{run_dir}/neighbors")
    hot = find_hot_keys(pairs, "variable_id")
    sizes = pairs.groupBy("variable_id").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n").alias("most"), F.avg("n").alias("mean")).first()
    if sizes["most"] is None:
        return variables.select("variable_id", F.lit(0).alias("color")).limit(0)
    colors = min(most, sizes["most"] + 1, math.ceil(sizes["mean"]) + 3)
    mixed = lambda *key: F.xxhash64(F.lit(int(seed)), *key)
    state = once(
        lambda: pairs.select("variable_id").distinct().select(
            "variable_id", F.pmod(mixed("variable_id"), F.lit(colors)).cast("int").alias("color")
        ), spark, f"{run_dir}/round=0",
    )

    def changed(state: DataFrame, turn: int) -> DataFrame:
        around = join_split_hot(
            pairs, state.select(F.col("variable_id").alias("neighbor_id"), "color"), "neighbor_id", "inner", hot
        ).groupBy("variable_id").agg(F.array(*[F.count_if(F.col("color") == c) for c in range(colors)]).alias("around"))
        order = F.transform("around", lambda n, c: F.struct(n.alias("n"), mixed("variable_id", c, F.lit(turn)).alias("h"), c.alias("color")))
        gains = F.get("around", F.col("color")) > F.array_min("around")
        # Neighbours that all change at once would meet again, so a third waits.
        moves = gains & (F.pmod(mixed(F.lit(turn), "variable_id"), F.lit(3)) > 0)
        return state.select("variable_id", "color").join(around, "variable_id").select(
            "variable_id", F.when(moves, F.array_min(order)["color"]).otherwise(F.col("color")).alias("color"), gains.alias("gains")
        )

    for turn in range(1, max_rounds + 1):
        state = once(lambda: changed(state, turn), spark, f"{run_dir}/round={turn}")
        if state.where("gains").isEmpty():
            break
    return state.select("variable_id", "color")
