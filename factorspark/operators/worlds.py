"""Operators over sampled worlds: retention, marginals, reshaping.

A world table has one row per (chain, sweep, variable_id) with the
variable's value; sweep 0 is a chain's first world.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STANDARD = "standard"
COMPAT = "compat"


def retained_sweeps(iterations: int, burn_in: int, thin: int, semantics: str = STANDARD) -> list[int]:
    """Sweeps kept after burn-in and thinning.

    ``standard``: B+1, B+1+T, ... up to N.  ``compat`` keeps the original's
    one-sweep offset: i - 1 for i in B, B+T, ... below N, skipping i = 0.
    """
    if thin < 1:
        raise ValueError("thin must be at least 1")
    if burn_in < 0:
        raise ValueError("burn_in must not be negative")
    if semantics == STANDARD:
        sweeps = list(range(burn_in + 1, iterations + 1, thin))
    elif semantics == COMPAT:
        sweeps = [i - 1 for i in range(burn_in, iterations, thin) if i != 0]
    else:
        raise ValueError(f"unknown semantics {semantics!r}")
    if not sweeps:
        raise ValueError("no sweep is retained")
    return sweeps


def select_samples(worlds: DataFrame, iterations: int, burn_in: int, thin: int,
                   semantics: str = STANDARD) -> DataFrame:
    """World rows at retained sweeps (a filter that reaches the scan)."""
    keep = retained_sweeps(iterations, burn_in, thin, semantics)
    return worlds.where(F.col("sweep").isin(keep))


def sample_marginals(worlds: DataFrame) -> DataFrame:
    """Share of a variable's worlds in which it is exactly 1."""
    return worlds.groupBy("variable_id").agg(
        (F.sum((F.col("value") == 1.0).cast("long")) / F.count(F.lit(1))).alias("probability")
    )


def running_marginals(worlds: DataFrame, sweeps: list[int]) -> DataFrame:
    """Marginal estimate after each retained sweep, pooling chains.

    One row per variable and retained sweep at or after the variable's
    first retained row.  The running sum is a window per variable whose
    size is bounded by the number of retained sweeps.
    """
    per_sweep = worlds.groupBy("variable_id", "sweep").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum((F.col("value") == 1.0).cast("long")).alias("_ones"),
    )
    first = per_sweep.groupBy("variable_id").agg(F.min("sweep").alias("_first"))
    grid = first.select(
        "variable_id", "_first", F.explode(F.array(*[F.lit(s) for s in sorted(sweeps)])).alias("sweep")
    ).where(F.col("sweep") >= F.col("_first")).drop("_first")
    upto = Window.partitionBy("variable_id").orderBy("sweep").rowsBetween(Window.unboundedPreceding, 0)
    return (
        grid.join(per_sweep, ["variable_id", "sweep"], "left")
        .select(
            "variable_id",
            F.col("sweep").cast("int").alias("sweep"),
            (F.sum(F.coalesce("_ones", F.lit(0))).over(upto) / F.sum(F.coalesce("_n", F.lit(0))).over(upto)).alias(
                "probability"
            ),
        )
    )


def chain_agreement(worlds: DataFrame) -> DataFrame:
    """How far apart the per-chain marginal estimates of each variable lie."""
    per_chain = worlds.groupBy("variable_id", "chain").agg(
        (F.sum((F.col("value") == 1.0).cast("long")) / F.count(F.lit(1))).alias("p")
    )
    return per_chain.groupBy("variable_id").agg(
        F.count(F.lit(1)).cast("int").alias("chains"),
        F.min("p").alias("min_probability"),
        F.max("p").alias("max_probability"),
        (F.max("p") - F.min("p")).alias("spread"),
    )


def worlds_wide(worlds: DataFrame, iterations: int) -> DataFrame:
    """One row per (chain, variable) and one column ``swK`` per sweep 0..N."""
    sweeps = list(range(iterations + 1))
    wide = (
        worlds.where(F.col("sweep").between(0, iterations))
        .groupBy("chain", "variable_id")
        .pivot("sweep", sweeps)
        .agg(F.first("value"))
    )
    return wide.select(
        "chain", "variable_id", *[F.col(str(s)).cast("double").alias(f"sw{s}") for s in sweeps]
    )


def sample_traces(worlds: DataFrame) -> DataFrame:
    """Each variable's values per chain in sweep order."""
    traced = worlds.groupBy("chain", "variable_id").agg(
        F.array_sort(F.collect_list(F.struct("sweep", "value"))).alias("_pairs")
    )
    return traced.select(
        "chain",
        "variable_id",
        F.size("_pairs").cast("int").alias("n_sweeps"),
        F.col("_pairs.value").alias("trace"),
    )
