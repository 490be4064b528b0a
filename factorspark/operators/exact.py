"""Exact marginals by enumeration over small components of unknowns.

Unknown variables are linked when they share a factor (evidence never
links, since its value is fixed).  For every component with at most
``max_unknowns`` unknowns, all 0/1 assignments are enumerated and weighted
by ``exp(sum of weight * factor value)``.  Components are found with Spark
(:mod:`factorspark.operators.components`); factors are reduced to
signatures (function, unknown slots, fixed evidence truths) and identical
signatures of a component are merged by summing their weights before the
shuffle, so each group handed to the enumerator is bounded by the
component, not by the data.  The enumeration itself is a vectorised numpy
computation inside ``applyInPandas``.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorspark.operators.components import connected_components

DEFAULT_MAX_UNKNOWNS = 20

# The enumeration runs on executors, which need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _factor_values(func: int, truths: list[np.ndarray]) -> np.ndarray:
    n = len(truths)
    stacked = np.vstack(truths)
    true_all = stacked.sum(axis=0)
    if func == 0:
        if n == 1:
            return truths[0].astype(np.float64)
        body = stacked[:-1].sum(axis=0)
        return (~((body == n - 1) & ~truths[-1])).astype(np.float64)
    if func == 1:
        return (true_all > 0).astype(np.float64)
    if func == 2:
        return (true_all == n).astype(np.float64)
    if func == 3:
        return ((true_all == n) | (true_all == 0)).astype(np.float64)
    if func == 4:
        return (true_all == 0).astype(np.float64)
    raise ValueError(f"unknown function code {func}")


def enumerate_component(group: pd.DataFrame) -> pd.DataFrame:
    """Marginals of one component from its merged factor signatures."""
    ids = sorted({int(s["vid"]) for sig in group["sig"] for s in sig if s["vid"] is not None})
    index = {v: i for i, v in enumerate(ids)}
    k = len(ids)
    assignments = ((np.arange(2**k, dtype=np.int64)[:, None] >> np.arange(k)) & 1).astype(bool)
    score = np.zeros(2**k, dtype=np.float64)
    for func, sig, weight in zip(group["func"], group["sig"], group["weight"]):
        truths = []
        for slot in sig:
            if slot["vid"] is None:
                truths.append(np.full(2**k, bool(slot["fixed"])))
            else:
                truths.append(assignments[:, index[int(slot["vid"])]] == bool(slot["positive"]))
        score += float(weight) * _factor_values(int(func), truths)
    score -= score.max()
    mass = np.exp(score)
    total = mass.sum()
    probs = (assignments * mass[:, None]).sum(axis=0) / total
    return pd.DataFrame({"variable_id": np.array(ids, dtype=np.int64), "probability": probs.astype(np.float64)})


def unknown_components(edges: DataFrame, variables: DataFrame, run_dir: str | None = None) -> DataFrame:
    """(component_id, variable_id, component_size) of the unknowns that factors link."""
    unknowns = variables.where(~F.col("is_evidence")).select("variable_id")
    unknown_edges = edges.join(unknowns, "variable_id", "left_semi")
    first = unknown_edges.groupBy("factor_id").agg(F.min("variable_id").alias("dst"))
    links = (
        unknown_edges.select("factor_id", F.col("variable_id").alias("src"))
        .join(first, "factor_id")
        .where(F.col("src") != F.col("dst"))
        .select("src", "dst")
        .distinct()
    )
    comp = connected_components(links, unknowns, run_dir=run_dir)
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component_id")


def exact_component_marginals(
    edges: DataFrame,
    variables: DataFrame,
    max_unknowns: int = DEFAULT_MAX_UNKNOWNS,
    run_dir: str | None = None,
    components: DataFrame | None = None,
) -> DataFrame:
    """(variable_id, component_size, probability) for every variable.

    Evidence gives its value and size 0; unknowns in components larger
    than ``max_unknowns`` get a NULL probability.  ``components`` are those of
    :func:`unknown_components`, if they are known already.
    """
    comp = unknown_components(edges, variables, run_dir) if components is None else components
    unknown_edges = edges.where(~F.col("is_evidence"))
    small = comp.where(F.col("component_size") <= max_unknowns)

    touching = unknown_edges.select("factor_id").distinct()
    slot_rows = edges.join(touching, "factor_id", "left_semi").join(
        small.select("variable_id", "component_id"), "variable_id", "left"
    )
    truth_fixed = (F.col("initial_value") == 1.0) == F.col("positive")
    slot = F.struct(
        F.col("position").alias("position"),
        F.when(~F.col("is_evidence"), F.col("variable_id")).alias("vid"),
        F.col("positive").alias("positive"),
        F.when(F.col("is_evidence"), truth_fixed).alias("fixed"),
    )
    per_factor = slot_rows.groupBy("factor_id").agg(
        F.first("func").alias("func"),
        F.first("weight").alias("weight"),
        F.max("component_id").alias("component_id"),
        F.array_sort(F.collect_list(slot)).alias("_slots"),
    )
    signatures = (
        per_factor.where(F.col("component_id").isNotNull())
        .select(
            "component_id",
            "func",
            "weight",
            F.transform("_slots", lambda s: F.struct(s["vid"].alias("vid"), s["positive"].alias("positive"),
                                                      s["fixed"].alias("fixed"))).alias("sig"),
        )
        .groupBy("component_id", "func", "sig")
        .agg(F.sum("weight").alias("weight"))
    )
    exact = signatures.groupBy("component_id").applyInPandas(
        enumerate_component, schema="variable_id long, probability double"
    )
    evidence = variables.where(F.col("is_evidence")).select(
        "variable_id", F.lit(0).cast("bigint").alias("component_size"), F.col("initial_value").alias("probability")
    )
    unknown_rows = comp.join(exact, "variable_id", "left").select(
        "variable_id",
        F.col("component_size").cast("bigint").alias("component_size"),
        F.when(F.col("component_size") <= max_unknowns, F.coalesce(F.col("probability"), F.lit(0.5)))
        .alias("probability"),
    )
    return evidence.unionByName(unknown_rows)
