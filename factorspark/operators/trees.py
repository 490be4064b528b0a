"""Exact marginals of linked groups without cycles, whatever their size.

Variables and the sets of unknowns that factors name form a tree.  Messages go
along its links until none changes: a set tells each of its variables how likely
it finds 1 against 0 from what its other variables say, and a variable tells each
of its sets the sum of what the others say.  On a tree that gives the marginals of
the model exactly.

Every clause over a set is false for one choice of values only, so a set's messages
take a term for each clause and variable, however many values its variables have
together.  A group that fits a task exchanges its messages there.  In a larger one
each exchange is a round of Spark jobs, as many as the longest path has links.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorspark.operators.clauses import open_clauses
from factorspark.operators.exact import DEFAULT_MAX_UNKNOWNS, exact_component_marginals, unknown_components
from factorspark.session import new_run_dir, once

#: Unknowns of a group whose messages are exchanged in one task.
TASK_UNKNOWNS = 100_000
#: Messages that change by less have arrived.
SETTLED = 1e-12

# The exchange runs on executors, which need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def exchange_in_task(rows: pd.DataFrame) -> pd.DataFrame:
    """Marginals of one group from its literals (set_id, clause_id, weight, variable_id, positive)."""
    rows = rows.sort_values(["set_id", "clause_id", "variable_id"], ignore_index=True)
    ids, variable = np.unique(rows["variable_id"], return_inverse=True)
    links, link = np.unique(np.column_stack([pd.factorize(rows["set_id"])[0], variable]), axis=0, return_inverse=True)
    link, owner, one = link.ravel(), links[:, 1], ~rows["positive"].to_numpy(bool)  # false at this value
    clause = pd.factorize(rows["clause_id"])[0]
    change = np.expm1(-rows["weight"].to_numpy())
    said = np.zeros(len(links))
    while True:
        heard = (np.bincount(owner, said, len(ids))[owner] - said)[link]
        chance = -np.logaddexp(0, np.where(one, -heard, heard))  # log of the chance of the value that makes the literal false
        others = np.bincount(clause, chance)[clause] - chance
        terms = change * np.exp(others)
        new = np.log1p(np.bincount(link, terms * one, len(links))) - np.log1p(np.bincount(link, terms * ~one, len(links)))
        moved, said = np.abs(new - said).max(), new
        if moved < SETTLED:
            total = np.bincount(owner, said, len(ids))
            return pd.DataFrame({"variable_id": ids, "probability": np.exp(-np.logaddexp(0, -total))})


def _next_messages(literals: DataFrame, said: DataFrame) -> DataFrame:
    """What sets say (set_id, variable_id, said) after hearing their variables once more."""
    total = said.groupBy("variable_id").agg(F.sum("said").alias("total"))
    heard = said.join(total, "variable_id").select("set_id", "variable_id", (F.col("total") - F.col("said")).alias("heard"))
    odds = F.when(F.col("positive"), F.col("heard")).otherwise(-F.col("heard"))
    chance = -(F.greatest(odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(odds))))
    clauses = literals.join(heard, ["set_id", "variable_id"]).groupBy("set_id", "clause_id", "weight").agg(
        F.sum(chance).alias("all"), F.collect_list(F.struct("variable_id", "positive", chance.alias("own"))).alias("members")
    ).select("set_id", "weight", "all", F.explode("members").alias("m"))
    term = F.expm1(-F.col("weight")) * F.exp(F.col("all") - F.col("m.own"))
    return clauses.groupBy("set_id", F.col("m.variable_id").alias("variable_id")).agg((
        F.log1p(F.sum(F.when(~F.col("m.positive"), term).otherwise(0.0))) - F.log1p(F.sum(F.when(F.col("m.positive"), term).otherwise(0.0)))
    ).alias("said"))


def exchange_in_rounds(literals: DataFrame, run_dir: str) -> DataFrame:
    """As :func:`exchange_in_task`, for groups of any size; each round is kept in ``run_dir``."""
    spark, turn = literals.sparkSession, 0
    said = literals.select("set_id", "variable_id", F.lit(0.0).alias("said")).distinct()
    while True:
        new = once(lambda: _next_messages(literals, said), spark, f"{run_dir}/messages/round={turn}")
        moved = new.join(said.withColumnRenamed("said", "before"), ["set_id", "variable_id"])
        if moved.where(F.abs(F.col("said") - F.col("before")) >= SETTLED).isEmpty():
            return new.groupBy("variable_id").agg((1 / (1 + F.exp(-F.sum("said")))).alias("probability"))
        said, turn = new, turn + 1


def tree_marginals(
    edges: DataFrame, variables: DataFrame, max_unknowns: int = DEFAULT_MAX_UNKNOWNS, task_unknowns: int = TASK_UNKNOWNS,
    run_dir: str | None = None,
) -> DataFrame:
    """(variable_id, component_size, probability): exact marginals wherever they can be had.

    Groups of up to ``max_unknowns`` linked unknowns are enumerated, with cycles or
    without.  A larger group has no cycle if its unknowns, and the different sets of
    them that factors name, form a tree; one that has gets a null probability.
    Evidence gives its value and size 0.
    """
    spark = edges.sparkSession
    run_dir = (run_dir or new_run_dir(spark, "trees")).rstrip("/")
    groups = once(lambda: unknown_components(edges, variables, f"{run_dir}/components"), spark, f"{run_dir}/groups")
    exact = exact_component_marginals(edges, variables, max_unknowns, components=groups)
    large = groups.where(F.col("component_size") > max_unknowns)
    if large.isEmpty():
        return exact
    sets = edges.where(~F.col("is_evidence")).groupBy("factor_id").agg(F.sort_array(F.collect_set("variable_id")).alias("members"))
    shape = (
        sets.select("members").distinct().withColumn("variable_id", F.col("members")[0]).join(large, "variable_id")
        .groupBy("component_id", "component_size").agg(F.count(F.lit(1)).alias("sets"), F.sum(F.size("members")).alias("links"))
    )
    trees = shape.where("links = component_size + sets - 1").select("component_id", "component_size")
    # A clause's literals name all unknowns of its factors.
    literals = once(lambda: open_clauses(edges).select(
        "clause_id", "weight", F.xxhash64("literals.variable_id").alias("set_id"), F.explode("literals").alias("l")
    ).select("set_id", "clause_id", "weight", "l.variable_id", "l.positive").join(
        large.select("variable_id", "component_id").join(trees, "component_id"), "variable_id"
    ), spark, f"{run_dir}/literals")
    fits = F.col("component_size") <= task_unknowns
    found = literals.where(fits).groupBy("component_id").applyInPandas(exchange_in_task, "variable_id bigint, probability double")
    if not literals.where(~fits).isEmpty():
        found = found.unionByName(exchange_in_rounds(literals.where(~fits), run_dir))
    # What evidence has settled pulls no variable: without clauses both values are as likely.
    solved = large.join(trees.select("component_id"), "component_id").select("variable_id").join(found, "variable_id", "left").select(
        "variable_id", F.coalesce("probability", F.lit(0.5)).alias("_found")
    )
    return exact.join(solved, "variable_id", "left").select(
        "variable_id", "component_size", F.coalesce("probability", "_found").alias("probability")
    )
