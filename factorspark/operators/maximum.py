"""The most probable world: the values of the unknowns that give the greatest energy.

Groups of a few linked unknowns are solved by trying all values.  In larger ones
the energy is raised in rounds: every variable knows what changing it would gain,
from the clauses that hang on it alone, and changes if that outweighs all it could lose
because variables with a greater gain change too.  So the energy rises until no single
change raises it, and a hub does not make all of its neighbours wait.  A round reads
only the clauses around variables that would gain, so late rounds are small.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorspark.operators.clauses import open_clauses
from factorspark.operators.exact import DEFAULT_MAX_UNKNOWNS, unknown_components
from factorspark.session import new_run_dir, once

#: Gains up to this don't count.
TOLERANCE = 1e-7

# The enumeration runs on executors, which need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def best_assignment(group: pd.DataFrame) -> pd.DataFrame:
    """The values of greatest energy of one group's variables; of several, the first in binary order."""
    clauses = sorted((tuple((x["variable_id"], x["positive"]) for x in row), w) for row, w in zip(group["literals"], group["weight"]))
    ids = sorted({v for literals, _ in clauses for v, _ in literals})
    place = {v: i for i, v in enumerate(ids)}
    worlds, energy = np.arange(2 ** len(ids)), np.zeros(2 ** len(ids))
    for literals, weight in clauses:  # a clause is false in the worlds with exactly these values
        members = sum(1 << place[v] for v, _ in literals)
        energy -= weight * ((worlds & members) == sum(1 << place[v] for v, positive in literals if not positive))
    best = int(np.flatnonzero(energy >= energy.max() - TOLERANCE)[0])
    return pd.DataFrame({"variable_id": ids, "value": [float(best >> i & 1) for i in range(len(ids))]})


def _pull(n_true: Column, own: Column) -> Column:
    """What a clause adds to the gain of changing one of its variables, whose literal is ``own``.

    A clause hangs on all of its variables if it is false, and on one that alone makes it true.
    """
    return F.when(n_true == 0, F.col("weight")).when((n_true == 1) & own, -F.col("weight")).otherwise(0.0)


def _gains(literals: DataFrame, state: DataFrame) -> DataFrame:
    """(variable_id, value, gain): what changing each variable would add to the energy."""
    met = literals.join(state, "variable_id").withColumn("true", (F.col("value") == 1) == F.col("positive"))
    clauses = met.groupBy("clause_id", "weight").agg(
        F.count_if("true").alias("n_true"), F.collect_list(F.struct("variable_id", "true")).alias("own")
    )
    gains = clauses.where("n_true < 2").select("weight", "n_true", F.explode("own").alias("own")).groupBy(
        F.col("own.variable_id").alias("variable_id")
    ).agg(F.sum(_pull(F.col("n_true"), F.col("own.true"))).alias("gain"))
    return state.join(gains, "variable_id", "left").fillna(0.0, "gain")


def _around(literals: DataFrame, clauses: DataFrame, gains: DataFrame) -> DataFrame:
    """The literals of some clauses: whether each is true, and the rank of a variable that gains by changing."""
    rank = F.struct(F.round("gain", 6).alias("gain"), F.xxhash64("variable_id").alias("h"), "variable_id")
    return literals.join(clauses, "clause_id", "left_semi").join(gains, "variable_id").select(
        "clause_id", "weight", "variable_id", ((F.col("value") == 1) == F.col("positive")).alias("true"),
        F.when(F.col("gain") > TOLERANCE, rank).alias("rank"),
    )


def _leaders(wanting: DataFrame, around: DataFrame) -> DataFrame:
    """The variables to change: those that gain even if every clause they share with a greater gain turns against them.

    A clause that a variable without gain keeps true stays so whatever the others do.
    In any other clause the changes of several variables together may bring less than
    each alone, by at most its weight for each variable but the first.
    """
    shared = around.groupBy("clause_id", "weight").agg(
        F.max(F.col("true") & F.col("rank").isNull()).alias("kept"), F.max("rank").alias("first"), F.collect_list("rank").alias("ranks")
    ).where(~F.col("kept") & (F.size("ranks") > 1))
    behind = shared.select("weight", "first", F.explode("ranks").alias("rank")).where(F.col("rank") != F.col("first"))
    waiting = behind.groupBy("rank").agg(F.sum(F.abs("weight")).alias("risk")).where(F.col("rank.gain") - F.col("risk") < 1e-6)
    return wanting.join(waiting.select(F.col("rank.variable_id").alias("variable_id")), "variable_id", "left_anti")


def _moved(gains: DataFrame, around: DataFrame, changed: DataFrame) -> DataFrame:
    """``gains`` after the changes, worked out anew only for clauses that hold a changed variable."""
    changed = changed.withColumn("changed", F.lit(True))
    clauses = around.join(changed, "variable_id", "left").fillna(False, "changed").withColumn(
        "then", F.col("true") != F.col("changed")
    ).groupBy("clause_id", "weight").agg(
        F.count_if("true").alias("n_true"), F.count_if("then").alias("n_then"), F.max("changed").alias("changed"),
        F.collect_list(F.struct("variable_id", "true", "then")).alias("own"),
    ).where("changed and (n_true < 2 or n_then < 2)")
    shifts = clauses.select("weight", "n_true", "n_then", F.explode("own").alias("own")).groupBy(
        F.col("own.variable_id").alias("variable_id")
    ).agg(F.sum(_pull(F.col("n_then"), F.col("own.then")) - _pull(F.col("n_true"), F.col("own.true"))).alias("shift"))
    return gains.join(changed, "variable_id", "left").join(shifts, "variable_id", "left").select(
        "variable_id", F.when(F.col("changed"), 1 - F.col("value")).otherwise(F.col("value")).alias("value"),
        (F.col("gain") + F.coalesce("shift", F.lit(0.0))).alias("gain"),
    )


def improve(clauses: DataFrame, run_dir: str) -> DataFrame:
    """(variable_id, value) that no single change betters; each round is kept in ``run_dir``."""
    spark = clauses.sparkSession
    literals = once(lambda: clauses.select("clause_id", "weight", F.explode("literals").alias("l")).select(
        "clause_id", "weight", "l.variable_id", "l.positive"
    ), spark, f"{run_dir}/literals")
    share = F.when(F.col("positive"), F.col("weight")).otherwise(-F.col("weight"))
    state = once(lambda: literals.groupBy("variable_id").agg(
        (F.round(F.sum(share), 6) > 0).cast("double").alias("value")
    ), spark, f"{run_dir}/start")
    gains = once(lambda: _gains(literals, state), spark, f"{run_dir}/gains/round=0")
    turn = 0
    while True:
        kept = lambda df_of, name: once(df_of, spark, f"{run_dir}/{name}/round={turn}")
        # Tables of a late round are small.  Stored, they are known to be, and the literals need no shuffle to meet them.
        wanting = kept(lambda: gains.where(F.col("gain") > TOLERANCE).select("variable_id"), "wanting")
        if wanting.isEmpty():
            return gains.select("variable_id", "value")
        touched = kept(lambda: literals.join(wanting, "variable_id", "left_semi").select("clause_id").distinct(), "touched")
        around = kept(lambda: _around(literals, touched, gains), "around")
        changed = kept(lambda: _leaders(wanting, around), "changes")
        turn += 1
        gains = kept(lambda: _moved(gains, around, changed), "gains")


def most_probable_world(
    edges: DataFrame, variables: DataFrame, max_unknowns: int = DEFAULT_MAX_UNKNOWNS, run_dir: str | None = None
) -> DataFrame:
    """(variable_id, value) of every variable in a world of greatest energy.

    Evidence keeps its value and an unknown that nothing pulls is 0.  In groups of
    up to ``max_unknowns`` linked unknowns no other values give more energy; in
    larger ones no other value of a single unknown does.
    """
    spark = edges.sparkSession
    run_dir = (run_dir or new_run_dir(spark, "maximum")).rstrip("/")
    clauses = once(lambda: open_clauses(edges), spark, f"{run_dir}/clauses")
    groups = once(lambda: unknown_components(edges, variables, f"{run_dir}/components"), spark, f"{run_dir}/groups")
    grouped = clauses.withColumn("variable_id", F.col("literals")[0]["variable_id"]).join(groups, "variable_id").drop("variable_id")
    small = grouped.where(F.col("component_size") <= max_unknowns).groupBy("component_id").applyInPandas(
        best_assignment, "variable_id bigint, value double"
    )
    large = grouped.where(F.col("component_size") > max_unknowns)
    found = small if large.isEmpty() else small.unionByName(improve(large, run_dir))
    return variables.select("variable_id", "is_evidence", "initial_value").join(found, "variable_id", "left").select(
        "variable_id", F.when(F.col("is_evidence"), F.col("initial_value")).otherwise(F.coalesce("value", F.lit(0.0))).alias("value")
    )
