"""Factors as weighted clauses over the unknown variables.

A clause is an *or* of literals (a variable or its negation).  Every factor
function is a sum of clauses and a constant: implication is a clause with the
body negated; *and* is minus the clause of the negated arguments; *equal* is
minus the clause of the arguments and minus that of their negations.  Evidence
makes a clause true for good or takes literals out of it, so what is left is
the part of the model that can still change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorspark.functions.logic import AND, EQUAL, IMPLY, NOT, OR


def factor_clauses(edges: DataFrame, clamped: bool = True) -> DataFrame:
    """One row per clause: factor_id, part, weight_id, weight, sign, literals, decided.

    ``edges`` are clean edges with is_evidence and initial_value.  With
    ``clamped``, evidence is put in: ``decided`` is the clause's value if that
    can't change any more, and ``literals`` (variable_id, positive; sorted)
    has the unknowns of the others.  A clause that holds a variable and its
    negation is always true.
    """
    func = F.col("func")
    last = F.col("position") == F.col("arity") - 1
    part = lambda part, sign, flag: F.struct(F.lit(part).alias("part"), F.lit(sign).alias("sign"), flag.alias("positive"))
    parts = (
        F.when(func == IMPLY, F.array(part(0, 1, F.col("positive") == last)))
        .when(func == OR, F.array(part(0, 1, F.col("positive"))))
        .when(func == NOT, F.array(part(0, 1, ~F.col("positive"))))
        .when(func == AND, F.array(part(0, -1, ~F.col("positive"))))
        .when(func == EQUAL, F.array(part(0, -1, F.col("positive")), part(1, -1, ~F.col("positive"))))
    )
    known = F.col("is_evidence") & F.lit(clamped)
    literal = F.when(~known, F.struct("variable_id", "positive"))
    # Collecting drops the nulls of known literals.  A factor has one weight.
    grouped = (
        edges.withColumn("_part", F.explode(parts))
        .select("factor_id", "weight_id", "weight", "variable_id", known.alias("known"), "initial_value", "_part.*")
        .groupBy("factor_id", "part")
        .agg(
            F.first("weight_id").alias("weight_id"), F.first("weight").alias("weight"), F.first("sign").alias("sign"),
            F.max(F.col("known") & ((F.col("initial_value") == 1.0) == F.col("positive"))).alias("true"),
            F.sort_array(F.collect_set(F.when(~F.col("known"), F.struct("variable_id", "positive")))).alias("literals"),
        )
    )
    both = F.size(F.array_distinct(F.col("literals.variable_id"))) < F.size("literals")
    decided = F.when(F.col("true") | both, 1).when(F.size("literals") == 0, 0)
    return grouped.withColumn("decided", decided).drop("true")


def open_clauses(edges: DataFrame) -> DataFrame:
    """(clause_id, weight, literals): the clauses that evidence leaves open, equal ones merged."""
    merged = (
        factor_clauses(edges).where("decided is null").groupBy("literals")
        .agg(F.sum(F.col("weight") * F.col("sign")).alias("weight"))
    )
    return merged.select(F.xxhash64("literals").alias("clause_id"), "weight", "literals")


def condition_factors(edges: DataFrame) -> DataFrame:
    """Per factor: the value that evidence has settled, or the unknowns it still links.

    Columns factor_id, weight_id, weight, settled_value (null for an open
    factor) and open_variables (ascending; empty for a settled one).
    """
    parts = factor_clauses(edges).groupBy("factor_id").agg(
        F.first("weight_id").alias("weight_id"), F.first("weight").alias("weight"),
        F.count(F.lit(1)).alias("parts"), F.min("sign").alias("sign"),
        F.sum("decided").alias("true"), F.count("decided").alias("decided"),
        F.max(F.size("literals")).alias("most"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.col("literals.variable_id"))))).alias("unknown"),
    )
    # Two clauses of one literal each: a variable equals itself.
    itself = (F.col("parts") == 2) & (F.col("decided") == 0) & (F.col("most") == 1)
    value = F.when(F.col("sign") == 1, F.col("true")).otherwise(F.col("parts") - F.col("true"))
    settled = F.when(itself, 1).when(F.col("decided") == F.col("parts"), value).cast("int")
    return parts.select(
        "factor_id", "weight_id", "weight", settled.alias("settled_value"),
        F.when(settled.isNotNull(), F.array().cast("array<bigint>")).otherwise(F.col("unknown")).alias("open_variables"),
    )
