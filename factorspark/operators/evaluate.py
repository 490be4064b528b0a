"""Factor evaluation in stored or current worlds.

Two readings of the factor functions exist side by side:

* ``standard``: the log-linear model.  An argument is true when (value == 1)
  equals its polarity; functions are those of :mod:`factorspark.functions.logic`.
* ``compat``: the original program's formulas, kept for parity: only
  implication, flags ignored, only the first two arguments count.

Stored worlds are packed into bits (:mod:`factorspark.operators.worldbits`), so
that each edge is joined and shuffled once for all of them.  Factor groups are
bounded by the arity, and sums by variable or world are partially aggregated
before they shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorspark.functions.logic import IMPLY, argument_truth, compat_implication, factor_value
from factorspark.operators.worldbits import factor_words, factor_words_compat, pack_worlds, unpacked


def evaluate_factors(edges: DataFrame, worlds: DataFrame, hot_variable_ids: list | None = None) -> DataFrame:
    """0/1 value of every factor in every world, log-linear functions.

    ``edges`` are clean edges (factor_id, position, variable_id, positive,
    weight_id, weight, func, arity); ``worlds`` has (chain, sweep,
    variable_id, value).  A factor with an argument missing from a world
    gets no row for that world.
    """
    packed = pack_worlds(worlds)
    return unpacked(factor_words(edges, packed, hot_variable_ids), packed)


def evaluate_factors_compat(edges: DataFrame, worlds: DataFrame, hot_variable_ids: list | None = None) -> DataFrame:
    """Factor values by the original formula: implication of the first two arguments.

    Only implication factors.  Flags are ignored; with a stated edge count
    of 1 the value is the first argument's, otherwise it is ``x1 -> x2``.
    Only the first two slots are read, so only they are joined.
    """
    packed = pack_worlds(worlds)
    return unpacked(factor_words_compat(edges, packed, hot_variable_ids), packed).drop("func")


# --------------------------------------------------------------------------
# Candidate values: a factor with one variable forced to 0 and then to 1
# --------------------------------------------------------------------------

def candidate_values(edge_values: DataFrame, variable_filter=None) -> DataFrame:
    """Per (chain, variable, factor): the factor's value with the variable at 0 and at 1.

    ``edge_values`` holds one row per (chain, edge) with the edge columns and
    the variable's current ``value`` (NULL counts as 0).  Factor-wide counts
    come from a window over (chain, factor), the forced variable's own slots
    from a group over (chain, factor, variable); both use the same
    partitioning, so there is a single shuffle.  ``variable_filter`` limits
    which variables get rows (e.g. one colour) after the factor counts are
    taken.
    """
    truth = argument_truth(F.col("value"), F.col("positive"))
    body = F.col("position") < F.col("arity") - 1
    head = F.col("position") == F.col("arity") - 1
    per_factor = Window.partitionBy("chain", "factor_id")
    rows = (
        edge_values.withColumn("_t", truth.cast("int"))
        .withColumn("_tb", (truth & body).cast("int"))
        .withColumn("_true_all", F.sum("_t").over(per_factor))
        .withColumn("_true_body", F.sum("_tb").over(per_factor))
        .withColumn("_head", F.max(F.when(head, truth)).over(per_factor))
    )
    if variable_filter is not None:
        rows = rows.where(variable_filter)
    pos = F.col("positive")
    per_var = rows.groupBy("chain", "factor_id", "variable_id").agg(
        F.first("func").alias("func"),
        F.first("arity").alias("arity"),
        F.first("weight").alias("weight"),
        F.first("_true_all").alias("_true_all"),
        F.first("_true_body").alias("_true_body"),
        F.first("_head").alias("_head"),
        F.sum("_t").alias("_v_true"),
        F.sum(pos.cast("int")).alias("_v_pos"),
        F.sum((~pos).cast("int")).alias("_v_neg"),
        F.sum("_tb").alias("_v_body_true"),
        F.sum((body & pos).cast("int")).alias("_v_body_pos"),
        F.sum((body & ~pos).cast("int")).alias("_v_body_neg"),
        F.max(head).alias("_v_is_head"),
        F.max(F.when(head, pos)).alias("_head_pos"),
    )

    def forced(c: int):
        lit_true = F.lit(c == 1)
        true_all = F.col("_true_all") - F.col("_v_true") + F.col("_v_pos" if c else "_v_neg")
        true_body = F.col("_true_body") - F.col("_v_body_true") + F.col("_v_body_pos" if c else "_v_body_neg")
        head_c = F.when(F.col("_v_is_head"), lit_true == F.col("_head_pos")).otherwise(F.col("_head"))
        return factor_value(F.col("func"), F.col("arity"), true_all, true_body, head_c)

    return per_var.select(
        "chain",
        "variable_id",
        "factor_id",
        "weight",
        forced(0).alias("value_if_0"),
        forced(1).alias("value_if_1"),
    )


def candidate_values_compat(edge_values: DataFrame, variable_filter=None) -> DataFrame:
    """The original sampler's per-variable values with the variable forced to 0 and 1.

    Only implication factors.  With two arguments, forcing the first sets
    the antecedent and reads the second from the world; otherwise the
    consequent is forced.  One argument: the current value implies the
    candidate.  Three or more arguments always give 1.
    """
    x = F.coalesce(F.col("value") == 1.0, F.lit(False))
    per_factor = Window.partitionBy("chain", "factor_id")
    rows = (
        edge_values.where(F.col("func") == IMPLY)
        .withColumn("_x1", F.max(F.when(F.col("position") == 0, x)).over(per_factor))
        .withColumn("_x2", F.max(F.when(F.col("position") == 1, x)).over(per_factor))
        .withColumn("_first_var", F.max(F.when(F.col("position") == 0, F.col("variable_id"))).over(per_factor))
    )
    if variable_filter is not None:
        rows = rows.where(variable_filter)
    per_var = rows.groupBy("chain", "factor_id", "variable_id").agg(
        F.first("weight").alias("weight"),
        F.first("arity").alias("arity"),
        F.first("_x1").alias("_x1"),
        F.first("_x2").alias("_x2"),
        F.first("_first_var").alias("_first_var"),
    )
    n = F.col("arity")
    is_first = F.col("_first_var") == F.col("variable_id")

    def forced(c: int):
        cand = F.lit(c == 1)
        a = F.when(n == 2, F.when(is_first, cand).otherwise(F.col("_x1"))).otherwise(F.col("_x1"))
        b = F.when(n == 2, F.when(is_first, F.col("_x2")).otherwise(cand)).otherwise(cand)
        return F.when(n >= 3, F.lit(1)).otherwise(compat_implication(a, b))

    return per_var.select(
        "chain",
        "variable_id",
        "factor_id",
        "weight",
        forced(0).alias("value_if_0"),
        forced(1).alias("value_if_1"),
    )


def edges_in_world(edges: DataFrame, world: DataFrame, chains: list[int],
                   hot_variable_ids: list | None = None) -> DataFrame:
    """Every edge once per chain with its variable's value in that chain's world.

    ``world`` has (chain, variable_id, value).  Edges whose variable has no
    value keep a NULL value.  Chains come from a literal list, so no join
    with a chain table is needed to replicate the edges.
    """
    per_chain = edges.withColumn("chain", F.explode(F.array(*[F.lit(int(c)) for c in chains])))
    w = world.select("chain", "variable_id", "value")
    if not hot_variable_ids:
        return per_chain.join(w, ["chain", "variable_id"], "left")
    is_hot = F.coalesce(F.col("variable_id").isin(hot_variable_ids), F.lit(False))
    hot = per_chain.where(is_hot).join(F.broadcast(w.where(is_hot)), ["chain", "variable_id"], "left")
    cold = per_chain.where(~is_hot).join(w.where(~is_hot), ["chain", "variable_id"], "left")
    return hot.unionByName(cold)


# --------------------------------------------------------------------------
# Conditionals
# --------------------------------------------------------------------------

def constraint_conditionals(candidates: DataFrame) -> DataFrame:
    """Original sampler's chance of 0: factors as hard constraints (0, 1/2 or 1)."""
    m = candidates.groupBy("chain", "variable_id").agg(
        F.min("value_if_0").alias("_m0"), F.min("value_if_1").alias("_m1")
    )
    total = F.col("_m0") + F.col("_m1")
    return m.select(
        "chain",
        "variable_id",
        F.when(total == 0, F.lit(0.0)).otherwise(F.col("_m0") / total).cast("double").alias("p0"),
    )


def weighted_deltas(candidates: DataFrame) -> DataFrame:
    """Per (chain, variable): sum of weight * (value_if_1 - value_if_0)."""
    return candidates.groupBy("chain", "variable_id").agg(
        F.sum(F.col("weight") * (F.col("value_if_1") - F.col("value_if_0"))).alias("delta")
    )


def p0_from_delta(delta) -> F.Column:
    """1 / (1 + exp(delta)); an overflow of exp gives 0."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(delta))


def weighted_conditionals(candidates: DataFrame, variables: DataFrame, chains: list[int]) -> DataFrame:
    """Log-linear chance of 0 for every (chain, clean variable); evidence clamped."""
    per_chain = variables.select(
        "variable_id", "is_evidence", "initial_value",
        F.explode(F.array(*[F.lit(int(c)) for c in chains])).alias("chain"),
    )
    d = weighted_deltas(candidates)
    p0 = (
        F.when(F.col("is_evidence") & (F.col("initial_value") == 1.0), F.lit(0.0))
        .when(F.col("is_evidence"), F.lit(1.0))
        .otherwise(p0_from_delta(F.coalesce(F.col("delta"), F.lit(0.0))))
    )
    return per_chain.join(d, ["chain", "variable_id"], "left").select(
        F.col("chain").cast("int").alias("chain"), "variable_id", p0.alias("p0")
    )


# --------------------------------------------------------------------------
# World-level statistics
# --------------------------------------------------------------------------

def world_totals(values: DataFrame, worlds: DataFrame, name: str) -> DataFrame:
    """Sum of weight * factor_value per stored world; 0 for a world without factors."""
    sums = values.groupBy("chain", "sweep").agg(
        F.sum(F.col("weight") * F.col("factor_value")).alias("_s")
    )
    keys = worlds.select("chain", "sweep").distinct()
    return keys.join(sums, ["chain", "sweep"], "left").select(
        "chain", "sweep", F.coalesce("_s", F.lit(0.0)).cast("double").alias(name)
    )


def normalize_scores(scores: DataFrame) -> DataFrame:
    """Each world's score as a share of its chain's total (NULL when that is 0)."""
    totals = scores.groupBy("chain").agg(F.sum("score").alias("_total"))
    return scores.join(totals, "chain").select(
        "chain", "sweep", "score", F.try_divide(F.col("score"), F.nullif(F.col("_total"), F.lit(0.0))).alias("share")
    )


def score_weighted_marginals(worlds: DataFrame, scores: DataFrame) -> DataFrame:
    """The original estimator: values averaged over worlds weighted by raw scores."""
    totals = scores.groupBy("chain").agg(F.sum("score").alias("_total"))
    weighted = worlds.join(scores.select("chain", "sweep", "score"), ["chain", "sweep"])
    sums = weighted.groupBy("chain", "variable_id").agg(F.sum(F.col("value") * F.col("score")).alias("_num"))
    return sums.join(totals, "chain").select(
        "chain",
        "variable_id",
        F.try_divide(F.col("_num"), F.nullif(F.col("_total"), F.lit(0.0))).alias("estimate"),
    )


def weight_satisfaction(values: DataFrame, factors: DataFrame) -> DataFrame:
    """Per weight: number of its factors and the mean factor value over the given worlds."""
    counts = factors.groupBy("weight_id").agg(F.count(F.lit(1)).alias("factor_count"))
    means = values.groupBy("weight_id").agg(F.avg("factor_value").alias("satisfied_share"))
    return counts.join(means, "weight_id", "left")
