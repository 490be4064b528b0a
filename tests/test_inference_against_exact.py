"""Sampled marginals against exact ones, and predictions for hidden evidence."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from small_graphs import SmallGraph, random_graph

from factorspark.operators.exact import exact_component_marginals
from factorspark.plans import jobs
from factorspark.plans.inference import infer_marginals


def test_long_clauses_keep_the_model(spark):
    graph = random_graph(2, unknown=9, factors=14, longest=9)
    assert sum(len(dict(args)) > 5 for _, _, _, args in graph.factors.values()) > 4
    edges, variables = graph.tables(spark)
    want = graph.marginals()
    got = {r["variable_id"]: r["probability"] for r in infer_marginals(edges, variables, 24, 12, 3, 5, chains=2500).collect()}
    assert got.keys() == want.keys()
    assert max(abs(got[v] - want[v]) for v in want) < 0.03


def test_variables_that_are_all_linked_take_few_rounds(spark, tmp_path):
    variables = {i: (False, 0.0) for i in range(12)}  # made up: each variable is in a rule with every other one
    pairs = [(i, j) for i in variables for j in variables if i < j]
    rules = {10 + n: (n % 5, (n % 5 - 1) / 4, n % 2, [(i, True), (j, n % 3 > 0)]) for n, (i, j) in enumerate(pairs)}
    graph = SmallGraph(variables, rules)
    edges, table = graph.tables(spark)
    want = graph.marginals()
    got = infer_marginals(edges, table, 9, 6, 1, 5, chains=2500, run_dir=str(tmp_path / "run"))
    assert max(abs(r["probability"] - want[r["variable_id"]]) for r in got.collect()) < 0.03
    assert spark.read.parquet(str(tmp_path / "run/rounds")).first()[0] <= 9


@pytest.mark.parametrize("prefix", ["islands", "tree"])
def test_jobs_match_exact_marginals(spark, data_root, prefix):
    folder = f"{data_root}/sf0.001"
    if prefix == "islands":
        g = jobs._named_graph(spark, folder, "fg_islands_")
        exact, sampled = exact_component_marginals(g.edges, g.variables), jobs.infer_marginals_islands(spark, folder)
    else:
        exact, sampled = jobs.exact_tree_marginals(spark, folder), jobs.infer_marginals_tree(spark, folder)
    both = exact.withColumnRenamed("probability", "exact").join(sampled, "variable_id")
    assert both.count() == exact.count() == sampled.count()
    error = F.abs(F.col("exact") - F.col("probability"))
    assert both.where("component_size = 0").agg(F.max(error)).first()[0] == 0
    largest, mean = both.where("component_size between 1 and 20 or exact is not null and component_size > 20").agg(
        F.max(error), F.avg(error)
    ).first()
    assert largest <= 0.05 and mean <= 0.01
