"""Graph operators on the smallest tables: colouring, components, skew-safe joins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from factorspark.operators import graph as G
from factorspark.operators.coloring import color_variables, neighbor_pairs
from factorspark.operators.components import graph_components
from factorspark.operators.joins import find_hot_keys, join_split_hot
from factorspark.plans import jobs


@pytest.fixture(scope="module")
def graph(spark, data_root):
    return jobs.clean_graph(spark, f"{data_root}/sf0.001")


def test_coloring_is_proper_and_bounded(graph, tmp_path):
    colors = dict(color_variables(graph.edges, graph.variables, seed=3, run_dir=str(tmp_path / "c")).collect())
    assert set(colors) == {r["variable_id"] for r in graph.variables.collect()}
    pairs = neighbor_pairs(graph.edges).collect()
    assert all(colors[p["variable_id"]] != colors[p["neighbor_id"]] for p in pairs)
    degree = {}
    for p in pairs:
        degree[p["variable_id"]] = degree.get(p["variable_id"], 0) + 1
    assert len(set(colors.values())) <= 1 + max(degree.values(), default=0)


def test_components_match_union_find(graph, tmp_path):
    got = {r["variable_id"]: (r["component_id"], r["component_size"]) for r in
           graph_components(graph.edges, graph.variables, run_dir=str(tmp_path / "cc")).collect()}
    parent = {r["variable_id"]: r["variable_id"] for r in graph.variables.collect()}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_factor = {}
    for r in graph.edges.select("factor_id", "variable_id").collect():
        by_factor.setdefault(r["factor_id"], []).append(r["variable_id"])
    for members in by_factor.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for v in parent:
        groups.setdefault(find(v), []).append(v)
    for members in groups.values():
        for v in members:
            assert got[v] == (min(members), len(members))


def test_split_hot_join_equals_plain_join(spark, graph):
    edges = graph.edges.select("factor_id", "position", "variable_id")
    variables = graph.variables.select("variable_id", "is_evidence")
    hot = find_hot_keys(edges, "variable_id", min_rows=5)
    assert hot
    for how in ("inner", "left", "left_semi", "left_anti"):
        a = sorted(tuple(r) for r in join_split_hot(edges, variables, "variable_id", how, hot).collect())
        b = sorted(tuple(r) for r in edges.join(variables, "variable_id", how).collect())
        assert a == b, how


def test_clean_graph_has_no_dangling_references(graph):
    assert graph.edges.join(graph.variables, "variable_id", "left_anti").count() == 0
    assert graph.factors.join(graph.weights, "weight_id", "left_anti").count() == 0
    arity = graph.factors.select("factor_id", F.size("args").alias("n"))
    per = graph.edges.groupBy("factor_id").count()
    assert arity.join(per, "factor_id").where("n != count").count() == 0


def test_quarantine_covers_rejected_lines(spark, data_root, graph):
    folder = f"{data_root}/sf0.001"
    factor_lines = jobs.raw_factor_lines(spark, folder).count()
    rejected = graph.quarantine.where(F.col("table") == "factors").count()
    assert rejected + graph.factors.count() == factor_lines
    assert G.validate_graph(
        jobs.raw_weights(spark, folder), jobs.raw_variables(spark, folder), jobs.raw_factor_lines(spark, folder)
    ).where("issue = 'malformed_args'").count() == jobs.malformed_factor_lines(spark, folder).count()


def test_clean_lines_are_not_brought_together_by_factor(spark):
    """Lines with an unclean variable drop out by their ids; no window over a factor's arguments sorts all edges."""
    weights = spark.createDataFrame([(1, False, 0.5)], "weight_id long, is_fixed boolean, weight double")
    variables = spark.createDataFrame(
        [(1, False, 0.0), (2, True, 1.0)], "variable_id long, is_evidence boolean, initial_value double"
    )
    lines = [(10, 1, "[1, true, 2, false]"), (11, 1, "[1, true, 3, true]"), (12, 9, "[2, true, 3, true]"), (13, 1, "[2, true, 2, true]")]
    parsed = G.parse_factor_arguments(
        spark.createDataFrame(lines, "factor_id long, weight_id long, args string").selectExpr("*", "1S as func", "2L as edge_count")
    )
    factors, edges, rejected = G.clean_factors(parsed, weights, variables)
    assert {r["factor_id"] for r in factors.collect()} == {10, 13}
    assert sorted((r["factor_id"], r["position"], r["variable_id"]) for r in edges.collect()) == [
        (10, 0, 1), (10, 1, 2), (13, 0, 2), (13, 1, 2)
    ]
    assert sorted(map(tuple, rejected.collect())) == [(11, "unclean_variable"), (12, "unclean_weight")]
    assert "Window" not in edges._jdf.queryExecution().optimizedPlan().toString()
