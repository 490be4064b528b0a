"""The most probable world and exact tree marginals against brute force over all worlds."""

from __future__ import annotations

import random

import pytest
from small_graphs import SmallGraph, random_graph

from factorspark.operators.maximum import improve, most_probable_world
from factorspark.operators.trees import tree_marginals


def tree_graph(seed: int, unknown: int = 14) -> SmallGraph:
    """Made-up factors of all functions that hang new unknowns on one that is there; some lines say the same twice."""
    draw = random.Random(seed)
    variables = {i: (i >= unknown, float(i % 2)) for i in range(unknown + 3)}
    factors, there = {}, 1
    while there < unknown:
        members = [draw.randrange(there), *range(there, min(unknown, there + draw.randint(1, 3)))]
        there += len(members) - 1
        for _ in range(draw.randint(1, 3)):
            args = [(v, draw.random() < 0.6) for v in members]
            if draw.random() < 0.4:
                args.insert(draw.randint(0, len(args)), (unknown + draw.randrange(3), draw.random() < 0.5))
            draw.shuffle(args)
            factors[10 + len(factors)] = (0, draw.choice([-2.0, 0.7, 1.5]), draw.randrange(4), args)
    for v in range(0, unknown, 3):
        factors[10 + len(factors)] = (1, 0.8, 4, [(v, draw.random() < 0.5)])
    return SmallGraph(variables, factors)


@pytest.mark.parametrize("max_unknowns", [20, 3])
def test_most_probable_world(spark, max_unknowns):
    graph = random_graph(11, unknown=11, factors=40)
    edges, variables = graph.tables(spark)
    world = {r["variable_id"]: r["value"] for r in most_probable_world(edges, variables, max_unknowns).collect()}
    assert world.keys() == graph.variables.keys()
    assert all(world[v] == value for v, (known, value) in graph.variables.items() if known)
    if max_unknowns == 20:  # all values were tried
        assert graph.energy(world) > max(map(graph.energy, graph.worlds())) - 1e-6
    for v, (known, _) in graph.variables.items():
        assert known or graph.energy(world | {v: 1 - world[v]}) < graph.energy(world) + 1e-6


def test_variables_of_a_settled_clause_change_together(spark, tmp_path):
    """Variable 0 keeps the long clause true, so that the others need not wait for one another."""
    n = 12
    long = (1, 2.0, [(v, True) for v in range(n)])
    clauses = [long, (2, 5.0, [(0, True)])] + [(2 + v, 1 + v / 100, [(v, False)]) for v in range(1, n)]
    table = spark.createDataFrame(clauses, "clause_id long, weight double, literals array<struct<variable_id:long,positive:boolean>>")
    assert dict(improve(table, str(tmp_path)).collect()) == {v: float(v == 0) for v in range(n)}
    assert [p.name for p in (tmp_path / "changes").iterdir()] == ["round=0"]


@pytest.mark.parametrize("task_unknowns", [100, 3])
def test_tree_marginals(spark, task_unknowns):
    graph = tree_graph(5)
    edges, variables = graph.tables(spark)
    want = graph.marginals()
    got = {r["variable_id"]: r for r in tree_marginals(edges, variables, max_unknowns=2, task_unknowns=task_unknowns).collect()}
    assert got.keys() == want.keys()
    for v, (known, _) in graph.variables.items():
        assert got[v]["component_size"] == (0 if known else 14)
        assert abs(got[v]["probability"] - want[v]) < 1e-9


def test_large_groups_with_cycles_have_no_exact_marginals(spark):
    ring = {10 + i: (0, 1.0, 0, [(i, True), ((i + 1) % 5, True)]) for i in range(5)}
    edges, variables = SmallGraph({i: (False, 0.0) for i in range(6)}, ring).tables(spark)
    got = {r["variable_id"]: r["probability"] for r in tree_marginals(edges, variables, max_unknowns=4).collect()}
    assert got == dict.fromkeys(range(5)) | {5: 0.5}
