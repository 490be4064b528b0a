"""Sampling to a wanted accuracy, against brute force over all worlds."""

from __future__ import annotations

import numpy as np
import pytest
from small_graphs import SmallGraph, random_graph

from factorspark.operators.accuracy import chain_errors, marginals_to_accuracy


def mixed_speeds() -> SmallGraph:
    """Made-up groups: a slow triangle (0-2), a random graph (100 on), and an unknown in no factor (50)."""
    pairs = [(a, b) for a in range(3) for b in range(3) if a != b]
    factors = {f: (0, 2.0, 0, [(a, True), (b, True)]) for f, (a, b) in enumerate(pairs, 1000)}
    factors |= {2000 + a: (1, 0.5, 0, [(a, True)]) for a in range(3)}
    other = random_graph(5, unknown=7, factors=14, longest=6)
    factors |= {f: (w, x, func, [(v + 100, p) for v, p in args]) for f, (w, x, func, args) in other.factors.items()}
    variables = {v + 100: known for v, known in other.variables.items()}
    return SmallGraph({0: (False, 0.0), 1: (False, 0.0), 2: (False, 0.0), 50: (False, 1.0)} | variables, factors)


def test_groups_get_the_sweeps_they_need(spark):
    graph = mixed_speeds()
    edges, variables = graph.tables(spark)
    rows = {r["variable_id"]: r for r in marginals_to_accuracy(edges, variables).collect()}
    want = graph.marginals()
    assert rows.keys() == want.keys()
    for v, (known, value) in graph.variables.items():
        if known:
            assert tuple(rows[v])[1:] == (value, 0.0, 0, 0)
        else:
            assert abs(rows[v]["probability"] - want[v]) < 0.05
            assert rows[v]["standard_error"] <= 0.01 and rows[v]["worlds"] == 512 * rows[v]["sweeps"] // 2
    assert rows[0]["sweeps"] == rows[1]["sweeps"] == rows[2]["sweeps"] > rows[50]["sweeps"]
    again = marginals_to_accuracy(edges.repartition(1), variables.repartition(5)).collect()
    assert {r["variable_id"]: r for r in again} == rows


def test_groups_too_large_for_a_task(spark):
    graph = random_graph(8, unknown=8, factors=9, longest=6)
    graph.variables |= {60: (False, 0.0)}
    edges, variables = graph.tables(spark)
    rows = {r["variable_id"]: r for r in marginals_to_accuracy(edges, variables, 0.02, task_terms=1, longest=32).collect()}
    want = graph.marginals()
    assert rows.keys() == want.keys()
    assert max(abs(rows[v]["probability"] - want[v]) for v in want) < 0.08


def test_errors_of_chains():
    draws = np.random.default_rng(1).random((2, 400, 50)) < np.array([0.3, 0.8])[:, None, None]
    probability, error, good = chain_errors(draws.sum(axis=2), 50, 0.01)
    assert probability == pytest.approx(draws.mean(axis=(1, 2))) and good.all()
    assert error == pytest.approx([(0.21 / 20000) ** 0.5, (0.16 / 20000) ** 0.5], rel=0.2)
    stuck = np.repeat([[0, 50]], 200, axis=1)  # chains that never leave where they started
    assert not chain_errors(stuck, 50, 1.0)[2].any()
