"""Factor values, candidates and pulls of all five functions against their plain definitions."""

from __future__ import annotations

import random

import pytest

from small_graphs import factor_value, random_graph

from factorspark.operators import evaluate as ev


@pytest.fixture(scope="module")
def graph():
    return random_graph(4, factors=60)


@pytest.fixture(scope="module")
def stored(graph):
    """70 made-up worlds, more than fit one word: (chain, sweep) -> values."""
    draw = random.Random(8)
    return {
        (chain, sweep): {v: value if known else float(draw.random() < 0.5) for v, (known, value) in graph.variables.items()}
        for chain in (0, 3) for sweep in range(35)
    }


@pytest.fixture(scope="module")
def worlds(spark, stored):
    rows = [(*key, v, value) for key, world in stored.items() for v, value in world.items()]
    return spark.createDataFrame(rows + rows[:50], "chain int, sweep int, variable_id long, value double").repartition(4)


def test_factor_values(spark, graph, stored, worlds):
    edges, _ = graph.tables(spark)
    got = {(r["chain"], r["sweep"], r["factor_id"]): r["factor_value"] for r in ev.evaluate_factors(edges, worlds).collect()}
    assert got == {
        (*key, f): factor_value(func, args, world)
        for key, world in stored.items() for f, (_, _, func, args) in graph.factors.items()
    }
    # A world without one of the variables says nothing of the factors that name it.
    gone = next(args[0][0] for _, _, _, args in graph.factors.values())
    left = ev.evaluate_factors(edges, worlds.where(f"variable_id != {gone} or sweep > 0")).where("sweep = 0")
    assert {r["factor_id"] for r in left.collect()} == {
        f for f, (_, _, _, args) in graph.factors.items() if gone not in dict(args)
    }


def test_candidates(spark, graph, stored, worlds):
    edges, _ = graph.tables(spark)
    world = worlds.where("sweep = 5").distinct()
    got = {
        (r["chain"], r["variable_id"], r["factor_id"]): (r["value_if_0"], r["value_if_1"])
        for r in ev.candidate_values(ev.edges_in_world(edges, world, [0, 3])).collect()
    }
    assert got == {
        (chain, v, f): tuple(factor_value(func, args, stored[chain, 5] | {v: x}) for x in (0, 1))
        for chain in (0, 3) for f, (_, _, func, args) in graph.factors.items() for v in dict(args)
    }
