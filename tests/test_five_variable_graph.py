"""Golden values on a five-variable graph, in both semantics.

The graph is made up for the test: variable 0 (A smokes) is evidence; 1 (B
smokes), 2 (A is ill) and 3 (B is ill) are unknown; 4 has no factor.
"""

from __future__ import annotations

import math
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from factorspark.operators import evaluate as ev
from factorspark.operators import graph as G
from factorspark.operators.exact import exact_component_marginals
from factorspark.operators.worlds import COMPAT, sample_marginals, sample_traces, select_samples
from factorspark.sources import tables

WEIGHTS = "0\tfalse\t1.5\n1\tfalse\t1.0\n2\ttrue\t-0.5\n"
VARIABLES = "".join(
    f"{i}\t{'true' if i == 0 else 'false'}\t{1.0 if i == 0 else 0.0}\t0\t0\t2\n" for i in range(5)
)
FACTORS = (
    "0\t0\t0\t2\t[0, true, 2, true]\n"
    "0\t0\t0\t2\t[1, true, 3, true]\n"
    "1\t0\t0\t2\t[0, true, 1, true]\n"
    "1\t0\t0\t2\t[1, true, 0, true]\n"
    "2\t0\t0\t1\t[1, true]\n"
)
# Four chosen worlds (x0..x3), not a sampled chain.
WORLDS = [(1, 0, 0, 1), (1, 1, 1, 0), (1, 1, 1, 1), (1, 0, 1, 0)]


@pytest.fixture(scope="module")
def graph(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("five")
    for name, text in (("weights", WEIGHTS), ("variables", VARIABLES), ("factors", FACTORS)):
        (folder / name).write_text(text)
    w = tables.read_weights(spark, str(folder / "weights"), fmt="tsv")
    v = tables.read_variables(spark, str(folder / "variables"), fmt="tsv")
    f = tables.read_factor_lines(spark, str(folder / "factors"), fmt="tsv")
    return G.load_factor_graph(w, v, f, out_dir=str(folder / "graph"))


@pytest.fixture(scope="module")
def worlds(spark):
    rows = [(0, s, vid, float(x)) for s, xs in enumerate(WORLDS) for vid, x in enumerate(xs)]
    return spark.createDataFrame(rows, "chain int, sweep int, variable_id long, value double")


def close(a, b, tol=1e-6):
    return a is not None and abs(a - b) < tol


def test_counts(graph):
    assert graph.factors.count() == 5
    assert graph.edges.count() == 9
    assert sorted(r["factor_id"] for r in graph.factors.collect()) == [10, 11, 12, 13, 14]
    assert G.variable_cocluster(graph.edges).count() == 17
    assert G.variable_cocluster(graph.edges, include_self=False).count() == 8
    fbv = {r["variable_id"]: r["factor_count"] for r in G.factors_by_variable(graph.edges, graph.factors).collect()}
    assert fbv == {0: 3, 1: 4, 2: 1, 3: 1}


def test_compat_factor_values_and_scores(graph, worlds):
    values = ev.evaluate_factors_compat(graph.edges, worlds)
    got = {(r["sweep"], r["factor_id"]): r["factor_value"] for r in values.collect()}
    expected = [(0, 1, 0, 1, 0), (1, 0, 1, 1, 1), (1, 1, 1, 1, 1), (1, 1, 0, 1, 0)]
    for s, row in enumerate(expected):
        assert [got[(s, f)] for f in range(10, 15)] == list(row)
    scores = {r["sweep"]: r["score"] for r in ev.world_totals(values, worlds, "score").collect()}
    assert scores == {0: 2.5, 1: 3.0, 2: 4.5, 3: 4.0}
    shares = {r["sweep"]: r["share"] for r in ev.normalize_scores(ev.world_totals(values, worlds, "score")).collect()}
    for s, want in enumerate([0.178571, 0.214286, 0.321429, 0.285714]):
        assert close(shares[s], want)
    est = {r["variable_id"]: r["estimate"] for r in ev.score_weighted_marginals(worlds, ev.world_totals(values, worlds, "score")).collect()}
    for vid, want in enumerate([1, 0.535714, 0.821429, 0.5]):
        assert close(est[vid], want)


def test_sample_marginals(worlds):
    got = {r["variable_id"]: r["probability"] for r in sample_marginals(worlds).collect()}
    assert got == {0: 1.0, 1: 0.5, 2: 0.75, 3: 0.5}


def test_retained_sweeps_compat(worlds):
    kept = select_samples(worlds, 5, 1, 1, COMPAT)
    assert sorted({r["sweep"] for r in kept.collect()}) == [0, 1, 2, 3]


@pytest.mark.parametrize("sweep", [0, 3])
def test_constraint_conditionals(graph, worlds, sweep):
    world = worlds.where(F.col("sweep") == sweep)
    cond = ev.constraint_conditionals(ev.candidate_values_compat(ev.edges_in_world(graph.edges, world, [0])))
    got = {r["variable_id"]: r["p0"] for r in cond.collect()}
    assert got == {0: 1.0, 1: 0.0, 2: 0.0, 3: 0.5}


def test_weighted_conditionals(graph, worlds):
    world = worlds.where(F.col("sweep") == 0)
    cand = ev.candidate_values(ev.edges_in_world(graph.edges, world, [0]))
    got = {r["variable_id"]: r["p0"] for r in ev.weighted_conditionals(cand, graph.variables, [0]).collect()}
    for vid, want in enumerate([0, 0.377541, 0.182426, 0.5, 0.5]):
        assert close(got[vid], want)


def test_exact_marginals(graph):
    got = {r["variable_id"]: r["probability"] for r in exact_component_marginals(graph.edges, graph.variables).collect()}
    for vid, want in enumerate([1, 0.502067, 0.817574, 0.659444, 0.5]):
        assert close(got[vid], want), (vid, got[vid], want)


def test_exact_matches_brute_force(graph):
    """Enumerate the whole five-variable model by hand as a cross-check."""
    weights = {0: 1.5, 1: 1.0, 2: -0.5}
    factors = [(0, [0, 2]), (0, [1, 3]), (1, [0, 1]), (1, [1, 0]), (2, [1])]
    num = [0.0] * 5
    total = 0.0
    for bits in range(16):
        x = [1, bits & 1, (bits >> 1) & 1, (bits >> 2) & 1, (bits >> 3) & 1]
        score = 0.0
        for w, args in factors:
            val = x[args[0]] if len(args) == 1 else int(not (x[args[0]] and not x[args[1]]))
            score += weights[w] * val
        m = math.exp(score)
        total += m
        for i in range(5):
            num[i] += m * x[i]
    got = {r["variable_id"]: r["probability"] for r in exact_component_marginals(graph.edges, graph.variables).collect()}
    for i in range(5):
        assert close(got[i], num[i] / total)


def bag(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_factors_touching_a_variable(spark, graph):
    named = spark.createDataFrame([(3,), (0,), (0,), (99,)], "variable_id long")
    assert bag(G.factors_touching(graph.factors, named), "factor_id") == [(10,), (11,), (12,), (13,)]


def test_neighbours_with_their_values(spark, graph, worlds):
    world = worlds.where("sweep = 0")
    pairs = G.neighbor_values(G.variable_cocluster(graph.edges, include_self=False), world)
    assert bag(pairs, "factor_id", "variable_id", "neighbor_id", "neighbor_value") == [
        (10, 0, 2, 0.0), (10, 2, 0, 1.0), (11, 1, 3, 1.0), (11, 3, 1, 0.0),
        (12, 0, 1, 0.0), (12, 1, 0, 1.0), (13, 0, 1, 0.0), (13, 1, 0, 1.0),
    ]


def test_markov_blanket(spark, graph, worlds):
    valued = G.neighbor_values(G.variable_cocluster(graph.edges), worlds.where("sweep = 0"))
    rows = {r["variable_id"]: r for r in G.markov_blanket(valued, graph.edges, graph.factors).collect()}
    assert rows.keys() == {0, 1, 2, 3}
    assert [f["factor_id"] for f in rows[1]["factors"]] == [11, 12, 13, 14]
    assert [tuple(n) for n in rows[1]["neighbors"]] == [(0, True, 1.0), (1, False, 0.0), (3, False, 1.0)]


def test_traces_follow_the_sweeps(worlds):
    assert bag(sample_traces(worlds), "chain", "variable_id", "n_sweeps", "trace") == [
        (0, v, 4, [float(w[v]) for w in WORLDS]) for v in range(4)
    ]
