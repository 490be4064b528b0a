"""Column helpers: keyed draws and argument-text parsing."""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import functions as F

from factorspark.functions.draws import keyed_coins_numpy, keyed_uniform, keyed_uniform_numpy
from factorspark.operators import graph as G


def test_keyed_uniform_known_values(spark):
    df = spark.createDataFrame([(0,), (1,)], "variable_id long")
    got = dict(df.select("variable_id", keyed_uniform(42, 0, 1, F.col("variable_id")).alias("u")).collect())
    assert got[0] == 0.9851114812961724
    assert got[1] == 0.4907668691810724


def test_keyed_uniform_ignores_partitioning(spark):
    df = spark.range(2000).withColumnRenamed("id", "variable_id")
    a = df.select("variable_id", keyed_uniform(7, 3, 2, F.col("variable_id")).alias("u"))
    b = df.repartition(13).select("variable_id", keyed_uniform(7, 3, 2, F.col("variable_id")).alias("u"))
    assert sorted(a.collect()) == sorted(b.collect())
    assert all(0.0 < r["u"] < 1.0 for r in a.collect())


# Argument texts below are made up for the test; they cover each parse rule.
CASES = [
    ("[1, true, 2, FALSE]", None, [(1, True), (2, False)]),
    ("  [3,True ]  ", None, [(3, True)]),
    ("(-5, true, 5, false)", None, [(-5, True), (5, False)]),
    ("[7, true, 7, true]", None, [(7, True), (7, True)]),
    (None, "null_args", None),
    ("[]", "too_few_tokens", None),
    ("[", "too_few_tokens", None),
    ("[4]", "too_few_tokens", None),
    ("[1, true, 2]", "odd_tokens", None),
    ("[v1, true]", "bad_id", None),
    ("[99999999999999999999, true]", "bad_id", None),
    ("[+4, true]", "bad_id", None),
    ("[1, yes]", "bad_flag", None),
    ("[1, 0]", "bad_flag", None),
]


def test_parse_factor_arguments(spark):
    rows = [(i, text) for i, (text, _, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "line long, args string")
    parsed = {r["line"]: r for r in G.parse_factor_arguments(df).collect()}
    for i, (_, reason, args) in enumerate(CASES):
        got = parsed[i]
        assert got["reason"] == reason, (CASES[i], got)
        if args is None:
            assert got["args"] is None and got["arity"] is None
        else:
            assert [(a["variable_id"], a["positive"]) for a in got["args"]] == args
            assert got["arity"] == len(args)


def test_factor_ids_ignore_input_order(spark):
    rows = [(w, 0, None, 2, f"[{w}, true, {w + 1}, true]") for w in range(50)] * 2
    rows.append((None, None, None, None, None))
    schema = "weight_id long, func short, predicate long, edge_count long, args string"
    a = G.assign_factor_ids(spark.createDataFrame(rows, schema))
    b = G.assign_factor_ids(spark.createDataFrame(list(reversed(rows)), schema).repartition(7))
    key = ["weight_id", "func", "predicate", "edge_count", "args"]
    got_a = sorted(((tuple(r[k] for k in key), r["factor_id"]) for r in a.collect()), key=repr)
    got_b = sorted(((tuple(r[k] for k in key), r["factor_id"]) for r in b.collect()), key=repr)
    ids = sorted(i for _, i in got_a)
    assert ids == list(range(10, 10 + len(rows)))
    assert got_a == got_b
    # The all-null line sorts first.
    assert min(got_a, key=lambda t: t[1])[0] == (None, None, None, None, None)


def test_numpy_draws_equal_spark_draws(spark):
    keys = [(0, 0, 0), (1, 2, 3), (3, 99, -1), (7, 12, 9223372036854775807), (5, 0, -9223372036854775808),
            (2, 5, 1234567890123)]
    df = spark.createDataFrame(keys, "chain int, sweep int, variable_id long")
    for seed in (42, -3):
        want = [r["u"] for r in df.select(keyed_uniform(seed, F.col("chain"), F.col("sweep"),
                                                        F.col("variable_id")).alias("u")).collect()]
        c, s, v = (np.array(col, dtype=np.int64) for col in zip(*keys))
        assert keyed_uniform_numpy(seed, c, s, v).tolist() == want


def test_long_argument_text_takes_no_more_than_its_length(spark):
    started = time.monotonic()
    text = "[" + ", ".join(f"{i}, true" for i in range(20_000)) + "]"  # made up for the test
    parsed = G.parse_factor_arguments(spark.createDataFrame([(text,)], "args string"))
    assert parsed.select("arity", "reason").collect() == [(20_000, None)]
    assert time.monotonic() - started < 60


def test_numbered_lines_are_parsed_before_they_are_read(spark):
    lines = spark.createDataFrame([(1, 0, 1, 1, "[5, true]")], "weight_id long, func short, predicate long, edge_count long, args string")
    plan = G.number_and_parse(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp" not in plan


LONG_LINE = "[" + ", ".join(f"{i}, true" for i in range(5_000)) + "]"  # made up for the tests
LINES = "weight_id long, func short, predicate long, edge_count long, args string"


def test_edges_of_a_long_line(spark):
    factors = G.read_factors(G.number_and_parse(spark.createDataFrame([(1, 1, 1, 5_000, LONG_LINE)], LINES)))
    weights = spark.createDataFrame([(1, 0.5)], "weight_id long, weight double")
    variables = spark.range(5_000).selectExpr("id as variable_id", "false as is_evidence", "0D as initial_value")
    assert G.build_edges(G.attach_weights(factors, weights), variables).count() == 5_000


def test_a_long_line_is_found_by_one_of_its_variables(spark):
    factors = G.read_factors(G.number_and_parse(spark.createDataFrame([(1, 1, 1, 5_000, LONG_LINE), (1, 1, 1, 1, "[7, true]")], LINES)))
    found = G.factors_touching(factors, spark.createDataFrame([(4_999,), (4_999,)], "variable_id long"))
    assert found.select(F.size("args")).collect() == [(5_000,)]


def test_arguments_of_a_long_line_keep_their_order(spark):
    factors = G.read_factors(G.number_and_parse(spark.createDataFrame([(1, 1, 1, 5_000, LONG_LINE)], LINES)))
    slots = G.explode_arguments(factors)
    assert slots.where("position = variable_id and positive").count() == slots.count() == 5_000


def test_coins_are_uniform_draws_of_at_least_one_half():
    ids = np.array([0, 7, -3, 10_155_141, 2**63 - 1, -(2**63)])
    want = keyed_uniform_numpy(42, np.arange(120)[None, :], 3, ids[:, None]) >= 0.5
    assert (keyed_coins_numpy(42, 120, 3, ids) == want).all()
    assert keyed_coins_numpy(42, 5, 0, ids[:0]).shape == (0, 5)
