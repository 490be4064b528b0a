"""Jobs against their reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pytest

from factorspark.plans import jobs
from factorspark.plans.reference_sql import BY_QUERY

TABLES = ("fg_weights", "fg_variables", "fg_factors", "fg_evidence_feed", "fg_worlds")


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if hasattr(value, "tzinfo") and value is not None and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def _bag(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_job_matches_reference_sql(spark, folder, duck, name):
    got = getattr(jobs, name)(spark, folder)
    expected = duck.sql(BY_QUERY[name])
    assert [c.lower() for c in expected.columns] == got.columns
    got_rows = [tuple(r) for r in got.collect()]
    want_rows = expected.fetchall()
    assert len(got_rows) == len(want_rows)
    assert _bag(got_rows) == _bag(want_rows)
