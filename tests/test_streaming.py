"""Streams against their batch counterparts, with batch splits and restarts."""

from __future__ import annotations

import shutil

import pytest
from factorspark.operators.worlds import retained_sweeps, sample_marginals, select_samples
from factorspark.plans import jobs
from factorspark.sources import tables


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def _split(df, path, parts):
    """Write ``df`` as ``parts`` files so that a stream sees several batches."""
    df.repartition(parts).write.parquet(path)
    return sorted(p for p in __import__("os").listdir(path) if p.endswith(".parquet"))


def _bag(rows):
    from collections import Counter

    return Counter(repr(tuple(r)) for r in rows)


def test_jobs_stream_tables_of_a_single_file(spark, folder):
    lines = jobs.stream_factor_intake(spark, folder)
    assert lines.count() == jobs.raw_factor_lines(spark, folder).count()
    merged = jobs.stream_evidence_upsert(spark, folder)
    assert _bag(merged.collect()) == _bag(jobs.evidence_upsert(spark, folder).select(*merged.columns).collect())
    shares = jobs.stream_sample_marginals(spark, folder)
    assert _bag(shares.collect()) == _bag(jobs.sample_marginals(spark, folder).collect())
