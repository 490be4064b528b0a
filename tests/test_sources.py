"""Readers and sinks: fixed schemas, loose text input, safe writes."""

from __future__ import annotations

import pytest

from factorspark.sources import tables


def test_tsv_readers_take_wide_ids_whole_numbers_and_extra_columns(spark, tmp_path):
    # Made-up lines: a 64-bit id, a weight written as a whole number and a
    # trailing column the reader must ignore.
    (tmp_path / "weights").write_text("5000000000\ttrue\t2\textra\n7\tfalse\t-0.5\n")
    (tmp_path / "variables").write_text("5000000000\tfalse\t0\t0\t9\t2\tmore\n")
    (tmp_path / "factors").write_text("5000000000\t0\t3\t2\t[5000000000, true, 7, false]\n")
    w = tables.read_weights(spark, str(tmp_path / "weights"), fmt="tsv").collect()
    assert (w[0]["weight_id"], w[0]["is_fixed"], w[0]["weight"]) == (5000000000, True, 2.0)
    v = tables.read_variables(spark, str(tmp_path / "variables"), fmt="tsv").collect()[0]
    assert (v["variable_id"], v["cardinality"]) == (5000000000, 2)
    f = tables.read_factor_lines(spark, str(tmp_path / "factors"), fmt="tsv").collect()[0]
    assert (f["predicate"], f["edge_count"], f["args"]) == (3, 2, "[5000000000, true, 7, false]")


def test_parquet_reader_keeps_rows_as_stored(spark, data_root):
    path = tables.table_path(f"{data_root}/sf0.001", "fg_variables")
    got = tables.read_variables(spark, path)
    raw = spark.read.parquet(path)
    assert got.columns == ["variable_id", "is_evidence", "initial_value", "data_type", "cardinality"]
    assert got.count() == raw.count()
