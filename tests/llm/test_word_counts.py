"""Counting, packing and finding runs of words, on small made-up numbers."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from factorspark.llm import ngram


@pytest.mark.parametrize("largest", [5, 2**20, 2**30])
def test_word_runs_are_counted_and_packed_whole(largest):
    draw = np.random.default_rng(3)
    values = np.append(draw.integers(0, largest, 6), largest).astype(np.uint64)
    columns = [draw.choice(values, 500) for _ in range(3)]
    expected = sorted(Counter(zip(*(c.tolist() for c in columns))).items())
    for counts in (None, [np.ones(500, np.int64)]):
        *rows, n = ngram._summed(columns, counts)
        assert list(zip(zip(*(c.tolist() for c in rows)), n.tolist())) == expected
    packed = ngram.pack_columns([*rows, n])
    assert packed[3] == 1  # small counts take a byte each
    again = ngram.unpack_columns(pa.py_buffer(packed), len(n), 4)
    assert all(np.array_equal(a, b) for a, b in zip(again, [*rows, n]))


def test_numbers_are_found_by_hash(tmp_path):
    draw = np.random.default_rng(4)
    keys = np.unique(draw.integers(0, 2**64, 3_000, dtype=np.uint64))
    values = draw.integers(1, 400, (len(keys), 2))
    ngram.save_table(str(tmp_path), "table", keys, values)
    table = ngram.Table(str(tmp_path), "table", 2)
    asked = draw.permutation(len(keys))
    assert np.array_equal(table.look_up(keys[asked]), values[asked])
    assert not table.look_up(draw.integers(0, 2**64, 500, dtype=np.uint64)).any()
