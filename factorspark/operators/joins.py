"""Equi-joins that stay balanced when one key holds a large share of rows.

Factor graphs have hub variables and hub rules: one variable id or weight id
can appear on a large fraction of all edges.  A hash join sends every row of
such a key to one task.  ``join_split_hot`` finds the keys whose row count on
the large side passes a threshold, joins those rows against a broadcast of
the matching rows of the other side (a bounded set: at most ``max_keys``
keys), and joins the remaining rows with an ordinary shuffle join.  The two
parts partition both inputs by key, so their union equals the plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when the large side holds at least this many rows for it.
DEFAULT_HOT_ROWS = 200_000
# At most this many hot keys are split off; the rest stay in the shuffle join,
# where adaptive skew handling still splits oversized partitions.
DEFAULT_MAX_HOT_KEYS = 10_000


def find_hot_keys(
    big: DataFrame,
    key: str,
    min_rows: int = DEFAULT_HOT_ROWS,
    max_keys: int = DEFAULT_MAX_HOT_KEYS,
) -> list:
    """Keys with at least ``min_rows`` rows in ``big``, heaviest first.

    The count is a partially aggregated ``groupBy``; at most
    ``max_keys`` keys come back to the driver.
    """
    rows = (
        big.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= min_rows)
        .orderBy(F.col("_n").desc(), F.col(key))
        .limit(max_keys)
        .collect()
    )
    return [r[key] for r in rows]


def join_split_hot(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    hot_keys: list | None = None,
) -> DataFrame:
    """``big.join(small, key, how)`` with hot keys served by a broadcast.

    ``how`` must keep ``big`` on the left: inner, left, left_semi or
    left_anti.  ``small`` must be bounded per key for hot keys (e.g. one row
    per id) so that its hot slice is small enough to broadcast.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    if not hot_keys:
        return big.join(small, key, how)
    is_hot = F.coalesce(F.col(key).isin(hot_keys), F.lit(False))
    hot_part = big.where(is_hot).join(F.broadcast(small.where(is_hot)), key, how)
    cold_part = big.where(~is_hot).join(small.where(~is_hot), key, how)
    return hot_part.unionByName(cold_part)
