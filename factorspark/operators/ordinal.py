"""Dense row numbers in a global sort order without a single-partition window.

``row_number() OVER (ORDER BY ...)`` moves every row into one task.  Here the
rows are range-partitioned on the sort key (a hot key value is spread by the
range bounds, not hashed into one task), sorted inside each partition, and
numbered locally; a per-partition offset table of one row per partition
turns local numbers into global ones.  The offset table's size is bounded by
the partition count, so broadcasting it is safe at any scale.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorspark.session import new_run_dir, once, shuffle_partitions


def with_global_ordinal(
    df: DataFrame,
    order_by: list[Column | str],
    name: str,
    start: int = 0,
    num_partitions: int | None = None,
    derive: Callable[[DataFrame], DataFrame] | None = None,
    path: str | None = None,
) -> DataFrame:
    """Add column ``name`` = ``start`` + 0-based position of the row in ``order_by`` order.

    Rows equal in every sort key receive consecutive numbers in an
    unspecified order, which only matters if they can be told apart.

    The sorted rows are stored before they are numbered, in ``path`` or else a new
    folder; a run that finds them there does not sort again.  ``derive`` adds or
    replaces columns on the way there, so that later steps read these instead
    of working them out again.
    """
    spark = df.sparkSession
    parts = num_partitions or shuffle_partitions(spark)
    ranged = df.repartitionByRange(parts, *order_by).sortWithinPartitions(*order_by)
    tagged = ranged.withColumn("_ord_part", F.spark_partition_id()).withColumn(
        "_ord_row", F.monotonically_increasing_id()
    )
    tagged = once(lambda: derive(tagged) if derive else tagged, spark, path or new_run_dir(spark, "ordered"))
    stats = (
        tagged.groupBy("_ord_part")
        .agg(F.count(F.lit(1)).alias("n"), F.min("_ord_row").alias("first"))
        .collect()
    )
    shifts = []
    running = start
    for row in sorted(stats, key=lambda r: r["_ord_part"]):
        shifts.append((row["_ord_part"], running - row["first"]))
        running += row["n"]
    if not shifts:
        return tagged.drop("_ord_part", "_ord_row").withColumn(name, F.lit(None).cast("bigint"))
    shift_df = spark.createDataFrame(shifts, "_ord_part int, _ord_shift bigint")
    return (
        tagged.join(F.broadcast(shift_df), "_ord_part")
        .withColumn(name, F.col("_ord_row") + F.col("_ord_shift"))
        .drop("_ord_part", "_ord_row", "_ord_shift")
    )
