"""Readers for the three input tables of a factor graph.

Each reader applies a fixed schema and returns exactly the columns inference
reads; further columns (a weight's description, the writer's declared edge
count, the factor's predicate) are ignored.  Nothing is inferred, dropped or
altered: repeated lines, repeated ids and nulls come through as stored, and
cleaning happens later in :mod:`factorspark.operators.graph`.

Tables may be Parquet (the default) or the original headerless
tab-separated text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WEIGHT_SCHEMA = T.StructType(
    [
        T.StructField("weight_id", T.LongType()),
        T.StructField("is_fixed", T.BooleanType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

VARIABLE_SCHEMA = T.StructType(
    [
        T.StructField("variable_id", T.LongType()),
        T.StructField("is_evidence", T.BooleanType()),
        T.StructField("initial_value", T.DoubleType()),
        T.StructField("data_type", T.ShortType()),
        T.StructField("cardinality", T.LongType()),
    ]
)

FACTOR_LINE_SCHEMA = T.StructType(
    [
        T.StructField("weight_id", T.LongType()),
        T.StructField("func", T.ShortType()),
        T.StructField("predicate", T.LongType()),
        T.StructField("edge_count", T.LongType()),
        T.StructField("args", T.StringType()),
    ]
)

EVIDENCE_SCHEMA = T.StructType(
    [
        T.StructField("obs_id", T.LongType()),
        T.StructField("variable_id", T.LongType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("action", T.StringType()),
        T.StructField("labeler", T.StringType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]
)

WORLD_SCHEMA = T.StructType(
    [
        T.StructField("chain", T.IntegerType()),
        T.StructField("sweep", T.IntegerType()),
        T.StructField("variable_id", T.LongType()),
        T.StructField("value", T.DoubleType()),
    ]
)

# Column positions in the tab-separated layout: (our name, position).
_TSV_POSITIONS = {
    "weights": (("weight_id", 0), ("is_fixed", 1), ("weight", 2)),
    "variables": (
        ("variable_id", 0),
        ("is_evidence", 1),
        ("initial_value", 2),
        ("data_type", 3),
        ("cardinality", 5),
    ),
    "factors": (("weight_id", 0), ("func", 1), ("predicate", 2), ("edge_count", 3), ("args", 4)),
}


def table_path(folder: str, name: str) -> str:
    """Path of a Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_state(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Number of files, bytes and time of the last change of a table, to notice when it changes."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    files = store.listFiles(place, True)
    count = size = changed = 0
    while files.hasNext():
        file = files.next()
        count, size, changed = count + 1, size + file.getLen(), max(changed, file.getModificationTime())
    return count, size, changed


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str, layout: str) -> DataFrame:
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt != "tsv":
        raise ValueError(f"unknown format {fmt!r}")
    positions = _TSV_POSITIONS[layout]
    width = max(p for _, p in positions) + 1
    text_schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
    raw = (
        spark.read.option("sep", "\t")
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .schema(text_schema)
        .csv(path)
    )
    types = {f.name: f.dataType for f in schema.fields}
    return raw.select(
        *[F.trim(F.col(f"_c{p}")).cast(types[name]).alias(name) if name != "args"
          else F.col(f"_c{p}").alias(name) for name, p in positions]
    )


def read_weights(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Weight lines: ``weight_id, is_fixed, weight``; extra columns ignored."""
    return _read(spark, path, WEIGHT_SCHEMA, fmt, "weights")


def read_variables(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Variable lines without the writer's unread edge-count column."""
    return _read(spark, path, VARIABLE_SCHEMA, fmt, "variables")


def read_factor_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw factor lines, argument text still unparsed and without ids."""
    return _read(spark, path, FACTOR_LINE_SCHEMA, fmt, "factors")


def read_evidence_feed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EVIDENCE_SCHEMA).parquet(path)


def read_worlds(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(WORLD_SCHEMA).parquet(path)


def distinct_worlds(worlds: DataFrame) -> DataFrame:
    """Stored worlds with re-emitted copies counted once.

    Rows that agree on (chain, sweep, variable_id) are exact copies, so
    keeping one per key is the same as a full ``distinct`` but shuffles
    only the key.
    """
    return worlds.dropDuplicates(["chain", "sweep", "variable_id"])
