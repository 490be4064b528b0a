"""Run functions of this library over Arrow batches in Spark's Python workers."""

from __future__ import annotations

import ctypes
import gc
import shutil
import tempfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import factorspark
from factorspark.session import shuffle_partitions

_archives: dict[str, tempfile.TemporaryDirectory] = {}
#: What this worker keeps between tasks, and the module whose functions it last ran.
_kept: list[Callable] = []
_module: str | None = None


def kept_between_tasks(function: Callable) -> Callable:
    """Remember the last result of ``function`` for later tasks, until the worker turns to another module's functions."""
    _kept.append(lru_cache(maxsize=1)(function))
    return _kept[-1]


def turn_to(module: str) -> None:
    """Give back the memory that functions of another module have left in this worker.

    Spark uses its workers again for the next steps of a job, so what each step
    leaves there would add up.
    """
    global _module
    if module == _module:
        return
    if _module is not None:
        for function in _kept:
            function.cache_clear()
        gc.collect()
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries hold on to freed memory
        if trim:
            trim(0)
    _module = module


def send_library(spark: SparkSession) -> None:
    """Make this library importable in the workers of the session, once per application."""
    context = spark.sparkContext
    if context.applicationId not in _archives:
        folder = tempfile.TemporaryDirectory(prefix="factorspark-")
        package = Path(factorspark.__file__).parent
        archive = shutil.make_archive(f"{folder.name}/factorspark", "zip", package.parent, package.name)
        context.addPyFile(archive)
        _archives[context.applicationId] = folder  # served from there until the program ends


def map_batches(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str
) -> DataFrame:
    """``df.mapInArrow`` with this library at hand in the workers."""
    send_library(df.sparkSession)
    module = getattr(function, "func", function).__module__

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn_to(module)
        return function(batches)

    return df.mapInArrow(run, schema)


def key_runs(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[pa.Table]:
    """The rows of each run of equal integer keys, as a table; the rows have to come sorted."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        values = np.column_stack([np.asarray(batch.column(k)).astype(np.int64) for k in keys])
        starts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist(), len(values)]
        for start, stop in zip(starts, starts[1:]):
            if stop > start:
                if waiting and tuple(values[start]) != last:
                    yield pa.Table.from_batches(waiting).combine_chunks()
                    waiting = []
                last = tuple(values[start])
                waiting.append(batch.slice(start, stop - start))
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()


def map_groups(
    df: DataFrame, keys: tuple[str, ...], function: Callable[[pa.Table], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``function`` to the rows of every distinct combination of integer keys.

    Cheaper than a grouped apply where most groups have a few rows.
    """
    dealt = df.repartition(shuffle_partitions(df.sparkSession), *keys).sortWithinPartitions(*keys)
    return map_batches(dealt, lambda batches: map(function, key_runs(batches, keys)), schema)
