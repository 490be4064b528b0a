"""Session settings and scratch folders used by iterative jobs."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and run state.

    Uses the folder the cluster names in ``spark.checkpoint.dir`` (or the
    context's checkpoint directory).  Only a local-mode session without one
    gets a fresh temporary folder; on a cluster a machine-local folder would
    be lost with its executor, so an unset directory is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for iterative jobs"
            )
        configured = tempfile.mkdtemp(prefix="factorspark-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the checkpoint root."""
    root = checkpoint_root(spark)
    if ":" not in root and not root.startswith("/"):
        root = os.path.abspath(root)
    return f"{root.rstrip('/')}/runs/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and drop its plan."""
    checkpoint_root(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def written(spark: SparkSession, path: str) -> bool:
    """Whether a job has written all of ``path``."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


def once(df_of: Callable[[], DataFrame], spark: SparkSession, path: str, partition: str | None = None,
         schema: str | None = None) -> DataFrame:
    """The table at ``path``; writes what ``df_of()`` gives there if a run has not done so yet.

    A partitioned table without rows has no files to tell its columns, so give its ``schema``.
    """
    if not written(spark, path):
        writer = df_of().write.mode("overwrite")
        (writer.partitionBy(partition) if partition else writer).parquet(path)
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)
