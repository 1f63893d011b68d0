"""Locations for intermediate tables, stream checkpoints and job outputs.

Jobs that must survive the loss of executors write intermediate results to shared
storage: the folder in the session setting ``spark.fairsketch.workDir`` if there is one,
else the one the cluster names in ``spark.checkpoint.dir``. A local session with neither
uses a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from contextlib import contextmanager
from functools import cache

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.fairsketch.workDir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


@cache
def _local_root(application_id: str) -> str:
    """One temporary folder for each application that runs on this machine alone."""
    return tempfile.mkdtemp(prefix="fairsketch-")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder of the session for intermediate results.

    Raises on a cluster session that names none, because a machine-local folder
    would not survive the loss of the machine.
    """
    root = spark.conf.get(WORK_DIR_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.split("[")[0] == "local":
        return _local_root(spark.sparkContext.applicationId)
    raise RuntimeError(
        f"set {WORK_DIR_CONF} or {CHECKPOINT_CONF} to a folder on shared storage; jobs write "
        "their intermediate tables and stream checkpoints there"
    )


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``, made through the file system that holds it."""
    path = f"{checkpoint_root(spark)}/fairsketch/{job}/{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)
    return path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whatever file system holds it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def committed(spark: SparkSession, path: str, prefix: str, marker: str = "_SUCCESS") -> list[int]:
    """The numbers n, ascending, of the folders ``<path>/<prefix>n`` whose Spark job has committed."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    folders = [status.getPath() for status in fs.listStatus(root)]
    return sorted(
        int(folder.getName().removeprefix(prefix))
        for folder in folders
        if folder.getName().startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(folder, marker))
    )


def written(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """``df`` written once as a Parquet table in the shared folder, and read back.

    For results that later steps read more than once or that must not be recomputed when
    an executor is lost. The table stays, because the frames built on it are lazy; the
    folder can be emptied when no job runs. ``compression`` is a Parquet codec; tables of
    whole texts take much less room with ``zstd``.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def staged(df: DataFrame, name: str = "stage"):
    """Write ``df`` once as a Parquet table under the checkpoint folder and yield it read back.

    The table cuts the lineage: a lost executor's share is re-read from shared storage
    instead of recomputed through earlier shuffles. The read-back table is also cached
    (memory, then disk). The table is removed when the block ends; it was made here.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    table = spark.read.parquet(path).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield table
    finally:
        table.unpersist()
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
