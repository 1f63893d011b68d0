"""Access to a folder of Parquet tables, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a DataFrame over the cluster's cores when it has fewer partitions.

    Used for a micro-batch that several actions read: a micro-batch of one small file
    is a single task, and spreading it round-robin lets those actions run in parallel.
    Large inputs already have many partitions and are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; filters and projections reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
