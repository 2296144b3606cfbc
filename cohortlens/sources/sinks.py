"""Writers of result tables.

A plain result replaces the previous run's folder. Partitioned chart series are
written with dynamic partition overwrite, so a rewrite replaces only the
partitions present in the new data and leaves every other file untouched.
Partition values are escaped by Spark, so labels holding '/', '_', blanks or
apostrophes round-trip unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a result table, replacing any earlier run at the same path.

    With ``partition_by`` each task writes its rows straight into the folders
    of their partition values; rows are not shuffled first.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_partitioned(
    df: DataFrame, path: str, partition_by: list[str], replace_all: bool = False, tasks: int | None = None
) -> str:
    """Write one folder per partition value combination.

    By default only the partitions present in ``df`` are replaced (dynamic
    overwrite); with ``replace_all`` the whole folder is replaced. Rows are
    rebalanced on the partition columns first, so a small partition value
    gets one file, while adaptive execution splits a value holding a large
    share of the rows over several tasks and files instead of one task. With
    ``tasks`` the values are dealt over that many tasks: many small values cost
    by their number of files, which rebalancing by size leaves to one task.
    """
    mode = "static" if replace_all else "dynamic"
    columns = [F.col(c) for c in partition_by]
    dealt = df.hint("rebalance", *columns) if tasks is None else df.repartition(tasks, *columns)
    (
        dealt.write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return path


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned folder back with a declared schema, so partition values stay text."""
    return spark.read.schema(schema).parquet(path)


def write_series(points: DataFrame, path: str, format: str = "parquet") -> None:
    """Write chart points as one artefact folder per (dimension, county, cohort).

    Rewriting replaces only the folders of the series present in ``points``.
    """
    keys = ["dimension", "county", "cohort"]
    (
        points.hint("rebalance", *keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .format(format)
        .save(path)
    )
