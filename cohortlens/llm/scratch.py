"""Folders for tables that one run writes and reads back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.storage import shared_root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run's tables, in the folder that the cluster shares."""
    return f"{shared_root(spark)}/cohortlens/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The table written once as Parquet and read back, so that each use reads only its columns."""
    path = scratch_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
