from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.sinks import write_table
from cohortlens.sources.storage import output_dir


def persist(spark: SparkSession, df: DataFrame, job: str, data_dir: str) -> DataFrame:
    """Write a job's result table (replacing the previous run) and return it as read back."""
    path = write_table(df, output_dir(spark, job, data_dir))
    return spark.read.parquet(path)
