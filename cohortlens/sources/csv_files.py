"""Readers of headerless CSV files with the feeds' declared all-text schemas.

Malformed records (wrong field count) are dropped. Spark's CSV parser only
parses the selected columns when column pruning is on, which lets short and
long rows slip through a narrow projection; pruning is therefore switched off
for these reads, so a row is dropped whichever columns are later selected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortlens.schemas import CASE_SCHEMA, VACCINATION_SCHEMA


def read_csv_drop_malformed(
    spark: SparkSession, path: str, schema: T.StructType, header: bool = False
) -> DataFrame:
    """Scan CSV files with a positional schema, silently dropping malformed rows."""
    return (
        spark.read.schema(schema)
        .option("header", str(header).lower())
        .option("mode", "DROPMALFORMED")
        .option("columnPruning", "false")
        .option("enforceSchema", "true")
        .option("escape", '"')
        .csv(path)
    )


def read_cases_csv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Case line list files: 19 text columns bound by position."""
    return read_csv_drop_malformed(spark, path, CASE_SCHEMA, header)


def read_vaccinations_csv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Vaccination feed files: 18 text columns bound by position."""
    return read_csv_drop_malformed(spark, path, VACCINATION_SCHEMA, header)


read_cases = read_cases_csv
read_vaccinations = read_vaccinations_csv
