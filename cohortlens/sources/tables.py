"""Readers of the stored tables under a data folder (one Parquet dataset per table).

Every reader binds the declared schema instead of inferring one, so a column
that a query does not select is never read (Parquet column pruning) and
filters on plain columns reach the scan as pushed predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.schemas import (
    CASE_REPORTS_SCHEMA,
    CHART_CUBES_SCHEMA,
    COHORT_LABELS_SCHEMA,
    FEED_LINES_SCHEMA,
    VACCINATION_FEED_SCHEMA,
)

_SCHEMAS = {
    "case_reports": CASE_REPORTS_SCHEMA,
    "vaccination_feed": VACCINATION_FEED_SCHEMA,
    "feed_lines": FEED_LINES_SCHEMA,
    "chart_cubes": CHART_CUBES_SCHEMA,
    "cohort_labels": COHORT_LABELS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_case_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case line list: the 19 published text columns, then source_file and received_at."""
    return read_table(spark, data_dir, "case_reports")


def read_vaccination_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vaccination feed: the 18 published text columns, then received_at."""
    return read_table(spark, data_dir, "vaccination_feed")


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of uploaded CSV files: line_id, file_name, line_no, line."""
    return read_table(spark, data_dir, "feed_lines")


def read_chart_cubes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked-bar chart data sets: measure -> month label -> cohort -> count text."""
    return read_table(spark, data_dir, "chart_cubes")


def read_cohort_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recoding of raw cohort labels to the shared vocabulary, one row per distinct mapping.

    Rows equal in (dimension, source, raw_label) are full copies, so a plain
    distinct (a hash aggregate) removes the repeats.
    """
    return read_table(spark, data_dir, "cohort_labels").distinct()
