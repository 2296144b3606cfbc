"""The whole analysis from two CSV paths to an output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.panel import build_panel
from cohortlens.operators.series import monthly_points
from cohortlens.operators.stats import cohort_impact
from cohortlens.plans.ingest import CASES_PREFIX, VACCINATIONS_PREFIX
from cohortlens.sources.sinks import write_partitioned
from cohortlens.sources.storage import cut_lineage
from cohortlens.sources.upload_lines import read_csv_lines


def _records(spark: SparkSession, path: str, prefix: str) -> DataFrame:
    """Well-formed records of headerless CSV files, one record per line."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return read_csv_lines(
        lines.select(F.lit(prefix).alias("file_name"), F.lit(0).alias("line_no"), F.col("value").alias("line")), prefix
    )


def impact_from_files(spark: SparkSession, cases_path: str, vaccinations_path: str, output: str) -> DataFrame:
    """Write ``output/impact`` and ``output/series`` and return the impact table.

    The series are chart points in one folder per county, then dimension and
    cohort. Both results replace those of an earlier run. Malformed lines are
    dropped; a header line is a record that belongs to no state, so it counts
    nowhere.
    """
    cases, vaccinations = _records(spark, cases_path, CASES_PREFIX), _records(spark, vaccinations_path, VACCINATIONS_PREFIX)
    panel = cut_lineage(build_panel(cases, vaccinations))
    cohort_impact(panel).write.mode("overwrite").parquet(f"{output}/impact")
    write_partitioned(monthly_points(panel), f"{output}/series", ["county", "dimension", "cohort"], replace_all=True)
    return spark.read.parquet(f"{output}/impact")
