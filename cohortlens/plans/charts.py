"""Chart data jobs: line-chart points per county and cohort, cross-tabs, stacks and previews.

Line-chart points are written as one partition folder per (dimension, county,
cohort). Rewriting uses dynamic partition overwrite, so recomputing one county
touches only that county's folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.operators.ordering import preview_rows as preview
from cohortlens.operators.ordering import with_global_position
from cohortlens.operators.panel import build_panel
from cohortlens.operators.series import (
    POINT_KEYS,
    cohort_matrix,
    cube_month_matrix,
    cube_segments,
    flatten_cubes,
    monthly_points,
    panel_stack_segments,
    series_lists,
)
from cohortlens.operators.filters import filter_counties
from cohortlens.sources.sinks import read_partitioned, write_partitioned, write_series
from cohortlens.sources.storage import cut_lineage, output_dir, path_exists
from cohortlens.sources.tables import read_case_reports, read_chart_cubes, read_vaccination_feed

POINTS_SCHEMA = T.StructType(
    [
        T.StructField("month", T.DateType()),
        T.StructField("month_label", T.StringType()),
        T.StructField("series_key", T.StringType()),
        T.StructField("cases", T.LongType()),
        T.StructField("vaccinated", T.DoubleType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("cohort", T.StringType()),
    ]
)
POINT_COLUMNS = [*POINT_KEYS, "month_label", "series_key", "cases", "vaccinated"]
SERIES_PARTITIONS = ["dimension", "county", "cohort"]


def _panel(spark: SparkSession, data_dir: str, counties: list[str] | None = None) -> DataFrame:
    cases = read_case_reports(spark, data_dir)
    vacc = read_vaccination_feed(spark, data_dir)
    if counties is not None:
        cases = filter_counties(cases, counties, "res_county")
        vacc = filter_counties(vacc, counties, "county")
    return build_panel(cases, vacc)


def chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One monthly point per (dimension, county, cohort, month) of the panel, with labels."""
    return monthly_points(_panel(spark, data_dir))


def _series_folder(spark: SparkSession, data_dir: str) -> str:
    return output_dir(spark, "line_chart_series", data_dir)


def _read_series(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, POINTS_SCHEMA).select(*POINT_COLUMNS)


def cohort_line_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the chart points, one folder per county and cohort, and return the rows of these folders.

    Series that an earlier run wrote and this one doesn't have keep their files.
    """
    path = _series_folder(spark, data_dir)
    points = cut_lineage(chart_points(spark, data_dir))
    write_series(points, path)
    written = points.select(*SERIES_PARTITIONS).distinct()
    # An empty label has no folder name of its own and reads back as null.
    stored = _read_series(spark, path).fillna("", SERIES_PARTITIONS)
    return stored.join(written, SERIES_PARTITIONS, "left_semi").select(*POINT_COLUMNS)


def rewrite_county_series(
    spark: SparkSession, data_dir: str, county: str = "SAN VALMERO"
) -> DataFrame:
    """Recompute one county's chart points and overwrite only that county's partitions.

    The county predicate reaches both Parquet scans, so only that county's
    rows are read. Other counties' files are left untouched.
    """
    path = _series_folder(spark, data_dir)
    if not path_exists(spark, path):
        write_partitioned(chart_points(spark, data_dir), path, SERIES_PARTITIONS, replace_all=True)
    fresh = monthly_points(_panel(spark, data_dir, counties=[county]))
    write_partitioned(fresh, path, SERIES_PARTITIONS)
    return _read_series(spark, path)


def cohort_series_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One list of monthly points per county and cohort, oldest month first."""
    return series_lists(chart_points(spark, data_dir))


def chart_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart points cross-tabulated: one row per county, cohort and measure, one column per month."""
    return cohort_matrix(chart_points(spark, data_dir))


def stack_segments_of_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked segments of each county's cohorts per month, for cases and vaccinations."""
    return panel_stack_segments(chart_points(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first 20 panel rows of each county, newest month first, text cut to 100 characters."""
    order = [F.col("month").desc(), F.col("cohort").asc(), F.col("vaccinated").asc_nulls_first()]
    top = preview(_panel(spark, data_dir), ["dimension", "county"], order, n, truncate=100)
    return top.select(
        "dimension", "county", F.col("rank").cast("int").alias("rank"), "month", "cohort", "cases", "vaccinated"
    )


def panel_in_month_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole panel in report order (newest month first) with each row's position."""
    order = [
        F.col("month").desc(),
        F.col("dimension").asc(),
        F.col("county").asc(),
        F.col("cohort").asc(),
        F.col("vaccinated").asc_nulls_first(),
    ]
    return with_global_position(_panel(spark, data_dir), order).select(
        "dimension", "county", "month", "cohort", "cases", "vaccinated", "position"
    )


def flatten_chart_cubes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested chart cubes flattened to one row per measure, month and cohort cell."""
    return flatten_cubes(read_chart_cubes(spark, data_dir)).select(
        "cube_id", "measure", "month", "cohort", "value_text", "value"
    )


def stacked_bar_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked-bar segments of every chart cube: bounds, stack totals and series labels."""
    return cube_segments(flatten_cubes(read_chart_cubes(spark, data_dir))).select(
        "cube_id", "measure", "month", "cohort", "value", "lower", "upper", "stack_total", "series_label"
    )


def chart_cube_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each chart cube cross-tabulated: one row per measure and cohort with a map of month cells."""
    return cube_month_matrix(flatten_cubes(read_chart_cubes(spark, data_dir)))
