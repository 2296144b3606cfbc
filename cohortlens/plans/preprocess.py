"""Preprocessing jobs over the stored feeds: fills, drops, conforming, recoding and bucketing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.filters import filter_counties
from cohortlens.operators.prepare import (
    CODED_LABELS,
    bucket_ages,
    conform_vaccinations,
    drop_nulls,
    encode_labels,
    extract_month,
    fill_by_group_mode,
    fill_constant,
    parse_counters,
)
from cohortlens.schemas import VACCINATION_COUNTERS
from cohortlens.sources.tables import read_case_reports, read_cohort_labels, read_vaccination_feed

# Fields the cohort analysis needs on every case report.
REQUIRED_CASE_FIELDS = ["case_month", "res_state", "res_county", "age_group", "race"]


def case_reports_of_counties(
    spark: SparkSession, data_dir: str, counties: tuple[str, ...] = ("SAN VALMERO", "O'BERBRIMONT")
) -> DataFrame:
    """Case reports of the listed counties (exact names; apostrophes are ordinary characters)."""
    return filter_counties(read_case_reports(spark, data_dir), counties)


def fill_missing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case reports with null coded labels replaced by 'Missing'."""
    return fill_constant(read_case_reports(spark, data_dir), CODED_LABELS, "Missing")


def fill_race_by_group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case reports with null race replaced by the most frequent race of the same county and month."""
    return fill_by_group_mode(read_case_reports(spark, data_dir), "race", ["res_county", "case_month"])


def drop_incomplete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case reports with every field the cohort analysis needs present."""
    return drop_nulls(read_case_reports(spark, data_dir), REQUIRED_CASE_FIELDS)


def conform_vaccination_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vaccination feed with join-compatible, typed columns."""
    return conform_vaccinations(read_vaccination_feed(spark, data_dir))


def vaccination_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-month derived from each vaccination date, checked against the published month."""
    return extract_month(read_vaccination_feed(spark, data_dir))


def encode_cohort_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case reports with age_group and race recoded to the shared vocabulary of the label map."""
    return encode_labels(
        read_case_reports(spark, data_dir),
        read_cohort_labels(spark, data_dir),
        {"age_group": "age_group", "race": "race"},
        source="cases",
    )


def bucket_case_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case reports with numeric ages replaced by their shared age band."""
    return bucket_ages(read_case_reports(spark, data_dir), "age_group")


def parse_vaccination_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine vaccination counters as numbers, invalid text becoming null."""
    return parse_counters(
        read_vaccination_feed(spark, data_dir),
        VACCINATION_COUNTERS,
        ["county", "demographic_category", "demographic_value", "administered_date"],
    )
