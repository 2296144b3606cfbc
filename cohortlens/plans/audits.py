"""Data-quality audit jobs over the stored feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.panel import PANEL_KEYS, case_counts, snapshots
from cohortlens.operators.quality import (
    case_count_revisions as count_revisions,
    case_quality_by_file as quality_by_file,
    counter_regressions as regressions,
    label_vocabulary,
    late_arrivals,
    month_end_gaps as gaps,
    null_profile as profile,
    out_of_state_namesakes as namesakes,
    repeated_rows,
    snapshot_revisions as revisions,
)
from cohortlens.plans._common import persist
from cohortlens.schemas import DIMENSIONS
from cohortlens.sources.tables import read_case_reports, read_cohort_labels, read_vaccination_feed


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values of every case report column: nulls, blanks and missing-value codes."""
    return profile(read_case_reports(spark, data_dir))


def case_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation of each weekly case batch; written as the quality table."""
    return persist(spark, quality_by_file(read_case_reports(spark, data_dir)), "case_quality", data_dir)


def repeated_case_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case report rows that occur more than once, with their number of copies."""
    return repeated_rows(read_case_reports(spark, data_dir))


def out_of_state_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """County names reported both in California and in another state."""
    return namesakes(read_case_reports(spark, data_dir))


def late_case_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county and case month, reports arriving more than 60 days after the month ended."""
    return late_arrivals(read_case_reports(spark, data_dir), 60)


def case_count_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each county's monthly case count grew as weekly batches arrived."""
    return count_revisions(read_case_reports(spark, data_dir))


def month_end_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vaccination series lacking a row on a month end of the reporting calendar."""
    return gaps(read_vaccination_feed(spark, data_dir))


def counter_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a series' cumulative fully-vaccinated counter falls below its previous value."""
    return regressions(read_vaccination_feed(spark, data_dir))


def snapshot_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series days published more than once, with how many counter versions exist."""
    return revisions(read_vaccination_feed(spark, data_dir))


def label_vocabulary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort labels of both feeds per dimension, with counts, mapping and whether they meet."""
    return label_vocabulary(
        read_case_reports(spark, data_dir),
        read_vaccination_feed(spark, data_dir),
        read_cohort_labels(spark, data_dir),
        DIMENSIONS,
    )


def unmatched_panel_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case groups and snapshots that the panel join loses, so label and name mismatches can be fixed.

    One row per lost key and side ('cases' or 'snapshots'): rows is one for a
    case group and the number of snapshot rows behind a snapshot key.
    """
    counts = case_counts(read_case_reports(spark, data_dir))
    snaps = snapshots(read_vaccination_feed(spark, data_dir))
    snap_keys = snaps.groupBy(*PANEL_KEYS).agg(F.count(F.lit(1)).alias("rows"))
    ours = counts.select(F.struct(*PANEL_KEYS).alias("case_group"), *PANEL_KEYS)
    theirs = snap_keys.select(F.struct(*PANEL_KEYS, "rows").alias("snapshot"), *PANEL_KEYS)
    lost = ours.join(theirs, PANEL_KEYS, "full").where("case_group IS NULL OR snapshot IS NULL")
    group = F.struct(F.lit("cases").alias("side"), "case_group.*", F.lit(1).cast("long").alias("rows"))
    snapshot = F.struct(F.lit("snapshots").alias("side"), "snapshot.*")
    return lost.select(F.when(F.col("snapshot").isNull(), group).otherwise(snapshot).alias("key")).select("key.*")
