"""Case counts filled in where cohorts are unknown, or reports still on their way."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import parse_month
from cohortlens.operators.filters import filter_state
from cohortlens.operators.nowcast import completion_factors, with_estimates
from cohortlens.operators.panel import PANEL_KEYS
from cohortlens.operators.prepare import broadcast_if_small
from cohortlens.operators.unknowns import share_unknown
from cohortlens.plans._common import persist
from cohortlens.plans.conformed import conformed_case_counts
from cohortlens.schemas import DIMENSIONS
from cohortlens.sources.storage import cut_lineage
from cohortlens.sources.tables import read_case_reports, read_cohort_labels

CUTOFF = datetime(2022, 1, 1, tzinfo=timezone.utc)
FIRST_MONTH, LAST_MONTH = date(2020, 7, 1), date(2021, 12, 1)


def impute_missing_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly case counts with unknown age groups and races shared among the known ones."""
    labels = broadcast_if_small(read_cohort_labels(spark, data_dir))
    counts = conformed_case_counts(read_case_reports(spark, data_dir), labels, labels_checked=True)
    filled = share_unknown(counts, ["dimension", "county", "month"])
    return persist(spark, filled.select(*PANEL_KEYS, "reported", "imputed", "cases"), "filled_case_counts", data_dir)


def nowcast_case_counts(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    first_month: date = FIRST_MONTH,
    last_month: date = LAST_MONTH,
) -> DataFrame:
    """Write what monthly case counts known at the cutoff will reach once late reports are in.

    Reports are first counted by raw texts and delay; both the growth factors
    and the counts come from that table, so the reports are read once.
    """
    month = parse_month("case_month")
    late = 12 * (F.year("received_at") - F.year(month)) + F.month("received_at") - F.month(month)
    # F.year and F.month read the session's time zone; arrivals are judged in UTC
    utc = filter_state(read_case_reports(spark, data_dir)).where(F.col("received_at") < F.lit(cutoff)).withColumn(
        "received_at", F.to_utc_timestamp("received_at", F.current_timezone())
    )
    counted = cut_lineage(
        utc.groupBy(F.col("res_county").alias("county"), month.alias("month"), *DIMENSIONS, F.greatest(late, F.lit(0)).alias("delay"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("month").between(F.lit(first_month), F.lit(last_month)))
    )
    n_months = 12 * (last_month.year - first_month.year) + last_month.month - first_month.month
    delays = counted.groupBy("month", "delay").agg(F.sum("n").alias("n"))
    factors = completion_factors(delays, last_month, n_months)
    long = counted.unpivot(["county", "month", "n"], list(DIMENSIONS), "dimension", "cohort")
    counts = long.groupBy(*PANEL_KEYS).agg(F.sum("n").alias("reported"))
    return persist(spark, with_estimates(counts, factors, last_month), "estimated_case_counts", data_dir)
