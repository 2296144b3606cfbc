"""How published coefficients change from one release to the next, and which feed changed them."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.panel import PANEL_KEYS, case_counts, snapshots
from cohortlens.operators.stats import IMPACT_KEYS, cohort_impact
from cohortlens.sources.tables import read_case_reports, read_vaccination_feed

LAST_RELEASE = datetime(2022, 1, 1, tzinfo=timezone.utc)


def impact_release_changes(spark: SparkSession, data_dir: str, last_release: datetime = LAST_RELEASE) -> DataFrame:
    """Coefficients from the rows of the last release, with new case reports, and with all rows.

    The three panels differ only in which counts and snapshots they use, so both
    feeds are joined once and each panel row goes to the releases that have it.
    """
    old = F.col("received_at") < F.lit(last_release)
    reports, feed = read_case_reports(spark, data_dir), read_vaccination_feed(spark, data_dir)
    parts = case_counts(reports.where(old)).withColumn("old", F.lit(True)).unionByName(
        case_counts(reports.where(~old)).withColumn("old", F.lit(False))
    )
    counts = parts.groupBy(*PANEL_KEYS).agg(F.sum(F.when(F.col("old"), F.col("cases"))).alias("before"), F.sum("cases").alias("after"))
    published = snapshots(feed.where(old)).withColumn("known", F.lit(True)).unionByName(
        snapshots(feed.where(~old)).withColumn("known", F.lit(False))
    )
    joined = counts.join(published.drop("date"), PANEL_KEYS)

    def release(name: str, cases: str, holds: Column) -> Column:
        return F.when(holds, F.struct(F.lit(name).alias("release"), F.col(cases).alias("cases")))

    known = F.col("known")
    releases = F.array_compact(
        F.array(
            release("before", "before", known & F.col("before").isNotNull()),
            release("cases", "after", known),
            release("after", "after", F.lit(True)),
        )
    )
    panels = joined.select(*PANEL_KEYS, "vaccinated", F.explode(releases).alias("r")).select(*PANEL_KEYS, "vaccinated", "r.*")
    impact = cohort_impact(panels, by=["release", *IMPACT_KEYS])
    measures = ["n", "pearson", "spearman"]
    columns = [
        F.max(F.when(F.col("release") == name, F.col(m))).alias(f"{m}_{name}") for m in measures for name in ("before", "cases", "after")
    ]
    return impact.groupBy(*IMPACT_KEYS).agg(*columns)
