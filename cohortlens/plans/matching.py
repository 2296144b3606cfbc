"""Suggestions for names that find no partner in the other feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.filters import filter_state
from cohortlens.operators.quality import label_vocabulary
from cohortlens.operators.similarity import most_similar
from cohortlens.schemas import DIMENSIONS
from cohortlens.sources.storage import cut_lineage
from cohortlens.sources.tables import read_case_reports, read_cohort_labels, read_vaccination_feed


def suggest_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every county name and cohort label without a partner, the most similar name of the other feed.

    Counties are compared as written; cohort labels with what the other feed's
    labels are recoded to, so a suggestion can go into the label map as it is.
    """
    reports, feed = read_case_reports(spark, data_dir), read_vaccination_feed(spark, data_dir)
    counties = (
        filter_state(reports).select(F.lit("cases").alias("source"), F.col("res_county").alias("name"))
        .unionByName(feed.select(F.lit("vaccinations").alias("source"), F.col("county").alias("name")))
        .where("name IS NOT NULL")
        .groupBy(F.lit("county").alias("dimension"), "source", "name")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("*", F.col("name").alias("conformed"))
    )
    labels = label_vocabulary(reports, feed, read_cohort_labels(spark, data_dir), DIMENSIONS).where("label IS NOT NULL")
    names = cut_lineage(
        counties.unionByName(labels.select("dimension", "source", F.col("label").alias("name"), "rows", "conformed"))
    )
    offered = names.groupBy("dimension", "source", F.col("conformed").alias("name")).agg(F.sum("rows").alias("rows"))
    other = F.when(F.col("source") == "cases", F.lit("vaccinations")).otherwise(F.lit("cases"))
    candidates = offered.withColumn("source", other)
    partners = candidates.select("dimension", "source", F.col("name").alias("conformed"))
    lost = names.join(partners, ["dimension", "source", "conformed"], "left_anti").drop("conformed")
    return most_similar(lost, candidates, ["dimension", "source"])
