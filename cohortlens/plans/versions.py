"""Snapshot versioning jobs: merge the feed into a current table, and reconstruct past states."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.versions import as_of, merge_latest
from cohortlens.schemas import VACCINATION_FEED_SCHEMA
from cohortlens.sources.snapshot_table import merge_into, read_table
from cohortlens.sources.storage import output_dir
from cohortlens.sources.tables import read_vaccination_feed


def upsert_feed(spark: SparkSession, table_path: str, incoming: DataFrame) -> DataFrame:
    """Merge incoming feed rows into the snapshot table at ``table_path`` and return the table."""
    merge_into(spark, table_path, incoming, merge_latest)
    return read_table(spark, table_path, VACCINATION_FEED_SCHEMA)


def snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole vaccination feed into the persisted current snapshot table."""
    path = output_dir(spark, "current_snapshots", data_dir)
    return upsert_feed(spark, path, read_vaccination_feed(spark, data_dir))


def snapshots_as_of(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.datetime = dt.datetime(2021, 6, 30, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """The vaccination feed as known at ``cutoff`` (default 2021-06-30 00:00 UTC)."""
    return as_of(read_vaccination_feed(spark, data_dir), cutoff)
