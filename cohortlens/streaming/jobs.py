"""Streaming jobs over landing folders of Parquet files (one or more files per arriving batch).

Every job keeps its progress, and its aggregation state where it has one, in
a checkpoint folder. Output tables are merged from foreachBatch, each merge
becoming visible with one commit. A batch replayed after a stop either merges
to the same table or is recognised by its name: nothing is lost and nothing is
counted twice. Each micro-batch is held while it is merged, so that its files
and state are read once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortlens.functions import parse_month, received_day
from cohortlens.functions.calendar import days_after_month
from cohortlens.operators.panel import PANEL_KEYS, case_cohorts, cohort_panel, snapshots
from cohortlens.operators.stats import cohort_impact
from cohortlens.operators.versions import merge_latest
from cohortlens.schemas import CASE_REPORTS_SCHEMA, DIMENSIONS, STATE, VACCINATION_FEED_SCHEMA
from cohortlens.sources.snapshot_table import merge_into, read_table, replace_by_key


def _stream(spark: SparkSession, source_dir: str, schema, files_per_trigger: int | None) -> DataFrame:
    """Files under ``source_dir``, read in modification-time order (the arrival order).

    With ``files_per_trigger`` None, a micro-batch takes all files that have arrived, so the
    number of merges does not follow the number of files.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def _run(
    spark: SparkSession,
    writer,
    checkpoint: str,
    available_now: bool,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query. ``state_partitions`` sizes the state of a stateful query.

    A stateful query fixes its number of state partitions from
    spark.sql.shuffle.partitions when it first starts and keeps it in the
    checkpoint; it should follow the number of groups held, not the input
    volume. The session setting is restored once the query has started.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    if state_partitions is None:
        return writer.start()
    conf = spark.conf
    previous = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", previous)


@contextmanager
def _held(batch: DataFrame) -> Iterator[DataFrame]:
    """A micro-batch kept on the executors while it is used more than once."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("dimension", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("cohort", T.StringType()),
        T.StructField("cases", T.LongType()),
    ]
)
ARRIVALS_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("county", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


def _merge_updates(
    spark: SparkSession, path: str, keys: list[str], partition: Column
) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink: merge the groups updated in a micro-batch into a partitioned table.

    Update mode emits only the groups whose count changed, each with its new
    total; they replace the stored rows, and only the partitions they fall in
    are rewritten. A replayed batch carries the same totals, so the merge is
    idempotent.
    """
    merge = replace_by_key(keys)

    def write(batch: DataFrame, batch_id: int) -> None:
        with _held(batch) as rows:
            merge_into(spark, path, rows, merge, partition)

    return write


def stream_case_counts(
    spark: SparkSession,
    source_dir: str,
    output_path: str,
    checkpoint: str,
    files_per_trigger: int | None = 1,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep monthly case counts per (dimension, county, month, cohort) current as reports arrive.

    No watermark: a report is counted whenever it arrives, however late. The
    state holds one counter per group; each micro-batch merges the changed
    counters into the counts table, partitioned by month. Read it with
    ``read_counts``.
    """
    reports = _stream(spark, source_dir, CASE_REPORTS_SCHEMA, files_per_trigger)
    # One stateful aggregate: a stream cannot chain the batch job's two-level count.
    counts = case_cohorts(reports).groupBy(*PANEL_KEYS).agg(F.count(F.lit(1)).alias("cases"))
    sink = _merge_updates(spark, output_path, PANEL_KEYS, F.date_format("month", "yyyy-MM"))
    writer = counts.writeStream.outputMode("update").foreachBatch(sink)
    return _run(spark, writer, checkpoint, available_now, state_partitions)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """The streamed case counts table."""
    return read_table(spark, path, COUNTS_SCHEMA)


def stream_daily_arrivals(
    spark: SparkSession,
    source_dir: str,
    output_path: str,
    checkpoint: str,
    files_per_trigger: int | None = 1,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Count case reports arriving per UTC day and county, to monitor the feed.

    Changed counters are merged into a table partitioned by arrival month;
    read it with ``read_arrivals``.
    """
    reports = _stream(spark, source_dir, CASE_REPORTS_SCHEMA, files_per_trigger)
    daily = reports.groupBy(
        received_day("received_at").alias("day"), F.col("res_county").alias("county")
    ).agg(F.count(F.lit(1)).alias("rows"))
    sink = _merge_updates(spark, output_path, ["day", "county"], F.date_format("day", "yyyy-MM"))
    writer = daily.writeStream.outputMode("update").foreachBatch(sink)
    return _run(spark, writer, checkpoint, available_now, state_partitions)


def read_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """The streamed daily arrival counts table."""
    return read_table(spark, path, ARRIVALS_SCHEMA)


def on_time(reports: DataFrame, allowed_days: int = 60) -> DataFrame:
    """Reports that arrive within ``allowed_days`` after their case month, and not before it begins.

    Reports without a valid month or arrival time are left out.
    """
    month = parse_month("case_month")
    begun = received_day("received_at") >= month
    return reports.where(begun & (days_after_month("received_at", month) < allowed_days))


def stream_watermarked_case_counts(
    spark: SparkSession,
    source_dir: str,
    output_path: str,
    checkpoint: str,
    allowed_days: int = 60,
    files_per_trigger: int | None = 1,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Monthly case counts that stop accepting reports ``allowed_days`` after each month's end.

    Lateness is judged for every report by its own arrival time (``on_time``),
    so the counts do not depend on how reports are cut into files, and a
    mistyped future month closes nothing. The watermark only frees the state of
    closed months: an accepted report's month lies at most ``allowed_days`` and
    one month behind the newest accepted one. Open months are in the table with
    their count so far; read it with ``read_counts``.
    """
    reports = on_time(_stream(spark, source_dir, CASE_REPORTS_SCHEMA, files_per_trigger), allowed_days)
    counts = (
        case_cohorts(reports)
        .withColumn("month_start", F.to_timestamp("month"))
        .withWatermark("month_start", f"{allowed_days + 32} days")
        .groupBy("month_start", *PANEL_KEYS)
        .agg(F.count(F.lit(1)).alias("cases"))
        .drop("month_start")
    )
    sink = _merge_updates(spark, output_path, PANEL_KEYS, F.date_format("month", "yyyy-MM"))
    writer = counts.writeStream.outputMode("update").foreachBatch(sink)
    return _run(spark, writer, checkpoint, available_now, state_partitions)


def stream_snapshot_upsert(
    spark: SparkSession,
    source_dir: str,
    table_root: str,
    checkpoint: str,
    files_per_trigger: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Apply arriving vaccination feed rows, revisions included, to the snapshot table.

    Each micro-batch rewrites only the partitions its rows touch; a replayed
    batch merges to the same table.
    """
    feed = _stream(spark, source_dir, VACCINATION_FEED_SCHEMA, files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        with _held(batch) as rows:
            merge_into(spark, table_root, rows, merge_latest)

    return _run(spark, feed.writeStream.foreachBatch(merge), checkpoint, available_now)


INPUT_BUCKETS = 64
INPUTS_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("cohort", T.StringType()),
        T.StructField("cases", T.LongType()),
        T.StructField("vaccinated", T.DoubleType()),
    ]
)
IMPACT_SCHEMA = T.StructType(
    [
        T.StructField("dimension", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("pearson", T.DoubleType()),
        T.StructField("spearman", T.DoubleType()),
    ]
)


def _impact_inputs(cases: DataFrame, feed: DataFrame) -> DataFrame:
    """Both streams in one shape: single case reports and snapshot rows, keyed like the panel."""
    counted = case_cohorts(cases).select(
        F.lit("cases").alias("kind"),
        *PANEL_KEYS,
        F.lit(1).cast("long").alias("cases"),
        F.lit(None).cast("double").alias("vaccinated"),
    )
    snaps = snapshots(feed).select(
        F.lit("snapshots").alias("kind"), *PANEL_KEYS, F.lit(None).cast("long").alias("cases"), "vaccinated"
    )
    return counted.unionByName(snaps).where(F.col("county").isNotNull())


def _add_inputs(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Add new case reports to the stored counts, and new snapshot rows to the stored ones."""
    return _summed_inputs(current.unionByName(incoming))


def _summed_inputs(rows: DataFrame) -> DataFrame:
    """Case counts of the same group in one row; equal snapshot rows stay apart, each being a panel row."""
    others = [c for c in rows.columns if c != "cases"]
    summed = rows.groupBy(*others).agg(F.sum("cases").alias("cases"), F.count(F.lit(1)).cast("int").alias("_rows"))
    copies = F.when(F.col("kind") == "snapshots", F.col("_rows")).otherwise(1)
    return summed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies))).select(*rows.columns)


def stream_impact_refresh(
    spark: SparkSession,
    cases_dir: str,
    feed_dir: str,
    root: str,
    checkpoint: str,
    files_per_trigger: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the impact table current as case reports and vaccination rows arrive.

    Each micro-batch is added to the stored case counts and snapshot rows of its
    counties, under a name by which a replay is recognised. The impact of those
    counties alone is then recomputed and replaced.
    """
    cases = _stream(spark, cases_dir, CASE_REPORTS_SCHEMA, files_per_trigger)
    feed = _stream(spark, feed_dir, VACCINATION_FEED_SCHEMA, files_per_trigger)
    inputs = _impact_inputs(cases, feed)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        with _held(_summed_inputs(batch)) as rows:
            name = f"{checkpoint}#{batch_id}"
            buckets = merge_into(spark, f"{root}/inputs", rows, _add_inputs, _county_bucket(), name)
            if buckets:
                refresh_counties(spark, root, rows.select("county").distinct(), buckets)

    return _run(spark, inputs.writeStream.foreachBatch(refresh), checkpoint, available_now)


def _county_bucket() -> Column:
    """Partition of the stored inputs, so that their files do not grow in number with the counties."""
    return F.pmod(F.xxhash64("county"), F.lit(INPUT_BUCKETS))


def refresh_counties(spark: SparkSession, root: str, counties: DataFrame, buckets: list[str | None] | None = None) -> None:
    """Recompute the impact of the given counties from their stored inputs and replace it.

    ``buckets`` names the partitions of the inputs that hold them, if known.
    """
    stored = read_table(spark, f"{root}/inputs", INPUTS_SCHEMA, buckets).join(counties, "county", "left_semi")
    counts = stored.where("kind = 'cases'").select(*PANEL_KEYS, "cases")
    snaps = stored.where("kind = 'snapshots'").select(*PANEL_KEYS, "vaccinated", F.lit(None).cast("date").alias("date"))
    impact = cohort_impact(cohort_panel(counts, snaps)).select(*IMPACT_SCHEMA.fieldNames())
    with _held(impact) as rows:
        merge = replace_by_key(["dimension", "county"])
        merge_into(spark, f"{root}/impact", rows, merge, F.col("county"), small_partitions=True)


def read_impact(spark: SparkSession, root: str) -> DataFrame:
    """The streamed impact table: one row per (dimension, county)."""
    return read_table(spark, f"{root}/impact", IMPACT_SCHEMA)
