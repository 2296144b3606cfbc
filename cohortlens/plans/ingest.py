"""Ingest jobs for uploaded CSV files stored as lines: parse, quarantine, check and load incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.schemas import CASE_COLUMNS
from cohortlens.sources.sinks import write_partitioned, write_table
from cohortlens.sources.storage import cut_lineage, output_dir, path_exists
from cohortlens.sources.tables import read_feed_lines
from cohortlens.sources.upload_lines import (
    UPLOAD_KINDS,
    read_csv_lines,
    split_lines,
    split_uploads,
    uploads_of_kind,
)

CASES_PREFIX = "upload_cases_"
VACCINATIONS_PREFIX = "upload_vaccinations_"


def _outcome_table(split: DataFrame, columns: list[str]) -> DataFrame:
    """Every split line with its outcome: 'parsed', 'header' or 'rejected'.

    Parsed rows carry the text columns by position; rejected lines their
    reason, field count and raw text.
    """
    ok = F.col("reason") == "ok"
    outcome = F.when(~ok, F.lit("rejected")).when(F.col("is_header"), F.lit("header")).otherwise(F.lit("parsed"))
    return split.select(
        "file_name",
        "line_no",
        *[F.col("values")[i].alias(c) for i, c in enumerate(columns)],
        "reason",
        "fields",
        F.when(~ok, F.col("line")).alias("line"),
        outcome.alias("outcome"),
    )


def _ingest(spark: SparkSession, data_dir: str, prefix: str, name: str) -> DataFrame:
    """Parse one upload kind in a single pass over the text and write every line's outcome.

    The table is partitioned by outcome, so parsed rows and quarantined lines
    come from one read; readers of the parsed rows prune to their folder.
    """
    columns = UPLOAD_KINDS[prefix]
    split = split_lines(uploads_of_kind(read_feed_lines(spark, data_dir), prefix), columns)
    table = _outcome_table(split, columns)
    path = write_table(table, output_dir(spark, f"ingest_{name}", data_dir), partition_by=["outcome"])
    # The written schema is given back to the reader, so a run with no lines still reads.
    stored = spark.read.schema(table.schema).parquet(path)
    return stored.where(F.col("outcome") == "parsed").select("file_name", "line_no", *columns)


def ingest_case_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded case lines, skip headers, quarantine malformed lines; write the parsed table."""
    return _ingest(spark, data_dir, CASES_PREFIX, "case_uploads")


def ingest_vaccination_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded vaccination lines, skip headers, quarantine malformed lines; write the parsed table."""
    return _ingest(spark, data_dir, VACCINATIONS_PREFIX, "vaccination_uploads")


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every uploaded line the ingest jobs reject (headers excluded), with the reason.

    Both upload kinds are checked in one scan of the stored lines.
    """
    split = split_uploads(read_feed_lines(spark, data_dir))
    return split.where(F.col("reason") != "ok").select("file_name", "line_no", "reason", "fields", "line")


def read_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded case files read as headerless CSV, malformed lines dropped."""
    return read_csv_lines(read_feed_lines(spark, data_dir), CASES_PREFIX)


def read_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded vaccination files read as headerless CSV, malformed lines dropped."""
    return read_csv_lines(read_feed_lines(spark, data_dir), VACCINATIONS_PREFIX)


def upload_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file: its kind, lines, headers, empty, malformed and kept lines.

    A malformed line breaks the quote rule or has a wrong number of fields; kept
    lines are those that the ingest jobs parse.
    """
    split = split_uploads(read_feed_lines(spark, data_dir))
    reason = F.col("reason")
    kind = F.when(F.col("file_name").startswith(CASES_PREFIX), "cases").otherwise("vaccinations")
    return split.groupBy("file_name", kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("is_header")).alias("headers"),
        F.count_if(reason == "empty").alias("empty"),
        F.count_if(reason.isin("quote", "field_count")).alias("malformed"),
        F.count_if((reason == "ok") & ~F.col("is_header")).alias("kept"),
    )


def _record(batch: DataFrame, ledger: str) -> None:
    """Add the files of a batch to the ledger of processed files."""
    batch.write.mode("append").parquet(ledger)


def ingest_next_files(
    spark: SparkSession, lines: DataFrame, root: str, prefix: str = CASES_PREFIX, max_files: int | None = None
) -> int:
    """One incremental run: parse the unprocessed files and record them.

    A run takes every file that has arrived since the last one, so the text is
    parsed once however many files there are; ``max_files`` makes it take only
    the first ones in file-name order. Every line's outcome is written under
    ``root/lines`` partitioned by outcome and file with dynamic partition
    overwrite, and only then is the batch added to the ledger of processed
    files. A run stopped in between is simply redone by the next
    run, overwriting the same file partitions, so every file lands exactly
    once. Returns the number of files processed.
    """
    ledger = f"{root}/processed_files"
    files = uploads_of_kind(lines, prefix).select("file_name").distinct()
    if path_exists(spark, ledger):
        files = files.join(spark.read.parquet(ledger), "file_name", "left_anti")
    if max_files is not None:
        files = files.orderBy("file_name").limit(max_files)
    # Freeze the batch so the writes and the ledger entry name the same files.
    batch = cut_lineage(files)
    n = batch.count()
    if n == 0:
        return 0
    chosen = lines.join(batch, "file_name", "left_semi")
    columns = UPLOAD_KINDS[prefix]
    split = split_lines(uploads_of_kind(chosen, prefix), columns)
    write_partitioned(_outcome_table(split, columns), f"{root}/lines", ["outcome", "file_name"])
    _record(batch, ledger)
    return n


def read_ingested(spark: SparkSession, root: str, columns: list[str] = CASE_COLUMNS) -> DataFrame:
    """Parsed rows landed so far by incremental runs under ``root``."""
    stored = spark.read.parquet(f"{root}/lines")
    return stored.where(F.col("outcome") == "parsed").select("file_name", "line_no", *columns)


def read_quarantined(spark: SparkSession, root: str) -> DataFrame:
    """Lines rejected so far by incremental runs under ``root``, with the reason."""
    stored = spark.read.parquet(f"{root}/lines")
    return stored.where(F.col("outcome") == "rejected").select("file_name", "line_no", "reason", "fields", "line")


def incremental_upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploaded case files that no earlier run has processed; return the parsed table."""
    root = output_dir(spark, "incremental_case_uploads", data_dir)
    ingest_next_files(spark, read_feed_lines(spark, data_dir), root)
    return read_ingested(spark, root, CASE_COLUMNS)
