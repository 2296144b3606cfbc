"""Persisted tables merged by partition, one partition per month (or other value) of the rows.

A merge reads the partitions its incoming rows fall in, merges old and new rows
and writes the result into a new version folder. One row appended to the
table's commits then makes that version the newest of those partitions. A merge
that stops before its commit therefore changes nothing, and readers never see
half of one. The cost of a merge follows the size of the batch, not of the table.

Commits are small: each names a version and the partitions that it holds.
Replaced versions stay on disk, so readers that started earlier can finish.
A table takes one writer at a time.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.sources.sinks import write_partitioned
from cohortlens.sources.storage import path_exists

PARTITION = "partition_value"
_VERSION = "version"
_FILES_PER_TASK = 32
_COMMITS = "number long, version string, source string, partitions array<string>"


def date_month(date_col: str = "administered_date") -> Column:
    """Partition value: the first seven characters of the published date text ('2021-03')."""
    return F.substring(F.col(date_col), 1, 7)


def replace_by_key(keys: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A merge in which an incoming row replaces the stored row of the same key (nulls equal)."""

    def merge(current: DataFrame, incoming: DataFrame) -> DataFrame:
        rows = current.withColumn("_incoming", F.lit(0)).unionByName(incoming.withColumn("_incoming", F.lit(1)))
        w = Window.partitionBy(*keys).orderBy(F.col("_incoming").desc())
        return rows.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick", "_incoming")

    return merge


def _commits(spark: SparkSession, path: str) -> DataFrame | None:
    folder = f"{path}/commits"
    return spark.read.schema(_COMMITS).parquet(folder) if path_exists(spark, folder) else None


def _commit(spark: SparkSession, path: str, version: str, source: str | None, partitions: list[str | None]) -> None:
    """Make a written version the newest one of its partitions, by appending one row in one file."""
    commits = _commits(spark, path)
    last = commits.agg(F.max("number")).first()[0] if commits is not None else None
    row = spark.createDataFrame([((last or 0) + 1, version, source, partitions)], _COMMITS).coalesce(1)
    row.write.mode("append").parquet(f"{path}/commits")


def _is_any(col: str, values: list[str | None]) -> Column:
    """Null-safe membership in a list of literals, which prunes partition folders."""
    named = F.col(col).isin([v for v in values if v is not None])
    return named | F.col(col).isNull() if None in values else named


def _stored(spark: SparkSession, path: str, schema: T.StructType, partitions: list[str | None] | None) -> DataFrame:
    """Rows of the newest committed version of every partition, or of the given ones."""
    newest = defaultdict(list)
    commits = _commits(spark, path)
    if commits is not None:
        held = commits.select("number", _VERSION, F.explode("partitions").alias("value"))
        if partitions is not None:
            held = held.where(_is_any("value", partitions))
        for row in held.groupBy("value").agg(F.max_by(_VERSION, "number").alias(_VERSION)).collect():
            newest[row[_VERSION]].append(row["value"])
    full = T.StructType([f for f in schema.fields if f.name != PARTITION])
    full = full.add(_VERSION, "string").add(PARTITION, "string")
    if not newest:
        return spark.createDataFrame([], full).drop(_VERSION)
    rows = f"{path}/rows"
    live = reduce(or_, [(F.col(_VERSION) == v) & _is_any(PARTITION, values) for v, values in newest.items()])
    folders = [f"{rows}/{_VERSION}={v}" for v in newest]
    return spark.read.schema(full).option("basePath", rows).parquet(*folders).where(live).drop(_VERSION)


def read_table(
    spark: SparkSession, path: str, schema: T.StructType, partitions: list[str | None] | None = None
) -> DataFrame:
    """The current table with its declared columns, or only the given partitions of it.

    A table that nothing was merged into yet is empty.
    """
    return _stored(spark, path, schema, partitions).select(*schema.fieldNames())


def merge_into(
    spark: SparkSession,
    path: str,
    incoming: DataFrame,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    partition: Column | None = None,
    source: str | None = None,
    small_partitions: bool = False,
) -> list[str | None]:
    """Merge ``incoming`` rows into the table at ``path`` with ``merge(current_rows, incoming)``.

    ``source`` names the batch the rows come from; a batch that was committed
    before is not merged again. A merge that gives the same table when repeated
    needs no name. ``small_partitions`` tells that each partition has few rows, so
    that tasks share the files by number and not by size. Returns the partition
    values of the incoming rows, a null or empty value being null.
    """
    value = date_month() if partition is None else partition
    rows = incoming.withColumn(PARTITION, F.nullif(value.cast("string"), F.lit("")))
    touched = [r[0] for r in rows.select(PARTITION).distinct().collect()]
    commits = _commits(spark, path) if source is not None else None
    if not touched or (commits is not None and not commits.where(F.col("source") == source).isEmpty()):
        return touched
    merged = merge(_stored(spark, path, rows.schema, touched).select(*rows.columns), rows)
    version = uuid.uuid4().hex
    tasks = -(-len(touched) // _FILES_PER_TASK) if small_partitions else None
    write_partitioned(merged, f"{path}/rows/{_VERSION}={version}", [PARTITION], tasks=tasks)
    _commit(spark, path, version, source, touched)
    return touched
