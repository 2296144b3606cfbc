"""Report ordering: per-group top-k previews and global positions without a single-task sort.

A global position over the whole table is computed from a range-partitioned
sort: every partition's row count is aggregated into a small table (one row
per partition, so its size is bounded by the partition count, not the data),
turned into offsets, and joined back by partition id. The sorted data is cut
from its lineage first, so both passes see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.sources.storage import cut_lineage


def top_rows_per_group(
    df: DataFrame, by: list[str], order: list[Column], n: int = 20, rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each group in the given order, numbered 1..n."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def with_global_position(df: DataFrame, order: list[Column], col: str = "position") -> DataFrame:
    """Add a 1-based position in the given total order, computed in parallel."""
    sorted_df = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row_id"),
    )
    frozen = cut_lineage(sorted_df)
    per_part = frozen.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_row_id").alias("_first_id")
    )
    offsets = per_part.select(
        "_part",
        "_first_id",
        (
            F.sum("_rows").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            )
        ).alias("_offset"),
    )
    joined = frozen.join(F.broadcast(offsets), "_part")
    position = F.coalesce(F.col("_offset"), F.lit(0)) + (F.col("_row_id") - F.col("_first_id")) + 1
    return joined.withColumn(col, position.cast("long")).drop(
        "_part", "_row_id", "_first_id", "_offset"
    )


def preview_rows(
    df: DataFrame,
    by: list[str],
    order: list[Column],
    n: int = 20,
    truncate: int = 100,
) -> DataFrame:
    """Per-group preview: the first ``n`` rows in order, text columns cut to ``truncate`` characters.

    Grouping and ordering use the full values; only the displayed text is cut.
    Without ``by`` it is a global top-n (planned as a distributed take-ordered).
    """
    if by:
        top = top_rows_per_group(df, by, order, n)
    else:
        top = df.orderBy(*order).limit(n)
    text = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    return top.select(
        *[F.substring(c, 1, truncate).alias(c) if c in text else F.col(c) for c in top.columns]
    )
