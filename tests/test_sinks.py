"""Partitioned writes: skewed partition values are split over tasks, and every row round-trips."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cohortlens.sources.sinks import write_partitioned


def test_hot_partition_value_is_written_by_several_tasks(spark, scratch_dir):
    # Made-up rows: value 'hot' holds 80 % of them, 40 small values share the rest.
    rows = spark.range(0, 400_000).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise((F.col("id") % 200).cast("string")).alias("k"),
        F.sha2(F.col("id").cast("string"), 256).alias("v"),
    )
    path = os.path.join(scratch_dir, "skewed")
    previous = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        write_partitioned(rows, path, ["k"], replace_all=True)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", previous)
    files = {
        d: len([f for f in os.listdir(os.path.join(path, d)) if f.endswith(".parquet")])
        for d in os.listdir(path)
        if d.startswith("k=")
    }
    assert files["k=hot"] > 1
    assert len(files) == 41
    back = spark.read.parquet(path)
    assert back.count() == 400_000
    assert back.select("v").distinct().count() == 400_000
