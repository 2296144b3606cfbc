"""The most similar name in another list, by shared sequences of three characters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def trigrams(name: Column) -> Column:
    """Distinct three-character sequences of a name in lower case, with a blank at each end."""
    text = F.concat(F.lit(" "), F.lower(F.trim(name)), F.lit(" "))
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - 2, F.lit(1)))
    return F.filter(F.array_distinct(F.transform(starts, lambda k: F.substring(text, k, 3))), lambda t: F.length(t) == 3)


def most_similar(names: DataFrame, candidates: DataFrame, by: list[str]) -> DataFrame:
    """For each row of ``names``, the candidate of the same ``by`` that shares most with it.

    Both tables have ``name`` and ``rows``. Adds ``suggestion`` and ``similarity``: distinct
    sequences in both names over those in either. Of equally similar candidates
    the one with more rows wins, then the first in byte order. Without a shared
    sequence the suggestion is null and the similarity 0. Names meet through the
    sequences they share; pairs without any are never formed.
    """
    keyed = names.select(*by, "name", "rows", trigrams(F.col("name")).alias("_own"))
    named = keyed.select(*by, "name", F.size("_own").alias("_size"), F.explode("_own").alias("_part"))
    offered = candidates.select(*by, F.col("name").alias("suggestion"), F.col("rows").alias("_rows"), trigrams(F.col("name")).alias("_its"))
    offered = offered.select(*by, "suggestion", "_rows", F.size("_its").alias("_its_size"), F.explode("_its").alias("_part"))
    pairs = named.join(offered, [*by, "_part"]).groupBy(*by, "name", "suggestion").agg(
        F.count(F.lit(1)).alias("_shared"), F.first("_size").alias("_size"), F.first("_its_size").alias("_its_size"), F.first("_rows").alias("_rows")
    )
    scored = pairs.withColumn("similarity", F.col("_shared") / (F.col("_size") + F.col("_its_size") - F.col("_shared")))
    best = Window.partitionBy(*by, "name").orderBy(F.desc("similarity"), F.desc("_rows"), "suggestion")
    first = scored.withColumn("_rank", F.row_number().over(best)).where("_rank = 1").select(*by, "name", "suggestion", "similarity")
    return names.join(first, [*by, "name"], "left").select(
        *by, "name", "rows", "suggestion", F.coalesce("similarity", F.lit(0.0)).alias("similarity")
    )
