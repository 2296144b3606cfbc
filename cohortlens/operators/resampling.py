"""Approximate and resampling statistics of the panel, per (dimension, county).

* Sketch ranks: each group's values are summarised by a mergeable quantile
  sketch of fixed size and every value's rank is read off its quantiles, so no
  task ever sorts or holds a whole group.
* Permutation test: the y values of a group are permuted B times by sorting
  them on a seeded hash of (permutation, position). The hash makes every
  permutation reproducible, so a retried task recomputes the same result. The
  arithmetic runs in Spark's higher-order functions, one row per group and
  chunk of permutations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import correlation
from cohortlens.operators.stats import IMPACT_KEYS, running_cases, running_cases_in_ranges
from cohortlens.functions.stats import average_rank


def _count_below(points: Column, size: int, value: Column, or_equal: bool) -> Column:
    """How many of ``size`` ascending points lie below the value (or equal it), by bisection."""
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(size.bit_length()))])

    def forward(at: Column, step: Column) -> Column:
        point = F.get(points, at + step - 1)  # null beyond the end
        return F.when(point <= value if or_equal else point < value, at + step).otherwise(at)

    return F.aggregate(steps, F.lit(0), forward)


def _rank_share(points: Column, size: int, value: Column) -> Column:
    """Average rank of a value by its group's size, read from evenly spaced quantiles."""
    return (_count_below(points, size, value, False) + _count_below(points, size, value, True)) / F.lit(2.0 * size)


def rank_share_error(sketch_size: int, quantiles: int) -> float:
    """How far a rank read from a sketch may be off, as a share of the group (with 99% confidence).

    The first part is the published error of KLL sketches, the second the spacing of the quantiles.
    """
    return 2.296 / sketch_size**0.9021 + 0.5 / quantiles


def approx_rank_correlation(
    panel: DataFrame, quantiles: int = 1000, sketch_size: int = 4096, by: list[str] | None = None
) -> DataFrame:
    """Spearman coefficient per group with ranks read from quantile sketches instead of sorts.

    ``max_error`` bounds the distance to the exact coefficient: seen as vectors, ranks that are
    each off by at most e turn by at most asin(e / their standard deviation). The coefficient is
    null for fewer than two rows or without variance; groups without any measure have no row.
    """
    keys = list(by or IMPACT_KEYS)
    xy = running_cases_in_ranges(panel, keys).select(
        *keys, F.col("running_cases").cast("double").alias("x"), F.col("vaccinated").alias("y")
    )
    shares = F.array(*[F.lit((i + 0.5) / quantiles) for i in range(quantiles)])
    sketches = xy.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.kll_sketch_agg_double("x", sketch_size).alias("sx"),
        F.kll_sketch_agg_double("y", sketch_size).alias("sy"),
    )
    points = sketches.select(
        *[F.col(k).alias(f"_of_{k}") for k in keys],
        "n",
        F.kll_sketch_get_quantile_double("sx", shares).alias("qx"),
        F.kll_sketch_get_quantile_double("sy", shares).alias("qy"),
    )
    ranked = xy.join(points, [xy[k].eqNullSafe(points[f"_of_{k}"]) for k in keys]).select(
        *keys,
        "n",
        _rank_share(F.col("qx"), quantiles, F.col("x")).alias("rx"),
        _rank_share(F.col("qy"), quantiles, F.col("y")).alias("ry"),
    )
    error = F.lit(rank_share_error(sketch_size, quantiles))

    def turn(ranks: str) -> Column:
        return F.asin(F.least(F.lit(1.0), F.try_divide(error, F.stddev_pop(ranks))))

    spearman = correlation("rx", "ry")
    return ranked.groupBy(*keys).agg(
        F.first("n").alias("n"),
        spearman.alias("spearman"),
        F.when(spearman.isNotNull(), F.least(F.lit(2.0), turn("rx") + turn("ry"))).alias("max_error"),
    )


def _centered_dot(xs: Column, ys: Column) -> Column:
    return F.aggregate(F.zip_with(xs, ys, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)


def _permuted(ys: Column, perm: Column, seed: int) -> Column:
    keyed = F.transform(ys, lambda y, i: F.struct(F.xxhash64(F.lit(seed), perm, i).alias("k"), y.alias("y")))
    return F.transform(F.array_sort(keyed), lambda e: e["y"])


def _extremes(xs: Column, ys: Column, first: Column, last: Column, seed: int) -> Column:
    """How many permutations numbered first..last reach the observed |cross product|."""
    observed = F.abs(_centered_dot(xs, ys))
    stats = F.transform(
        F.sequence(first, last), lambda b: F.abs(_centered_dot(xs, _permuted(ys, b, seed)))
    )
    return F.size(F.filter(stats, lambda s: s >= observed * F.lit(1 - 1e-12)))


def permutation_test(
    panel: DataFrame,
    permutations: int = 999,
    seed: int = 20210101,
    by: list[str] | None = None,
    chunk_size: int = 50,
) -> DataFrame:
    """Permutation p-values of each group's Pearson and Spearman coefficients.

    Vaccinations (or their ranks) are shuffled against the running case totals
    (or their ranks); p = (1 + #{|r_perm| >= |r_obs|}) / (B + 1). Means and
    variances are invariant under permutation, so each permutation needs only
    the centred cross product. Groups with an undefined coefficient get null.

    The B permutations of a group are cut into chunks of ``chunk_size``; chunk
    rows are spread over the cluster by an explicit repartition, so a group's
    permutations run on many cores, and the extreme counts are summed back
    per group. Permutation b is the same whichever chunk computes it.
    """
    keys = list(by or IMPACT_KEYS)
    xy = running_cases(panel, keys).select(
        *keys, "position", F.col("running_cases").cast("double").alias("x"), F.col("vaccinated").alias("y")
    )
    ranked = xy.withColumn("rx", average_rank("x", keys)).withColumn("ry", average_rank("y", keys))
    grouped = ranked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        correlation("x", "y").alias("pearson"),
        correlation("rx", "ry").alias("spearman"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.avg("rx").alias("mrx"),
        F.avg("ry").alias("mry"),
        F.array_sort(F.collect_list(F.struct("position", "x", "y", "rx", "ry"))).alias("pts"),
    )
    chunks = -(-permutations // chunk_size)
    spread = grouped.select("*", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk")).repartition(
        grouped.sparkSession.sparkContext.defaultParallelism, *keys, "chunk"
    )

    def centred(field: str, mean: str) -> Column:
        return F.transform(F.col("pts"), lambda p: p[field] - F.col(mean))

    first = F.col("chunk") * chunk_size + 1
    last = F.least(first + chunk_size - 1, F.lit(permutations))
    counted = spread.select(
        *keys,
        "n",
        "pearson",
        "spearman",
        F.when(F.col("pearson").isNotNull(), _extremes(centred("x", "mx"), centred("y", "my"), first, last, seed)).alias(
            "e_pearson"
        ),
        F.when(
            F.col("spearman").isNotNull(), _extremes(centred("rx", "mrx"), centred("ry", "mry"), first, last, seed + 1)
        ).alias("e_spearman"),
    )
    total = F.lit(permutations + 1.0)
    return counted.groupBy(*keys).agg(
        F.first("n").alias("n"),
        F.first("pearson").alias("pearson"),
        F.first("spearman").alias("spearman"),
        ((F.sum("e_pearson") + 1) / total).alias("p_pearson"),
        ((F.sum("e_spearman") + 1) / total).alias("p_spearman"),
        F.lit(permutations).alias("permutations"),
    )
