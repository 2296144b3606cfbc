"""Tail probabilities of Student's t distribution as native column expressions.

The two-sided p-value of a correlation r over n pairs is

    P(|T| > |t|) = I_x(df/2, 1/2),  x = df / (df + t^2) = 1 - r^2,  df = n - 2,

with I the regularised incomplete beta function. It is evaluated with the
power series of I_x(a, b) (every term positive, so small p-values keep full
relative precision) and the symmetry I_x(a, b) = 1 - I_{1-x}(b, a) where
that converges faster. The series runs in Spark's higher-order `aggregate`,
and log-gamma is the Lanczos approximation, so no Python is involved.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions._cols import as_col

# Lanczos approximation of the gamma function, g = 7, nine coefficients.
_LANCZOS_G = 7.0
_LANCZOS = [
    0.99999999999980993,
    676.5203681218851,
    -1259.1392167224028,
    771.32342877765313,
    -176.61502916214059,
    12.507343278686905,
    -0.13857109526572012,
    9.9843695780195716e-6,
    1.5056327351493116e-7,
]


def log_gamma(z: Column) -> Column:
    """ln Gamma(z) for z >= 1/2 (Lanczos, relative error about 1e-15)."""
    zm = z - F.lit(1.0)
    series = F.lit(_LANCZOS[0])
    for i, c in enumerate(_LANCZOS[1:], start=1):
        series = series + F.lit(c) / (zm + F.lit(float(i)))
    t = zm + F.lit(_LANCZOS_G + 0.5)
    return F.lit(0.5 * math.log(2 * math.pi)) + (zm + F.lit(0.5)) * F.log(t) - t + F.log(series)


_EPS = 1e-17


def beta_half_parameters(a: Column, x: Column) -> Column:
    """Parameters of the power series that evaluates I_x(a, 1/2), as one struct.

    Below x = (a+1)/(a+5/2) the series of I_x(a, 1/2) is summed directly;
    above it, the series of I_{1-x}(1/2, a) and the symmetry. Both share
    B(a, 1/2). ``terms`` bounds the geometric tail of the series below 1e-17
    relative to its sum, from the largest ratio of consecutive terms.
    """
    half = F.lit(0.5)
    direct = x < (a + F.lit(1.0)) / (a + F.lit(2.5))
    y = F.when(direct, x).otherwise(F.lit(1.0) - x)
    first = F.when(direct, a).otherwise(half)
    second = F.when(direct, half).otherwise(a)
    ratio = F.when(direct, y).otherwise(F.greatest(y, (a + half) / F.lit(1.5) * y))
    terms = F.ceil((F.lit(math.log(_EPS)) + F.log1p(-ratio)) / F.log(ratio)) + F.lit(2)
    return F.struct(
        direct.alias("direct"),
        first.alias("a"),
        second.alias("b"),
        y.alias("y"),
        (log_gamma(a) + F.lit(0.5 * math.log(math.pi)) - log_gamma(a + half)).alias("log_beta"),
        F.greatest(F.lit(1), terms.cast("int")).alias("terms"),
    )


def beta_half_from_parameters(params: Column) -> Column:
    """I_x(a, 1/2) from ``beta_half_parameters``: y^a (1-y)^b / (a B) * sum_k (a+b)_k / (a+1)_k y^k."""
    a, b, y = params["a"], params["b"], params["y"]
    log_front = a * F.log(y) + b * F.log1p(-y) - F.log(a) - params["log_beta"]
    summed = F.aggregate(
        F.sequence(F.lit(0), params["terms"] - F.lit(1)),
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total")),
        lambda acc, k: F.struct(
            (acc["term"] * (a + b + k) / (a + F.lit(1.0) + k) * y).alias("term"),
            (acc["total"] + acc["term"]).alias("total"),
        ),
        lambda acc: acc["total"],
    )
    s = F.exp(log_front) * summed
    return F.when(params["direct"], s).otherwise(F.lit(1.0) - s)


def with_correlation_p_value(df: DataFrame, r: str, n: str, out: str) -> DataFrame:
    """Add the two-sided Student-t p-value of correlation ``r`` over ``n`` pairs as ``out``.

    t = r * sqrt((n - 2) / (1 - r^2)) with n - 2 degrees of freedom; 0 when
    |r| = 1; null when r is null or n < 3. The series parameters are
    materialised in a column first, so the summing lambda reads plain fields.
    """
    rc, nc = F.col(r), F.col(n)
    r2 = F.least(rc * rc, F.lit(1.0))
    defined = rc.isNotNull() & (nc >= 3) & (r2 > F.lit(0.0)) & (r2 < F.lit(1.0))
    a = (nc.cast("double") - F.lit(2.0)) / F.lit(2.0)
    params = f"_{out}_series"
    staged = df.withColumn(params, F.when(defined, beta_half_parameters(a, F.lit(1.0) - r2)))
    p = F.greatest(F.lit(0.0), F.least(F.lit(1.0), beta_half_from_parameters(F.col(params))))
    value = (
        F.when(rc.isNull() | (nc < 3), F.lit(None).cast("double"))
        .when(r2 >= F.lit(1.0), F.lit(0.0))
        .when(r2 <= F.lit(0.0), F.lit(1.0))
        .otherwise(p)
    )
    return staged.withColumn(out, value).drop(params)
