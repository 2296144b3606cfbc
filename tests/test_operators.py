"""Operators of the inventory on small invented inputs, against plain-Python results."""

from __future__ import annotations

import os
import statistics

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import ordering, panel, prepare, series, stats
from cohortlens.plans import charts as C
from cohortlens.sources.sinks import write_series
from cohortlens.sources.tables import read_case_reports, read_vaccination_feed


@pytest.fixture(scope="module")
def pairs(spark):
    # Invented (group, x, y) pairs; group c is constant in y and group d has one pair.
    rows = [
        ("a", 1.0, 2.0), ("a", 2.0, 1.0), ("a", 3.0, 5.0), ("a", 4.0, 5.0), ("a", None, 9.0),
        ("b", 1.0, 10.0), ("b", 5.0, 3.0), ("b", 2.0, 8.0),
        ("c", 1.0, 7.0), ("c", 2.0, 7.0),
        ("d", 1.0, 1.0),
    ]
    return spark.createDataFrame(rows, "g string, x double, y double")


def test_pearson_and_spearman_per_group(pairs):
    p = {r.g: r for r in stats.pearson(pairs, "x", "y", ["g"]).collect()}
    s = {r.g: r for r in stats.spearman(pairs, "x", "y", ["g"]).collect()}
    xa, ya = [1.0, 2.0, 3.0, 4.0], [2.0, 1.0, 5.0, 5.0]
    assert p["a"].pearson == pytest.approx(statistics.correlation(xa, ya), abs=1e-12)
    assert s["a"].spearman == pytest.approx(statistics.correlation(xa, ya, method="ranked"), abs=1e-12)
    assert p["a"].n == 4 and s["a"].n == 4
    xb, yb = [1.0, 5.0, 2.0], [10.0, 3.0, 8.0]
    assert p["b"].pearson == pytest.approx(statistics.correlation(xb, yb), abs=1e-12)
    for g in ("c", "d"):
        assert p[g].pearson is None and s[g].spearman is None


def test_average_rank_ties(spark):
    df = spark.createDataFrame([("k", v) for v in [10.0, 10.0, 30.0, 20.0, 10.0]], "k string, v double")
    got = sorted(r.r for r in df.select(stats.average_rank("v", ["k"]).alias("r")).collect())
    assert got == [2.0, 2.0, 2.0, 4.0, 5.0]
    with pytest.raises(ValueError):
        stats.average_rank("v", [])


def test_conform_schema(spark):
    df = spark.createDataFrame([(" alameda ", "2021-03-31", " 12.5", "x"), ("", "bad", "NA", "y")], "c string, d string, v string, k string")
    out = prepare.conform_schema(
        df,
        {
            "county": {"source": "c", "trim": True, "upper": True, "empty_as_null": True},
            "date": {"source": "d", "type": "date"},
            "value": {"source": "v", "type": "double"},
        },
    ).collect()
    assert [tuple(r) for r in out] == [("ALAMEDA", __import__("datetime").date(2021, 3, 31), 12.5), (None, None, None)]


def test_encode_bucket_and_month(spark):
    df = spark.createDataFrame([("Multiracial", "2021-03-31", 17.0), ("Asian", "2021/03/31", 18.0), (None, None, None)], "v string, d string, age double")
    enc = prepare.encode_values(df, "v", {"Multiracial": "Other Race"}).collect()
    assert [r.v for r in enc] == ["Other Race", "Asian", None]
    band = prepare.bucket_values(df, "age", [0, 18, 50, 65], ["0-17", "18-49", "50-64", "65+"], "band").collect()
    assert [r.band for r in band] == ["0-17", "18-49", None]
    month = prepare.derive_month(df, "d", "m").collect()
    assert [r.m for r in month] == ["2021-03", None, None]


def test_describe_by_is_numeric(spark):
    df = spark.createDataFrame([("x", "9"), ("x", "100"), ("x", None)], "k string, v string")
    r = stats.describe_by(df, ["v"], ["k"]).first()
    assert (r["count"], r["min"], r["max"], r["mean"]) == (2, 9.0, 100.0, 54.5)


def test_project_cohorts_and_per_dimension_panels(spark, sf001):
    cases = read_case_reports(spark, sf001)
    vacc = read_vaccination_feed(spark, sf001)
    assert panel.project_cohorts(cases).count() == 2 * cases.count()
    both = panel.build_panel(cases, vacc)
    split = panel.age_panel(cases, vacc).unionByName(panel.race_panel(cases, vacc))
    assert both.exceptAll(split).count() == 0 and split.exceptAll(both).count() == 0
    by_age = panel.case_counts_by_age(cases)
    assert by_age.agg(F.sum("cases")).first()[0] == cases.where("res_state = 'CA'").count()
    assert panel.case_counts_by_race(cases).select("dimension").distinct().collect()[0][0] == "race"


def test_monthly_points_keep_greatest_snapshot(spark):
    df = spark.createDataFrame(
        [("age_group", "X", "2021-01-01", "0-17", 3, 10.0), ("age_group", "X", "2021-01-01", "0-17", 3, 12.0),
         ("age_group", "X", "2021-02-01", "0-17", 4, None)],
        "dimension string, county string, month string, cohort string, cases long, vaccinated double",
    ).withColumn("month", F.to_date("month"))
    pts = {r.month.month: (r.cases, r.vaccinated, r.month_label, r.series_key) for r in series.monthly_points(df).collect()}
    assert pts == {1: (3, 12.0, "Jan-2021", "X_0-17"), 2: (4, None, "Feb-2021", "X_0-17")}
    lists = series.cohort_series(df).first()
    assert [p.month.month for p in lists.points] == [1, 2]


def test_preview_and_order(spark):
    df = spark.createDataFrame([("g", i, "x" * 150) for i in range(30)] + [("h", 1, "y")], "k string, v int, t string")
    top = ordering.preview_rows(df, ["k"], [F.col("v").desc()], n=20, truncate=100).collect()
    assert len(top) == 21 and max(len(r.t) for r in top) == 100
    assert sorted(r.v for r in top if r.k == "g")[0] == 10
    glob = ordering.preview_rows(df, [], [F.col("v").asc()], n=3).collect()
    assert [r.v for r in glob] == [0, 1, 1]
    months = spark.createDataFrame([("2021-01-01",), ("2021-03-01",), ("2021-02-01",)], "month string").withColumn("month", F.to_date("month"))
    assert [r.month.month for r in series.order_by_month(months).collect()] == [3, 2, 1]


def test_global_position_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v")).repartition(9)
    out = ordering.with_global_position(df, [F.col("v").asc()]).collect()
    assert sorted((r.position, r.v) for r in out) == [(i + 1, i) for i in range(5000)]


def test_write_series_round_trip(spark, scratch_dir, sf0001):
    points = C.chart_points(spark, sf0001)
    path = os.path.join(scratch_dir, "series")
    write_series(points, path)
    back = spark.read.schema(C.POINTS_SCHEMA).parquet(path).select(*C.POINT_COLUMNS)
    assert back.exceptAll(points).count() == 0 and points.exceptAll(back).count() == 0


def test_parse_measures(spark):
    df = spark.createDataFrame([("1,204", " 7", "k")], "a string, b string, c string")
    r = series.parse_measures(df, ["a", "b"]).first()
    assert (r.a, r.b, r.c) == (None, 7.0, "k")
