"""Chart jobs against independent SQL, stacked-bar golden values and partition round trips."""

from __future__ import annotations

import os

import pytest
from oracle import assert_same_rows, duck
from pyspark.sql import functions as F

from cohortlens.operators.series import cube_segments, flatten_cubes, monthly_points
from cohortlens.plans import charts as C
from cohortlens.plans import charts_sql as S
from cohortlens.schemas import CHART_CUBES_SCHEMA
from cohortlens.sources.sinks import read_partitioned, write_partitioned


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize(
    "job, sql",
    [
        (C.cohort_line_charts, S.LINE_CHART_POINTS_SQL),
        (C.cohort_series_lists, S.SERIES_LISTS_SQL),
        (C.chart_matrix, S.COHORT_MATRIX_SQL),
        (C.stack_segments_of_panel, S.PANEL_STACK_SEGMENTS_SQL),
        (C.preview_rows, S.PREVIEW_ROWS_SQL),
        (C.panel_in_month_order, S.PANEL_IN_MONTH_ORDER_SQL),
        (C.flatten_chart_cubes, S.FLATTEN_CUBES_SQL),
        (C.stacked_bar_chart_data, S.STACKED_BAR_SQL),
        (C.chart_cube_matrix, S.CUBE_MONTH_MATRIX_SQL),
        (C.rewrite_county_series, S.LINE_CHART_POINTS_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
def test_job_matches_sql(spark, sf001, con, job, sql):
    assert_same_rows(job(spark, sf001), con, sql, digits=7)


def _small_cube(spark):
    # Invented counts; "007" carries leading zeros.
    cube = {
        "Covid": {"Feb 2021": {"young": "10", "old": "20"}},
        "Vaccine": {"Feb 2021": {"young": "007", "middle": "30", "old": "5"}, "Apr 2021": {"old": "1"}},
    }
    return spark.createDataFrame([(1, "small", None, cube)], CHART_CUBES_SCHEMA)


def test_stacked_bar_segments(spark):
    cells = flatten_cubes(_small_cube(spark))
    assert cells.count() == 6
    got = {
        (r.measure, r.month, r.cohort): (r.lower, r.upper, r.stack_total) for r in cube_segments(cells).collect()
    }
    assert got == {
        ("Covid", "Feb 2021", "old"): (0, 20, 30),
        ("Covid", "Feb 2021", "young"): (20, 30, 30),
        ("Vaccine", "Feb 2021", "middle"): (0, 30, 42),
        ("Vaccine", "Feb 2021", "old"): (30, 35, 42),
        ("Vaccine", "Feb 2021", "young"): (35, 42, 42),
        ("Vaccine", "Apr 2021", "old"): (0, 1, 1),
    }


def test_null_and_junk_cells(spark):
    cube = {"Covid": {"Jan": {"a": None, "b": "1,204", "c": " 12", "d": "NA", "e": ""}}}
    cells = flatten_cubes(spark.createDataFrame([(2, "t", None, cube)], CHART_CUBES_SCHEMA))
    seg = {r.cohort: (r.value, r.lower, r.upper, r.stack_total) for r in cube_segments(cells).collect()}
    assert seg == {
        "a": (None, 0, 0, 12),
        "b": (None, 0, 0, 12),
        "c": (12, 0, 12, 12),
        "d": (None, 12, 12, 12),
        "e": (None, 12, 12, 12),
    }


def test_partition_labels_round_trip_and_rewrite_is_local(spark, scratch_dir):
    # Invented labels with a slash, an underscore, blanks and an apostrophe.
    panel = spark.createDataFrame(
        [
            ("race", "X_Y", "2021-01-01", "A/B", 3, 10.0),
            ("race", "O'BRIEN", "2021-01-01", "C D", 4, 11.0),
            ("race", "O'BRIEN", "2021-01-01", "C D", 4, 12.0),
        ],
        "dimension string, county string, month string, cohort string, cases long, vaccinated double",
    ).withColumn("month", F.to_date("month"))
    points = monthly_points(panel)
    path = os.path.join(scratch_dir, "series")
    write_partitioned(points, path, C.SERIES_PARTITIONS, replace_all=True)
    back = read_partitioned(spark, path, C.POINTS_SCHEMA).select(*C.POINT_COLUMNS)
    assert sorted(back.collect()) == sorted(points.collect())
    assert {r.vaccinated for r in back.where("county = \"O'BRIEN\"").collect()} == {12.0}

    def stamps():
        out = {}
        for root, _, files in os.walk(path):
            for f in files:
                if f.endswith(".parquet"):
                    out[os.path.join(root, f)] = os.stat(os.path.join(root, f)).st_mtime_ns
        return out

    before = stamps()
    write_partitioned(points.where("county = 'X_Y'").withColumn("cases", F.lit(9).cast("long")), path, C.SERIES_PARTITIONS)
    after = stamps()
    untouched = {k: v for k, v in before.items() if "county=X_Y" not in k}
    assert all(after.get(k) == v for k, v in untouched.items())
    back = read_partitioned(spark, path, C.POINTS_SCHEMA)
    assert {r.county: r.cases for r in back.collect()} == {"X_Y": 9, "O'BRIEN": 4}
