"""Preprocessing, audit and versioning jobs against independent SQL, plus edge cases."""

from __future__ import annotations

import pytest
from oracle import assert_same_rows, duck
from pyspark.sql import functions as F

from cohortlens.functions import parse_decimal, parse_month
from cohortlens.operators import quality
from cohortlens.operators.prepare import bucket_ages, fill_nulls
from cohortlens.operators.versions import latest_per_key, merge_latest
from cohortlens.plans import audits as A
from cohortlens.plans import audits_sql as AS
from cohortlens.plans import conformed as CF
from cohortlens.plans import preprocess as P
from cohortlens.plans import preprocess_sql as PS
from cohortlens.plans import versions as V
from cohortlens.schemas import CASE_REPORTS_SCHEMA, VACCINATION_FEED_SCHEMA
from cohortlens.sources.tables import read_vaccination_feed


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize(
    "job, sql",
    [
        (P.case_reports_of_counties, PS.FILTER_COUNTIES_SQL),
        (P.fill_missing_labels, PS.FILL_MISSING_LABELS_SQL),
        (P.fill_race_by_group_mode, PS.FILL_RACE_BY_GROUP_MODE_SQL),
        (P.drop_incomplete_cases, PS.DROP_INCOMPLETE_CASES_SQL),
        (P.conform_vaccination_schema, PS.CONFORM_VACCINATION_SCHEMA_SQL),
        (P.vaccination_months, PS.EXTRACT_MONTH_SQL),
        (P.encode_cohort_labels, PS.ENCODE_COHORT_LABELS_SQL),
        (P.bucket_case_ages, PS.BUCKET_AGES_SQL),
        (P.parse_vaccination_counters, PS.PARSE_VACCINATION_COUNTERS_SQL),
        (A.null_profile, AS.NULL_PROFILE_SQL),
        (A.case_quality_by_file, AS.CASE_QUALITY_BY_FILE_SQL),
        (A.repeated_case_rows, AS.REPEATED_CASE_ROWS_SQL),
        (A.out_of_state_namesakes, AS.OUT_OF_STATE_NAMESAKES_SQL),
        (A.late_case_arrivals, AS.LATE_CASE_ARRIVALS_SQL),
        (A.case_count_revisions, AS.CASE_COUNT_REVISIONS_SQL),
        (A.month_end_gaps, AS.MONTH_END_GAPS_SQL),
        (A.counter_regressions, AS.COUNTER_REGRESSIONS_SQL),
        (A.snapshot_revisions, AS.SNAPSHOT_REVISIONS_SQL),
        (A.label_vocabulary_audit, AS.LABEL_VOCABULARY_AUDIT_SQL),
        (A.unmatched_panel_keys, AS.UNMATCHED_PANEL_KEYS_SQL),
        (V.snapshot_upsert, AS.SNAPSHOT_UPSERT_SQL),
        (V.snapshots_as_of, AS.SNAPSHOTS_AS_OF_SQL),
        (CF.conformed_cohort_impact, AS.CONFORMED_COHORT_IMPACT_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
def test_job_matches_sql(spark, sf001, con, job, sql):
    assert_same_rows(job(spark, sf001), con, sql, digits=7)


def test_odd_tables_match_sql(spark, data_root):
    odd = f"{data_root}/odd"
    con = duck(odd)
    for job, sql in [
        (P.fill_race_by_group_mode, PS.FILL_RACE_BY_GROUP_MODE_SQL),
        (A.case_quality_by_file, AS.CASE_QUALITY_BY_FILE_SQL),
        (V.snapshots_as_of, AS.SNAPSHOTS_AS_OF_SQL),
        (CF.conformed_cohort_impact, AS.CONFORMED_COHORT_IMPACT_SQL),
    ]:
        assert_same_rows(job(spark, odd), con, sql, digits=7)


def test_parse_rules(spark):
    df = spark.createDataFrame(
        [("2021-03",), ("2021-3",), ("2021-03-31",), ("2021/03",), ("2021-13",), (None,), (" 2021-03",)],
        "t string",
    )
    got = [r.m for r in df.select(parse_month("t").cast("string").alias("m")).collect()]
    assert got == ["2021-03-01", "2021-03-01", "2021-03-01", None, None, None, None]
    nums = spark.createDataFrame(
        [("1234.0",), (" 12 ",), ("NA",), ("",), (None,), ("NaN",), ("Infinity",), ("1e400",), ("12d",)], "t string"
    )
    got = [r.v for r in nums.select(parse_decimal("t").alias("v")).collect()]
    assert got == [1234.0, 12.0, None, None, None, None, None, None, None]


def test_bucket_ages_edges(spark):
    df = spark.createDataFrame(
        [(" 17",), ("18",), ("49",), ("50",), ("64",), ("65",), ("0",), ("007",), ("18-49",), (None,), ("Missing",), ("-5",)],
        "age_group string",
    )
    got = [r.age_group for r in bucket_ages(df).collect()]
    assert got == ["0-17", "18-49", "18-49", "50-64", "50-64", "65+", "0-17", "0-17", "18-49", None, "Missing", "-5"]


def test_fill_nulls_rules(spark):
    df = spark.createDataFrame(
        [("a", 1.0, None), ("a", 3.0, "x"), ("a", None, "x"), ("b", None, None), ("b", 4.0, "y")],
        "g string, v double, s string",
    )
    out = fill_nulls(df, {"v": "mean", "s": "mode"}, by=["g"]).orderBy("g", F.col("v").asc_nulls_last()).collect()
    assert [(r.g, r.v, r.s) for r in out] == [
        ("a", 1.0, "x"), ("a", 2.0, "x"), ("a", 3.0, "x"), ("b", 4.0, "y"), ("b", 4.0, "y")
    ]
    const = fill_nulls(df, {"s": "none"}).where("g = 'b'").collect()
    assert sorted(r.s for r in const) == ["none", "y"]


def test_merge_is_idempotent_and_split_independent(spark, sf001):
    feed = read_vaccination_feed(spark, sf001)
    whole = merge_latest(None, feed)
    cut = F.lit("2021-03-01 00:00:00").cast("timestamp")
    split = merge_latest(merge_latest(None, feed.where(F.col("received_at") < cut)), feed.where(F.col("received_at") >= cut))
    again = merge_latest(whole, feed)
    assert whole.exceptAll(split).count() == 0 and split.exceptAll(whole).count() == 0
    assert whole.exceptAll(again).count() == 0 and again.exceptAll(whole).count() == 0
    assert whole.count() == feed.select("county", "demographic_category", "demographic_value", "administered_date").distinct().count()


def test_latest_row_with_null_keys_and_ties(spark):
    rows = [
        (None, 1, "x", "2021-01", "p"), (None, 2, None, "2021-01", "q"), (None, 2, "a", "2021-01", None),
        ("k", 3, None, "2021-01", "a"), ("k", 3, None, "2021-01", "b"), ("k", 3, None, "2021-01", "b"), ("k", None, "z", None, "z"),
    ]
    df = spark.createDataFrame(rows, "name string, at int, first string, month string, last string")
    latest = latest_per_key(df, ["month", "name"], "at")
    assert latest.columns == df.columns
    want = [("k", 3, None, "2021-01", "b"), ("k", None, "z", None, "z"), (None, 2, "a", "2021-01", None)]
    assert sorted(map(tuple, latest.collect()), key=repr) == sorted(want, key=repr)


def test_latest_row_shuffles_each_column_once(spark):
    df = spark.createDataFrame([("k", 1, "x")], "name string, at int, value string")
    plan = latest_per_key(df, ["name"], "at")._jdf.queryExecution().optimizedPlan().toString()
    compared = plan.split("max(struct(")[1].split("))")[0]
    assert "value" in compared and "name" not in compared and compared.count("at#") == 1


def test_partitioned_upsert_reruns_unchanged_and_touches_only_its_partitions(spark, sf0001, scratch_dir):
    import os

    feed = read_vaccination_feed(spark, sf0001)
    path = f"{scratch_dir}/snap"
    early = feed.where("received_at < '2021-01-01'")
    V.upsert_feed(spark, path, early)

    def stamps():
        out = {}
        for root, _, files in os.walk(path):
            for f in files:
                if f.endswith(".parquet"):
                    out[os.path.join(root, f)] = os.stat(os.path.join(root, f)).st_mtime_ns
        return out

    before = stamps()
    # Rows dated in one month only: every other partition must stay untouched.
    one_month = feed.where("administered_date LIKE '2020-08-%'")
    V.upsert_feed(spark, path, one_month)
    after = stamps()
    assert all(after.get(k) == v for k, v in before.items() if "date_month=2020-08" not in k)
    want = sorted(map(tuple, merge_latest(None, feed).collect()), key=repr)
    # Each merge is read back before the next one replaces its partitions.
    second = sorted(map(tuple, V.upsert_feed(spark, path, feed).collect()), key=repr)
    third_df = V.upsert_feed(spark, path, feed)
    third = sorted(map(tuple, third_df.collect()), key=repr)
    assert second == want and third == want
    assert third_df.schema.fieldNames() == VACCINATION_FEED_SCHEMA.fieldNames()


def test_null_profile_counts_white_space_only_values(spark):
    from cohortlens.operators.quality import null_profile

    # Invented values: empty, blanks, a tab, a line break, a code and ordinary text.
    df = spark.createDataFrame([("",), ("  ",), ("\t",), (" \n ",), ("Missing",), ("x y",), (None,)], "c string")
    r = null_profile(df).first()
    assert (r.rows, r.nulls, r.blanks, r.coded) == (7, 1, 4, 1)


def test_many_repeated_rows_are_found_without_shuffling_the_whole_table(spark, monkeypatch):
    once = spark.range(250_000).select(F.when(F.col("id") > 0, F.col("id")).alias("n"), F.lit("x").alias("text"))
    rows = once.unionByName(once).unionByName(spark.range(-9, 0).select(F.col("id").alias("n"), F.lit("x").alias("text")))
    got = quality.repeated_rows(rows)
    assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()
    assert got.agg(F.count("*"), F.min("copies"), F.max("copies"), F.min("n")).first()[:] == (250_000, 2, 2, 1)
    monkeypatch.setattr(quality, "MAX_HELD_HASHES", 1000)
    assert quality.repeated_rows(rows).count() == 250_000


def test_file_quality_shuffles_no_whole_rows_to_find_many_repeats(spark):
    # Invented reports, each of which comes twice.
    values = {f.name: F.lit("a") for f in CASE_REPORTS_SCHEMA.fields}
    values |= {"res_county": F.col("id").cast("string"), "received_at": F.lit("2021-01-01").cast("timestamp")}
    once = spark.range(210_000).select(*[value.alias(name) for name, value in values.items()])
    got = quality.case_quality_by_file(once.unionByName(once))
    assert got._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin") <= 1
    assert got.select("rows", "repeated").first()[:] == (420_000, 210_000)
