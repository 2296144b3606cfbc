"""Streaming jobs on small landing folders of invented rows: restart, lateness and refresh."""

from __future__ import annotations

import datetime as dt
import time
from pathlib import Path

from pyspark.sql import functions as F

from cohortlens.operators.panel import build_panel, case_counts
from cohortlens.operators.stats import cohort_impact
from cohortlens.schemas import CASE_REPORTS_SCHEMA, VACCINATION_FEED_SCHEMA
from cohortlens.streaming import jobs

UTC = dt.timezone.utc


def _case(month, county, age, at):
    row = {f.name: None for f in CASE_REPORTS_SCHEMA.fields}
    row.update(case_month=month, res_state="CA", res_county=county, age_group=age, race="White",
               current_status="Laboratory-confirmed case", source_file="f.csv", received_at=at)
    return tuple(row[f.name] for f in CASE_REPORTS_SCHEMA.fields)


def _dose(date, county, cohort, value, at):
    row = {f.name: None for f in VACCINATION_FEED_SCHEMA.fields}
    row.update(county=county, county_type="County", demographic_category="Age Group", demographic_value=cohort,
               est_population="100", est_age_12plus_pop="90", est_age_5plus_pop="95",
               administered_date=date, administered_month=date[:7], cumulative_fully_vaccinated=value, received_at=at)
    return tuple(row[f.name] for f in VACCINATION_FEED_SCHEMA.fields)


def _land(spark, rows, schema, path):
    """Write one arriving file; the pause keeps modification times (the arrival order) distinct."""
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    time.sleep(1.1)


def test_counts_restart_without_loss_or_double_counting(spark, scratch_dir):
    # Invented case reports arriving in three files; the third arrives after a restart.
    t = dt.datetime(2021, 4, 1, tzinfo=UTC)
    batches = [
        [_case("2021-01", "A", "0-17", t), _case("2021-01", "A", "0-17", t), _case("2021-02", "B", "65+", t)],
        [_case("2021-01", "A", "0-17", t), _case(None, "A", "0-17", t)],
        [_case("2021-02", "B", "65+", t), _case("2020-03", "A", "18-49", t)],
    ]
    src, out, ck = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    for i, rows in enumerate(batches[:2]):
        _land(spark, rows, CASE_REPORTS_SCHEMA, f"{src}/part{i}")
    jobs.stream_case_counts(spark, f"{src}/*", out, ck, 1, state_partitions=2).awaitTermination()
    _land(spark, batches[2], CASE_REPORTS_SCHEMA, f"{src}/part2")
    jobs.stream_case_counts(spark, f"{src}/*", out, ck, 1, state_partitions=2).awaitTermination()
    jobs.stream_case_counts(spark, f"{src}/*", out, ck, 1, state_partitions=2).awaitTermination()
    everything = spark.createDataFrame([r for b in batches for r in b], CASE_REPORTS_SCHEMA)
    got = jobs.read_counts(spark, out)
    want = case_counts(everything)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_late_reports_are_dropped_however_files_are_cut(spark, scratch_dir):
    # Invented case months and arrival dates, oldest arrival first. January takes reports until
    # 31 March; a month after its report's arrival is a typing error and must close nothing.
    arrivals = [
        ("2021-01", (2021, 1, 20), True),
        ("2031-01", (2021, 2, 10), False),
        ("2021-02", (2021, 2, 20), True),
        ("2021-01", (2021, 3, 31), True),
        ("2021-03", (2021, 3, 31), True),
        ("2021-01", (2021, 4, 2), False),
        ("2021-04", (2021, 6, 29), True),
        (None, (2021, 6, 29), False),
        ("2021-06", (2021, 6, 30), True),
        ("2021-04", (2021, 6, 30), False),
    ]
    rows = [_case(month, "A", "0-17", dt.datetime(*day, tzinfo=UTC)) for month, day, _ in arrivals]
    want = case_counts(
        spark.createDataFrame([r for r, (_, _, kept) in zip(rows, arrivals) if kept], CASE_REPORTS_SCHEMA)
    )
    for size in (2, 5):
        base = f"{scratch_dir}/cut{size}"
        for at in range(0, len(rows), size):
            _land(spark, rows[at : at + size], CASE_REPORTS_SCHEMA, f"{base}/in/part{at}")
        jobs.stream_watermarked_case_counts(
            spark, f"{base}/in/*", f"{base}/out", f"{base}/ck", state_partitions=2
        ).awaitTermination()
        got = jobs.read_counts(spark, f"{base}/out")
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_arrivals_are_counted_per_utc_day(spark, scratch_dir):
    src, out, ck = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    late_evening = dt.datetime(2021, 3, 1, 23, 30, tzinfo=UTC)
    # Invented arrivals on both sides of a UTC midnight.
    rows = [_case("2021-02", "A", "0-17", late_evening), _case("2021-02", "A", "0-17", late_evening + dt.timedelta(hours=1))]
    _land(spark, rows, CASE_REPORTS_SCHEMA, f"{src}/part0")
    jobs.stream_daily_arrivals(spark, f"{src}/*", out, ck, 1, state_partitions=2).awaitTermination()
    got = sorted((r.day.isoformat(), r.county, r.rows) for r in jobs.read_arrivals(spark, out).collect())
    assert got == [("2021-03-01", "A", 1), ("2021-03-02", "A", 1)]


def test_impact_refresh_equals_batch_and_rewrites_touched_counties_only(spark, scratch_dir):
    t = dt.datetime(2022, 1, 1, tzinfo=UTC)
    cases, doses = [], []
    # Invented two-county panel: three months, two cohorts.
    for county in ("A", "B"):
        for m, day in (("2021-01", "31"), ("2021-02", "28"), ("2021-03", "31")):
            for cohort, n, v in (("0-17", 2, 10), ("18-49", 3, 50)):
                bump = 1 if county == "B" else 0
                cases += [_case(m, county, cohort, t)] * (n + bump + int(m[-1]))
                doses.append(_dose(f"{m}-{day}", county, cohort, str(v * int(m[-1]) + bump), t))
    root, ck = f"{scratch_dir}/state", f"{scratch_dir}/ck"
    _land(spark, cases, CASE_REPORTS_SCHEMA, f"{scratch_dir}/cases/part0")
    _land(spark, doses, VACCINATION_FEED_SCHEMA, f"{scratch_dir}/doses/part0")
    jobs.stream_impact_refresh(spark, f"{scratch_dir}/cases/*", f"{scratch_dir}/doses/*", root, ck, 1).awaitTermination()
    all_cases = spark.createDataFrame(cases, CASE_REPORTS_SCHEMA)
    all_doses = spark.createDataFrame(doses, VACCINATION_FEED_SCHEMA)
    want = cohort_impact(build_panel(all_cases, all_doses))
    got = jobs.read_impact(spark, root)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

    import os

    def stamps():
        out = {}
        for base, _, files in os.walk(f"{root}/impact"):
            for f in files:
                if f.endswith(".parquet") and base.endswith("=B"):
                    out[os.path.join(base, f)] = os.stat(os.path.join(base, f)).st_mtime_ns
        return out

    before = stamps()
    _land(spark, [_case("2021-02", "A", "0-17", t)], CASE_REPORTS_SCHEMA, f"{scratch_dir}/cases/part1")
    jobs.stream_impact_refresh(spark, f"{scratch_dir}/cases/*", f"{scratch_dir}/doses/*", root, ck, 1).awaitTermination()
    after = stamps()
    assert before and after == before
    all_cases = all_cases.unionByName(spark.createDataFrame([_case("2021-02", "A", "0-17", t)], CASE_REPORTS_SCHEMA))
    want = cohort_impact(build_panel(all_cases, all_doses))
    got = jobs.read_impact(spark, root)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_impact_files_and_tasks_do_not_pile_up_with_many_counties(spark, scratch_dir):
    # Invented reports and doses of 100 counties, each dose published twice.
    t = dt.datetime(2022, 1, 1, tzinfo=UTC)
    names = [f"C{i}" for i in range(100)]
    months = [("2021-01", "31"), ("2021-02", "28")]
    cases = [_case(m, c, "0-17", t) for c in names for m, _ in months]
    doses = [_dose(f"{m}-{day}", c, "0-17", m[-1], t) for c in names for m, day in months] * 2
    _land(spark, cases, CASE_REPORTS_SCHEMA, f"{scratch_dir}/cases/part0")
    _land(spark, doses, VACCINATION_FEED_SCHEMA, f"{scratch_dir}/doses/part0")
    root = f"{scratch_dir}/state"
    jobs.stream_impact_refresh(
        spark, f"{scratch_dir}/cases/*", f"{scratch_dir}/doses/*", root, f"{scratch_dir}/ck", None
    ).awaitTermination()
    got = jobs.read_impact(spark, root)
    want = cohort_impact(build_panel(spark.createDataFrame(cases, CASE_REPORTS_SCHEMA), spark.createDataFrame(doses, VACCINATION_FEED_SCHEMA)))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.where("n = 4").count() == 100
    inputs = {f.parent.name for f in Path(f"{root}/inputs/rows").rglob("*.parquet")}
    writers = {f.name.split("-")[1] for f in Path(f"{root}/impact/rows").rglob("*.parquet")}
    assert len(inputs) <= jobs.INPUT_BUCKETS and len(writers) > 1
