"""Upload parsing against a plain-Python reference parser, and CSV file reads that drop malformed rows."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from csv_reference import classify
from pyspark.sql import functions as F

from cohortlens.plans import ingest as I
from cohortlens.schemas import CASE_COLUMNS, VACCINATION_COLUMNS
from cohortlens.sources.csv_files import read_cases_csv
from cohortlens.sources.upload_lines import parse_uploads

KINDS = {"upload_cases_": CASE_COLUMNS, "upload_vaccinations_": VACCINATION_COLUMNS}


@pytest.fixture(scope="module")
def stored_lines(sf001):
    return pq.read_table(os.path.join(sf001, "feed_lines.parquet")).to_pylist()


def _expected(stored_lines, prefix, header=True):
    cols = KINDS[prefix]
    kept, rejected = [], []
    for r in stored_lines:
        if not r["file_name"].startswith(prefix):
            continue
        reason, n, values, is_header = classify(r["line"], r["line_no"], cols)
        if reason == "ok":
            if not (header and is_header):
                kept.append((r["file_name"], r["line_no"], *values))
        else:
            rejected.append((r["file_name"], r["line_no"], reason, n, r["line"]))
    return sorted(kept), sorted(rejected)


@pytest.mark.parametrize("prefix", list(KINDS))
def test_ingest_matches_reference_parser(spark, sf001, stored_lines, prefix):
    job = I.ingest_case_uploads if prefix == "upload_cases_" else I.ingest_vaccination_uploads
    got = sorted(tuple(r) for r in job(spark, sf001).collect())
    kept, _ = _expected(stored_lines, prefix)
    assert got == kept
    assert len(got) > 0


def test_quarantine_matches_reference_parser(spark, sf001, stored_lines):
    got = sorted(tuple(r) for r in I.quarantine_bad_lines(spark, sf001).collect())
    want = sorted(_expected(stored_lines, "upload_cases_")[1] + _expected(stored_lines, "upload_vaccinations_")[1])
    assert got == want
    assert {r[2] for r in got} <= {"empty", "quote", "field_count"}


def test_headerless_reads_keep_header_lines_as_data(spark, sf001, stored_lines):
    got = sorted((tuple(r) for r in I.read_cases(spark, sf001).collect()), key=repr)
    kept, _ = _expected(stored_lines, "upload_cases_", header=False)
    assert got == sorted((tuple(k[2:]) for k in kept), key=repr)
    got_v = I.read_vaccinations(spark, sf001)
    assert got_v.columns == VACCINATION_COLUMNS
    assert got_v.count() == len(_expected(stored_lines, "upload_vaccinations_", header=False)[0])


def test_file_checks_add_up(spark, sf001):
    checks = I.upload_file_checks(spark, sf001).collect()
    for r in checks:
        assert r.lines == r.empty + r.malformed + r.kept + r.headers
    total_kept = sum(r.kept for r in checks if r.file_name.startswith("upload_cases_"))
    assert total_kept == I.ingest_case_uploads(spark, sf001).count()


def test_odd_quotes_and_marks(spark):
    # Invented upload lines covering quoting, a byte-order mark and carriage returns.
    cols = ["a", "b", "c"]
    lines = [
        ("f", 1, "﻿a,b,c"),
        ("f", 2, '"x, y","he said ""hi""",z\r'),
        ("f", 3, 'p"q,,r'),
        ("f", 4, '"bad"x,1,2'),
        ("f", 5, ""),
        ("f", 6, "\r"),
        ("f", 7, "1,2"),
        ("f", 8, '"unterminated,1,2'),
        ("f", 9, "﻿1,2,3"),
        ("f", 10, ',"",'),
    ]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(lines)], "line_id long, file_name string, line_no int, line string")
    parsed, rejected = parse_uploads(df, "f", columns=cols)
    assert sorted(tuple(r) for r in parsed.collect()) == [
        ("f", 2, "x, y", 'he said "hi"', "z"),
        ("f", 3, 'p"q', None, "r"),
        ("f", 9, "﻿1", "2", "3"),
        ("f", 10, None, None, None),
    ]
    assert sorted((r.line_no, r.reason, r.fields) for r in rejected.collect()) == [
        (4, "quote", 0), (5, "empty", 0), (6, "empty", 0), (7, "field_count", 2), (8, "quote", 0)
    ]


def test_csv_files_drop_ragged_rows_under_any_projection(spark, scratch_dir):
    # Invented case rows: one intact, one short, one long, one header.
    good = ",".join(["2021-01", "CA", "06", "ALAMEDA", "06001", "18-49", "F", "Asian"] + [""] * 11)
    short = "2021-01,CA,06"
    long = good + ",extra"
    header = ",".join(CASE_COLUMNS)
    path = os.path.join(scratch_dir, "cases.csv")
    with open(path, "w") as f:
        f.write("\n".join([header, good, short, long, good]) + "\n")
    df = read_cases_csv(spark, path)
    assert df.count() == 3
    assert df.select("res_county").count() == 3
    assert df.where(F.col("res_county") == "ALAMEDA").count() == 2
    assert read_cases_csv(spark, path, header=True).count() == 2


def test_csv_files_read_quoted_empty_as_null(spark, scratch_dir):
    # Invented case row whose sex field is a quoted empty field and race an unquoted empty one.
    row = ",".join(["2021-01", "CA", "06", "ALAMEDA", "06001", "18-49", '""', ""] + ["x"] * 11)
    path = os.path.join(scratch_dir, "quoted_empty.csv")
    with open(path, "w") as f:
        f.write(row + "\n")
    got = read_cases_csv(spark, path).select("sex", "race").collect()
    assert [tuple(r) for r in got] == [(None, None)]


def test_incremental_ingest_resumes_without_duplicates(spark, sf0001, scratch_dir, monkeypatch):
    from cohortlens.sources.tables import read_feed_lines

    lines = read_feed_lines(spark, sf0001)
    root = os.path.join(scratch_dir, "inc")
    assert I.ingest_next_files(spark, lines, root, max_files=1) == 1

    def stop(batch, ledger):
        raise InterruptedError

    # This run stops after writing its files but before recording them; the next one redoes it.
    with monkeypatch.context() as patch:
        patch.setattr(I, "_record", stop)
        with pytest.raises(InterruptedError):
            I.ingest_next_files(spark, lines, root)
    assert spark.read.parquet(f"{root}/processed_files").count() == 1
    assert I.ingest_next_files(spark, lines, root) > 0
    assert I.ingest_next_files(spark, lines, root) == 0
    final = I.read_ingested(spark, root)
    full, rejected = parse_uploads(lines, "upload_cases_")
    assert final.exceptAll(full).count() == 0 and full.exceptAll(final).count() == 0
    quarantined = I.read_quarantined(spark, root)
    assert quarantined.exceptAll(rejected).count() == 0 and rejected.exceptAll(quarantined).count() == 0
    ledger = spark.read.parquet(f"{root}/processed_files")
    assert ledger.count() == ledger.distinct().count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_jobs_match_sql(spark, data_root, folder):
    from oracle import assert_same_rows, duck

    from cohortlens.plans import ingest_sql as S

    data = os.path.join(data_root, folder)
    con = duck(data)
    for job, sql in [
        (I.ingest_case_uploads, S.PARSED_CASE_UPLOADS_SQL),
        (I.ingest_vaccination_uploads, S.PARSED_VACCINATION_UPLOADS_SQL),
        (I.read_cases, S.HEADERLESS_CASES_SQL),
        (I.read_vaccinations, S.HEADERLESS_VACCINATIONS_SQL),
        (I.quarantine_bad_lines, S.QUARANTINED_LINES_SQL),
        (I.upload_file_checks, S.UPLOAD_FILE_CHECKS_SQL),
    ]:
        assert_same_rows(job(spark, data), con, sql)
