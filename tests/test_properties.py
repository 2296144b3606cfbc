"""Property tests: parsing rules against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import math

from csv_reference import classify
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortlens.functions import parse_date, parse_decimal, parse_month, parse_whole
from cohortlens.sources import upload_lines as U

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))

# Lines over a small alphabet that exercises quotes, commas, blanks, marks and carriage returns.
line_text = st.text(alphabet=['a', '"', ",", " ", "\r", "﻿", "1"], max_size=14)


@SETTINGS
@given(st.lists(line_text, min_size=1, max_size=40))
def test_upload_lines_match_reference(spark, lines):
    cols = ["c1", "c2", "c3"]
    rows = [(i, "f", i % 3 + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")
    split = U.split_lines(df, cols).select("line_id", "reason", "fields", "values", "is_header").collect()
    for r in split:
        _, _, line_no, line = rows[r.line_id]
        reason, n, values, is_header = classify(line, line_no, cols)
        assert (r.reason, r.fields, r.is_header) == (reason, n, is_header), line
        assert (list(r["values"]) if r["values"] is not None else None) == values, line


def _month_ref(t):
    if t is None or "-" not in t:
        return None
    parts = t.split("-")
    y, m = parts[0], parts[1]
    ok = all(p and all(ch in "0123456789" for ch in p) for p in (y, m))
    if not ok or not (1 <= int(y) <= 9999 and 1 <= int(m) <= 12):
        return None
    return dt.date(int(y), int(m), 1)


def _decimal_ref(t):
    if t is None:
        return None
    s = t.strip(" ")
    if not s or any(ch not in "0123456789+-.eE" for ch in s):
        return None
    import re

    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return None
    v = float(s)
    return v if math.isfinite(v) else None


month_text = st.one_of(st.none(), st.text(alphabet="0123456789-/ ", max_size=12))
number_text = st.one_of(st.none(), st.text(alphabet="0123456789+-.eE ", max_size=10))


@SETTINGS
@given(st.lists(st.tuples(month_text, number_text), min_size=1, max_size=60))
def test_month_and_number_parsing(spark, rows):
    df = spark.createDataFrame(rows, "m string, v string")
    got = df.select(parse_month("m").alias("m"), parse_decimal("v").alias("v"), parse_whole("v").alias("w")).collect()
    for (m, v), r in zip(rows, got):
        assert r.m == _month_ref(m), m
        assert r.v == _decimal_ref(v), v
        s = v.strip(" ") if v is not None else None
        want_w = int(s) if s and s.isdigit() and s.isascii() and len(s) < 19 else None
        assert r.w == want_w, v


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789-/", max_size=11)), min_size=1, max_size=60))
def test_date_parsing(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r.d for r in df.select(parse_date("d").alias("d")).collect()]
    for t, g in zip(texts, got):
        want = None
        if t is not None and len(t) == 10 and t[4] == "-" and t[7] == "-" and t.replace("-", "").isdigit():
            try:
                want = dt.date(int(t[:4]), int(t[5:7]), int(t[8:]))
            except ValueError:
                want = None
        assert g == want, t


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["upload_cases_a", "upload_vaccinations_b", "other_c"]), line_text), min_size=1, max_size=30))
def test_one_scan_split_matches_per_kind_split(spark, lines):
    rows = [(i, name, i % 3 + 1, line) for i, (name, line) in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")
    cols = ["line_id", "reason", "fields", "values", "is_header"]
    together = sorted(tuple(r) for r in U.split_uploads(df).select(cols).collect())
    apart = []
    for prefix, columns in U.UPLOAD_KINDS.items():
        apart += [tuple(r) for r in U.split_lines(U.uploads_of_kind(df, prefix), columns).select(cols).collect()]
    assert together == sorted(apart)
