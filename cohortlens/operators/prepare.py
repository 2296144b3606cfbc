"""Preprocessing that makes the two feeds joinable: fills, drops, conforming and recoding.

Each step is one projection (or one grouped aggregate joined back), applied to
the whole table at once; per-group statistics are computed by Spark and never
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import parse_date, parse_decimal, parse_month, parse_whole
from cohortlens.schemas import AGE_BANDS
from cohortlens.sources.storage import cut_lineage

# Coded case columns whose null means "not recorded".
CODED_LABELS = ["age_group", "sex", "race", "ethnicity", "hospital_yn", "icu_yn", "death_yn"]

# Largest lookup table (in rows) that is broadcast; beyond it a regular shuffled join is used.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast a lookup table only after checking that its size is bounded."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def fill_constant(df: DataFrame, columns: Iterable[str], value: str = "Missing") -> DataFrame:
    """Replace nulls in the given text columns by a constant; empty and blank text stay."""
    cols = set(columns)
    return df.select(
        *[F.coalesce(F.col(c), F.lit(value)).alias(c) if c in cols else F.col(c) for c in df.columns]
    )


def group_mode(df: DataFrame, col: str, by: list[str]) -> DataFrame:
    """Most frequent non-null value of ``col`` per group; ties go to the smallest text.

    Counting is a partial + final aggregate per (group, value), so a heavy
    group costs only its number of distinct values after the map side. Group
    keys come back renamed ``_g_<key>``.
    """
    counts = (
        df.where(F.col(col).isNotNull())
        .groupBy(*[F.col(k).alias(f"_g_{k}") for k in by], F.col(col).alias("_value"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    w = Window.partitionBy(*[f"_g_{k}" for k in by]).orderBy(F.col("_n").desc(), F.col("_value").asc())
    return (
        counts.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select(*[f"_g_{k}" for k in by], F.col("_value").alias("_stat"))
    )


def _fill_from(df: DataFrame, stats: DataFrame, col: str, by: list[str]) -> DataFrame:
    """Join group statistics back to the rows.

    The statistics have one row per group. They are frozen with a reliable
    checkpoint (so the size check does not scan the input a second time) and
    broadcast when small: the large side is then never shuffled, and a group
    holding a large share of the rows cannot skew a sort-merge join.
    """
    cond = [F.col(k).eqNullSafe(F.col(f"_g_{k}")) for k in by]
    joined = df.join(broadcast_if_small(cut_lineage(stats)), cond, "left")
    filled = F.coalesce(F.col(col), F.col("_stat").cast(df.schema[col].dataType))
    return joined.select(*[filled.alias(c) if c == col else F.col(c) for c in df.columns])


def fill_by_group_mode(df: DataFrame, col: str, by: list[str]) -> DataFrame:
    """Fill nulls of ``col`` with the most frequent value of the same group (null keys form groups)."""
    return _fill_from(df, group_mode(df, col, by), col, by)


def fill_nulls(df: DataFrame, rules: Mapping[str, object], by: list[str] | None = None) -> DataFrame:
    """Fill nulls by rule: a constant, or the group's 'mean', 'median' or 'mode'.

    Statistic rules are computed per group (or over the table when ``by`` is
    empty) by one aggregate and joined back.
    """
    keys = list(by or []) or ["_all"]
    out = df if by else df.withColumn("_all", F.lit(1))
    stats = {c: r for c, r in rules.items() if r in ("mean", "median", "mode")}
    consts = {c: r for c, r in rules.items() if c not in stats}
    for c, rule in stats.items():
        if rule == "mode":
            table = group_mode(out, c, keys)
        else:
            agg = F.avg(c) if rule == "mean" else F.median(c)
            table = out.groupBy(*[F.col(k).alias(f"_g_{k}") for k in keys]).agg(agg.alias("_stat"))
        out = _fill_from(out, table, c, keys)
    if not by:
        out = out.drop("_all")
    return out.fillna(consts) if consts else out


def drop_nulls(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any required column; empty or blank text counts as present."""
    return df.dropna(how="any", subset=list(required))


def conform_vaccinations(df: DataFrame) -> DataFrame:
    """Typed, join-compatible vaccination columns.

    county is trimmed and upper-cased (empty becomes null); category and cohort
    labels are trimmed; dates, months and counters are parsed, invalid text
    becoming null.
    """
    county = F.upper(F.trim(F.col("county")))
    return df.select(
        F.when(county != F.lit(""), county).alias("county"),
        F.trim("demographic_category").alias("demographic_category"),
        F.trim("demographic_value").alias("demographic_value"),
        parse_date("administered_date").alias("administered_date"),
        parse_month("administered_month").alias("administered_month"),
        parse_whole("est_population").alias("est_population"),
        parse_decimal("cumulative_fully_vaccinated").alias("cumulative_fully_vaccinated"),
        parse_decimal("cumulative_at_least_one_dose").alias("cumulative_at_least_one_dose"),
        F.col("received_at"),
    )


def extract_month(df: DataFrame, date_col: str = "administered_date", month_col: str = "administered_month") -> DataFrame:
    """Derive 'yyyy-MM' from a valid 'yyyy-MM-dd' date and check it against the supplied month text."""
    derived = F.date_format(parse_date(date_col), "yyyy-MM")
    return df.select(
        F.col(date_col),
        F.col(month_col),
        derived.alias("derived_month"),
        F.coalesce(derived == F.col(month_col), F.lit(False)).alias("agrees"),
    )


def parse_counters(df: DataFrame, counters: list[str], keep: list[str]) -> DataFrame:
    """Counter columns as doubles (invalid, NaN or infinite text becomes null), with key columns kept."""
    return df.select(*keep, *[parse_decimal(c).alias(c) for c in counters])


def age_band(col, bands=AGE_BANDS) -> Column:
    """Band label of a text made of ASCII digits only (after trimming); null for any other text."""
    t = F.trim(F.col(col) if isinstance(col, str) else col)
    digits_only = (F.length(t) > 0) & (F.translate(t, "0123456789", "") == F.lit(""))
    significant = F.regexp_replace(t, "^0+(?=[0-9])", "")
    # Ages longer than nine digits lie above every band's lower bound.
    age = F.when(
        digits_only,
        F.when(F.length(significant) > 9, F.lit(1_000_000_000)).otherwise(significant.try_cast("long")),
    )
    expr = None
    for lower, label in sorted(bands, reverse=True):
        cond = age >= F.lit(lower)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def bucket_ages(df: DataFrame, col: str = "age_group", bands=AGE_BANDS) -> DataFrame:
    """Replace numeric ages in ``col`` by their shared band; other values stay unchanged."""
    return df.withColumn(col, F.coalesce(age_band(col, bands), F.col(col)))


def label_lookup(labels: DataFrame, dimension: str, source: str) -> DataFrame:
    """(raw_label, cohort) pairs of one dimension and source of the label map."""
    return (
        labels.where((F.col("dimension") == dimension) & (F.col("source") == source))
        .select("raw_label", "cohort")
        .distinct()
    )


def encode_labels(df: DataFrame, labels: DataFrame, columns: Mapping[str, str], source: str) -> DataFrame:
    """Recode each column (name -> dimension) through the label map; unmatched labels pass through.

    Matching is exact text. The label map is joined as a size-checked broadcast,
    so the large side is never shuffled for it.
    """
    out = df
    for col, dimension in columns.items():
        lookup = broadcast_if_small(label_lookup(labels, dimension, source)).withColumnRenamed(
            "cohort", "_code"
        )
        joined = out.join(lookup, out[col] == lookup["raw_label"], "left")
        out = joined.select(
            *[F.coalesce(lookup["_code"], out[c]).alias(c) if c == col else out[c] for c in out.columns]
        )
    return out


def recode(
    df: DataFrame,
    labels: DataFrame,
    label_col: str,
    source: str,
    dimension_col: str = "dimension",
    size_checked: bool = False,
) -> DataFrame:
    """Recode a long (dimension, label) table through the label map of one source.

    Pass ``size_checked=True`` when ``labels`` already went through
    ``broadcast_if_small``, so the size check runs once per job.
    """
    lookup = labels.where(F.col("source") == source).select(
        F.col("dimension").alias("_dim"), F.col("raw_label").alias("_raw"), F.col("cohort").alias("_code")
    )
    if not size_checked:
        lookup = broadcast_if_small(lookup)
    cond = (df[dimension_col] == lookup["_dim"]) & (df[label_col] == lookup["_raw"])
    joined = df.join(lookup, cond, "left")
    return joined.select(
        *[F.coalesce(lookup["_code"], df[c]).alias(c) if c == label_col else df[c] for c in df.columns]
    )


def conform_schema(df: DataFrame, spec: Mapping[str, Mapping[str, object]]) -> DataFrame:
    """One projection that makes columns join-compatible.

    ``spec`` maps an output column to options: ``source`` (input column,
    default the same name), ``trim``, ``upper`` (booleans), ``empty_as_null``
    and ``type`` ('date', 'month', 'double', 'long' or a Spark type name, parsed
    with the library's lenient rules so invalid text becomes null). Columns not
    in ``spec`` are dropped.
    """
    out = []
    for name, opts in spec.items():
        c = F.col(str(opts.get("source", name)))
        if opts.get("trim"):
            c = F.trim(c)
        if opts.get("upper"):
            c = F.upper(c)
        if opts.get("empty_as_null"):
            c = F.when(c != F.lit(""), c)
        kind = opts.get("type")
        if kind == "date":
            c = parse_date(c)
        elif kind == "month":
            c = parse_month(c)
        elif kind == "double":
            c = parse_decimal(c)
        elif kind == "long":
            c = parse_whole(c)
        elif kind is not None:
            c = c.try_cast(str(kind))
        out.append(c.alias(name))
    return df.select(*out)


def derive_month(df: DataFrame, date_col: str, out: str) -> DataFrame:
    """Add ``out`` = 'yyyy-MM' of a valid 'yyyy-MM-dd' date text (null otherwise)."""
    return df.withColumn(out, F.date_format(parse_date(date_col), "yyyy-MM"))


def encode_values(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Recode a column through a caller-given mapping; unmapped values (and null) pass through."""
    if not mapping:
        return df
    lookup = F.create_map(*[F.lit(v) for kv in mapping.items() for v in kv])
    return df.withColumn(col, F.coalesce(F.element_at(lookup, F.col(col)), F.col(col)))


def bucket_values(df: DataFrame, col: str, edges: list[float], labels: list[str], out: str | None = None) -> DataFrame:
    """Bucket a numeric column into bands closed on the left: [edges[i], edges[i+1]) -> labels[i].

    The last band is open-ended; values below the first edge or null give null.
    """
    if len(edges) != len(labels):
        raise ValueError("one label per lower edge")
    v = F.col(col).try_cast("double")
    expr = None
    for lower, label in sorted(zip(edges, labels), reverse=True):
        cond = v >= F.lit(float(lower))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return df.withColumn(out or col, expr)
