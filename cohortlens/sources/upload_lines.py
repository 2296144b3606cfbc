"""Parsing of uploaded CSV files stored one text line per row (feed_lines).

The CSV rules are evaluated with JVM regular expressions on each line, so the
parse runs inside Spark's generated code with no Python in the loop:

* a line loses one trailing carriage return and, on the first line of a file,
  a leading byte-order mark (U+FEFF);
* fields are split on commas; a field starting with a double quote runs to
  its closing quote ('""' inside is one quote), which must end the field;
  elsewhere a quote is ordinary text;
* an empty field is null, whether it is bare or quoted ('""'), as Spark's
  CSV reader reads it; other text is kept exactly.

A line is classified as 'empty', 'quote' (breaks the quote rule),
'field_count' (wrong number of fields), 'header' (the column names in order)
or 'ok'. The quote rule is checked by replacing every well-formed quoted
field with a placeholder: the line breaks the rule exactly when some field of
the remainder still starts with a quote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.schemas import CASE_COLUMNS, VACCINATION_COLUMNS

# A well-formed quoted field at a field start, ending at a comma or the end of the line.
_QUOTED_FIELD = r'(?:\A|(?<=,))"(?:[^"]++|"")*+"(?=,|\z)'
# Any field (quoted, unquoted or empty) at a field start, ending at a comma or the end of the line.
_FIELD = r'(?:\A|(?<=,))("(?:[^"]++|"")*+"|[^,"][^,]*+|)(?=,|\z)'

# Upload kinds: file-name prefix -> column names bound by position.
UPLOAD_KINDS = {
    "upload_cases_": CASE_COLUMNS,
    "upload_vaccinations_": VACCINATION_COLUMNS,
}


def _text(line: Column, line_no: Column) -> Column:
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, "\\A\ufeff", "")).otherwise(no_cr)


def _unquote(field: Column) -> Column:
    return F.when(field.isin("", '""'), F.lit(None).cast("string")).when(
        field.startswith('"'),
        F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')),
    ).otherwise(field)


def split_lines(lines: DataFrame, columns: list[str] | Column) -> DataFrame:
    """Classify each line and split the valid ones into fields.

    ``columns`` is the column list of the upload, or an array expression
    giving each line its own list (see ``split_uploads``).

    Adds: reason, fields (the field count, 0 for empty lines and quote
    breaks), values (array of parsed fields) and is_header.

    Lines without a double quote, the bulk of any upload, are split with a
    plain comma split; only lines holding a quote go through the regular
    expressions of the quote rule. Each stage is its own projection, so the
    optimizer keeps the text and the split arrays as computed once per line.
    """
    staged = lines.select(
        "*",
        (F.regexp_replace(F.col("line"), r"\r\z", "") == F.lit("")).alias("_blank"),
        _text(F.col("line"), F.col("line_no")).alias("text"),
    ).withColumn("_plain", ~F.col("text").contains('"'))
    rest = F.regexp_replace(F.col("text"), _QUOTED_FIELD, "Q")
    split = staged.select(
        "*",
        F.when(F.col("_plain"), F.split(F.col("text"), ",", -1)).alias("_parts"),
        F.when(~F.col("_plain"), rest).alias("_rest"),
    )
    header = columns if isinstance(columns, Column) else F.array(*[F.lit(c) for c in columns])
    expected = F.size(header)
    quote_ok = F.col("_plain") | ~F.col("_rest").rlike(r'(?:\A|,)"')
    n = F.coalesce(F.size(F.col("_parts")), F.size(F.split(F.col("_rest"), ",", -1)))
    classified = split.select(
        "*",
        F.when(F.col("_blank"), F.lit("empty"))
        .when(~quote_ok, F.lit("quote"))
        .when(n != expected, F.lit("field_count"))
        .otherwise(F.lit("ok"))
        .alias("reason"),
        n.alias("_n"),
    )
    ok = F.col("reason") == F.lit("ok")
    plain_values = F.transform(F.col("_parts"), lambda f: F.nullif(f, F.lit("")))
    quoted_values = F.transform(F.regexp_extract_all(F.col("text"), F.lit(_FIELD), 1), _unquote)
    valued = classified.select(
        "*",
        F.when(ok, F.when(F.col("_plain"), plain_values).otherwise(quoted_values)).alias("values"),
    )
    outcome = F.struct(
        F.col("reason").alias("reason"),
        F.when(F.col("reason").isin("empty", "quote"), F.lit(0)).otherwise(F.col("_n")).cast("int").alias("fields"),
        F.col("values").alias("values"),
        F.coalesce(F.col("values") == header, F.lit(False)).alias("is_header"),
    )
    # The outcome leaves through a one-row generator: callers filter on it, and a filter on
    # generator output stays above the generator instead of re-running the parse beneath it.
    return valued.select(*lines.columns, F.inline(F.array(outcome)))


def split_uploads(lines: DataFrame) -> DataFrame:
    """Split the lines of every upload kind in one scan, each checked against its kind's columns."""
    prefixes = list(UPLOAD_KINDS)
    known = F.col("file_name").startswith(prefixes[0])
    kind_columns = F.when(known, F.array(*[F.lit(c) for c in UPLOAD_KINDS[prefixes[0]]]))
    for prefix in prefixes[1:]:
        is_kind = F.col("file_name").startswith(prefix)
        known = known | is_kind
        kind_columns = kind_columns.when(is_kind, F.array(*[F.lit(c) for c in UPLOAD_KINDS[prefix]]))
    return split_lines(lines.where(known), kind_columns)


def to_columns(split: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """The parsed values of valid lines as named text columns, by position."""
    return split.select(*keep, *[F.col("values")[i].alias(c) for i, c in enumerate(columns)])


def uploads_of_kind(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of uploaded files whose name starts with ``prefix``."""
    return lines.where(F.col("file_name").startswith(prefix))


def parse_uploads(
    lines: DataFrame, prefix: str, header: bool = True, columns: list[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Parsed rows and quarantined lines of one upload kind.

    ``columns`` defaults to the schema of the kind named by ``prefix``. With
    ``header`` the header lines are skipped; without it a header line is data
    like any other. Quarantined lines carry file_name, line_no, reason, fields
    and the raw line.
    """
    columns = UPLOAD_KINDS[prefix] if columns is None else columns
    split = split_lines(uploads_of_kind(lines, prefix), columns)
    valid = split.where(F.col("reason") == "ok")
    if header:
        valid = valid.where(~F.col("is_header"))
    parsed = to_columns(valid, columns, ["file_name", "line_no"])
    rejected = split.where(F.col("reason") != "ok").select("file_name", "line_no", "reason", "fields", "line")
    return parsed, rejected


def read_csv_lines(lines: DataFrame, prefix: str) -> DataFrame:
    """Headerless drop-malformed read: the typed text columns of every well-formed line."""
    parsed, _ = parse_uploads(lines, prefix, header=False)
    return parsed.drop("file_name", "line_no")
