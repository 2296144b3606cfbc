"""Reference SQL (DuckDB dialect) of the upload ingest jobs, over views named as the tables.

DuckDB's regular expressions have no look-around, so the quote rule is stated
as a full match of the whole line and fields are extracted by consuming
',field' tokens from the left.
"""

from cohortlens.schemas import CASE_COLUMNS, VACCINATION_COLUMNS

_FIELD = r'"(?:[^"]|"")*"|[^,"][^,]*|'
_LINE = "^(?:" + _FIELD + ")(?:,(?:" + _FIELD + "))*$"
_TOKEN = "(?:^|,)(" + _FIELD + ")"


def _split(prefix: str, columns: list[str]) -> str:
    header = "[" + ", ".join(f"'{c}'" for c in columns) + "]"
    return f"""
WITH l AS (
  SELECT file_name, line_no, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS no_cr
  FROM feed_lines WHERE starts_with(file_name, '{prefix}')),
t AS (
  SELECT *, CASE WHEN line_no = 1 AND starts_with(no_cr, chr(65279)) THEN substr(no_cr, 2) ELSE no_cr END AS text FROM l),
c AS (
  SELECT *, regexp_full_match(text, '{_LINE}') AS quote_ok,
         list_transform(regexp_extract_all(text, '{_TOKEN}', 1),
                        lambda f: CASE WHEN f IN ('', '""') THEN NULL
                                  WHEN starts_with(f, '"') THEN replace(substr(f, 2, length(f) - 2), '""', '"')
                                  ELSE f END) AS vals
  FROM t),
s AS (
  SELECT file_name, line_no, line, vals,
         CASE WHEN no_cr = '' THEN 'empty' WHEN NOT quote_ok THEN 'quote'
              WHEN len(vals) <> {len(columns)} THEN 'field_count' ELSE 'ok' END AS reason,
         CASE WHEN no_cr = '' OR NOT quote_ok THEN 0 ELSE len(vals) END::INTEGER AS fields,
         coalesce(vals = {header}, false) AS is_header
  FROM c)
"""


def _columns(columns: list[str]) -> str:
    return ", ".join(f"vals[{i + 1}] AS {c}" for i, c in enumerate(columns))


def parsed_sql(prefix: str, columns: list[str], header: bool = True) -> str:
    keep = "reason = 'ok'" + (" AND NOT is_header" if header else "")
    return _split(prefix, columns) + f"SELECT file_name, line_no, {_columns(columns)} FROM s WHERE {keep}"


def headerless_sql(prefix: str, columns: list[str]) -> str:
    return _split(prefix, columns) + f"SELECT {_columns(columns)} FROM s WHERE reason = 'ok'"


def rejected_sql(prefix: str, columns: list[str]) -> str:
    return _split(prefix, columns) + "SELECT file_name, line_no, reason, fields, line FROM s WHERE reason <> 'ok'"


def checks_sql(prefix: str, columns: list[str]) -> str:
    return _split(prefix, columns) + """
SELECT file_name, CASE WHEN file_name LIKE 'upload_cases_%' THEN 'cases' ELSE 'vaccinations' END AS kind,
  count(*)::BIGINT AS lines, count_if(is_header)::BIGINT AS headers,
  count_if(reason = 'empty')::BIGINT AS empty,
  count_if(reason IN ('quote', 'field_count'))::BIGINT AS malformed,
  count_if(reason = 'ok' AND NOT is_header)::BIGINT AS kept
FROM s GROUP BY file_name
"""


CASES = ("upload_cases_", CASE_COLUMNS)
VACCINATIONS = ("upload_vaccinations_", VACCINATION_COLUMNS)

PARSED_CASE_UPLOADS_SQL = parsed_sql(*CASES)
PARSED_VACCINATION_UPLOADS_SQL = parsed_sql(*VACCINATIONS)
HEADERLESS_CASES_SQL = headerless_sql(*CASES)
HEADERLESS_VACCINATIONS_SQL = headerless_sql(*VACCINATIONS)
QUARANTINED_LINES_SQL = rejected_sql(*CASES) + " UNION ALL " + rejected_sql(*VACCINATIONS).replace(
    "WITH l AS", "SELECT * FROM (WITH l AS", 1
) + ")"
UPLOAD_FILE_CHECKS_SQL = (
    "SELECT * FROM (" + checks_sql(*CASES) + ") UNION ALL SELECT * FROM (" + checks_sql(*VACCINATIONS) + ")"
)
