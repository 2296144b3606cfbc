"""Exact reference SQL (DuckDB dialect) for the approximate jobs; results must lie within their error bounds."""

EXACT_DISTINCT_COUNTIES_BY_STATE_SQL = (
    "SELECT res_state, count(DISTINCT res_county)::BIGINT AS counties FROM case_reports GROUP BY res_state"
)
