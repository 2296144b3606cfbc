"""Column expressions: text parsing, calendar arithmetic and statistics.

Every function here returns a native Spark Column, so callers stay inside
whole-stage code generation.
"""

from cohortlens.functions.calendar import (
    floor_div,
    month_key,
    month_label,
    received_day,
    received_week,
    unix_day,
)
from cohortlens.functions.parse import (
    is_month_end,
    parse_date,
    parse_decimal,
    parse_month,
    parse_whole,
)
from cohortlens.functions.stats import average_rank, correlation, safe_ratio

__all__ = [
    "average_rank",
    "correlation",
    "floor_div",
    "is_month_end",
    "month_key",
    "month_label",
    "parse_date",
    "parse_decimal",
    "parse_month",
    "parse_whole",
    "received_day",
    "received_week",
    "safe_ratio",
    "unix_day",
]
