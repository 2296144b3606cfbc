"""Parsing of the feeds' text columns into typed values.

The feeds publish every value as text, with a few spelling variants. These
rules decide exactly which texts count as a month, a date or a number; all
other text becomes null rather than failing the job.

The rules are written with plain string functions (substring_index,
translate, length) rather than regular expressions: they run on every row
of the largest table, and character-class checks by translate are several
times cheaper than a regex match in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions._cols import as_col

_DIGITS = "0123456789"


def _all_digits(s: Column) -> Column:
    """Non-empty text of ASCII digits only."""
    return (F.length(s) > 0) & (F.translate(s, _DIGITS, "") == F.lit(""))


def parse_month(col) -> Column:
    """First day of the month named by the text's first two '-'-separated parts.

    Both parts must be ASCII digits (year 1-9999, month 1-12): '2021-03',
    '2021-3' and '2021-03-31' all give 2021-03-01; '2021/03', month 13, null
    and any other text give null.
    """
    c = as_col(col)
    year_text = F.substring_index(c, "-", 1)
    month_text = F.substring_index(F.substring_index(c, "-", 2), "-", -1)
    ok = (F.instr(c, "-") > 0) & _all_digits(year_text) & _all_digits(month_text)
    year = year_text.try_cast("int")
    month = month_text.try_cast("int")
    return F.when(
        ok & year.between(1, 9999) & month.between(1, 12), F.make_date(year, month, F.lit(1))
    )


def parse_date(col) -> Column:
    """The date of a valid 'yyyy-MM-dd' text, else null ('2021/03/31', '2021-02-30' are null)."""
    c = as_col(col)
    shaped = (
        (F.length(c) == 10)
        & (F.substring(c, 5, 1) == F.lit("-"))
        & (F.substring(c, 8, 1) == F.lit("-"))
        & (F.translate(c, _DIGITS, "") == F.lit("--"))
    )
    return F.when(shaped, F.try_to_date(c, "yyyy-MM-dd"))


def parse_decimal(col) -> Column:
    """A decimal number, surrounding blanks allowed ('1234.0' is 1234.0).

    Only signs, digits, a point and an exponent are accepted; null, empty,
    non-numeric ('NA'), NaN and infinite texts give null.
    """
    t = F.trim(as_col(col))
    shaped = (F.length(t) > 0) & (F.translate(t, _DIGITS + "+-.eE", "") == F.lit(""))
    v = F.when(shaped, t.try_cast("double"))
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def parse_whole(col) -> Column:
    """A whole number written as digits only after trimming blanks; leading zeros allowed ('062' is 62)."""
    t = F.trim(as_col(col))
    return F.when(_all_digits(t), t.try_cast("long"))


def is_month_end(date_col) -> Column:
    """True when the date is the last day of its month."""
    d = as_col(date_col)
    return d == F.last_day(d)
