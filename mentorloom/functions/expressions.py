"""Column expressions shared by the operators.

All helpers build JVM-side Catalyst expressions, so they stay inside
whole-stage code generation; none of them calls back into Python.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(col_or(first), F.lit(" "), col_or(last))


def round_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den rounded to 2 decimals, halves away from zero, from the exact ratio.

    Works on integral inputs with integer arithmetic only, so no binary
    floating point rounding creeps in: q = (200|n| + d) div (2d) is the
    ratio in hundredths rounded half up, and the sign of n is put back.
    NULL when the denominator is 0 or NULL.
    """
    n = col_or(num).cast("long")
    d = col_or(den).cast("long")
    a = F.abs(n) * 200 + d
    b = d * 2
    q = ((a - F.pmod(a, b)) / b).cast("long")
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(
        F.signum(n) * q / F.lit(100.0)
    )


def mean(total: Column | str, count: Column | str) -> Column:
    """Exact integer sum over a count, as a double; NULL when the count is 0."""
    c = col_or(count)
    return F.when(c > 0, col_or(total).cast("double") / c.cast("double"))


def is_filled(c: Column | str, numeric: bool = False) -> Column:
    """The platform's notion of "required": not NULL, not '' (text) and not 0 (numbers)."""
    c = col_or(c)
    if numeric:
        return F.coalesce(c != F.lit(0), F.lit(False))
    return F.coalesce(c != F.lit(""), F.lit(False))


def longer_than(c: Column | str, limit: int) -> Column:
    """True when a non-NULL string has more than ``limit`` characters."""
    return F.coalesce(F.length(col_or(c)) > F.lit(limit), F.lit(False))


def is_true(c: Column | str) -> Column:
    """NULL-safe truth test: NULL counts as false."""
    return F.coalesce(col_or(c), F.lit(False))


def ts_ntz(value: _dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def month_start(c: Column | str) -> Column:
    """First instant of the timestamp's calendar month, as TIMESTAMP_NTZ."""
    c = col_or(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def months_before(as_of: _dt.datetime, months: int) -> _dt.datetime:
    """Calendar-month subtraction, clamping the day to the target month's length."""
    total = as_of.year * 12 + (as_of.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    next_first = _dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_first - _dt.timedelta(days=1)).day
    return as_of.replace(year=year, month=month, day=min(as_of.day, last_day))


_ESCAPED = re.compile(r"\\(.?)", re.DOTALL)


def like_term(term: str) -> str:
    """A LIKE pattern that matches values containing ``term``.

    '%' and '_' in the term keep their wildcard meaning. A backslash escapes
    the next character; one before an ordinary character is dropped, since
    it would escape nothing, and a trailing one is dropped too.
    """
    kept = _ESCAPED.sub(lambda m: m[0] if m[1] in ("\\", "%", "_") else m[1], term)
    return f"%{kept}%"


def contains_ci(c: Column | str, term: str) -> Column:
    """Case-insensitive contains with LIKE wildcards; NULL values never match."""
    return F.coalesce(col_or(c).ilike(like_term(term)), F.lit(False))


def any_contains_ci(cols: list[str], term: str) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | contains_ci(c, term)
    return cond


def text_or_null(c: Column | str) -> Column:
    """Text as inserted into a notice: a NULL value prints as 'null'."""
    return F.coalesce(col_or(c).cast("string"), F.lit("null"))
