"""Column expressions used by the credit jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF. Division by zero and the logarithm of
values at or below -1 give NULL rather than infinities (which would poison
later means) or ANSI errors.
"""

from __future__ import annotations

from functools import reduce
from operator import add
from typing import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Monthly bureau statuses that are not late: closed, unknown and on time.
NOT_LATE_STATUSES = ("C", "0", "X")

# Day-count sentinel meaning "not applicable" (about a thousand years ahead).
DAYS_SENTINEL = 365243


def col(name: str) -> Column:
    """A column reference that tolerates any character in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def as_col(c: Column | str) -> Column:
    return col(c) if isinstance(c, str) else c


def days_to_years(c: Column | str) -> Column:
    """Day offsets (negative in the past) to years ago: ``days / -365``."""
    return as_col(c).cast("double") / F.lit(-365.0)


def negate(c: Column | str) -> Column:
    """Offsets into days ago."""
    return -as_col(c)


def per_period(c: Column | str, n: int = 12) -> Column:
    """Annual amount to a per-period amount."""
    return as_col(c).cast("double") / F.lit(float(n))


def ratio(num: Column | str, den: Column | str, on_zero: str = "null") -> Column:
    """``num / den`` as double; NULL when the denominator is 0 or either side is NULL.

    ``on_zero='inf'`` reproduces floating-point division instead (x/0 = +-inf, 0/0 = NaN).
    """
    n = as_col(num).cast("double")
    d = as_col(den).cast("double")
    if on_zero == "inf":
        return (F.when(d != 0, n / d)
                .when(n > 0, F.lit(float("inf")))
                .when(n < 0, F.lit(float("-inf")))
                .when(n == 0, F.lit(float("nan"))))
    return F.try_divide(n, d)


def flag_sum(cols: Iterable[Column | str]) -> Column:
    """Sum of indicator columns; NULL when any of them is NULL."""
    return reduce(add, [as_col(c) for c in cols])


def safe_log1p(c: Column | str) -> Column:
    """``log(1 + x)``, NULL for x <= -1 (outside the logarithm's domain)."""
    x = as_col(c).cast("double")
    return F.when(x > -1, F.log1p(x))


def sentinel_to_null(c: Column | str, value) -> Column:
    """NULL where the column equals a sentinel value."""
    return F.nullif(as_col(c), F.lit(value))


def replace_where(c: Column | str, cond: Column, value) -> Column:
    """Replace values where a condition holds."""
    return F.when(cond, F.lit(value)).otherwise(as_col(c))


def flag_value(c: Column | str, value) -> Column:
    """True where the column equals the value, false otherwise (NULL included)."""
    return as_col(c).eqNullSafe(F.lit(value))


def recode(c: Column | str, mapping: dict, otherwise=None) -> Column:
    """Map listed values to codes; unlisted values become ``otherwise`` (NULL by default)."""
    x = as_col(c)
    expr = None
    for old, new in mapping.items():
        expr = F.when(x == F.lit(old), F.lit(new)) if expr is None else expr.when(x == F.lit(old), F.lit(new))
    return expr.otherwise(F.lit(otherwise)) if otherwise is not None else expr


def late_flag(status: Column | str, ok: Sequence[str] = NOT_LATE_STATUSES) -> Column:
    """1 for a late month, 0 for the listed codes; NULL and any other code are late."""
    return F.when(as_col(status).isin(*ok), F.lit(0)).otherwise(F.lit(1))


def cut(c: Column | str, edges: Sequence[float]) -> Column:
    """1-based bin of left-open, right-closed intervals ``(edges[i-1], edges[i]]``.

    Values at or below the first edge, above the last one, or NULL get NULL.
    """
    x = as_col(c)
    expr = None
    for i in range(1, len(edges)):
        cond = (x > F.lit(float(edges[i - 1]))) & (x <= F.lit(float(edges[i])))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def payment_ratio(paid: Column | str, due: Column | str) -> Column:
    """Share of an instalment paid."""
    return ratio(paid, due)


def payment_diff(due: Column | str, paid: Column | str) -> Column:
    """Amount of an instalment left unpaid."""
    return as_col(due).cast("double") - as_col(paid).cast("double")


def finite(c: Column | str) -> Column:
    """The value when it is a finite number, else NULL."""
    x = as_col(c).cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)
