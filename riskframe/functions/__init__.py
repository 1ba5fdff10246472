"""Column expressions for the credit jobs."""

from riskframe.functions.expressions import (
    DAYS_SENTINEL,
    NOT_LATE_STATUSES,
    as_col,
    col,
    cut,
    days_to_years,
    finite,
    flag_sum,
    flag_value,
    late_flag,
    negate,
    payment_diff,
    payment_ratio,
    per_period,
    ratio,
    recode,
    replace_where,
    safe_log1p,
    sentinel_to_null,
)

__all__ = [
    "DAYS_SENTINEL", "NOT_LATE_STATUSES", "as_col", "col", "cut", "days_to_years", "finite",
    "flag_sum", "flag_value", "late_flag", "negate", "payment_diff", "payment_ratio",
    "per_period", "ratio", "recode", "replace_where", "safe_log1p",
    "sentinel_to_null",
]
