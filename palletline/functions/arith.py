"""Null-aware arithmetic shared by measures and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def as_double(col: Column | str) -> Column:
    return _c(col).cast("double")


def safe_div(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double: 0 when ``den`` is 0 or NULL, else the
    quotient (NULL when ``num`` is NULL)."""
    n, d = as_double(num), as_double(den)
    return F.when(d.isNull() | (d == 0), F.lit(0.0)).otherwise(n / d)


def ratio_or_zero(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double with NULLs read as 0; 0 when ``den`` is 0."""
    n = F.coalesce(as_double(num), F.lit(0.0))
    d = F.coalesce(as_double(den), F.lit(0.0))
    return F.when(d == 0, F.lit(0.0)).otherwise(n / d)


def zero_if_null(col: Column | str) -> Column:
    return F.coalesce(_c(col), F.lit(0))


def money(col: Column | str) -> Column:
    """Revenue-scale sum type: decimal(28,4)."""
    return _c(col).cast("decimal(28,4)")


def sum_money(col: Column | str) -> Column:
    """Exact revenue sum as decimal(28,4), NULL when every value is NULL."""
    return F.sum(_c(col)).cast("decimal(28,4)")


def sum_long(col: Column | str) -> Column:
    return F.sum(_c(col)).cast("bigint")


def mean_double(col: Column | str) -> Column:
    """Exact mean (decimal arithmetic for decimals) returned as a double."""
    return F.avg(_c(col)).cast("double")


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true; 0 (never NULL) when none."""
    return F.count_if(cond).cast("bigint")


def trunc_int(col: Column | str) -> Column:
    """Truncate toward zero to an int (SQL integer-average semantics)."""
    c = as_double(col)
    return F.when(c.isNull(), F.lit(None).cast("int")).otherwise(
        F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c)).cast("int"))


def ntz(value) -> Column:
    """A wall-clock timestamp literal (no zone), independent of the Python
    process's and the session's time zones."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
