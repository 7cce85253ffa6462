"""Column expressions shared by the reports: time literals, calendar grains, ratios, flags.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def at(moment: str) -> Column:
    """A ``timestamp_ntz`` literal; a bare date means midnight of that day."""
    return F.lit(moment).cast("timestamp_ntz")


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def flag(condition: Column) -> Column:
    """1 where the condition holds, else 0 (also when it is NULL)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def year_of(ts: str | Column = "created_at") -> Column:
    return F.year(col(ts))


def month_of(ts: str | Column = "created_at") -> Column:
    return F.month(col(ts))


def quarter_of(ts: str | Column = "created_at") -> Column:
    return F.quarter(col(ts))


def weekday_monday0(ts: str | Column = "created_at") -> Column:
    """0 for Monday through 6 for Sunday."""
    return F.weekday(col(ts))


def sunday_week_start(ts: str | Column = "created_at") -> Column:
    """The Sunday that opens the Sunday-to-Saturday week of a timestamp."""
    d = F.to_date(col(ts))
    return F.date_sub(d, F.dayofweek(d) - 1)


def sunday_week_of_year(ts: str | Column = "created_at") -> Column:
    """Week of the year, 0-53, with weeks starting on Sunday.

    Days before the year's first Sunday fall in week 0, so 2013-01-01 is week 0,
    2013-01-06 week 1 and 2012-12-30 week 53.
    """
    d = F.to_date(col(ts))
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def sunday_year_week(ts: str | Column = "created_at") -> Column:
    """Year and week as yyyyww, for Sunday-to-Saturday weeks that belong to the year
    of their Sunday: 2012-12-30 and 2013-01-01 are 201253, 2013-01-06 is 201301."""
    u = sunday_week_start(ts)
    return (F.year(u) * 100 + F.floor((F.dayofyear(u) + 6) / 7)).cast("int")


def window_filter(ts: str | Column = "created_at", *, gt: str | None = None,
                  ge: str | None = None, lt: str | None = None,
                  le: str | None = None) -> Column:
    """A conjunction of bounds on a timestamp; each bound keeps its own strictness."""
    c = col(ts)
    cond = F.lit(True)
    if gt is not None:
        cond = cond & (c > at(gt))
    if ge is not None:
        cond = cond & (c >= at(ge))
    if lt is not None:
        cond = cond & (c < at(lt))
    if le is not None:
        cond = cond & (c <= at(le))
    return cond
