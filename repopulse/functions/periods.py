"""Period labels.

Weeks are the C library's ``%Y-W%W``: they start on Monday, the days of a year
before its first Monday are week ``00``, and a week that spans New Year gives
two labels. They are not ISO weeks, so ``weekofyear`` cannot be used. Months
are ``yyyy-MM``. Labels of both grains sort as text in time order, which is
what lets windows, running sums and backlogs order by the label itself.

All expressions read the session time zone, which ``repopulse.session.prepare``
pins to UTC.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("weekly", "monthly")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def week_label(ts) -> Column:
    """``yyyy-Www`` with Monday-based weeks numbered from 00; NULL stays NULL."""
    if isinstance(ts, str):
        t = _quoted(ts)
        return F.expr(
            f"concat(lpad(cast(year({t}) as string), 4, '0'), '-W', "
            f"lpad(cast(cast(floor((dayofyear({t}) + 6 - weekday({t})) / 7) as int) as string), 2, '0'))"
        )
    t = _col(ts)
    week = F.floor((F.dayofyear(t) + F.lit(6) - F.weekday(t)) / F.lit(7)).cast("int")
    return F.concat(
        F.lpad(F.year(t).cast("string"), 4, "0"),
        F.lit("-W"),
        F.lpad(week.cast("string"), 2, "0"),
    )


def month_label(ts) -> Column:
    """``yyyy-MM`` of the time; NULL stays NULL."""
    if isinstance(ts, str):
        t = _quoted(ts)
        return F.expr(f"concat(lpad(cast(year({t}) as string), 4, '0'), '-', lpad(cast(month({t}) as string), 2, '0'))")
    t = _col(ts)
    return F.concat(
        F.lpad(F.year(t).cast("string"), 4, "0"),
        F.lit("-"),
        F.lpad(F.month(t).cast("string"), 2, "0"),
    )


def period_label(ts, grain: str) -> Column:
    if grain == "weekly":
        return week_label(ts)
    if grain == "monthly":
        return month_label(ts)
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def display_label(period) -> Column:
    """Rewrite ``2023-08`` as ``2023-Aug``; any other label is returned unchanged."""
    p = _col(period)
    is_month = p.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$")
    first_day = F.make_date(F.substring(p, 1, 4).cast("int"), F.substring(p, 6, 2).cast("int"), F.lit(1))
    return F.when(is_month, F.concat(F.substring(p, 1, 5), F.date_format(first_day, "MMM"))).otherwise(p)


def hours_between(start, end) -> Column:
    """``end - start`` in hours, from whole epoch seconds (may be negative)."""
    return (F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))) / F.lit(3600.0)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def spine_labels(start, as_of, grain: str) -> Column:
    """The sorted, distinct period labels of every day from ``start`` to ``as_of``.

    An array expression (no data is read): each day's label in calendar order,
    de-duplicated keeping first occurrences, which is label order. If ``start``
    is after ``as_of`` the spine is the period of ``start`` alone. The array
    holds at most one entry per day of the range, a bound known from the
    arguments, so attaching it to a row is always cheap.
    """
    first, last = as_date(start), as_date(as_of)
    last = max(first, last)
    days = F.sequence(F.lit(first), F.lit(last))
    return F.array_distinct(F.transform(days, lambda d: period_label(d, grain)))





@functools.lru_cache(maxsize=64)
def _spine_values(first: dt.date, last: dt.date, grain: str) -> tuple[str, ...]:
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    return tuple(spark.range(1).select(spine_labels(first, last, grain)).first()[0])


def spine_literal(start, as_of, grain: str) -> Column:
    """The spine labels as a constant array literal.

    Computed once per (start, as_of, grain) with the same expressions as
    ``spine_labels``; as a literal it costs nothing per row.
    """
    first, last = as_date(start), as_date(as_of)
    values = _spine_values(first, max(first, last), grain)
    return F.array(*[F.lit(v) for v in values])
