"""Date keys and calendar attributes.

Dates are keyed as integers ``yyyymmdd`` (days) and ``yyyymm`` (months), the warehouse's join and
partition keys. All functions are built-in Spark expressions, so they stay inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: Column | str) -> Column:
    """Integer ``yyyymmdd`` of a date or timestamp; NULL gives NULL."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_key(c: Column | str) -> Column:
    """Integer ``yyyymm`` of a date or timestamp; NULL gives NULL."""
    d = _col(c)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def date_from_key(c: Column | str) -> Column:
    """The date of an integer ``yyyymmdd`` key."""
    k = _col(c)
    return F.make_date(F.floor(k / 10000).cast("int"), (F.floor(k / 100) % 100).cast("int"), (k % 100).cast("int"))


def year_from_key(c: Column | str) -> Column:
    """The year of a ``yyyymmdd`` key (``key div 10000``)."""
    return F.floor(_col(c) / 10000).cast("int")


def months_between_keys(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from month key ``earlier`` to month key ``later``."""
    a, b = _col(later), _col(earlier)
    return ((F.floor(a / 100) - F.floor(b / 100)) * 12 + (a % 100) - (b % 100)).cast("int")


def iso_weekday(c: Column | str) -> Column:
    """ISO day of week: Monday = 1 ... Sunday = 7."""
    return ((F.dayofweek(_col(c)) + 5) % 7 + 1).cast("int")


def iso_week(c: Column | str) -> Column:
    """ISO 8601 week number (weeks start on Monday; week 1 holds the first Thursday)."""
    return F.weekofyear(_col(c)).cast("int")


def iso_year(c: Column | str) -> Column:
    """ISO 8601 week-based year: the calendar year of the Thursday of the date's week."""
    d = _col(c)
    return F.year(F.date_add(d, 4 - iso_weekday(d))).cast("int")


def calendar_attributes(c: Column | str) -> list[Column]:
    """The calendar dimension's attributes of a date, Sunday = 1 for the day of week."""
    d = _col(c)
    return [
        date_key(d).alias("date_key"),
        d.alias("date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        F.dayofweek(d).alias("day_of_week"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
    ]


def stamp_columns(prefix: str, day) -> dict[str, Column]:
    """Integer year, month and day columns of a run date, e.g. ``execution_year`` ..."""
    return {
        f"{prefix}_year": F.lit(day.year).cast("int"),
        f"{prefix}_month": F.lit(day.month).cast("int"),
        f"{prefix}_day": F.lit(day.day).cast("int"),
    }
