"""Date decoding and calendar attributes.

Arrival and departure dates arrive as day counts since 1960-01-01 stored in doubles.
They are rounded half away from zero before decoding, so 20546.5 becomes 2016-04-03.
Weeks are numbered from Sunday: days before the first Sunday of the year are week 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of the day counts in the arrival export.
EPOCH = "1960-01-01"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_days(days: Column | str) -> Column:
    """Day count rounded half away from zero, as an int (2.5 -> 3, -2.5 -> -3)."""
    return F.round(_col(days)).cast("int")


def epoch_days_to_date(days: Column | str, epoch: str = EPOCH) -> Column:
    """``epoch`` plus the rounded day count; NULL stays NULL."""
    return F.date_add(F.lit(epoch).cast("date"), rounded_days(days))


def year_of(d: Column | str) -> Column:
    """Calendar year of a date or timestamp."""
    return F.year(_col(d))


def sunday_week(d: Column | str) -> Column:
    """Sunday-based week of the year, 0-53, as bigint."""
    d = _col(d)
    return F.floor((F.dayofyear(d) + F.lit(7) - F.dayofweek(d)) / F.lit(7)).cast("long")


def month_index(d: Column | str) -> Column:
    """Months since year 0 (year * 12 + month - 1), for comparing calendar months."""
    d = _col(d)
    return F.year(d) * 12 + F.month(d) - 1


def calendar_columns(d: Column | str) -> list[Column]:
    """The calendar dimension's attributes of a date column, all bigint but the date."""
    d = _col(d)
    return [
        d.alias("date"),
        F.dayofmonth(d).cast("long").alias("day"),
        F.month(d).cast("long").alias("month"),
        F.year(d).cast("long").alias("year"),
        F.quarter(d).cast("long").alias("quarter"),
        F.dayofweek(d).cast("long").alias("dayofweek"),
        sunday_week(d).alias("weekofyear"),
    ]


def parse_mmddyyyy(text: Column | str) -> Column:
    """Parse an eight-digit ``MMDDYYYY`` date; anything else (e.g. ``D/S``) gives NULL."""
    text = _col(text)
    return F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, "MMddyyyy"))
