"""Date expressions: strict parsing and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(c: str | Column) -> Column:
    """A date for text of the exact form yyyy-MM-dd naming a real day, else null.

    Never fails: other layouts, times of day, impossible days and junk give null.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(_ISO_DAY), F.try_to_date(col, "yyyy-MM-dd"))


def bi_week(d: Column) -> Column:
    """Week of the year where week 1 holds January 1 and weeks start on Monday."""
    jan1 = F.trunc(d, "year")
    return (F.floor((F.dayofyear(d) - 1 + F.weekday(jan1)) / 7) + 1).cast("int")


def month_name(d: Column) -> Column:
    return F.date_format(d, "MMMM")


def day_name(d: Column) -> Column:
    return F.date_format(d, "EEEE")
