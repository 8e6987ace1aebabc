"""Date expressions: month-ends and period labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def next_month_end(d: Column) -> Column:
    """First month-end strictly after ``d``: Jan 30 -> Jan 31, Jan 31 -> Feb 29."""
    return F.last_day(F.date_add(d, 1))


def is_month_end(d: Column) -> Column:
    return F.last_day(d) == d


def yrqtr(d: Column) -> Column:
    """Quarter label such as ``2024Q1``."""
    return F.date_format(d, "yyyy'Q'Q")


def yrmon(d: Column) -> Column:
    """Month label such as ``2024-01``."""
    return F.date_format(d, "yyyy-MM")


def period_labels(d: Column):
    return yrqtr(d).alias("yrqtr"), yrmon(d).alias("yrmon")


def removal_on_absence(last_seen: Column, removal: Column, run: Column) -> Column:
    """Removal date the monthly merge gives a row at run ``run``.

    A row that has no removal date and whose pair was last seen before the
    run gets the earlier of the run and the month-end after ``last_seen``;
    any other row keeps its removal date (a removal is never cleared).
    """
    closes = removal.isNull() & (last_seen < run)
    return F.when(closes, F.least(run, next_month_end(last_seen))).otherwise(removal)
