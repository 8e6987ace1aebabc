"""The run calendar: sorted distinct run dates as one small array value.

The number of runs grows by one a month, not with the data, so the calendar
is computed once as a scalar subquery (partial ``collect_set`` per task, one
tiny merge) and used inside expressions.  Positions in it number the runs
without a join or a global window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def calendar(df: DataFrame, col: str = "run_date") -> Column:
    """Sorted distinct non-null values of ``col`` as an array-valued scalar."""
    return df.agg(F.sort_array(F.collect_set(F.col(col)))).scalar()


def run_number(date: Column, runs: Column) -> Column:
    """1-based position of ``date`` in the calendar; 0 when it is not a run."""
    return F.array_position(runs, date)


def run_at(runs: Column, number: Column) -> Column:
    """Run date with 1-based ``number``; null outside the calendar."""
    return F.get(runs, number - 1)


def month_ends(first: Column, last: Column) -> Column:
    """Every month-end from the month of ``first`` to that of ``last``, inclusive."""
    months = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("interval 1 month"))
    return F.transform(months, lambda m: F.last_day(m))


def as_date(value) -> dt.date:
    """A run date given as ``datetime.date`` or ``'YYYY-MM-DD'`` text."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))
