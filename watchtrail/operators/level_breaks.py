"""Dates at which a series of levels shifts for good.

A series is split into segments.  A split costs the squared distances of the levels
from their segment's mean, and a share of the whole series' squared distances for each
break.  The cheapest split of all is found by dynamic programming over the dates: the
best split up to a date is the best one up to some earlier date and one more segment.
Costs are fractions, so equal ones are recognised: then fewer breaks win, and after
that the earlier first break that differs.

A series has one value for each run, so one group is small, however many entities
it counts.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, DoubleType, StructField, StructType

LEAST_DATES = 3
BREAK_COST = Fraction(1, 10)


def best_breaks(levels: list[int], least: int = LEAST_DATES, share: Fraction = BREAK_COST) -> tuple[int, ...]:
    """Places at which the later segments of the cheapest split begin."""
    sums = [0, *accumulate(levels)]
    squares = [0, *accumulate(x * x for x in levels)]

    def spread(start: int, end: int) -> Fraction:
        return squares[end] - squares[start] - Fraction((sums[end] - sums[start]) ** 2, end - start)

    if len(levels) < 2 * least:
        return ()
    a_break = share * spread(0, len(levels))
    best: dict[int, tuple[Fraction, int, tuple[int, ...]]] = {}
    for end in range(least, len(levels) + 1):
        splits = [(spread(0, end), 0, ())]
        for start in range(least, end - least + 1):
            cost, breaks, places = best[start]
            splits.append((cost + a_break + spread(start, end), breaks + 1, (*places, start)))
        best[end] = min(splits)
    return best[len(levels)][2]


def level_breaks(panel: DataFrame, group: str = "Country", least: int = LEAST_DATES, share: Fraction = BREAK_COST) -> DataFrame:
    """One row per break: ``group``, its ``Date``, and the mean levels of the segments around it."""
    schema = StructType([panel.schema[group], StructField("Date", DateType()), StructField("level_before", DoubleType()), StructField("level_after", DoubleType())])

    def breaks(series: pa.Table) -> pa.Table:
        rows = sorted(zip(series["Date"].to_pylist(), series["levels"].to_pylist()))
        levels = [level for _, level in rows]
        edges = [0, *best_breaks(levels, least, share), len(rows)]
        means = [sum(levels[a:b]) / (b - a) for a, b in zip(edges, edges[1:])]
        dates = [rows[place][0] for place in edges[1:-1]]
        columns = {group: series[group][:1].to_pylist() * len(dates), "Date": dates, "level_before": means[:-1], "level_after": means[1:]}
        return pa.table([pa.array(columns[name], kind) for name, kind in ((group, pa.string()), ("Date", pa.date32()), ("level_before", pa.float64()), ("level_after", pa.float64()))], names=list(columns))

    return panel.select(group, "Date", "levels").groupBy(group).applyInArrow(breaks, schema)
