"""Dense panels of levels, additions, removals and net change.

``build_panel`` follows the monthly process: records are the distinct
``(Ent_num, Country, add_date, removal_date)`` of a history; countries are
recoded and filtered after that distinct, so a recoded pair can count
twice.  Dates are the distinct ``Rep_date`` values of the whole history (or
an explicit calendar).  Additions are the records added on a date (zero on
the first date, whose entries are the opening stock), removals the records
removed on it, and levels the running sum of the opening stock and the
changes.  A record dated off the calendar is never counted.

The dense grid is the distinct groups with the calendar exploded onto each
one: no cross join, and the calendar is a small array with one entry per run.
Flows are counted in one aggregation over the records and the grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtrail.functions.countries import is_excluded, recode_country
from watchtrail.functions.dates import period_labels
from watchtrail.operators.runs import calendar
from watchtrail.operators.spells import run_flows
from watchtrail.schemas import PANEL_METRICS


def listing_records(history: DataFrame, extra=()) -> DataFrame:
    """Distinct records the panel counts, after recoding and exclusions."""
    cols = ["Ent_num", "Country", *extra, "add_date", "removal_date"]
    records = history.filter(F.col("Country").isNotNull()).select(*cols).distinct()
    records = records.withColumn("Country", recode_country(F.col("Country")))
    return records.filter(~is_excluded(F.col("Country")))


def history_calendar(history: DataFrame) -> Column:
    """Distinct ``Rep_date`` of every history row, sorted."""
    return calendar(history, "Rep_date")


def panel_from_records(records: DataFrame, dates: Column, group: str = "Country") -> DataFrame:
    """Dense ``group`` x date panel from listing records and a sorted calendar."""
    # Each record yields its addition and, when removed, its removal from one
    # pass over the distinct records (one shuffle of the history, not two).
    event = F.explode(
        F.array(
            F.struct(F.col("add_date").alias("Date"), F.lit(1).alias("_e"), F.lit(0).alias("_r")),
            F.struct(F.col("removal_date").alias("Date"), F.lit(0).alias("_e"), F.lit(1).alias("_r")),
        )
    ).alias("_ev")
    events = (
        records.select(group, event)
        .select(group, "_ev.Date", "_ev._e", "_ev._r")
        .filter(F.col("Date").isNotNull() & F.array_contains(dates, F.col("Date")))
    )
    grid = records.select(group).distinct().select(
        group, F.explode(dates).alias("Date"), F.lit(0).alias("_e"), F.lit(0).alias("_r")
    )
    counts = (
        events.unionByName(grid)
        .groupBy(group, "Date")
        .agg(F.sum("_e").cast("bigint").alias("_entries"), F.sum("_r").cast("bigint").alias("removals"))
    )
    first = F.col("Date") == F.get(dates, 0)
    additions = F.when(first, F.lit(0).cast("bigint")).otherwise(F.col("_entries"))
    change = additions - F.col("removals")
    running = Window.partitionBy(group).orderBy("Date").rowsBetween(Window.unboundedPreceding, 0)
    levels = F.sum(F.when(first, F.col("_entries")).otherwise(change)).over(running)
    return counts.select(
        group,
        "Date",
        *period_labels(F.col("Date")),
        levels.cast("bigint").alias("levels"),
        additions.alias("additions"),
        "removals",
        change.alias("change"),
    )


def build_panel(history: DataFrame, group: str = "Country", dates: Column | None = None, sort: bool = True) -> DataFrame:
    """The country panel of a history (or a panel by another history column)."""
    extra = () if group == "Country" else (group,)
    records = listing_records(history, extra)
    if group != "Country":
        records = records.filter(F.col(group).isNotNull())
    if dates is None:
        dates = history_calendar(history)
    panel = panel_from_records(records, dates, group)
    return panel.orderBy(group, "Date") if sort else panel


def observed_panel(members: DataFrame, runs: Column, group: str = "Country", sort: bool = True) -> DataFrame:
    """Panel of members actually listed per group at each run.

    ``members`` holds distinct ``(Ent_num, group, _run)``.  Levels count the
    members present; additions and removals count listing spells starting at
    a run and ending just before it, so after the first run levels move by
    exactly the change.
    """
    flows = run_flows(members, runs, group)
    panel = flows.select(
        group,
        "Date",
        *period_labels(F.col("Date")),
        "levels",
        "additions",
        "removals",
        (F.col("additions") - F.col("removals")).alias("change"),
    )
    return panel.orderBy(group, "Date") if sort else panel


def series(panel: DataFrame, group_value: str, metric: str, group: str = "Country") -> DataFrame:
    if metric not in PANEL_METRICS:
        raise ValueError(f"unknown metric {metric!r}; choose one of {PANEL_METRICS}")
    return (
        panel.filter(F.col(group) == F.lit(group_value))
        .select("Date", F.col(metric).cast("bigint").alias("value"))
        .orderBy("Date")
    )
