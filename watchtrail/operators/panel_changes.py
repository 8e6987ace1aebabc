"""What each run changes in a stored panel, so that the panel and its copies can follow.

The panel only counts listing records, and a run adds and removes few of them.  One
aggregation finds the runs at which each record appears or goes.  Everything after it
works on counts per country, date and run, whose number doesn't grow with the
entities.  ``apply_changes`` merges reported changes into a panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchtrail.functions.countries import is_excluded, recode_country
from watchtrail.functions.dates import period_labels
from watchtrail.schemas import PANEL_METRICS

CELL = ["Country", "Date"]


def record_moves(first: DataFrame, applied: DataFrame, n_runs: int) -> DataFrame:
    """``Country``, ``add_date``, ``removal_date``, ``_run`` and ``n``: records more (or fewer) from that run on.

    ``first`` is the history before all runs (run 0), ``applied`` the result of
    ``apply_runs`` with run numbers.
    """
    record = ["Ent_num", "Country", "add_date", "removal_date"]
    start, closed = F.greatest("_run", F.lit(1)), F.col("_closed_at")
    # A version is open until the run that closes it, and carries its removal date from then on.
    stays = F.array(
        F.struct(F.when(closed.isNull(), F.col("removal_date")).alias("removal_date"), start.alias("s"), F.coalesce(closed - 1, F.lit(n_runs)).alias("e")),
        F.struct(F.when(closed.isNotNull(), F.col("removal_date")).alias("removal_date"), closed.alias("s"), F.when(closed.isNotNull(), F.lit(n_runs)).alias("e")),
    )
    later = applied.select("Ent_num", "Country", "add_date", F.inline(stays)).filter("s <= e")
    before = first.select(*record, F.lit(0).alias("s"), F.lit(0).alias("e"))
    held = before.unionByName(later).filter("Country is not null").groupBy(*record).agg(F.collect_set(F.struct("s", "e")).alias("_stays"))
    held = held.select(*record, F.array_distinct(F.flatten(F.transform("_stays", lambda i: F.sequence(i["s"], i["e"])))).alias("_at"))
    moves = F.concat(
        F.transform(F.filter("_at", lambda k: ~F.array_contains("_at", k - 1)), lambda k: F.struct(k.alias("_run"), F.lit(1).alias("n"))),
        F.transform(F.filter("_at", lambda k: (k < n_runs) & ~F.array_contains("_at", k + 1)), lambda k: F.struct((k + 1).alias("_run"), F.lit(-1).alias("n"))),
    )
    moved = held.select("Country", "add_date", "removal_date", F.inline(moves)).withColumn("Country", recode_country(F.col("Country")))
    return moved.filter(~is_excluded(F.col("Country"))).groupBy("Country", "add_date", "removal_date", "_run").agg(F.sum("n").alias("n"))


def panels_by_run(moves: DataFrame, dates: DataFrame, n_runs: int) -> DataFrame:
    """The panel after each run, with its ``_run``.

    ``moves`` are those of ``record_moves``.  ``dates`` has each ``Date`` that the calendar
    holds after a ``_run``.
    """
    every_run = F.explode(F.sequence(F.lit(0), F.lit(n_runs))).alias("_run")
    by_run = Window.partitionBy("Country").orderBy("_run")
    records = moves.select("Country", "_run", "n").unionByName(moves.select("Country").distinct().select("Country", every_run, F.lit(0).cast("long").alias("n")))
    listed = records.groupBy("Country", "_run").agg(F.sum("n").alias("n")).withColumn("_records", F.sum("n").over(by_run)).filter("_records > 0")
    grid = listed.select("Country", "_run").join(dates, "_run").withColumns({"_e": F.lit(0).cast("long"), "_r": F.lit(0).cast("long")})

    # A record counts at its dates from the run on at which it appears.
    flows = F.array(F.struct(F.col("add_date").alias("Date"), F.col("n").alias("_e"), F.lit(0).cast("long").alias("_r")), F.struct(F.col("removal_date").alias("Date"), F.lit(0).cast("long").alias("_e"), F.col("n").alias("_r")))
    changed = moves.select("Country", "_run", F.inline(flows)).filter("Date is not null").groupBy(*CELL, "_run").agg(F.sum("_e").alias("_e"), F.sum("_r").alias("_r"))
    counted = changed.select(*CELL, F.explode(F.sequence("_run", F.lit(n_runs))).alias("_run"), "_e", "_r").join(grid.select(*CELL, "_run"), [*CELL, "_run"], "left_semi")
    cells = grid.select(*CELL, "_run", "_e", "_r").unionByName(counted).groupBy(*CELL, "_run").agg(F.sum("_e").alias("_e"), F.sum("_r").alias("removals"))

    first = F.col("Date") == F.col("_first")
    additions = F.when(first, 0).otherwise(F.col("_e"))
    up_to = Window.partitionBy("Country", "_run").orderBy("Date").rowsBetween(Window.unboundedPreceding, 0)
    firsts = dates.groupBy("_run").agg(F.min("Date").alias("_first"))
    levels = F.sum(F.when(first, F.col("_e")).otherwise(F.col("_e") - F.col("removals"))).over(up_to)
    return cells.join(firsts, "_run").select("_run", *CELL, levels.alias("levels"), additions.cast("long").alias("additions"), "removals", (additions - F.col("removals")).cast("long").alias("change"))


def changes_between(panels: DataFrame) -> DataFrame:
    """Cells that differ from the run before: ``op`` and signed differences of all metrics."""
    before = panels.select((F.col("_run") + 1).alias("_run"), *CELL, *[F.col(m).alias(f"_{m}") for m in PANEL_METRICS])
    last = panels.agg(F.max("_run")).scalar()
    both = panels.filter("_run > 0").join(before.filter(F.col("_run") <= last), ["_run", *CELL], "full")
    op = F.when(F.col("_levels").isNull(), "added").when(F.col("levels").isNull(), "removed").when(F.expr("levels <> _levels or additions <> _additions or removals <> _removals"), "changed")
    signed = [(F.coalesce(m, F.lit(0)) - F.coalesce(f"_{m}", F.lit(0))).cast("long").alias(m) for m in PANEL_METRICS]
    return both.withColumn("op", op).filter("op is not null").select("_run", *CELL, "op", *signed)


def apply_changes(panel: DataFrame, changes: DataFrame) -> DataFrame:
    """A panel after some runs' changes, which have ``run_date``, ``op`` and signed differences."""
    kept = panel.select(*CELL, F.lit(None).cast("date").alias("run_date"), F.lit("kept").alias("op"), *PANEL_METRICS)
    merged = kept.unionByName(changes.select(*kept.columns)).groupBy(*CELL).agg(
        *[F.sum(m).alias(m) for m in PANEL_METRICS], F.max_by("op", F.coalesce("run_date", F.lit("0001-01-01").cast("date"))).alias("op")
    )
    return merged.filter("op <> 'removed'").select(*CELL, *period_labels(F.col("Date")), *PANEL_METRICS)
