"""Listing spells: unbroken runs of consecutive landed runs in which a pair is listed.

Presence is first reduced to distinct ``(key, group, run number)`` with
partial aggregation, so every later window sees at most one row per run and
key, however many snapshot rows a hot entity produces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtrail.operators.runs import run_at, run_number


def presence(rows: DataFrame, runs: Column, group: str = "Country", date_col: str = "Rep_date") -> DataFrame:
    """Distinct ``(Ent_num, group, _run)`` of rows with both present, in calendar runs."""
    return (
        rows.filter(F.col("Ent_num").isNotNull() & F.col(group).isNotNull())
        .select("Ent_num", group, run_number(F.col(date_col), runs).cast("int").alias("_run"))
        .filter(F.col("_run") > 0)
        .distinct()
    )


def listing_spells(present: DataFrame, runs: Column, group: str = "Country") -> DataFrame:
    """One row per spell: first run, first run after it (null if still listed), runs."""
    w = Window.partitionBy("Ent_num", group).orderBy("_run")
    islands = present.withColumn("_island", F.col("_run") - F.row_number().over(w))
    spells = islands.groupBy("Ent_num", group, "_island").agg(
        F.min("_run").alias("_start"), F.max("_run").alias("_end"), F.count(F.lit(1)).alias("n_runs")
    )
    return spells.select(
        "Ent_num",
        group,
        run_at(runs, F.col("_start")).alias("add_date"),
        F.when(F.col("_end") < F.size(runs), run_at(runs, F.col("_end") + 1)).alias("removal_date"),
        F.col("n_runs").cast("bigint").alias("n_runs"),
        "_start",
        "_end",
    )


def run_flows(present: DataFrame, runs: Column, group: str = "Country") -> DataFrame:
    """Per ``(group, run)``: members, spells starting, and spells ended just before.

    Spell starts and ends come from the previous and next run of the same
    key (``lag``/``lead`` over at most one row per run).  Starts at the first
    run are not counted as additions.
    """
    w = Window.partitionBy("Ent_num", group).orderBy("_run")
    run = F.col("_run")
    marked = present.withColumns(
        {"_prev": F.lag("_run").over(w), "_next": F.lead("_run").over(w)}
    )
    starts = (run > 1) & (F.col("_prev").isNull() | (F.col("_prev") != run - 1))
    ends = (run < F.size(runs)) & (F.col("_next").isNull() | (F.col("_next") != run + 1))
    # One pass over the marked rows: the member itself at its run, and the
    # end of its spell at the following run when the spell ends there.
    events = F.explode(
        F.array(
            F.struct(run.alias("_run"), F.lit(1).alias("_lv"), starts.cast("int").alias("_add"), F.lit(0).alias("_rem")),
            F.when(ends, F.struct((run + 1).alias("_run"), F.lit(0).alias("_lv"), F.lit(0).alias("_add"), F.lit(1).alias("_rem"))),
        )
    ).alias("_ev")
    flows = (
        marked.select(group, events)
        .filter(F.col("_ev").isNotNull())
        .select(group, "_ev._run", "_ev._lv", "_ev._add", "_ev._rem")
    )
    groups = present.select(group).distinct()
    grid = groups.select(
        group,
        F.explode(F.sequence(F.lit(1), F.size(runs))).alias("_run"),
        F.lit(0).alias("_lv"),
        F.lit(0).alias("_add"),
        F.lit(0).alias("_rem"),
    )
    return (
        flows.unionByName(grid)
        .groupBy(group, "_run")
        .agg(
            F.sum("_lv").cast("bigint").alias("levels"),
            F.sum("_add").cast("bigint").alias("additions"),
            F.sum("_rem").cast("bigint").alias("removals"),
        )
        .withColumn("Date", run_at(runs, F.col("_run")))
    )
