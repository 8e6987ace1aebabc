"""Small summaries of who is listed, from which two runs can be compared.

One theta sketch is kept for each group and run.  It holds all entities while they are
few, and else a random sample of fixed size, chosen by a hash of the entity.  So two
sketches sample alike, and the entities in one but not in the other can be estimated.

With ``2 ** SIZE`` entries, the standard error for ``x`` entities gained or lost, of ``u``
present at either run, is 0.8 % of the square root of ``x * u``.  A sketch takes at most
about 250 KB.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtrail.operators.runs import run_at

SIZE = 14


def listing_sketches(members: DataFrame, runs: Column, group: str = "Country") -> DataFrame:
    """``group``, ``run_date`` and ``sketch`` for each group and run of the calendar, also where nobody is listed.

    ``members`` has ``Ent_num``, ``group`` and ``_run``.
    """
    grid = members.select(group).distinct().select(F.lit(None).cast("long").alias("Ent_num"), group, F.explode(F.sequence(F.lit(1), F.size(runs))).alias("_run"))
    sketches = members.select(grid.columns).unionByName(grid).groupBy(group, "_run").agg(F.theta_sketch_agg("Ent_num", SIZE).alias("sketch"))
    return sketches.select(group, run_at(runs, F.col("_run")).alias("run_date"), "sketch")


def gained_and_lost(sketches: DataFrame, group: str = "Country") -> DataFrame:
    """Estimated entities gained and lost between each two runs at one of which somebody is listed."""
    earlier = sketches.select(group, F.col("run_date").alias("from_run"), F.col("sketch").alias("_from"))
    later = sketches.select(group, F.col("run_date").alias("to_run"), F.col("sketch").alias("_to"))
    pairs = earlier.join(later, group).filter("from_run < to_run")
    pairs = pairs.filter((F.theta_sketch_estimate("_from") > 0) | (F.theta_sketch_estimate("_to") > 0))
    return pairs.select(
        group, "from_run", "to_run",
        F.theta_sketch_estimate(F.theta_difference("_to", "_from")).cast("long").alias("gained"),
        F.theta_sketch_estimate(F.theta_difference("_from", "_to")).cast("long").alias("lost"),
    )
