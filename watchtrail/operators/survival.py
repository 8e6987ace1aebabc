"""How long listings last, counting those that haven't ended.

Averages over ended listings are too short, since long listings are the ones still
open.  The Kaplan-Meier estimate uses both: of the listings that lasted at least so
many runs, it takes the share that ended then, and multiplies what remains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def survival_curves(spells: DataFrame, group: str = "Country") -> DataFrame:
    """One row per ``group`` and spell length that occurs.

    ``spells`` has ``n_runs`` and ``removal_date``, null while the listing is open.
    Spells are counted by length first, so the windows see a row per length.
    """
    ended = F.col("removal_date").isNotNull()
    lengths = spells.groupBy(group, F.col("n_runs").cast("long").alias("runs")).agg(
        F.count_if(ended).alias("ended"), F.count_if(~ended).alias("still_open")
    )
    by_length = Window.partitionBy(group).orderBy("runs")
    longer = by_length.rowsBetween(0, Window.unboundedFollowing)
    curves = lengths.withColumn("at_risk", F.sum(F.col("ended") + F.col("still_open")).over(longer))
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(by_length.rowsBetween(Window.unboundedPreceding, 0))
    return curves.select(group, "runs", "at_risk", "ended", "still_open", survival.alias("survival"))
