"""How levels shift over the landed runs: lasting breaks, and entities gained and lost between any two runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchtrail.operators import level_breaks as breaks
from watchtrail.operators import sketches
from watchtrail.plans.spells import observed_panel, panel_members
from watchtrail.session import work_folder


def level_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Dates at which the number of entities listed under a country shifts for good."""
    return breaks.level_breaks(observed_panel(spark, folder))


def listing_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated entities that each country gained and lost between any two runs.

    The summaries are stored first; the answers come from them alone.
    """
    members, runs = panel_members(spark, folder, "Country")
    path = f"{work_folder(spark, 'sketches')}/by-country"
    sketches.listing_sketches(members, runs).write.parquet(path)
    return sketches.gained_and_lost(spark.read.parquet(path))
