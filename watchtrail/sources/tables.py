"""Landed tables.

Each feed table holds the lines of every landed file of one feed kind, with
the run date and list name of the file they came from.  ``read_table`` takes
the folder holding the tables; nothing here names a fixed location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtrail.functions.keys import kept_rows
from watchtrail.schemas import FEED_TABLES


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Feeds:
    """The four landed feed tables of a folder, read lazily."""

    def __init__(self, spark: SparkSession, folder: str, runs=None):
        self.spark = spark
        self.folder = folder
        self.runs = runs
        self._raw = {}

    def raw(self, kind: str) -> DataFrame:
        """All lines of one feed kind; the table is resolved once per object."""
        if kind not in self._raw:
            df = read_table(self.spark, self.folder, FEED_TABLES[kind])
            self._raw[kind] = df if self.runs is None else df.filter(F.col("run_date").isin(self.runs))
        return self._raw[kind]

    def only(self, runs) -> "Feeds":
        """The same tables with the lines of some runs; the filter reaches the Parquet scan."""
        return Feeds(self.spark, self.folder, list(runs))

    def kept(self, kind: str, run_date=None) -> DataFrame:
        """Lines of one feed kind without trailer lines, optionally of one run.

        The run filter reaches the Parquet scan.
        """
        df = self.raw(kind)
        if run_date is not None:
            df = df.filter(F.col("run_date") == F.lit(run_date).cast("date"))
        return kept_rows(df, kind)
