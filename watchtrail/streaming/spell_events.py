"""Report each listing that opens or closes as deliveries land, once and only once.

The stream carries delivery manifests, in landing order.  A complete delivery of a run
later than all before it is applied: the pairs listed at its run are compared with the
open spells.  The deliveries of one micro-batch are compared in one pass.

State and reports are one table.  Each micro-batch writes the spells it saw, with the
deliveries that opened and closed them.  Those not closed are the open spells that the
next micro-batch starts from.  A pointer written last makes the table count, so a
micro-batch repeated after a stop either finds its pointer and does nothing, or starts
over and leaves an unused folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watchtrail.operators.snapshot import listed_countries
from watchtrail.operators.spells import presence
from watchtrail.session import work_folder
from watchtrail.sources.publish import Published
from watchtrail.sources.tables import Feeds
from watchtrail.streaming.refresh import DELIVERY_SCHEMA, missing_files

SPELLS = "Ent_num long, Country string, add_date date, removal_date date, opened_by long, closed_by long"


def spells_seen(open_spells: DataFrame, present: DataFrame, runs: list[dt.date], deliveries: list[int]) -> DataFrame:
    """Spells over some applied runs and the run before them.

    ``present`` has the pairs listed at each run, numbered from 1.  ``opened_by`` is null
    for spells that were open before, ``closed_by`` for those that are open after.
    """
    before = open_spells.select("Ent_num", "Country", F.lit(0).alias("_run"), "add_date")
    rows = present.select("Ent_num", "Country", "_run").withColumn("add_date", F.lit(None).cast("date")).unionByName(before)
    island = F.col("_run") - F.row_number().over(Window.partitionBy("Ent_num", "Country").orderBy("_run"))
    spells = rows.withColumn("_island", island).groupBy("Ent_num", "Country", "_island").agg(
        F.min("_run").alias("_start"), F.max("_run").alias("_end"), F.max("add_date").alias("add_date")
    )
    dates, ids = F.array(*[F.lit(run) for run in runs]), F.array(*[F.lit(i).cast("long") for i in deliveries])
    return spells.select(
        "Ent_num", "Country",
        F.coalesce("add_date", F.get(dates, F.col("_start") - 1)).alias("add_date"),
        F.get(dates, F.col("_end")).alias("removal_date"),
        F.get(ids, F.col("_start") - 1).alias("opened_by"),
        F.get(ids, F.col("_end")).alias("closed_by"),
    )


class SpellReporter:
    """The ``foreachBatch`` body; progress and open spells live under ``root``."""

    def __init__(self, spark: SparkSession, folder: str, root: str):
        self.spark = spark
        self.feeds = Feeds(spark, folder)
        self.published = Published(spark, root)

    def _batches(self) -> list[tuple[str, str]]:
        """Number and last run of each micro-batch that applied a run, with its folder, in order."""
        return sorted(self.published.current().items())

    def _read(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(SPELLS)
        return reader.parquet(*paths) if paths else self.spark.range(0).select(*[F.lit(None).cast(kind).alias(name) for name, kind in (c.split() for c in SPELLS.split(", "))])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        done = self._batches()
        number = f"{batch_id:012d}"
        if any(key.startswith(number) for key, _ in done):
            return
        last = dt.date.fromisoformat(done[-1][0].split()[1]) if done else dt.date.min
        # Manifests are a few rows a month.
        complete = batch.filter(F.size(missing_files(F.col("files"))) == 0).select("delivery_id", "run_date", "landed_at").collect()
        applied = []
        for row in sorted(complete, key=lambda r: (r["landed_at"] or dt.datetime.min, r["delivery_id"])):
            if row["run_date"] is not None and row["run_date"] > last:
                applied.append(row)
                last = row["run_date"]
        if not applied:
            return
        runs = [row["run_date"] for row in applied]
        present = presence(listed_countries(self.feeds.only(runs)), F.array(*[F.lit(run) for run in runs]), "Country", "run_date")
        open_spells = self._read([path for _, path in done[-1:]]).filter("closed_by is null")
        seen = spells_seen(open_spells, present, runs, [row["delivery_id"] for row in applied])
        self.published.publish(f"{number} {last}", seen.write.parquet)

    def events(self) -> DataFrame:
        """All reports so far: one row for each spell opened or closed by a delivery."""
        opened = F.struct(F.col("opened_by").alias("delivery_id"), F.lit("opened").alias("event"), F.lit(None).cast("date").alias("removal_date"))
        closed = F.struct(F.col("closed_by").alias("delivery_id"), F.lit("closed").alias("event"), F.col("removal_date"))
        spells = self._read([path for _, path in self._batches()])
        rows = spells.select("Ent_num", "Country", "add_date", F.explode(F.array(opened, closed)).alias("e")).filter("e.delivery_id is not null")
        return rows.select("e.delivery_id", "Ent_num", "Country", "e.event", "add_date", "e.removal_date")


def report_spells(spark: SparkSession, folder: str, manifests_path: str, root: str) -> DataFrame:
    """Process every manifest that has landed under ``manifests_path`` since the last call; returns all reports."""
    reporter = SpellReporter(spark, folder, f"{root}/spells")
    stream = spark.readStream.schema(DELIVERY_SCHEMA).option("recursiveFileLookup", "true").parquet(manifests_path)
    writer = stream.writeStream.foreachBatch(reporter).option("checkpointLocation", f"{root}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
    return reporter.events()


def live_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing that opened or closed over the landed deliveries, with the delivery that showed it."""
    return report_spells(spark, folder, f"{folder.rstrip('/')}/deliveries.parquet", work_folder(spark, "live-spells"))
