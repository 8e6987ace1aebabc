"""Apply runs to the history as delivery manifests land.

A run can only be judged for absences from a complete snapshot, and a file
stream of feed lines could split one run across micro-batches.  So the
stream carries the small delivery manifests instead (one row per landed
folder: run date, landing time, file names), and each micro-batch applies
the runs its manifests announce, in landing order (ties by manifest id):

* a manifest missing any of the eight files is skipped as ``incomplete``;
* one whose run was already applied is skipped as ``repeated``;
* one whose run is earlier than an applied run is skipped as ``late``
  (a late run is repaired by a catch-up or backfill, not by the stream);
* otherwise the run is applied: committed as its own history generation,
  after which the panel is rewritten.

Progress lives in places that survive a restart: the stream checkpoint
(which manifests were read), the history store's commit log (which
delivery produced each generation) and an audit table of every decision.
A replayed micro-batch finds its manifests there and does nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from watchtrail.operators.history import apply_runs
from watchtrail.operators.history import update_history as merge_run
from watchtrail.operators.panel import build_panel as panel_of
from watchtrail.operators.snapshot import build_snapshot as snapshot_of
from watchtrail.operators.snapshot import listed_countries
from watchtrail.plans.history import seeded_store
from watchtrail.schemas import EXPECTED_FILES, panel_schema
from watchtrail.session import work_folder
from watchtrail.sources.csv_io import PanelExport
from watchtrail.sources.history_store import HistoryStore, SharedFiles
from watchtrail.sources.literal_rows import literal_rows
from watchtrail.sources.tables import Feeds, read_table

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType(), True),
        T.StructField("run_date", T.DateType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
        T.StructField("folder", T.StringType(), True),
        T.StructField("files", T.ArrayType(T.StringType()), True),
    ]
)
AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType(), True),
        T.StructField("run_date", T.DateType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("missing", T.ArrayType(T.StringType()), True),
        T.StructField("batch", T.LongType(), True),
    ]
)


def missing_files(files: Column) -> Column:
    expected = F.array(*[F.lit(f) for f in EXPECTED_FILES])
    return F.array_sort(F.array_except(expected, F.coalesce(files, F.array().cast("array<string>"))))


def delivery_status(deliveries: DataFrame) -> DataFrame:
    """Classify manifests as applied, incomplete, repeated or late, in landing order.

    Applied runs only ever increase, so the latest run applied before a
    manifest is the latest run of any earlier complete manifest; a second
    window per run date tells repeats from late runs.  Manifests are a few
    rows per month, so the ordering window over all of them is small.
    """
    order = [F.col("landed_at"), F.col("delivery_id")]
    d = deliveries.withColumn("missing", missing_files(F.col("files")))
    complete = F.size(F.col("missing")) == 0
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_prev_max", F.max(F.when(complete, F.col("run_date"))).over(before))
    applied = complete & (F.col("_prev_max").isNull() | (F.col("run_date") > F.col("_prev_max")))
    d = d.withColumn("_applied", applied)
    same_run_before = Window.partitionBy("run_date").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_was_applied", F.coalesce(F.max(F.col("_applied").cast("int")).over(same_run_before), F.lit(0)))
    status = (
        F.when(~complete, F.lit("incomplete"))
        .when(F.col("_applied"), F.lit("applied"))
        .when(F.col("_was_applied") == 1, F.lit("repeated"))
        .otherwise(F.lit("late"))
    )
    return d.select("delivery_id", "run_date", "landed_at", status.alias("status"), "missing")


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How the streaming refresh treats every landed manifest."""
    return delivery_status(read_table(spark, folder, "deliveries"))


DELIVERY_AUDIT_SQL = """
WITH d AS (SELECT *, list_sort(list_filter(
             ['sdn_main.csv', 'sdn_add.csv', 'sdn_alt.csv', 'sdn_comments.csv',
              'cons_main.csv', 'cons_add.csv', 'cons_alt.csv', 'cons_comments.csv'],
             lambda x: NOT list_contains(files, x))) AS missing FROM deliveries),
o AS (SELECT *, len(missing) = 0 AS complete,
             max(CASE WHEN len(missing) = 0 THEN run_date END) OVER (
               ORDER BY landed_at, delivery_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM d),
a AS (SELECT *, complete AND (prev_max IS NULL OR run_date > prev_max) AS applied FROM o),
r AS (SELECT *, coalesce(max(CAST(applied AS INT)) OVER (PARTITION BY run_date ORDER BY landed_at, delivery_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS was_applied FROM a)
SELECT delivery_id, run_date, CAST(landed_at AS TIMESTAMP) AS landed_at,
       CASE WHEN NOT complete THEN 'incomplete' WHEN applied THEN 'applied'
            WHEN was_applied = 1 THEN 'repeated' ELSE 'late' END AS status, missing
FROM r
"""


class DeliveryApplier:
    """The ``foreachBatch`` body: applies a micro-batch's manifests to the store.

    Decisions are made first, from manifest metadata alone, in landing order.
    The runs to apply are then merged: one run with the monthly merge, several
    runs (a catch-up after an outage) in one pass, whose rows are written once and
    shared by the runs' generations.  Every applied run is committed as
    its own generation, named by its delivery, and the panel is rewritten
    after each one.  The decisions of the batch are appended to the audit
    table at the end; a delivery found in the commit log is never applied
    again, even when its audit row was not written before a stop.
    """

    def __init__(self, spark: SparkSession, folder: str, store: HistoryStore, audit_path: str, panel_path: str):
        self.spark = spark
        self.feeds = Feeds(spark, folder)
        self.store = store
        self.audit_path = audit_path
        self.panel_path = panel_path

    def _audited(self, deliveries: list[int]) -> set[int]:
        """Those of the given deliveries that an earlier batch has decided on."""
        try:
            audit = self.spark.read.schema(AUDIT_SCHEMA).parquet(self.audit_path)
            return {r[0] for r in audit.filter(F.col("delivery_id").isin(deliveries)).select("delivery_id").collect()}
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return set()
            raise

    @staticmethod
    def _source(delivery_id) -> str:
        return f"delivery {delivery_id}"

    def _commit_run(self, history: DataFrame | SharedFiles, row) -> None:
        self.store.write(history, [row["run_date"]], source=self._source(row["delivery_id"]))
        self._publish()

    def _publish(self) -> None:
        PanelExport(self.spark, self.panel_path, panel_schema("Country")).write(panel_of(self.store.read()))

    def _apply(self, rows) -> None:
        runs = [r["run_date"] for r in rows]
        last = self.store.last_run()
        if len(runs) == 1 or (last is not None and runs[0] <= last):
            for row in rows:
                run = row["run_date"]
                self._commit_run(merge_run(self.store.read(), snapshot_of(self.feeds, run), run), row)
            return
        calendar = F.array(*[F.lit(r) for r in runs])
        feeds = self.feeds.only(runs)
        listed = listed_countries(feeds).withColumnRenamed("run_date", "Rep_date")
        merged = apply_runs(self.store.read(), snapshot_of(feeds, first_of=calendar), calendar, listed, with_run_numbers=True)
        for history, row in zip(self.store.write_runs(merged, len(runs)), rows):
            self._commit_run(history, row)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Manifests are control rows (a handful per month), read to the driver
        # to decide the order of work; the data work stays in Spark jobs.
        manifests = batch.withColumn("missing", missing_files(F.col("files"))).select(
            "delivery_id", "run_date", "landed_at", "missing"
        ).collect()
        manifests = sorted(manifests, key=lambda r: (r["landed_at"] or dt.datetime.min, r["delivery_id"]))
        audited = self._audited([row["delivery_id"] for row in manifests])
        applied, sources = self.store.applied()
        decisions, to_apply, replayed = [], [], False
        for row in manifests:
            if row["delivery_id"] in audited:
                continue
            run = row["run_date"]
            if self._source(row["delivery_id"]) in sources:
                status, replayed = "applied", True
            elif row["missing"]:
                status = "incomplete"
            elif run in applied:
                status = "repeated"
            elif applied and run < applied[-1]:
                status = "late"
            else:
                status = "applied"
                to_apply.append(row)
                applied.append(run)
            decisions.append((row["delivery_id"], run, row["landed_at"], status, list(row["missing"] or []), batch_id))
            audited.add(row["delivery_id"])
        if to_apply:
            self._apply(to_apply)
        elif replayed:  # a stop may have come between the commit and its panel
            self._publish()
        if decisions:
            literal_rows(self.spark, AUDIT_SCHEMA, decisions).coalesce(1).write.mode("append").parquet(self.audit_path)


def run_delivery_stream(
    spark: SparkSession,
    folder: str,
    manifests_path: str,
    store: HistoryStore,
    work: str,
) -> None:
    """Process every manifest available under ``manifests_path`` (a file, or a folder of any depth) and stop."""
    reader = spark.readStream.schema(DELIVERY_SCHEMA).option("recursiveFileLookup", "true")
    stream = reader.parquet(manifests_path)
    applier = DeliveryApplier(spark, folder, store, f"{work}/audit", f"{work}/panel")
    query = (
        stream.writeStream.foreachBatch(applier)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _stream(spark: SparkSession, folder: str):
    work = work_folder(spark, "stream")
    store = seeded_store(spark, folder, f"{work}/history")
    run_delivery_stream(spark, folder, f"{folder.rstrip('/')}/deliveries.parquet", store, work)
    return store, work


def stream_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The saved history after the whole delivery stream has been applied."""
    store, _ = _stream(spark, folder)
    return store.read()


def stream_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The country panel the streaming refresh leaves after the whole stream."""
    store, work = _stream(spark, folder)
    if not store.applied()[1]:  # no delivery could be applied
        return panel_of(store.read())
    return PanelExport(spark, f"{work}/panel", panel_schema("Country")).read()
