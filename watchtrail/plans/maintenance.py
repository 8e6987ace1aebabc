"""The stored panel, kept current from what each run changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtrail.operators.history import apply_runs
from watchtrail.operators.panel import build_panel as panel_of
from watchtrail.operators.panel_changes import apply_changes, changes_between, panels_by_run, record_moves
from watchtrail.operators.runs import as_date
from watchtrail.operators.snapshot import build_snapshot as snapshot_of
from watchtrail.plans.history import listed_rows
from watchtrail.schemas import PANEL_METRICS
from watchtrail.session import work_folder
from watchtrail.sources.publish import Published
from watchtrail.sources.tables import Feeds, read_table

FIRST = "first"  # the panel before all runs; every other key is a run date
CHANGES = "run_date date, Country string, Date date, op string, " + ", ".join(f"{m} long" for m in PANEL_METRICS)


def run_changes_of_panel(history: DataFrame, feeds: Feeds, run_dates) -> DataFrame:
    """What each of the runs, all later than the history, changes in its panel."""
    run_dates = sorted(as_date(d) for d in run_dates)
    runs, n_runs = F.array(*[F.lit(d) for d in run_dates]).cast("array<date>"), len(run_dates)
    feeds = feeds.only(run_dates)
    applied = apply_runs(history, snapshot_of(feeds, first_of=runs), runs, listed_rows(feeds), with_run_numbers=True)
    # The merge is written once, without the columns that no panel needs.
    path = f"{work_folder(feeds.spark, 'panel-changes')}/versions"
    applied.select("Ent_num", "Country", "Rep_date", "add_date", "removal_date", "_run", "_closed_at").distinct().write.parquet(path)
    applied = feeds.spark.read.parquet(path)
    since = applied.groupBy(F.col("Rep_date").alias("Date")).agg(F.min(F.greatest("_run", F.lit(1))).alias("since"))
    dates = since.select("Date", F.explode(F.sequence("since", F.lit(n_runs))).alias("_run"))
    dates = dates.unionByName(history.filter("Rep_date is not null").select(F.col("Rep_date").alias("Date"), F.lit(0).alias("_run")).distinct())
    changes = changes_between(panels_by_run(record_moves(history, applied, n_runs), dates, n_runs))
    return changes.select(F.get(runs, F.col("_run") - 1).alias("run_date"), "Country", "Date", "op", *PANEL_METRICS)


def maintain_panel(spark: SparkSession, root: str, first: DataFrame, changes: DataFrame, run_dates) -> None:
    """Store the first panel, unless there is one, and each run's changes.

    Changes of a run that is stored already are replaced, so repeating a run changes nothing.
    """
    store = Published(spark, root)
    if FIRST not in store.current():
        store.publish(FIRST, first.write.parquet)

    def write(path: str) -> dict:
        changes.withColumn("_run", F.col("run_date")).repartition("_run").write.partitionBy("_run").parquet(path)
        written = {row["_run"] for row in spark.read.schema("_run date").parquet(path).distinct().collect()}  # one row a month
        return {as_date(d).isoformat(): f"_run={d}" if as_date(d) in written else None for d in run_dates}

    store.publish_many(write)


def stored_changes(spark: SparkSession, root: str, until=None) -> DataFrame:
    """The changes of all stored runs, or of those up to a run."""
    store = Published(spark, root)
    keys = [key for key in store.current() if key != FIRST and (until is None or key <= str(until))]
    found = store.read(lambda paths: spark.read.schema(CHANGES).parquet(*paths), keys)
    return spark.createDataFrame([], CHANGES) if found is None else found


def maintained_panel(spark: SparkSession, root: str, until=None) -> DataFrame:
    """The stored panel after all runs, or after a run."""
    first = Published(spark, root).read(lambda paths: spark.read.parquet(*paths), [FIRST])
    return apply_changes(first, stored_changes(spark, root, until))


def panel_maintenance(spark: SparkSession, folder: str) -> DataFrame:
    """Which cells of the saved history's panel each landed run adds, removes or changes, and by how much."""
    history, feeds = read_table(spark, folder, "saved_history"), Feeds(spark, folder)
    runs = [row["run_date"] for row in feeds.raw("main").select("run_date").distinct().collect()]  # one per month
    root = work_folder(spark, "maintained-panel")
    maintain_panel(spark, root, panel_of(history, sort=False), run_changes_of_panel(history, feeds, runs), runs)
    return stored_changes(spark, root)
