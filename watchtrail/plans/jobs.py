"""Month-end jobs that write: the monthly refresh and the snapshot archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtrail.operators.panel import build_panel as panel_of
from watchtrail.operators.runs import as_date
from watchtrail.operators.snapshot import build_snapshot as snapshot_of
from watchtrail.plans.history import FIRST_NEW_RUN, apply_run, seeded_store, update_history, update_history_sql
from watchtrail.plans.sql_common import history_records_sql, panel_sql
from watchtrail.plans.sql_snapshot import snapshot_sql
from watchtrail.schemas import EXPECTED_FILES, LIST_NAMES, SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA, panel_schema
from watchtrail.session import work_folder
from watchtrail.sources.csv_io import PanelExport
from watchtrail.sources.literal_rows import literal_rows
from watchtrail.sources.publish import Published
from watchtrail.sources.history_store import HistoryStore
from watchtrail.sources.tables import Feeds, read_table


class RunRefused(RuntimeError):
    """A run is missing files or main lines; nothing was written."""


def check_run_complete(spark: SparkSession, folder: str, run_date) -> None:
    """Refuse a run unless a delivery lists all eight files and both lists have main lines."""
    r = F.lit(str(run_date)).cast("date")
    expected = F.array(*[F.lit(f) for f in EXPECTED_FILES])
    complete = (
        read_table(spark, folder, "deliveries")
        .filter((F.col("run_date") == r) & (F.size(F.array_except(expected, F.col("files"))) == 0))
        .limit(1)
        .count()
    )
    if not complete:
        raise RunRefused(f"run {run_date}: no delivery lists all of {EXPECTED_FILES}")
    main = Feeds(spark, folder).kept("main", run_date)
    lists = {row[0] for row in main.select("list_name").distinct().collect()}
    missing = [name for name in LIST_NAMES if name not in lists]
    if missing:
        raise RunRefused(f"run {run_date}: no main lines for list(s) {missing}")


def refresh(spark: SparkSession, folder: str, store: HistoryStore, run_date, panel_root: str) -> DataFrame:
    """The month-end job on an existing store: check, merge, commit, publish the panel.

    Rerunning it with the same run and store applies nothing twice and
    publishes the same panel again.
    """
    check_run_complete(spark, folder, run_date)
    history = apply_run(store, Feeds(spark, folder), run_date)
    export = PanelExport(spark, panel_root, panel_schema("Country"))
    export.write(panel_of(history))
    return export.read()


def monthly_refresh(
    spark: SparkSession, folder: str, run_date: str = FIRST_NEW_RUN, root: str | None = None
) -> DataFrame:
    """Run the month-end job; returns the written panel.

    ``root`` is a lasting folder that holds the history and the panel from month
    to month.  The first run there, or a run without it, starts from the saved
    history.
    """
    check_run_complete(spark, folder, run_date)  # before anything is written
    root = root or work_folder(spark, "refresh")
    store = seeded_store(spark, folder, f"{root}/history")
    return refresh(spark, folder, store, run_date, f"{root}/panel")


def publish_vintages(spark: SparkSession, folder: str, root: str, run_dates) -> DataFrame:
    """Run the month-end job for each run on the store in ``root``, keeping every panel as published.

    A refused run leaves the store as it was.  A run that was applied before, but
    whose panel a stop left unpublished, is only published.

    The snapshots are built together, each row once: a run brings the rows that it is
    the first to have, and the store has the others from the runs before it.
    """
    panels = Published(spark, f"{root}/panels")
    published = panels.current()
    runs = []
    for run in sorted({as_date(d) for d in run_dates}):
        if run.isoformat() in published:
            continue
        try:
            check_run_complete(spark, folder, run)
        except RunRefused:
            continue
        runs.append(run)
    feeds, rows = Feeds(spark, folder), f"{work_folder(spark, 'vintages')}/rows"
    if runs:
        snapshot_of(feeds.only(runs), first_of=F.array(*[F.lit(run) for run in runs])).write.parquet(rows)
    for run in runs:
        new_rows = spark.read.parquet(rows).filter(F.col("Rep_date") == F.lit(run))
        history = apply_run(seeded_store(spark, folder, f"{root}/history"), feeds, run, new_rows)
        panel = panel_of(history, sort=False).select(F.lit(run).alias("run_date"), "*")
        panels.publish(run.isoformat(), panel.write.parquet)
    vintages = panels.read(lambda paths: spark.read.parquet(*paths))
    if vintages is None:
        return panel_of(read_table(spark, folder, "saved_history")).select(F.current_date().alias("run_date"), "*").limit(0)
    return vintages


def panel_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """Every country panel as the month-end job published it, run by run."""
    runs = Feeds(spark, folder).raw("main").select("run_date").distinct().collect()  # one per month
    return publish_vintages(spark, folder, work_folder(spark, "vintages"), [row["run_date"] for row in runs])


def archive_runs(spark: SparkSession, folder: str, root: str, run_dates=None) -> DataFrame:
    """Write (or rebuild) the snapshots of runs into an archive; returns the archive.

    Each run's rows go to their own folder (one partition per run date) in a
    single write; pointer rows appended afterwards make them the current
    version of those runs.  Rebuilding a run replaces exactly that run, a
    reader never sees half a run, and nothing is deleted.
    """
    feeds = Feeds(spark, folder)
    snap = snapshot_of(feeds)
    if run_dates is None:
        # One date per landed run: a short list that names the pointers.
        run_dates = [r[0] for r in feeds.raw("main").select("run_date").distinct().collect() if r[0] is not None]
    run_dates = sorted(as_date(d) for d in run_dates)
    snap = snap.filter(F.col("Rep_date").isin([F.lit(d) for d in run_dates]))
    archive = Published(spark, root)

    def write(path):
        rows = snap.withColumn("_run", F.col("Rep_date")).hint("rebalance", F.col("_run"))
        rows.write.partitionBy("_run").parquet(path)
        written = spark.read.schema("_run date").parquet(path).distinct().collect()  # a run may have no rows
        folders = {row["_run"]: f"_run={row['_run']}" for row in written}
        return {d.isoformat(): folders.get(d) for d in run_dates}

    archive.publish_many(write)
    return read_archive(spark, root)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Current version of every archived run, as one table."""
    df = Published(spark, root).read(lambda paths: spark.read.schema(SNAPSHOT_SCHEMA).parquet(*paths))
    return df if df is not None else literal_rows(spark, SNAPSHOT_SCHEMA, [])


def snapshot_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots of every landed run as one table partitioned by run date."""
    return archive_runs(spark, folder, work_folder(spark, "archive")).select(*SNAPSHOT_COLUMNS)


def panel_restatements(spark: SparkSession, folder: str, run_date: str = FIRST_NEW_RUN) -> DataFrame:
    """Past panel cells that change after one monthly merge (backdated removals)."""
    saved = read_table(spark, folder, "saved_history")
    after_history = update_history(spark, folder, run_date)  # written once, read by each part of the panel
    before = panel_of(saved, sort=False).alias("b")
    after = panel_of(after_history, sort=False).alias("a")
    j = before.join(after, ["Country", "Date"], "left").filter(F.col("Date") < F.lit(run_date).cast("date"))
    differs = F.lit(False)
    for m in ("levels", "additions", "removals", "change"):
        differs = differs | ~F.col(f"b.{m}").eqNullSafe(F.col(f"a.{m}"))
    return j.filter(differs).select(
        "Country",
        "Date",
        F.col("b.levels").alias("levels_before"),
        F.col("a.levels").alias("levels_after"),
        F.col("b.removals").alias("removals_before"),
        F.col("a.removals").alias("removals_after"),
    )


def _panel_restatements_sql() -> str:
    def panel(table):
        return panel_sql(
            history_records_sql(table),
            f"SELECT DISTINCT Rep_date AS Date FROM {table} WHERE Rep_date IS NOT NULL",
        )

    return f"""
WITH newh AS ({update_history_sql('saved_history', FIRST_NEW_RUN)}),
b AS ({panel('saved_history')}),
a AS ({panel('newh')})
SELECT b.Country, b.Date, b.levels AS levels_before, a.levels AS levels_after,
       b.removals AS removals_before, a.removals AS removals_after
FROM b LEFT JOIN a ON a.Country = b.Country AND a.Date = b.Date
WHERE b.Date < DATE '{FIRST_NEW_RUN}' AND (a.Country IS NULL OR b.levels <> a.levels OR b.additions <> a.additions
      OR b.removals <> a.removals OR b.change <> a.change)
"""


PANEL_RESTATEMENTS_SQL = _panel_restatements_sql()


def _monthly_refresh_sql() -> str:
    return f"""
WITH newh AS ({update_history_sql('saved_history', FIRST_NEW_RUN)})
{panel_sql(history_records_sql('newh'), "SELECT DISTINCT Rep_date AS Date FROM newh WHERE Rep_date IS NOT NULL").strip().replace('WITH recs AS', ', recs AS', 1)}
"""


MONTHLY_REFRESH_SQL = _monthly_refresh_sql()


def _snapshot_archive_sql() -> str:
    return snapshot_sql()


SNAPSHOT_ARCHIVE_SQL = _snapshot_archive_sql()
