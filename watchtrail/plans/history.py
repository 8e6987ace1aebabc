"""History jobs: merge runs into the version history and report on stored histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtrail.functions.dates import is_month_end, next_month_end
from watchtrail.operators.history import pick_versions, apply_runs, keyed, pick_order
from watchtrail.operators.history import update_history as merge_run
from watchtrail.operators.runs import as_date, calendar
from watchtrail.operators.snapshot import build_snapshot as snapshot_of
from watchtrail.operators.snapshot import listed_countries
from watchtrail.plans.sql_snapshot import snapshot_sql
from watchtrail.schemas import HISTORY_COLUMNS, PAIR, VERSION_COLUMNS
from watchtrail.session import work_folder
from watchtrail.sources.history_store import HistoryStore
from watchtrail.sources.tables import Feeds, read_table

FIRST_NEW_RUN = "2024-04-30"


def _history_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/saved_history.parquet"


def seeded_store(spark: SparkSession, folder: str, root: str | None = None) -> HistoryStore:
    """A history store whose first generation is the folder's saved history."""
    store = HistoryStore(spark, root or work_folder(spark, "history"))
    if store.latest_commit() is None:
        saved = read_table(spark, folder, "saved_history")
        store.seed(_history_path(folder), saved.agg(F.max("Rep_date")).collect()[0][0])
    return store


def update_history(spark: SparkSession, folder: str, run_date: str = FIRST_NEW_RUN) -> DataFrame:
    """The saved history after merging run ``run_date``, written as a new generation."""
    store = seeded_store(spark, folder)
    return apply_run(store, Feeds(spark, folder), run_date)


def apply_run(store: HistoryStore, feeds: Feeds, run_date, new_rows: DataFrame | None = None) -> DataFrame:
    """Merge one run into the store's latest generation and commit the result.

    A run that an earlier generation of the store already applied is not
    applied again, so a rerun changes nothing.  Any other run is merged by
    the monthly rule, whatever its date.  ``new_rows`` optionally gives the run's
    snapshot without versions that the store has.
    """
    run = as_date(run_date)
    applied_runs, _ = store.applied()
    if run in applied_runs:
        return store.read()
    if new_rows is None:
        merged = merge_run(store.read(), snapshot_of(feeds, run), run)
    else:
        merged = merge_run(store.read(), new_rows, run, listed_rows(feeds.only([run])))
    store.write(merged, [run])
    return store.read()


def update_history_sql(history: str, run_date: str) -> str:
    """Reference SQL of one monthly merge (DuckDB dialect)."""
    vcols = ", ".join(VERSION_COLUMNS)
    r = f"DATE '{run_date}'"
    return f"""
WITH snap AS ({snapshot_sql(run_date)}),
u AS (SELECT {', '.join(HISTORY_COLUMNS)}, 0 AS src FROM {history}
      UNION ALL
      SELECT {vcols}, Rep_date, CAST(NULL AS DATE) AS removal_date, {r} AS add_date, 1 AS src FROM snap),
k AS (SELECT * FROM u WHERE Ent_num IS NOT NULL AND Country IS NOT NULL),
pf AS (SELECT Ent_num, Country, max(Rep_date) AS last_date,
              min(CASE WHEN src = 0 THEN add_date END) AS orig FROM k GROUP BY Ent_num, Country),
v AS (SELECT * FROM k QUALIFY row_number() OVER (
        PARTITION BY {vcols} ORDER BY src, Rep_date, removal_date NULLS LAST) = 1)
SELECT {', '.join('v.' + c for c in VERSION_COLUMNS)}, v.Rep_date,
       CASE WHEN v.removal_date IS NULL AND pf.last_date < {r}
            THEN least({r}, CAST(last_day(pf.last_date + INTERVAL 1 DAY) AS DATE))
            ELSE v.removal_date END AS removal_date,
       coalesce(pf.orig, v.add_date) AS add_date
FROM v JOIN pf ON pf.Ent_num = v.Ent_num AND pf.Country = v.Country
"""


UPDATE_HISTORY_SQL = update_history_sql("saved_history", FIRST_NEW_RUN)


def listed_rows(feeds: Feeds) -> DataFrame:
    """``(Ent_num, Country, Rep_date)`` of every snapshot row with both, from main and address lines."""
    return listed_countries(feeds).withColumnRenamed("run_date", "Rep_date")


def landed_runs(feeds: Feeds):
    """Sorted distinct run dates of the main feed (one per landed run)."""
    return calendar(feeds.raw("main"))


def backfill_history(spark: SparkSession, folder: str) -> DataFrame:
    """The version history of all landed runs, built in one pass from nothing."""
    feeds = Feeds(spark, folder)
    runs = landed_runs(feeds)
    return apply_runs(None, snapshot_of(feeds, first_of=runs), runs, listed_rows(feeds))


def catch_up(store: HistoryStore, feeds: Feeds) -> DataFrame:
    """Apply every landed run that the store hasn't applied, then commit once.

    Runs that follow the stored history are applied in one pass, which equals
    applying them one by one.  When an older run is pending too, the pass starts
    again from the newest generation before it and takes in the later runs that
    were already applied.  Without such a generation, the pending runs are merged
    one by one.  A rerun after a stop never applies a run twice.
    """
    landed = feeds.raw("main").select("run_date").filter(F.col("run_date").isNotNull()).distinct()
    applied, _ = store.applied()
    pending = sorted(r[0] for r in landed.collect() if r[0] not in applied)
    if not pending:
        return store.read()
    last = store.last_run()
    base = store.latest_commit() if last is None or last < pending[0] else store.commit_before(pending[0])
    if base is None and last is not None:
        for run in pending:
            apply_run(store, feeds, run)
        return store.read()
    since = [run for run in applied if base is not None and run > base["last_run"]]
    runs = sorted({*pending, *since})
    some, dates = feeds.only(runs), F.array(*[F.lit(r) for r in runs])
    merged = apply_runs(store.read(base), snapshot_of(some, first_of=dates), dates, listed_rows(some))
    store.write(merged, pending)
    return store.read()


def catch_up_history(spark: SparkSession, folder: str) -> DataFrame:
    """The saved history brought up to date with every landed run."""
    return catch_up(seeded_store(spark, folder), Feeds(spark, folder))


def pair_add_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each pair's original add date, its number of distinct add dates and versions."""
    h = read_table(spark, folder, "saved_history").filter(F.col("Country").isNotNull())
    dates = h.groupBy(*PAIR).agg(
        F.min("add_date").alias("add_date"),
        F.count_distinct("add_date").cast("bigint").alias("n_add_dates"),
    )
    versions = h.select(*VERSION_COLUMNS).distinct().groupBy(*PAIR).agg(
        F.count(F.lit(1)).cast("bigint").alias("versions")
    )
    return dates.join(versions, PAIR, "inner").select(*PAIR, "add_date", "n_add_dates", "versions")


PAIR_ADD_DATES_SQL = f"""
WITH h AS (SELECT * FROM saved_history WHERE Country IS NOT NULL),
d AS (SELECT Ent_num, Country, min(add_date) AS add_date, count(DISTINCT add_date) AS n FROM h GROUP BY ALL),
v AS (SELECT Ent_num, Country, count(*) AS versions FROM (SELECT DISTINCT {', '.join(VERSION_COLUMNS)} FROM h)
      GROUP BY ALL)
SELECT d.Ent_num, d.Country, d.add_date, CAST(d.n AS BIGINT) AS n_add_dates, CAST(v.versions AS BIGINT) AS versions
FROM d JOIN v ON v.Ent_num = d.Ent_num AND v.Country = d.Country
"""


def pair_last_seen(spark: SparkSession, folder: str, run_date: str = FIRST_NEW_RUN) -> DataFrame:
    """Per pair, the last date the monthly merge sees and the removal it would give."""
    r = F.lit(run_date).cast("date")
    h = read_table(spark, folder, "saved_history").select(*PAIR, "Rep_date", F.lit(0).alias("_in"))
    s = listed_rows(Feeds(spark, folder).only([as_date(run_date)])).select(*PAIR, "Rep_date", F.lit(1).alias("_in"))
    u = keyed(h.unionByName(s))
    g = u.groupBy(*PAIR).agg(F.max("Rep_date").alias("last_date"), F.max("_in").alias("_in"))
    return g.select(
        *PAIR,
        "last_date",
        (F.col("_in") == 1).alias("in_run"),
        F.when(F.col("last_date") == r, F.lit(None).cast("date"))
        .otherwise(F.least(r, next_month_end(F.col("last_date"))))
        .alias("pending_removal"),
    )


PAIR_LAST_SEEN_SQL = f"""
WITH s AS ({snapshot_sql(FIRST_NEW_RUN)}),
u AS (SELECT Ent_num, Country, Rep_date, 0 AS i FROM saved_history
      UNION ALL SELECT Ent_num, Country, Rep_date, 1 AS i FROM s),
g AS (SELECT Ent_num, Country, max(Rep_date) AS last_date, max(i) AS i FROM u
      WHERE Ent_num IS NOT NULL AND Country IS NOT NULL GROUP BY ALL)
SELECT Ent_num, Country, last_date, i = 1 AS in_run,
       CASE WHEN last_date = DATE '{FIRST_NEW_RUN}' THEN NULL
            ELSE least(DATE '{FIRST_NEW_RUN}', CAST(last_day(last_date + INTERVAL 1 DAY) AS DATE)) END AS pending_removal
FROM g
"""

ACTIVE_ON = "2023-06-30"


def active_entities_at(spark: SparkSession, folder: str, on_date: str = ACTIVE_ON) -> DataFrame:
    """Pairs the saved history counts as listed on ``on_date``."""
    d = F.lit(on_date).cast("date")
    h = read_table(spark, folder, "saved_history").filter(
        F.col("Country").isNotNull()
        & (F.col("add_date") <= d)
        & (F.col("removal_date").isNull() | (F.col("removal_date") > d))
    )
    first = h.groupBy(*PAIR).agg(F.min("add_date").alias("first_add"))
    versions = h.select(*VERSION_COLUMNS).distinct().groupBy(*PAIR).agg(
        F.count(F.lit(1)).cast("bigint").alias("versions")
    )
    return first.join(versions, PAIR, "inner")


ACTIVE_ENTITIES_AT_SQL = f"""
WITH h AS (SELECT * FROM saved_history WHERE Country IS NOT NULL AND add_date <= DATE '{ACTIVE_ON}'
           AND (removal_date IS NULL OR removal_date > DATE '{ACTIVE_ON}')),
f AS (SELECT Ent_num, Country, min(add_date) AS first_add FROM h GROUP BY ALL),
v AS (SELECT Ent_num, Country, count(*) AS versions FROM (SELECT DISTINCT {', '.join(VERSION_COLUMNS)} FROM h)
      GROUP BY ALL)
SELECT f.Ent_num, f.Country, f.first_add, CAST(v.versions AS BIGINT) AS versions
FROM f JOIN v ON v.Ent_num = f.Ent_num AND v.Country = f.Country
"""


def history_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Per run of the saved history: new versions, newly added and removed pairs."""
    h = read_table(spark, folder, "saved_history")
    dates = h.select("Rep_date").filter(F.col("Rep_date").isNotNull()).distinct()
    versions = (
        h.select(*VERSION_COLUMNS, "Rep_date").distinct()
        .groupBy("Rep_date").agg(F.count(F.lit(1)).alias("new_versions"))
    )
    added = (
        h.select(*PAIR, F.col("add_date").alias("Rep_date")).distinct()
        .groupBy("Rep_date").agg(F.count(F.lit(1)).alias("new_pairs"))
    )
    removed = (
        h.filter(F.col("removal_date").isNotNull())
        .select(*PAIR, F.col("removal_date").alias("Rep_date")).distinct()
        .groupBy("Rep_date").agg(F.count(F.lit(1)).alias("removed_pairs"))
    )
    out = dates.join(versions, "Rep_date", "left").join(added, "Rep_date", "left").join(removed, "Rep_date", "left")
    return out.select(
        "Rep_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("new_versions", "new_pairs", "removed_pairs")],
    )


HISTORY_GROWTH_SQL = f"""
WITH d AS (SELECT DISTINCT Rep_date FROM saved_history WHERE Rep_date IS NOT NULL),
v AS (SELECT Rep_date, count(*) AS n FROM (SELECT DISTINCT {', '.join(VERSION_COLUMNS)}, Rep_date FROM saved_history)
      GROUP BY ALL),
a AS (SELECT add_date AS Rep_date, count(*) AS n FROM (SELECT DISTINCT Ent_num, Country, add_date FROM saved_history)
      GROUP BY ALL),
r AS (SELECT removal_date AS Rep_date, count(*) AS n FROM (
        SELECT DISTINCT Ent_num, Country, removal_date FROM saved_history WHERE removal_date IS NOT NULL) GROUP BY ALL)
SELECT d.Rep_date, CAST(coalesce(v.n, 0) AS BIGINT) AS new_versions, CAST(coalesce(a.n, 0) AS BIGINT) AS new_pairs,
       CAST(coalesce(r.n, 0) AS BIGINT) AS removed_pairs
FROM d LEFT JOIN v USING (Rep_date) LEFT JOIN a USING (Rep_date) LEFT JOIN r USING (Rep_date)
"""

CHECKS = [
    "repeated_rows",
    "repeated_versions",
    "pair_add_dates",
    "rep_before_add",
    "removal_not_after_add",
    "null_key",
    "not_month_end",
]


def history_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of rows breaking the rules a history made by the monthly merge keeps."""
    h = read_table(spark, folder, "saved_history")
    not_end = (
        (F.col("Rep_date").isNotNull() & ~is_month_end(F.col("Rep_date")))
        | (F.col("add_date").isNotNull() & ~is_month_end(F.col("add_date")))
        | (F.col("removal_date").isNotNull() & ~is_month_end(F.col("removal_date")))
    )
    row_level = h.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("Rep_date") < F.col("add_date"), 1)).alias("rep_before_add"),
        F.count(F.when(F.col("removal_date") <= F.col("add_date"), 1)).alias("removal_not_after_add"),
        F.count(F.when(F.col("Ent_num").isNull() | F.col("Country").isNull(), 1)).alias("null_key"),
        F.count(F.when(not_end, 1)).alias("not_month_end"),
    )
    n_distinct_rows = h.select(*HISTORY_COLUMNS).distinct().agg(F.count(F.lit(1))).scalar()
    n_versions = h.select(*VERSION_COLUMNS).distinct().agg(F.count(F.lit(1))).scalar()
    n_pairs = (
        h.groupBy(*PAIR).agg(F.count_distinct("add_date").alias("n"))
        .filter(F.col("n") > 1).agg(F.count(F.lit(1))).scalar()
    )
    values = {
        "repeated_rows": F.col("rows") - n_distinct_rows,
        "repeated_versions": n_distinct_rows - n_versions,
        "pair_add_dates": n_pairs,
        "rep_before_add": F.col("rep_before_add"),
        "removal_not_after_add": F.col("removal_not_after_add"),
        "null_key": F.col("null_key"),
        "not_month_end": F.col("not_month_end"),
    }
    checks = F.array(
        *[F.struct(F.lit(name).alias("check"), values[name].cast("bigint").alias("violations")) for name in CHECKS]
    )
    return row_level.select(F.inline(checks))


HISTORY_CHECKS_SQL = f"""
WITH h AS (SELECT * FROM saved_history),
n AS (SELECT
  (SELECT count(*) FROM h) - (SELECT count(*) FROM (SELECT DISTINCT * FROM h)) AS repeated_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM h)) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(VERSION_COLUMNS)} FROM h)) AS repeated_versions,
  (SELECT count(*) FROM (SELECT Ent_num, Country FROM h GROUP BY ALL HAVING count(DISTINCT add_date) > 1)) AS pair_add_dates,
  (SELECT count(*) FROM h WHERE Rep_date < add_date) AS rep_before_add,
  (SELECT count(*) FROM h WHERE removal_date <= add_date) AS removal_not_after_add,
  (SELECT count(*) FROM h WHERE Ent_num IS NULL OR Country IS NULL) AS null_key,
  (SELECT count(*) FROM h WHERE last_day(Rep_date) <> Rep_date OR last_day(add_date) <> add_date
     OR (removal_date IS NOT NULL AND last_day(removal_date) <> removal_date)) AS not_month_end)
SELECT c AS "check", CAST(v AS BIGINT) AS violations FROM n UNPIVOT (v FOR c IN ({', '.join(CHECKS)}))
"""


def refresh_diff(spark: SparkSession, folder: str, run_date: str = FIRST_NEW_RUN) -> DataFrame:
    """What one monthly merge changes in the saved history, version by version."""
    h = read_table(spark, folder, "saved_history")
    new = merge_run(h, snapshot_of(Feeds(spark, folder), run_date), run_date)
    stored = keyed(h.select(*HISTORY_COLUMNS)).withColumn("_o", F.lit(0))
    order = pick_order(F.col("_o"), F.col("Rep_date"), F.col("removal_date"))
    old = pick_versions(stored, "_o", extra=(F.min(F.struct(order.alias("_order"), "add_date"))["add_date"].alias("add_date"),)).select(
        *VERSION_COLUMNS,
        F.col("removal_date").alias("_old_removal"),
        F.col("add_date").alias("_old_add"),
        F.lit(True).alias("_old"),
    )
    j = new.join(old, [new[c].eqNullSafe(old[c]) for c in VERSION_COLUMNS], "left")
    j = j.select(*[new[c] for c in VERSION_COLUMNS], "Rep_date", "removal_date", "add_date", "_old", "_old_removal", "_old_add")
    change = (
        F.when(F.col("_old").isNull(), F.lit("new_version"))
        .when(F.col("_old_removal").isNull() & F.col("removal_date").isNotNull(), F.lit("removed"))
        .when(~F.col("_old_add").eqNullSafe(F.col("add_date")), F.lit("add_date"))
    )
    return (
        j.withColumn("change", change)
        .filter(F.col("change").isNotNull())
        .select("Ent_num", "Country", "Add_num", "Alt_num", "Rep_date", "change", "add_date", "removal_date")
    )


def _refresh_diff_sql() -> str:
    vcols = ", ".join(VERSION_COLUMNS)
    on = " AND ".join(f"n.{c} IS NOT DISTINCT FROM o.{c}" for c in VERSION_COLUMNS)
    return f"""
WITH n AS ({update_history_sql('saved_history', FIRST_NEW_RUN)}),
o AS (SELECT * FROM saved_history WHERE Ent_num IS NOT NULL AND Country IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY {vcols} ORDER BY Rep_date, removal_date NULLS LAST, add_date) = 1),
j AS (SELECT n.*, o.Ent_num IS NOT NULL AS has_old, o.removal_date AS old_removal, o.add_date AS old_add
      FROM n LEFT JOIN o ON {on}),
c AS (SELECT *, CASE WHEN NOT has_old THEN 'new_version'
                     WHEN old_removal IS NULL AND removal_date IS NOT NULL THEN 'removed'
                     WHEN old_add IS DISTINCT FROM add_date THEN 'add_date' END AS change FROM j)
SELECT Ent_num, Country, Add_num, Alt_num, Rep_date, change, add_date, removal_date FROM c WHERE change IS NOT NULL
"""


REFRESH_DIFF_SQL = _refresh_diff_sql()
