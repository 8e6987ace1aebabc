"""Listing spells and observed panels over the landed runs.

A pair (entity, country) is present at a run when that run's snapshot has a
row with both; a spell is a maximal sequence of consecutive landed runs in
which the pair is present.  Spell removal dates are the first run after the
spell, the date the published documentation describes, in contrast with the
monthly process's backdated removal dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtrail.functions.countries import is_excluded, recode_country
from watchtrail.operators.history import apply_runs
from watchtrail.operators.panel import build_panel as panel_of
from watchtrail.operators.panel import observed_panel as observed_of
from watchtrail.operators.runs import calendar
from watchtrail.operators.snapshot import build_snapshot as snapshot_of
from watchtrail.operators.snapshot import list_category, listed_countries
from watchtrail.operators.spells import listing_spells as spells_of
from watchtrail.operators.spells import presence
from watchtrail.operators.survival import survival_curves
from watchtrail.plans.sql_common import EXCLUDED_SQL, RECODE_SQL
from watchtrail.plans.sql_snapshot import snapshot_sql
from watchtrail.schemas import PAIR
from watchtrail.session import work_folder
from watchtrail.sources.tables import Feeds


def _spells(spark: SparkSession, folder: str):
    feeds = Feeds(spark, folder)
    runs = calendar(feeds.raw("main"))
    present = presence(listed_countries(feeds), runs, "Country", "run_date")
    return spells_of(present, runs), runs


def listing_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Each unbroken listing of an entity-country pair over the landed runs."""
    spells, _ = _spells(spark, folder)
    return spells.select("Ent_num", "Country", "add_date", "removal_date", "n_runs")


_RUNS_SQL = "SELECT run_date, row_number() OVER (ORDER BY run_date) AS i FROM (SELECT DISTINCT run_date FROM list_main)"


def _spells_sql(country_expr: str = "Country", where: str = "TRUE") -> str:
    return f"""
WITH runs AS ({_RUNS_SQL}),
s AS ({snapshot_sql()}),
p AS (SELECT DISTINCT s.Ent_num, {country_expr} AS Country, r.i FROM s JOIN runs r ON r.run_date = s.Rep_date
      WHERE s.Ent_num IS NOT NULL AND s.Country IS NOT NULL),
pf AS (SELECT * FROM p WHERE {where}),
isl AS (SELECT *, i - row_number() OVER (PARTITION BY Ent_num, Country ORDER BY i) AS g FROM pf),
sp AS (SELECT Ent_num, Country, min(i) AS a, max(i) AS b, count(*) AS n FROM isl GROUP BY Ent_num, Country, g)
SELECT sp.Ent_num, sp.Country, ra.run_date AS add_date, rb.run_date AS removal_date, CAST(sp.n AS BIGINT) AS n_runs,
       sp.a, sp.b
FROM sp JOIN runs ra ON ra.i = sp.a LEFT JOIN runs rb ON rb.i = sp.b + 1
"""


LISTING_SPELLS_SQL = f"SELECT Ent_num, Country, add_date, removal_date, n_runs FROM ({_spells_sql()})"


def relisted_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs that left the list and came back, with their number of spells."""
    spells, _ = _spells(spark, folder)
    per_pair = spells.groupBy("Ent_num", "Country").agg(
        F.count(F.lit(1)).cast("bigint").alias("spells"),
        F.min("add_date").alias("first_add"),
        F.max("add_date").alias("last_add"),
        F.min_by("_end", "_start").alias("_first_end"),
        F.max("_start").alias("_last_start"),
        F.sum("n_runs").alias("_runs"),
        F.min_by("n_runs", "_start").alias("_first_n"),
        F.max_by("n_runs", "_start").alias("_last_n"),
    )
    between = F.col("_last_start") - F.col("_first_end") - 1
    listed_between = F.col("_runs") - F.col("_first_n") - F.col("_last_n")
    return per_pair.filter(F.col("spells") >= 2).select(
        "Ent_num", "Country", "spells", "first_add", "last_add", (between - listed_between).cast("bigint").alias("gap_runs")
    )


RELISTED_PAIRS_SQL = f"""
WITH sp AS ({_spells_sql()}),
g AS (SELECT Ent_num, Country, count(*) AS spells, min(add_date) AS first_add, max(add_date) AS last_add,
             min(a) AS fa, max(a) AS la, arg_min(b, a) AS fb FROM sp GROUP BY ALL HAVING count(*) >= 2)
SELECT Ent_num, Country, CAST(spells AS BIGINT) AS spells, first_add, last_add,
       CAST((la - fb - 1) - (SELECT coalesce(sum(n_runs), 0) FROM sp x WHERE x.Ent_num = g.Ent_num
              AND x.Country = g.Country AND x.a > g.fa AND x.a < g.la) AS BIGINT) AS gap_runs
FROM g
"""


def spell_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Per country: spells, closed spells, mean runs of closed spells, open spells."""
    spells, _ = _spells(spark, folder)
    closed = F.col("removal_date").isNotNull()
    return spells.groupBy("Country").agg(
        F.count(F.lit(1)).cast("bigint").alias("spells"),
        F.count(F.when(closed, 1)).cast("bigint").alias("closed"),
        F.avg(F.when(closed, F.col("n_runs"))).cast("double").alias("mean_runs"),
        F.count(F.when(~closed, 1)).cast("bigint").alias("open_pairs"),
    )


SPELL_DURATIONS_SQL = f"""
WITH sp AS ({_spells_sql()})
SELECT Country, CAST(count(*) AS BIGINT) AS spells,
       CAST(count(*) FILTER (WHERE removal_date IS NOT NULL) AS BIGINT) AS closed,
       CAST(avg(n_runs) FILTER (WHERE removal_date IS NOT NULL) AS DOUBLE) AS mean_runs,
       CAST(count(*) FILTER (WHERE removal_date IS NULL) AS BIGINT) AS open_pairs
FROM sp GROUP BY Country
"""


def panel_members(spark: SparkSession, folder: str, group: str):
    """Distinct members ``(Ent_num, group, _run)`` after country recoding and exclusions."""
    feeds = Feeds(spark, folder)
    runs = calendar(feeds.raw("main"))
    rows = listed_countries(feeds, keep_list_name=True).withColumn("Country", recode_country(F.col("Country")))
    rows = rows.filter(~is_excluded(F.col("Country")))
    if group == "Program_cat":
        rows = rows.withColumn("Program_cat", list_category(F.col("list_name")))
    return presence(rows, runs, group, "run_date"), runs


def observed_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Panel of entities actually listed per country at each landed run."""
    members, runs = panel_members(spark, folder, "Country")
    return observed_of(members, runs, "Country")


def _observed_sql(group: str, member_sql: str) -> str:
    return f"""
WITH runs AS ({_RUNS_SQL}),
s AS ({snapshot_sql()}),
m AS ({member_sql}),
isl AS (SELECT *, i - row_number() OVER (PARTITION BY Ent_num, {group} ORDER BY i) AS g FROM m),
sp AS (SELECT Ent_num, {group}, min(i) AS a, max(i) AS b FROM isl GROUP BY Ent_num, {group}, g),
grid AS (SELECT k.{group}, r.i, r.run_date FROM (SELECT DISTINCT {group} FROM m) k CROSS JOIN runs r),
lv AS (SELECT {group}, i, count(DISTINCT Ent_num) AS n FROM m GROUP BY ALL),
ad AS (SELECT {group}, a AS i, count(*) AS n FROM sp WHERE a > 1 GROUP BY ALL),
rm AS (SELECT {group}, b + 1 AS i, count(*) AS n FROM sp WHERE b < (SELECT max(i) FROM runs) GROUP BY ALL)
SELECT grid.{group}, grid.run_date AS Date,
       strftime(grid.run_date, '%Y') || 'Q' || CAST(quarter(grid.run_date) AS VARCHAR) AS yrqtr,
       strftime(grid.run_date, '%Y-%m') AS yrmon,
       CAST(coalesce(lv.n, 0) AS BIGINT) AS levels, CAST(coalesce(ad.n, 0) AS BIGINT) AS additions,
       CAST(coalesce(rm.n, 0) AS BIGINT) AS removals, CAST(coalesce(ad.n, 0) - coalesce(rm.n, 0) AS BIGINT) AS change
FROM grid LEFT JOIN lv ON lv.{group} = grid.{group} AND lv.i = grid.i
LEFT JOIN ad ON ad.{group} = grid.{group} AND ad.i = grid.i
LEFT JOIN rm ON rm.{group} = grid.{group} AND rm.i = grid.i
"""


_RECODED = RECODE_SQL.replace("Country", "s.Country")
OBSERVED_PANEL_SQL = _observed_sql(
    "Country",
    f"""SELECT DISTINCT s.Ent_num, {_RECODED} AS Country, r.i FROM s JOIN runs r ON r.run_date = s.Rep_date
        WHERE s.Ent_num IS NOT NULL AND s.Country IS NOT NULL AND NOT {EXCLUDED_SQL.format(c=_RECODED)}""",
)


def observed_panel_by_list(spark: SparkSession, folder: str) -> DataFrame:
    """Observed panel per list category: members actually listed in each list at each run."""
    members, runs = panel_members(spark, folder, "Program_cat")
    return observed_of(members, runs, "Program_cat")


OBSERVED_PANEL_BY_LIST_SQL = _observed_sql(
    "Program_cat",
    f"""SELECT DISTINCT s.Ent_num, s.Program_cat, r.i FROM s JOIN runs r ON r.run_date = s.Rep_date
        WHERE s.Ent_num IS NOT NULL AND s.Country IS NOT NULL AND NOT {EXCLUDED_SQL.format(c=_RECODED)}""",
)


def listing_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Per country and number of runs, the estimated share of listings that last longer."""
    members, runs = panel_members(spark, folder, "Country")
    return survival_curves(spells_of(members, runs))


LISTING_SURVIVAL_SQL = f"""
WITH sp AS ({_spells_sql(_RECODED, f"NOT {EXCLUDED_SQL.format(c='Country')}")}),
n AS (SELECT Country, n_runs AS runs, count(removal_date) AS ended, count(*) - count(removal_date) AS still_open FROM sp GROUP BY ALL),
k AS (SELECT *, CAST(sum(ended + still_open) OVER (PARTITION BY Country ORDER BY runs DESC) AS BIGINT) AS at_risk FROM n)
SELECT Country, runs, at_risk, ended, still_open,
       list_product(list(1 - ended / at_risk) OVER (PARTITION BY Country ORDER BY runs)) AS survival
FROM k
"""


def approx_observed_levels(spark: SparkSession, folder: str, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct listed entities per country and run (HyperLogLog++).

    ``relative_error`` is the sketch's standard error; at the default 1 % an
    estimate is far inside 5 % of the exact count, and small counts are
    nearly exact.  Sketches merge map-side, so no entity list is shuffled.
    """
    feeds = Feeds(spark, folder)
    rows = listed_countries(feeds).withColumn("Country", recode_country(F.col("Country")))
    rows = rows.filter(~is_excluded(F.col("Country")) & F.col("Ent_num").isNotNull())
    return rows.groupBy("Country", "run_date").agg(
        F.approx_count_distinct("Ent_num", relative_error).cast("bigint").alias("entities_est")
    )


def backfill_and_spells(spark: SparkSession, folder: str):
    feeds = Feeds(spark, folder)
    runs = calendar(feeds.raw("main"))
    listed = listed_countries(feeds)
    code = apply_runs(None, snapshot_of(feeds, first_of=runs), runs, listed.withColumnRenamed("run_date", "Rep_date"))
    present = presence(listed, runs, "Country", "run_date")
    return code, spells_of(present, runs), runs


def removal_date_discrepancies(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs whose monthly-rule removal differs from the listing-spell removal."""
    code, spells, _ = backfill_and_spells(spark, folder)
    code_pairs = code.groupBy("Ent_num", "Country").agg(
        F.min("removal_date").alias("code_removal"),
        F.max(F.col("removal_date").isNotNull()).alias("_any_removal"),
    )
    spell_pairs = spells.groupBy("Ent_num", "Country").agg(
        F.min_by("removal_date", "_start").alias("spell_removal"),
        F.count(F.lit(1)).cast("bigint").alias("spells"),
    )
    j = code_pairs.join(spell_pairs, ["Ent_num", "Country"], "full")
    keep = ~F.col("code_removal").eqNullSafe(F.col("spell_removal")) | (
        (F.col("spells") > 1) & F.coalesce(F.col("_any_removal"), F.lit(False))
    )
    return j.filter(keep).select(
        "Ent_num", "Country", "code_removal", "spell_removal", F.coalesce(F.col("spells"), F.lit(0)).cast("bigint").alias("spells")
    )


def levels_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Code-rule panel levels against observed levels, per country and run."""
    feeds = Feeds(spark, folder)
    runs = calendar(feeds.raw("main"))
    listed = listed_countries(feeds).withColumnRenamed("run_date", "Rep_date")
    # The panel reads its history for records, grid and calendar, so the merge
    # is written once, without the columns that no panel needs.
    table = f"{work_folder(spark, 'levels')}/history"
    history = apply_runs(None, snapshot_of(feeds, first_of=runs), runs, listed)
    history.select(*PAIR, "Rep_date", "add_date", "removal_date").distinct().write.parquet(table)
    code = panel_of(spark.read.parquet(table), sort=False).select("Country", "Date", F.col("levels").alias("code_levels"))
    observed = observed_panel(spark, folder).select("Country", "Date", F.col("levels").alias("observed_levels"))
    j = code.join(observed, ["Country", "Date"], "full")
    c = F.coalesce(F.col("code_levels"), F.lit(0)).cast("bigint")
    o = F.coalesce(F.col("observed_levels"), F.lit(0)).cast("bigint")
    return j.select("Country", "Date", c.alias("code_levels"), o.alias("observed_levels"), (c - o).alias("gap"))
