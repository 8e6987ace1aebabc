"""Panels of the saved history and the lookups built on them.

The saved history is the version history as the monthly process left it.
These jobs read it and count listing records per country (or list category,
or program) and month; see ``watchtrail.operators.panel`` for the rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watchtrail.functions.countries import is_excluded, recode_country
from watchtrail.operators.panel import build_panel as panel_of
from watchtrail.operators.panel import series
from watchtrail.operators.runs import month_ends
from watchtrail.plans.sql_common import EXCLUDED_SQL, RECODE_SQL, history_records_sql, panel_sql
from watchtrail.schemas import PANEL_METRICS
from watchtrail.sources.tables import read_table


def saved_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "saved_history")


def build_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Dense country-by-month panel of the saved history."""
    return panel_of(saved_history(spark, folder))


BUILD_PANEL_SQL = panel_sql(
    history_records_sql(), "SELECT DISTINCT Rep_date AS Date FROM saved_history WHERE Rep_date IS NOT NULL"
)


def calendar_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The country panel on every month-end from the first to the last run."""
    h = saved_history(spark, folder)
    bounds = h.agg(F.min("Rep_date").alias("a"), F.max("Rep_date").alias("b"))
    # A latest run inside a month isn't followed by that month's end.
    months = bounds.select(F.filter(month_ends(F.col("a"), F.col("b")), lambda month: month <= F.col("b"))).scalar()
    return panel_of(h, dates=months)


CALENDAR_PANEL_SQL = panel_sql(
    history_records_sql(),
    """SELECT last_day(m) AS Date FROM (
         SELECT unnest(generate_series(date_trunc('month', min(Rep_date)),
                                       date_trunc('month', max(Rep_date)), INTERVAL 1 MONTH)) AS m
         FROM saved_history)
       WHERE last_day(m) <= (SELECT max(Rep_date) FROM saved_history)""",
)


def panel_by_list(spark: SparkSession, folder: str) -> DataFrame:
    """Panel of levels and flows per list category (SDN, NSDN)."""
    return panel_of(saved_history(spark, folder), group="Program_cat")


PANEL_BY_LIST_SQL = panel_sql(
    "SELECT Program_cat, add_date, removal_date FROM ("
    + history_records_sql(extra="Program_cat")
    + ") WHERE Program_cat IS NOT NULL",
    "SELECT DISTINCT Rep_date AS Date FROM saved_history WHERE Rep_date IS NOT NULL",
    group="Program_cat",
)


def panel_by_program(spark: SparkSession, folder: str) -> DataFrame:
    """Panel per program label as stored (a joined label counts as one)."""
    return panel_of(saved_history(spark, folder), group="Program")


PANEL_BY_PROGRAM_SQL = panel_sql(
    "SELECT Program, add_date, removal_date FROM ("
    + history_records_sql(extra="Program")
    + ") WHERE Program IS NOT NULL",
    "SELECT DISTINCT Rep_date AS Date FROM saved_history WHERE Rep_date IS NOT NULL",
    group="Program",
)


def quarterly_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The country panel rolled up to quarters: closing levels, summed flows."""
    p = panel_of(saved_history(spark, folder), sort=False)
    return (
        p.groupBy("Country", "yrqtr")
        .agg(
            F.max_by("levels", "Date").alias("levels"),
            F.sum("additions").cast("bigint").alias("additions"),
            F.sum("removals").cast("bigint").alias("removals"),
            F.sum("change").cast("bigint").alias("change"),
            F.count(F.lit(1)).cast("bigint").alias("n_dates"),
        )
        .orderBy("Country", "yrqtr")
    )


QUARTERLY_PANEL_SQL = f"""
WITH p AS ({BUILD_PANEL_SQL})
SELECT Country, yrqtr, CAST(arg_max(levels, Date) AS BIGINT) AS levels,
       CAST(sum(additions) AS BIGINT) AS additions, CAST(sum(removals) AS BIGINT) AS removals,
       CAST(sum(change) AS BIGINT) AS change, CAST(count(*) AS BIGINT) AS n_dates
FROM p GROUP BY Country, yrqtr
"""


def country_series(
    spark: SparkSession, folder: str, country: str = "Russia", metric: str = "levels"
) -> DataFrame:
    """One country's monthly series of one panel metric, ascending by date.

    An unknown metric or a country that is not in the panel raises
    ``ValueError`` naming the valid choices.
    """
    if metric not in PANEL_METRICS:
        raise ValueError(f"unknown metric {metric!r}; valid metrics: {', '.join(PANEL_METRICS)}")
    p = panel_of(saved_history(spark, folder), sort=False)
    if p.filter(F.col("Country") == F.lit(country)).isEmpty():
        choices = [r[0] for r in p.select("Country").distinct().orderBy("Country").collect()]
        raise ValueError(f"unknown country {country!r}; valid countries: {choices}")
    return series(p, country, metric)


COUNTRY_SERIES_SQL = f"""
WITH p AS ({BUILD_PANEL_SQL})
SELECT Date, levels AS value FROM p WHERE Country = 'Russia'
"""


def panel_countries(spark: SparkSession, folder: str) -> DataFrame:
    """The panel's countries in code-point order, with dates and latest levels."""
    p = panel_of(saved_history(spark, folder), sort=False)
    return (
        p.groupBy("Country")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_dates"),
            F.max_by("levels", "Date").cast("bigint").alias("last_levels"),
        )
        .orderBy(F.col("Country").cast("binary"))
    )


PANEL_COUNTRIES_SQL = f"""
WITH p AS ({BUILD_PANEL_SQL})
SELECT Country, CAST(count(*) AS BIGINT) AS n_dates, CAST(arg_max(levels, Date) AS BIGINT) AS last_levels
FROM p GROUP BY Country
"""


def top_countries_by_levels(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Countries ranked by levels at the latest panel date, with the 12-date change."""
    p = panel_of(saved_history(spark, folder), sort=False)
    by_country = Window.partitionBy("Country").orderBy("Date")
    p = p.withColumn("change_12", F.col("levels") - F.lag("levels", 12).over(by_country))
    latest = p.filter(F.col("Date") == p.agg(F.max("Date")).scalar())
    rank = F.row_number().over(Window.orderBy(F.desc("levels"), F.col("Country").cast("binary")))
    return (
        latest.select(rank.cast("bigint").alias("rank"), "Country", "levels", "change_12")
        .filter(F.col("rank") <= k)
        .orderBy("rank")
    )


TOP_COUNTRIES_BY_LEVELS_SQL = f"""
WITH p AS ({BUILD_PANEL_SQL}),
c AS (SELECT *, levels - lag(levels, 12) OVER (PARTITION BY Country ORDER BY Date) AS change_12 FROM p),
l AS (SELECT * FROM c WHERE Date = (SELECT max(Date) FROM p))
SELECT CAST(row_number() OVER (ORDER BY levels DESC, encode(Country)) AS BIGINT) AS rank,
       Country, levels, CAST(change_12 AS BIGINT) AS change_12
FROM l QUALIFY rank <= 10
"""


def listing_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records the panel counts, with how many raw records each stands for."""
    h = saved_history(spark, folder)
    raw = h.filter(F.col("Country").isNotNull()).select(
        "Ent_num", "Country", "add_date", "removal_date"
    ).distinct()
    recoded = raw.withColumn("Country", recode_country(F.col("Country"))).filter(
        ~is_excluded(F.col("Country"))
    )
    return recoded.groupBy("Ent_num", "Country", "add_date", "removal_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("copies")
    )


LISTING_RECORDS_SQL = f"""
SELECT Ent_num, Country, add_date, removal_date, CAST(count(*) AS BIGINT) AS copies
FROM ({history_records_sql()}) GROUP BY ALL
"""


def removed_listings(spark: SparkSession, folder: str) -> DataFrame:
    """History records that carry a removal date, with the rows behind each."""
    h = saved_history(spark, folder)
    return (
        h.filter(F.col("removal_date").isNotNull() & F.col("Country").isNotNull())
        .groupBy("Ent_num", "Country", "add_date", "removal_date")
        .agg(F.count(F.lit(1)).cast("bigint").alias("versions"))
    )


REMOVED_LISTINGS_SQL = """
SELECT Ent_num, Country, add_date, removal_date, CAST(count(*) AS BIGINT) AS versions
FROM saved_history WHERE removal_date IS NOT NULL AND Country IS NOT NULL GROUP BY ALL
"""


def country_recode_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw country label of the address feed and what the panel makes of it."""
    a = read_table(spark, folder, "list_address").filter(
        F.col("Add_num").isNotNull() & F.col("Country").isNotNull()
    )
    labels = a.groupBy("Country").agg(F.count_distinct("Ent_num").cast("bigint").alias("entities"))
    panel_country = recode_country(F.col("Country"))
    return labels.select(
        "Country",
        panel_country.alias("panel_country"),
        is_excluded(panel_country).alias("excluded"),
        "entities",
    )


COUNTRY_RECODE_MAP_SQL = f"""
SELECT Country, {RECODE_SQL} AS panel_country,
       coalesce({EXCLUDED_SQL.format(c=RECODE_SQL)}, false) AS excluded,
       CAST(count(DISTINCT Ent_num) AS BIGINT) AS entities
FROM list_address WHERE Add_num IS NOT NULL AND Country IS NOT NULL GROUP BY Country
"""
