"""Snapshot jobs and reports over the landed feed tables.

The feed tables hold every line of every landed file, one run and list per
file.  A line whose second column is empty is a trailer or unreadable line
and is dropped before anything else ("kept" lines are the rest).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watchtrail.functions.countries import COMBINED_LABEL, COMBINED_SOURCES
from watchtrail.operators.runs import calendar, run_at, run_number
from watchtrail.operators.snapshot import RUN_KEY, build_snapshot as snapshot_of
from watchtrail.operators.snapshot import entity_row_counts, list_category
from watchtrail.plans.sql_snapshot import snapshot_sql
from watchtrail.schemas import FEED_COLUMNS, FEED_TABLES, SECOND_COLUMN
from watchtrail.sources.tables import Feeds

LATEST_RUN = "2026-03-31"


def build_snapshot(spark: SparkSession, folder: str, run_date: str = LATEST_RUN) -> DataFrame:
    """The dated wide snapshot of both lists for one run."""
    return snapshot_of(Feeds(spark, folder), run_date)


BUILD_SNAPSHOT_SQL = snapshot_sql(LATEST_RUN)


def snapshot_fanout(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Per run, the ``k`` entities producing the most snapshot rows.

    Row counts come from per-entity line counts (no product is built), and
    the top ``k`` per run is taken with a ranking filter that Spark applies
    before the shuffle as well as after it.
    """
    feeds = Feeds(spark, folder)
    runs = calendar(feeds.raw("main"))
    counts = (
        entity_row_counts(feeds)
        .filter(F.array_contains(runs, F.col("run_date")) & F.col("Ent_num").isNotNull())
        .groupBy("run_date", "Ent_num")
        .agg(F.sum("rows").cast("bigint").alias("rows"))
        .filter(F.col("rows") > 0)
    )
    w = Window.partitionBy("run_date").orderBy(F.desc("rows"), F.asc("Ent_num"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .filter(F.col("rank") <= k)
        .select("run_date", "rank", "Ent_num", "rows")
    )


SNAPSHOT_FANOUT_SQL = f"""
WITH s AS ({snapshot_sql()}),
c AS (SELECT Rep_date AS run_date, Ent_num, count(*) AS rows FROM s
      WHERE Ent_num IS NOT NULL AND Rep_date IN (SELECT run_date FROM list_main) GROUP BY ALL)
SELECT run_date, CAST(row_number() OVER (PARTITION BY run_date ORDER BY rows DESC, Ent_num) AS BIGINT) AS rank,
       Ent_num, CAST(rows AS BIGINT) AS rows
FROM c QUALIFY rank <= 20
"""


def orphan_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Address, alias and comment lines whose entity has no main line in their run and list."""
    feeds = Feeds(spark, folder)
    main_keys = feeds.kept("main").select(*RUN_KEY).distinct()
    parts = []
    for kind in ("address", "alias", "comments"):
        rows = feeds.kept(kind).select(*RUN_KEY)
        orphans = rows.join(main_keys, RUN_KEY, "left_anti")
        parts.append(
            orphans.groupBy(*RUN_KEY)
            .agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
            .select(F.lit(kind).alias("feed"), "run_date", "list_name", "Ent_num", "lines")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


ORPHAN_FEED_ROWS_SQL = " UNION ALL ".join(
    f"""(SELECT '{kind}' AS feed, run_date, list_name, Ent_num, CAST(count(*) AS BIGINT) AS lines
    FROM {FEED_TABLES[kind]} f WHERE {SECOND_COLUMN[kind]} IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM list_main m WHERE m.SDN_name IS NOT NULL AND m.run_date = f.run_date
        AND m.list_name = f.list_name AND m.Ent_num = f.Ent_num)
    GROUP BY ALL)"""
    for kind in ("address", "alias", "comments")
)


def feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, trailer lines, kept lines, entities and exact repeats per landed file."""
    feeds = Feeds(spark, folder)
    parts = []
    for kind, cols in FEED_COLUMNS.items():
        second = F.col(SECOND_COLUMN[kind])
        distinct_lines = feeds.raw(kind).groupBy("run_date", "list_name", *cols).agg(
            F.count(F.lit(1)).alias("_n")
        )
        kept = second.isNotNull()
        prof = distinct_lines.groupBy("run_date", "list_name").agg(
            F.sum("_n").alias("lines"),
            F.sum(F.when(~kept, F.col("_n")).otherwise(0)).alias("dropped"),
            F.count_distinct(F.when(kept, F.col("Ent_num"))).alias("entities"),
            F.sum(F.when(kept, F.col("_n") - 1).otherwise(0)).alias("repeats"),
            F.sum(F.when(kept & F.col("Ent_num").isNull(), F.col("_n")).otherwise(0)).alias("bad_keys"),
        )
        parts.append(
            prof.select(
                F.lit(kind).alias("feed"),
                "run_date",
                "list_name",
                *[
                    c.cast("bigint").alias(n)
                    for n, c in [
                        ("lines", F.col("lines")),
                        ("dropped", F.col("dropped")),
                        ("kept", F.col("lines") - F.col("dropped")),
                        ("entities", F.col("entities")),
                        ("repeats", F.col("repeats")),
                        ("bad_keys", F.col("bad_keys")),
                    ]
                ],
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


FEED_PROFILE_SQL = " UNION ALL ".join(
    f"""(SELECT '{kind}' AS feed, run_date, list_name,
        CAST(count(*) AS BIGINT) AS lines,
        CAST(count(*) FILTER (WHERE {SECOND_COLUMN[kind]} IS NULL) AS BIGINT) AS dropped,
        CAST(count(*) FILTER (WHERE {SECOND_COLUMN[kind]} IS NOT NULL) AS BIGINT) AS kept,
        CAST(count(DISTINCT Ent_num) FILTER (WHERE {SECOND_COLUMN[kind]} IS NOT NULL) AS BIGINT) AS entities,
        CAST(count(*) FILTER (WHERE {SECOND_COLUMN[kind]} IS NOT NULL) - (
          SELECT count(*) FROM (SELECT DISTINCT * FROM {FEED_TABLES[kind]} d
            WHERE d.{SECOND_COLUMN[kind]} IS NOT NULL AND d.run_date = t.run_date AND d.list_name = t.list_name)
        ) AS BIGINT) AS repeats,
        CAST(count(*) FILTER (WHERE {SECOND_COLUMN[kind]} IS NOT NULL AND Ent_num IS NULL) AS BIGINT) AS bad_keys
    FROM {FEED_TABLES[kind]} t GROUP BY run_date, list_name)"""
    for kind in FEED_COLUMNS
)


def history_dropouts(spark: SparkSession, folder: str) -> DataFrame:
    """Listed entities with no address carrying a country in their run and list."""
    feeds = Feeds(spark, folder)
    main_keys = feeds.kept("main").select(*RUN_KEY).distinct()
    addr = feeds.kept("address").groupBy(*RUN_KEY).agg(
        F.count(F.lit(1)).alias("_lines"), F.count("Country").alias("_countries")
    )
    joined = main_keys.join(addr, RUN_KEY, "left")
    return joined.filter(F.coalesce(F.col("_countries"), F.lit(0)) == 0).select(
        *RUN_KEY,
        F.when(F.col("_lines").isNull(), F.lit("no_address")).otherwise(F.lit("null_country")).alias("reason"),
    )


HISTORY_DROPOUTS_SQL = """
WITH m AS (SELECT DISTINCT run_date, list_name, Ent_num FROM list_main WHERE SDN_name IS NOT NULL),
a AS (SELECT run_date, list_name, Ent_num, count(*) AS n, count(Country) AS nc
      FROM list_address WHERE Add_num IS NOT NULL GROUP BY ALL)
SELECT m.run_date, m.list_name, m.Ent_num,
       CASE WHEN a.n IS NULL THEN 'no_address' ELSE 'null_country' END AS reason
FROM m LEFT JOIN a ON a.run_date = m.run_date AND a.list_name = m.list_name AND a.Ent_num = m.Ent_num
WHERE coalesce(a.nc, 0) = 0
"""


def _entity_profiles(feeds: Feeds, where: Column, keys) -> DataFrame:
    """Main line facts with address, alias, country and comment counts per key.

    ``where`` selects the lines of interest in every feed (a run, an entity)
    and reaches each Parquet scan.  Each side is aggregated to one row per
    key before it is joined, so a hot entity never reaches a join with more
    than one row.
    """
    main = feeds.kept("main").filter(where)
    first = main.groupBy(*keys).agg(
        F.min(F.struct("SDN_name", "SDN_type", "Program")).alias("_m")
    )

    def side(kind):
        df = feeds.kept(kind).filter(where)
        return df.join(main.select(*keys).distinct(), keys, "left_semi")

    addr = side("address").groupBy(*keys).agg(
        F.count_distinct("Add_num").alias("addresses"),
        F.sort_array(F.collect_set("Country")).alias("countries"),
    )
    alias = side("alias").groupBy(*keys).agg(F.count_distinct("Alt_num").alias("aliases"))
    comm = side("comments").select(*keys).distinct().withColumn("has_comment", F.lit(True))
    out = first.join(addr, keys, "left").join(alias, keys, "left").join(comm, keys, "left")
    return out.select(
        *keys,
        F.col("_m.SDN_name").alias("SDN_name"),
        F.col("_m.SDN_type").alias("SDN_type"),
        F.col("_m.Program").alias("Program"),
        F.coalesce(F.col("addresses"), F.lit(0)).cast("bigint").alias("addresses"),
        F.coalesce(F.col("aliases"), F.lit(0)).cast("bigint").alias("aliases"),
        F.coalesce(F.col("countries"), F.array().cast("array<string>")).alias("countries"),
        F.coalesce(F.col("has_comment"), F.lit(False)).alias("has_comment"),
    )


def current_entities(spark: SparkSession, folder: str) -> DataFrame:
    """One row per entity and list on the latest landed run, as a research extract."""
    feeds = Feeds(spark, folder)
    latest = feeds.raw("main").agg(F.max("run_date")).scalar()
    keys = ["run_date", "list_name", "Ent_num"]
    out = _entity_profiles(feeds, F.col("run_date") == latest, keys)
    return out.select(
        "Ent_num", "list_name", "SDN_name", "SDN_type", "Program",
        "addresses", "aliases", "countries", "has_comment",
    )


def _profile_sql(main_where: str) -> str:
    return f"""
WITH m AS (SELECT run_date, list_name, Ent_num, min(SDN_name) AS SDN_name, min(SDN_type) AS SDN_type,
                  min(Program) AS Program
           FROM list_main WHERE SDN_name IS NOT NULL AND {main_where} GROUP BY ALL),
a AS (SELECT run_date, list_name, Ent_num, count(DISTINCT Add_num) AS addresses,
             list_sort(list_distinct(list(Country))) AS countries
      FROM list_address WHERE Add_num IS NOT NULL GROUP BY ALL),
l AS (SELECT run_date, list_name, Ent_num, count(DISTINCT Alt_num) AS aliases
      FROM list_alias WHERE Alt_num IS NOT NULL GROUP BY ALL),
c AS (SELECT DISTINCT run_date, list_name, Ent_num FROM list_comments WHERE Remarks_cont IS NOT NULL)
SELECT m.run_date, m.list_name, m.Ent_num, m.SDN_name, m.SDN_type, m.Program,
       CAST(coalesce(a.addresses, 0) AS BIGINT) AS addresses, CAST(coalesce(l.aliases, 0) AS BIGINT) AS aliases,
       coalesce(a.countries, []::VARCHAR[]) AS countries, c.Ent_num IS NOT NULL AS has_comment
FROM m
LEFT JOIN a ON a.run_date = m.run_date AND a.list_name = m.list_name AND a.Ent_num = m.Ent_num
LEFT JOIN l ON l.run_date = m.run_date AND l.list_name = m.list_name AND l.Ent_num = m.Ent_num
LEFT JOIN c ON c.run_date = m.run_date AND c.list_name = m.list_name AND c.Ent_num = m.Ent_num
"""


CURRENT_ENTITIES_SQL = f"""
SELECT Ent_num, list_name, SDN_name, SDN_type, Program, addresses, aliases, countries, has_comment
FROM ({_profile_sql("run_date = (SELECT max(run_date) FROM list_main)")})
"""


def entity_timeline(spark: SparkSession, folder: str, ent_num: int = 10000) -> DataFrame:
    """One entity's listing run by run: list, name, program, counts and countries."""
    feeds = Feeds(spark, folder)
    out = _entity_profiles(feeds, F.col("Ent_num") == F.lit(ent_num), ["run_date", "list_name", "Ent_num"])
    return out.select(
        "run_date", "list_name", "SDN_name", "Program", "addresses", "aliases", "countries"
    ).orderBy("run_date", "list_name")


ENTITY_TIMELINE_SQL = f"""
SELECT run_date, list_name, SDN_name, Program, addresses, aliases, countries
FROM ({_profile_sql("Ent_num = 10000")})
"""


def country_members(
    spark: SparkSession, folder: str, country: str = "Iran", run_date: str = LATEST_RUN
) -> DataFrame:
    """Entities listed under one (recoded) country at one run.

    Only main and address lines decide which snapshot rows carry the country
    and what their names, lists and address numbers are; aliases and
    comments only repeat those rows, so they are not joined.  The country
    test becomes an ``IN`` list on raw labels that reaches the scan.
    """
    feeds = Feeds(spark, folder)
    if country == COMBINED_LABEL:
        raw = COMBINED_SOURCES + [COMBINED_LABEL]
    elif country in COMBINED_SOURCES:
        raw = []
    else:
        raw = [country]
    main = feeds.kept("main", run_date).select(*RUN_KEY, "SDN_name")
    addr = feeds.kept("address", run_date).filter(F.col("Country").isin(raw)).select(*RUN_KEY, "Add_num")
    rows = main.join(addr, RUN_KEY, "inner")
    return rows.groupBy("Ent_num").agg(
        F.sort_array(F.collect_set("SDN_name")).alias("names"),
        F.sort_array(F.collect_set(list_category(F.col("list_name")))).alias("lists"),
        F.count_distinct("Add_num").cast("bigint").alias("addresses"),
    )


COUNTRY_MEMBERS_SQL = f"""
WITH s AS ({snapshot_sql(LATEST_RUN)})
SELECT Ent_num, list_sort(list_distinct(list(SDN_name))) AS names,
       list_sort(list_distinct(list(Program_cat))) AS lists,
       CAST(count(DISTINCT Add_num) AS BIGINT) AS addresses
FROM s WHERE (CASE WHEN Country IN ('West Bank', 'Region: Gaza', 'Region: West Bank', 'Palestinian')
              THEN 'West Bank and Gaza' ELSE Country END) = 'Iran'
GROUP BY Ent_num
"""


def _next_prev(df: DataFrame, keys, runs: Column):
    """Previous and next run numbers of the same key (one row per key and run)."""
    w = Window.partitionBy(*keys).orderBy("_run")
    return df.withColumns({"_prev": F.lag("_run").over(w), "_next": F.lead("_run").over(w)})


def alias_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Aliases gained and lost by each entity from one alias run to the next."""
    feeds = Feeds(spark, folder)
    alias = feeds.kept("alias")
    runs = calendar(feeds.raw("alias"))
    present = (
        alias.filter(F.col("Ent_num").isNotNull())
        .select("Ent_num", "Alt_num", run_number(F.col("run_date"), runs).cast("int").alias("_run"))
        .distinct()
    )
    marked = _next_prev(present, ["Ent_num", "Alt_num"], runs)
    run = F.col("_run")
    starts = (run > 1) & (F.col("_prev").isNull() | (F.col("_prev") != run - 1))
    ends = (run < F.size(runs)) & (F.col("_next").isNull() | (F.col("_next") != run + 1))
    # One pass: an alias gained at its run, and lost at the run after it ends.
    event = F.explode(
        F.array(
            F.when(starts, F.struct(run.alias("_run"), F.lit(1).alias("_g"), F.lit(0).alias("_l"))),
            F.when(ends, F.struct((run + 1).alias("_run"), F.lit(0).alias("_g"), F.lit(1).alias("_l"))),
        )
    ).alias("_ev")
    return (
        marked.select("Ent_num", event)
        .filter(F.col("_ev").isNotNull())
        .groupBy("_ev._run", "Ent_num")
        .agg(F.sum("_ev._g").cast("bigint").alias("gained"), F.sum("_ev._l").cast("bigint").alias("lost"))
        .select(run_at(runs, F.col("_run")).alias("run_date"), "Ent_num", "gained", "lost")
    )


ALIAS_CHANGES_SQL = """
WITH runs AS (SELECT run_date, row_number() OVER (ORDER BY run_date) AS i FROM (SELECT DISTINCT run_date FROM list_alias)),
a AS (SELECT DISTINCT r.i, l.Ent_num, l.Alt_num FROM list_alias l JOIN runs r USING (run_date)
      WHERE l.Alt_num IS NOT NULL AND l.Ent_num IS NOT NULL),
pairs AS (SELECT r.i, e.Ent_num FROM runs r JOIN (SELECT DISTINCT i, Ent_num FROM a) e ON e.i IN (r.i, r.i - 1)
          WHERE r.i > 1),
g AS (SELECT p.i, p.Ent_num,
        (SELECT count(*) FROM a x WHERE x.i = p.i AND x.Ent_num = p.Ent_num
           AND NOT EXISTS (SELECT 1 FROM a y WHERE y.i = p.i - 1 AND y.Ent_num = p.Ent_num AND y.Alt_num = x.Alt_num)) AS gained,
        (SELECT count(*) FROM a x WHERE x.i = p.i - 1 AND x.Ent_num = p.Ent_num
           AND NOT EXISTS (SELECT 1 FROM a y WHERE y.i = p.i AND y.Ent_num = p.Ent_num AND y.Alt_num = x.Alt_num)) AS lost
      FROM (SELECT DISTINCT * FROM pairs) p)
SELECT r.run_date, g.Ent_num, CAST(gained AS BIGINT) AS gained, CAST(lost AS BIGINT) AS lost
FROM g JOIN runs r USING (i) WHERE gained > 0 OR lost > 0
"""


def country_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Entities whose set of address countries changed between consecutive runs."""
    feeds = Feeds(spark, folder)
    runs = calendar(feeds.raw("main"))
    main = (
        feeds.kept("main")
        .select("Ent_num", run_number(F.col("run_date"), runs).cast("int").alias("_run"))
        .filter(F.col("Ent_num").isNotNull())
        .distinct()
    )
    countries = (
        feeds.kept("address")
        .filter(F.col("Country").isNotNull())
        .select("Ent_num", run_number(F.col("run_date"), runs).cast("int").alias("_run"), "Country")
        .distinct()
        .groupBy("Ent_num", "_run")
        .agg(F.sort_array(F.collect_list("Country")).alias("_set"))
    )
    sets = main.join(countries, ["Ent_num", "_run"], "left").withColumn(
        "_set", F.coalesce(F.col("_set"), F.array().cast("array<string>"))
    )
    w = Window.partitionBy("Ent_num").orderBy("_run")
    sets = sets.withColumns({"_prev_run": F.lag("_run").over(w), "_prev_set": F.lag("_set").over(w)})
    moved = sets.filter((F.col("_prev_run") == F.col("_run") - 1) & (F.col("_prev_set") != F.col("_set")))
    return moved.select(
        "Ent_num",
        run_at(runs, F.col("_run")).alias("run_date"),
        F.col("_prev_set").alias("from_countries"),
        F.col("_set").alias("to_countries"),
    )


COUNTRY_MOVES_SQL = """
WITH runs AS (SELECT run_date, row_number() OVER (ORDER BY run_date) AS i FROM (SELECT DISTINCT run_date FROM list_main)),
m AS (SELECT DISTINCT r.i, l.Ent_num FROM list_main l JOIN runs r USING (run_date)
      WHERE l.SDN_name IS NOT NULL AND l.Ent_num IS NOT NULL),
c AS (SELECT r.i, a.Ent_num, list_sort(list_distinct(list(a.Country))) AS s
      FROM list_address a JOIN runs r USING (run_date)
      WHERE a.Add_num IS NOT NULL AND a.Country IS NOT NULL GROUP BY ALL),
ms AS (SELECT m.i, m.Ent_num, coalesce(c.s, []::VARCHAR[]) AS s FROM m LEFT JOIN c USING (i, Ent_num))
SELECT cur.Ent_num, r.run_date, prev.s AS from_countries, cur.s AS to_countries
FROM ms cur JOIN ms prev ON prev.Ent_num = cur.Ent_num AND prev.i = cur.i - 1
JOIN runs r ON r.i = cur.i
WHERE prev.s <> cur.s
"""


def list_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Entities whose set of lists changed from one of their runs to the next."""
    feeds = Feeds(spark, folder)
    sets = (
        feeds.kept("main")
        .filter(F.col("Ent_num").isNotNull())
        .groupBy("Ent_num", "run_date")
        .agg(F.sort_array(F.collect_set("list_name")).alias("_lists"))
    )
    w = Window.partitionBy("Ent_num").orderBy("run_date")
    sets = sets.withColumns(
        {"prev_run": F.lag("run_date").over(w), "from_lists": F.lag("_lists").over(w)}
    )
    return sets.filter(
        F.col("prev_run").isNotNull() & (F.col("from_lists") != F.col("_lists"))
    ).select("Ent_num", "run_date", "prev_run", "from_lists", F.col("_lists").alias("to_lists"))


LIST_MOVES_SQL = """
WITH s AS (SELECT Ent_num, run_date, list_sort(list_distinct(list(list_name))) AS l
           FROM list_main WHERE SDN_name IS NOT NULL AND Ent_num IS NOT NULL GROUP BY ALL),
w AS (SELECT *, lag(run_date) OVER (PARTITION BY Ent_num ORDER BY run_date) AS prev_run,
             lag(l) OVER (PARTITION BY Ent_num ORDER BY run_date) AS from_lists FROM s)
SELECT Ent_num, run_date, prev_run, from_lists, l AS to_lists FROM w
WHERE prev_run IS NOT NULL AND from_lists <> l
"""


def _content_digests(feeds: Feeds, runs: Column) -> DataFrame:
    """Kept lines of every feed as ``(list, entity, run, digest)`` (repeats kept).

    The digest is SHA-256 of the line's JSON form (field names included, so
    columns cannot be confused), which stands in for exact text comparison.
    """
    parts = []
    for kind, cols in FEED_COLUMNS.items():
        rows = feeds.kept(kind).filter(F.col("Ent_num").isNotNull())
        body = F.to_json(F.struct(F.lit(kind).alias("_feed"), *[F.col(c) for c in cols]))
        parts.append(
            rows.select(
                "list_name",
                "Ent_num",
                run_number(F.col("run_date"), runs).cast("int").alias("_run"),
                F.sha2(body, 256).alias("_d"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("_run") > 0)


def run_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Entities added, dropped and changed per run and list since the previous run."""
    feeds = Feeds(spark, folder)
    runs = calendar(feeds.raw("main"))
    listed = (
        feeds.kept("main")
        .filter(F.col("Ent_num").isNotNull())
        .select("list_name", "Ent_num", run_number(F.col("run_date"), runs).cast("int").alias("_run"))
        .distinct()
    )
    key = ["list_name", "Ent_num"]
    w = Window.partitionBy(*key).orderBy("_run")
    marked = listed.withColumns({"_prev": F.lag("_run").over(w), "_next": F.lead("_run").over(w)})
    run = F.col("_run")
    starts = (run > 1) & (F.col("_prev").isNull() | (F.col("_prev") != run - 1))
    ends = (run < F.size(runs)) & (F.col("_next").isNull() | (F.col("_next") != run + 1))
    event = F.explode(
        F.array(
            F.when(starts, F.struct(run.alias("_run"), F.lit(1).alias("_a"), F.lit(0).alias("_d"))),
            F.when(ends, F.struct((run + 1).alias("_run"), F.lit(0).alias("_a"), F.lit(1).alias("_d"))),
        )
    ).alias("_ev")
    moves = (
        marked.select("list_name", event)
        .filter(F.col("_ev").isNotNull())
        .select("list_name", "_ev._run", "_ev._a", "_ev._d", F.lit(0).alias("_c"))
    )

    # Entities listed in a run and the run before: compare their sets of line
    # digests.  Digests are tagged as seen in a run and in the run after, one
    # aggregation finds those on one side only, and only the small per-entity
    # result is restricted to entities listed in both runs.
    both = marked.filter(F.col("_prev") == run - 1).select(*key, "_run")
    digests = _content_digests(feeds, runs)
    sides = F.array(
        F.struct(run.alias("_run"), F.lit(1).alias("_in_cur"), F.lit(0).alias("_in_prev")),
        F.struct((run + 1).alias("_run"), F.lit(0).alias("_in_cur"), F.lit(1).alias("_in_prev")),
    )
    tagged = digests.select(*key, "_d", F.inline(sides))
    sizes = (
        tagged.groupBy(*key, "_run", "_d")
        .agg(F.max("_in_cur").alias("_c1"), F.max("_in_prev").alias("_p1"))
        .groupBy(*key, "_run")
        .agg(F.count(F.when((F.col("_c1") == 0) | (F.col("_p1") == 0), 1)).alias("_diff"))
        .join(both, key + ["_run"], "left_semi")
    )
    changed = sizes.filter(F.col("_diff") > 0).select(
        "list_name", "_run", F.lit(0).alias("_a"), F.lit(0).alias("_d"), F.lit(1).alias("_c")
    )
    lists = feeds.raw("main").select("list_name").filter(F.col("list_name").isNotNull()).distinct()
    grid = lists.select(
        "list_name",
        F.explode(F.sequence(F.lit(2), F.greatest(F.size(runs), F.lit(2)))).alias("_run"),
        F.lit(0).alias("_a"),
        F.lit(0).alias("_d"),
        F.lit(0).alias("_c"),
    ).filter(F.col("_run") <= F.size(runs))
    return (
        moves.unionByName(changed)
        .unionByName(grid)
        .groupBy("list_name", "_run")
        .agg(
            F.sum("_a").cast("bigint").alias("added"),
            F.sum("_d").cast("bigint").alias("dropped"),
            F.sum("_c").cast("bigint").alias("changed"),
        )
        .select(run_at(runs, F.col("_run")).alias("run_date"), "list_name", "added", "dropped", "changed")
    )


def _content_sql() -> str:
    parts = []
    for kind, cols in FEED_COLUMNS.items():
        fields = ", ".join(f"{c} := {c}" for c in cols)
        parts.append(
            f"SELECT run_date, list_name, Ent_num, to_json(struct_pack(f := '{kind}', {fields})) AS j "
            f"FROM {FEED_TABLES[kind]} WHERE {SECOND_COLUMN[kind]} IS NOT NULL AND Ent_num IS NOT NULL"
        )
    return " UNION ALL ".join(parts)


RUN_CHANGES_SQL = f"""
WITH runs AS (SELECT run_date, row_number() OVER (ORDER BY run_date) AS i
              FROM (SELECT DISTINCT run_date FROM list_main)),
lm AS (SELECT DISTINCT list_name, Ent_num, r.i FROM list_main JOIN runs r USING (run_date)
       WHERE SDN_name IS NOT NULL AND Ent_num IS NOT NULL),
content AS (SELECT DISTINCT c.list_name, c.Ent_num, r.i, c.j FROM ({_content_sql()}) c JOIN runs r USING (run_date)),
both_runs AS (SELECT c.list_name, c.Ent_num, c.i FROM lm c
              JOIN lm p ON p.list_name = c.list_name AND p.Ent_num = c.Ent_num AND p.i = c.i - 1),
d1 AS (SELECT x.list_name, x.Ent_num, x.i FROM content x
       JOIN both_runs b ON b.list_name = x.list_name AND b.Ent_num = x.Ent_num AND b.i = x.i
       ANTI JOIN content y ON y.list_name = x.list_name AND y.Ent_num = x.Ent_num AND y.i = x.i - 1 AND y.j = x.j),
d2 AS (SELECT y.list_name, y.Ent_num, y.i + 1 AS i FROM content y
       JOIN both_runs b ON b.list_name = y.list_name AND b.Ent_num = y.Ent_num AND b.i = y.i + 1
       ANTI JOIN content x ON x.list_name = y.list_name AND x.Ent_num = y.Ent_num AND x.i = y.i + 1 AND x.j = y.j),
changed AS (SELECT list_name, i, count(DISTINCT Ent_num) AS n FROM (SELECT * FROM d1 UNION ALL SELECT * FROM d2)
            GROUP BY ALL),
added AS (SELECT c.list_name, c.i, count(*) AS n FROM lm c
          ANTI JOIN lm p ON p.list_name = c.list_name AND p.Ent_num = c.Ent_num AND p.i = c.i - 1 GROUP BY ALL),
dropped AS (SELECT p.list_name, p.i + 1 AS i, count(*) AS n FROM lm p
            ANTI JOIN lm c ON c.list_name = p.list_name AND c.Ent_num = p.Ent_num AND c.i = p.i + 1 GROUP BY ALL),
grid AS (SELECT r.i, r.run_date, l.list_name FROM runs r
         CROSS JOIN (SELECT DISTINCT list_name FROM list_main WHERE list_name IS NOT NULL) l WHERE r.i > 1)
SELECT g.run_date, g.list_name, CAST(coalesce(a.n, 0) AS BIGINT) AS added,
       CAST(coalesce(d.n, 0) AS BIGINT) AS dropped, CAST(coalesce(c.n, 0) AS BIGINT) AS changed
FROM grid g LEFT JOIN added a ON a.list_name = g.list_name AND a.i = g.i
LEFT JOIN dropped d ON d.list_name = g.list_name AND d.i = g.i
LEFT JOIN changed c ON c.list_name = g.list_name AND c.i = g.i
"""


def program_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Entities whose program labels changed between their consecutive runs in one list.

    Program labels are compared as the sorted set of distinct ``Program``
    values of the entity's kept main lines in a run and list (a joined label
    such as ``A] [B`` is one value).  Runs in which the entity is absent from
    the list are skipped, as in ``list_moves``.
    """
    feeds = Feeds(spark, folder)
    sets = (
        feeds.kept("main")
        .filter(F.col("Ent_num").isNotNull())
        .groupBy("list_name", "Ent_num", "run_date")
        .agg(F.sort_array(F.collect_set("Program")).alias("to_programs"))
    )
    w = Window.partitionBy("list_name", "Ent_num").orderBy("run_date")
    sets = sets.withColumns({"prev_run": F.lag("run_date").over(w), "from_programs": F.lag("to_programs").over(w)})
    return sets.filter(F.col("prev_run").isNotNull() & (F.col("from_programs") != F.col("to_programs"))).select(
        "list_name", "Ent_num", "run_date", "prev_run", "from_programs", "to_programs"
    )


PROGRAM_CHANGES_SQL = """
WITH s AS (SELECT list_name, Ent_num, run_date, list_sort(list_distinct(list(Program))) AS p
           FROM list_main WHERE SDN_name IS NOT NULL AND Ent_num IS NOT NULL GROUP BY ALL),
w AS (SELECT *, lag(run_date) OVER (PARTITION BY list_name, Ent_num ORDER BY run_date) AS prev_run,
             lag(p) OVER (PARTITION BY list_name, Ent_num ORDER BY run_date) AS from_programs FROM s)
SELECT list_name, Ent_num, run_date, prev_run, from_programs, p AS to_programs FROM w
WHERE prev_run IS NOT NULL AND from_programs <> p
"""
