"""Reviews of runs: landing a delivery, its completeness, and what a run changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtrail.operators.history import apply_runs
from watchtrail.operators.runs import calendar, run_at, run_number
from watchtrail.operators.snapshot import build_snapshot as snapshot_of
from watchtrail.operators.succession import successions
from watchtrail.plans.history import listed_rows
from watchtrail.plans.sql_snapshot import snapshot_sql
from watchtrail.schemas import FEED_COLUMNS, PAIR, VERSION_COLUMNS
from watchtrail.session import work_folder
from watchtrail.sources.landing import file_feed, file_list, land, landed
from watchtrail.sources.tables import Feeds, read_table


def land_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Read the published files of a new run into feed tables; returns their rows."""
    root = work_folder(spark, "landed")
    land(read_table(spark, folder, "landed_files"), root)
    return landed(spark, root)


def short_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivered file's announced and landed lines, to find files that were cut short."""
    name = F.col("file_name")
    files = read_table(spark, folder, "deliveries").select(
        "delivery_id", "run_date", "folder", F.explode(F.array_distinct("files")).alias("file_name")
    ).withColumns({"feed": file_feed(name), "list_name": file_list(name)})
    announced = read_table(spark, folder, "manifest_lines").groupBy("folder", "file_name").agg(
        F.sum("lines").alias("announced")
    )
    feeds = Feeds(spark, folder)
    lines = [feeds.raw(kind).select("run_date", "list_name", F.lit(kind).alias("feed")) for kind in FEED_COLUMNS]
    counts = reduce(DataFrame.unionByName, lines).groupBy("run_date", "list_name", "feed").agg(
        F.count("*").alias("landed")
    )
    joined = files.join(announced, ["folder", "file_name"], "left").join(
        counts, ["run_date", "list_name", "feed"], "left"
    )
    return joined.fillna(0, "landed").select(
        "delivery_id", "run_date", "file_name", "announced", "landed", (F.col("landed") < F.col("announced")).alias("short")
    )


SHORT_FILES_SQL = """
WITH f AS (SELECT DISTINCT delivery_id, run_date, folder, unnest(files) AS file_name FROM deliveries),
m AS (SELECT folder, file_name, CAST(sum(lines) AS BIGINT) AS announced FROM manifest_lines GROUP BY ALL),
l AS (SELECT run_date, list_name || '_main.csv' AS file_name FROM list_main
      UNION ALL SELECT run_date, list_name || '_add.csv' FROM list_address
      UNION ALL SELECT run_date, list_name || '_alt.csv' FROM list_alias
      UNION ALL SELECT run_date, list_name || '_comments.csv' FROM list_comments),
c AS (SELECT run_date, file_name, count(*) AS landed FROM l GROUP BY ALL)
SELECT delivery_id, run_date, file_name, announced, coalesce(landed, 0) AS landed,
       coalesce(landed, 0) < announced AS short
FROM f LEFT JOIN m USING (folder, file_name) LEFT JOIN c USING (run_date, file_name)
"""


# Runs whose bits fit in one long beside that of the run before them.
RUNS_IN_MASK = 62


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows that each run added or removed since the run before it.

    Runs are taken in blocks.  One aggregation sets a bit for each run of a block that
    holds a row, and bit 0 for the last run before the block.  A row is added where its
    bit is set and the one before isn't, and removed where it is the other way round.
    """
    feeds = Feeds(spark, folder)
    runs = calendar(feeds.raw("main"))
    held = snapshot_of(feeds).withColumn("_run", run_number(F.col("Rep_date"), runs).cast("int")).filter("_run > 0")
    own = f"struct((_run - 1) div {RUNS_IN_MASK} as block, (_run - 1) % {RUNS_IN_MASK} + 1 as bit)"
    places = F.expr(f"if(_run % {RUNS_IN_MASK} = 0, array({own}, struct(_run div {RUNS_IN_MASK} as block, 0 as bit)), array({own}))")
    masks = held.select(*VERSION_COLUMNS, F.inline(places)).groupBy(*VERSION_COLUMNS, "block").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("mask"))
    changes = F.expr(f"""
        transform(filter(sequence(1, {RUNS_IN_MASK}), bit -> getbit(mask, bit) != getbit(mask, bit - 1)),
                  bit -> struct(cast(block * {RUNS_IN_MASK} + bit as int) as run, if(getbit(mask, bit) = 1, 'added', 'removed') as change))""")
    changed = masks.select(*VERSION_COLUMNS, F.inline(changes)).filter((F.col("run") > 1) & (F.col("run") <= F.size(runs)))
    return changed.select(run_at(runs, F.col("run")).alias("run_date"), "change", *VERSION_COLUMNS)


SNAPSHOT_DIFF_SQL = f"""
WITH r AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS before
           FROM (SELECT DISTINCT run_date FROM list_main)),
s AS (SELECT DISTINCT * FROM ({snapshot_sql()})),
a AS (SELECT r.run_date, s.* EXCLUDE (Rep_date) FROM s JOIN r ON r.run_date = s.Rep_date WHERE r.before IS NOT NULL),
b AS (SELECT r.run_date, s.* EXCLUDE (Rep_date) FROM s JOIN r ON r.before = s.Rep_date)
SELECT run_date, 'added' AS change, * EXCLUDE (run_date) FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT run_date, 'removed' AS change, * EXCLUDE (run_date) FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""


def version_succession(spark: SparkSession, folder: str) -> DataFrame:
    """Which added snapshot row replaced which removed one at each run, and what changed."""
    path = f"{work_folder(spark, 'changes')}/rows"  # read by several steps, and costly to find
    snapshot_diff(spark, folder).write.parquet(path)
    return successions(spark.read.parquet(path))


def pair_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Each entity-country pair run by run, from its first listing to the last run.

    The monthly rule's dates and the spell's dates are those known at the run.
    One aggregation gathers, per pair, the runs that list it and the groups of
    versions first seen in one run, both at most one entry per run.
    """
    feeds = Feeds(spark, folder)
    runs = calendar(feeds.raw("main"))
    listed = listed_rows(feeds)
    history = apply_runs(None, snapshot_of(feeds, first_of=runs), runs, listed, with_run_numbers=True)
    seen = listed.select(*PAIR, run_number(F.col("Rep_date"), runs).cast("int").alias("_seen")).filter("_seen > 0")
    versions = history.select(*PAIR, F.struct("_run", "_closed_at", "removal_date").alias("_version"))
    pairs = (
        seen.filter(F.col("Ent_num").isNotNull() & F.col("Country").isNotNull())
        .unionByName(versions, allowMissingColumns=True)
        .groupBy(*PAIR)
        .agg(F.sort_array(F.collect_set("_seen")).alias("_seen"), F.collect_set("_version").alias("_versions"))
    )
    rows = pairs.select("*", F.explode(F.sequence(F.get("_seen", F.lit(0)), F.size(runs))).alias("_now"))
    now = F.col("_now")
    past = F.filter("_seen", lambda n: n <= now)
    starts = F.filter("_seen", lambda n: (n <= now) & ~F.array_contains("_seen", n - 1))
    closed = F.filter("_versions", lambda v: v["_closed_at"] <= now)
    is_open = F.exists("_versions", lambda v: (v["_run"] <= now) & (v["_closed_at"].isNull() | (v["_closed_at"] > now)))
    is_listed = F.array_contains("_seen", now)
    return rows.select(
        *PAIR,
        run_at(runs, now).alias("run_date"),
        is_listed.alias("listed"),
        run_at(runs, F.get("_seen", F.lit(0))).alias("rule_add_date"),
        F.array_sort(F.array_distinct(F.transform(closed, lambda v: v["removal_date"]))).alias("rule_removal_dates"),
        is_open.alias("rule_open"),
        run_at(runs, F.array_max(starts)).alias("spell_add_date"),
        F.when(~is_listed, run_at(runs, F.array_max(past) + 1)).alias("spell_removal_date"),
    )
