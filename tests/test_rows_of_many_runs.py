"""Rows that stay the same from run to run are joined once, with the result of joining run by run."""

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from watchtrail.operators.history import apply_runs, update_history
from watchtrail.operators.runs import calendar
from watchtrail.operators.snapshot import build_snapshot
from watchtrail.schemas import FEED_COLUMNS, FEED_TABLES, HISTORY_COLUMNS, SNAPSHOT_COLUMNS, VERSION_COLUMNS, struct_of
from watchtrail.sources.tables import Feeds


@pytest.fixture()
def feeds(spark, tmp_path):
    """70 made-up runs, in which each feed lacks some entities at times and entity 0 has no key."""
    runs = spark.range(70).select(F.expr("last_day(add_months(date'2010-01-31', int(id)))").alias("run_date"), F.col("id").alias("r"))
    lines = runs.crossJoin(spark.range(12).withColumnRenamed("id", "e")).crossJoin(spark.range(2).withColumnRenamed("id", "copy"))
    for n, (kind, columns) in enumerate(FEED_COLUMNS.items(), start=2):
        held = lines.filter(f"(r div 9 + e) % {n + 1} != 0")
        values = [F.expr("nullif(e, 0)"), F.expr(f"{n} * e + if(r > 40, copy, 0)")]
        columns = struct_of(columns).fields
        typed = [v.cast(f.dataType).alias(f.name) for v, f in zip(values, columns)]
        rest = [F.lit(None).cast(f.dataType).alias(f.name) for f in columns[2:]]
        held.select("run_date", F.lit("sdn").alias("list_name"), *typed, *rest).write.parquet(f"{tmp_path}/{FEED_TABLES[kind]}.parquet")
    return Feeds(spark, str(tmp_path))


def test_equal_rows_carry_the_first_run_that_has_them(feeds):
    once = build_snapshot(feeds, first_of=calendar(feeds.raw("main")))
    every = build_snapshot(feeds)
    first = [df.groupBy(*VERSION_COLUMNS).agg(F.min("Rep_date").alias("Rep_date")) for df in (once, every)]
    assert sorted(map(str, rows_of(first[0]))) == sorted(map(str, rows_of(first[1])))
    # 70 runs are two blocks, and each has a row once at most.
    assert once.count() <= 2 * first[0].count() < every.count() / 10


def test_runs_that_list_a_pair_are_gathered_without_a_join(feeds):
    runs = calendar(feeds.raw("main"))
    merged = apply_runs(None, build_snapshot(feeds, first_of=runs), runs, feeds.kept("address").select("Ent_num", "Country", F.col("run_date").alias("Rep_date")))
    assert "LeftOuter" not in merged._jdf.queryExecution().optimizedPlan().toString()


def test_a_run_without_stored_versions_merges_like_a_whole_one(spark):
    """Made-up versions: repeated, removed, with differing add dates, of pairs that stay, leave, return or are new."""
    def rows(values, columns):
        df = spark.createDataFrame(values, "Ent_num long, Country string, Title string, Rep_date string, removal_date string, add_date string")
        return df.select(*[F.col(c).cast(t.dataType).alias(c) if c in df.columns else F.lit(None).cast(t.dataType).alias(c) for c, t in zip(columns, struct_of(columns).fields)])

    jan, feb, mar, run = "2024-01-31", "2024-02-29", "2024-03-31", "2024-04-30"
    stored = [
        (1, "Peru", "stays", jan, None, jan), (1, "Peru", "stays", feb, None, feb), (1, "Peru", "stays", feb, None, feb),
        (2, "Peru", "leaves", jan, None, jan), (2, "Peru", "older", jan, feb, jan), (3, "Peru", "returns", jan, feb, jan),
        (4, "Chile", None, mar, None, mar), (None, "Chile", "no key", jan, None, jan), (5, None, "no country", jan, None, jan),
    ]
    found = [(1, "Peru", "stays"), (3, "Peru", "returns"), (3, "Peru", "changed"), (4, "Chile", None), (6, "Chile", "new"), (6, "Chile", "new"), (None, "Peru", "no key")]
    history = rows(stored, HISTORY_COLUMNS)
    snapshot = rows([(*f, run, None, None) for f in found], SNAPSHOT_COLUMNS)
    want = sorted(map(str, rows_of(update_history(history, snapshot, run))))
    for given in (snapshot, snapshot.filter("Title in ('changed', 'new')")):
        assert sorted(map(str, rows_of(update_history(history, given, run, snapshot.select("Ent_num", "Country"))))) == want
