"""Properties that hold whatever the data: partitioning, panel identities, no Python in plans."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import _key, rows_of
from watchtrail.plans import history, panels, snapshots, spells


def test_results_do_not_depend_on_partitioning(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(rows_of(history.backfill_history(spark, small)), key=_key)
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = sorted(rows_of(history.backfill_history(spark, small)), key=_key)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == seven


def test_levels_move_by_change(spark, small):
    for panel in (panels.build_panel(spark, small), spells.observed_panel(spark, small)):
        w = Window.partitionBy("Country").orderBy("Date")
        bad = panel.withColumn("_prev", F.lag("levels").over(w)).filter(
            F.col("_prev").isNotNull() & (F.col("levels") - F.col("_prev") != F.col("change"))
        )
        assert bad.count() == 0


def test_observed_levels_equal_direct_distinct_count(spark, small):
    from watchtrail.functions.countries import is_excluded, recode_country

    from watchtrail.operators.snapshot import build_snapshot
    from watchtrail.sources.tables import Feeds

    snap = build_snapshot(Feeds(spark, small)).withColumn("Country", recode_country(F.col("Country")))
    direct = (
        snap.filter(F.col("Ent_num").isNotNull() & F.col("Country").isNotNull() & ~is_excluded(F.col("Country")))
        .groupBy("Country", F.col("Rep_date").alias("Date"))
        .agg(F.count_distinct("Ent_num").alias("levels"))
    )
    panel = spells.observed_panel(spark, small).filter("levels > 0").select("Country", "Date", "levels")
    assert sorted(rows_of(panel), key=_key) == sorted(rows_of(direct), key=_key)


def test_plans_have_no_python_evaluation(spark, small):
    for df in (
        history.backfill_history(spark, small),
        snapshots.build_snapshot(spark, small),
        panels.build_panel(spark, small),
        spells.observed_panel(spark, small),
        snapshots.run_changes(spark, small),
    ):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan
