"""Delivery tables stored as folders, runs that land out of order, and dates at the edges."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.compare import rows_of
from watchtrail.plans.history import apply_run, catch_up, catch_up_history, seeded_store
from watchtrail.session import work_folder
from watchtrail.sources.tables import Feeds
from watchtrail.streaming.refresh import stream_refresh


def test_deliveries_in_a_folder_are_applied(spark, small, tmp_path):
    for name in os.listdir(small):
        if name != "deliveries.parquet":
            os.symlink(f"{small}/{name}", tmp_path / name)
    spark.read.parquet(f"{small}/deliveries.parquet").repartition(3).write.parquet(f"{tmp_path}/deliveries.parquet")
    assert sorted(map(str, rows_of(stream_refresh(spark, str(tmp_path))))) == sorted(map(str, rows_of(stream_refresh(spark, small))))


def test_catching_up_takes_in_runs_older_than_the_last_one(spark, small):
    store = seeded_store(spark, small, work_folder(spark, "late-run"))
    feeds = Feeds(spark, small)
    apply_run(store, feeds, dt.date(2024, 6, 30))
    assert sorted(map(str, rows_of(catch_up(store, feeds)))) == sorted(map(str, rows_of(catch_up_history(spark, small))))
    landed = {r[0] for r in feeds.raw("main").select("run_date").distinct().collect()}
    assert set(store.applied()[0]) == landed


def test_scans_read_only_the_runs_asked_for(spark, small):
    plan = Feeds(spark, small).only([dt.date(2024, 6, 30)]).raw("main").select(F.col("Ent_num"))
    assert "2024-06-30" in plan._jdf.queryExecution().executedPlan().toString().split("PushedFilters")[1]
