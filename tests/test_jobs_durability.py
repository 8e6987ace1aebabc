"""Writing jobs: reruns change nothing, stops leave the last generation, archives replace one run."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import _key, rows_of
from watchtrail.plans import history, jobs
from watchtrail.schemas import SNAPSHOT_COLUMNS
from watchtrail.sources.tables import Feeds


def test_monthly_refresh_rerun_changes_nothing(spark, small):
    root = tempfile.mkdtemp(prefix="refresh-")
    store = history.seeded_store(spark, small, f"{root}/history")
    first = sorted(rows_of(jobs.refresh(spark, small, store, "2024-04-30", f"{root}/panel")), key=_key)
    gen = store.latest_commit(refresh=True)["generation"]
    again = sorted(rows_of(jobs.refresh(spark, small, store, "2024-04-30", f"{root}/panel")), key=_key)
    assert again == first
    assert store.latest_commit(refresh=True)["generation"] == gen == 1


def test_refresh_refuses_a_run_without_a_complete_delivery(spark, small):
    root = tempfile.mkdtemp(prefix="refuse-")
    store = history.seeded_store(spark, small, f"{root}/history")
    with pytest.raises(jobs.RunRefused):
        jobs.refresh(spark, small, store, "2024-04-15", f"{root}/panel")
    assert store.latest_commit(refresh=True)["generation"] == 0


def test_stop_mid_write_keeps_last_generation(spark, small):
    root = tempfile.mkdtemp(prefix="stop-")
    store = history.seeded_store(spark, small, f"{root}/history")
    before = sorted(rows_of(store.read()), key=_key)
    failing = store.read().withColumn("Ent_num", F.raise_error(F.lit("stopped for the test")).cast("bigint"))
    with pytest.raises(Exception, match="stopped for the test"):
        store.write(failing, [dt.date(2024, 4, 30)])
    fresh = history.HistoryStore(spark, f"{root}/history")
    assert fresh.latest_commit()["generation"] == 0
    assert sorted(rows_of(fresh.read()), key=_key) == before


def test_catch_up_resumes_after_applied_runs(spark, small):
    feeds = Feeds(spark, small)
    full = sorted(rows_of(history.catch_up_history(spark, small)), key=_key)
    root = tempfile.mkdtemp(prefix="resume-")
    store = history.seeded_store(spark, small, f"{root}/history")
    for run in ("2024-04-30", "2024-05-31"):
        history.apply_run(store, feeds, run)
    resumed = sorted(rows_of(history.catch_up(store, feeds)), key=_key)
    assert resumed == full
    assert history.catch_up(store, feeds) is not None
    assert store.latest_commit(refresh=True)["generation"] == 3


def test_archive_rebuild_replaces_only_that_run(spark, small):
    path = tempfile.mkdtemp(prefix="archive-") + "/snapshots"
    whole = jobs.archive_runs(spark, small, path).select(*SNAPSHOT_COLUMNS)
    want = sorted(rows_of(whole), key=_key)
    rebuilt = jobs.archive_runs(spark, small, path, ["2024-05-31"]).select(*SNAPSHOT_COLUMNS)
    assert sorted(rows_of(rebuilt), key=_key) == want
    again = jobs.archive_runs(spark, small, path, ["2024-05-31"]).select(*SNAPSHOT_COLUMNS)
    assert sorted(rows_of(again), key=_key) == want
    runs = {r[0] for r in jobs.read_archive(spark, path).select("Rep_date").distinct().collect()}
    assert len(runs) == 24
    # The rebuilt run's first version is still on storage, no longer current.
    pointers = spark.read.parquet(f"{path}/pointers")
    assert pointers.filter(F.col("key") == "2024-05-31").count() == 3


def test_refresh_refuses_a_list_without_main_lines(spark, small):
    folder = tempfile.mkdtemp(prefix="nolist-")
    for name in ("list_address", "list_alias", "list_comments", "saved_history", "deliveries"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    main = spark.read.parquet(f"{small}/list_main.parquet")
    keep = ~((F.col("run_date") == F.lit("2024-04-30").cast("date")) & (F.col("list_name") == "cons"))
    main.filter(keep).write.parquet(f"{folder}/list_main.parquet")
    root = tempfile.mkdtemp(prefix="refuse-list-")
    store = history.seeded_store(spark, folder, f"{root}/history")
    with pytest.raises(jobs.RunRefused, match="cons"):
        jobs.refresh(spark, folder, store, "2024-04-30", f"{root}/panel")
    assert store.latest_commit(refresh=True)["generation"] == 0
