"""The delivery stream: decisions, equality with a catch-up of the applied runs, restarts.

The manifests are made up for the test; the feed lines come from the test tables.
"""

import datetime as dt
import tempfile

import pytest

from pyspark.sql import functions as F

from tests.compare import _key, rows_of
from watchtrail.operators.history import fold_runs
from watchtrail.operators.snapshot import build_snapshot
from watchtrail.plans.history import seeded_store
from watchtrail.schemas import EXPECTED_FILES
from watchtrail.sources.tables import Feeds, read_table
from watchtrail.streaming.refresh import DELIVERY_SCHEMA, delivery_status, run_delivery_stream


def manifests(spark):
    d = dt.date
    full = list(EXPECTED_FILES)
    rows = [
        (1, d(2024, 4, 30), dt.datetime(2024, 5, 1, 1), "landing/a/", full),
        (2, d(2024, 5, 31), dt.datetime(2024, 6, 1, 1), "landing/b/", full[:-1]),
        (3, d(2024, 5, 31), dt.datetime(2024, 6, 3, 1), "landing/c/", full),
        (4, d(2024, 5, 31), dt.datetime(2024, 6, 3, 1), "landing/c/", full),
        (6, d(2024, 7, 31), dt.datetime(2024, 8, 1, 1), "landing/e/", full),
        (5, d(2024, 6, 30), dt.datetime(2024, 8, 2, 1), "landing/d/", full),
    ]
    return spark.createDataFrame(rows, DELIVERY_SCHEMA)


def test_statuses(spark):
    got = {r.delivery_id: (r.status, r.missing) for r in delivery_status(manifests(spark)).collect()}
    assert got == {
        1: ("applied", []),
        2: ("incomplete", ["cons_comments.csv"]),
        3: ("applied", []),
        4: ("repeated", []),
        6: ("applied", []),
        5: ("late", []),
    }


def test_stream_equals_fold_and_survives_restart(spark, small):
    landing = tempfile.mkdtemp(prefix="manifests-")
    manifests(spark).write.mode("overwrite").parquet(f"{landing}/m1")
    work = tempfile.mkdtemp(prefix="stream-")
    store = seeded_store(spark, small, f"{work}/history")
    run_delivery_stream(spark, small, landing, store, work)
    got = sorted(rows_of(store.read()), key=_key)

    feeds = Feeds(spark, small)
    runs = [dt.date(2024, 4, 30), dt.date(2024, 5, 31), dt.date(2024, 7, 31)]
    want = fold_runs(read_table(spark, small, "saved_history"), build_snapshot(feeds), runs)
    assert got == sorted(rows_of(want), key=_key)

    # A restart over the same checkpoint and store, with the same manifests
    # landing again in a new file, applies nothing twice.
    manifests(spark).write.mode("overwrite").parquet(f"{landing}/m2")
    again = seeded_store(spark, small, f"{work}/history")
    run_delivery_stream(spark, small, landing, again, work)
    assert sorted(rows_of(again.read()), key=_key) == got
    audit = spark.read.parquet(f"{work}/audit")
    assert audit.filter(F.col("status") == "applied").count() == 3
    assert audit.select("delivery_id").distinct().count() == audit.count() == 6
    assert again.latest_commit(refresh=True)["generation"] == 3


def test_stream_over_landed_deliveries_equals_fold_of_applied_runs(spark, small):
    import glob
    import os

    import duckdb

    from tests.compare import _norm
    from watchtrail.plans import history as history_plans
    from watchtrail.schemas import HISTORY_COLUMNS
    from watchtrail.streaming import refresh

    applied = [
        r.run_date
        for r in refresh.delivery_audit(spark, small).filter("status = 'applied'").orderBy("landed_at", "delivery_id").collect()
    ]
    con = duckdb.connect()
    for path in glob.glob(os.path.join(small, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    con.execute("CREATE TABLE h AS SELECT * FROM saved_history")
    for run in applied:
        con.execute("CREATE OR REPLACE TABLE h2 AS " + history_plans.update_history_sql("h", run.isoformat()))
        con.execute("CREATE OR REPLACE TABLE h AS SELECT * FROM h2")
    want = sorted(
        [tuple(_norm(x) for x in row) for row in con.execute("SELECT " + ", ".join(HISTORY_COLUMNS) + " FROM h").fetchall()],
        key=_key,
    )
    assert sorted(rows_of(refresh.stream_refresh(spark, small)), key=_key) == want


def test_stream_restart_after_a_stop_mid_batch(spark, small):
    from watchtrail.streaming.refresh import DeliveryApplier

    landing = tempfile.mkdtemp(prefix="manifests-")
    manifests(spark).write.mode("overwrite").parquet(f"{landing}/m1")
    work = tempfile.mkdtemp(prefix="stream-stop-")
    store = seeded_store(spark, small, f"{work}/history")

    original = DeliveryApplier._commit_run
    calls = {"n": 0}

    def stop_on_second(self, history, row):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("stopped for the test")
        return original(self, history, row)

    DeliveryApplier._commit_run = stop_on_second
    try:
        with pytest.raises(Exception):
            run_delivery_stream(spark, small, landing, store, work)
    finally:
        DeliveryApplier._commit_run = original
    assert seeded_store(spark, small, f"{work}/history").latest_commit(refresh=True)["generation"] == 1

    again = seeded_store(spark, small, f"{work}/history")
    run_delivery_stream(spark, small, landing, again, work)
    feeds = Feeds(spark, small)
    runs = [dt.date(2024, 4, 30), dt.date(2024, 5, 31), dt.date(2024, 7, 31)]
    want = fold_runs(read_table(spark, small, "saved_history"), build_snapshot(feeds), runs)
    assert sorted(rows_of(again.read()), key=_key) == sorted(rows_of(want), key=_key)
    assert again.latest_commit(refresh=True)["generation"] == 3
    audit = spark.read.parquet(f"{work}/audit")
    assert audit.count() == 6 and audit.filter(F.col("status") == "applied").count() == 3


def test_runs_merged_together_write_their_rows_once(spark, small, tmp_path):
    manifests(spark).write.parquet(f"{tmp_path}/landing")
    store = seeded_store(spark, small, f"{tmp_path}/history")
    run_delivery_stream(spark, small, f"{tmp_path}/landing", store, str(tmp_path))
    assert len(list((tmp_path / "history" / "generations").iterdir())) == 1
    assert not (tmp_path / "merged").exists()

    runs = [dt.date(2024, 4, 30), dt.date(2024, 5, 31), dt.date(2024, 7, 31)]
    saved, snapshots = read_table(spark, small, "saved_history"), build_snapshot(Feeds(spark, small))
    commits = {c["last_run"]: c for c in spark.read.option("recursiveFileLookup", "true").parquet(store.commits_path).collect()}
    for k, run in enumerate(runs, start=1):
        want = fold_runs(saved, snapshots, runs[:k])
        assert sorted(rows_of(store.read(commits[run])), key=_key) == sorted(rows_of(want), key=_key)
