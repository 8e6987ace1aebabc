"""The maintained panel against full rebuilds, live spells against batch spells, and unused folders of a real store."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from tests.conftest import data_dir
from watchtrail.operators.history import update_history
from watchtrail.operators.panel import build_panel as panel_of
from watchtrail.operators.snapshot import build_snapshot, listed_countries
from watchtrail.operators.spells import listing_spells, presence
from watchtrail.plans.jobs import monthly_refresh
from watchtrail.plans.maintenance import maintain_panel, maintained_panel, run_changes_of_panel, stored_changes
from watchtrail.schemas import EXPECTED_FILES, panel_schema
from watchtrail.sources.csv_io import read_panel_csv
from watchtrail.sources.history_store import HistoryStore
from watchtrail.sources.store_cleanup import store_tables, unused_folders
from watchtrail.sources.tables import Feeds, read_table
from watchtrail.streaming.refresh import DELIVERY_SCHEMA
from watchtrail.streaming.spell_events import report_spells

RUNS = ["2024-04-30", "2024-05-31", "2024-06-30", "2024-07-31"]


def texts(df):
    return sorted(map(str, rows_of(df)))


def test_panel_follows_each_run(spark, tmp_path):
    folder, root = data_dir("odd"), f"{tmp_path}/panel"
    saved, feeds = read_table(spark, folder, "saved_history"), Feeds(spark, folder)
    changes = run_changes_of_panel(saved, feeds, RUNS)
    maintain_panel(spark, root, panel_of(saved), changes, RUNS)
    history = saved
    for run in RUNS:
        update_history(history, build_snapshot(feeds, run), run).write.parquet(f"{tmp_path}/{run}")
        history = spark.read.parquet(f"{tmp_path}/{run}")
        assert texts(maintained_panel(spark, root, run)) == texts(panel_of(history)), run

    again = run_changes_of_panel(spark.read.parquet(f"{tmp_path}/{RUNS[2]}"), feeds, RUNS[3:])
    maintain_panel(spark, root, panel_of(saved), again, RUNS[3:])
    assert texts(maintained_panel(spark, root)) == texts(panel_of(history))
    assert {row.op for row in stored_changes(spark, root).select("op").distinct().collect()} == {"added", "changed"}


def test_spells_are_reported_once_across_restarts(spark, tmp_path):
    folder = data_dir("odd")
    full = list(EXPECTED_FILES)
    rows = [  # made up for the test: one incomplete, one repeated and one late delivery
        (1, dt.date(2024, 4, 30), dt.datetime(2024, 5, 1), "a/", full),
        (2, dt.date(2024, 5, 31), dt.datetime(2024, 6, 1), "b/", full[1:]),
        (3, dt.date(2024, 5, 31), dt.datetime(2024, 6, 2), "c/", full),
        (4, dt.date(2024, 5, 31), dt.datetime(2024, 6, 3), "c/", full),
        (5, dt.date(2024, 7, 31), dt.datetime(2024, 8, 1), "d/", full),
        (6, dt.date(2024, 6, 30), dt.datetime(2024, 8, 2), "e/", full),
        (7, dt.date(1999, 1, 31), dt.datetime(2024, 8, 3), "f/", full),
        (8, dt.date(2025, 1, 31), dt.datetime(2025, 2, 1), "g/", full),
    ]
    landing, applied, feeds = f"{tmp_path}/landing", [], Feeds(spark, folder)
    for part, runs in ((rows[:3], ["2024-04-30", "2024-05-31"]), (rows[3:4], []), (rows[4:], ["2024-07-31", "2025-01-31"])):
        spark.createDataFrame(part, DELIVERY_SCHEMA).write.parquet(f"{landing}/{part[0][0]}")
        events = report_spells(spark, folder, landing, f"{tmp_path}/live")
        applied += runs
        dates = F.array(*[F.lit(run).cast("date") for run in applied])
        spells = listing_spells(presence(listed_countries(feeds), dates, "Country", "run_date"), dates)
        key = ["Ent_num", "Country", "add_date"]
        live = events.groupBy(*key).agg(F.max("removal_date").alias("removal_date"), F.count("*").alias("reports"))
        want = spells.select(*key, "removal_date", F.when(F.col("removal_date").isNull(), 1).otherwise(2).alias("reports"))
        assert texts(live) == texts(want)
    assert {row.delivery_id for row in events.select("delivery_id").distinct().collect()} == {1, 3, 5, 8}
    # A stop after the reports were stored, but before the stream noted the micro-batch, repeats nothing.
    last = max(int(name) for name in os.listdir(f"{tmp_path}/live/checkpoint/commits") if name.isdigit())
    shutil.copytree(f"{tmp_path}/live/checkpoint", f"{tmp_path}/again/checkpoint", ignore=shutil.ignore_patterns(str(last), f".{last}.crc") if last else None)
    shutil.copytree(f"{tmp_path}/live/checkpoint/offsets", f"{tmp_path}/again/checkpoint/offsets", dirs_exist_ok=True)
    shutil.copytree(f"{tmp_path}/live/checkpoint/sources", f"{tmp_path}/again/checkpoint/sources", dirs_exist_ok=True)
    shutil.copytree(f"{tmp_path}/live/spells/pointers", f"{tmp_path}/again/spells/pointers")
    assert texts(report_spells(spark, folder, landing, f"{tmp_path}/again")) == texts(events)


def test_unused_folders_of_a_refreshed_store(spark, small, tmp_path):
    root = f"{tmp_path}/job"
    for run in RUNS[:2]:
        monthly_refresh(spark, small, run, root=root)
    assert unused_folders(*store_tables(spark, root)).collect() == []
    before = sorted(str(p) for p in tmp_path.rglob("*"))
    store = HistoryStore(spark, f"{root}/history")
    store._commit = lambda *given: None  # a write that stopped before its commit
    store.write(store.read(), [])
    unused = unused_folders(*store_tables(spark, root)).collect()
    assert [(row.kind, row.folder.startswith("history/generations/g=000003")) for row in unused] == [("history", True)]
    assert unused[0].bytes == sum(p.stat().st_size for p in (tmp_path / "job" / unused[0].folder).glob("part-*"))
    assert set(before) <= {str(p) for p in tmp_path.rglob("*")}


def test_panels_are_read_by_column_name(spark, tmp_path):
    with open(f"{tmp_path}/panel.csv", "w") as file:
        file.write("Date,levels,Country,yrmon,yrqtr,removals,additions,change,note\n2024-01-31,7,\"Côte, d'Ivoire\",2024-01,2024Q1,2,1,-1,x\n")
    panel = read_panel_csv(spark, f"{tmp_path}/panel.csv", panel_schema())
    assert panel.schema == panel_schema()
    assert tuple(panel.first()) == ("Côte, d'Ivoire", dt.date(2024, 1, 31), "2024Q1", "2024-01", 7, 1, 2, -1)
    with open(f"{tmp_path}/short.csv", "w") as file:
        file.write("Date,levels,Country\n2024-01-31,7,X\n")
    with pytest.raises(ValueError, match="yrqtr"):
        read_panel_csv(spark, f"{tmp_path}/short.csv", panel_schema())
