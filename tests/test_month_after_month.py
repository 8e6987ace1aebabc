"""The month-end job on a lasting store, and pairs followed run by run."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from tests.conftest import data_dir
from watchtrail.operators.panel import build_panel as panel_of
from watchtrail.plans.history import apply_run, backfill_history, catch_up_history, seeded_store
from watchtrail.plans.jobs import RunRefused, monthly_refresh, publish_vintages
from watchtrail.plans.reviews import pair_timeline
from watchtrail.plans.spells import listing_spells
from watchtrail.schemas import FEED_TABLES
from watchtrail.sources.history_store import HistoryStore, StaleHistory
from watchtrail.sources.tables import Feeds

APRIL, MAY = "2024-04-30", "2024-05-31"


def texts(df):
    return sorted(map(str, rows_of(df)))


def until(spark, folder, last, target):
    """The folder's tables with the runs up to ``last`` only."""
    for name in os.listdir(folder):
        if name.removesuffix(".parquet") in FEED_TABLES.values():
            spark.read.parquet(f"{folder}/{name}").filter(F.col("run_date") <= last).write.parquet(f"{target}/{name}")
        else:
            os.symlink(f"{folder}/{name}", f"{target}/{name}")
    return str(target)


def test_second_month_starts_from_the_first(spark, small, tmp_path):
    monthly_refresh(spark, small, APRIL, root=f"{tmp_path}/job")
    panel = monthly_refresh(spark, small, MAY, root=f"{tmp_path}/job")
    store = seeded_store(spark, small, f"{tmp_path}/other")
    for run in (APRIL, MAY):
        history = apply_run(store, Feeds(spark, small), run)
    assert texts(panel) == texts(panel_of(history))


def test_refused_run_leaves_no_folder(spark, small, tmp_path):
    with pytest.raises(RunRefused):
        monthly_refresh(spark, small, "1999-01-31", root=f"{tmp_path}/job")
    assert not os.path.exists(f"{tmp_path}/job")


def test_two_writers_lose_no_update(spark, small, tmp_path):
    first = seeded_store(spark, small, str(tmp_path))
    second = HistoryStore(spark, str(tmp_path))
    apply_run(second, Feeds(spark, small), APRIL)
    with pytest.raises(StaleHistory):
        first.write(first.read(), [])
    assert HistoryStore(spark, str(tmp_path)).latest_commit()["generation"] == 1


def test_a_stop_while_committing_blocks_no_later_run(spark, small, tmp_path):
    store = seeded_store(spark, small, str(tmp_path))
    os.makedirs(f"{tmp_path}/commits/g=000001/_temporary/0")
    assert store.write(store.read(), []) == 1
    assert HistoryStore(spark, str(tmp_path)).latest_commit()["generation"] == 1


def test_vintages_go_on_after_a_stop(spark, small, tmp_path):
    folder = until(spark, small, MAY, tmp_path)
    publish_vintages(spark, folder, f"{tmp_path}/job", [APRIL])
    panels = publish_vintages(spark, folder, f"{tmp_path}/job", [APRIL, "1999-01-31", MAY])
    assert {str(r[0]) for r in panels.select("run_date").distinct().collect()} == {APRIL, MAY}
    assert texts(panels.filter(F.col("run_date") == MAY).drop("run_date")) == texts(panel_of(catch_up_history(spark, folder)))


def test_timeline_shows_what_was_known_at_each_run(spark, tmp_path):
    last, tables = "2025-01-31", data_dir("odd")  # pairs leave and come back there
    timeline = pair_timeline(spark, tables).filter(F.col("run_date") == last).drop("run_date")
    folder = until(spark, tables, last, tmp_path)
    rule = backfill_history(spark, folder).groupBy("Ent_num", "Country").agg(
        F.min("add_date").alias("rule_add_date"),
        F.sort_array(F.collect_set("removal_date")).alias("rule_removal_dates"),
        F.max(F.col("removal_date").isNull()).alias("rule_open"),
    )
    spells = listing_spells(spark, folder).groupBy("Ent_num", "Country").agg(
        F.max(F.struct("add_date", "removal_date")).alias("spell")
    )
    want = rule.join(spells, ["Ent_num", "Country"], "full").select(
        "Ent_num", "Country", F.col("spell.removal_date").isNull().alias("listed"), "rule_add_date",
        "rule_removal_dates", "rule_open", "spell.add_date", "spell.removal_date",
    )
    assert texts(timeline) == texts(want) and not timeline.filter("not listed").isEmpty()
