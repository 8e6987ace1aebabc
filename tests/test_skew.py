"""A hot entity and a large group of copies, with skew splitting forced on.

The feeds are made up for the test: entity 7 holds most alias lines, and one
comment line of entity 9 is repeated 500 times.  Joins are forced to
sort-merge with tiny skew thresholds so adaptive execution splits the hot
partitions; results must still equal the plain SQL of the same rules.
"""

import datetime as dt
import tempfile

import pytest

from tests.compare import assert_same
from watchtrail.operators.runs import calendar
from watchtrail.operators.snapshot import build_snapshot
from watchtrail.plans.sql_snapshot import snapshot_sql
from watchtrail.schemas import ADDRESS_COLUMNS, ALIAS_COLUMNS, COMMENTS_COLUMNS, MAIN_COLUMNS, struct_of
from watchtrail.sources.tables import Feeds

RUNS = [dt.date(2024, 1, 31), dt.date(2024, 2, 29)]


def skewed_feeds(spark):
    folder = tempfile.mkdtemp(prefix="skew-")
    main, address, alias, comments = [], [], [], []
    for run in RUNS:
        for e in range(1, 41):
            if run == RUNS[1] and e % 10 == 0:
                continue
            main.append((run, "sdn", e, f"name {e}"))
            address.append((run, "sdn", e, e * 100, "street", "city", "Peru" if e % 2 else "Chile"))
            for a in range(e % 3):
                alias.append((run, "sdn", e, e * 1000 + a, "aka", f"alias {a}"))
        for a in range(1500 if run == RUNS[0] else 1600):
            alias.append((run, "sdn", 7, 7_000_000 + a, "aka", f"hot alias {a}"))
        for _ in range(500):
            comments.append((run, "sdn", 9, "repeated remark"))
        comments.append((run, "sdn", 3, "single remark"))
    for name, cols, rows in [
        ("list_main", MAIN_COLUMNS, main),
        ("list_address", ADDRESS_COLUMNS, address),
        ("list_alias", ALIAS_COLUMNS, alias),
        ("list_comments", COMMENTS_COLUMNS, comments),
    ]:
        schema = struct_of(cols)
        full = [(r[0], r[1]) + tuple(list(r[2:]) + [None] * (len(cols) - len(r[2:]))) for r in rows]
        df = spark.createDataFrame(full, "run_date date, list_name string, " + ", ".join(
            f"{f.name} {f.dataType.simpleString()}" for f in schema.fields))
        df.repartition(4).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture()
def forced_skew(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_snapshot_with_hot_keys(spark, forced_skew):
    folder = skewed_feeds(spark)
    snap = build_snapshot(Feeds(spark, folder))
    assert_same(snap, folder, snapshot_sql())
    # The hot alias partition was split across tasks (the plan is final after collect).
    assert "skew=true" in snap._jdf.queryExecution().executedPlan().toString()
    assert snap.filter("Ent_num = 9").count() == 2 * 500 * 1


def test_backfill_with_hot_keys(spark, forced_skew):
    from tests.test_fold_bruteforce import duck_fold
    from tests.compare import _key, rows_of
    from watchtrail.operators.history import apply_runs
    from watchtrail.operators.snapshot import listed_countries

    folder = skewed_feeds(spark)
    # The brute-force fold needs a saved history table; an empty one is written here.
    from watchtrail.operators.history import empty_history

    empty_history(spark).write.parquet(f"{folder}/saved_history.parquet")
    _, want = duck_fold(folder, start_from_saved=False)
    feeds = Feeds(spark, folder)
    listed = listed_countries(feeds).withColumnRenamed("run_date", "Rep_date")
    got = apply_runs(None, build_snapshot(feeds), calendar(feeds.raw("main")), listed)
    assert sorted(rows_of(got), key=_key) == want
