"""The snapshot join on a small hand-made feed (all rows invented for the test)."""

import tempfile

from pyspark.sql import functions as F

from watchtrail.operators.snapshot import build_snapshot, entity_row_counts
from watchtrail.operators.history import empty_history, update_history
from watchtrail.schemas import ADDRESS_COLUMNS, ALIAS_COLUMNS, COMMENTS_COLUMNS, MAIN_COLUMNS, struct_of
from watchtrail.sources.tables import Feeds

RUN = "2024-01-31"


def write_feeds(spark, main, address, alias, comments):
    folder = tempfile.mkdtemp(prefix="feeds-")
    for name, cols, rows in [
        ("list_main", MAIN_COLUMNS, main),
        ("list_address", ADDRESS_COLUMNS, address),
        ("list_alias", ALIAS_COLUMNS, alias),
        ("list_comments", COMMENTS_COLUMNS, comments),
    ]:
        schema = struct_of(cols)
        padded = [tuple(list(r) + [None] * (len(cols) - len(r))) for r in rows]
        df = spark.createDataFrame(padded, schema)
        df.select(F.lit(RUN).cast("date").alias("run_date"), F.lit("sdn").alias("list_name"), *cols).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return folder


def fixture(spark):
    main = [(1, "one"), (2, "two"), (3, "three"), (None, None)]
    address = [(1, 11, "st", "city", "Peru"), (1, 12, "st", "city", "Chile"), (2, 21, "st", "city", "Peru"),
               (4, 41, "st", "city", "Peru"), (5, 51, "st", "city", "Peru")]
    alias = [(1, 101, "aka", "x"), (1, 102, "aka", "y"), (1, 103, "aka", "z"), (3, 301, "aka", "p"),
             (3, 302, "aka", "q"), (4, 401, "aka", "r")]
    comments = [(1, "more"), (4, "orphan comment"), (5, "other")]
    return write_feeds(spark, main, address, alias, comments)


def test_join_fanout_and_orphans(spark):
    feeds = Feeds(spark, fixture(spark))
    snap = build_snapshot(feeds, RUN)
    counts = {r.Ent_num: r["count"] for r in snap.groupBy("Ent_num").count().collect()}
    assert counts == {1: 6, 2: 1, 3: 2, 4: 1}
    orphan = snap.filter("Ent_num = 4").first()
    assert orphan.Alt_num == 401 and orphan.Remarks_cont == "orphan comment" and orphan.Add_num is None
    assert snap.filter("Ent_num = 3").filter(F.col("Country").isNotNull()).count() == 0
    assert {r.Program_cat for r in snap.collect()} == {"SDN"}

    h = update_history(empty_history(spark), snap, RUN)
    per = {r.Ent_num: r["count"] for r in h.groupBy("Ent_num").count().collect()}
    assert per == {1: 6, 2: 1}


def test_row_counts_without_building_the_product(spark):
    feeds = Feeds(spark, fixture(spark))
    counts = {r.Ent_num: r.rows for r in entity_row_counts(feeds).collect() if r.rows > 0}
    assert counts == {1: 6, 2: 1, 3: 2, 4: 1}
