"""Landing of published files.  All file texts are made up for the test."""

import csv
import datetime as dt
import io
import os

import pytest

from tests.conftest import data_dir
from watchtrail.operators.snapshot import build_snapshot
from watchtrail.plans.reviews import land_delivery
from watchtrail.schemas import EXPECTED_FILES, FEED_COLUMNS
from watchtrail.sources.landing import NULL_WORDS, IncompleteDelivery, file_feed, land, landed
from watchtrail.sources.tables import Feeds

RUN = dt.date(2024, 4, 30)
TEXTS = {
    "sdn_main.csv": '1,"ONE, ""THE FIRST""",NA,"P"\r\n1,"ONE, ""THE FIRST""",NA,"P"\r\n2,"TWO\r\nLINES",na,C:\\\r\n\x1a\r\n',
    "sdn_add.csv": '1,11,"ROAD\\","CITY","Peru",-0- \r\n\x1a\r\n',
    "sdn_alt.csv": '2,21,"aka",,"null"\r\n\x1a\r\n',
    "sdn_comments.csv": '1,"MORE"\r\n',
}


def files(spark, texts):
    rows = [(RUN, name, texts.get(name, "")) for name in EXPECTED_FILES]
    return spark.createDataFrame(rows, "run_date date, file_name string, content string")


def test_landed_files_give_the_snapshot(spark, tmp_path):
    folder = f"{tmp_path}/run"
    land(files(spark, TEXTS), folder)
    rows = build_snapshot(Feeds(spark, folder), RUN).collect()
    assert sorted((r.Ent_num, r.SDN_name, r.SDN_type, r.Program, r.Address, r.Alt_num, r.Remarks_cont) for r in rows) == [
        (1, 'ONE, "THE FIRST"', None, "P", "ROAD\\", None, "MORE"),
        (1, 'ONE, "THE FIRST"', None, "P", "ROAD\\", None, "MORE"),
        (2, "TWO\r\nLINES", "na", "C:\\", None, 21, None),
    ]
    assert landed(spark, folder).filter("SDN_name is null and feed = 'main'").count() == 1


def test_other_null_words(spark, tmp_path):
    land(files(spark, TEXTS), f"{tmp_path}/run", null_words=["na"])
    types = landed(spark, f"{tmp_path}/run").filter("SDN_name is not null").select("SDN_type").distinct().collect()
    assert {row[0] for row in types} == {"NA", None}


def test_missing_file_writes_nothing(spark, tmp_path):
    with pytest.raises(IncompleteDelivery, match="cons_alt.csv"):
        land(files(spark, TEXTS).filter("file_name <> 'cons_alt.csv'"), f"{tmp_path}/run")
    assert not os.path.exists(f"{tmp_path}/run")


def test_key_that_is_no_number_fails_a_kept_line(spark, tmp_path):
    with pytest.raises(Exception, match="not an integer in Ent_num"):
        land(files(spark, TEXTS | {"sdn_comments.csv": 'x1,"MORE"\r\n'}), f"{tmp_path}/run")


def test_same_fields_as_a_csv_parser(spark):
    folder = data_dir("sf0.01")
    want = []
    pieces = spark.read.parquet(f"{folder}/landed_files.parquet").withColumn("feed", file_feed("file_name")).collect()
    for piece in pieces:
        columns = FEED_COLUMNS[piece["feed"]]
        for fields in csv.reader(io.StringIO(piece["content"], newline="")):
            values = dict(zip(columns, [None if f in ("", *NULL_WORDS) else f for f in fields]))
            if values.get(columns[1]) is None and not str(values["Ent_num"]).isdigit():
                values["Ent_num"] = None
            want.append((piece["feed"], piece["file_name"].split("_")[0], *[values.get(c) for c in columns]))
    got = [
        (r["feed"], r["list_name"], *[None if r[c] is None else str(r[c]) for c in FEED_COLUMNS[r["feed"]]])
        for r in land_delivery(spark, folder).collect()
    ]
    assert sorted(map(str, got)) == sorted(map(str, want))
