"""CSV round trips with awkward text, trailer lines and bad keys.

All names and remarks below are made up for the test.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from watchtrail.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA, MAIN_COLUMNS, struct_of
from watchtrail.sources.csv_io import read_feed_csv, read_history_csv, write_feed_csv

AWKWARD = [
    "comma, inside",
    'a "quoted" word',
    "line\r\nbreak",
    "only\nnewline",
    "ends with backslash\\",
    "trailing space ",
    " leading space",
    "-0- ",
    "Côte d'Ivoire",
    "Coté decomposed",
    "",
    None,
]


def main_rows(spark):
    schema = struct_of(MAIN_COLUMNS).add("run_date", "date").add("list_name", "string")
    rows = []
    for i, text in enumerate(AWKWARD):
        vals = [i + 1, f"name {i}", text] + [text] * 8 + [text]
        rows.append(tuple(vals) + (None, None))
    df = spark.createDataFrame(rows, schema).withColumn("run_date", F.lit("2024-01-31").cast("date"))
    df = df.withColumn("list_name", F.lit("sdn"))
    # Repeated line and a trailer line whose columns are all empty.
    trailer = spark.createDataFrame([tuple([None] * 12) + (None, None)], schema).withColumns(
        {"run_date": F.lit("2024-01-31").cast("date"), "list_name": F.lit("sdn")}
    )
    return df.unionByName(df.limit(1)).unionByName(trailer)


def test_feed_roundtrip_keeps_text_byte_for_byte(spark):
    out = tempfile.mkdtemp(prefix="feedcsv-") + "/files"
    src = main_rows(spark)
    write_feed_csv(src, "main", out)
    back = read_feed_csv(spark, out, "main").select("run_date", "list_name", *MAIN_COLUMNS)
    want = src.filter(F.col("SDN_name").isNotNull()).select("run_date", "list_name", *MAIN_COLUMNS)
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    files = [f for _, _, fs in os.walk(out) for f in fs if f.startswith("part-")]
    assert len(files) == 1
    raw = open(next(os.path.join(d, f) for d, _, fs in os.walk(out) for f in fs if f.startswith("part-")), "rb").read()
    assert raw.endswith(b"\r\n") and b'"a ""quoted"" word"' in raw


def _write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(text.encode("utf-8"))


def test_feed_reader_drops_trailer_and_null_second_column(spark):
    root = tempfile.mkdtemp(prefix="feedread-")
    _write_text(
        f"{root}/run_date=2024-01-31/list_name=sdn/part-0.csv",
        '1,"A, B",individual\r\n2,,individual\r\n3,C\\,-0- \r\n9999\r\n',
    )
    rows = read_feed_csv(spark, root, "main").orderBy("Ent_num").collect()
    assert [(r.Ent_num, r.SDN_name, r.SDN_type) for r in rows] == [(1, "A, B", "individual"), (3, "C\\", "-0- ")]


def test_feed_reader_fails_on_non_numeric_key(spark):
    root = tempfile.mkdtemp(prefix="feedbad-")
    _write_text(f"{root}/run_date=2024-01-31/list_name=sdn/part-0.csv", "x1,Name,individual\r\n")
    with pytest.raises(Exception, match="not an integer"):
        read_feed_csv(spark, root, "main").collect()


def test_history_import_accepts_decimal_ids(spark):
    root = tempfile.mkdtemp(prefix="histcsv-")
    header = ",".join(HISTORY_COLUMNS)
    values = {c: "" for c in HISTORY_COLUMNS}
    values.update(Ent_num="7", SDN_name="made-up name", Add_num="12.0", Alt_num="13", Country="Peru",
                  Program_cat="SDN", Rep_date="2024-01-31", add_date="2024-01-31", Remarks='"x, ""y"""')
    _write_text(f"{root}/part-0.csv", header + "\n" + ",".join(values[c] for c in HISTORY_COLUMNS) + "\n")
    row = read_history_csv(spark, root).collect()[0]
    assert (row.Ent_num, row.Add_num, row.Alt_num, row.Remarks) == (7, 12, 13, 'x, "y"')
    assert row.removal_date is None and row.Title is None
    assert read_history_csv(spark, root).schema == HISTORY_SCHEMA


def test_history_export_roundtrip_with_awkward_text(spark):
    import datetime as dt

    from watchtrail.sources.csv_io import write_history_csv

    rows = []
    for i, text in enumerate(AWKWARD):
        values = {c: text for c in HISTORY_COLUMNS}
        values.update(Ent_num=i, Add_num=10 * i, Alt_num=None if i % 2 else 2**62 + i, Rep_date=dt.date(2024, 1, 31),
                      removal_date=None, add_date=dt.date(2023, 12, 31))
        rows.append(tuple(values[c] for c in HISTORY_COLUMNS))
    src = spark.createDataFrame(rows + rows[:1], HISTORY_SCHEMA)
    out = tempfile.mkdtemp(prefix="histout-") + "/export"
    write_history_csv(src, out)
    back = read_history_csv(spark, out)
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_history_import_reads_by_header_name(spark):
    root = tempfile.mkdtemp(prefix="historder-")
    names = list(reversed(HISTORY_COLUMNS))
    values = {c: "" for c in HISTORY_COLUMNS}
    values.update(Ent_num="5", SDN_name="made-up", Country="Chile", Add_num="51", Program_cat="NSDN",
                  Rep_date="2024-02-29", add_date="2024-01-31", removal_date="2024-03-31")
    _write_text(f"{root}/part-0.csv", ",".join(names) + "\n" + ",".join(values[c] for c in names) + "\n")
    row = read_history_csv(spark, root).collect()[0]
    assert (row.Ent_num, row.Country, row.Add_num, row.Program_cat) == (5, "Chile", 51, "NSDN")
    assert str(row.removal_date) == "2024-03-31" and str(row.add_date) == "2024-01-31"
