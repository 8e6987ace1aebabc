import datetime as dt

from pyspark.sql import functions as F

from tests.compare import rows_of
from watchtrail.operators.differences import differing_rows, key_ranges
from watchtrail.plans.history import catch_up_history
from watchtrail.plans.reconcile import history_reconcile, reconciled
from watchtrail.plans.remarks import facts_in
from watchtrail.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA
from watchtrail.streaming.refresh import stream_refresh


def version(ent, **values):
    return tuple({"Ent_num": ent, **values}.get(c) for c in HISTORY_COLUMNS)


def test_histories_differ_in_whole_rows(spark):
    day, later = dt.date(2024, 4, 30), dt.date(2024, 5, 31)
    both = [version(1, SDN_name="Same"), version(1, SDN_name="Same"), version(None, Title="No key")]
    a = both + [version(2, Title="x"), version(3, removal_date=day), version(3, removal_date=day), version(4, Alt_name="é")]
    b = both + [version(2, Call_sign="x"), version(3, removal_date=later), version(4, Alt_name="é"), version(None, Title="no key")]
    first, second = (spark.createDataFrame(rows, HISTORY_SCHEMA) for rows in (a, b))
    want = sorted([("A", *r) for r in set(a) - set(b)] + [("B", *r) for r in set(b) - set(a)], key=repr)
    assert sorted(map(tuple, reconciled(first, second).collect()), key=repr) == want
    swapped = sorted([("BA"["AB".index(side)], *r) for side, *r in want], key=repr)
    assert sorted(map(tuple, reconciled(second, first).collect()), key=repr) == swapped
    assert reconciled(first, first).count() == 0
    assert reconciled(first, first.limit(0)).count() == len(set(a))


def test_only_differing_key_ranges_are_read_again(spark, tmp_path):
    spark.range(100_000).select("id", (F.col("id") % 7).alias("v")).coalesce(1).write.parquet(str(tmp_path / "a"))
    a = spark.read.parquet(str(tmp_path / "a"))
    b = a.withColumn("v", F.when(F.col("id").isin(5, 99_000), -1).otherwise(F.col("v")))
    found = differing_rows(a, b, "id")
    assert sorted(map(tuple, found.collect())) == [("A", 5, 5), ("A", 99_000, 99_000 % 7), ("B", 5, -1), ("B", 99_000, -1)]
    assert a.filter(key_ranges(found, "id")).count() == 2


def test_stream_and_catch_up_differ_as_reported(spark, small):
    report = rows_of(history_reconcile(spark, small))
    streamed, caught_up = (set(rows_of(job(spark, small))) for job in (stream_refresh, catch_up_history))
    want = [("A", *r) for r in streamed - caught_up] + [("B", *r) for r in caught_up - streamed]
    assert report and sorted(report, key=repr) == sorted(want, key=repr)


def test_facts_of_remarks(spark):
    texts = {  # made up for the test
        "DOB 1 Jan 1960; nationality Iran.": [("DOB", "1 Jan 1960"), ("nationality", "Iran")],
        " \r\nDOB 1960.; POB a\nb ..": [("DOB", "1960."), ("POB", "a\nb .")],
        "dob 1960; DOB; DOB ; DOBs 1; Passport  A1 ;Linked To: X; (DOB 2)": [("Passport", "A1"), ("Linked To:", "X")],
        "DOB .": [], "": [], ";": [], "Gender Male.;": [("Gender", "Male.")],
    }
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", facts_in(F.col("text")).alias("facts"))
    assert {r.text: [tuple(f) for f in r.facts] for r in found.collect()} == texts
    longest = spark.range(1).select(facts_in(F.lit("Ship Number 7"), ["Ship", "Ship Number"]).alias("facts")).first().facts
    assert [tuple(f) for f in longest] == [("Ship Number", "7")]
