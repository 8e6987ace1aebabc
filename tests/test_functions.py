"""Column expressions on small hand-made rows, including nulls and edge dates."""

import datetime as dt

from pyspark.sql import functions as F

from watchtrail.functions import is_excluded, next_month_end, recode_country, removal_on_absence, yrmon, yrqtr

D = dt.date


def test_next_month_end(spark):
    rows = spark.createDataFrame([(D(2024, 1, 30),), (D(2024, 1, 31),), (D(2023, 12, 31),), (None,)], "d date")
    got = [r[0] for r in rows.select(next_month_end(F.col("d"))).collect()]
    assert got == [D(2024, 1, 31), D(2024, 2, 29), D(2024, 1, 31), None]


def test_removal_on_absence(spark):
    cases = [
        # last seen, run, stored removal, expected
        (D(2024, 1, 31), D(2024, 1, 31), None, None),
        (D(2024, 1, 31), D(2024, 2, 29), None, D(2024, 2, 29)),
        (D(2024, 1, 31), D(2024, 2, 15), None, D(2024, 2, 15)),
        (D(2024, 1, 30), D(2024, 2, 29), None, D(2024, 1, 31)),
        (D(2023, 12, 31), D(2024, 4, 30), None, D(2024, 1, 31)),
        (D(2024, 4, 30), D(2024, 4, 30), D(2024, 2, 29), D(2024, 2, 29)),
    ]
    df = spark.createDataFrame(cases, "last date, run date, removal date, want date")
    got = df.select(removal_on_absence(F.col("last"), F.col("removal"), F.col("run")).alias("r"), "want").collect()
    assert [r.r for r in got] == [r.want for r in got]


def test_country_rules(spark):
    labels = ["West Bank", "Region: Gaza", "Region: West Bank", "Palestinian", "West Bank and Gaza", "-0- ",
              "Region: North", "undetermined", "Undetermined", "russia", "Iran ", "Côte d'Ivoire", None]
    df = spark.createDataFrame([(x,) for x in labels], "c string").select(
        "c", recode_country(F.col("c")).alias("r")
    ).select("c", "r", is_excluded(F.col("r")).alias("x"))
    got = {row.c: (row.r, row.x) for row in df.collect()}
    assert got["Region: Gaza"] == ("West Bank and Gaza", False)
    assert got["Palestinian"] == ("West Bank and Gaza", False)
    assert got["-0- "] == ("-0- ", True)
    assert got["Region: North"] == ("Region: North", True)
    assert got["undetermined"][1] is True and got["Undetermined"][1] is False
    assert got["Iran "] == ("Iran ", False) and got["russia"] == ("russia", False)
    assert got[None] == (None, False)


def test_period_labels(spark):
    df = spark.createDataFrame([(D(2024, 3, 31),), (D(2024, 4, 30),)], "d date")
    assert [tuple(r) for r in df.select(yrqtr(F.col("d")), yrmon(F.col("d"))).collect()] == [
        ("2024Q1", "2024-03"),
        ("2024Q2", "2024-04"),
    ]


def test_version_pick_order_round_trips_at_large_run_numbers(spark):
    from watchtrail.operators.history import pick_versions
    from watchtrail.schemas import VERSION_COLUMNS

    # Made-up rows of one version: large run numbers push the order key past 2**53.
    cols = {c: None for c in VERSION_COLUMNS}
    cols.update(Ent_num=1, Country="Peru")
    rows = [
        tuple(cols.values()) + (run, rep, rem, D(2020, 1, 31))
        for run, rep, rem in [(500_000, D(9999, 12, 31), None), (500_001, D(1901, 1, 31), D(1901, 2, 28))]
    ]
    schema = ", ".join(f"{c} {'bigint' if c in ('Ent_num', 'Add_num', 'Alt_num') else 'string'}" for c in VERSION_COLUMNS)
    df = spark.createDataFrame(rows, schema + ", _run int, Rep_date date, removal_date date, add_date date")
    got = pick_versions(df, "_run").collect()[0]
    assert (got._run, got.Rep_date, got.removal_date) == (500_000, D(9999, 12, 31), None)
