"""Change reports on small made-up feeds and histories, with results worked out by hand."""

import datetime as dt

from watchtrail.plans.history import refresh_diff
from watchtrail.plans.jobs import panel_restatements
from watchtrail.plans.panels import build_panel
from watchtrail.plans.spells import relisted_pairs
from watchtrail.schemas import ADDRESS_COLUMNS, ALIAS_COLUMNS, COMMENTS_COLUMNS, HISTORY_SCHEMA, MAIN_COLUMNS, struct_of

JAN, FEB, MAR, APR, MAY, JUN = (dt.date(2024, m, d) for m, d in enumerate((31, 29, 31, 30, 31, 30), start=1))


def write_tables(spark, folder, listed, history=()):
    """Feeds with one main and one address line per (run, entity, address number, country), and a saved history."""
    feeds = {
        "list_main": (MAIN_COLUMNS, {(run, entity, f"name {entity}") for run, entity, _, _ in listed}),
        "list_address": (ADDRESS_COLUMNS, [(run, entity, number, "st", "city", country) for run, entity, number, country in listed]),
        "list_alias": (ALIAS_COLUMNS, []),
        "list_comments": (COMMENTS_COLUMNS, []),
    }
    for name, (columns, rows) in feeds.items():
        lines = [(run, "sdn", *line, *[None] * (len(columns) - len(line))) for run, *line in rows]
        schema = "run_date date, list_name string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in struct_of(columns))
        spark.createDataFrame(lines, schema).write.parquet(f"{folder}/{name}.parquet")
    stored = [
        dict(SDN_name=f"name {entity}", Address="st", Program_cat="SDN", Ent_num=entity, Add_num=number, Country=country,
             Rep_date=seen, add_date=added)
        for entity, number, country, seen, added in history
    ]
    rows = [tuple(row.get(column) for column in HISTORY_SCHEMA.fieldNames()) for row in stored]
    spark.createDataFrame(rows, HISTORY_SCHEMA).write.parquet(f"{folder}/saved_history.parquet")
    return str(folder)


def one_merge(spark, folder):
    """Entity 1 stays, with an address first seen later; 2 leaves the list; 3 joins it."""
    history = [(1, 11, "Peru", JAN, JAN), (1, 12, "Peru", FEB, FEB), (2, 21, "Chile", JAN, JAN)]
    return write_tables(spark, folder, [(APR, 1, 12, "Peru"), (APR, 3, 31, "Cuba")], history)


def test_a_merge_adds_removes_and_redates(spark, tmp_path):
    rows = refresh_diff(spark, one_merge(spark, tmp_path), "2024-04-30").collect()
    changes = {(r.Ent_num, r.Country, r.change, r.add_date, r.removal_date) for r in rows}
    assert {
        (1, "Peru", "add_date", JAN, None),
        (2, "Chile", "removed", JAN, FEB),
        (3, "Cuba", "new_version", APR, None),
    } <= changes
    assert {r.Ent_num for r in rows if r.change == "removed"} == {2}


def test_backdated_removal_restates_the_panel(spark, tmp_path):
    rows = panel_restatements(spark, one_merge(spark, tmp_path), "2024-04-30").collect()
    assert sorted(map(tuple, rows)) == [("Chile", FEB, 1, 0, 0, 1), ("Peru", FEB, 2, 1, 0, 0)]


def test_three_spells_of_one_pair(spark, tmp_path):
    always = [(run, 2, 21, "Chile") for run in (JAN, FEB, MAR, APR, MAY, JUN)]
    folder = write_tables(spark, tmp_path, [*always, *[(run, 1, 11, "Peru") for run in (JAN, MAR, JUN)]])
    assert list(map(tuple, relisted_pairs(spark, folder).collect())) == [(1, "Peru", 3, JAN, JUN, 3)]


def test_panel_rows_come_in_order(spark, small):
    keys = [(r.Country, r.Date) for r in build_panel(spark, small).collect()]
    assert keys and keys == sorted(keys)
