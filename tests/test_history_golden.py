"""Hand-worked four-run case: history dates, both panels, and the one-pass backfill.

Runs J, F, M, A are the month-ends of January to April 2024.  Every row here
is invented for the test; ``Address`` stands for all other attributes.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from watchtrail.functions.countries import is_excluded, recode_country
from watchtrail.operators.history import apply_runs, empty_history, fold_runs
from watchtrail.operators.panel import build_panel, observed_panel
from watchtrail.operators.spells import listing_spells, presence
from watchtrail.schemas import SNAPSHOT_SCHEMA, VERSION_COLUMNS

J, FE, M, A = dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31), dt.date(2024, 4, 30)
RUNS = [J, FE, M, A]

# (Ent_num, Country, Address, runs present)
LISTINGS = [
    (1, "Peru", "a", [J, FE, M, A]),
    (2, "Peru", "a", [J, FE, M]),
    (3, "Chile", "a", [J]),
    (3, "Chile", "b", [FE, M, A]),
    (4, "Chile", "a", [FE, A]),
    (5, "Peru", "a", [J]),
    (5, "Peru", "b", [M, A]),
    (6, "West Bank", "a", [A]),
    (6, "Region: Gaza", "b", [A]),
    (7, "-0-", "a", [J, FE, M, A]),
    (8, None, "a", [J, FE, M, A]),
    (9, "Region: North", "a", [FE, M, A]),
    (10, "undetermined", "a", [J, FE, M, A]),
]

# (Ent_num, Country, Address) -> (Rep_date, add_date, removal_date) after run A
EXPECTED = {
    (1, "Peru", "a"): (J, J, None),
    (2, "Peru", "a"): (J, J, FE),
    (3, "Chile", "a"): (J, J, None),
    (3, "Chile", "b"): (FE, J, None),
    (4, "Chile", "a"): (FE, FE, M),
    (5, "Peru", "a"): (J, J, FE),
    (5, "Peru", "b"): (M, J, None),
    (6, "West Bank", "a"): (A, A, None),
    (6, "Region: Gaza", "b"): (A, A, None),
    (7, "-0-", "a"): (J, J, None),
    (9, "Region: North", "a"): (FE, FE, None),
    (10, "undetermined", "a"): (J, J, None),
}

CODE_PANEL = {
    "Chile": ["1/0/0/0", "2/1/0/1", "1/0/1/-1", "1/0/0/0"],
    "Peru": ["4/0/0/0", "2/0/2/-2", "2/0/0/0", "2/0/0/0"],
    "West Bank and Gaza": ["0/0/0/0", "0/0/0/0", "0/0/0/0", "2/2/0/2"],
}
OBSERVED_PANEL = {
    "Chile": ["1/0/0/0", "2/1/0/1", "1/0/1/-1", "2/1/0/1"],
    "Peru": ["3/0/0/0", "2/0/1/-1", "3/1/0/1", "2/0/1/-1"],
    "West Bank and Gaza": ["0/0/0/0", "0/0/0/0", "0/0/0/0", "1/1/0/1"],
}


def snapshots(spark, listings=LISTINGS):
    rows = []
    for ent, country, address, present in listings:
        for run in present:
            values = {c: None for c in SNAPSHOT_SCHEMA.fieldNames()}
            values.update(Ent_num=ent, SDN_name=f"name {ent}", Country=country, Address=address,
                          Add_num=ent * 10, Program_cat="SDN", Rep_date=run)
            rows.append(tuple(values[c] for c in SNAPSHOT_SCHEMA.fieldNames()))
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def history_dates(df):
    return {(r.Ent_num, r.Country, r.Address): (r.Rep_date, r.add_date, r.removal_date) for r in df.collect()}


def panel_cells(df, group="Country"):
    out = {}
    for r in df.orderBy(group, "Date").collect():
        out.setdefault(r[group], []).append(f"{r.levels}/{r.additions}/{r.removals}/{r.change}")
    return out


@pytest.fixture(scope="module")
def folded(spark):
    return fold_runs(empty_history(spark), snapshots(spark), RUNS).cache()


def test_fold_matches_hand_worked_history(folded):
    assert history_dates(folded) == EXPECTED


def test_one_pass_equals_fold(spark, folded):
    runs = F.array(*[F.lit(r) for r in RUNS])
    one_pass = apply_runs(None, snapshots(spark), runs)
    assert sorted(map(tuple, one_pass.select(*VERSION_COLUMNS, "Rep_date", "removal_date", "add_date").collect()), key=repr) == sorted(
        map(tuple, folded.collect()), key=repr
    )


def test_code_panel(folded):
    cells = panel_cells(build_panel(folded))
    assert {k: cells[k] for k in CODE_PANEL} == CODE_PANEL
    assert set(cells) == set(CODE_PANEL)
    first = build_panel(folded).orderBy("Date").first()
    assert (first.yrqtr, first.yrmon) == ("2024Q1", "2024-01")


def test_observed_panel(spark):
    runs = F.array(*[F.lit(r) for r in RUNS])
    rows = snapshots(spark).withColumn("Country", recode_country(F.col("Country")))
    rows = rows.filter(~is_excluded(F.col("Country")))
    cells = panel_cells(observed_panel(presence(rows, runs), runs))
    assert cells == OBSERVED_PANEL


def test_spine_without_new_version_loses_removal(spark):
    # Leaving out (5, Peru, b) removes run M from the panel dates, so entity 4's removal is lost.
    listings = [l for l in LISTINGS if (l[0], l[2]) != (5, "b")]
    h = fold_runs(empty_history(spark), snapshots(spark, listings), RUNS)
    chile = [r.levels for r in build_panel(h).filter("Country = 'Chile'").orderBy("Date").collect()]
    assert chile == [1, 2, 2]


def test_spells_reopen_on_return(spark):
    runs = F.array(*[F.lit(r) for r in RUNS])
    spells = listing_spells(presence(snapshots(spark), runs), runs).filter("Ent_num = 4").collect()
    got = sorted((s.add_date, s.removal_date, s.n_runs) for s in spells)
    assert got == [(FE, M, 1), (A, None, 1)]


def test_rerun_changes_nothing(spark, folded):
    from watchtrail.operators.history import update_history

    again = update_history(folded, snapshots(spark).filter(F.col("Rep_date") == F.lit(A)), A)
    assert history_dates(again) == EXPECTED
