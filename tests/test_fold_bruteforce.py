"""One-pass catch-up and backfill equal the monthly merge applied run by run.

The run-by-run fold is done in DuckDB with the reference SQL of one merge,
an independent brute-force version of the same rule.
"""

import glob
import os

import duckdb

from tests.compare import _key, _norm, rows_of
from watchtrail.plans import history, spells
from watchtrail.schemas import HISTORY_COLUMNS


def duck_fold(folder, start_from_saved):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    runs = [r[0] for r in con.execute("SELECT DISTINCT run_date FROM list_main ORDER BY 1").fetchall()]
    where = "" if start_from_saved else " WHERE false"
    con.execute(f"CREATE TABLE h AS SELECT * FROM saved_history{where}")
    for r in runs:
        con.execute("CREATE OR REPLACE TABLE h2 AS " + history.update_history_sql("h", r.isoformat()))
        con.execute("CREATE OR REPLACE TABLE h AS SELECT * FROM h2")
    rows = con.execute("SELECT " + ", ".join(HISTORY_COLUMNS) + " FROM h").fetchall()
    return con, sorted([tuple(_norm(x) for x in row) for row in rows], key=_key)


def test_backfill_equals_fold(spark, small):
    _, want = duck_fold(small, start_from_saved=False)
    assert sorted(rows_of(history.backfill_history(spark, small)), key=_key) == want


def test_catch_up_equals_fold(spark, small):
    _, want = duck_fold(small, start_from_saved=True)
    assert sorted(rows_of(history.catch_up_history(spark, small)), key=_key) == want


def test_levels_gap_and_discrepancies_on_fold(spark, small):
    con, _ = duck_fold(small, start_from_saved=False)
    from watchtrail.plans.sql_common import history_records_sql, panel_sql

    code_panel = panel_sql(history_records_sql("h"), "SELECT DISTINCT Rep_date AS Date FROM h")
    observed = spells.OBSERVED_PANEL_SQL
    gap_sql = f"""
    WITH c AS ({code_panel}), o AS ({observed})
    SELECT coalesce(c.Country, o.Country) AS Country, coalesce(c.Date, o.Date) AS Date,
           CAST(coalesce(c.levels, 0) AS BIGINT) AS code_levels, CAST(coalesce(o.levels, 0) AS BIGINT) AS observed_levels,
           CAST(coalesce(c.levels, 0) - coalesce(o.levels, 0) AS BIGINT) AS gap
    FROM c FULL JOIN o ON c.Country = o.Country AND c.Date = o.Date"""
    want = sorted([tuple(_norm(x) for x in r) for r in con.execute(gap_sql).fetchall()], key=_key)
    assert sorted(rows_of(spells.levels_gap(spark, small)), key=_key) == want

    disc_sql = f"""
    WITH sp AS ({spells._spells_sql()}),
    c AS (SELECT Ent_num, Country, min(removal_date) AS code_removal, bool_or(removal_date IS NOT NULL) AS anyr
          FROM h GROUP BY ALL),
    s AS (SELECT Ent_num, Country, arg_min(removal_date, a) AS spell_removal, count(*) AS spells FROM sp GROUP BY ALL)
    SELECT coalesce(c.Ent_num, s.Ent_num) AS Ent_num, coalesce(c.Country, s.Country) AS Country, c.code_removal,
           s.spell_removal, CAST(coalesce(s.spells, 0) AS BIGINT) AS spells
    FROM c FULL JOIN s ON c.Ent_num = s.Ent_num AND c.Country = s.Country
    WHERE c.code_removal IS DISTINCT FROM s.spell_removal OR (s.spells > 1 AND coalesce(c.anyr, false))"""
    want = sorted([tuple(_norm(x) for x in r) for r in con.execute(disc_sql).fetchall()], key=_key)
    assert sorted(rows_of(spells.removal_date_discrepancies(spark, small)), key=_key) == want
