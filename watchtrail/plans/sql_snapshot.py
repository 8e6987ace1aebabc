"""Reference SQL (DuckDB dialect) of the snapshot join, for one run or all runs."""

from watchtrail.schemas import ADDRESS_COLUMNS, ALIAS_COLUMNS, MAIN_COLUMNS


def snapshot_sql(run_date: str | None = None) -> str:
    """Snapshot rows of one run (``'YYYY-MM-DD'``) or of all runs."""
    where = f"run_date = DATE '{run_date}' AND " if run_date else ""
    main_cols = ", ".join(f"m.{c}" for c in MAIN_COLUMNS[1:])
    addr_cols = ", ".join(f"a.{c}" for c in ADDRESS_COLUMNS[1:])
    alias_cols = ", ".join(f"l.{c}" for c in ALIAS_COLUMNS[1:])
    x_cols = ", ".join(MAIN_COLUMNS[1:] + ADDRESS_COLUMNS[1:])
    y_cols = ", ".join(MAIN_COLUMNS[1:] + ADDRESS_COLUMNS[1:] + ALIAS_COLUMNS[1:])
    return f"""
WITH m AS (SELECT * FROM list_main WHERE {where}SDN_name IS NOT NULL),
a AS (SELECT * FROM list_address WHERE {where}Add_num IS NOT NULL),
l AS (SELECT * FROM list_alias WHERE {where}Alt_num IS NOT NULL),
c AS (SELECT * FROM list_comments WHERE {where}Remarks_cont IS NOT NULL),
x AS (SELECT m.run_date, m.list_name, m.Ent_num, {main_cols}, {addr_cols}
      FROM m LEFT JOIN a ON a.run_date = m.run_date AND a.list_name = m.list_name AND a.Ent_num IS NOT DISTINCT FROM m.Ent_num),
y AS (SELECT coalesce(x.run_date, l.run_date) AS run_date, coalesce(x.list_name, l.list_name) AS list_name,
             coalesce(x.Ent_num, l.Ent_num) AS Ent_num, {', '.join('x.' + c for c in x_cols.split(', '))}, {alias_cols}
      FROM x FULL JOIN l ON l.run_date = x.run_date AND l.list_name = x.list_name AND l.Ent_num IS NOT DISTINCT FROM x.Ent_num)
SELECT y.Ent_num, {', '.join('y.' + c for c in y_cols.split(', '))}, c.Remarks_cont,
       CASE y.list_name WHEN 'sdn' THEN 'SDN' WHEN 'cons' THEN 'NSDN' END AS Program_cat,
       y.run_date AS Rep_date
FROM y LEFT JOIN c ON c.run_date = y.run_date AND c.list_name = y.list_name AND c.Ent_num IS NOT DISTINCT FROM y.Ent_num
"""
