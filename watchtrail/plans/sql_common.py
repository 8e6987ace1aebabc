"""SQL fragments shared by the reference SQL of several jobs (DuckDB dialect)."""

# Country folded into the combined territory, as the panel sees it.
RECODE_SQL = (
    "CASE WHEN Country IN ('West Bank', 'Region: Gaza', 'Region: West Bank', 'Palestinian') "
    "THEN 'West Bank and Gaza' ELSE Country END"
)
# Countries the panel leaves out (after recoding).
EXCLUDED_SQL = "(starts_with({c}, '-') OR starts_with({c}, 'Region') OR {c} = 'undetermined')"


def panel_sql(records: str, dates: str, group: str = "Country") -> str:
    """Dense panel over ``records(group, add_date, removal_date)`` and ``dates(Date)``."""
    return f"""
WITH recs AS ({records}),
dates AS ({dates}),
d0 AS (SELECT min(Date) AS d0 FROM dates),
grid AS (SELECT g.{group}, d.Date FROM (SELECT DISTINCT {group} FROM recs) g CROSS JOIN dates d),
ent AS (SELECT {group}, add_date AS Date, count(*) AS n FROM recs GROUP BY ALL),
rem AS (SELECT {group}, removal_date AS Date, count(*) AS n FROM recs
        WHERE removal_date IS NOT NULL GROUP BY ALL),
base AS (
  SELECT g.{group}, g.Date, coalesce(e.n, 0) AS entries, coalesce(r.n, 0) AS removals,
         g.Date = (SELECT d0 FROM d0) AS is_first
  FROM grid g LEFT JOIN ent e ON e.{group} = g.{group} AND e.Date = g.Date
  LEFT JOIN rem r ON r.{group} = g.{group} AND r.Date = g.Date
),
flows AS (
  SELECT *, CASE WHEN is_first THEN 0 ELSE entries END AS additions FROM base
)
SELECT {group}, Date,
       strftime(Date, '%Y') || 'Q' || CAST(quarter(Date) AS VARCHAR) AS yrqtr,
       strftime(Date, '%Y-%m') AS yrmon,
       CAST(sum(CASE WHEN is_first THEN entries ELSE additions - removals END)
            OVER (PARTITION BY {group} ORDER BY Date
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS levels,
       CAST(additions AS BIGINT) AS additions,
       CAST(removals AS BIGINT) AS removals,
       CAST(additions - removals AS BIGINT) AS change
FROM flows
"""


def history_records_sql(table: str = "saved_history", extra: str = "") -> str:
    """Distinct records of a history, recoded and filtered as the panel counts them."""
    cols = "Ent_num, Country" + (f", {extra}" if extra else "") + ", add_date, removal_date"
    return f"""
SELECT * FROM (
  SELECT Ent_num, {RECODE_SQL} AS Country{', ' + extra if extra else ''}, add_date, removal_date
  FROM (SELECT DISTINCT {cols} FROM {table} WHERE Country IS NOT NULL)
) WHERE NOT {EXCLUDED_SQL.format(c='Country')}"""
