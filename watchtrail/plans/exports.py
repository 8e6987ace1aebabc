"""Round trips through the CSV dialects: feed files, history export, panel export.

Each job writes under a fresh folder in the shared checkpoint folder and
returns what it reads back, so the result shows exactly what survives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchtrail.operators.panel import build_panel as panel_of
from watchtrail.plans.panels import BUILD_PANEL_SQL
from watchtrail.schemas import HISTORY_COLUMNS, MAIN_COLUMNS, panel_schema
from watchtrail.session import work_folder
from watchtrail.sources.csv_io import (
    read_feed_csv,
    PanelExport,
    read_history_csv,
    write_feed_csv,
    write_history_csv,
)
from watchtrail.sources.tables import read_table


def feed_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the main feed as one source-dialect file per run and list, read it back."""
    out = work_folder(spark, "feed-csv")
    main = read_table(spark, folder, "list_main")
    write_feed_csv(main, "main", out)
    back = read_feed_csv(spark, out, "main")
    return back.select("run_date", "list_name", *MAIN_COLUMNS)


FEED_CSV_ROUNDTRIP_SQL = f"""
SELECT run_date, list_name, {', '.join(MAIN_COLUMNS)} FROM list_main WHERE SDN_name IS NOT NULL
"""


def history_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the saved history as CSV with a header and import it again."""
    out = work_folder(spark, "history-csv")
    write_history_csv(read_table(spark, folder, "saved_history"), out)
    return read_history_csv(spark, out)


HISTORY_CSV_ROUNDTRIP_SQL = f"SELECT {', '.join(HISTORY_COLUMNS)} FROM saved_history"


def panel_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the country panel as one CSV with a header and read it back typed."""
    export = PanelExport(spark, work_folder(spark, "panel-csv"), panel_schema("Country"))
    export.write(panel_of(read_table(spark, folder, "saved_history")))
    return export.read()


PANEL_CSV_ROUNDTRIP_SQL = BUILD_PANEL_SQL
