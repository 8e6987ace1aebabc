"""CSV in the dialect of the published feed files, and CSV exports with a header.

Feed files are headerless, comma separated, with CRLF line ends; a field
holding a comma, double quote, CR or LF is wrapped in double quotes with
inner quotes doubled; a null is an empty field and an empty string is
``""``.  Nothing is trimmed.  Spark's CSV writer allows only one-character
line separators, so feed lines are formatted with column expressions and
written with the text writer, which accepts CRLF.

Readers parse with multi-line records on (so files are not split; a feed
file is one run of one list), read every field as text, drop trailer lines
(second column empty) and only then cast the key, failing on a non-numeric
key of a kept line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from watchtrail.functions.keys import strict_long
from watchtrail.sources.publish import Published
from watchtrail.schemas import FEED_COLUMNS, HISTORY_COLUMNS, HISTORY_SCHEMA, LONG_COLUMNS, SECOND_COLUMN

# Read-side null token that never occurs in data: unquoted empty fields map
# to it, so they read as null while a quoted empty field reads as "".
_NULL_TOKEN = "\u0000"


def csv_field(value: Column) -> Column:
    """One field in the feed dialect (``value`` already cast to string)."""
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    needs_quotes = value.rlike('[,"\\r\\n]') | (value == F.lit(""))
    return F.when(value.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(value)


def csv_line(columns) -> Column:
    return F.concat_ws(",", *[csv_field(F.col(c).cast("string")) for c in columns])


def write_feed_csv(df: DataFrame, kind: str, path: str) -> None:
    """Write one headerless file per ``(run_date, list_name)`` under ``path``.

    Each file is one published feed file, so its lines go through one task;
    the task streams them to storage and holds nothing in memory.
    """
    lines = df.select("run_date", "list_name", csv_line(FEED_COLUMNS[kind]).alias("value"))
    (
        lines.repartition("run_date", "list_name")
        .write.mode("errorifexists")
        .partitionBy("run_date", "list_name")
        .option("lineSep", "\r\n")
        .text(path)
    )


def _reader(spark: SparkSession, schema: T.StructType, header: bool, line_sep: str = "\n"):
    # An explicit line separator with multi-line records keeps line breaks
    # inside quoted fields exactly as written (no CRLF -> LF normalisation).
    return (
        spark.read.schema(schema)
        .option("lineSep", line_sep)
        .option("header", str(header).lower())
        .option("multiLine", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _NULL_TOKEN)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
    )


def read_feed_csv(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read feed files written per run and list; run and list come from the path."""
    cols = FEED_COLUMNS[kind]
    schema = T.StructType(
        [T.StructField(c, T.StringType(), True) for c in cols]
        + [T.StructField("run_date", T.DateType(), True), T.StructField("list_name", T.StringType(), True)]
    )
    raw = _reader(spark, schema, header=False, line_sep="\r\n").csv(path)
    kept = raw.filter(F.col(SECOND_COLUMN[kind]).isNotNull())
    typed = [
        strict_long(F.col(c), c).alias(c) if c in LONG_COLUMNS else F.col(c) for c in cols
    ]
    return kept.select("run_date", "list_name", *typed)


def write_history_csv(df: DataFrame, path: str) -> None:
    """Export a history as CSV files with a header line of its 26 column names."""
    (
        df.select(*HISTORY_COLUMNS)
        .write.mode("errorifexists")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("dateFormat", "yyyy-MM-dd")
        .option("lineSep", "\n")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def _by_header(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The schema's columns of a CSV with a header, as text and taken by name.

    The header line gives the column names (only the first line is read for
    them).  Further columns are left out; a missing one is an error.
    """
    names = spark.read.option("header", "true").csv(path).columns
    missing = [name for name in schema.names if name not in names]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    text = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    return _reader(spark, text, header=True).option("enforceSchema", "false").csv(path).select(*schema.names)


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Import a history CSV by header name; ids may be written as ``12`` or ``12.0``."""
    out = []
    for field in HISTORY_SCHEMA.fields:
        c = F.col(field.name)
        if field.name in LONG_COLUMNS:
            c = strict_long(c, field.name)
        elif isinstance(field.dataType, T.DateType):
            c = F.to_date(c, "yyyy-MM-dd")
        out.append(c.alias(field.name))
    return _by_header(spark, path, HISTORY_SCHEMA).select(*out)


def write_panel_csv(df: DataFrame, path: str) -> None:
    """Write a panel as one CSV file with a header into a new folder ``path``.

    A panel has one row per group and month, so a single file stays small.
    ``PanelExport`` publishes successive exports so each replaces the last.
    """
    (
        df.coalesce(1)
        .write.mode("errorifexists")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_panel_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a panel CSV by header name, in any order of columns; text that is no number or date fails."""
    return _by_header(spark, path, schema).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class PanelExport:
    """The current panel CSV export of a folder; each export replaces the last as a whole."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.schema = schema
        self.published = Published(spark, root)

    def write(self, panel: DataFrame) -> None:
        self.published.publish("panel", lambda path: write_panel_csv(panel, path))

    def read(self) -> DataFrame:
        df = self.published.read(lambda paths: read_panel_csv(self.spark, paths[0], self.schema), ["panel"])
        if df is None:
            raise FileNotFoundError(f"no panel export under {self.published.root}")
        return df
