"""Land published files: from the text of a run's eight CSV files to the feed tables.

Files arrive as text, whole or in pieces of whole records.  Records end in CRLF,
commas separate fields, a quoted field may hold commas, line breaks and doubled
quotes, and a backslash is plain text.  Column expressions parse the text, so
each piece is read by one task and pieces spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtrail.functions.keys import strict_long
from watchtrail.schemas import (
    EXPECTED_FILES,
    FEED_COLUMNS,
    FEED_FILE_SUFFIX,
    FEED_TABLES,
    LONG_COLUMNS,
    SECOND_COLUMN,
)

# Words that stand for a missing value in the published files.
NULL_WORDS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
    "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Possessive quantifiers keep long fields from exhausting the matcher's stack.
QUOTED = r'"(?:[^"]++|"")*+"'
FIELD = rf'(?:{QUOTED}(?=,|\r\n|\z)|(?:[^,\r]++|\r(?!\n))*+)'
RECORD = rf"({FIELD}(?:,{FIELD})*+)\r\n"


class IncompleteDelivery(RuntimeError):
    """A run lacks one of its eight files; nothing was written."""


def file_feed(file_name: Column) -> Column:
    """The feed kind that a file name stands for; null for other names."""
    suffix = F.regexp_extract(file_name, r"^(?:sdn|cons)_(\w+)\.csv$", 1)
    kinds = [F.when(suffix == end, F.lit(kind)) for kind, end in FEED_FILE_SUFFIX.items()]
    return F.coalesce(*kinds)


def file_list(file_name: Column) -> Column:
    """The list that a file name stands for."""
    return F.substring_index(file_name, "_", 1)


def records(files: DataFrame, null_words=NULL_WORDS) -> DataFrame:
    """One row per CSV record with its ``fields``; missing values are null."""
    whole = F.when(F.col("content").endswith("\r\n") | (F.col("content") == ""), F.col("content")).otherwise(
        F.concat("content", F.lit("\r\n"))
    )
    record = F.explode(F.regexp_extract_all(whole, F.lit(RECORD), F.lit(1))).alias("record")

    def value(field):
        inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        text = F.when(field.rlike(rf"^{QUOTED}\z"), inner).otherwise(field)
        return F.when(~text.isin("", *null_words), text)

    fields = F.regexp_extract_all(F.concat(F.lit(","), "record"), F.lit(f",({FIELD})"), F.lit(1))
    return files.select("run_date", "file_name", record).select(
        "run_date",
        file_feed(F.col("file_name")).alias("feed"),
        file_list(F.col("file_name")).alias("list_name"),
        F.transform(fields, value).alias("fields"),
    )


def feed_lines(rows: DataFrame, kind: str) -> DataFrame:
    """The rows of one feed table.  Text in place of an entity key is an error on a kept line only."""
    columns = FEED_COLUMNS[kind]
    texts = {name: F.get("fields", F.lit(n)) for n, name in enumerate(columns)}
    trailer = texts[SECOND_COLUMN[kind]].isNull()
    key = F.when(trailer, texts["Ent_num"].try_cast("bigint")).otherwise(strict_long(texts["Ent_num"], "Ent_num"))
    others = [
        (strict_long(texts[name], name) if name in LONG_COLUMNS else texts[name]).alias(name) for name in columns[1:]
    ]
    return rows.filter(F.col("feed") == kind).select("run_date", "list_name", key.alias("Ent_num"), *others)


def land(files: DataFrame, folder: str, null_words=NULL_WORDS) -> None:
    """Write the files' rows as the four feed tables of a new ``folder``.

    ``files`` has ``run_date``, ``file_name`` and ``content``.  A run without all
    eight files is refused before anything is written.
    """
    expected = F.array(*[F.lit(name) for name in EXPECTED_FILES])
    missing = F.array_except(expected, F.collect_set("file_name")).alias("missing")
    short = files.groupBy("run_date").agg(missing).filter(F.size("missing") > 0).first()
    if short:
        raise IncompleteDelivery(f"run {short['run_date']} lacks {', '.join(short['missing'])}")
    rows = records(files, null_words)
    for kind, table in FEED_TABLES.items():
        feed_lines(rows, kind).write.parquet(f"{folder}/{table}.parquet")


def landed(spark: SparkSession, folder: str) -> DataFrame:
    """The four feed tables of a folder as one, with the ``feed`` that each row belongs to."""
    names = list(dict.fromkeys(name for columns in FEED_COLUMNS.values() for name in columns))
    tables = None
    for kind, table in FEED_TABLES.items():
        rows = spark.read.parquet(f"{folder}/{table}.parquet").withColumn("feed", F.lit(kind))
        tables = rows if tables is None else tables.unionByName(rows, allowMissingColumns=True)
    return tables.select("run_date", "feed", "list_name", *names)
