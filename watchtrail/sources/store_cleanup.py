"""Folders of a store that no commit and no pointer uses, so that an operator can free space.

Nothing is deleted here.  ``unused_folders`` takes three tables: the files found in a
store, its commits, and its pointers.  ``store_tables`` makes them from a folder that
the month-end job wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtrail.sources.history_store import COMMIT_SCHEMA
from watchtrail.sources.publish import POINTER_SCHEMA

KINDS = ["history", "panel"]


def without_last_slash(path: Column) -> Column:
    """A path without one final slash."""
    return F.when(path.endswith("/"), F.left(path, F.length(path) - 1)).otherwise(path)


def unused_folders(files: DataFrame, commits: DataFrame, pointers: DataFrame) -> DataFrame:
    """Per kind and unused folder: its files, their bytes, and when it was last written."""
    named = commits.select(F.explode("folders").alias("folder")).unionByName(pointers.select("folder"))
    used = named.select(without_last_slash(F.col("folder")).alias("folder")).distinct()
    folders = files.filter(F.col("kind").isin(KINDS)).groupBy("kind", without_last_slash(F.col("folder")).alias("folder")).agg(
        F.count("*").alias("files"), F.sum("bytes").cast("long").alias("bytes"), F.max("written_at").alias("last_written")
    )
    return folders.join(used, "folder", "left_anti").select("kind", "folder", "files", "bytes", "last_written")


def store_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Files, commits and pointers of a store whose history and panels lie in ``root``.

    Folders are named from ``root`` on.  Spark lists the files without reading them; it
    leaves out what tasks that never ended have written.
    """
    root = root.rstrip("/")
    inner = r"((?:history/generations|panel/data)/[^/]+)(?:/[^/]*)?$"
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([f"{root}/history", f"{root}/panel"])
    folder = F.regexp_extract("path", inner, 1)
    files = found.select(
        F.split(folder, "/")[0].alias("kind"), folder.alias("folder"), F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("length").alias("bytes"), F.col("modificationTime").alias("written_at"),
    ).filter("folder <> ''")
    commits = spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{root}/history/commits")
    pointers = spark.read.schema(POINTER_SCHEMA).parquet(f"{root}/panel/pointers")
    return (
        files,
        commits.select(F.array(F.regexp_extract("path", inner, 1)).alias("folders")),
        pointers.select(F.regexp_extract("path", inner, 1).alias("folder")),
    )
