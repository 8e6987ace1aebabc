"""Publish datasets by key without deleting anything.

Each publication of a key (a run date, or ``panel``) is written to a fresh
folder under ``<root>/data/``; a row appended to ``<root>/pointers`` after
the files are complete makes it the current version of that key.  Readers
follow the latest pointer per key, so a rebuilt key replaces the old one as
a whole, a half-written folder is never visible, and no file is removed.
Superseded folders stay until an operator removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from watchtrail.sources.literal_rows import literal_rows

POINTER_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("published_at", T.TimestampType(), False),
        T.StructField("seq", T.StringType(), False),
    ]
)


class Published:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.pointers_path = f"{self.root}/pointers"

    def publish(self, key: str, write: Callable[[str], None]) -> str:
        """Call ``write(path)`` on a fresh folder, then make it the current ``key``."""
        return self.publish_many(lambda path: write(path) or {key: ""})[key]

    def publish_many(self, write: Callable[[str], dict]) -> dict:
        """One write into a fresh folder, then each key points at its subfolder.

        ``write(path)`` returns the subfolder of each key, ``None`` for a key
        without rows.
        All pointers are appended in one small write after the files are
        complete.
        """
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        stamp = f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/data/{stamp}"
        paths = {key: "" if sub is None else f"{path}/{sub}".rstrip("/") for key, sub in write(path).items()}
        rows = [(key, p, now, stamp) for key, p in paths.items()]
        literal_rows(self.spark, POINTER_SCHEMA, rows).coalesce(1).write.mode("append").parquet(
            self.pointers_path
        )
        return paths

    def current(self) -> dict:
        """Latest published path per key (pointer rows are few: one per publication)."""
        try:
            pointers = self.spark.read.schema(POINTER_SCHEMA).parquet(self.pointers_path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return {}
            raise
        latest = Window.partitionBy("key").orderBy(F.desc("published_at"), F.desc("seq"))
        rows = pointers.withColumn("_n", F.row_number().over(latest)).filter("_n = 1").collect()
        return {r["key"]: r["path"] for r in rows}

    def read(self, reader: Callable[[list], DataFrame], keys=None) -> DataFrame | None:
        paths = self.current()
        chosen = [p for k, p in sorted(paths.items()) if p and (keys is None or k in keys)]
        return reader(chosen) if chosen else None
