"""Rows in which two tables differ, found by comparing digests of rows instead of the rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtrail.session import work_folder

RANGES = 64


def row_digest(columns: list[str]) -> Column:
    """128 bits that differ wherever two rows do; nulls are equal, texts count as they stand."""
    return F.unhex(F.md5(F.to_json(F.struct(*columns))))


def key_ranges(rows: DataFrame, key: str, ranges: int = RANGES) -> Column:
    """A condition on ``key`` that holds for all of ``rows`` and rules out the gaps between them.

    The keys are cut into at most ``ranges`` stretches of about as many rows, each from its
    smallest to its largest key.  Parquet files that are sorted by the key are then read in
    these stretches only.
    """
    cuts = rows.agg(F.percentile_approx(key, [i / ranges for i in range(1, ranges)], F.lit(10_000))).collect()[0][0] or []
    stretch = reduce(Column.__add__, [F.when(F.col(key) > cut, 1).otherwise(0) for cut in sorted(set(cuts))], F.lit(0))
    found = rows.groupBy(stretch.alias("stretch"), F.col(key).isNull()).agg(F.min(key).alias("low"), F.max(key).alias("high")).select("low", "high").collect()
    return reduce(Column.__or__, [F.col(key).isNull() if low is None else F.col(key).between(low, high) for low, high in found], F.lit(False))


def differing_rows(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """The distinct rows that only one table has, with ``side`` ``A`` or ``B``.

    Both tables have the same columns.  Only digests are shuffled to find what differs, so the
    width of the rows doesn't matter; whole rows are read again within the key ranges that differ.
    """
    columns = a.columns
    sides = {"A": a, "B": b.select(columns)}
    marked = [table.select(key, row_digest(columns).alias("digest"), F.lit(side).alias("side")) for side, table in sides.items()]
    of_one = marked[0].unionByName(marked[1]).groupBy("digest").agg(F.min("side").alias("side"), F.max("side").alias("other"), F.first(key).alias(key))
    path = work_folder(a.sparkSession, "differences")
    of_one.filter("side = other").drop("other").write.parquet(path)
    differing = a.sparkSession.read.parquet(path)
    within = key_ranges(differing, key)
    found = []
    for side, table in sides.items():
        rows = table.filter(within).withColumn("digest", row_digest(columns))
        only = rows.join(differing.filter(F.col("side") == side).select("digest"), "digest", "left_semi")
        found.append(only.dropDuplicates(["digest"]).select(F.lit(side).alias("side"), *columns))
    return found[0].unionByName(found[1])
