"""Small DataFrames of literal rows built inside the JVM.

Commit records, audit records and empty tables are a row or two.  Building
them from literals avoids shipping Python objects to Python worker
processes, which would cost seconds on a cold session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _literal(value, data_type: T.DataType):
    if value is None:
        return F.lit(None).cast(data_type)
    if isinstance(data_type, T.ArrayType):
        if not value:
            return F.array().cast(data_type)
        return F.array(*[_literal(v, data_type.elementType) for v in value])
    return F.lit(value).cast(data_type)


def literal_rows(spark: SparkSession, schema: T.StructType, rows) -> DataFrame:
    """A DataFrame of ``rows`` (tuples in schema order) with exactly ``schema``."""
    if not rows:
        return spark.range(0).select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
        )
    structs = [
        F.struct(*[_literal(v, f.dataType).alias(f.name) for v, f in zip(row, schema.fields)])
        for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))
