"""Row-level checks on feed lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtrail.schemas import SECOND_COLUMN


def kept_rows(df: DataFrame, kind: str) -> DataFrame:
    """Drop trailer and unreadable lines: those whose second column is null."""
    return df.filter(F.col(SECOND_COLUMN[kind]).isNotNull())


def strict_long(text: Column, what: str) -> Column:
    """Parse an integer written as ``12`` or ``12.0``; fail on any other text.

    Empty or null text stays null.
    """
    as_dec = text.try_cast("decimal(38,18)")
    ok = as_dec.isNotNull() & (as_dec == F.floor(as_dec))
    return (
        F.when(text.isNull(), F.lit(None).cast("bigint"))
        .when(ok, as_dec.cast("bigint"))
        .otherwise(F.raise_error(F.concat(F.lit(f"not an integer in {what}: "), text)))
    )
