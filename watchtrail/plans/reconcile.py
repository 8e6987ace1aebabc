"""Compare stored histories row by row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchtrail.operators.differences import differing_rows
from watchtrail.plans.history import catch_up_history
from watchtrail.schemas import HISTORY_COLUMNS
from watchtrail.streaming.refresh import stream_refresh


def reconciled(a: DataFrame, b: DataFrame) -> DataFrame:
    """Every history row that only ``a`` (side ``A``) or only ``b`` (side ``B``) has.

    Removing the first kind from ``a`` and adding the second gives ``b``.  A version whose
    dates differ gives one row for each side.  Repeated rows count once.
    """
    return differing_rows(a.select(HISTORY_COLUMNS), b.select(HISTORY_COLUMNS), "Ent_num")


def history_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """What the history kept by the delivery stream lacks, which skips late runs, against a full catch-up."""
    return reconciled(stream_refresh(spark, folder), catch_up_history(spark, folder))
