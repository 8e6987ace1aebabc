"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchtrail.session import work_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table once under the shared work folder and read it back.

    Later steps no longer depend on the tasks that computed it, so they survive
    the loss of executors, and Spark plans them from measured sizes.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def send_short_batches(spark: SparkSession, rows: int = 2000) -> None:
    """Let this session hand texts to Python a few thousand at a time.

    Spark's default of 10,000 rows can be hundreds of MB where texts are long, once in
    the JVM and once in each Python worker.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
