"""Bounded samples of labelled rows, for models that are small whatever the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: Column) -> Column:
    """A fixed third of all keys, which no model learns from."""
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1


def learning_sample(docs: DataFrame, labels: DataFrame, rows: int, key: str, label: str) -> DataFrame:
    """At most ``rows`` labelled documents that aren't held out, in an order set by a hash.

    ``labels`` has the key and the label.  Only the chosen keys, whose number is
    bounded, are broadcast; the texts come from one scan and aren't shuffled.
    """
    usable = labels.filter(~held_out(F.col(key)) & F.col(label).isNotNull()).select(F.col(key), F.col(label).alias("label"))
    chosen = usable.dropDuplicates([key]).orderBy(F.xxhash64(key), key).limit(rows)
    return docs.join(F.broadcast(chosen), key)
