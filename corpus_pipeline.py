"""Clean and pack a corpus: ``run(spark, folder)``.

Each stage works on all that the one before it kept, and is written as Parquet
before the next one reads it.  Documents of low quality go first, then those that
break a quality rule, then exact and near copies.  What stays is packed into
training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtrail.llm import exact_dedup, near_dedup, packing, quality_classifier, quality_rules
from watchtrail.llm.queries import vocabulary_path
from watchtrail.llm.work_tables import saved, send_short_batches
from watchtrail.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
LEAST_QUALITY = 0.5


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, learned from the folder's labels, doesn't reject."""
    send_short_batches(spark)  # for all stages, since they run in one session
    machine = quality_classifier.fitted(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return docs.filter(quality_classifier.scorer(docs, machine)(F.col("text")) >= LEAST_QUALITY).select(COLUMNS)


def within_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that break no quality rule."""
    return quality_rules.kept_rows(docs).select(COLUMNS)


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose id isn't among the dropped ones; rows without an id stay."""
    return docs.join(saved(dropped.select("doc_id"), "dropped"), "doc_id", "left_anti").select(COLUMNS)


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return without(docs, exact_dedup.exact_duplicates(docs).filter("not kept"))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return without(docs, near_dedup.near_duplicates(docs).filter("not kept"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids, packed into sequences of 2048."""
    return packing.pack(docs, vocabulary_path())


STAGES = [
    ("quality classifier", good_quality),
    ("quality rules", within_rules),
    ("exact deduplication", one_of_equal_texts),
    ("near deduplication", one_of_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
