"""Whole-table jobs ``(spark, folder) -> DataFrame`` over the corpus tables of a folder.

Each applies one operator with its production settings and reduces long
outputs (ids, texts) to digests that are easy to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtrail.llm import (
    byte_bpe, decontamination, exact_dedup, html_extraction, language_id, license_scan, near_dedup, packing, phrase_mining,
    quality_classifier, quality_rules,
)
from watchtrail.llm.learning_rows import held_out
from watchtrail.llm.work_tables import send_short_batches
from watchtrail.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    coded = byte_bpe.encode_and_decode(read_table(spark, folder, "documents"), vocabulary_path())
    return coded.select(
        "doc_id",
        F.expr("cast(length(token_ids) div 4 as long)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents stay when texts that differ at most in the case of A-Z are kept once."""
    found = exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = packing.pack(read_table(spark, folder, "documents"), vocabulary_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"), words=2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of those with a known one."""
    docs = read_table(spark, folder, "documents")
    identify = language_id.identifier(docs, language_id.fitted(docs))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identify(F.col("text")).alias("f"))
    return found.select("doc_id", "held_out", F.col("f.language").alias("lang_pred"), "f.score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    score = quality_classifier.scorer(docs, quality_classifier.fitted(docs, read_table(spark, folder, "labels")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    return quality_rules.judged(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = html_extraction.extracted(read_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names, with the licence sentences they follow from."""
    found = read_table(spark, folder, "documents").select("doc_id", license_scan.licences_in(F.col("text")).alias("f"))
    return found.select("doc_id", "f.licences", "f.sentences")


def best_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words most keep company."""
    send_short_batches(spark)
    return phrase_mining.collocations(read_table(spark, folder, "documents"))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words these cover."""
    found = decontamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
