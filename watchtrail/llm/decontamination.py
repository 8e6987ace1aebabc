"""Passages of test items found in documents through a positional index.

Phrases are all windows of ``WINDOW`` consecutive words of a test item, or the whole
item if it has fewer.  The index holds one posting for each place where a document
has a word of any test item: the document, the place, and the words beside it.

1.  A phrase is looked up by the rarest of its words, so the shortest list is read.
    The posting's neighbours intersect that list with those of the words beside it.
2.  What is left gives places where the phrase may start.  There the document's
    own words are compared with the whole phrase.

``phrases_nearby`` finds places where all words of a phrase stand close together, in
any order.  It intersects the lists of all words, again from the rarest on.

All steps are column expressions, joins and aggregations.  Only postings of test
items' words are kept, and no step gathers documents by a word.

Defined results: A-Z are lower-cased.  Words consist of letters, digits and all
characters beyond ASCII.  A null text or item has no words.  An item without words
is never found.  Repeated rows of one key are judged each by its own text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtrail.llm.work_tables import saved

WINDOW = 10


def words_of(text: Column) -> Column:
    """The words of a text after lower-casing A-Z."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda word: word != "")


def phrases_of(items: DataFrame, item: str = "item_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``item`` and ``phrase``, its words joined by spaces, for each distinct window of each item."""
    worded = items.select(F.col(item).alias("item"), words_of(F.col(text)).alias("words")).filter("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - window + 1))
    return worded.select("item", F.explode(F.transform(starts, lambda i: F.array_join(F.slice("words", i, window), " "))).alias("phrase")).distinct()


def terms_of(phrases: DataFrame) -> DataFrame:
    """One row for each word of each distinct phrase: ``term``, ``place``, and the words ``before`` and ``after``."""
    words = phrases.select("phrase").distinct().select("phrase", F.split("phrase", " ").alias("words"))
    return words.select("phrase", F.size("words").alias("length"), placed("words"))


def placed(words: str) -> Column:
    """One row for each word of an array, with its place from 0 and its neighbours."""
    beside = F.arrays_zip(
        F.col(words).alias("term"),
        F.concat(F.array(F.lit(None).cast("string")), F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0)))).alias("before"),
        F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("after"),
    )
    return F.inline(F.transform(beside, lambda w, i: F.struct(i.alias("place"), w["term"].alias("term"), w["before"].alias("before"), w["after"].alias("after"))))


def positional_index(docs: DataFrame, terms: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """A posting for each place where a document has one of the terms."""
    postings = docs.select(F.col(key).alias("doc"), words_of(F.col(text)).alias("words")).select("doc", placed("words"))
    return saved(postings.join(terms.select("term").distinct(), "term", "left_semi"), "postings")


def ranked_terms(index: DataFrame, terms: DataFrame) -> DataFrame:
    """The terms of phrases whose words all occur, with the number of their postings."""
    counts = index.groupBy("term").agg(F.count("*").alias("postings"))
    known = terms.join(counts, "term")
    whole = known.groupBy("phrase", "length").agg(F.count("*").alias("found"), F.min(F.struct("postings", "place")).alias("rarest"))
    return known.join(whole.filter("found = length").select("phrase", F.col("rarest.place").alias("rarest")), "phrase")


def possible_starts(index: DataFrame, terms: DataFrame) -> DataFrame:
    """``doc``, ``start`` and ``phrase`` wherever a phrase's rarest word stands between the right neighbours."""
    rarest = saved(ranked_terms(index, terms).filter("place = rarest"), "rarest-terms")
    looked_up = rarest.select("phrase", "term", F.col("place").alias("shift"), F.col("before").alias("left"), F.col("after").alias("right"))
    beside = F.expr("(left is null or left = before) and (right is null or right = after) and place >= shift")
    return index.join(looked_up, "term").filter(beside).select("doc", (F.col("place") - F.col("shift")).alias("start"), "phrase").distinct()


def phrases_nearby(docs: DataFrame, items: DataFrame, span: int = 3 * WINDOW, key: str = "doc_id", item: str = "item_id", text: str = "text") -> DataFrame:
    """``doc``, ``item``, ``phrase`` and ``place`` wherever all words of a phrase stand within ``span`` words of its rarest.

    A word that a phrase holds several times needs to occur once.
    """
    phrases = phrases_of(items, item, text)
    terms = terms_of(phrases)
    index = positional_index(docs, terms, key, text)
    ranked = saved(ranked_terms(index, terms), "ranked-terms")
    rarest = ranked.filter("place = rarest").select("phrase", "term")
    at = index.join(rarest, "term").select("doc", "phrase", F.col("place").alias("at")).distinct()
    others = ranked.select("phrase", "term").distinct()
    wanted = others.groupBy("phrase").agg(F.count("*").alias("terms"))
    # Stretches of ``span`` places turn the distance into an equality.
    near = at.join(others, "phrase").withColumn("stretch", F.explode(F.expr(f"sequence(at div {span} - 1, at div {span} + 1)")))
    lists = index.select("doc", "term", "place", F.expr(f"place div {span}").alias("stretch"))
    met = near.join(lists, ["doc", "term", "stretch"]).filter(F.abs(F.col("place") - F.col("at")) <= span)
    counted = met.groupBy("doc", "phrase", "at").agg(F.count_distinct("term").alias("met")).join(wanted, "phrase").filter("met = terms")
    return counted.join(phrases, "phrase").select("doc", "item", "phrase", F.col("at").alias("place"))


def contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", item: str = "item_id", text: str = "text") -> DataFrame:
    """Per row: its key, ``n_words``, ``n_hit`` (words inside any phrase found) and ``items`` found, sorted as text."""
    phrases = saved(phrases_of(items, item, text), "phrases")
    terms = saved(terms_of(phrases), "terms")
    starts = possible_starts(positional_index(docs, terms, key, text), terms)
    listed = starts.groupBy(F.col("doc").alias("listed")).agg(F.collect_list(F.struct("start", "phrase")).alias("starts"))

    # Texts are parted into words after the join, since words take more room in a shuffle.
    looked_at = docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).join(listed, F.expr("doc <=> listed"), "left")
    worded = looked_at.select("doc", "starts", words_of(F.col("text")).alias("words"))
    length = "size(split(s.phrase, ' '))"
    met = F.expr(f"filter(starts, s -> array_join(slice(words, s.start + 1, {length}), ' ') = s.phrase)")
    found = worded.select("doc", F.size("words").cast("long").alias("n_words"), met.alias("met"))
    hit = F.expr(f"size(array_distinct(flatten(transform(met, s -> sequence(s.start, s.start + {length} - 1)))))")
    found = saved(
        found.select(
            "doc", "n_words", F.monotonically_increasing_id().alias("row"),
            F.when(F.size("met") > 0, hit).otherwise(0).cast("long").alias("n_hit"),
            F.expr("array_distinct(transform(met, s -> s.phrase))").alias("phrases"),
        ),
        "found",
    )
    named = found.select("row", F.explode("phrases").alias("phrase")).join(phrases, "phrase").groupBy("row")
    named = named.agg(F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("items"))
    out = found.join(named, "row", "left")
    return out.select(F.col("doc").alias(key), "n_words", "n_hit", F.coalesce("items", F.array().cast("array<string>")).alias("items"))
