"""Phrases whose words keep company, found by best-first growth with score bounds.

Texts are split into pieces at punctuation and line ends.  A phrase of two to four
words that occurs ``LEAST`` times is scored at each cut into a first part and a
rest by ``2,000,000 * a / (l + r)``, where ``a``, ``l`` and ``r`` count the phrase and both
parts.  The worst cut counts.  A phrase is left out if one more word nearly always
stands next to it, so that the longer phrase says more.

No longer phrase occurs more often than its first words.  So their counts bound the
scores of all phrases that begin with them.  Growth starts from pairs of words and
goes on only from beginnings whose bound reaches the score in question, and to the
left of phrases that reach it, since these may turn out to be parts of longer ones.
That score is first taken from the best pairs of a language.  If fewer phrases than
asked for survive above it, it is lowered and the language is searched again.

Counting runs over the corpus once for each length.  Which phrases are to grow is
told to the tasks by a bit table of fixed size (``MARKS``).  Several phrases may share
a bit, which costs time but changes no count.

Defined results: A-Z are lower-cased.  A null language is ``und``, and a null text
has no words.  Repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from watchtrail.llm.work_tables import saved

LEAST = 30
LONGEST = 4
MARKS = 2**25  # bits, 4 MB
BYTES_AT_ONCE = 2_000_000
PARTS = 64  # in which each language is ranked before its best phrases meet
COUNTS = pa.schema([("lang", pa.string()), ("size", pa.int32()), ("phrase", pa.binary()), ("n", pa.int64())])
# Every character that ends a piece becomes a word of its own, which no phrase may hold.
STOPS = bytes.maketrans(b"!:;?,\n\x0b\x0c\r", b"." * 9)


def sequence_marks(hashes: np.ndarray, size: int) -> np.ndarray:
    """The bit of each sequence of ``size`` words, given a hash for each word."""
    out = np.full(max(0, len(hashes) - size + 1), size, np.uint64)
    for i in range(size):
        out = (out ^ hashes[i : i + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return (out % np.uint64(MARKS)).astype(np.int64)


def word_hashes(lang: str, words: list[bytes]) -> np.ndarray:
    """Hashes of a language's words."""
    seed = xxhash.xxh3_64_intdigest(lang)
    return np.array([xxhash.xxh3_64_intdigest(word, seed) for word in words], np.uint64)


@F.arrow_udf(LongType())
def phrase_mark(langs: pa.Array, phrases: pa.Array) -> pa.Array:
    """The bit that stands for a phrase of a language."""
    split = ((lang, phrase.encode().split(b" ")) for lang, phrase in zip(langs.to_pylist(), phrases.to_pylist()))
    return pa.array([int(sequence_marks(word_hashes(lang, words), len(words))[0]) for lang, words in split], pa.int64())


def bit_table(phrases: DataFrame) -> np.ndarray:
    """Bits of the phrases as bytes; its size doesn't depend on their number."""
    marks = phrases.select(phrase_mark("lang", "phrase").alias("mark"))
    words = marks.groupBy(F.expr("mark div 64").alias("place")).agg(F.bit_or(F.expr("shiftleft(1L, cast(mark % 64 as int))")).alias("bits"))
    table = np.zeros(MARKS // 64, np.int64)
    found = words.toArrow()
    table[found["place"].to_numpy()] = found["bits"].to_numpy()
    return table.view(np.uint8)


def marked(table: np.ndarray, marks: np.ndarray) -> np.ndarray:
    return (table[marks >> 3] >> (marks & 7).astype(np.uint8)) & 1 == 1


Tables = dict[str, np.ndarray]


def wanted_places(tables: Tables, hashes: np.ndarray, size: int) -> np.ndarray:
    """Places of sequences whose first words, last words or all words are marked."""
    count = len(hashes) - size + 1
    out = np.zeros(count, bool)
    if "first" in tables or "last" in tables:
        parts = sequence_marks(hashes, size - 1)
        for side, shift in (("first", 0), ("last", 1)):
            if side in tables:
                out |= marked(tables[side], parts[shift : shift + count])
    if "whole" in tables:
        out |= marked(tables["whole"], sequence_marks(hashes, size))
    return out


def count_text(lang: str, text: bytes, sizes: tuple[int, ...], tables: Tables | None) -> Iterator[pa.RecordBatch]:
    """Counts of the word sequences of the given sizes in joined texts; size 0 stands for all words."""
    words = text.lower().translate(STOPS).replace(b".", b" . ").split()
    numbers = {b".": 0}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    hashes = word_hashes(lang, list(numbers))[ids] if tables else None
    if 1 in sizes:
        yield pa.RecordBatch.from_pylist([{"lang": lang, "size": 0, "phrase": b"", "n": int(np.count_nonzero(ids))}], COUNTS)
    for size in sizes:
        count = len(ids) - size + 1
        if count < 1:
            continue
        inside = np.ones(count, bool)
        for i in range(size):
            inside &= ids[i : i + count] != 0
        if hashes is not None:
            inside &= wanted_places(tables or {}, hashes, size)
        places = np.flatnonzero(inside)
        codes = ids[places]
        for i in range(1, size):
            if i > 1:
                codes = np.unique(codes, return_inverse=True)[1]
            codes = codes * len(numbers) + ids[places + i]
        _, firsts, counts = np.unique(codes, return_index=True, return_counts=True)
        phrases = [b" ".join(words[i : i + size]) for i in places[firsts].tolist()]
        columns = [pa.array([lang] * len(phrases), pa.string()), pa.array(np.full(len(phrases), size, np.int32)), pa.array(phrases, pa.binary()), pa.array(counts)]
        yield pa.RecordBatch.from_arrays(columns, schema=COUNTS)


def counter(sizes: tuple[int, ...], tables: Tables | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        held = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                waiting.setdefault(lang, []).append(text.as_py())
                held += len(waiting[lang][-1])
                if held >= BYTES_AT_ONCE:
                    for key in list(waiting):
                        yield from count_text(key, b".".join(waiting.pop(key)), sizes, tables)
                    held = 0
        for key in list(waiting):
            yield from count_text(key, b".".join(waiting.pop(key)), sizes, tables)

    return count


def counted(texts: DataFrame, sizes: tuple[int, ...], tables: Tables | None = None) -> DataFrame:
    """How often each word sequence of the given sizes occurs in each language.

    With bit tables only sequences marked there are counted, always in full.
    """
    found = texts.mapInArrow(counter(sizes, tables), "lang string, size int, phrase binary, n long")
    return found.groupBy("lang", "size", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("f"))


def part(first: int, last: int) -> Column:
    """Words ``first`` to ``last`` of a phrase, counted from 1."""
    return F.array_join(F.slice(F.split("phrase", " "), first, last - first + 1), " ")


SCORE = "cast(2000000 as decimal(7,0)) * cast({a} as decimal(20,0)) div cast({l} + {r} as decimal(20,0))"


def with_parts(phrases: DataFrame, counts: DataFrame, size: int, sides: tuple[str, ...] = ("l", "r")) -> DataFrame:
    """Phrases of one size with the counts of their first (``l1``, ``l2``, ...) and last (``r1``, ...) parts.

    The number is that of the words before the cut.  Phrases with an uncounted part go.
    """
    for cut in range(1, size):
        for side in sides:
            piece = part(1, cut) if side == "l" else part(cut + 1, size)
            known = counts.select("lang", F.col("phrase").alias("piece"), F.col("f").alias(f"{side}{cut}"))
            phrases = phrases.withColumn("piece", piece).join(known, ["lang", "piece"]).drop("piece")
    return phrases


def scored(phrases: DataFrame, size: int) -> DataFrame:
    """The worst cut of each phrase, ties going to the first: ``l``, ``r`` and ``score``."""
    cuts = [F.struct(F.expr(SCORE.format(a="f", l=f"l{k}", r=f"r{k}")).alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in range(1, size)]
    worst = F.array_min(F.array(*cuts))
    return phrases.select("lang", "size", "phrase", "f", worst.alias("w")).select("lang", "size", "phrase", "f", "w.l", "w.r", "w.score")


def bound(size: int) -> Column:
    """The highest score of any phrase that begins with one of ``size`` words.

    A longer phrase occurs ``a <= f`` times and its rest at least as often, so the cut
    after ``k`` words gives at most ``a / (l + a)``, which grows with ``a``.
    """
    return F.least(F.lit(1_000_000).cast("long"), *[F.expr(SCORE.format(a="f", l=f"l{k}", r="f")) for k in range(1, size)])


def collocations(docs: DataFrame, top: int = 2000, lang: str = "lang", text: str = "text") -> DataFrame:
    """Each language's best phrases: ``rank``, ``phrase``, its count ``a``, ``l``, ``r``, all words ``n`` and ``score``."""
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).cast("binary").alias("text")).filter("text is not null")
    short = saved(counted(texts, (1, 2)).filter((F.col("f") >= LEAST) | (F.col("size") == 0)), "phrases")
    totals = short.filter("size = 0").select("lang", F.col("f").alias("n"))
    pairs = saved(scored(with_parts(short.filter("size = 2"), short.filter("size = 1"), 2), 2), "pairs")

    open_langs, done, reach = totals, [], 2 * top
    while True:
        asked = saved(open_langs.join(score_at(pairs, reach), "lang", "left").fillna(0, "least"), "asked")
        survivors = saved(surviving(texts, short, pairs, asked), "survivors")
        enough = survivors.groupBy("lang").agg(F.count("*").alias("found"))
        settled = saved(asked.join(enough, "lang", "left").withColumn("settled", (F.col("least") == 0) | (F.coalesce("found", F.lit(0)) >= top)), "settled")
        done.append(survivors.join(settled.filter("settled"), "lang"))
        open_langs = settled.filter("not settled").select("lang", "n")
        if open_langs.isEmpty():
            break
        reach *= 4
    order = [F.desc("score"), F.desc("f"), F.col("phrase")]
    ranked = reduce(DataFrame.unionByName, done).withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    for group in (["lang", "part"], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("f").alias("a"), "l", "r", "n", "score")


def score_at(phrases: DataFrame, rank: int) -> DataFrame:
    """The score ``least`` that ``rank`` phrases of a language reach, if it has so many.

    Phrases are counted by score first, so that no task gets more rows of a language
    than there are scores.
    """
    counts = phrases.groupBy("lang", "score").agg(F.count("*").alias("phrases"))
    above = counts.withColumn("reached", F.sum("phrases").over(Window.partitionBy("lang").orderBy(F.desc("score"))))
    return above.filter(F.col("reached") >= rank).groupBy("lang").agg(F.max("score").alias("least"))


def surviving(texts: DataFrame, short: DataFrame, pairs: DataFrame, asked: DataFrame) -> DataFrame:
    """All phrases that score at least ``least`` in the asked languages and aren't part of a longer one."""
    texts = texts.join(asked, "lang", "left_semi").select("lang", "text")
    counts = short.select("lang", "phrase", "size", "f")
    good = pairs.join(asked, "lang").filter("score >= least").select(pairs.columns)
    kept = []
    for size in range(3, LONGEST + 1):
        begun = with_parts(counts.filter(F.col("size") == size - 1), counts, size - 1, ("l",)).join(asked, "lang")
        tables = {"first": bit_table(begun.filter(bound(size - 1) >= F.col("least"))), "last": bit_table(good)}
        grown = saved(counted(texts, (size,), tables).filter(F.col("f") >= LEAST), "grown")
        longer = grown.select("lang", "f", F.explode(F.array(part(1, size - 1), part(2, size))).alias("phrase"))
        longer = longer.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
        kept.append(good.join(longer, ["lang", "phrase"], "left").filter("longer is null or 100 * longer < 80 * f").drop("longer"))
        if size > 3:
            # A rest may begin with words that were not worth growing; it is counted now.
            rests = grown.select("lang", part(2, size).alias("phrase")).distinct().join(counts, ["lang", "phrase"], "left_anti")
            missing = bit_table(rests)
            if missing.any():
                more = counted(texts, (size - 1,), {"whole": missing}).join(counts, ["lang", "phrase"], "left_anti")
                counts = saved(counts.unionByName(more.select(counts.columns)), "counts")
        good = saved(scored(with_parts(grown, counts, size), size).join(asked, "lang").filter("score >= least").select(pairs.columns), "good")
        counts = counts.unionByName(grown.select(counts.columns))
    return reduce(DataFrame.unionByName, [*kept, good])
