"""Quality rules as a cascade that stops at the first rule a document breaks.

Counts and rules are Spark expressions.  A rule costs time and rejects some
documents.  Both are estimated on a bounded random sample, drawn before anything is
counted.  Next in order is always the rule that rejects most per second among the
documents that the rules before it left.  The order changes the time a run takes,
never its result: a document stays only if it breaks no rule.

``kept_rows`` also leaves each count until a rule needs it, so a document that a cheap
rule rejects is never searched for repeated passages.

Defined results: a null text counts as one without words and, having fewer than
the least number, breaks the base rule.  Lines are parted by ``\\n`` and compared
as they stand.  Repeated rows are judged alike.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtrail.llm.work_tables import saved

SPACE = " \t\n\x0b\x0c\r"
SAMPLE_ROWS = 500
# A rule's time is taken over so many copies of the sample that it exceeds these seconds.
LEAST_SECONDS, MOST_COPIES = 0.1, 8

# Counts of a text, from its ``text`` and ``words``.
COUNTS = {
    "word_chars": r"length(translate(text, ' \t\n\u000b\u000c\r', ''))",
    "n_symbols": "length(text) - length(translate(text, '#*$%&|<>', ''))",
    "n_lines": r"size(filter(split(text, '\n'), line -> btrim(line, ' \t\n\u000b\u000c\r') != ''))",
    "n_dup_lines": r"""
        transform(array(filter(split(text, '\n'), line -> btrim(line, ' \t\n\u000b\u000c\r') != '')),
                  lines -> size(lines) - size(array_distinct(lines)))[0]""",
    # Starts of windows that occur twice or more lie next to each other once sorted by
    # hash.  In order of place, each covers up to three words that the last one did not.
    "n_repeat_words": """
        transform(
          array(if(size(words) < 3, cast(array() as array<bigint>),
                   transform(sequence(0, size(words) - 3), i -> xxhash64(words[i], words[i + 1], words[i + 2])))),
          windows -> if(size(array_distinct(windows)) = size(windows), 0L,
            aggregate(
              array_sort(flatten(transform(array(sort_array(transform(windows, (w, i) -> struct(w, i)))), s ->
                transform(filter(s, (p, i) -> p.w <=> get(s, i - 1).w or p.w <=> get(s, i + 1).w), p -> p.i)))),
              struct(0L as total, -3 as last),
              (a, p) -> struct(a.total + least(3, p - a.last) as total, p as last),
              a -> a.total)))[0]""",
}

# Documents that a rule's condition holds for are rejected.
BASE_RULES = {
    "few words": "n_words < 50",
    "repeated passages": "100 * n_repeat_words > 50 * n_words",
}
RULES = {
    "odd word length": "word_chars < 2 * n_words or word_chars > 16 * n_words",
    "many symbols": "5 * n_symbols > n_words",
    "repeated lines": "3 * n_dup_lines > n_lines",
    "few words with letters": r"10 * regexp_count(text, '\\p{L}[^\\x20\\x09-\\x0D]*') < 6 * n_words",
    "mostly capitals": r"2 * regexp_count(text, '\\p{Lu}') > regexp_count(text, '\\p{L}')",
    "mostly exclamations": "2 * regexp_count(text, '!') > n_words",
}


def parted(docs: DataFrame, text: str = "text") -> DataFrame:
    """The whole row as ``row``, its text, and the text's words with their number."""
    texts = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    trimmed = F.btrim("text", F.lit(SPACE))
    words = F.when(trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))
    return texts.withColumn("words", words).withColumn("n_words", F.size("words").cast("long"))


def with_counts(rows: DataFrame, names: list[str]) -> DataFrame:
    """Parted rows with those of the named counts that they lack."""
    return rows.withColumns({name: F.expr(COUNTS[name]).cast("long") for name in names if name not in rows.columns})


def counted(docs: DataFrame, text: str = "text") -> DataFrame:
    """The whole row as ``row``, text and word, symbol, line and repetition counts."""
    return with_counts(parted(docs, text), list(COUNTS)).drop("words")


def base_failed() -> Column:
    """Too few words, or more than half of them in repeated windows of three."""
    return F.expr(" or ".join(BASE_RULES.values()))


def needed(rule: str) -> list[str]:
    """Names of the counts that a rule's condition reads."""
    return [name for name in COUNTS if name in rule]


def sampled(docs: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """About so many rows, each drawn by itself, however many tasks read the table."""
    return docs.sample(min(1.0, rows / max(docs.count(), 1)), seed=1)


def seconds(sample: DataFrame, rule: str) -> float:
    """Time that a rule and the counts it still needs take over the sample, in one task."""
    def run(copies: int) -> float:
        repeated = sample.withColumn("copy", F.explode(F.array_repeat(F.lit(0), copies)))
        began = time.perf_counter()
        with_counts(repeated, needed(rule)).agg(F.count_if(F.expr(rule))).collect()
        return time.perf_counter() - began

    run(1)  # compiles the expressions
    copies = 1
    while (took := run(copies)) < LEAST_SECONDS and copies < MOST_COPIES:
        copies *= 8
    return took / copies


def cheapest_first(broken: list[tuple[frozenset[str], int]], cost: dict[str, float]) -> list[str]:
    """Order rules by what each rejects per cost of what the ones before it left; ties by name.

    ``broken`` has the sets of rules that documents break, with the number of documents.
    """
    order: list[str] = []
    while len(order) < len(cost):
        left = [(names, n) for names, n in broken if names.isdisjoint(order)]
        worth = {name: sum(n for names, n in left if name in names) / cost[name] for name in cost if name not in order}
        order.append(min(worth, key=lambda name: (-worth[name], cost[name], name)))
    return order


def cascade_order(sample: DataFrame, rules: dict[str, str]) -> list[str]:
    """Names of the rules in the order in which they should run, from a small stored table of parted rows."""
    sample = sample.coalesce(1)
    flags = with_counts(sample, list(COUNTS)).select(F.array_compact(F.array(*[F.when(F.expr(rule), F.lit(name)) for name, rule in rules.items()])).alias("broken"))
    # At most one row for each set of rules.
    broken = [(frozenset(r.broken), r.n) for r in flags.groupBy("broken").agg(F.count("*").alias("n")).collect()]
    return cheapest_first(broken, {name: seconds(sample, rule) for name, rule in rules.items()})


def verdict(order: list[str], rules: dict[str, str] = RULES) -> Column:
    """Whether a counted document breaks no rule; later rules aren't run once one is broken."""
    cascade = F.when(base_failed(), False)
    for name in order:
        cascade = cascade.when(F.expr(rules[name]), False)
    return cascade.otherwise(True)


def judged(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key, its counts, ``base_failed`` and ``kept``."""
    docs = docs.select(key, text)
    sample = saved(counted(sampled(docs), text), "rule-sample").filter(~base_failed())
    return counted(docs, text).select(
        F.col("row")[key].alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"), verdict(cascade_order(sample, RULES)).alias("kept"),
    )


def kept_rows(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text breaks no rule."""
    rules = BASE_RULES | RULES
    rows = parted(docs, text)
    for name in cascade_order(saved(parted(sampled(docs), text), "rule-sample"), rules):
        # A filter is never moved below row numbers.  Otherwise Spark would copy the
        # counts into it, once for each time that a rule names them, and run it first.
        rows = with_counts(rows, needed(rules[name])).withColumn("place", F.monotonically_increasing_id())
        rows = rows.filter(~F.expr(rules[name]) & (F.col("place") >= 0))
    return rows.select("row.*")
