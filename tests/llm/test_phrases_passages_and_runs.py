"""Phrase mining, passages of test items and periodic runs against brute force.

All texts here are made up for the tests.
"""

import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from watchtrail.llm import decontamination, periodic_runs, phrase_mining

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


# -- phrases -------------------------------------------------------------------
def best_phrases(rows, top, least):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, 5):
                for i in range(len(found) - size + 1):
                    counts[lang or "und"][tuple(found[i : i + size])] += 1
    out = []
    for lang, of in counts.items():
        often = {p: a for p, a in of.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in often.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longer[p[i : i + size]] = max(longer[p[i : i + size]], a)
        rows = []
        for p, a in often.items():
            score, cut = min((2_000_000 * a // (of[p[:k]] + of[p[k:]]), k) for k in range(1, len(p)))
            if not longer[p] or 100 * longer[p] < 80 * a:
                rows.append((-score, -a, " ".join(p).encode(), of[p[:cut]], of[p[cut:]]))
        out += [(lang, i, r[2].decode(), -r[1], r[3], r[4], words[lang], -r[0]) for i, r in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("top", [3, 40, 2000])
def test_best_phrases_of_each_language(spark, monkeypatch, top):
    monkeypatch.setattr(phrase_mining, "LEAST", 4)
    random.seed(top)
    fixed = ["new york city", "state of the art", "of the", "the art of war", "à la carte"]
    rows = [("en", None), (None, "One, two. one two"), ("fr", ""), ("EN", " \t.")]
    for i in range(400):
        said = [random.choice(fixed) if random.random() < 0.4 else f"w{int(random.paretovariate(0.7)) % 60}" for _ in range(random.randrange(1, 30))]
        rows.append((random.choice(["en", "en", "fr", None]), random.choice([" ", "  ", "\t"]).join(said).replace("w7", "W7;").replace("w9", "w9\n")))
    docs = spark.createDataFrame(rows + rows[:3], "lang string, text string").withColumn("score", F.lit("clash"))
    found = sorted(tuple(row) for row in phrase_mining.collocations(docs, top).collect())
    assert found == best_phrases(rows + rows[:3], top, 4) and len(found) > 5


def test_growth_goes_on_until_enough_phrases_survive(spark, monkeypatch):
    monkeypatch.setattr(phrase_mining, "LEAST", 2)
    # The best pairs are parts of phrases with a lower score, so the first round finds too few.
    rows = [("en", f"the a{i} b{i}") for i in range(30) for _ in range(9 + i % 3)]
    rows += [("en", f"a{i} b{i}. x{i % 7} y{i % 5} z") for i in range(30)]
    rounds = []
    search = phrase_mining.surviving
    monkeypatch.setattr(phrase_mining, "surviving", lambda *given: rounds.append(1) or search(*given))
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(tuple(row) for row in phrase_mining.collocations(docs, 5).collect()) == best_phrases(rows, 5, 2)
    assert len(rounds) > 1


def test_phrases_of_an_empty_table(spark):
    assert phrase_mining.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_scores_are_exact_beyond_64_bits(spark):
    row = spark.range(1).select(F.lit(9 * 10**15).alias("f"), F.lit(9 * 10**15 + 1).alias("l"), F.lit(9 * 10**15 + 2).alias("r"))
    assert row.select(F.expr(phrase_mining.SCORE.format(a="f", l="l", r="r"))).first()[0] == 2_000_000 * 9 * 10**15 // (18 * 10**15 + 3)


# -- passages of test items ------------------------------------------------------
def words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))


def passages(docs, items):
    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[i : i + 10])].add(str(item))
    out = []
    for key, text in docs:
        own, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(own[i : i + size])]
        out.append((key, len(own), len(hit), sorted(found)))
    return sorted(out, key=str)


def test_passages_of_items_in_documents(spark):
    random.seed(2)
    items = [(i, " ".join(f"w{random.randrange(40)}" for _ in range(random.choice([3, 10, 25])))) for i in range(30)]
    items += [(90, None), (91, "..."), (92, "Höhe 12"), (93, items[0][1]), (None, "no key here"), (94, "so so so")]
    docs = [(None, "x " + items[1][1]), (1, None), (2, ""), (3, "die HÖHE 12; höhe-12!"), (4, "so SO so so no key here")]
    for i in range(5, 200):
        own = [f"w{random.randrange(40)}" for _ in range(random.randrange(60))]
        text = items[random.randrange(30)][1].upper().split()
        at = random.randrange(len(own) + 1)
        docs.append((i, ", ".join(own[:at] + text[random.randrange(3) :] + own[at:])))
    docs += docs[:6]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("start", F.lit("clash"))
    found = decontamination.contaminated(table, spark.createDataFrame(items, "item_id long, text string"))
    want = [(k, n, hit, [i for i in ids if i != "None"]) for k, n, hit, ids in passages(docs, items)]
    assert sorted((tuple(row) for row in found.collect()), key=str) == want


def test_no_items_and_no_documents(spark):
    none, one = spark.createDataFrame([], "doc_id long, item_id long, text string"), spark.createDataFrame([(1, 1, "a b")], "doc_id long, item_id long, text string")
    assert [tuple(row) for row in decontamination.contaminated(one, none).collect()] == [(1, 2, 0, [])]
    assert decontamination.contaminated(none, one).collect() == []


def test_words_of_a_phrase_near_each_other(spark):
    items = spark.createDataFrame([(1, "red fox jumps"), (2, "blue fox")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "fox a b red c d jumps"), (2, "fox red " + "x " * 30 + "jumps"), (3, "Blue. Fox"), (4, "blue fax")], "doc_id long, text string")
    found = decontamination.phrases_nearby(docs, items, span=8)
    assert {(row.doc, row.item) for row in found.collect()} == {(1, 1), (3, 2)}


# -- periodic runs -----------------------------------------------------------------
def repeats(own):
    found = {}
    for period in range(1, len(own) // 3 + 1):
        start = 0
        while start + period < len(own):
            end = start
            while end + period < len(own) and own[end] == own[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def made_up_numbers(size):
    out = []
    while len(out) < size:
        kinds, period = random.choice([1, 2, 5, 1000]), random.randrange(1, random.choice([3, 12, 40, 120]))
        unit = [random.randrange(kinds) for _ in range(period)]
        out += [unit[i % period] for i in range(random.randrange(1, random.choice([3, 5, 9]) * period + 1))]
        out += [random.randrange(kinds) for _ in range(random.randrange(20))]
    return out


def test_runs_of_all_periods():
    random.seed(4)
    texts = [made_up_numbers(random.choice([0, 10, 100, 400, 900])) for _ in range(400)]
    want = [repeats(text) for text in texts]
    assert [periodic_runs.runs_of(np.array(text, np.int64)) for text in texts] == want
    assert periodic_runs.runs_of_texts([[b"%d" % n for n in text] for text in texts]) == want
    assert sum(map(len, want)) > 200 and max(run[2] for runs in want for run in runs) > 100


def test_runs_are_cut_to_one_period(spark):
    docs = [(1, "start " + "a  b\nc " * 9 + "a end"), (2, None), (3, ""), (4, "A a " * 11), (5, "x " * 24), (5, "x " * 24)]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("runs", F.lit("clash"))
    found = {row.doc_id: ([tuple(run) for run in row.found.runs], row.found.collapsed) for row in table.select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("found")).collect()}
    assert found == {1: ([(1, 28, 3)], "start a b c end"), 2: ([], ""), 3: ([], ""), 4: ([], ("A a " * 11).strip()), 5: ([(0, 24, 1)], "x")}
    digests = {row.doc_id: row for row in periodic_runs.run_digests(table).collect()}
    assert (digests[1].start, digests[1].length, digests[1].period, digests[1].exponent_milli) == (1, 28, 3, 9333)
    assert digests[2].start is None and digests[2].n_runs == 0 and len(digests[2].runs_sha256) == 64
    assert periodic_runs.run_digests(table.limit(0)).count() == 0
