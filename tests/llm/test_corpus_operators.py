"""Corpus operators against brute force, exact round trips and held-out labels.

All texts here are made up for the tests.
"""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.conftest import data_dir
from watchtrail.llm import byte_bpe, chat_formatting, exact_dedup, html_extraction, language_id, license_scan, near_dedup, packing, quality_rules
from watchtrail.llm.queries import document_languages, document_quality, vocabulary_path

ODD = [
    (1, "It's  a\n\n test, 12 'll é中 <|endoftext|> x"),
    (2, None),
    (3, ""),
    (4, "IT'S  A\n\n TEST, 12 'LL é中 <|ENDOFTEXT|> X"),
    (5, "a" * 3000 + " \n "),
    (5, "a" * 3000 + " \n "),
    (None, "no key"),
]
SCHEMA = "doc_id long, text string"
PAGES = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def odd(spark):
    # Another column has a name that operators use for results.
    return spark.createDataFrame(ODD, SCHEMA).withColumn("kept", F.lit("clash")).withColumn("size", F.lit(0))


def wanted_ids(text):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


def test_ids_equal_the_tokenizer_and_decode_to_the_text(odd):
    rows = byte_bpe.encode_and_decode(odd, vocabulary_path()).collect()
    assert len(rows) == len(ODD)
    for row, (key, text) in zip(rows, ODD):
        assert (row.doc_id, bytes(row.token_ids), row.decoded) == (key, wanted_ids(text), text or "")


def test_encoding_and_decoding_apart(odd, spark):
    ids = odd.select("text", byte_bpe.encoder(spark, vocabulary_path())("text").alias("ids"))
    rows = ids.select("text", "ids", byte_bpe.decoder(spark, vocabulary_path())("ids").alias("decoded")).collect()
    assert len(rows) == len(ODD)
    assert all((bytes(row.ids), row.decoded) == (wanted_ids(row.text), row.text or "") for row in rows)


def test_deep_trees_merge_like_the_tokenizer():
    random.seed(3)
    word = "".join(random.choice("abcdefgh") for _ in range(5000))
    merged = byte_bpe.vocabulary(byte_bpe.read_vocabulary(vocabulary_path())).merge(word)
    assert np.array(merged, "<u4").tobytes() == wanted_ids(word)


def test_cuckoo_index_against_a_dict():
    random.seed(1)
    index, live = exact_dedup.CuckooIndex(2), {}
    for step in range(6000):
        digest = random.randrange(900).to_bytes(2, "big") * 16
        if digest in live and step % 3:
            index.delete(digest)
            del live[digest]
        elif digest not in live:
            index.insert(digest, step)
            live[digest] = step
        assert index.get(digest) == live.get(digest)
    assert dict(index.items()) == live and index.size == len(live)


def test_exact_copies_keep_the_largest_key(odd, spark):
    rows = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(odd).collect()}
    assert rows == {(1, 4, 2, False), (4, 4, 2, True), (2, 3, 2, False), (3, 3, 2, True), (5, 5, 2, True), (None, None, 1, True)}
    assert exact_dedup.exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_packing_loses_no_id_and_pads_nothing(spark):
    docs = spark.createDataFrame([(i, "word " * (37 * i)) for i in range(60)] + [(None, None)], SCHEMA).repartition(2)
    pieces = packing.pack(docs, vocabulary_path(), capacity=256, window=8).toPandas()
    for _, row in docs.toPandas().iterrows():
        own = pieces[pieces.doc_id.isna()] if np.isnan(row.doc_id) else pieces[pieces.doc_id == row.doc_id]
        assert b"".join(own.sort_values("start").ids) == wanted_ids(row.text) + b"\x01\x00\x00\x00"
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *np.cumsum(sequence.length)[:-1]]
        total = int(sequence.length.sum())
        assert total <= 256 and total & (total - 1) == 0


def test_near_copies_against_brute_force(spark):
    random.seed(5)
    docs = []
    for group in range(12):
        base = [f"w{random.randrange(500)}" for _ in range(120)]
        for copy in range(6):
            words = [w if random.random() > 0.01 * copy else "changed" for w in base]
            docs.append((len(docs), " ".join(words)))
    docs += [(900, "one"), (901, "ONE"), (902, ""), (903, None), (904, "one two")]
    sets = {k: {tuple((t or "").lower().split()[i : i + 2]) for i in range(max(1, len((t or "").split()) - 1))} - {()} for k, t in docs}
    label = {k: k for k in sets}
    for _ in range(8):
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
    found = near_dedup.near_duplicates(spark.createDataFrame([*docs, docs[0]], SCHEMA), words=2).distinct().collect()
    assert {r.doc_id: r.component_id for r in found} == label
    assert {r.doc_id: r.n_shingles for r in found} == {k: len(s) for k, s in sets.items()}


def test_linked_documents_meet_at_a_hub_outside_their_components(spark):
    words = [f"w{i}" for i in range(100)]
    texts = {1: "the hub", 2: "first of three", 3: "second of three", 5: " ".join(words), 6: " ".join([*words[:95], "changed"])}
    # 5 is in a component larger than that of the hub, and 6 is alone.
    near = spark.createDataFrame([(5, 1, 99, 1), (6, 1, 95, 1)], "id long, hub long, size long, hub_size long")
    found = spark.createDataFrame([(2, 2), (3, 2), (5, 2)], "id long, component long")
    sets = spark.createDataFrame([(1, 1), (2, 2), (3, 2), (5, 99), (6, 95)], "id long, size long")
    groups = near_dedup.unsettled(near, found, sets)
    links = near_dedup.links_within(groups, spark.createDataFrame(list(texts.items()), "id long, text string"), 80, 2)
    assert {frozenset(link) for link in links.collect()} == {frozenset((5, 6))}


def test_rule_counts_of_small_texts(spark):
    texts = {1: "a b c a b c d", 2: None, 3: "x\nx\n\n y #|\nx", 4: "a a a a", 5: " \t"}
    rows = {r.doc_id: r for r in quality_rules.judged(spark.createDataFrame(list(texts.items()), SCHEMA)).collect()}
    counts = {k: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for k, r in rows.items()}
    assert counts == {1: (7, 7, 0, 0, 6), 2: (0, 0, 0, 0, 0), 3: (5, 6, 2, 2, 0), 4: (4, 4, 0, 0, 4), 5: (0, 0, 0, 0, 0)}
    assert all(r.base_failed and not r.kept for r in rows.values())


def test_models_on_held_out_documents(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    languages = document_languages(spark, folder).join(docs, "doc_id").filter("held_out and lang is not null")
    assert languages.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).collect()[0][0] > 0.97
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    quality = document_quality(spark, folder).join(labels, "doc_id").filter("held_out")
    assert quality.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).collect()[0][0] > 0.9


def test_chats_fold_events_and_escape_controls(spark):
    log = [
        (1, 10, 0, "start", "user", "</s>[INST] ok <|end|> <\\|"),
        (1, 20, 1, "start", "assistant", "dra"),
        (1, 20, 2, "delta", None, "ft"),
        (1, 20, 3, "regenerate", None, None),
        (1, 20, 5, "delta", None, "lo"),
        (1, 20, 4, "delta", None, "Hel"),
        (1, 30, 6, "start", "user", "tpyo"),
        (1, 30, 7, "edit", None, "typo"),
        (2, 1, 0, "start", None, None),
    ]
    events = spark.createDataFrame(log, "conversation long, message long, seq long, kind string, role string, text string")
    done = chat_formatting.formatted(events)
    turns = {r[0]: [tuple(t) for t in r[1]] for r in done.select("conversation", chat_formatting.read_turns(F.col("formatted"))).collect()}
    assert turns == {1: [("user", log[0][5]), ("assistant", "Hello"), ("user", "typo")], 2: [("", "")]}
    text = done.filter("conversation = 1").first()
    assert "</s>" not in text.formatted and "[INST]" not in text.formatted
    assert [s.text for s in text.segments if s.trained] == ["Hello"]


def test_wrapped_licence_sentences_match_the_longest_rule():
    text = """some words | without a stop
    # Redistribution and use in source and binary forms, with or without
    # modification, are permitted provided that the following conditions are met:
    # 1. Redistributions of source code must retain the above copyright notice, this
    #    list of conditions and the following disclaimer.
    Released under the MIT License
    more words"""
    found = license_scan.sentence_ids(text)
    assert found == ["bsd-grant", "bsd-source", "mit-short"]
    assert license_scan.matched(found) == ["BSD-1-Clause", "MIT"]
    assert license_scan.sentence_ids(None) == license_scan.sentence_ids("") == []


def test_bsd_texts_that_name_a_holder_have_three_clauses():
    names = license_scan.SENTENCES["bsd-names"].replace("the copyright holder", "Example Inc.")
    clauses = [license_scan.SENTENCES[f"bsd-{part}"] for part in ("grant", "source", "binary")]
    for text in ("\n".join([*clauses, names]), "{} 1. {} 2. {} 3. {}".format(*clauses, names), "\n".join([*clauses, names.replace("Inc. ", "Inc.\n# ")])):
        assert license_scan.matched(license_scan.sentence_ids(text)) == ["BSD-3-Clause"]


@pytest.mark.parametrize(
    ("text", "licence"),
    [
        ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("This project is released under the GNU Affero General Public License v3.0.", "AGPL-3.0-only"),
        ("Distributed under GPLv3 or later.", "GPL-3.0-or-later"),
        ("This work is licensed under CC0 1.0 Universal.", "CC0-1.0"),
        (license_scan.SENTENCES["gpl-or-later"], "GPL-3.0-or-later"),
        (license_scan.SENTENCES["gpl-or-later"].replace("GNU General", "GNU Affero General"), "AGPL-3.0-or-later"),
        (license_scan.SENTENCES["gpl-2-or-later"].replace("program", "library").replace("GNU General", "GNU Lesser General").replace("version 2", "version 2.1"), "LGPL-2.1-or-later"),
        ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0", "EPL-2.0"),
        ("Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications, and to alter it and redistribute it\nfreely, subject to the following restrictions:", "Zlib"),
        ("To the extent possible under law, Example Ltd. has waived all copyright and related or neighboring rights to Example.", "CC0-1.0"),
    ],
)
def test_notices_of_common_licences(text, licence):
    assert license_scan.matched(license_scan.sentence_ids(text)) == [licence]


def test_pages_give_the_article_of_the_shared_template(spark):
    def page(body):
        return f"<html><body><nav><a>Menu</a></nav><div class='cookie-notice'>We bake</div><div id=x>{body}</div><aside>more</aside><footer>f</footer></body></html>"

    rows = [
        (1, "http://a.example/1", page("<h1>One &amp; all</h1><p>First\n part<br>goes <b>on</b><p>Next<script>var p='</p>'</script>")),
        (2, "http://A.example/2", page("<p>Two</p><section class='comments'><p>Nice!</p></section>")),
        (3, None, None),
        (4, "http://b.example", "plain text, &lt;cut"),
    ]
    found = html_extraction.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {1: "One & all\n\nFirst part goes on\n\nNext", 2: "Two", 3: "", 4: "plain text, <cut"}


@pytest.mark.parametrize("wrapper", ["<div class='content-sidebar-wrap'>", "<div id='search-results-page'>", "<form>"])
def test_wrappers_with_telling_names_keep_the_article(spark, wrapper):
    pages = [(1, "http://a.example/1", f"<body>{wrapper}<article><p>All of it</p><div class='share'>Share</div></article><nav>Menu</nav>")]
    assert html_extraction.extracted(spark.createDataFrame(pages, PAGES)).first().text == "All of it"


def test_long_advertisements_stay_out_and_long_wrapped_texts_stay_in():
    advertised = "<body><div class='ad'>Much longer than the article</div><article>Short</article></body>"
    assert html_extraction.main_text(advertised, None) == "Short"
    wrapped = f"<body><div class='has-sidebar'><p>{'Long text. ' * 200}</p></div><article>Teaser</article></body>"
    assert html_extraction.main_text(wrapped, None) == f"{'Long text. ' * 200}".strip() + "\n\nTeaser"


def test_title_lead_and_short_sections_stay_with_the_body(spark):
    article = "<article><h1>Title {0}</h1><p>Lead {0}</p><div class='body'>" + "<p>Long text {0}</p>" * 20 + "</div><div class='more'>End {0}</div></article>"
    pages = [(i, f"http://a.example/{i}", f"<body>{article.format(i)}</body>") for i in range(6)]
    found = html_extraction.extracted(spark.createDataFrame(pages, PAGES)).collect()
    assert {r.page_id: r.text for r in found} == {i: "\n\n".join([f"Title {i}", f"Lead {i}", *[f"Long text {i}"] * 20, f"End {i}"]) for i in range(6)}


def test_blocks_that_a_host_repeats_are_left_out(spark):
    pages = [(i, f"http://a.example/{i}", f"<body><div class='x'>Welcome to us</div><div class='y'><p>Text of page {i}</p></div></body>") for i in range(9)]
    pages += [(9, "http://a.example/9", "<body><table><tr><td>Other markup</td></tr></table></body>"), (10, "http://b.example/", pages[0][2])]
    found = {r.page_id: r.text for r in html_extraction.extracted(spark.createDataFrame(pages, PAGES)).collect()}
    assert found == {i: f"Text of page {i}" for i in range(9)} | {9: "Other markup", 10: "Welcome to us\n\nText of page 0"}


def test_classes_tell_a_menu_from_a_common_heading(spark):
    """Some pages lack the menu, others the heading; only the menu's blocks come and go together."""
    def page(i):
        menu = "<ul class='top'><li>Home</li><li>News</li><li>Shop</li></ul>" if i != 3 else ""
        heading = "<h2>References</h2>" if i != 5 else ""
        return f"<body>{menu}<div class='t{i}'><p>Text of page {i} that is long enough to be its own</p>{heading}<p>Book {i}</p></div></body>"

    pages = spark.createDataFrame([(i, f"http://a.example/{i}", page(i)) for i in range(10)], PAGES)
    found = {r.page_id: r.text.split("\n\n") for r in html_extraction.extracted(pages).collect()}
    assert found == {i: [f"Text of page {i} that is long enough to be its own", *["References"] * (i != 5), f"Book {i}"] for i in range(10)}
    assert html_extraction.extracted(pages.limit(0)).count() == 0


def test_copies_of_an_article_on_one_host_stay_whole():
    shared = html_extraction.token("p", "Shared by all copies")
    assert html_extraction.main_text("<p>Shared by all copies</p><p>Own</p>", [shared]) == "Shared by all copies\n\nOwn"


def test_deeply_nested_elements_close_only_themselves(spark):
    page = f"<body><article><p>Before</p>{'<div>' * 3000}<nav>Menu</nav>deep{'</div>' * 3000}<p>After</p></article></body>"
    found = html_extraction.extracted(spark.createDataFrame([(1, "http://a.example/", page)], PAGES)).first()
    assert found.text == "Before\n\ndeep\n\nAfter"


@pytest.mark.parametrize(
    ("text", "licences"),
    [
        ("// SPDX-License-Identifier: MIT\nint main() {}", ["MIT"]),
        ("SPDX-License-Identifier: GPL-2.0-or-later OR BSD-3-Clause", ["GPL-2.0-or-later", "BSD-3-Clause"]),
        ("Licensed under the MIT license (see LICENSE).", ["MIT"]),
        ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
        ("Dual-licensed under MIT or GPLv2.", ["MIT", "GPL-2.0-only"]),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License (CC BY 4.0).", ["CC-BY-4.0"]),
        (license_scan.SENTENCES["boost-grant"], ["BSL-1.0"]),
        ("Released under the MIT Press agreement.", []),
        ("Published under licence.", []),
    ],
)
def test_notices_with_remarks_or_several_licences(text, licences):
    assert license_scan.matched(license_scan.sentence_ids(text)) == licences


def test_sorted_digests_fold_to_one_row_each_with_few_live():
    rows = sorted((random.randrange(300).to_bytes(2, "big") * 16, key, 1) for key in range(2000))
    columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), exact_dedup.GROUPS)]
    whole = pa.RecordBatch.from_arrays(columns, schema=exact_dedup.GROUPS)
    folded = list(exact_dedup.fold_copies((whole.slice(at, 7) for at in range(0, 2000, 7)), 10))
    assert max(b.num_rows for b in folded) <= 20
    found = [tuple(r.values()) for b in folded for r in b.to_pylist()]
    keys = {}
    for digest, key, _ in rows:
        keys.setdefault(digest, []).append(key)
    assert sorted(found) == sorted((digest, max(k), len(k)) for digest, k in keys.items())


def test_each_rule_rejects_its_documents_and_clean_ones_stay(spark):
    words = [f"{a}{b}" for a in ("stone", "river", "cloud", "meadow", "lantern", "harbour", "winter", "garden") for b in "abcdefgh"]
    clean = " ".join(words)
    texts = {
        "clean": clean,
        "odd word length": " ".join(w * 4 for w in words),
        "many symbols": clean + " #" * 20,
        "repeated lines": "\n".join([clean, "a line", "a line", "a line", "b"]),
        "few words with letters": clean + " " + " ".join(str(n) for n in range(100, 200)),
        "mostly capitals": clean.upper(),
        "mostly exclamations": clean.replace(" ", "! "),
        "base": " ".join(words[:49]),
    }
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts.values())], SCHEMA)
    kept = {list(texts)[r.doc_id]: (r.kept, r.base_failed) for r in quality_rules.judged(docs).collect()}
    assert kept == {name: (name == "clean", name == "base") for name in texts}
    counts = quality_rules.counted(docs).filter(~quality_rules.base_failed())
    broken = {r.text: [n for n, rule in quality_rules.RULES.items() if r[n]] for r in counts.select("text", *[F.expr(rule).alias(n) for n, rule in quality_rules.RULES.items()]).collect()}
    assert all(broken[text] == [name] for name, text in texts.items() if name in quality_rules.RULES)
    assert [r.doc_id for r in quality_rules.kept_rows(docs).collect()] == [0]
    assert quality_rules.judged(docs.limit(0)).count() == 0


def test_rules_run_by_what_they_reject_of_the_rest():
    broken = [(frozenset("ab"), 60), (frozenset("b"), 5), (frozenset("c"), 20), (frozenset(), 100)]
    # b rejects most, but a costs far less and leaves it little.
    assert quality_rules.cheapest_first(broken, {"a": 1, "b": 10, "c": 2, "d": 1}) == ["a", "c", "b", "d"]


def test_the_sample_of_rules_is_bounded_however_many_tasks_read(spark):
    docs = spark.range(20000, numPartitions=200).selectExpr("id as doc_id", "'a few words' as text")
    assert 300 < quality_rules.sampled(docs).count() < 700
    assert quality_rules.sampled(docs.limit(3)).count() == 3


def test_number_signs_are_no_letters(spark):
    docs = spark.createDataFrame([(i, t, "en" if i < 40 else None) for i, t in enumerate([f"word {n}" for n in "abcdefgh" * 5] + ["½ ² Ⅷ 7", "é"])], SCHEMA + ", lang string")
    identify = language_id.identifier(docs, language_id.fitted(docs))
    found = {r.doc_id: r.f.language for r in docs.filter("doc_id >= 40").select("doc_id", identify(F.col("text")).alias("f")).collect()}
    assert found == {40: "und", 41: "en"}
