"""Main text of web pages, without what the template of their host repeats.

A page's ``main`` and ``article`` elements hold its article if most of the text is
in them; otherwise the whole page does.  All text there is kept but for two kinds:

1.  Elements that their tag, class, id or role marks as menus, notices, comments and
    the like.  One that holds the article, or most of its text, is never left out.
2.  Blocks of text that belong to the host's template.

The template is deduced from equivalence classes.  Tokens are elements, known by tag and
class, and blocks of text.  A token's occurrence vector tells how often each page of the
host has it.  Tokens with equal vectors form a class.  Classes of several tokens that stand on
nearly all pages are the template, and the slots between them hold the article.  So a menu
is found even if some pages lack it, while a heading such as "References", which
articles have or lack one by one, shares its vector with nothing and stays.  Pages of equal
text count once, and a host with few pages has no template.

Defined results: a null page has an empty text.  A page that is mostly repeated
blocks keeps them.  Character references are decoded, white space within a block
becomes one space, and blocks are joined by an empty line.  Repeated rows are
extracted alike.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtrail.llm.work_tables import saved

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
HOLDERS = frozenset("article body center div main section table tbody td tr".split())
# Elements whose text is never shown as part of an article.
HIDDEN = frozenset("canvas datalist head iframe map noscript object script select style svg template textarea title video audio".split())
# Elements beside an article, unless they hold it.
BESIDE = frozenset("aside button dialog footer form header menu nav".split())
# Words of class names, ids and roles that mark such elements.
APART_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs byline comment comments complementary consent contentinfo cookie cookies
    disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices notification pager pagination popup promo promoted promotion
    related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget""".split()
)
CLOSED_BY_SAME = frozenset("p li dt dd tr td th option h1 h2 h3 h4 h5 h6".split())
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


# Characters that no advertisement or notice has.
LONG_TEXT = 1000
# A class is the template's if it is on this share of a host's pages, given enough pages.
ENOUGH_PAGES, TEMPLATE_SHARE = 5, 0.8
# Fewer tokens may have equal vectors by chance.
LEAST_IN_CLASS = 3


class Outline(HTMLParser):
    """Reads a page as elements, each with the number of its parent, and blocks of text in them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.marked = [""], [0], [False]
        self.path = [0]
        self.open: Counter[str] = Counter()
        self.kinds: Counter[tuple[str, str]] = Counter()
        self.blocks: list[list[tuple[int, str]]] = []
        self.fresh = True
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.handle_data(" ")
            return
        words = {w.lower() for k, v in attrs if k in ("class", "id", "role") and v for w in WORD.findall(v)}
        marked = tag in BESIDE or bool(words & APART_WORDS and tag not in ("html", "body", "article", "main"))
        if tag in INLINE:
            # Others need no element, unless their end tag could be taken for that of one around them.
            if not marked and not self.open[tag]:
                return
        else:
            self.fresh = True
            if self.tags[self.path[-1]] == "p":
                self._leave(len(self.path) - 1)
            elif tag in CLOSED_BY_SAME:
                self._close(tag)
        self.kinds[tag, dict(attrs).get("class") or ""] += 1
        self.tags.append(tag)
        self.parents.append(self.path[-1])
        self.marked.append(marked)
        self.path.append(len(self.tags) - 1)
        self.open[tag] += 1

    def _leave(self, depth: int) -> None:
        self.open.subtract(self.tags[e] for e in self.path[depth:])
        del self.path[depth:]

    def _close(self, tag: str) -> None:
        for depth in range(len(self.path) - 1, 0, -1) if self.open[tag] else ():
            name = self.tags[self.path[depth]]
            if name == tag:
                self._leave(depth)
                return
            if name in HOLDERS or name in ("ul", "ol", "dl"):
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and tag not in VOID:
            self.fresh = True
        if self.open[tag]:
            self._leave(next(d for d in range(len(self.path) - 1, 0, -1) if self.tags[self.path[d]] == tag))

    def handle_data(self, data: str) -> None:
        if self.fresh:
            self.blocks.append([])
            self.fresh = False
        self.blocks[-1].append((self.path[-1], data))

    def inherited(self, own: list[bool]) -> list[bool]:
        """Which elements have a property or stand in one that has it."""
        out = own[:1]
        for element in range(1, len(own)):
            out.append(own[element] or out[self.parents[element]])
        return out

    def chars(self, left_out: list[bool]) -> list[int]:
        """Characters of text in each element, but for what is left out."""
        counts = [0] * len(self.tags)
        for element, data in (part for block in self.blocks for part in block):
            if not left_out[element]:
                counts[element] += len(data.strip())
        for element in range(len(counts) - 1, 0, -1):
            counts[self.parents[element]] += counts[element]
        return counts

    def texts(self) -> list[tuple[str, str]]:
        """Tag and text of each block of the article, in page order."""
        hidden = self.inherited([tag in HIDDEN for tag in self.tags])
        chars = self.chars(hidden)
        marked, article = list(self.marked), 0
        for name in ("main", "article"):
            largest = max((e for e, tag in enumerate(self.tags) if tag == name), key=chars.__getitem__, default=0)
            article = article or largest
            while largest:
                marked[largest] = False
                largest = self.parents[largest]
        in_article = self.inherited([element == article for element in range(len(self.tags))])
        for element, tag in enumerate(self.tags):
            # Beside a short article, an advertisement may be most of the page.
            most = 2 * chars[element] > (chars[article] if in_article[element] else max(chars[0], 2 * LONG_TEXT))
            if marked[element] and most and (tag not in BESIDE or tag == "form"):
                marked[element] = False
        apart = self.inherited([m or tag in HIDDEN for m, tag in zip(marked, self.tags)])
        inside = self.inherited([tag in ("main", "article") for tag in self.tags])
        kept = self.chars(apart)[0]
        within = self.chars([a or not i for a, i in zip(apart, inside)])[0]
        if 2 * within > kept:
            apart = [a or not i for a, i in zip(apart, inside)]
        found = []
        for block in self.blocks:
            parts = [(e, data) for e, data in block if not apart[e]]
            text = " ".join("".join(data for _, data in parts).split())
            if text:
                found.append((self.tags[parts[0][0]], text))
        return found


def token(tag: str, text: str) -> int:
    """A signed 64-bit hash of a block and the kind of element it stands in."""
    return xxhash.xxh3_64_intdigest(f"{tag} {text}") - 2**63


def main_text(html: str | None, template: list[int] | None) -> str:
    """A page's article without the blocks of its host's template."""
    texts = Outline(html or "").texts()
    repeated = set(template or ())
    every = [text for _, text in texts]
    own = [text for tag, text in texts if token(tag, text) not in repeated] if repeated else every
    # Pages that have most of their text in common are copies of one article.
    return "\n\n".join(own if 2 * sum(map(len, own)) >= sum(map(len, every)) else every)


def occurrences(html: str | None) -> list[dict[str, object]]:
    """How often a page has each of its tokens, and which of them are blocks of text."""
    outline = Outline(html or "")
    texts = Counter(token(*block) for block in outline.texts())
    elements = Counter({token(f"<{tag}>", name): times for (tag, name), times in outline.kinds.items()})
    return [{"token": t, "times": n, "is_text": kind} for kind, found in ((True, texts), (False, elements)) for t, n in sorted(found.items())]


def host_templates(pages: DataFrame, html: str) -> DataFrame:
    """One row per host that has a template: the hashes of its blocks of text."""
    kind = pa.list_(pa.struct([("token", pa.int64()), ("times", pa.int32()), ("is_text", pa.bool_())]))

    @F.arrow_udf("array<struct<token bigint, times int, is_text boolean>>")
    def page_tokens(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([occurrences(x.as_py()) for x in batch], kind)

    found = pages.select("host", page_tokens(F.col(html)).alias("tokens"))
    content = F.xxhash64(F.transform(F.filter("tokens", lambda t: t["is_text"]), lambda t: t["token"]))
    distinct = saved(found.groupBy("host", content.alias("content")).agg(F.first("tokens").alias("tokens")), "page_tokens")
    hosts = distinct.groupBy("host").agg(F.count("*").alias("host_pages")).filter(F.col("host_pages") >= ENOUGH_PAGES)
    # Two tokens have the same vector if the same pages have them as often.  The vector of a
    # large host is long, so its entries are hashed with their pages and combined.
    vectors = (
        distinct.select("host", "content", F.inline("tokens"))
        .groupBy("host", "token", "is_text")
        .agg(F.count("*").alias("pages"), F.bit_xor(F.xxhash64("content", "times")).alias("vector"))
        .filter("pages > 1")
    )
    frequent = vectors.join(hosts, "host").filter(F.col("pages") >= TEMPLATE_SHARE * F.col("host_pages"))
    classes = frequent.groupBy("host", "pages", "vector").agg(F.count("*").alias("size"), F.collect_list(F.when(F.col("is_text"), F.col("token"))).alias("texts"))
    template = classes.filter((F.col("size") >= LEAST_IN_CLASS) & (F.size("texts") > 0))
    return template.groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("template"))


def extracted(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Per page: key, url and ``text``, the whole main text."""
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1))
    read = pages.select(F.col(key).alias("page"), F.col(url).alias("page_url"), F.col(html).alias("html"), host.alias("host"))
    templates = saved(host_templates(read, "html"), "templates")

    @F.arrow_udf("string")
    def text(pages: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch, repeated in pages:
            yield pa.array([main_text(x.as_py(), r.as_py()) for x, r in zip(batch, repeated)], pa.string())

    return read.join(templates, "host", "left").select(F.col("page").alias(key), F.col("page_url").alias(url), text("html", "template").alias("text"))
