"""Near-duplicate groups by SetSketch registers over word shingles.

1.  Each text becomes its set of distinct word shingles, hashed to 64 bits.
    Documents with the same set form a class, and one document stands for it.
2.  A SetSketch register is the smallest of the exponential variates that a set
    gives one hash function, kept as a power of a base near 1.  Sets of high
    similarity agree in most registers.
3.  Bands of registers put similar sets in common buckets.  In each bucket the
    smallest id is the hub, which the others are compared with: by a maximum
    likelihood estimate from the registers first, then on the full sets.
4.  Documents near a hub but outside its component may still be linked with
    another member of it, or with each other.  All of them are compared, through
    an index of their shingles.  A pair is emitted only if it is a link, and one
    link between two components is enough.

Work and rows grow with the members of a bucket, not with their pairs, and
large components are compared in blocks that many tasks share.

Defined results: A-Z are lower-cased, and words are parted by ASCII white space.
A text with fewer words than a shingle has its whole sequence as its only
shingle.  A text without words, or null, has none and is linked with nothing.
Repeated rows of one key are one document.  Rows without a key are left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from watchtrail.llm.work_tables import saved
from watchtrail.operators.components import components

BASE = 1.001
HIGHEST = 2**16 - 1
BANDS, ROWS = 40, 6
# Registers that agree below this estimate rule out a link: at 240 registers the
# estimate of a similarity of 0.8 has a standard error of 0.026.
LIKELY, NEARBY = 0.68, 0.5
BLOCK_SHINGLES = 100_000
MULTIPLIERS = np.random.default_rng(20_240).integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles."""
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in (text or "").encode().lower().split()], np.uint64)
    if not len(hashes):
        return hashes
    length = min(words, len(hashes))
    out = np.full(len(hashes) - length + 1, length, np.uint64)
    for i in range(length):
        out = (out ^ hashes[i : i + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def registers(hashes: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set; the larger of two registers is that of the union."""
    least = np.full(len(MULTIPLIERS), 2**32 - 1, np.uint32)
    upper = (hashes >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(upper), 1024):
        block = upper[start : start + 1024, None] * MULTIPLIERS
        block ^= block >> np.uint32(15)
        block *= np.uint32(0x2C1B3C6D)
        np.minimum(least, block.min(axis=0), out=least)
    variate = -np.log1p(-(least + 0.5) / 2**32)
    # The offset keeps registers of tiny sets, whose variates exceed 1, above 0.
    return np.clip(np.floor(5_000 - np.log(variate) / np.log(BASE)), 0, HIGHEST).astype("<u2")


def similarity_estimate(greater: np.ndarray, less: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity, given how many registers are greater or less.

    ``share`` is the first set's part of both sizes together.
    """
    equal = len(MULTIPLIERS) - greater - less
    best, found = np.full(len(share), -np.inf), np.zeros(len(share))
    scale = (BASE - 1) / BASE
    for similarity in np.linspace(0, 1, 101):
        first = np.clip(share - (1 - share) * similarity, 1e-9, 1)
        second = np.clip(1 - share - share * similarity, 1e-9, 1)
        p, q = -np.log1p(-first * scale) / np.log(BASE), -np.log1p(-second * scale) / np.log(BASE)
        score = greater * np.log(p) + less * np.log(q) + equal * np.log(np.clip(1 - p - q, 1e-9, 1))
        found = np.where(score > best, similarity, found)
        best = np.maximum(score, best)
    return found


def sketcher(words: int) -> Callable[[Column], Column]:
    """A column function from text to size, set key, registers and band keys."""
    kind = pa.struct([("size", pa.int64()), ("set_key", pa.binary()), ("registers", pa.binary())])

    @F.arrow_udf("size long, set_key binary, registers binary")
    def sketch(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            rows = []
            for text in batch:
                hashes = shingles(text.as_py(), words)
                rows.append((len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), registers(hashes).tobytes() if len(hashes) else None))
            yield pa.array([dict(zip(("size", "set_key", "registers"), row)) for row in rows], kind)

    return sketch


@F.arrow_udf(DoubleType())
def estimate(sizes: pa.Array, others: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    x, y = (np.frombuffer(b"".join(c.to_pylist()), "<u2").reshape(len(c), -1).astype(np.int32) for c in (first, second))
    n, m = sizes.to_numpy(), others.to_numpy()
    return pa.array(similarity_estimate((x > y).sum(axis=1), (x < y).sum(axis=1), n / (n + m)))


def compare_blocks(percent: int, words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between the asking and the other members of each block.

    Rows come sorted by block, those that ask first.  Their shingles are indexed;
    each row then counts what it shares with all of them at once.  Of the links
    between two components, a block gives one.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, asking, sets, index, joined = None, [], [], None, set()
        links: list[tuple[int, int]] = []
        for batch in batches:
            for block, asks, key, component, text in zip(*(batch.column(i).to_pylist() for i in range(4)), batch.column(4)):
                hashes = shingles(text.as_py(), words)
                if block != at:
                    at, asking, sets, index, joined = block, [], [], None, set()
                if asks:
                    asking.append((key, component))
                    sets.append(hashes)
                    continue
                if index is None:
                    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
                    terms = np.concatenate(sets) if sets else np.empty(0, np.uint64)
                    order = np.argsort(terms, kind="stable")
                    index, owners, sizes = terms[order], owners[order], np.array([len(s) for s in sets])
                    sides = np.array([c for _, c in asking], np.int64)
                low, high = np.searchsorted(index, hashes), np.searchsorted(index, hashes, "right")
                if len(sets) == 1:
                    shared = np.array([(high > low).sum()])
                else:
                    counts = high - low
                    places = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
                    shared = np.bincount(owners[places], minlength=len(sets))
                linked = 100 * shared >= percent * (sizes + len(hashes) - shared)
                places = np.flatnonzero(linked & (sides != component))
                for i in places[np.unique(sides[places], return_index=True)[1]]:
                    asker, side = asking[i]
                    if (side, component) not in joined:
                        joined.add((side, component))
                        links.append((asker, key))
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], names=["a", "b"])
                links = []

    return compare


def links_within(groups: DataFrame, texts: DataFrame, percent: int, words: int) -> DataFrame:
    """Links on full sets, within groups, between ids that ask and all others.

    ``groups`` has the columns ``group``, ``id``, ``component``, ``asks`` and
    ``size``.  Ids of one component need no link.  Both sides of a large group are
    dealt out in blocks of bounded size.
    """
    volume = groups.groupBy("group").agg(
        *(F.expr(f"cast(ceil(sum(if({side}, size, 0)) / {BLOCK_SHINGLES}) as int)").alias(name) for side, name in (("asks", "ask_blocks"), ("not asks", "blocks")))
    )
    dealt = groups.join(volume, "group").select(
        "id", "component", "asks", "group",
        F.expr("pmod(xxhash64(id), if(asks, ask_blocks, blocks))").alias("own"),
        F.explode(F.expr("sequence(0, if(asks, blocks, ask_blocks) - 1)")).alias("other"),
    )
    block = F.when(F.col("asks"), F.struct("group", F.col("own").cast("long"), F.col("other").cast("long"))).otherwise(
        F.struct("group", F.col("other").cast("long"), F.col("own").cast("long"))
    )
    rows = dealt.select(F.xxhash64(block).alias("block"), "asks", "id", "component").join(texts, "id").select("block", "asks", "id", "component", "text")
    sorted_rows = rows.repartition("block").sortWithinPartitions("block", F.desc("asks"))
    return sorted_rows.mapInArrow(compare_blocks(percent, words), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its key, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if the shingles that both have are at least
    ``percent`` of the shingles that either has.  ``component_id`` is the
    smallest key reachable by links; that document stays.
    """
    documents = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).filter("id is not null")
    sketched = saved(documents.select("id", sketcher(words)(F.col("text")).alias("s")).select("id", "s.*"), "sketches")
    classes = saved(sketched.filter("size > 0").groupBy("set_key").agg(F.min("id").alias("rep")), "classes")
    members = sketched.join(classes.select(F.col("rep").alias("id")).distinct(), "id", "left_semi").dropDuplicates(["id"])
    sets = saved(members.select("id", "size", "registers"), "sets")

    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.substring(F.col("registers"), i * 2 * ROWS + 1, F.lit(2 * ROWS))))
    banded = sets.select("id", F.explode(bands).alias("band"))
    hubs = banded.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("n")).filter("n > 1").select("band", "hub")
    pairs = banded.join(hubs, "band").filter("id <> hub").select("id", "hub").distinct()
    hub_sets = sets.select(F.col("id").alias("hub"), F.col("size").alias("hub_size"), F.col("registers").alias("hub_registers"))
    compared = pairs.join(sets, "id").join(hub_sets, "hub")
    near = saved(
        compared.select("id", "hub", "size", "hub_size", estimate("size", "hub_size", "registers", "hub_registers").alias("estimate")).filter(F.col("estimate") >= NEARBY), "near"
    )

    texts = documents.dropDuplicates(["id"])
    best = near.filter(F.col("estimate") >= LIKELY).groupBy("id").agg(F.max_by(F.struct("hub", "size", "hub_size"), F.struct("estimate", -F.col("hub"))).alias("b"))
    best = best.select("id", "b.*")
    to_hubs = best.select(F.col("hub").alias("group"), "id", F.lit(False).alias("asks"), "size").unionByName(
        best.select(F.col("hub").alias("group"), F.col("hub").alias("id"), F.lit(True).alias("asks"), F.col("hub_size").alias("size")).distinct()
    )
    links = saved(links_within(to_hubs.withColumn("component", F.col("id")), texts, percent, words), "links")
    found = components(links)
    more = saved(links_within(unsettled(near, found, sets), texts, percent, words), "links")
    found = components(links.unionByName(more))

    labelled = classes.join(found.withColumnRenamed("id", "rep"), "rep", "left").select("set_key", F.coalesce("component", "rep").alias("component"))
    out = sketched.join(labelled, "set_key", "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias(key), F.col("size").alias("n_shingles"), component.alias("component_id"), (F.col("id") == component).alias("kept"))


def unsettled(near: DataFrame, found: DataFrame, sets: DataFrame) -> DataFrame:
    """Groups for another comparison: components with the ids near them but not in them.

    An id always enters its hub's component, where it meets the other ids near that
    hub.  A hub also enters the id's component if its own is the smaller one.  In each
    group all ask but those of the component with the most shingles there, so every
    two ids of different components are compared.
    """
    counted = found.join(found.groupBy("component").agg(F.count("*").alias("members")), "component")
    sides = near.select("id", "hub", "size", "hub_size")
    for side in ("id", "hub"):
        label = counted.select(F.col("id").alias(side), F.col("component").alias(f"{side}_component"), F.col("members").alias(f"{side}_members"))
        sides = sides.join(label, side, "left").withColumns(
            {f"{side}_component": F.coalesce(f"{side}_component", side), f"{side}_members": F.coalesce(f"{side}_members", F.lit(1))}
        )
    apart = sides.filter("id_component <> hub_component")
    id_enters = F.struct(F.col("hub_component").alias("group"), "id", "size", F.col("id_component").alias("component"))
    hub_enters = F.struct(F.col("id_component").alias("group"), F.col("hub").alias("id"), F.col("hub_size").alias("size"), F.col("hub_component").alias("component"))
    hub_smaller = F.expr("struct(hub_members, -hub_component) < struct(id_members, -id_component)")
    entering = apart.select(F.explode(F.when(hub_smaller, F.array(id_enters, hub_enters)).otherwise(F.array(id_enters))).alias("e"))
    entering = saved(entering.select("e.*").distinct(), "entering")
    groups = entering.select("group").distinct()
    alone = groups.join(found, groups.group == found.component, "left_anti").select("group", F.col("group").alias("id"))
    within = found.join(groups, found.component == groups.group).select("group", "id").unionByName(alone)
    rows = within.join(sets.select("id", "size"), "id").select("group", "id", "size", F.col("group").alias("component")).unionByName(entering)
    volumes = rows.groupBy("group", "component").agg(F.sum("size").alias("volume"))
    answering = volumes.groupBy("group").agg(F.max_by("component", F.struct("volume", "component")).alias("answering"))
    sided = rows.join(answering, "group").withColumn("asks", F.explode(F.when(F.col("component") == F.col("answering"), F.array(F.lit(False))).otherwise(F.array(F.lit(True), F.lit(False)))))
    return sided.drop("answering")
