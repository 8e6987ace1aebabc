"""Exact deduplication with a cuckoo-filter index of live texts.

A text's digest is the SHA-256 of the text after lower-casing A-Z.  An index
holds the digests of the texts that are live so far, with the id that stays and
the number of copies.  When a copy with a larger id arrives, the old entry is
deleted and the new one inserted.

Every task first folds its own rows this way, so that a text with millions of
copies leaves each task as one row.  The partial results are then dealt out by
digest and folded once more by the same code.  There they arrive in the order of their
digests, so that the index passes on what no later row can change, and stays small.

Defined results: a null text counts as empty.  Rows without a key never stay
while a copy has one.  Repeated rows of one key are one document: all stay or
all go.
"""

from __future__ import annotations

import string
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtrail.llm.work_tables import saved

BUCKET = 4
MOST_MOVES = 200
LIVE_AT_ONCE = 500_000
GROUPS = pa.schema([("digest", pa.binary()), ("keep_id", pa.int64()), ("group_size", pa.int64())])


class CuckooIndex:
    """A cuckoo filter whose slots also hold the digests and values they stand for.

    A lookup compares 16-bit fingerprints in two buckets; only a hit reads the
    stored digest, which decides.  A digest that finds no place after many moves
    doubles the table, which is refilled from the stored digests.
    """

    def __init__(self, buckets: int = 256):
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.prints = array("H", bytes(2 * BUCKET * buckets))
        self.stored: list[tuple[bytes, object] | None] = [None] * (BUCKET * buckets)
        self.size = 0

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        """Fingerprint (never 0, which marks a free slot) and both buckets."""
        mark = int.from_bytes(digest[:2], "little") or 1
        first = int.from_bytes(digest[2:10], "little") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995)) & self.mask

    def _slot(self, digest: bytes) -> int:
        mark, first, second = self._places(digest)
        for bucket in (first, second):
            for slot in range(BUCKET * bucket, BUCKET * bucket + BUCKET):
                if self.prints[slot] == mark and self.stored[slot][0] == digest:
                    return slot
        return -1

    def get(self, digest: bytes) -> object | None:
        slot = self._slot(digest)
        return None if slot < 0 else self.stored[slot][1]

    def delete(self, digest: bytes) -> None:
        """Remove a live digest; an unknown one changes nothing."""
        slot = self._slot(digest)
        if slot >= 0:
            self.prints[slot], self.stored[slot] = 0, None
            self.size -= 1

    def insert(self, digest: bytes, value: object) -> None:
        """Add a digest that isn't live."""
        entry: tuple[bytes, object] = (digest, value)
        mark, bucket, second = self._places(digest)
        for at in (bucket, second):
            if self._put(at, mark, entry):
                return
        for move in range(MOST_MOVES):
            slot = BUCKET * bucket + move % BUCKET
            mark, self.prints[slot] = self.prints[slot], mark
            entry, self.stored[slot] = self.stored[slot], entry
            bucket = self._other(bucket, mark)
            if self._put(bucket, mark, entry):
                return
        live = [*self.items(), entry]
        self._clear(2 * (self.mask + 1))
        for key, kept in live:
            self.insert(key, kept)

    def _put(self, bucket: int, mark: int, entry: tuple[bytes, object]) -> bool:
        for slot in range(BUCKET * bucket, BUCKET * bucket + BUCKET):
            if not self.prints[slot]:
                self.prints[slot], self.stored[slot] = mark, entry
                self.size += 1
                return True
        return False

    def items(self) -> Iterator[tuple[bytes, object]]:
        return (entry for entry in self.stored if entry)


def fold_copies(batches: Iterator[pa.RecordBatch], most_live: int = LIVE_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Fold rows of digest, keep_id and group_size to one row for each digest.

    What is live is passed on whenever it grows beyond ``most_live``.  Rows that are
    sorted by digest give one row for each.  Otherwise a digest may give several, which
    a later fold brings together.
    """
    index = CuckooIndex()

    def live() -> Iterator[pa.RecordBatch]:
        rows = [(digest, *value) for digest, value in index.items()]
        for start in range(0, len(rows), 50_000):
            columns = zip(*rows[start : start + 50_000])
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, GROUPS)], schema=GROUPS)

    for batch in batches:
        for digest, key, copies in zip(*(column.to_pylist() for column in batch.columns)):
            known = index.get(digest)
            if known:
                index.delete(digest)
                key = max((k for k in (key, known[0]) if k is not None), default=None)
                copies += known[1]
            index.insert(digest, (key, copies))
        if index.size > most_live:
            latest = index.get(digest)  # its next copy may be in the next batch
            index.delete(digest)
            yield from live()
            index = CuckooIndex()
            index.insert(digest, latest)
    yield from live()


def text_digest(text: Column) -> Column:
    """SHA-256 of a text after lower-casing A-Z, as 32 bytes."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.unhex(F.sha2(lowered.cast("binary"), 256))


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its key, ``keep_id`` (the key that stays), ``group_size``, ``kept`` and ``digest``."""
    digests = saved(docs.select(F.col(key).cast("long").alias("id"), text_digest(F.col(text)).alias("digest")), "text-digests")
    schema = "digest binary, keep_id long, group_size long"
    partial = digests.select("digest", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")).mapInArrow(
        fold_copies, schema
    )
    groups = partial.repartition("digest").sortWithinPartitions("digest").mapInArrow(fold_copies, schema)
    # Most texts have no copy; only the others take part in the join.
    copied = groups.filter("group_size > 1").withColumnRenamed("digest", "copied")
    found = digests.join(copied, F.col("digest") == F.col("copied"), "left")
    keep = F.when(F.col("copied").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(key), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"), F.col("id").eqNullSafe(keep).alias("kept"), "digest"
    )
