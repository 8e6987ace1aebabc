"""Pack tokenised documents into training sequences of balanced attention cost.

Attention over a document of n tokens costs about ``n + n * n / QUADRATIC_AT``:
a linear part and a quadratic one.  Documents are taken in descending order,
and each goes to the cheapest sequence that still has room for it.  Documents
that no longer fit anywhere are cut to fill the gaps.

Packing works on windows of a partition's documents, so memory is bounded by
the window and the longest document, no data is shuffled, and a lost task is
repeated with the same result.  What a window leaves over moves to the next.
A partition's last tokens go to sequences whose lengths are powers of two, so
no sequence is padded.

Defined results: a null or empty text is a document of the end token alone.
Repeated rows are packed as documents of their own.  A null key stays null.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtrail.llm.byte_bpe import WORDS, Vocabulary, read_vocabulary, tree_encoder

QUADRATIC_AT = 1024
PIECE = pa.schema(
    [("key", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
)


@lru_cache(maxsize=2)
def compiled_tokenizer(content: str) -> tiktoken.Encoding:
    """A compiled tokenizer for a byte-level vocabulary in its JSON form.

    Ids of such a vocabulary are in the order of its merges, so they serve as
    ranks, and texts get the ids that any other reader of the file gives them.
    """
    known = Vocabulary(content)  # not kept, since only rare texts need it later
    ranks = {token: i for i, token in known.token_bytes.items() if i not in known.special.values()}
    return tiktoken.Encoding("corpus", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens=known.special)


def token_ids(content: str, text: str) -> bytes:
    """Ids of a whole text as little-endian unsigned 32-bit integers."""
    try:
        return compiled_tokenizer(content).encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
    except ValueError:  # its pattern gives up on runs of very many spaces
        return next(tree_encoder(content).encode([text]))


def cost(tokens: int) -> float:
    """Relative attention cost of a document of so many tokens."""
    return tokens + tokens * tokens / QUADRATIC_AT


class Piece:
    """A stretch of one document's ids."""

    __slots__ = ("key", "start", "ids", "total")

    def __init__(self, key: int | None, start: int, ids: memoryview, total: int):
        self.key, self.start, self.ids, self.total = key, start, ids, total

    def __len__(self) -> int:
        return len(self.ids) // 4

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        return Piece(self.key, self.start, self.ids[: 4 * tokens], self.total), Piece(self.key, self.start + tokens, self.ids[4 * tokens :], self.total)


def fill(pieces: list[Piece], capacities: list[int]) -> tuple[list[tuple[Piece, int, int]], list[Piece]]:
    """Place pieces in sequences of these capacities, all of which get filled.

    The pieces hold at least as many tokens as the sequences.  Returns placed
    pieces with the number of their sequence and their offset in it, and the rest.
    """
    longest = max(capacities, default=0)
    if not longest:
        return [], pieces
    whole: list[Piece] = []
    for piece in pieces:
        while len(piece) > longest:
            head, piece = piece.cut(longest)
            whole.append(head)
        whole.append(piece)
    size, room, spent = np.array(capacities), np.array(capacities), np.zeros(len(capacities))
    placed: list[tuple[Piece, int, int]] = []

    def put(piece: Piece, at: int) -> None:
        placed.append((piece, at, int(size[at] - room[at])))
        room[at] -= len(piece)
        spent[at] += cost(len(piece))

    unplaced = []
    for piece in sorted(whole, key=len, reverse=True):
        fits = room >= len(piece)
        if fits.any():
            put(piece, int(np.where(fits, spent, np.inf).argmin()))
        else:
            unplaced.append(piece)
    rest = []
    for piece in unplaced:
        while len(piece) and room.any():
            at = int(np.where(room > 0, spent, np.inf).argmin())
            head, piece = piece.cut(min(len(piece), int(room[at])))
            put(head, at)
        if len(piece):
            rest.append(piece)
    return placed, rest


def powers_of_two(tokens: int) -> list[int]:
    """The powers of two that add up to a number, largest first."""
    return [1 << b for b in range(tokens.bit_length() - 1, -1, -1) if tokens >> b & 1]


def pack(docs: DataFrame, path: str, capacity: int = 2048, end_id: int = 1, window: int = 256, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per piece: key, start, length, ids, doc_tokens, sequence_id and offset.

    ``path`` names a vocabulary file of the tokenizers library, ``window`` the
    number of sequences that are filled together.  ``ids`` are little-endian
    unsigned 32-bit integers; ``doc_tokens`` counts the end token too.
    """
    content = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = end_id.to_bytes(4, "little")
        # Partition and order are fixed by the input, so a repeated task numbers alike.
        first = TaskContext.get().partitionId() << 36
        pieces: list[Piece] = []
        waiting = 0

        def packed(capacities: list[int]) -> Iterator[pa.RecordBatch]:
            nonlocal first, pieces, waiting
            placed, pieces = fill(pieces, capacities)
            # A copy lets go of the long documents that rests are cut from.
            pieces = [Piece(p.key, p.start, memoryview(bytes(p.ids)), p.total) for p in pieces]
            waiting -= sum(capacities)
            rows = [(p.key, p.start, len(p), bytes(p.ids), p.total, first + at, offset) for p, at, offset in placed]
            first += len(capacities)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECE)], schema=PIECE)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = memoryview(token_ids(content.value, text.as_py() or "") + end)
                pieces.append(Piece(doc, 0, ids, len(ids) // 4))
                waiting += len(ids) // 4
                while waiting >= window * capacity:
                    yield from packed([capacity] * window)
        yield from packed([capacity] * (waiting // capacity) + powers_of_two(waiting % capacity))

    out = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(
        pack_partition, "key long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
    return out.withColumnRenamed("key", key)
