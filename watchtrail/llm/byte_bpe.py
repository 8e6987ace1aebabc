"""Byte-level BPE: encode texts to token ids and decode them again.

Words are cut by the vocabulary's published split pattern.  Within a word, a
segment tree holds the merge rank of every adjacent pair of symbols.  Its root
is the leftmost pair of lowest rank; each merge updates three leaves in
logarithmic time, until no pair can be merged.  Even a word of a million
letters is therefore encoded in little more than linear time.

Texts repeat most of their words, so ids are remembered per stretch of text
between single spaces, up to a fixed number of characters per worker.

Defined results: a null text counts as empty and has no ids.  Strings of the
vocabulary's special tokens become their special ids, as in other text tools
that read such a file.  Ids are returned as binary, four bytes each, unsigned
and little-endian.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The split pattern published with the byte-level vocabularies.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# A space before a visible character always starts a new word.
STRETCHES = re.compile(r" (?=\S)")
LOOSE_SPACE = re.compile(r" (?:\s|$)")
BLOCK_CHARS = 1_000_000
REMEMBERED_CHARS = 8_000_000
REMEMBERED_WORDS = 200_000
UNMERGEABLE = 1 << 62
WIDE = 32


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 upwards, in order.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


class Vocabulary:
    """The tokens and merges of a byte-level BPE vocabulary in its JSON form."""

    def __init__(self, content: str):
        data = json.loads(content)
        ids = data["model"]["vocab"]
        characters = byte_characters()
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.byte_ids = [ids[c] for c in characters]
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(data["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[ids[left] << 20 | ids[right]] = rank << 32
            self.merged.append(ids[left + right])
        bytes_of = {c: b for b, c in enumerate(characters)}
        self.token_bytes = {i: bytes(bytes_of[c] for c in token) for token, i in ids.items() if token not in self.special}
        self.words: dict[str, bytes] = {}
        self.token_bytes |= {i: token.encode() for token, i in self.special.items()}

    def merge(self, word: str) -> list[int]:
        """Ids of one word, merged in order of rank, the leftmost first."""
        symbols = [self.byte_ids[b] for b in word.encode()]
        size = len(symbols)
        if size < 2:
            return symbols
        ranks = self.ranks.get
        leaves = [ranks(left << 20 | right, UNMERGEABLE) | i for i, (left, right) in enumerate(zip(symbols, symbols[1:]))]
        leaves.append(UNMERGEABLE)
        # Each level holds the least of every WIDE nodes below.  Short words have one level.
        levels = [leaves]
        while len(levels[-1]) > WIDE:
            below = levels[-1]
            levels.append([min(below[at : at + WIDE]) for at in range(0, len(below), WIDE)])
        top = levels[-1]

        def renew(leaf: int) -> None:
            for below, above in zip(levels, levels[1:]):
                leaf //= WIDE
                least = min(below[leaf * WIDE : leaf * WIDE + WIDE])
                if above[leaf] == least:
                    return
                above[leaf] = least

        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        while (best := min(top)) < UNMERGEABLE:
            i = best & 0xFFFFFFFF
            gone, previous = after[i], before[i]
            symbols[i] = joined = self.merged[best >> 32]
            symbols[gone] = -1
            after[i] = following = after[gone]
            leaves[gone] = leaves[i] = UNMERGEABLE
            if following < size:
                before[following] = i
                leaves[i] = ranks(joined << 20 | symbols[following], UNMERGEABLE) | i
            if previous >= 0:
                leaves[previous] = ranks(symbols[previous] << 20 | joined, UNMERGEABLE) | previous
            if top is not leaves:
                renew(gone)
                renew(i)
                renew(max(previous, 0))
        return [s for s in symbols if s >= 0]

    def encode_stretches(self, stretches: list[str]) -> Iterator[bytes]:
        """Ids of each stretch of text; words are remembered between calls."""
        if len(self.words) > REMEMBERED_WORDS:
            self.words = {}
        words = self.words
        for stretch in stretches:
            found = WORDS.findall(stretch)
            for word in found:
                if word not in words:
                    words[word] = array("I", self.merge(word)).tobytes()
            yield b"".join(map(words.__getitem__, found))

    def decode(self, ids: bytes) -> str:
        """The text of ids given as four bytes each; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


class Encoder:
    """Encodes whole texts, remembering the ids of stretches between spaces.

    ``encode_stretches`` gives the ids of texts that hold no special token.
    """

    def __init__(self, special: dict[str, int], encode_stretches: Callable[[list[str]], Iterable[bytes]]):
        self.special = {t: i.to_bytes(4, "little") for t, i in special.items()}
        self.specials = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.encode_stretches = encode_stretches
        self.known: dict[str | tuple[str], bytes] = {}
        self.known_chars = 0

    def _parts(self, text: str) -> list[str | tuple[str]]:
        """Stretches of a text without special tokens; a tuple has no space before it."""
        parts = STRETCHES.split(text) if LOOSE_SPACE.search(text) else text.split(" ")
        parts[0] = (parts[0],)
        return parts

    def _block(self, texts: list[str]) -> list[bytes]:
        cut = [self._parts(text) for text in texts]
        if self.known_chars > REMEMBERED_CHARS:
            self.known, self.known_chars = {}, 0
        new = list({part for parts in cut for part in parts if part not in self.known})
        stretches = [part[0] if isinstance(part, tuple) else " " + part for part in new]
        for part, stretch, ids in zip(new, stretches, self.encode_stretches(stretches), strict=True):
            self.known[part] = ids
            self.known_chars += len(stretch) + 10
        return [b"".join(map(self.known.__getitem__, parts)) for parts in cut]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text, in order, as little-endian unsigned 32-bit integers."""
        block: list[str] = []
        chars = 0
        for text in texts:
            block.append(text or "")
            chars += len(block[-1])
            if chars >= BLOCK_CHARS:
                yield from self._encode_block(block)
                block, chars = [], 0
        yield from self._encode_block(block)

    def _encode_block(self, texts: list[str]) -> Iterator[bytes]:
        special = [text for text in texts if self.specials.search(text)]
        plain = iter(self._block([text for text in texts if not self.specials.search(text)] if special else texts))
        for text in texts:
            if special and self.specials.search(text):
                found = self.specials.findall(text)
                between = self._block(self.specials.split(text))
                yield b"".join(x for ids, token in zip(between, [*found, None]) for x in (ids, self.special.get(token, b"")))
            else:
                yield next(plain)


@lru_cache(maxsize=2)
def vocabulary(content: str) -> Vocabulary:
    return Vocabulary(content)


@lru_cache(maxsize=2)
def tree_encoder(content: str) -> Encoder:
    known = vocabulary(content)
    return Encoder(known.special, known.encode_stretches)


def read_vocabulary(path: str) -> str:
    """The vocabulary file's text; a few MB, fixed by the vocabulary's size."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoder(spark: SparkSession, path: str) -> Callable[[Column], Column]:
    """A column function from text to token ids."""
    content = spark.sparkContext.broadcast(read_vocabulary(path))

    @F.arrow_udf("binary")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = tree_encoder(content.value)
        for batch in texts:
            yield pa.array(encoder.encode(x.as_py() for x in batch), pa.binary())

    return encode


def decoder(spark: SparkSession, path: str) -> Callable[[Column], Column]:
    """A column function from token ids to text; bytes that are no UTF-8 become U+FFFD."""
    content = spark.sparkContext.broadcast(read_vocabulary(path))

    @F.arrow_udf("string")
    def decode(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        text_of = vocabulary(content.value).decode
        for batch in ids:
            yield pa.array((text_of(x.as_py() or b"") for x in batch), pa.string())

    return decode


def encode_and_decode(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its key, ``token_ids`` of the whole text, and ``decoded`` text.

    One function does both, so a task needs one Python worker and one copy of
    the vocabulary.
    """
    content = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    @F.arrow_udf("struct<token_ids: binary, decoded: string>")
    def code(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, text_of = tree_encoder(content.value), vocabulary(content.value).decode
        for batch in texts:
            ids = list(encoder.encode(x.as_py() for x in batch))
            columns = [pa.array(ids, pa.binary()), pa.array(map(text_of, ids), pa.string())]
            yield pa.StructArray.from_arrays(columns, ["token_ids", "decoded"])

    return docs.select(F.col(key), code(F.col(text)).alias("coded")).select(key, "coded.token_ids", "coded.decoded")
