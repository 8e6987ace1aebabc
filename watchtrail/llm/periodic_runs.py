"""Stretches of words that repeat with a period, found by minimizers at several scales.

Words are parted by ASCII white space.  A run is a stretch in which words one
period apart are equal, that holds at least ``LEAST_PERIODS`` periods and
``LEAST_WORDS`` words, and that no neighbouring word extends.  Its period is the
smallest that it has.

*   Short periods are found by comparing a text with itself at each lag.
*   For longer ones, each scale covers periods from ``a`` to ``1.5 * a``.  Every
    window of word sequences as long as the longest of these periods selects the
    one with the smallest hash.  Inside a run, windows one period apart select the
    same sequence, and nothing between them is equal to it.  So neighbours among
    equal selections give the period, and the run follows by extending them.

Work and memory grow with a text's length times the number of scales, the
logarithm of its length.

Defined results: a null or empty text has no words and no runs.  Repeated rows are
handled alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

LEAST_WORDS, LEAST_PERIODS = 24, 3
SHORT = 12  # periods below it are found by direct comparison
WORDS_AT_ONCE = 50_000  # short texts are searched together, up to about so many words

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = pa.struct([("runs", pa.list_(RUN)), ("collapsed", pa.binary())])


def mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of two hashes in this order."""
    out = (first * np.uint64(0x9E3779B97F4A7C15)) ^ second
    out ^= out >> np.uint64(31)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(29))


def matching_stretches(words: np.ndarray, lag: int) -> list[tuple[int, int]]:
    """Starts and ends of the stretches in which words ``lag`` apart are equal."""
    same = np.zeros(len(words) - lag + 2, bool)
    np.equal(words[lag:], words[:-lag], out=same[1:-1])
    edges = np.flatnonzero(same[1:] != same[:-1])
    return [(int(start), int(end) + lag) for start, end in zip(edges[::2], edges[1::2]) if end - start >= max(LEAST_WORDS - lag, 2 * lag)]


def steps_equal(words: np.ndarray, first: int, second: int, step: int) -> int:
    """How many words from two places on are equal, going by ``step`` (1 or -1)."""
    room = len(words) - second if step > 0 else first + 1
    done, block = 0, 64
    while done < room:
        size = min(block, room - done)
        if step > 0:
            differ = words[first + done : first + done + size] != words[second + done : second + done + size]
        else:
            differ = (words[first - done - size + 1 : first - done + 1] != words[second - done - size + 1 : second - done + 1])[::-1]
        at = int(differ.argmax())
        if differ[at]:
            return done + at
        done, block = done + size, 2 * block
    return done


def seeds(hashes: np.ndarray, window: int, low: int, high: int) -> list[tuple[int, int]]:
    """``(lag, place)`` of neighbours among equal minimizers that lie ``low`` to ``high - 1`` apart."""
    places = np.arange(len(hashes), dtype=np.uint64)
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | places
    span = 1
    while span < window:
        step = min(span, window - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    chosen = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    chosen = chosen[np.concatenate(([True], chosen[1:] != chosen[:-1]))]
    order = np.argsort(hashes[chosen], kind="stable")
    chosen = chosen[order]
    lags = np.diff(chosen)
    fits = (lags >= low) & (lags < high) & (hashes[chosen[1:]] == hashes[chosen[:-1]])
    return sorted(zip(lags[fits].tolist(), chosen[:-1][fits].tolist()))


def runs_of(words: np.ndarray, longest_text: int | None = None) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs, given a number for each word.

    Several texts may follow each other if a number of its own parts them, since no
    run holds a word that occurs once.  No text is longer than ``longest_text`` then.
    """
    found: dict[tuple[int, int], int] = {}
    longest_text = longest_text or len(words)

    def add(start: int, end: int, period: int) -> None:
        if end - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
            found[start, end] = min(period, found.get((start, end), period))

    for lag in range(1, min(SHORT, longest_text // LEAST_PERIODS + 1)):
        for start, end in matching_stretches(words, lag):
            add(start, end, lag)

    # Hashes of all sequences of ``length`` words, a power of two that grows with the scale.
    length, hashes, low = 1, mixed(words.astype(np.uint64), np.uint64(1)), SHORT
    while LEAST_PERIODS * low <= longest_text:
        high = low + low // 2
        longest = high - 1
        while 2 * length <= longest:
            hashes = mixed(hashes[:-length], hashes[length:])
            length *= 2
        rest = longest - length
        sequences = mixed(hashes[: len(hashes) - rest], hashes[rest:])
        known = (0, 0, 0)
        for lag, place in seeds(sequences, 2 * low - longest + 1, low, high):
            if known[0] == lag and place < known[2] - lag:
                continue  # within the stretch found last
            start = place - steps_equal(words, place - 1, place + lag - 1, -1) if place else 0
            known = (lag, start, place + lag + steps_equal(words, place, place + lag, 1))
            add(known[1], known[2], lag)
        low = high
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without what each run holds after its first period, joined by a space."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def runs_of_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, searched for together."""
    numbers: dict[bytes, int] = {}
    joined: list[int] = []
    starts = []
    for at, words in enumerate(texts):
        starts.append(len(joined))
        joined += [numbers.setdefault(word, len(numbers)) for word in words]
        joined.append(-1 - at)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    runs = runs_of(np.array(joined, np.int64), max(map(len, texts)))
    for (start, length, period), at in zip(runs, np.searchsorted(starts, [run[0] for run in runs], "right") - 1):
        found[at].append((start - starts[at], length, period))
    return found


@F.arrow_udf(from_arrow_type(FOUND))
def _periodic_runs(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        rows: list[dict[str, object]] = []
        waiting: list[list[bytes]] = []
        size = 0
        for at, text in enumerate(batch, start=1):
            waiting.append((text.as_py() or b"").split())
            size += len(waiting[-1])
            if size >= WORDS_AT_ONCE or at == len(batch):
                for words, runs in zip(waiting, runs_of_texts(waiting)):
                    rows.append({"runs": [dict(zip(("start", "length", "period"), run)) for run in runs], "collapsed": collapsed(words, runs)})
                waiting, size = [], 0
        yield pa.array(rows, FOUND)


def periodic_runs(text: Column) -> Column:
    """``runs`` (start, length and period in words) of a text, and the text with each run cut to one period."""
    found = _periodic_runs(text.cast("binary"))
    return F.struct(found["runs"].alias("runs"), found["collapsed"].cast("string").alias("collapsed"))


# The run that repeats most often comes first; ties go to the earlier, then the shorter period.
MOST_PERIODS = """
    get(array_sort(runs, (x, y) -> cast(case
          when x.length * y.period <> y.length * x.period then sign(y.length * x.period - x.length * y.period)
          when x.start <> y.start then sign(x.start - y.start)
          else sign(x.period - y.period) end as int)), 0)"""


def run_digests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its key, the number of runs, the run with most periods, and digests of runs and collapsed text."""
    found = docs.select(F.col(key), _periodic_runs(F.col(text).cast("binary")).alias("found")).select(key, "found.*")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("top", F.expr(MOST_PERIODS)).select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        F.col("top.start").alias("start"),
        F.col("top.length").alias("length"),
        F.col("top.period").alias("period"),
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
