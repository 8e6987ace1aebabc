"""Quality score by a factorisation machine over words and text structure.

A text gives hashed words, weighted by how often they occur, and structure
statistics (capitals, symbols, repetition, word and line lengths, size), each as
one of a few steps.  The machine scores single features and, through low-rank
factors, all pairs of them.  The sum over pairs equals half the difference of a
squared sum and a sum of squares, so scoring is linear in the features.

The model learns from a bounded sample of labelled documents; everything is
scored.  Defined results: a null text counts as empty, and an empty text has a
score like any other.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtrail.llm.learning_rows import learning_sample

WORDS, STEPS, FACTORS = 4096, 12, 8
SYMBOLS = np.frombuffer(b"#*$%&|<>{}[]\\^~=_+@/", np.uint8)
SAMPLE_ROWS = 6000


def structure(text: bytes, words: list[bytes], repeats: Counter[bytes]) -> list[float]:
    """Structure statistics of a text, each from 0 to 1."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n, size = max(1, len(words)), max(1, len(text))
    lower, upper = int(counts[97:123].sum()), int(counts[65:91].sum())
    lines = text.split(b"\n")
    return [
        upper / max(1, lower + upper),
        min(1.0, int(counts[SYMBOLS].sum()) / n),
        min(1.0, int(counts[ord("!")]) / n),
        min(1.0, int(counts[[ord("."), ord(","), ord(";"), ord("?")]].sum()) / n),
        int(counts[48:58].sum()) / size,
        len(repeats) / n,
        max(repeats.values(), default=0) / n,
        min(1.0, size / n / 24),
        1 - len(set(lines)) / len(lines),
        min(1.0, len(lines) / n),
        min(1.0, np.log2(size) / 20),
    ]


STATISTICS = 11
FEATURES = WORDS + STATISTICS * STEPS


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of a text's features; at most ``FEATURES`` of them."""
    data = (text or "").encode()
    words = data.split()
    repeats = Counter(words)
    hashed = np.fromiter((zlib.crc32(w) % WORDS for w in repeats), np.int64, len(repeats))
    weights = np.bincount(hashed, np.fromiter(repeats.values(), np.float64, len(repeats)), WORDS) if words else np.zeros(WORDS)
    present = np.flatnonzero(weights)
    values = np.sqrt(weights[present] / max(1, len(words)))
    steps = [WORDS + i * STEPS + min(STEPS - 1, int(STEPS * np.sqrt(s))) for i, s in enumerate(structure(data, words, repeats))]
    return np.concatenate([present, steps]).astype(np.int32), np.concatenate([values, np.ones(len(steps))]).astype(np.float32)


class FactorisationMachine:
    """Bias, weights and factors of all features, learned by Adam on the logistic loss."""

    def __init__(self, seed: int = 7):
        self.bias = np.zeros(1)
        self.weights = np.zeros(FEATURES)
        self.factors = np.random.default_rng(seed).normal(0, 0.02, (FEATURES, FACTORS))

    def margin(self, indices: np.ndarray, values: np.ndarray) -> float:
        weighted = self.factors[indices] * values[:, None]
        pairs = (weighted.sum(axis=0) ** 2 - (weighted**2).sum(axis=0)).sum() / 2
        return float(self.bias[0] + self.weights[indices] @ values + pairs)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.margin(*features(text)), -30, 30))))

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, passes: int = 12, batch: int = 64, rate: float = 0.02, decay: float = 1e-4, seed: int = 7) -> FactorisationMachine:
        random, step = np.random.default_rng(seed), 0
        held = [self.bias, self.weights, self.factors]
        means, squares = [np.zeros_like(p) for p in held], [np.zeros_like(p) for p in held]
        # Both labels weigh alike, however rare one is.
        share = labels.mean()
        balance = np.where(labels == 1, 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9))
        for _ in range(passes):
            order = random.permutation(len(rows))
            for start in range(0, len(order), batch):
                some = order[start : start + batch]
                gradients = [np.zeros_like(p) for p in held]
                for i in some:
                    indices, values = rows[i]
                    weighted = self.factors[indices] * values[:, None]
                    total = weighted.sum(axis=0)
                    margin = self.bias[0] + self.weights[indices] @ values + (total**2 - (weighted**2).sum(axis=0)).sum() / 2
                    slope = balance[i] * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[i]) / len(some)
                    gradients[0][0] += slope
                    gradients[1][indices] += slope * values
                    gradients[2][indices] += slope * values[:, None] * (total - weighted)
                step += 1
                for p, g, m, s in zip(held, gradients, means, squares):
                    g += decay * p
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
        return self


def fitted(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, key: str = "doc_id", text: str = "text", label: str = "quality") -> FactorisationMachine:
    """A machine that has learned from at most ``rows`` labelled documents.

    Their features, bounded for each document, are found on the executors.
    Without any labelled document the machine scores everything about a half.
    """

    @F.arrow_udf("indices binary, values binary")
    def found(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("indices", pa.binary()), ("values", pa.binary())])
        for batch in texts:
            pairs = (features(x.as_py()) for x in batch)
            yield pa.array([{"indices": i.tobytes(), "values": v.tobytes()} for i, v in pairs], kind)

    sample = learning_sample(docs.select(key, text), labels.select(key, label), rows, key, label)
    learned = sample.select(F.col(key).alias("id"), F.col("label").cast("double"), found(F.col(text)).alias("f")).select("id", "label", "f.*").toArrow().sort_by("id").to_pylist()
    machine = FactorisationMachine()
    if not learned:
        return machine
    pairs = [(np.frombuffer(r["indices"], np.int32), np.frombuffer(r["values"], np.float32)) for r in learned]
    return machine.fit(pairs, np.array([r["label"] for r in learned]))


def scorer(docs: DataFrame, machine: FactorisationMachine) -> Callable[[Column], Column]:
    """A column function from text to the score, from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([shared.value.score(x.as_py()) for x in batch], pa.float64())

    return score
