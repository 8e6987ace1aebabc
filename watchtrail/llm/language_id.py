"""Language identification by string kernels.

Two texts are as similar as the byte n-grams of one to three bytes that both
have, whatever their number (a blended-spectrum presence kernel), divided by the
geometric mean of what each has.  A few landmark texts span the space (Nyström),
and ridge regression, one language against the rest, weighs them.  A batch of
texts is scored by two matrix products: with the landmarks, then the weights.

The model learns from a bounded sample; every whole text gets a language.
Defined results: a text without a letter, or null, is ``und`` with score 0; so is
every text if there is nothing to learn from.  Number signs such as ``½`` are no letters.
Of languages with equal scores, the first in alphabetical order wins.  Repeated rows get
the same language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtrail.llm.learning_rows import learning_sample

GRAMS = 8192
BLOCK = 1 << 20
ROWS_AT_ONCE = 256


def presence(text: str | None) -> np.ndarray:
    """Which hashed n-grams of one to three bytes a lower-cased text has."""
    found = np.zeros(GRAMS, np.float32)
    data = np.frombuffer((text or "").lower().encode(), np.uint8)
    for start in range(0, len(data), BLOCK):
        code = np.zeros(min(BLOCK + 2, len(data) - start), np.uint32)
        piece = data[start : start + BLOCK + 2].astype(np.uint32)
        for n in (1, 2, 3):
            code = code[: len(piece) - n + 1] * np.uint32(256) + piece[n - 1 :]
            if not len(code):
                break
            found[((code + np.uint32(n << 25)) * np.uint32(0x9E3779B1)) >> np.uint32(19)] = 1
    return found


def normalised(rows: np.ndarray) -> np.ndarray:
    """Rows of length 1, so that their products are kernel values."""
    return rows / np.maximum(1, np.sqrt(rows.sum(axis=1, keepdims=True)))


class KernelClassifier:
    """Landmarks and the weights of ridge regression over them."""

    def __init__(self, rows: np.ndarray, languages: list[str], landmarks: int = 192, ridge: float = 0.1):
        self.languages = sorted(set(languages))
        rows = normalised(rows)
        # Landmarks are dealt out over the languages in turn, so that rare ones have some.
        place = {}
        turns = [place.setdefault(language, []).append(i) or len(place[language]) for i, language in enumerate(languages)]
        self.landmarks = rows[np.lexsort((np.arange(len(rows)), turns))[:landmarks]]
        values, vectors = np.linalg.eigh((self.landmarks @ self.landmarks.T).astype(np.float64))
        used = values > 1e-6 * values[-1]
        to_space = vectors[:, used] / np.sqrt(values[used])
        mapped = np.hstack([rows @ self.landmarks.T @ to_space, np.ones((len(rows), 1))])
        targets = np.array([[1.0 if a == b else -1.0 for b in self.languages] for a in languages])
        # Each language weighs alike in the squared error.
        weight = np.array([1 / languages.count(a) for a in languages])[:, None] * len(rows) / len(self.languages)
        solved = np.linalg.solve(mapped.T @ (weight * mapped) + ridge * np.eye(mapped.shape[1]), mapped.T @ (weight * targets))
        self.weights, self.offsets = (to_space @ solved[:-1]).astype(np.float32), solved[-1]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return normalised(rows) @ self.landmarks.T @ self.weights + self.offsets


def fitted(docs: DataFrame, rows: int = 2000, key: str = "doc_id", text: str = "text", label: str = "lang") -> KernelClassifier | None:
    """A classifier that has learned from at most ``rows`` documents with a language."""

    @F.arrow_udf("binary")
    def packed(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([np.packbits(presence(x.as_py()).astype(bool)).tobytes() for x in batch], pa.binary())

    sample = learning_sample(docs.select(key, text), docs.select(key, label), rows, key, label).filter(F.col(text).rlike(r"\p{L}"))
    learned = sample.select(F.col(key).alias("id"), "label", packed(F.col(text)).alias("grams")).toArrow().sort_by("id").to_pylist()
    if not learned:
        return None
    grams = np.unpackbits(np.frombuffer(b"".join(r["grams"] for r in learned), np.uint8)).reshape(len(learned), GRAMS)
    return KernelClassifier(grams.astype(np.float32), [r["label"] for r in learned])


def identifier(docs: DataFrame, classifier: KernelClassifier | None) -> Callable[[Column], Column]:
    """A column function from text to ``language`` and ``score``, from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    @F.arrow_udf("language string, score double")
    def identify(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, kind = shared.value, pa.struct([("language", pa.string()), ("score", pa.float64())])
        for batch in texts:
            out = []
            for start in range(0, len(batch), ROWS_AT_ONCE):
                some = batch[start : start + ROWS_AT_ONCE].to_pylist()
                known = [i for i, x in enumerate(some) if model and any(map(str.isalpha, x or ""))]
                rows = [{"language": "und", "score": 0.0} for _ in some]
                if known:
                    scores = model.scores(np.stack([presence(some[i]) for i in known]))
                    for i, row in zip(known, scores):
                        best = int(row.argmax())
                        rows[i] = {"language": model.languages[best], "score": float(np.clip((row[best] + 1) / 2, 0, 1))}
                out += rows
            yield pa.array(out, kind)

    return identify
