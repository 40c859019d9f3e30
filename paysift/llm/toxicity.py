"""Toxicity scores by logistic regression over hashed words, word pairs and skip-grams.

The model is trained with FTRL-proximal: every coordinate has its own
learning rate, and the L1 term keeps weights at zero until their evidence is
strong.  What remains is a short list of (feature, weight) pairs, at most
``FEATURES`` of them, which is broadcast to score the whole corpus in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.words import letter_words

#: Hash space of the features, a power of two; also the bound on what is broadcast.
FEATURES = 1 << 20
#: Gaps between the two words of a pair: neighbours, and skip-grams over one and two words.
GAPS = (1, 2, 3)
#: Weight of the always-present feature, the last of the hash space.
BIAS = FEATURES - 1


def features(text: bytes | None) -> np.ndarray:
    """Distinct hashed features of a whole text, sorted; a text without words has only the bias."""
    words = np.fromiter(map(crc32, letter_words(text)), np.uint32).astype(np.uint64)
    pairs = ((words[:-gap] * np.uint64(2654435761) + words[gap:] * np.uint64(2 * gap + 1)) >> np.uint64(7) for gap in GAPS)
    found = [words, *pairs]
    return np.unique(np.append(np.concatenate(found) % np.uint64(BIAS), np.uint64(BIAS))).astype(np.int32)


@dataclass(frozen=True)
class Ftrl:
    """Settings of the FTRL-proximal updates."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 20.0
    l2: float = 0.0
    epochs: int = 6
    #: Features in fewer rows than this are left out: their evidence stays below ``l1``.
    min_rows: int = 4

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Weights of coordinates from their accumulated gradients; small evidence gives exactly zero."""
        kept = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -kept / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def fit(self, rows: list[np.ndarray], labels: list[int]) -> np.ndarray:
        """Weights learned from the rows in turn, both classes counting alike."""
        z, n = np.zeros(FEATURES), np.zeros(FEATURES)
        if rows:
            common = np.bincount(np.concatenate(rows), minlength=FEATURES) >= self.min_rows
            rows = [row[common[row]] for row in rows]
        positive = max(1, sum(labels))
        importance = {1: len(labels) / (2 * positive), 0: len(labels) / (2 * max(1, len(labels) - positive))}
        for _ in range(self.epochs):
            for row, label in zip(rows, labels):
                w = self.weights(z[row], n[row])
                gradient = importance[label] * (sigmoid(w.sum()) - label)
                squares = n[row] + gradient * gradient
                z[row] += gradient - (np.sqrt(squares) - np.sqrt(n[row])) / self.alpha * w
                n[row] = squares
        return self.weights(z, n)


def sigmoid(margin: float) -> float:
    """Logistic function, safe for large margins."""
    return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 12_000,
    settings: Ftrl = Ftrl(),
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> np.ndarray:
    """Weights of all features, learned from at most ``max_rows`` labelled documents.

    The rows are those whose ids have the smallest hashes, so the sample does
    not depend on how the tables are laid out.  Rows without an id, a label or
    a document are not used; without any, all weights are zero and every text
    scores one half.
    """
    chosen = (
        labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label"))
        .where("doc_id is not null and label in (0, 1)")
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    sample = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t.as_py()).tobytes() for t in batch.column(2)]
            columns = [*batch.columns[:2], pa.array(rows, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "label", "row"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, marks = [], []
        for batch in batches:
            rows += [np.frombuffer(r.as_py(), np.int32) for r in batch.column(2)]
            marks += batch.column(1).to_pylist()
        weights = settings.fit(rows, marks)
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], ["feature", "weight"])

    one_task = sample.mapInArrow(hashed, "doc_id long, label int, row binary").repartition(1)
    ordered = one_task.sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "row")
    learned = ordered.mapInArrow(fit, "feature long, weight double").toPandas()
    weights = np.zeros(FEATURES)
    weights[learned["feature"].to_numpy(np.int64)] = learned["weight"].to_numpy()
    return weights


def score_toxicity(docs: DataFrame, weights: np.ndarray, text: str = "text", score: str = "toxicity") -> DataFrame:
    """``docs`` with a toxicity score from 0 to 1 per row, over the whole text.

    Missing and empty texts get the score of a text without any features.
    An existing column named like the score is replaced.
    """
    used = np.flatnonzero(weights)
    compact = docs.sparkSession.sparkContext.broadcast((used.astype(np.int32), weights[used].astype(np.float32)))

    @F.pandas_udf("double")
    def scored(texts):
        places, values = compact.value
        full = np.zeros(FEATURES, np.float32)
        full[places] = values
        return texts.map(lambda t: sigmoid(full[features(t)].sum(dtype=np.float64)), na_action=None)

    return docs.withColumn(score, scored(F.col(text).cast("binary")))
