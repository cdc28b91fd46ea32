"""Quality classifier: a factorisation machine over hashed words and text statistics.

Every word falls in one of ``BUCKETS`` buckets; a bucket's value is the damped
count of its words, scaled to unit length over the text. Statistics of the
text's structure (white space, digits, capitals, punctuation, symbols, repeated
words, word and line lengths) and its length join them as further features. The
machine adds to a linear score all pairwise interactions through vectors of
``RANK`` numbers, in linear time: half of the squared sum less the sum of
squares, by dimension.

Training uses at most ``MAX_TRAINING_DOCS`` labelled documents, chosen by the
hash of their id. Null and empty texts are scored like any other, from their
statistics alone. While the labels lack a class, every score is the share of
good labels (0.5 without labels).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.common import columns_of, fold, read_table, texts, word_hashes

BUCKETS = 1 << 14
RANK = 8
MAX_TRAINING_DOCS = 16_000
EPOCHS = 6
BATCH = 200
RATE = 0.05
DECAY = 1e-5
SEED = 11
GOOD_SCORE = 0.7

_CLASSES = [str.isspace, str.isdigit, str.isupper, lambda c: c in ".,;:?'\"()-", lambda c: not c.isalnum()]
#: For each byte the first of the classes above that holds it; letters and bytes beyond ASCII come last.
_CLASS_OF = np.array([next((k for k, holds in enumerate(_CLASSES) if i < 128 and holds(chr(i))), len(_CLASSES))
                      for i in range(256)])
N_STATISTICS = len(_CLASSES) + 5


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of one text: its word buckets, then all the statistics."""
    data = (text or "").encode()
    words = word_hashes(data)
    buckets, n = np.unique((words % np.uint64(BUCKETS)).astype(np.uint16), return_counts=True)
    values = 1.0 + np.log(n)
    values /= max(np.sqrt((values ** 2).sum()), 1e-9)
    size, n_words, n_lines = max(len(data), 1), max(len(words), 1), data.count(b"\n") + 1
    classes = np.bincount(_CLASS_OF[np.frombuffer(data, np.uint8)], minlength=len(_CLASSES) + 1)[:len(_CLASSES)] / size
    statistics = np.concatenate([classes, [
        len(buckets) / n_words, n.max(initial=0) / n_words,
        np.log(size / n_words), np.log(size / n_lines), np.log1p(len(words))]])
    return np.concatenate([buckets, np.arange(BUCKETS, BUCKETS + N_STATISTICS)]), np.concatenate([values, statistics])


def _sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def scaled(self, values: np.ndarray) -> np.ndarray:
        values = values.copy()
        values[-N_STATISTICS:] = np.clip((values[-N_STATISTICS:] - self.mean) / self.spread, -4, 4) / 2
        return values

    def score(self, text: str | None) -> float:
        """Probability of the good class."""
        at, values = features(text)
        values = self.scaled(values)
        parts = self.vectors[at] * values[:, None]
        pairs = 0.5 * (parts.sum(axis=0) ** 2 - (parts ** 2).sum(axis=0)).sum()
        return float(_sigmoid(self.bias + self.weights[at] @ values + pairs))

    @classmethod
    def fit(cls, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> FactorisationMachine:
        """Adaptive gradient descent on the logistic loss; equal rows in equal order give equal models."""
        rng = np.random.default_rng(SEED)
        size = BUCKETS + N_STATISTICS
        model = cls(0.0, np.zeros(size), rng.normal(0, 0.02, (size, RANK)), np.zeros(N_STATISTICS), np.ones(N_STATISTICS))
        share = float(labels.mean()) if len(labels) else 0.5
        if not len(labels) or not 0 < share < 1:
            model.vectors[:] = 0  # the statistics have no weight, so their scale does not matter
            model.bias = float(np.log((share + 1e-9) / (1 - share + 1e-9)))
            return model
        model.bias = float(np.log(share / (1 - share)))
        statistics = np.array([v[-N_STATISTICS:] for _, v in rows])
        model.mean, model.spread = statistics.mean(axis=0), statistics.std(axis=0) + 1e-6
        rows = [(at, model.scaled(values)) for at, values in rows]
        seen = np.full((size, RANK + 1), 1e-6)
        seen_bias = 1e-6
        for _ in range(EPOCHS):
            order = rng.permutation(len(rows))
            for start in range(0, len(order), BATCH):
                batch = order[start:start + BATCH]
                at = np.concatenate([rows[i][0] for i in batch])
                x = np.concatenate([rows[i][1] for i in batch])
                lengths = np.array([len(rows[i][0]) for i in batch])
                first = np.cumsum(lengths) - lengths
                parts = model.vectors[at] * x[:, None]
                sums = np.add.reduceat(parts, first)
                pairs = 0.5 * (sums ** 2 - np.add.reduceat(parts ** 2, first)).sum(axis=1)
                guess = _sigmoid(model.bias + np.add.reduceat(model.weights[at] * x, first) + pairs)
                error = (guess - labels[batch]) / len(batch)
                each = np.repeat(error, lengths) * x
                used, where = np.unique(at, return_inverse=True)
                slopes = np.column_stack([each, each[:, None] * (np.repeat(sums, lengths, axis=0) - parts)])
                slope = np.column_stack([np.bincount(where, column) for column in slopes.T])
                slope += DECAY * np.column_stack([model.weights[used], model.vectors[used]])
                seen[used] += slope ** 2
                step = RATE * slope / np.sqrt(seen[used])
                model.weights[used] -= step[:, 0]
                model.vectors[used] -= step[:, 1:]
                seen_bias += error.sum() ** 2
                model.bias -= RATE * error.sum() / np.sqrt(seen_bias)
        return model


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
          max_docs: int = MAX_TRAINING_DOCS) -> FactorisationMachine:
    """Fit the machine on up to ``max_docs`` labelled documents; their features, not their texts, come to the driver."""
    chosen = (labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label")).dropna()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_docs))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, y, *features(t)) for i, y, t in columns_of(batch, "doc_id", "label", "text")]
            if rows:
                ids, ys, at, values = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(ys, pa.int32()),
                     pa.array([a.astype("<i4").tobytes() for a in at], pa.binary()),
                     pa.array([v.astype("<f4").tobytes() for v in values], pa.binary())],
                    ["doc_id", "label", "at", "x"])

    rows = (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
            .join(F.broadcast(chosen), "doc_id")  # at most max_docs rows
            .select("doc_id", "label", "text")
            .mapInArrow(extract, "doc_id long, label int, at binary, x binary").toArrow().sort_by("doc_id"))
    pairs = [(np.frombuffer(a, "<i4").astype(np.int64), np.frombuffer(x, "<f4").astype(float))
             for a, x in zip(rows["at"].to_pylist(), rows["x"].to_pylist())]
    return FactorisationMachine.fit(pairs, rows["label"].to_numpy().astype(float))


def quality_score(text: Column, model: FactorisationMachine) -> Column:
    """Probability that a text is of the good class."""

    @F.arrow_udf("double")
    def score(values: pa.Array) -> pa.Array:
        return pa.array([model.score(t) for t in texts(values)], pa.float64())

    return score(text)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, with labels learned outside the held-out fold."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = fold(F.col("doc_id")) == 2
    model = train(docs, labels.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int")))
