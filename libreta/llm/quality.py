"""Quality scores from random-indexing word vectors and a small neural network.

Random indexing gives each word bucket a fixed, sparse, random signature. A word's vector
is its own signature plus the signatures of the words next to it, summed over the whole
corpus: sums add up across tasks, so Spark aggregates them like any other statistic. Words
are runs of capitals, other letters, digits or symbols, so shouting, tables and symbol
junk have words of their own.

A document is the mean and the spread of its words' vectors. A network of two layers
scores it. All labelled documents are learned from: parts of them are trained on side by
side, from the same weights, which are then averaged, several times over. A temperature
set on documents kept from training makes the scores probabilities.

Defined cases: null and empty texts pool to zeros and get that point's score; without
labels of both classes every score is the share of good labels (0.5 without labels).
The output column replaces a column of the same name; other columns and all rows stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libreta.llm.batches import SCRIPT_RUNS, bound_arrow_batches, hash_words, slices
from libreta.llm.labels import add_up, labelled_parts, learn_in_parts

BUCKET_BITS = 12
DIMENSIONS = 32
NONZERO = 4
UNITS = 32
ROUNDS = 6


def _signatures(seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Where each bucket's signature is not zero, and the signs there."""
    rng = np.random.default_rng(seed)
    places = rng.permuted(np.tile(np.arange(DIMENSIONS), (1 << BUCKET_BITS, 1)), axis=1)
    return places[:, :NONZERO], rng.choice([-1.0, 1.0], (1 << BUCKET_BITS, NONZERO))


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, firsts = hash_words(texts, SCRIPT_RUNS, fold_case=False)
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), firsts


def word_vectors(documents: DataFrame, text: str = "text") -> np.ndarray:
    """The vector of every word bucket, from all neighbouring words of all documents.

    Each task sends one row of sums for each bucket; the result has a fixed size.
    """
    bound_arrow_batches(documents.sparkSession)

    def sums(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        places, signs = _signatures()
        total = np.zeros((1 << BUCKET_BITS) * DIMENSIONS)
        for batch in batches:
            for part in slices(batch.column(0)):
                ids, firsts = _buckets(part)
                near = np.ones(max(len(ids) - 1, 0), bool)
                inner = firsts[(firsts > 0) & (firsts < len(ids))]
                near[inner - 1] = False
                left, right = ids[:-1][near], ids[1:][near]
                for word, other in ((left, right), (right, left)):
                    for k in range(NONZERO):
                        total += np.bincount(word * DIMENSIONS + places[other, k], signs[other, k],
                                             len(total))
        return total.reshape(-1, DIMENSIONS)

    context = add_up(documents.select(text), (1 << BUCKET_BITS, DIMENSIONS), sums)
    places, signs = _signatures()
    vectors = (context / np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-9)).astype(np.float32)
    np.add.at(vectors, (np.arange(len(vectors))[:, None], places), signs / np.sqrt(NONZERO))
    return vectors


def pool(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """Mean and spread of the word vectors of each text, and the logarithm of its length.

    ``table`` holds each bucket's vector and its squares side by side.
    """
    ids, firsts = _buckets(texts)
    counts = np.diff(firsts)
    out = np.zeros((len(texts), 2 * DIMENSIONS + 1), np.float32)
    full = np.flatnonzero(counts)
    if len(full):
        means = np.add.reduceat(table[ids], firsts[full], axis=0) / counts[full, None]
        out[full, :DIMENSIONS] = means[:, :DIMENSIONS]
        out[full, DIMENSIONS:-1] = np.sqrt(np.maximum(
            means[:, DIMENSIONS:] - means[:, :DIMENSIONS] ** 2, 0))
    out[:, -1] = np.log1p(counts) / 10
    return out


@dataclass
class QualityModel:
    """Word vectors, the network's weights and its temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: float
    temperature: float = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        x = np.tanh((pooled - self.centre) / self.scale @ self.hidden + self.hidden_bias)
        return (x @ self.output + self.output_bias).astype(np.float64)

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -500, 500)))


def _features(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(rows["x"].to_pylist()), np.float32).reshape(-1, 2 * DIMENSIONS + 1)


def _moments(rows: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean and deviation of each feature, and the number of documents of each label."""
    size = 2 * DIMENSIONS + 1

    def sums(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((size + 1, 2))
        for batch in batches:
            x = _features(batch).astype(np.float64)
            total[:size] += np.stack([x.sum(axis=0), (x ** 2).sum(axis=0)], axis=1)
            total[size] += np.bincount(batch["label"].to_numpy(), minlength=2)
        return total

    total = add_up(rows.where("part >= 0").select("label", "x"), (size + 1, 2), sums)
    mean, square = (total[:size] / max(total[size].sum(), 1)).T
    return mean, np.sqrt(np.maximum(square - mean ** 2, 0)), total[size]


def train(grid: np.ndarray, x_all: np.ndarray, y_all: np.ndarray, epochs: int = 30, batch: int = 64,
          rate: float = 6e-3, decay: float = 1e-4, seed: int = 5) -> np.ndarray:
    """Improve the two layers by Adam; the grid's last three rows are the hidden biases, the output's
    weights and its bias."""
    rng = np.random.default_rng(seed)
    values = [grid[:-3].astype(np.float64), *grid[-3:-1].astype(np.float64), grid[-1, :1].astype(np.float64)]
    means, squares, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(epochs):
        order = rng.permutation(len(y_all))
        for begin in range(0, len(order), batch):
            chosen = order[begin:begin + batch]
            x = x_all[chosen]
            h = np.tanh(x @ values[0] + values[1])
            p = 1 / (1 + np.exp(-np.clip(h @ values[2] + values[3], -500, 500)))
            error = (p - y_all[chosen]) / len(chosen)
            back = error[:, None] * values[2] * (1 - h ** 2)
            slopes = [x.T @ back + decay * values[0], back.sum(axis=0),
                      h.T @ error + decay * values[2], np.array([error.sum()])]
            step += 1
            for value, mean, square, slope in zip(values, means, squares, slopes):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                value -= rate * mean / (1 - 0.9 ** step) / (
                    np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return np.concatenate([values[0], values[1:3], np.full((1, UNITS), values[3])]).astype(np.float32)


def _temperature(model: QualityModel, aside: DataFrame) -> float:
    """The temperature with the least loss on documents kept from training, by logits to two places."""
    @F.arrow_udf("double")
    def logits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(model.logits(_features({"x": batch})), pa.float64())

    found = aside.groupBy("label", F.round(logits("x"), 2).alias("z")).count().toArrow()
    if not len(found):
        return 1.0
    truth, z, count = (found[n].to_numpy() for n in ("label", "z", "count"))
    options = np.geomspace(0.25, 8, 61)
    return float(options[np.argmin([count @ (np.logaddexp(0, z / t) - truth * z / t) for t in options])])


def _table(vectors: np.ndarray) -> np.ndarray:
    return np.concatenate([vectors, vectors ** 2], axis=1).astype(np.float32)


def fit(documents: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> QualityModel:
    """Word vectors from all documents, and the network from all labelled ones outside the held-out fold."""
    vectors = word_vectors(documents)

    @F.arrow_udf("binary")
    def pooled(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([row.tobytes() for part in slices(batch)
                            for row in pool(part, _table(vectors))], pa.binary())

    rows = labelled_parts(documents, labels, "quality", pooled, folds=folds, held_out=held_out)
    centre, spread, totals = _moments(rows)
    scale = spread + 1e-3
    share = float(totals[1] / totals.sum()) if totals.any() else 0.5
    grid = np.zeros((len(centre) + 3, UNITS), np.float32)
    grid[:-3] = np.random.default_rng(5).normal(0, len(centre) ** -0.5, (len(centre), UNITS))
    grid[-1] = np.log(max(share, 1e-3) / max(1 - share, 1e-3))

    def learn(old: np.ndarray, part: pa.Table, turn: int) -> np.ndarray:
        return train(old, (_features(part) - centre) / scale, part["label"].to_numpy(), seed=turn)

    if totals.all():
        grid = learn_in_parts(rows, grid, ROUNDS, learn)
    model = QualityModel(vectors, centre, scale, grid[:-3], grid[-3], grid[-2], float(grid[-1, 0]))
    if totals.all():
        model.temperature = _temperature(model, rows.where("part < 0"))
    return model


def score(df: DataFrame, model: QualityModel, text: str = "text", out: str = "quality") -> DataFrame:
    """Add the probability that each whole text is of good quality."""
    bound_arrow_batches(df.sparkSession)

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = _table(model.vectors)
        for batch in batches:
            parts = [model.probabilities(pool(part, table)) for part in slices(batch)]
            yield pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return df.withColumn(out, scores(F.col(text)))
