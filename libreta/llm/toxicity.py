"""Toxicity scores from a small convolutional text classifier.

Words (runs of letters and digits, A-Z lower-cased) are hashed into an embedding table.
Filters of several widths slide over the whole text; each filter keeps its largest
response, so one insult counts the same in a short and in a very long text. A logistic
layer turns the pooled responses into a score from 0 to 1. All labelled texts are learned
from: parts of them are trained on side by side, from the same weights, which are then
averaged. The first embedding dimension starts from the words' log-odds in all these texts.

Besides the score, each language gets a decision threshold, set on labelled texts that the
weights were not trained on. Languages with few toxic examples use the common threshold.

Defined cases: null and empty texts get the score of a text without words; with no
labelled texts of both classes, every score is the share of toxic labels (0.5 without
labels). Output columns replace columns of the same name; other columns and all rows stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libreta.llm.batches import LETTERS, bound_arrow_batches, hash_words, slices
from libreta.llm.labels import add_up, labelled_parts, learn_in_parts

BUCKET_BITS = 17
DIMENSIONS = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
PAD = max(WIDTHS) - 1
LEAST_FOR_THRESHOLD = 20
ROUNDS = 2


@dataclass
class ToxicityModel:
    """Weights of the classifier and the decision threshold of each language."""

    words: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    prior: float
    thresholds: dict[str, float] = field(default_factory=dict)
    threshold: float = 0.5

    def score(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Scores of padded texts, as ``padded_ids`` gives them."""
        if not len(starts):
            return np.zeros(0)
        pooled = np.maximum.reduceat(_responses(self, ids, starts), starts, axis=0)
        return 1 / (1 + np.exp(-(pooled @ self.output + self.prior).astype(np.float64)))


def padded_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word buckets with ``PAD`` zeros after each text, and where each text starts."""
    hashes, firsts = hash_words(texts, LETTERS)
    buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
    buckets[buckets == 0] = 1
    number = np.repeat(np.arange(len(texts)), np.diff(firsts))
    ids = np.zeros(len(buckets) + PAD * len(texts), np.int32)
    ids[np.arange(len(buckets)) + PAD * number] = buckets
    return ids, firsts[:-1] + PAD * np.arange(len(texts))


def _responses(model: ToxicityModel, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Rectified filter responses at each position; 0 where a window would leave its text."""
    x = np.concatenate([model.words[ids], np.zeros((PAD, DIMENSIONS), np.float32)])
    out = np.empty((len(ids), FILTERS * len(WIDTHS)), np.float32)
    for k, (width, weights) in enumerate(zip(WIDTHS, model.filters)):
        part = x[:len(ids)] @ weights[0]
        for j in range(1, width):
            part += x[j:len(ids) + j] @ weights[j]
        out[:, k * FILTERS:(k + 1) * FILTERS] = part
    out += model.biases
    np.maximum(out, 0, out=out)
    ends = np.append(starts[1:], len(ids))
    for j in range(1, PAD + 1):
        out[ends - j] = 0
    return out


def _word_counts(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """In how many texts of each label each word bucket occurs, and the number of these texts."""
    size = 1 << BUCKET_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        seen = np.zeros((size + 1, 2))
        for batch in batches:
            for label, x in zip(batch["label"].to_pylist(), batch["x"]):
                seen[np.unique(np.frombuffer(x.as_buffer(), np.int32)), label] += 1
                seen[size, label] += 1
        return seen

    seen = add_up(rows.where("part >= 0").select("label", "x"), (size + 1, 2), count)
    return seen[:size], seen[size]


def _initial(seen: np.ndarray, totals: np.ndarray, seed: int = 7) -> ToxicityModel:
    rng = np.random.default_rng(seed)
    share = float(totals[1] / totals.sum()) if totals.any() else 0.5
    odds = np.log((seen[:, 1] + 0.5) / (totals[1] + 1)) - np.log((seen[:, 0] + 0.5) / (totals[0] + 1))
    odds[seen.sum(axis=1) < 2] = 0
    words = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    words[:, 0] = np.clip(odds, -4, 4) / 2
    words[0] = 0
    filters = [rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for weights in filters:
        weights[:, 0, :] += 0.5 / np.sqrt(len(weights))
    size = FILTERS * len(WIDTHS)
    prior = np.log(max(share, 1e-3) / max(1 - share, 1e-3))
    return ToxicityModel(words, filters, np.full(size, -0.1, np.float32),
                         np.full(size, 0.1, np.float32), float(prior))


def _pack(model: ToxicityModel) -> np.ndarray:
    """All trained weights as one grid, the word vectors first."""
    return np.concatenate([model.words, *(x.reshape(-1, DIMENSIONS) for x in (*model.filters, model.biases, model.output)),
                           np.full((1, DIMENSIONS), model.prior, np.float32)])


def _unpack(grid: np.ndarray) -> ToxicityModel:
    size = FILTERS * len(WIDTHS)
    flat, at = grid[1 << BUCKET_BITS:].ravel(), np.cumsum([w * DIMENSIONS * FILTERS for w in WIDTHS] + [size, size])
    *filters, biases, output, prior = np.split(flat, at)
    return ToxicityModel(grid[:1 << BUCKET_BITS], [x.reshape(w, DIMENSIONS, FILTERS) for w, x in zip(WIDTHS, filters)],
                         biases, output, float(prior[0]))


def train(model: ToxicityModel, texts: list[np.ndarray], labels: np.ndarray, epochs: int = 4, batch: int = 32,
          rate: float = 0.05, seed: int = 7) -> ToxicityModel:
    """Improve the network by Adagrad; ``texts`` are padded word buckets, one array a text."""
    rng = np.random.default_rng(seed)
    squares = [np.full_like(x, 1e-2) for x in
               (model.words, *model.filters, model.biases, model.output)]
    prior_square = 1e-2
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for begin in range(0, len(order), batch):
            chosen = order[begin:begin + batch]
            ids = np.concatenate([texts[i] for i in chosen])
            starts = np.cumsum([0, *(len(texts[i]) for i in chosen[:-1])])
            out = _responses(model, ids, starts)
            pooled = np.maximum.reduceat(out, starts, axis=0)
            p = 1 / (1 + np.exp(-(pooled @ model.output + model.prior)))
            error = ((p - labels[chosen]) / len(chosen)).astype(np.float32)
            lengths = np.diff(np.append(starts, len(ids)))
            where, unit = np.nonzero((out == np.repeat(pooled, lengths, axis=0)) & (out > 0))
            text = np.searchsorted(starts, where, "right") - 1
            _, first = np.unique(text * out.shape[1] + unit, return_index=True)
            where, unit, text = where[first], unit[first], text[first]
            back = error[text] * model.output[unit]
            slopes = [np.zeros_like(x) for x in model.filters]
            rows, changes = [], []
            for k, width in enumerate(WIDTHS):
                own = unit // FILTERS == k
                at, f, g = where[own], unit[own] % FILTERS, back[own, None]
                for j in range(width):
                    np.add.at(slopes[k][j].T, f, g * model.words[ids[at + j]])
                    rows.append(ids[at + j])
                    changes.append(g * model.filters[k][j][:, f].T)
            touched, place = np.unique(np.concatenate(rows), return_inverse=True)
            change = np.zeros((len(touched), DIMENSIONS), np.float32)
            np.add.at(change, place, np.concatenate(changes))
            squares[0][touched] += change ** 2
            model.words[touched] -= rate * change / np.sqrt(squares[0][touched])
            model.words[0] = 0
            dense = [*slopes, np.bincount(unit, back, out.shape[1]).astype(np.float32),
                     error @ pooled]
            for value, square, slope in zip((*model.filters, model.biases, model.output),
                                            squares[1:], dense):
                square += slope ** 2
                value -= rate * slope / np.sqrt(square)
            prior_square += float(error.sum()) ** 2
            model.prior -= rate * float(error.sum()) / np.sqrt(prior_square)
    return model


def _best_threshold(values: np.ndarray, counts: np.ndarray) -> float:
    """The threshold with the best F1; of equally good ones, the one nearest to 0.5.

    ``values`` are rising scores, ``counts`` how many texts of each label have them.
    """
    if not counts[:, 1].any():
        return 0.5
    options = np.append((values[1:] + values[:-1]) / 2, 0.5)
    above = np.concatenate([np.cumsum(counts[::-1], axis=0)[::-1], np.zeros((1, 2))])[np.searchsorted(values, options)]
    f1 = np.round(2 * above[:, 1] / np.maximum(above.sum(axis=1) + counts[:, 1].sum(), 1), 6)
    best = options[f1 == f1.max()]
    return float(best[np.argmin(np.abs(best - 0.5))])


def _set_thresholds(model: ToxicityModel, aside: DataFrame) -> None:
    """Set the thresholds from scores, to three places, of texts that were kept from training."""
    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([float(model.score(np.frombuffer(x.as_buffer(), np.int32), np.zeros(1, np.int64))[0])
                            for x in batch], pa.float64())

    found = aside.groupBy("lang", F.round(scores("x"), 3).alias("p")).agg(
        F.count_if(F.col("label") == 0).alias("zeros"), F.count_if(F.col("label") == 1).alias("ones")).toArrow()
    langs, counts = np.array(found["lang"].to_pylist(), object), np.stack([found["zeros"], found["ones"]], axis=1)

    def best(own: np.ndarray) -> float:
        values, place = np.unique(found["p"].to_numpy()[own], return_inverse=True)
        summed = np.zeros((len(values), 2))
        np.add.at(summed, place, counts[own])
        return _best_threshold(values, summed)

    model.threshold = best(np.ones(len(langs), bool))
    for lang in {x for x in langs if x is not None}:
        if counts[langs == lang, 1].sum() >= LEAST_FOR_THRESHOLD:
            model.thresholds[lang] = best(langs == lang)


def fit(documents: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> ToxicityModel:
    """Learn from all labelled texts outside the held-out fold.

    A fifth of them is kept from training and sets the thresholds.
    """
    bound_arrow_batches(documents.sparkSession)

    @F.arrow_udf("binary")
    def buckets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for part in slices(batch):
                ids, starts = padded_ids(part)
                rows += [x.tobytes() for x in np.split(ids, starts[1:])]
            yield pa.array(rows, pa.binary())

    rows = labelled_parts(documents, labels, "toxic", buckets, folds=folds, held_out=held_out)
    seen, totals = _word_counts(rows)
    model = _initial(seen, totals)
    if not totals.all():
        model.output[:] = 0
        return model

    def learn(grid: np.ndarray, part: pa.Table, turn: int) -> np.ndarray:
        texts = [np.frombuffer(x.as_buffer(), np.int32) for x in part["x"]]
        return _pack(train(_unpack(grid), texts, part["label"].to_numpy(), seed=turn))

    model = _unpack(learn_in_parts(rows, _pack(model), ROUNDS, learn))
    _set_thresholds(model, rows.where("part < 0"))
    return model


def score(df: DataFrame, model: ToxicityModel, text: str = "text", lang: str = "lang",
          out: str = "toxicity", decision: str = "is_toxic") -> DataFrame:
    """Add the score of each whole text and the decision by its language's threshold."""
    bound_arrow_batches(df.sparkSession)

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [model.score(*padded_ids(part)) for part in slices(batch)]
            yield pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    limit = F.lit(model.threshold)
    for name, value in sorted(model.thresholds.items()) if lang in df.columns else ():
        limit = F.when(F.col(lang) == name, value).otherwise(limit)
    return df.withColumn(out, scores(F.col(text))).withColumn(decision, F.col(out) >= limit)
