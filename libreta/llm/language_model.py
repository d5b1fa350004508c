"""Log-probabilities of texts from a log-bilinear language model.

Words (A-Z lower-cased, runs of anything but ASCII white space) and one end of text are
tokens. The model's classes are the end, the most frequent words, and one class for each group
of other words with the same hashed ending, which tells languages and word forms apart. The
representations of the two classes before a token are combined linearly, and their products
with all classes' vectors give the scores of the next class. Training is by noise-contrastive
estimation in numpy: tasks draw a fixed number of samples from their share of the class trigrams
counted over the whole corpus, and their parameters are averaged after each round. Batched matrix products over all contexts then
give normalised probabilities once, and scoring a text looks them up.

Within a class of other words, a word has the probability (count + 1) / (tokens + words + 1) of
the class, so unseen words have a defined probability. All counts come from all training rows.
Counts of frequent words travel to the tasks: at most ``1 / HEAD_SHARE`` words can hold a share
of ``HEAD_SHARE`` of the tokens each. The other words of a text meet their counts in a join.

Defined cases: null and empty texts are one end of text. Without training rows, all classes are
about equally likely. Output columns replace columns of the same name, and a text column named ``text``
is left out of the result; rows and other columns stay.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from libreta.llm.batches import SPACED, bound_arrow_batches, find_words, hash_spans, slices, text_bytes
from libreta.llm.graphs import stored

CLASSES = 256
TOP_WORDS = 159
ENDINGS = CLASSES - TOP_WORDS - 1
DIMENSIONS = 24
NOISE = 8
SHARDS = 8
HEAD_SHARE = 1e-5


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, the number of each word's ending group, and each text's first word."""
    data, offsets = text_bytes(texts)
    starts, ends, firsts = find_words(data, offsets, SPACED)
    words = hash_spans(data, starts, ends)
    endings = hash_spans(data, np.maximum(starts, ends - 3), ends) % np.uint64(ENDINGS)
    return words.view(np.int64), endings.astype(np.int64), firsts


def word_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """``word, ending, c``: how often each word occurs in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, endings, _ = tokens(batch.column(0))
            unique, first, times = np.unique(words, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(unique), pa.array(endings[first]), pa.array(times, pa.int64())], ["word", "ending", "c"])

    return (documents.select(text).mapInArrow(count, "word long, ending long, c long")
            .groupBy("word", "ending").agg(F.sum("c").alias("c")))


@dataclass
class LanguageModel:
    """Frequent words with their counts and classes, totals, and the network's parameters."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    class_totals: np.ndarray
    train_tokens: int
    distinct: int
    parameters: tuple[np.ndarray, ...] = ()

    def classify(self, words: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class of each word, and its count (-1 if it isn't among the frequent words)."""
        at = np.minimum(np.searchsorted(self.words, words), max(len(self.words) - 1, 0))
        known = self.words[at] == words if len(self.words) else np.zeros(len(words), bool)
        counts = np.where(known, self.counts[at], -1) if len(self.words) else np.full(len(words), -1)
        classes = endings + TOP_WORDS + 1
        if len(self.words):
            top = known & (self.classes[at] > 0)
            classes = np.where(top, self.classes[at], classes)
        return classes, counts

    def sequence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Classes with an end after each text, the two classes before each, counts, and firsts."""
        words, endings, firsts = tokens(texts)
        own, counts = self.classify(words, endings)
        text = np.repeat(np.arange(len(texts)), np.diff(firsts))
        begins = firsts + np.arange(len(texts) + 1)
        classes = np.zeros(begins[-1], np.int64)
        classes[np.arange(len(words)) + text] = own
        near, far = np.roll(classes, 1), np.roll(classes, 2)
        near[begins[:-1]] = far[begins[:-1]] = 0
        second = begins[:-1][np.diff(begins) > 1] + 1
        far[second] = 0
        return classes, far * CLASSES + near, counts, firsts


def initial_parameters(shares: np.ndarray, seed: int = 2) -> tuple[np.ndarray, ...]:
    """Class vectors, one matrix for each context position, target vectors and biases."""
    rng = np.random.default_rng(seed)
    return (rng.normal(0, 0.3, (CLASSES, DIMENSIONS)), np.eye(DIMENSIONS) * 0.5, np.eye(DIMENSIONS),
            rng.normal(0, 0.1, (CLASSES, DIMENSIONS)), np.log(shares))


def contrast(parameters: tuple[np.ndarray, ...], codes: np.ndarray, weights: np.ndarray, shares: np.ndarray,
             steps: int = 200, batch: int = 1024, rate: float = 0.15, seed: int = 0) -> tuple[np.ndarray, ...]:
    """Noise-contrastive training on trigrams, drawn by their counts, by Adagrad."""
    rng = np.random.default_rng(seed)
    vectors, far_map, near_map, targets, biases = (x.copy() for x in parameters)
    squares = [np.full_like(x, 1e-2) for x in parameters]
    chances, noise = np.cumsum(weights) / weights.sum(), np.cumsum(shares)
    for _ in range(steps):
        code = codes[np.searchsorted(chances, rng.random(batch)).clip(0, len(codes) - 1)]
        far, near, word = code // CLASSES ** 2, code // CLASSES % CLASSES, code % CLASSES
        drawn = np.searchsorted(noise, rng.random((batch, NOISE))).clip(0, CLASSES - 1)
        options = np.concatenate([word[:, None], drawn], axis=1)
        context = vectors[far] @ far_map + vectors[near] @ near_map
        scores = np.einsum("bd,bkd->bk", context, targets[options]) + biases[options]
        error = 1 / (1 + np.exp(-(scores - np.log(NOISE * shares[options]))))
        error[:, 0] -= 1
        error /= batch
        back = np.einsum("bk,bkd->bd", error, targets[options])
        slopes = [np.zeros_like(x) for x in parameters]
        np.add.at(slopes[0], far, back @ far_map.T)
        np.add.at(slopes[0], near, back @ near_map.T)
        slopes[1], slopes[2] = vectors[far].T @ back, vectors[near].T @ back
        spread = np.zeros((batch, CLASSES))
        np.add.at(spread, (np.arange(batch)[:, None], options), error)
        slopes[3], slopes[4] = spread.T @ context, spread.sum(0)
        for value, square, slope in zip((vectors, far_map, near_map, targets, biases), squares, slopes):
            square += slope ** 2
            value -= rate * slope / np.sqrt(square)
    return vectors, far_map, near_map, targets, biases


def _pack(parameters: tuple[np.ndarray, ...]) -> bytes:
    return np.concatenate([x.ravel() for x in parameters]).astype(np.float64).tobytes()


def _unpack(raw: bytes) -> tuple[np.ndarray, ...]:
    shapes = [(CLASSES, DIMENSIONS), (DIMENSIONS, DIMENSIONS), (DIMENSIONS, DIMENSIONS), (CLASSES, DIMENSIONS), (CLASSES,)]
    ends = np.cumsum([int(np.prod(s)) for s in shapes])
    return tuple(x.reshape(s) for x, s in zip(np.split(np.frombuffer(raw), ends[:-1]), shapes))


@functools.lru_cache(maxsize=1)
def log_probabilities(raw: bytes) -> np.ndarray:
    """log10 P(class | two classes before) for all contexts, one matrix product a class."""
    vectors, far_map, near_map, targets, biases = (x.astype(np.float32) for x in _unpack(raw))
    far, near = vectors @ far_map @ targets.T, vectors @ near_map @ targets.T + biases
    out = np.empty((CLASSES * CLASSES, CLASSES), np.float32)
    for k in range(CLASSES):
        scores = far[k] + near
        scores -= scores.max(axis=1, keepdims=True)
        out[k * CLASSES:(k + 1) * CLASSES] = scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))
    return out / np.float32(np.log(10))


def fit(training: DataFrame, text: str = "text", rounds: int = 3) -> tuple[LanguageModel, DataFrame]:
    """The model of all training texts, and the stored counts of their words."""
    bound_arrow_batches(training.sparkSession)
    counts = stored(word_counts(training, text))
    total = counts.agg(F.sum("c").alias("n"), F.count("*").alias("v")).first()
    ends = training.count()
    size = (total.n or 0) + ends
    head = (counts.where(F.col("c") >= max(1.0, HEAD_SHARE * size)).orderBy(F.desc("c"), "word").toArrow())
    words, times = head["word"].to_numpy(), head["c"].to_numpy()
    classes = np.where(np.arange(len(words)) < TOP_WORDS, np.arange(len(words)) + 1, 0)
    order = np.argsort(words)
    totals = np.zeros(CLASSES)
    for row in counts.groupBy("ending").agg(F.sum("c").alias("n"), F.count("*").alias("v")).collect():
        totals[row.ending + TOP_WORDS + 1] = row.n + row.v
    top = head.slice(0, TOP_WORDS)
    np.subtract.at(totals, top["ending"].to_numpy() + TOP_WORDS + 1, top["c"].to_numpy() + 1)
    model = LanguageModel(words[order], times[order], classes[order], totals + 1, size,
                          (total.v or 0) + (ends > 0))

    def trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0), 8 << 20):
                own, context, _, _ = model.sequence(part)
                codes, seen = np.unique(context * CLASSES + own, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(seen, pa.int64())], ["code", "c"])

    grams = stored(training.select(text).mapInArrow(trigrams, "code long, c long")
                   .groupBy("code").agg(F.sum("c").alias("c")))
    shares = np.full(CLASSES, 1.0)
    for row in grams.groupBy((F.col("code") % CLASSES).alias("k")).agg(F.sum("c").alias("n")).collect():
        shares[row.k] += row.n
    shares /= shares.sum()
    parameters = initial_parameters(shares)
    for turn in range(rounds):
        start = _pack(parameters)

        def learn(table: pa.Table) -> pa.Table:
            codes, weights = table["code"].to_numpy(), table["c"].to_numpy().astype(np.float64)
            order = np.argsort(codes)
            learnt = contrast(_unpack(start), codes[order], weights[order], shares, seed=turn)
            return pa.table({"weight": [weights.sum()], "learnt": pa.array([_pack(learnt)], pa.binary())})

        parts = grams.groupBy(F.pmod(F.xxhash64("code"), F.lit(SHARDS))).applyInArrow(
            learn, "weight double, learnt binary").collect()
        if parts:
            mass = sum(p.weight for p in parts)
            mean = sum(np.frombuffer(bytes(p.learnt)) * (p.weight / mass) for p in parts)
            parameters = _unpack(mean.tobytes())
    model.parameters = tuple(parameters)
    return model, counts


def score(df: DataFrame, model: LanguageModel, counts: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_tokens, n_known, base_score, score`` of each whole text, in log10.

    ``base_score`` is the text's probability under smoothed word frequencies alone.
    """
    bound_arrow_batches(df.sparkSession)
    raw, totals = _pack(model.parameters), model.class_totals
    ends = model.train_tokens - int(counts.agg(F.coalesce(F.sum("c"), F.lit(0))).first()[0])
    kind = pa.struct([("n", pa.int64()), ("known", pa.int64()), ("logs", pa.float64()), ("model", pa.float64()),
                      ("rare", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<n:bigint,known:bigint,logs:double,model:double,rare:array<bigint>>")
    def parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = log_probabilities(raw)
        for batch in batches:
            done = []
            for part in slices(batch):
                classes, context, times, firsts = model.sequence(part)
                words, _, _ = tokens(part)
                begins = firsts + np.arange(len(part) + 1)
                chance = np.add.reduceat(table[context, classes].astype(np.float64), begins[:-1])
                text_of = np.repeat(np.arange(len(part)), np.diff(firsts))
                own = classes[np.arange(len(words)) + text_of]
                other, seen = own > TOP_WORDS, times >= 0
                logs = np.where(seen, np.log10(np.maximum(times, 0) + 1), 0)
                inner = np.where(other, logs - np.log10(totals[own]), 0)

                def add(values: np.ndarray) -> np.ndarray:
                    return np.bincount(text_of, values, len(part))

                rare, where = words[~seen], text_of[~seen]
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(where, np.arange(len(part) + 1)), pa.int32()), pa.array(rare))
                done.append(pa.StructArray.from_arrays(
                    [pa.array(np.diff(begins)), pa.array(add(seen).astype(np.int64) + (ends > 0)),
                     pa.array(add(logs) + np.log10(ends + 1)), pa.array(chance + add(inner)), lists], fields=list(kind)))
            yield pa.concat_arrays(done) if done else pa.array([], kind)

    rows = stored(df.withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", parts(F.col(text)))
                  .drop("n_tokens", "n_known", "base_score", "score", *([text] if text == "text" else [])))
    rare = rows.select("_row", F.explode("_part.rare").alias("word")).groupBy("_row", "word").agg(F.count("*").alias("times"))
    found = (rare.join(counts.select("word", "c"), "word").groupBy("_row").agg(
        F.sum("times").alias("_known"), F.sum(F.col("times") * F.log10(F.col("c") + 1)).alias("_logs")))
    whole = float(np.log10(model.train_tokens + model.distinct + 1))

    def plus(name: str, more: str) -> Column:
        return F.col(f"_part.{name}") + F.coalesce(F.col(more), F.lit(0))

    return (rows.join(found, "_row", "left").withColumn("n_tokens", F.col("_part.n"))
            .withColumn("n_known", plus("known", "_known"))
            .withColumn("base_score", plus("logs", "_logs") - F.col("_part.n") * whole)
            .withColumn("score", plus("model", "_logs")).drop("_row", "_part", "_known", "_logs"))
