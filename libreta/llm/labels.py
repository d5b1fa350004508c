"""Folds of labelled documents, and training on all of them in parts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from libreta.llm.graphs import stored

PART_ROWS = 4096


def fold_of(doc_id: str, folds: int) -> Column:
    """The fold of a row: crc32 of its id written as text, modulo ``folds``; null ids have none."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a row is held out in ``fold``. Rows without an id are always held out."""
    return F.coalesce(fold_of(doc_id, folds) == fold, F.lit(True))


def known_labels(labels: DataFrame, column: str, folds: int = 5, held_out: int = 0) -> DataFrame:
    """``doc_id, label`` of all ids labelled 0 or 1 outside the held-out fold, once each."""
    return (labels.where(F.col(column).isin(0, 1) & ~in_fold("doc_id", folds, held_out))
            .groupBy("doc_id").agg(F.max(column).cast("int").alias("label")))


def labelled_parts(documents: DataFrame, labels: DataFrame, column: str, features: Callable[[Column], Column],
                   text: str = "text", folds: int = 5, held_out: int = 0) -> DataFrame:
    """``doc_id, label, lang, x, part`` of every labelled text outside the held-out fold, stored.

    ``x`` is what ``features`` makes of the text. Parts have about ``PART_ROWS`` rows and go by a
    hash of the id; a fifth of all rows is kept from training and has part -1. Labels grow with the
    documents, so both sides are shuffled and sorted, never broadcast.
    """
    known = known_labels(labels, column, folds, held_out)
    parts = max(1, -(-known.count() * 4 // (5 * PART_ROWS)))
    lang = F.col("lang") if "lang" in documents.columns else F.lit(None).cast("string")
    drawn = F.xxhash64("doc_id", F.lit(column))
    return stored(documents.select("doc_id", F.col(text).alias("text"), lang.alias("lang")).join(
        known.hint("merge"), "doc_id").select(
        "doc_id", "label", "lang", features(F.col("text")).alias("x"),
        F.when(F.pmod(drawn, F.lit(5)) == 4, -1).otherwise(F.pmod(F.xxhash64("doc_id"), F.lit(parts))).alias("part")))


def add_up(rows: DataFrame, shape: tuple[int, int],
           part: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """The sum of the grids that ``part`` makes of each task's rows; only the sum reaches the caller."""
    names = [f"c{k}" for k in range(shape[1])]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grid = part(batches)
        used = np.flatnonzero(grid.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), *(
            pa.array(grid[used, k], pa.float64()) for k in range(len(names)))], ["row", *names])

    found = rows.mapInArrow(sums, ", ".join(["row long", *(f"{n} double" for n in names)])).groupBy("row").agg(
        *(F.sum(n).alias(n) for n in names)).toArrow()
    out = np.zeros(shape)
    out[found["row"].to_numpy()] = np.stack([found[n].to_numpy() for n in names], axis=1)
    return out


def learn_in_parts(rows: DataFrame, weights: np.ndarray, rounds: int,
                   learn: Callable[[np.ndarray, pa.Table, int], np.ndarray]) -> np.ndarray:
    """Train on all parts at once and average what they learned, ``rounds`` times.

    ``learn`` gets a copy of the grid of weights, one part's rows and the round, and returns the new
    weights. A row of the grid becomes the mean over the parts that changed it, so rare words count
    in full.
    """
    names = [f"c{k}" for k in range(weights.shape[1])]
    schema = ", ".join(["row long", *(f"{n} float" for n in names)])

    def trained(old: np.ndarray, turn: int) -> np.ndarray:
        def learned(part: pa.Table) -> pa.Table:
            new = learn(old.copy(), part.sort_by("doc_id"), turn)
            changed = np.flatnonzero((new != old).any(axis=1))
            return pa.table({"row": pa.array(changed, pa.int64()), **{
                n: pa.array(new[changed, k], pa.float32()) for k, n in enumerate(names)}})

        means = (rows.where("part >= 0").groupBy("part").applyInArrow(learned, schema)
                 .groupBy("row").agg(*(F.avg(n).alias(n) for n in names)).toArrow())
        new = old.copy()
        new[means["row"].to_numpy()] = np.stack([means[n].to_numpy() for n in names], axis=1)
        return new

    for turn in range(rounds):
        weights = trained(weights, turn)
    return weights
