"""Nearest neighbours by inner product: stable projections, a kd-tree and a chi-square stop.

One extra coordinate turns the largest inner product into the smallest distance. Vectors are
projected to ``PROJECTED`` Gaussian (2-stable) coordinates, so a projected squared distance
over the true one follows a chi-square distribution. Each block of vectors has a kd-tree over
its projections; a query visits leaves by growing projected distance and computes true inner
products there. It stops when a vector as near as its ``k``-th best would lie in a visited
leaf with probability ``CONFIDENCE``.

Blocks hold about ``BLOCK`` vectors and chunks about ``CHUNK`` queries; Spark pairs every
chunk with every block, and the best of all blocks are merged for each query. Equal vectors
of a block are one point with its smallest ids, which decides ties exactly.

Defined cases: vectors that are null, empty or zero, or hold null or non-finite components,
take no part, and neither do rows without an id. Only vectors of equal length are compared.
Repeated ids count once for each different vector.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROJECTED = 8
LEAF = 128
BLOCK = 16_384
CHUNK = 2_048
CONFIDENCE = 0.98


def _chi_square(x: np.ndarray) -> np.ndarray:
    """The distribution function for ``PROJECTED`` (an even number) degrees of freedom."""
    half, term, total = x / 2, np.ones_like(x), np.ones_like(x)
    for k in range(1, PROJECTED // 2):
        term = term * half / k
        total = total + term
    return 1 - np.exp(-half) * total


def _leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers of each kd-tree leaf; nodes split at the median of their widest coordinate."""
    out, open_nodes = [], [np.arange(len(points))]
    while open_nodes:
        rows = open_nodes.pop()
        if len(rows) <= LEAF:
            out.append(rows)
            continue
        axis = int(np.ptp(points[rows], axis=0).argmax())
        order = rows[np.argpartition(points[rows, axis], len(rows) // 2)]
        open_nodes += [order[:len(rows) // 2], order[len(rows) // 2:]]
    return out


def nearest(queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the rows of about the ``k`` largest inner products, and those products."""
    rng = np.random.default_rng(17)
    norms = (vectors ** 2).sum(1)
    largest = norms.max()
    lifted = np.concatenate([vectors, np.sqrt(np.maximum(largest - norms, 0))[:, None]], axis=1)
    axes = rng.normal(size=(lifted.shape[1], PROJECTED))
    points, probes = lifted @ axes, queries @ axes[:-1]
    leaves = _leaves(points)
    low = np.stack([points[rows].min(0) for rows in leaves])
    high = np.stack([points[rows].max(0) for rows in leaves])
    gaps = sum(np.maximum(np.maximum(low[:, j] - probes[:, j, None], probes[:, j, None] - high[:, j]), 0) ** 2
               for j in range(PROJECTED))
    order = np.argsort(gaps, axis=1)
    base = (queries ** 2).sum(1) + largest
    best = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), -1)
    active = np.arange(len(queries))
    for turn in range(len(leaves)):
        leaf = order[active, turn]
        if turn:
            reach = np.maximum(base[active] - 2 * best[active, -1], 1e-300)
            going = ~(np.isfinite(best[active, -1])
                      & (_chi_square(gaps[active, leaf] / reach) >= CONFIDENCE))
            active, leaf = active[going], leaf[going]
        if not len(active):
            break
        for number in np.unique(leaf):
            own, rows = active[leaf == number], leaves[number]
            scores = np.concatenate([best[own], queries[own] @ vectors[rows].T], axis=1)
            ids = np.concatenate([found[own], np.broadcast_to(rows, (len(own), len(rows)))], axis=1)
            top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            best[own] = np.take_along_axis(scores, top, 1)
            found[own] = np.take_along_axis(ids, top, 1)
    return found, best


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return np.asarray(values.flatten(), np.float64).reshape(len(values), -1)


def _search(k: int):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        empty = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        if not len(vectors) or not len(queries):
            return pa.table({n: pa.array([], t) for n, t in empty.items()})
        ids, rows = vectors["id"].to_numpy(), _matrix(vectors["v"]) + 0.0
        order = np.argsort(ids, kind="stable")
        ids, rows = ids[order], rows[order]
        _, first, group = np.unique(rows.view(f"V{rows.shape[1] * 8}").ravel(), return_index=True,
                                    return_inverse=True)
        by_group = np.argsort(group, kind="stable")
        begins = np.searchsorted(group[by_group], np.arange(len(first) + 1))
        names, probes = queries["id"].to_numpy(), _matrix(queries["v"])
        found, _ = nearest(probes, rows[first], min(k + 1, len(first)))
        out: list[list[np.ndarray]] = [[], [], []]
        for name, probe, points in zip(names, probes, found):
            points = points[points >= 0]
            own = np.unique(np.concatenate([by_group[begins[p]:begins[p + 1]][:k + 1] for p in points]))
            own = own[ids[own] != name]
            scores = (rows[own] * probe).sum(axis=1)
            top = np.lexsort((ids[own], -scores))[:k]
            for column, values in zip(out, (np.full(len(top), name), ids[own][top], scores[top])):
                column.append(values)
        return pa.table({n: pa.array(np.concatenate(v), t) for (n, t), v in zip(empty.items(), out)})

    return search


def search(vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id",
           vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` best other vectors, best first."""
    usable = vectors.select(F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("v"),
                            F.coalesce(is_query, F.lit(False)).alias("q")).where(
        F.col("id").isNotNull() & F.exists("v", lambda x: x != 0)
        & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))).distinct()
    usable = usable.withColumn("size", F.size("v"))
    counts = usable.agg(F.count("*").alias("n"), F.sum(F.col("q").cast("int")).alias("m")).first()
    blocks, chunks = -(-counts.n // BLOCK) or 1, -(-(counts.m or 0) // CHUNK) or 1
    spread = F.pmod(F.xxhash64("id"), F.lit(blocks))
    left = usable.select("id", "v", "size", spread.alias("block"),
                         F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"))
    right = usable.where("q").select("id", "v", "size", F.pmod(F.xxhash64("id"), F.lit(chunks)).alias("chunk"),
                                     F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    keys = [F.col("size"), F.col("block").cast("long"), F.col("chunk").cast("long")]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        _search(k), "query_id long, vec_id long, score double").distinct()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
