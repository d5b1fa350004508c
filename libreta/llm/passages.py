"""Repeated passages: bytes of a document that an earlier document already holds.

A byte goes when a string of ``length`` bytes covers it that also starts in a document with a
smaller id. Finding such strings is a suffix problem: suffixes that agree in their first ``length``
bytes are neighbours in sorted order. Most repeats are long, so a cover sample settles them first and
only the suffixes at their edges are sorted:

* Every ``length``-byte string holds a cover sample, the ``ANCHOR``-byte string inside it with the least
  hash. Neighbouring strings mostly share their sample, and such a *stretch* is one row, not one a byte.
* Rows are sorted by sample, stretch and id, one block of samples at a time. A stretch that a smaller id
  has too goes as a whole, however long the repeat is.
* What is left are first owners. Only where other stretches have the same sample can a part of one be
  repeated; there the single strings are sorted, in the same way.

Strings and stretches are told apart by 64-bit hashes, and no text is sorted or gathered by its content.
Each piece of text settles its own repeats before the shuffle, so a passage that a third of all
documents share sends one row a piece, not one a document. Long texts are read in pieces.

Everything works on UTF-8 bytes; matches never cross documents and are judged on the input.

Defined cases: null and empty texts have no bytes, and texts shorter than ``length`` lose none.
Rows that share an id don't count as earlier than each other. Rows without an id come after all
others. Output columns replace columns of the same name; rows and other columns stay.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from libreta.llm.batches import bound_arrow_batches, mix, text_bytes
from libreta.llm.graphs import stored

ANCHOR = 24
PIECE = 256 << 10  # bytes of text that a task handles at once
NO_ID = 2**63 - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_HIGH = np.uint64(0xFFFFFFFF00000000)
ROWS = "sample long, stretch long, id long, key long, a int, size int, gone boolean"


@functools.lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for factor in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(size + 1, factor, np.uint64)
        factors[0] = 1
        out.append(np.cumprod(factors, dtype=np.uint64))
    return out[0], out[1]


class Hashes:
    """64-bit hashes of any byte ranges of ``data``, from one running sum."""

    def __init__(self, data: np.ndarray) -> None:
        powers, self.inverses = _powers(1 << max(19, len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * powers[:len(data)], out=self.sums[1:])

    def raw(self, length: int) -> np.ndarray:
        """An unmixed hash of the ``length`` bytes from each position on."""
        count = max(len(self.sums) - length, 0)
        return (self.sums[length:] - self.sums[:count]) * self.inverses[:count]

    def of(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix(mix((self.sums[ends] - self.sums[begins]) * self.inverses[begins]) + (ends - begins).astype(np.uint64))


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with one cover sample: text number, first and last start, hashes of sample and stretch."""
    hashes = Hashes(data)
    grams = hashes.raw(ANCHOR)
    width = length - ANCHOR + 1
    count = len(grams) - width + 1
    starts = np.zeros(0, np.int64)
    if count > 0:
        text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:count]
        starts = np.flatnonzero(np.arange(count) + length <= offsets[text_of + 1])
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    least = (grams & _HIGH) | np.arange(len(grams), dtype=np.uint64)
    reach = 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:count], least[width - reach:width - reach + count])
    anchor, text = (least[starts] & ~_HIGH).astype(np.int64), text_of[starts]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(text) != 0)]))
    first, last, anchor = starts[new], starts[np.append(new[1:], len(starts)) - 1], anchor[new]
    return text[new], first, last, hashes.of(anchor, anchor + ANCHOR), hashes.of(first, last + length)


def _later(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which entries have the same hash as one with a smaller id."""
    order = np.lexsort((ids, hashes))
    heads = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0])) if len(order) else order
    out = np.zeros(len(order), bool)
    out[order] = ids[order] > np.repeat(ids[order][heads], np.diff(np.append(heads, len(order))))
    return out


def _rows(sample: np.ndarray, stretch: np.ndarray, ids: np.ndarray, keys: np.ndarray, begins: np.ndarray,
          ends: np.ndarray, joined: np.ndarray, block: int, blocks: int) -> pa.RecordBatch:
    """One block's rows; repeats inside the piece are settled, and neighbours (``joined``) of one fate are one row."""
    gone = _later(stretch, ids)
    same = joined[1:] & (gone[1:] == gone[:-1]) & (gone[1:] | (stretch[1:] == stretch[:-1]))
    new = np.flatnonzero(np.concatenate([[True], ~same])) if len(gone) else np.zeros(0, np.int64)
    ends = ends[np.append(new[1:], len(gone)) - 1] if len(new) else ends
    gone, keys = gone[new], keys[new]
    sample = np.where(gone, keys.view(np.uint64), sample[new].astype(np.uint64))  # settled rows go anywhere
    own = np.flatnonzero((sample >> np.uint64(7)) % np.uint64(blocks) == block)
    stretch = np.where(sample == stretch[new], np.uint64(0), stretch[new])  # single strings need one hash only
    columns = [sample.view(np.int64), stretch.view(np.int64), ids[new], keys, begins[new].astype(np.int32),
               (ends - begins[new]).astype(np.int32), gone]
    return pa.RecordBatch.from_arrays([pa.array(c[own]) for c in columns],
                                      ["sample", "stretch", "id", "key", "a", "size", "gone"])


def _cut(length: int, block: int, blocks: int):
    """Texts (id, key, text) to the stretches of one block of cover samples."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = (batch.column(k).to_numpy() for k in (0, 1))
            data, offsets = text_bytes(batch.column(2))
            for begin in range(0, len(data), PIECE):
                piece = data[begin:begin + PIECE + length - 1]
                text, first, last, sample, stretch = stretches(piece, np.clip(offsets - begin, 0, len(piece)), length)
                at = begin - offsets[text]
                yield _rows(sample, stretch, ids[text], keys[text], first + at, last + at + length,
                            np.diff(text, prepend=-1) == 0, block, blocks)

    return cut


def _strings(length: int):
    """Texts (id, key, text, edges) to the single strings of the stretches that ``edges`` names."""
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = (batch.column(k).to_numpy() for k in (0, 1))
            data, offsets = text_bytes(batch.column(2))
            lists = batch.column(3)
            owner, spans = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy()), lists.flatten()
            a, b = (spans.field(k).to_numpy().astype(np.int64) for k in (0, 1))
            total = np.cumsum(b - a)
            edges = np.searchsorted(total, np.arange(0, total[-1] if len(total) else 0, PIECE), "right")
            for begin, end in zip(edges, [*edges[1:], len(a)]):
                if begin == end:
                    continue
                size, text, start = (b - a)[begin:end], owner[begin:end], a[begin:end]
                inner = np.cumsum(size) - size
                at = np.arange(size.sum()) + np.repeat(offsets[text] + start - inner, size)
                count = size - length + 1
                of = np.repeat(np.arange(len(size)), count)
                step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                where = inner[of] + step
                found = Hashes(data[at]).of(where, where + length)
                yield _rows(found, found, ids[text][of], keys[text][of], start[of] + step, start[of] + step + length,
                            np.diff(of, prepend=-1) == 0, 0, 1)

    return strings


def merged(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs that the given runs cover."""
    order = np.argsort(begins, kind="stable")
    begins, reach = begins[order], np.maximum.accumulate(ends[order]) if len(ends) else ends
    new = np.flatnonzero(np.concatenate([[True], begins[1:] > reach[:-1]])) if len(begins) else np.zeros(0, int)
    return begins[new], reach[np.append(new[1:], len(begins)) - 1] if len(new) else reach


def _judged(rows: DataFrame) -> DataFrame:
    """Sort the rows by sample, stretch and id, and mark those that a smaller id has too as gone."""
    order = Window.partitionBy("sample", "stretch").orderBy("id")
    return rows.repartition("sample").withColumn("b", F.col("a") + F.col("size")).withColumn(
        "gone", F.col("gone") | (F.col("id") > F.first("id").over(order)))


def repeated_runs(rows: DataFrame, length: int, blocks: int) -> DataFrame:
    """``key, a, b`` of byte runs that a smaller id has too, from ``id, key, text``; runs may overlap."""
    every = Window.partitionBy("sample")
    found = None
    for block in range(blocks):
        judged = _judged(rows.mapInArrow(_cut(length, block, blocks), ROWS))
        several = (F.min("stretch").over(every) < F.max("stretch").over(every)) & (
            F.min("id").over(every) < F.max("id").over(every))
        part = stored(judged.withColumn("several", several).where("gone or several").select("key", "a", "b", "gone"))
        found = part if found is None else found.unionByName(part)
    edges = found.where("not gone").groupBy("key").agg(F.collect_set(F.struct("a", "b")).alias("edges"))
    strings = rows.join(edges, "key").select("id", "key", "text", "edges").mapInArrow(_strings(length), ROWS)
    return found.where("gone").unionByName(stored(_judged(strings).where("gone").select("key", "a", "b", "gone"))).drop("gone")


def remove_repeats(df: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 50,
                   blocks: int = 2) -> DataFrame:
    """Add ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``."""
    bound_arrow_batches(df.sparkSession)
    key = F.xxhash64(F.col(doc_id), F.col(text))
    rows = df.select(F.coalesce(F.col(doc_id), F.lit(NO_ID)).cast("long").alias("id"), key.alias("key"), F.col(text).alias("text"))
    runs = repeated_runs(rows, length, blocks).groupBy(F.col("key").alias("_key")).agg(
        F.collect_set(F.struct("a", "b")).alias("_runs"))
    kind = pa.struct([("kept", pa.binary()), ("n", pa.int64()), ("gone", pa.int64()), ("spans", pa.int64())])

    @F.arrow_udf("struct<kept:binary,n:bigint,gone:bigint,spans:bigint>")
    def cleaned(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lists in batches:
            out = []
            for value, own in zip(texts, lists):
                raw = (value.as_py() or "").encode()
                if own.is_valid:
                    begins, ends = merged(*(own.values.field(k).to_numpy() for k in (0, 1)))
                    kept = b"".join(raw[a:b] for a, b in zip([0, *ends], [*begins, len(raw)]))
                    out.append({"kept": kept, "n": len(raw), "gone": len(raw) - len(kept), "spans": len(begins)})
                else:
                    out.append({"kept": raw, "n": len(raw), "gone": 0, "spans": 0})
            yield pa.array(out, kind)

    done = df.join(runs, key == F.col("_key"), "left").withColumn("_c", cleaned(F.col(text), F.col("_runs")))
    return (done.withColumn("kept", F.col("_c.kept")).withColumn("n_bytes", F.col("_c.n"))
            .withColumn("n_removed", F.col("_c.gone")).withColumn("n_spans", F.col("_c.spans"))
            .drop("_key", "_runs", "_c"))
