"""Vectorised access to the words of an Arrow batch of texts.

Texts are read as UTF-8 bytes straight from the Arrow buffers. A table of 256 byte
classes says what a word is: class 0 separates words, and a change of class also
starts a new word. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

SLICE_BYTES = 2 << 20
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

WHITE = b" \t\n\v\f\r"


def _classes(**groups: bytes) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for number, members in enumerate(groups.values(), 1):
        table[list(members)] = number
    return table


_UPPER, _LOWER, _DIGITS = (bytes(range(a, b)) for a, b in ((65, 91), (97, 123), (48, 58)))
_HIGH = bytes(range(128, 256))

#: Words are runs of anything but ASCII white space.
SPACED = _classes(word=bytes(b for b in range(256) if b not in WHITE))
#: Words are runs of letters and digits.
LETTERS = _classes(word=_UPPER + _LOWER + _DIGITS + _HIGH)
#: Runs of capitals, other letters, digits and symbols are words of their own.
SCRIPT_RUNS = _classes(
    upper=_UPPER, lower=_LOWER + _HIGH, digit=_DIGITS,
    symbol=bytes(b for b in range(33, 127) if not chr(b).isalnum()))

FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32


def bound_arrow_batches(spark: SparkSession) -> None:
    """Lower the session's bound on an Arrow batch's bytes to what a small worker can hold.

    Rows are batched by number otherwise, and long texts would fill a worker's memory.
    """
    bound = spark.conf.get(BATCH_BYTES_CONF).rstrip("b")
    if not bound.isdigit() or int(bound) > BATCH_BYTES:
        spark.conf.set(BATCH_BYTES_CONF, str(BATCH_BYTES))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and the offsets (one more than texts) where each begins."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    kind = np.int64 if wide else np.int32
    if offsets is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The same texts in order, in slices of about ``most`` bytes (one text at least)."""
    _, offsets = text_bytes(texts)
    begin = 0
    while begin < len(texts):
        end = int(np.searchsorted(offsets, offsets[begin] + most, "right")) - 1
        end = min(max(end, begin + 1), len(texts))
        yield texts.slice(begin, end - begin)
        begin = end


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit changes about half of the output bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def find_words(data: np.ndarray, offsets: np.ndarray,
               classes: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the first word of each text (one more than texts)."""
    kind = classes[data]
    edge = np.ones(len(data) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:]
    real = kind[starts] > 0
    starts, ends = starts[real], ends[real]
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash of each byte span; ``fold_case`` lower-cases A-Z first."""
    if fold_case:
        data = FOLD[data]
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.lib.stride_tricks.as_strided(padded.view(np.uint8), (len(data) + 1, 8), (1, 1))
    length = (ends - starts).astype(np.int64)
    out = mix(length.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    active, done = np.arange(len(starts)), 0
    while len(active):
        block = np.ascontiguousarray(eight[starts[active] + done]).view(np.uint64).ravel()
        left = np.minimum(length[active] - done, 8).astype(np.uint64)
        block &= np.uint64(0xFFFFFFFFFFFFFFFF) >> ((np.uint64(8) - left) * np.uint64(8))
        out[active] = mix(out[active] * np.uint64(0x9FB21C651E98DF25) + block)
        done += 8
        active = active[length[active] > done]
    return out


def hash_words(texts: pa.Array, classes: np.ndarray = SPACED,
               fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and the first word of each text (one more than texts)."""
    data, offsets = text_bytes(texts)
    starts, ends, firsts = find_words(data, offsets, classes)
    return hash_spans(data, starts, ends, fold_case), firsts
