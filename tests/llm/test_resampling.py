"""Importance weights and the radix sort against plain Python, on small rows made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from libreta.llm import resampling

SCHEMA = "doc_id long, text string, score string, rank int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _buckets(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [zlib.crc32(w.encode()) % resampling.BUCKETS for w in WORD.findall(lower)]


def _expected(rows, target, percent, least):
    found = [(i, _buckets(t)) for i, t in rows]
    s, t = Counter(b for _, f in found for b in f), Counter(b for x in target for b in _buckets(x))
    total_s, total_t = sum(s.values()) + resampling.BUCKETS, sum(t.values()) + resampling.BUCKETS
    out = []
    for doc_id, words in found:
        gains = [math.floor(1000 * math.log((t[b] + 1) * total_s / ((s[b] + 1) * total_t))) for b in words]
        weight = sum(gains) // len(gains) if gains else 0
        drawn = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(words), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32))), None])
    able = sorted((r for r in out if r[1] >= least), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, out), key=str)


def test_equals_plain_python_with_odd_rows(spark):
    rng = random.Random(5)
    vocabulary = ["Alpha", "beta", "Ünder", "naïve", "x1", "42", "tale", "é" * 40, "long" * 90]
    rows = [(k * 7 - 900, " ".join(rng.choices(vocabulary, k=rng.randrange(0, 60)))) for k in range(400)]
    rows += [rows[0], rows[0], (None, "beta tale " * 20), (2**62, "x1 " * 30), (5001, None), (5002, ""), (5003, "-- ?"), (5004, "tale " * 100_000)]
    target = ["alpha ALPHA x1 42", None, "", "naïve tale"]
    documents = spark.createDataFrame([(i, t, "s", 1) for i, t in rows], SCHEMA)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    out = resampling.resample(documents, wanted, percent=30)
    got = [(r.doc_id, r.n_features, r.weight, r.score, r["rank"]) for r in out.collect()]
    assert sorted(got, key=str) == _expected(rows, target, 30, 20)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resampling.resample(none, none).count() == 0
    some = spark.createDataFrame([(1, "a few words only", "s", 1)], SCHEMA)
    assert resampling.resample(some, none).first()["rank"] is None


def test_radix_ranks_sort_unsigned_keys(spark, monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK", 8)
    rng = random.Random(6)
    rows = [(rng.choice([0, 5, 70_000, 2**40]), rng.randrange(-2**63, 2**63)) for _ in range(500)]
    ranked = resampling.radix_ranks(spark.createDataFrame(rows, "a long, b long"), ["a", "b"])
    got = [(r.a, r.b) for r in sorted(ranked.collect(), key=lambda r: r["rank"])]
    assert got == sorted(rows, key=lambda r: (r[0], r[1] % 2**64))
    same = resampling.radix_ranks(spark.createDataFrame([(1, 1)] * 20, "a long, b long"), ["a", "b"])
    assert sorted(r["rank"] for r in same.collect()) == list(range(1, 21))


def test_crc32_of_short_and_long_words():
    words = [b"", b"a", b"word", b"x" * 48, b"y" * 49, b"z" * 5000]
    data, ends = np.frombuffer(b"".join(words), np.uint8), np.cumsum([len(w) for w in words])
    assert resampling.crc32(data, ends - [len(w) for w in words], ends).tolist() == [zlib.crc32(w) for w in words]
    assert resampling.word_buckets(pa.array([None, "A a"]))[0].tolist() == [zlib.crc32(b"a") % resampling.BUCKETS] * 2
