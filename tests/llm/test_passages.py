"""Repeated passages against brute force, with long, periodic and repeated texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from libreta.llm import passages


def brute_force(rows, length):
    """The kept bytes of each row, by looking every string up."""
    rows = [(i if i is not None else passages.NO_ID, (t or "").encode()) for i, t in rows]
    first = {}
    for i, raw in rows:
        for p in range(len(raw) - length + 1):
            first[raw[p:p + length]] = min(i, first.get(raw[p:p + length], i))
    out = []
    for i, raw in rows:
        gone = np.zeros(len(raw), bool)
        for p in range(len(raw) - length + 1):
            if first[raw[p:p + length]] < i:
                gone[p:p + length] = True
        out.append((np.frombuffer(raw, np.uint8)[~gone].tobytes(), int(gone.sum()),
                    int((np.diff(gone.astype(int), prepend=0) == 1).sum())))
    return sorted(out)


@pytest.mark.parametrize("piece", [300, 256 << 10])
def test_removed_bytes_match_brute_force(spark, monkeypatch, piece):
    # made-up texts that share passages around the least length, some of them periodic
    rng = random.Random(5)
    shared = ["".join(rng.choice("abcdé ") for _ in range(n)) for n in (48, 49, 50, 51, 80, 400)] + ["x" * 130, "ab " * 60]
    rows = [(rng.randrange(40), "".join(rng.choice([*shared, str(rng.random())]) for _ in range(rng.randrange(8))))
            for _ in range(80)]
    rows += [rows[3]] * 3 + [(None, rows[5][1]), (None, None), (7, ""), (90, "y" * 5_000), (91, "y" * 4_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    monkeypatch.setattr(passages, "PIECE", piece)
    got = passages.remove_repeats(docs).collect()
    assert sorted((bytes(r.kept), r.n_removed, r.n_spans) for r in got) == brute_force(rows, 50)
