"""Frequent lines against a brute-force count, on small rows made up for the test."""

from __future__ import annotations

from collections import defaultdict

import pytest

from libreta.llm.repeated_lines import WHITE, remove_repeated_lines

SCHEMA = "doc_id long, text string, lost int, n_lines string, row int"
NOTICE = "Alle Rechte vorbehalten: ÄRZTE und Übersetzer, Ausgabe 12"
SHORT = "Home | About | Contact"


def _expected(rows, least_length, least_documents):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

    def key(line):
        return line.strip(WHITE).translate(lower)

    def name(doc_id, text):
        return (doc_id is not None, doc_id or 0, "" if doc_id is not None else text or "")

    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= least_length:
                holders[key(line)].add(name(doc_id, text))
    out = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < least_documents or max(holders[key(x)]) == name(doc_id, text)]
        out.append((doc_id, text if len(kept) == len(lines) else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_equals_brute_force_with_odd_rows(spark):
    notices = [(k, f"story {k}\n\t{NOTICE if k % 2 else NOTICE.replace('Rechte', 'RECHTE')} \n{SHORT}\n", 1, "x", k) for k in range(8)]
    rows = [*notices, notices[3], (3, f"{NOTICE}\nanother text of the same id", 1, "x", 1), (20, None, 1, None, None), (21, "", 1, "", 0),
            (None, f"{NOTICE}\nno id", 1, "x", 1), (None, f"{NOTICE}\nno id", 1, "x", 1), (None, "no id either", 1, "x", 1),
            (22, NOTICE.replace("Ä", "ä"), 1, "x", 1), (23, "\n" * 50_000 + "end", 1, "x", 1), (24, "y" * 300_000, 1, "x", 1)]
    out = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA))
    assert out.columns == ["doc_id", "text", "lost", "n_lines", "row", "n_dropped"]
    got = [(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in out.collect()]
    assert sorted(got, key=str) == _expected(rows, 40, 5)
    assert sum(r[3] for r in got) > 5


@pytest.mark.parametrize("least", [1, 3])
def test_a_line_of_most_documents_stays_once(spark, least):
    rows = [(k, f"{NOTICE}\nbody {k}\n{NOTICE}", 1, "x", 1) for k in range(300)]
    out = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA), least_documents=least)
    assert out.where("n_dropped = 2").count() == 299
    assert [r.doc_id for r in out.where("n_dropped = 0").collect()] == [299]


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
