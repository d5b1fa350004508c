"""The columns and types that the corpus queries return, one row a document."""

from __future__ import annotations

import os

import pytest

from libreta.llm import queries

DIGESTS = {
    queries.near_duplicate_groups: {"doc_id": "bigint", "n_shingles": "bigint", "component_id": "bigint", "kept": "boolean"},
    queries.repeated_passages: {"doc_id": "bigint", "n_bytes": "bigint", "n_removed": "bigint", "n_spans": "bigint",
                                "kept_sha256": "string"},
    queries.lines_without_repeats: {"doc_id": "bigint", "n_lines": "bigint", "n_dropped": "bigint", "kept_sha256": "string"},
    queries.token_digests: {"doc_id": "bigint", "n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"},
    queries.personal_data_spans: {"doc_id": "bigint", "n_email": "bigint", "n_ip": "bigint", "n_card": "bigint",
                                  "n_phone": "bigint", "base_sha256": "string", "spans": "string"},
}


@pytest.mark.parametrize("query", DIGESTS, ids=lambda q: q.__name__)
def test_digest_columns(spark, query):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = query(spark, tables)
    types = dict(out.dtypes)
    assert {c: types.get(c) for c in DIGESTS[query]} == DIGESTS[query]
    assert out.count() == spark.read.parquet(f"{tables}/documents.parquet").count()
