"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    SCHEMA,
    create_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return the edge-case documents with extra columns that have conflicting names."""
    return with_conflicting_columns(create_documents_df(spark, edge_case_rows()))


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def corpus(request, spark, tmp_path_factory):
    """Return a directory containing a documents table, along with that table's rows."""
    if request.param == "sample":
        corpus_dir = request.getfixturevalue("sample_dir")
    else:
        corpus_dir = str(tmp_path_factory.mktemp(request.param))
        create_documents_df(
            spark, edge_case_rows() if request.param == "odd" else []
        ).write.parquet(f"{corpus_dir}/documents.parquet")
    rows = pq.read_table(
        f"{corpus_dir}/documents.parquet", columns=SCHEMA.names
    ).to_pylist()
    return corpus_dir, [tuple(row.values()) for row in rows]
