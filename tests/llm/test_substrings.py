"""Test substring deduplication against brute-force window counts and the reference SQL."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import duckdb
import pytest

from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal
from viatica.definitions import build_definition_sql
from viatica.llm.queries import repeated_passage_removal
from viatica.llm.substrings import remove_repeated_passages, profile_repeated_windows


def find_duplicate_window_starts(
    texts: list[list[str]], length: int
) -> list[list[int]]:
    windows_by_doc = [
        [" ".join(words[i : i + length]) for i in range(len(words) - length + 1)]
        for words in texts
    ]
    window_counts = Counter(window for windows in windows_by_doc for window in windows)
    return [
        [start for start, window in enumerate(windows) if window_counts[window] > 1]
        for windows in windows_by_doc
    ]


def brute_force_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Return each row's ID, word count, removed word count and remaining words joined by spaces."""
    texts = [split_words(row[1]) for row in rows]
    results = []
    for row, words, starts in zip(
        rows, texts, find_duplicate_window_starts(texts, length)
    ):
        removed_indices = {
            start + offset for start in starts for offset in range(length)
        }
        deduped_text = " ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        results.append((row[0], len(words), len(removed_indices), deduped_text))
    return results


def assert_matches_brute_force(deduped_df, rows: list[tuple], length: int) -> None:
    actual = [
        (*row[:3], " ".join(split_words(row.text))) for row in deduped_df.collect()
    ]
    assert Counter(actual) == Counter(brute_force_dedup(rows, length))


def test_query_removes_exactly_the_repeated_windows(spark, corpus):
    data_dir, rows = corpus
    expected = [
        (*fields, hashlib.sha256(text.encode()).hexdigest())
        for *fields, text in brute_force_dedup(rows, 35)
    ]
    assert_rows_equal(repeated_passage_removal(spark, data_dir), expected)


def test_query_matches_reference_sql(spark, small_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{small_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(
        build_definition_sql("repeated_passage_removal")
    ).fetchall()
    assert_rows_equal(repeated_passage_removal(spark, small_dir), expected)


def test_dedup_handles_small_blocks_and_column_name_collisions(odd_docs, spread_out):
    assert_matches_brute_force(
        remove_repeated_passages(odd_docs, 35, block_bytes=3000), edge_case_rows(), 35
    )


@pytest.mark.parametrize(("window", "first_length"), [(1, 9), (11, 1), (12, 3)])
def test_dedup_is_exact_when_all_half_windows_repeat(spark, window, first_length):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(40))))
        for doc_id in range(60)
    ]
    deduped_df = remove_repeated_passages(
        create_documents_df(spark, rows), window, first_length, block_bytes=200
    )
    assert_matches_brute_force(deduped_df, rows, window)


def test_finds_all_duplicates_when_bucket_spans_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rng = random.Random(5)
    shared_passage = generate_text(rng, 12)
    duplicates = [generate_text(rng, 9) for _ in range(40)]
    texts = [
        *duplicates,
        *(f"{generate_text(rng, 10)} {shared_passage}" for _ in range(80)),
        *duplicates,
        f"{shared_passage} {shared_passage}",
    ]
    rows = list(enumerate(texts))
    assert_matches_brute_force(
        remove_repeated_passages(
            create_documents_df(spark, rows), 8, 4, block_bytes=40
        ),
        rows,
        8,
    )


def test_dedup_preserves_whitespace_and_respects_document_boundaries(spark):
    rows = [
        (1, " é  a b\nc\t😀 \n"),
        (2, "x\n\na b c"),
        (3, "p q"),
        (4, "r"),
        (5, "p q r"),
        (6, None),
    ]
    deduped_df = remove_repeated_passages(
        create_documents_df(spark, rows, partitions=1), 3, first_length=1
    )
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [(1, " é  😀 \n"), (2, "x\n\n"), *rows[2:5], (6, "")],
    )


def test_profile_doubles_window_length_until_no_duplicates_remain(spark, odd_docs):
    texts = [split_words(text) for _, text, *_ in edge_case_rows()]
    counts = [
        (length, sum(map(len, find_duplicate_window_starts(texts, length))))
        for length in (150, 300, 600)
    ]
    assert_rows_equal(profile_repeated_windows(odd_docs, first_length=150), counts)
    assert profile_repeated_windows(create_documents_df(spark, [])).isEmpty()
