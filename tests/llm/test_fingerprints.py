"""Test that fingerprints are order-independent sums of paragraph hashes that support inserts and deletes."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import array, lit

from tests.llm.corpus import create_documents_df, edge_case_rows
from tests.support import assert_rows_equal, get_executed_plan
from viatica.llm.fingerprints import (
    FINGERPRINT_DIMENSIONS,
    apply_edits,
    aggregate_fingerprints,
    fingerprint,
    fingerprint_documents,
    estimate_cosine_similarity,
)
from viatica.llm.queries import document_fingerprints

LANE_SEEDS = [
    xxhash.xxh64_intdigest(lane.to_bytes(4, "little"), 42)
    for lane in range(FINGERPRINT_DIMENSIONS)
]


def summed(text: str | None) -> list[int]:
    digests = [
        hashlib.sha256(line.encode()).digest()
        for line in (text or "").split("\n")
        if line
    ]
    hashes = np.array(
        [[xxhash.xxh64_intdigest(d, seed) for seed in LANE_SEEDS] for d in digests],
        np.uint64,
    )
    return (
        (hashes.view(np.int64).reshape(-1, FINGERPRINT_DIMENSIONS) >> 52 | 1)
        .sum(axis=0)
        .astype(np.int32)
        .tolist()
    )


def make_paragraphs(numbers) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_fingerprint_equals_sum_of_paragraph_hashes(spark, corpus):
    corpus_dir, rows = corpus
    result_df = document_fingerprints(spark, corpus_dir)
    assert_rows_equal(
        result_df,
        [
            (i, "".join(f"{lane % 2**32:08x}" for lane in summed(text)))
            for i, text, *_ in rows
        ],
    )
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result_df))


@pytest.mark.parametrize(
    ("one", "other", "expected"),
    [
        ("a\nb\nc", "c\n\na\nb\n", 1),
        (None, "", 1),
        ("", "a", 0),
        ("a\na\nb", "a\nb\nb", pytest.approx(0.8, abs=0.15)),
        (
            make_paragraphs(range(40)),
            make_paragraphs(range(20, 60)),
            pytest.approx(0.5, abs=0.2),
        ),
        (
            make_paragraphs(range(40)),
            make_paragraphs(range(40, 80)),
            pytest.approx(0, abs=0.25),
        ),
    ],
    ids=["reordered", "empty", "one empty", "other counts", "half shared", "unrelated"],
)
def test_cosine_similarity_reflects_paragraph_overlap(spark, one, other, expected):
    pair_df = spark.createDataFrame([(one, other)], "one string, other string")
    assert (
        pair_df.select(
            estimate_cosine_similarity(fingerprint("one"), fingerprint("other"))
        ).first()[0]
        == expected
    )


def test_incremental_edits_match_full_recompute(spark):
    stored_df = fingerprint_documents(
        create_documents_df(
            spark, [(1, "a\nb\nb"), (2, "c"), (3, None), (4, "d"), (None, "e")]
        )
    )
    edits = [
        (1, "x\ny", "b"),
        (1, "x", "a"),
        (2, None, "c"),
        (3, "z", None),
        (9, "q", None),
        (None, "q", None),
    ]
    updated_df = apply_edits(
        stored_df,
        spark.createDataFrame(edits, "doc_id long, inserted string, deleted string"),
    )
    assert_rows_equal(
        updated_df,
        zip([1, 2, 3, 4, None], map(summed, ["x\nb\ny\nx", "", "z", "d", "e"])),
    )


def test_aggregate_fingerprint_matches_concatenated_text(spark, odd_docs):
    corpus_text = "\n".join(text or "" for _, text, *_ in edge_case_rows())
    assert aggregate_fingerprints(
        fingerprint_documents(odd_docs)
    ).first().fingerprint == summed(corpus_text)
    assert (
        aggregate_fingerprints(fingerprint_documents(create_documents_df(spark, [])))
        .first()
        .fingerprint
        == [0] * FINGERPRINT_DIMENSIONS
    )


def test_aggregation_wraps_on_int32_overflow(spark):
    boundary_df = spark.range(3).select(
        array(lit(2**31 - 1), lit(-(2**31))).alias("fingerprint")
    )
    assert aggregate_fingerprints(boundary_df, lanes=2).first().fingerprint == [
        2**31 - 3,
        -(2**31),
    ]
