"""Test source targets against exact rational arithmetic, and the mixed output against its sampling plan."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql.functions import expr, lit

from tests.llm.corpus import create_documents_df, edge_case_rows, split_words
from tests.support import assert_rows_equal, get_executed_plan
from viatica.llm.mixing import (
    mix_documents,
    named_weights,
    plan_mixture,
    cyclic_weights,
)
from viatica.llm.queries import DOCUMENTS, source_mixture
from viatica.operators import skew

pytestmark = pytest.mark.usefixtures("spread_out")


def expected_sizes_and_targets(rows: list[tuple]) -> tuple[Counter, dict]:
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets = {}
    while True:
        words_per_weight = (Fraction(3, 2) * sizes.total() - sum(targets.values())) / (
            sum(weights.values()) or 1
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 2 * sizes[source]
        ]
        if not capped_sources:
            return sizes, targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def test_each_source_meets_its_word_budget(spark, corpus):
    corpus_dir, rows = corpus
    sizes, targets = expected_sizes_and_targets(rows)
    plan_df = source_mixture(spark, corpus_dir)
    assert_rows_equal(
        plan_df.drop("taken"),
        [
            (i, len(split_words(t)), sizes[s], float(targets[s]), s)
            for i, t, _, s in rows
        ],
    )
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        assert 0 <= row.taken <= 2 * row.size
        rows_by_source[row.source].append(row)
    for source, source_rows in rows_by_source.items():
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= 0.5
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 1


def test_samples_in_hash_order_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    docs = spark.range(9000, numPartitions=4).selectExpr(
        "id AS doc_id", "if(id % 9 = 0, 'rare', 'hot') AS source"
    )
    plan_df = plan_mixture(
        docs, named_weights({"hot": 1}), scale=0.40005, size=lit(10), seed=3
    )
    assert plan_df.filter("source = 'rare' AND taken > 0").isEmpty()
    sampled_sizes = [
        row.taken
        for row in plan_df.filter("source = 'hot'")
        .orderBy(expr("xxhash64(3, doc_id)"))
        .collect()
    ]
    assert (
        sampled_sizes[:3600] == [10] * 3600
        and sampled_sizes[3600] in (4, 5)
        and not any(sampled_sizes[3601:])
    )


def test_duplicate_rows_share_budget_exactly(spark):
    mixed_df = mix_documents(
        create_documents_df(spark, [(None, " a  b\nc ")] * 4),
        named_weights({None: 1}),
        scale=17 / 12,
    )
    assert_rows_equal(
        mixed_df.select("text", "epoch"),
        [(" a  b\nc ", 0)] * 4 + [(" a  b\nc ", 1), (" a  b", 1)],
    )


def test_mixture_meets_word_targets_and_preserves_columns(odd_docs):
    mixed_df = mix_documents(odd_docs, cyclic_weights([5, 2, 1]), scale=1.5)
    assert mixed_df.columns == odd_docs.columns
    word_counts = Counter()
    for row in mixed_df.collect():
        assert row["taken"] == {"name": "taken"}
        word_counts[row.source] += len(split_words(row.text))
    assert all(
        abs(word_counts[source] - target) <= 0.5
        for source, target in expected_sizes_and_targets(edge_case_rows())[1].items()
    )


def test_mixture_with_unique_ids_matches_plan_without_materialization_or_shuffle(
    spark, small_dir
):
    mixed_df = mix_documents(
        DOCUMENTS.read(spark, small_dir), cyclic_weights([5, 2, 1]), scale=1.5
    )
    assert not re.search(r"\bExchange", get_executed_plan(mixed_df)) and any(
        small_dir in file for file in mixed_df.inputFiles()
    )
    word_counts = Counter()
    for row in mixed_df.collect():
        word_counts[row.doc_id] += len(split_words(row.text))
    assert word_counts == Counter(
        {row.doc_id: row.taken for row in source_mixture(spark, small_dir).collect()}
    )


def test_caps_targets_at_max_epochs_and_rejects_negative_weights(spark):
    docs = create_documents_df(spark, [(1, "a b", None, "x"), (2, "c", None, "y")])
    assert_rows_equal(
        plan_mixture(docs, cyclic_weights([1]), scale=9).select("target", "taken"),
        [(4.0, 4), (2.0, 2)],
    )
    with pytest.raises(ValueError, match="negative weight"):
        plan_mixture(docs, named_weights({"x": -1}))
