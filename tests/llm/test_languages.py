"""Test Viterbi decoding against brute force, holdout accuracy, and spans in synthetic multilingual text."""

from __future__ import annotations

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.llm.corpus import create_documents_df, generate_text
from tests.support import assert_rows_equal
from viatica.llm import recipe
from viatica.llm.arrays import lengths_to_offsets
from viatica.llm.languages import (
    viterbi_decode,
    identify_languages,
    train_language_model,
)
from viatica.llm.queries import DOCUMENTS, document_languages


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    langs = ["en", "en", "de", "es", "ru"] * 8
    return train_language_model(
        create_documents_df(
            spark, [(0, generate_text(rng, 200, lang), lang) for lang in langs]
        )
    )


def predict_languages(spark, model, *texts: str | None) -> list:
    return (
        identify_languages(create_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )


def test_viterbi_matches_brute_force():
    offsets = lengths_to_offsets([index % 7 for index in range(40)])
    scores = np.random.default_rng(1).normal(size=(3, offsets[-1]))
    labels = viterbi_decode(scores, offsets, switch_penalty=0.8)

    def score_path(path, start: int) -> float:
        emission_score = sum(
            scores[label, position] for position, label in enumerate(path, start)
        )
        return emission_score - 0.8 * sum(a != b for a, b in pairwise(path))

    for start, end in pairwise(offsets):
        best_score = max(
            score_path(candidate, start)
            for candidate in product(range(3), repeat=end - start)
        )
        assert score_path(labels[start:end], start) == pytest.approx(best_score)


def test_predicts_language_of_held_out_documents(spark, corpus):
    corpus_dir, rows = corpus
    result_df = document_languages(spark, corpus_dir)
    held_out_ids = {
        i for i, *_ in rows if i is not None and zlib.crc32(str(i).encode()) % 4 == 2
    }
    assert_rows_equal(
        result_df.selectExpr(
            "doc_id", "held_out", "lang_pred = 'und'", "score BETWEEN 0 AND 1"
        ),
        [
            (i, i in held_out_ids, not any(map(str.isalpha, text or "")), True)
            for i, text, *_ in rows
        ],
    )
    ground_truth = {
        (i, lang) for i, text, lang, _ in rows if i in held_out_ids and lang and text
    }
    assert len(
        ground_truth & {(row.doc_id, row.lang_pred) for row in result_df.collect()}
    ) >= 0.95 * len(ground_truth)


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    mislabelled_df = DOCUMENTS.read(spark, small_dir).withColumn(
        "lang", expr(f"if({recipe.HOLDOUT_PREDICATE}, 'xx', lang)")
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(
        document_languages(spark, str(tmp_path)),
        document_languages(spark, small_dir).collect(),
    )


def test_spans_match_language_boundaries(spark, model):
    rng = random.Random(4)
    segments = {
        lang: generate_text(rng, num_words, lang)
        for lang, num_words in (("de", 30), ("ru", 1), ("es", 60), ("en", 15))
    }
    (prediction,) = predict_languages(spark, model, " ".join(segments.values()))
    offsets = lengths_to_offsets([len(segment) + 1 for segment in segments.values()])
    assert prediction.spans == [
        (lang, start, end - 1)
        for lang, (start, end) in zip(segments, pairwise(offsets))
    ]
    assert prediction.lang_pred == "es" and 0.4 < prediction.score < 0.7


def test_one_foreign_word_does_not_start_a_span(spark, model):
    rng = random.Random(5)
    (prediction,) = predict_languages(
        spark,
        model,
        f"{generate_text(rng, 20)} schkeitung 42 {generate_text(rng, 20).upper()}",
    )
    assert [span.lang for span in prediction.spans] == [
        "en"
    ] and prediction.score > 0.99


def test_handles_non_alphabetic_text_and_unseen_scripts(spark, model):
    *non_alphabetic, unseen_script = predict_languages(
        spark, model, None, "", " \n", "12 + 3 😀", "中文 文本"
    )
    assert [row[1:] for row in non_alphabetic] == [("und", 0, [])] * 4
    assert (unseen_script.lang_pred, unseen_script.score) == ("en", pytest.approx(0.25))


def test_handles_conflicting_columns_missing_labels_and_too_many_languages(odd_docs):
    empty_model = train_language_model(odd_docs.filter("lang IS NULL"))
    assert_rows_equal(
        identify_languages(odd_docs, empty_model).select("lang_pred").distinct(),
        [("und",)],
    )
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(odd_docs, most_languages=2)
