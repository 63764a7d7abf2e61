"""Test quality counts against a Python reference, and compression-ratio thresholds on prose and synthetic junk."""

from __future__ import annotations

import base64
import random
import string
from collections import Counter
from pydoc_data.topics import topics

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import create_documents_df, generate_text, split_words
from tests.support import assert_rows_equal
from viatica.llm.quality import (
    QualityRules,
    fit_quality_rules,
    evaluate_quality,
    filter_by_quality,
)
from viatica.llm.queries import document_quality


def reference_quality_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + k
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * num_repeated_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_counts_match_reference(spark, corpus):
    data_dir, rows = corpus
    quality_df = document_quality(spark, data_dir)
    assert_rows_equal(
        quality_df.select(quality_df.columns[:7]),
        [(doc_id, *reference_quality_counts(text)) for doc_id, text, *_ in rows],
    )
    assert quality_df.filter(
        "kept AND base_failed OR kept <> (reason IS NULL)"
    ).isEmpty()


def test_compression_thresholds_reject_junk_missed_by_word_rules(spark):
    rng = random.Random(2)

    def generate_noise(num_bytes: int) -> str:
        return base64.encodebytes(rng.randbytes(num_bytes)).decode()

    def generate_boilerplate(num_lines: int) -> str:
        return "\n".join(
            f"cheap-watches-online/catalogue/item {i}" for i in range(num_lines)
        )

    english_text = topics["objects"]
    cases = [
        (None, "too_short"),
        ("a b c d e f g h i", "too_short"),
        ("a b c d e f g h i j", None),
        ("buy it now at half price " * 9, "repeated_words"),
        *((english_text[:size], None) for size in (100, 300, 1000, 1030, 4000)),
        *((generate_boilerplate(num_lines), "repetitive") for num_lines in (8, 2000)),
        *((generate_noise(size), "incompressible") for size in (700, 200_000)),
        (generate_noise(3000) + generate_boilerplate(90), "odd_chunks"),
    ]
    quality_df = evaluate_quality(
        create_documents_df(spark, enumerate(text for text, _ in cases))
    )
    assert [row.reason for row in quality_df.orderBy("doc_id").collect()] == [
        reason for _, reason in cases
    ]


def test_compression_thresholds_accept_documents_labelled_good(spark, sample_dir):
    good_ids = {
        row["doc_id"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
        if row["quality"]
    }
    results = [
        row
        for row in document_quality(spark, sample_dir).collect()
        if row.doc_id in good_ids
    ]
    assert results and all(row.kept or row.base_failed for row in results)


def test_fitted_thresholds_reject_junk_missed_by_defaults(spark, sample_dir):
    low_quality_df = spark.read.parquet(f"{sample_dir}/labels.parquet").filter(
        "quality = 0"
    )
    missed_df = (
        evaluate_quality(spark.read.parquet(f"{sample_dir}/documents.parquet"))
        .filter("kept")
        .join(low_quality_df, "doc_id")
    )
    quality_df = document_quality(spark, sample_dir).join(missed_df, "doc_id", "semi")
    reason_counts = Counter(row.reason for row in quality_df.collect())
    assert reason_counts["repetitive"] > reason_counts.total() / 3


def test_fitted_lower_bound_is_robust_to_one_third_duplicates(spark):
    rng = random.Random(3)
    clean = [
        generate_text(rng, round(100 * 2 ** rng.uniform(0, 3))) for _ in range(600)
    ]
    spam = [
        " | ".join(generate_text(rng, num_words).split()) for num_words in (250, 400)
    ]
    # Bilingual text compresses worse than any other text of the same length in this corpus.
    duplicates = [f"{generate_text(rng, 150)} {generate_text(rng, 150, 'es')}"] * 300
    docs_df = create_documents_df(spark, enumerate(spam + clean + duplicates))
    rules = fit_quality_rules(docs_df)
    rejected_df = evaluate_quality(docs_df, rules).filter("NOT kept")
    assert_rows_equal(
        rejected_df.select("doc_id", "reason"), [(0, "repetitive"), (1, "repetitive")]
    )
    assert evaluate_quality(docs_df).filter("NOT kept").isEmpty()
    assert fit_quality_rules(docs_df.repartition(7)) == rules


def generate_variable_length_texts(
    rng: random.Random, num_texts: int, max_doublings: float
) -> list[str]:
    return [
        generate_text(rng, round(100 * 2 ** rng.uniform(0, max_doublings)))
        for _ in range(num_texts)
    ]


def generate_symbol_spam(rng: random.Random, num_words: int) -> str:
    # Synthetic test data, deliberately corrupted.
    return " ".join(f"{word}###" for word in generate_text(rng, num_words).split())


def get_rejection_reasons(
    docs_df, rules: QualityRules = QualityRules()
) -> list[str | None]:
    return [
        row.reason
        for row in evaluate_quality(docs_df, rules).orderBy("doc_id").collect()
    ]


def test_fitted_thresholds_generalize_to_rare_document_lengths(spark):
    rng = random.Random(4)
    spam = [generate_symbol_spam(rng, num_words) for num_words in (3000, 20_000)]
    clean = [
        generate_text(rng, 8000),
        generate_text(rng, 30_000),
        *generate_variable_length_texts(rng, 600, 3),
    ]
    docs_df = create_documents_df(spark, enumerate(spam + clean))
    assert not any(get_rejection_reasons(docs_df))
    assert get_rejection_reasons(docs_df, fit_quality_rules(docs_df)) == [
        "repetitive"
    ] * len(spam) + [None] * len(clean)


@pytest.mark.parametrize(
    "fewest_words", [100, 800], ids=["at all lengths", "as most of the long texts"]
)
def test_fitted_lower_bound_is_robust_to_one_third_distinct_spam(spark, fewest_words):
    rng = random.Random(5)
    spam = [
        generate_symbol_spam(
            rng, round(fewest_words * (2400 / fewest_words) ** rng.random())
        )
        for _ in range(300)
    ]
    clean = generate_variable_length_texts(rng, 600, 5)
    rows = [(text, "en", "farm") for text in spam] + [
        (text, "en", rng.choice("abcd")) for text in clean
    ]
    docs_df = create_documents_df(
        spark, ((doc_id, *row) for doc_id, row in enumerate(rows))
    )
    assert not any(get_rejection_reasons(docs_df))
    assert get_rejection_reasons(docs_df, fit_quality_rules(docs_df)) == [
        "repetitive"
    ] * len(spam) + [None] * len(clean)


def test_fitted_thresholds_are_robust_to_near_duplicate_majority(spark):
    rng = random.Random(8)
    base_text = f"{generate_text(rng, 100)} {generate_text(rng, 100, 'es')} {generate_text(rng, 100, 'ru')}"
    clean = [
        *generate_variable_length_texts(rng, 300, 3),
        *(f"{base_text} {i}" for i in range(900)),
    ]
    docs_df = create_documents_df(
        spark, enumerate([generate_symbol_spam(rng, 400), *clean])
    )
    assert get_rejection_reasons(docs_df, fit_quality_rules(docs_df)) == [
        "repetitive"
    ] + [None] * len(clean)


def test_fitted_chunk_thresholds_detect_spam_missed_by_document_ratio(spark):
    rng = random.Random(6)
    # The second language compresses worse, offsetting the spam in the document-level ratio.
    mixed_text = f"{generate_symbol_spam(rng, 240)} {generate_text(rng, 220)} {generate_text(rng, 220, 'es')}"
    docs_df = create_documents_df(
        spark, enumerate([mixed_text, *generate_variable_length_texts(rng, 600, 4)])
    )
    rules = fit_quality_rules(docs_df)
    assert not any(get_rejection_reasons(docs_df, QualityRules(bands=rules.bands)))
    assert get_rejection_reasons(docs_df, rules) == ["odd_chunks"] + [None] * 600


@pytest.mark.parametrize("each", [1, 50], ids=["a few", "a third of the corpus"])
def test_fitted_upper_bounds_reject_random_words(spark, each):
    rng = random.Random(7)
    # The random words and the key are synthetic test data.
    junk = [
        " ".join(
            "".join(rng.choices(alphabet, k=rng.randint(3, 9)))
            for _ in range(num_words)
        )
        for alphabet, lengths in (
            (string.ascii_lowercase, (150, 300, 600)),
            ("0123456789abcdef", (600, 1200, 5000)),
        )
        for num_words in lengths * each
    ]
    clean = [
        f"{generate_text(rng, 60)} key {base64.b64encode(rng.randbytes(30)).decode()}",
        *generate_variable_length_texts(rng, 600, 4),
    ]
    docs_df = create_documents_df(spark, enumerate(junk + clean))
    assert not any(get_rejection_reasons(docs_df))
    assert get_rejection_reasons(docs_df, fit_quality_rules(docs_df)) == [
        "incompressible"
    ] * len(junk) + [None] * len(clean)


def test_rules_fitted_without_usable_text_behave_like_defaults(spark, odd_docs):
    for rows in ([], [(1, None), (2, ""), (3, "short")]):
        assert_rows_equal(
            evaluate_quality(
                odd_docs, fit_quality_rules(create_documents_df(spark, rows))
            ),
            evaluate_quality(odd_docs).collect(),
        )


def test_filter_keeps_passing_rows_and_preserves_schema(odd_docs):
    rules = fit_quality_rules(odd_docs, QualityRules(fewest_words=30))
    filtered_df = filter_by_quality(odd_docs, rules)
    assert (
        filtered_df.dtypes == odd_docs.dtypes
        and 0 < filtered_df.count() < odd_docs.count()
    )
    assert_rows_equal(
        filtered_df.select("doc_id"),
        evaluate_quality(odd_docs, rules).filter("kept").select("doc_id").collect(),
    )
