"""Language identification, including language switches within a text.

A word's candidate languages are those written in its script. Naive Bayes over the word's
character n-grams scores each candidate. Viterbi decoding then finds the highest-scoring label
sequence for the text, with a penalty for each language switch so that a single foreign-looking
word does not start a new span.

Training aggregates counts in one pass; prediction takes one pass without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from viatica.llm.arrays import TimeMajorLayout, run_offsets, segment_sums
from viatica.llm.batches import (
    SLICE_BYTES,
    configure_workers,
    iter_slices,
    map_text_column,
)
from viatica.llm.scripts import SCRIPTS
from viatica.llm.spelling import (
    NUM_FEATURES,
    MAX_NGRAM_LENGTH,
    NO_FEATURE,
    NormalizedWords,
)
from viatica.llm.words import Words
from viatica.operators.frames import summarize

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0
# The model uses one megabyte per language, regardless of corpus size.
MAX_LANGUAGES = 256

# Fraction of a language's letters that a script must exceed to count as one of its scripts.
_MIN_SCRIPT_SHARE = 0.02
# Interpolation weight that smooths each language's frequencies towards the mean of all languages.
_SMOOTHING = 0.02
# The floor on a word's score for a language, and the score used instead when its script rules the language out.
_WORST_SCORE, _RULED_OUT = -6.0, -60.0
# A slice holds a score per word and language, so the slice size is reduced above this many languages.
_LANGUAGES_PER_FULL_SLICE = 8
# Per-language counter layout: feature counts, letter counts by script, then the document count.
_NUM_COUNTERS = NUM_FEATURES + len(SCRIPTS) + 1

_SPAN_TYPE = pa.struct({"lang": pa.string(), "start": pa.int64(), "end": pa.int64()})
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "spans": pa.list_(_SPAN_TYPE)}
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language feature log-likelihoods, scripts and log-priors."""

    languages: tuple[str, ...]
    weights: np.ndarray
    scripts: np.ndarray
    priors: np.ndarray


def train_language_model(
    docs: DataFrame, most_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Train on the full ``text`` of all rows with a non-null ``lang``. Rows are not deduplicated.

    Raises ``ValueError`` if there are more than ``most_languages`` distinct labels, to bound the model size.
    """
    configure_workers(docs.sparkSession)
    labelled_df = docs.selectExpr(
        "CAST(lang AS string) AS lang", "CAST(text AS string) AS text"
    ).filter("lang IS NOT NULL")
    languages = tuple(
        sorted(
            lang
            for (lang,) in labelled_df.select("lang")
            .distinct()
            .take(most_languages + 1)
        )
    )
    if len(languages) > most_languages:
        raise ValueError(f"lang has more than {most_languages} distinct values")
    partial_counts_df = labelled_df.mapInArrow(
        _count_by_language, "lang string, counter long, n double"
    )
    totals = summarize(partial_counts_df, ["lang", "counter"], n="sum(n)").toArrow()
    counts = np.zeros((len(languages), _NUM_COUNTERS), np.float32)
    counts[
        pc.index_in(totals["lang"], pa.array(languages, pa.string())), totals["counter"]
    ] = totals["n"]

    feature_counts, letter_counts, doc_counts = np.hsplit(
        counts, [NUM_FEATURES, _NUM_COUNTERS - 1]
    )
    feature_counts[:, NO_FEATURE] = 0
    frequencies = feature_counts / np.maximum(
        feature_counts.sum(axis=1, keepdims=True), 1
    )
    background = frequencies.sum(axis=0) / max(len(languages), 1)
    weights = np.log(
        (1 - _SMOOTHING) * frequencies + _SMOOTHING * background + (background == 0)
    )
    scripts = letter_counts > _MIN_SCRIPT_SHARE * letter_counts.sum(
        axis=1, keepdims=True
    )
    return LanguageModel(
        languages,
        weights.astype(np.float32),
        scripts,
        np.log(doc_counts / doc_counts.sum()),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` for every row, predicting from ``text`` only.

    Each span has a ``lang``, and a ``start`` and exclusive ``end`` in code points. The prediction is
    the language covering the most letters. Its score, from 0 to 1, is its fraction of the letters,
    with each span weighted by the confidence of its label.

    Null texts and texts without letters get ``und`` with score 0 and no spans, as do all texts if
    the model is empty. A text in unknown scripts gets the most common language and a low score.
    Duplicate rows and null ids are preserved, and other columns are dropped.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    slice_bytes = (
        SLICE_BYTES
        * _LANGUAGES_PER_FULL_SLICE
        // max(len(model.languages), _LANGUAGES_PER_FULL_SLICE)
    )
    prediction = map_text_column(
        lambda texts: _predict(texts, broadcast_model.value, switch_penalty),
        _PREDICTION_TYPE,
        "text",
        slice_bytes,
    )
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Decode a batch of sequences, returning the best label (row of ``scores``) per column with a switch penalty."""
    layout = TimeMajorLayout(offsets)
    path_scores = scores.take(layout.order, axis=1)
    for prev, curr in layout.steps():
        prev_scores = path_scores[:, prev]
        path_scores[:, curr] += np.maximum(
            prev_scores - prev_scores.max(axis=0), -switch_penalty
        )
    labels = path_scores.argmax(axis=0)
    keep_label = path_scores >= path_scores.max(axis=0) - switch_penalty
    columns = np.arange(len(labels))
    for prev, curr in layout.steps(backwards=True):
        np.copyto(
            labels[prev], labels[curr], where=keep_label[labels[curr], columns[prev]]
        )
    return layout.in_given_order(labels)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang = defaultdict(lambda: np.zeros(_NUM_COUNTERS))
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            counts = counts_by_lang[lang.as_py()]
            counts[-1] += len(texts)
            for rows in iter_slices(texts):
                _count_words(Words(texts[rows]), counts)
    for lang, counts in counts_by_lang.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(nonzero)),
                "counter": nonzero,
                "n": counts[nonzero],
            }
        )


def _count_words(words: Words, counts: np.ndarray) -> None:
    normalized = NormalizedWords(words.vocabulary)
    word_counts = np.bincount(words.ids).astype(float)
    char_weights = np.repeat(word_counts, np.diff(normalized.edges))
    for features in normalized.grams():
        counts[:NUM_FEATURES] += np.bincount(features, char_weights, NUM_FEATURES)
    for script, letter_counts in normalized.letters_by_script():
        counts[NUM_FEATURES + script] += (letter_counts * word_counts).sum()


def _score_words(words: Words, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's per-language scores (0 for the best language) and its letter count."""
    normalized = NormalizedWords(words.vocabulary)
    scores = np.zeros((len(model.languages), len(normalized.edges) - 1), np.float32)
    letter_counts = np.zeros(scores.shape[1], np.int64)
    eligible = np.zeros(scores.shape, bool)
    for script, counts in normalized.letters_by_script():
        letter_counts += counts
        eligible[model.scripts[:, script]] |= counts > 0
    ngrams = list(normalized.grams())
    for language in np.flatnonzero(eligible.any(axis=1)):
        weights = sum(model.weights[language].take(features) for features in ngrams)
        # Each letter is counted once per n-gram length.
        scores[language] = (
            np.add.reduceat(weights, normalized.edges[:-1]) / MAX_NGRAM_LENGTH
        )
    best = scores.max(axis=0, where=eligible, initial=-np.inf)
    scores = np.where(
        eligible,
        np.maximum(scores - best, _WORST_SCORE),
        np.float32(_RULED_OUT) * eligible.any(axis=0),
    )
    return scores.take(words.ids, axis=1), letter_counts[words.ids]


def _predict(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> pa.Array | list:
    words = Words(texts)
    if not (model.languages and len(words.starts)):
        return [(UNDETERMINED, 0.0, [])] * len(texts)
    scores, letter_counts = _score_words(words, model)
    first_words = words.edges[:-1][words.counts > 0]
    scores[:, first_words] += model.priors
    labels = viterbi_decode(scores, words.edges, switch_penalty)
    scores[:, first_words] -= model.priors

    word_text_ids = np.repeat(np.arange(len(texts)), words.counts)
    offsets = run_offsets(word_text_ids * len(model.languages) + labels)
    text_ids = word_text_ids[offsets[:-1]]
    span_labels = labels[offsets[:-1]]
    span_scores = np.add.reduceat(scores, offsets[:-1], axis=1, dtype=float)
    confidence = np.exp(
        span_scores[span_labels, np.arange(len(span_labels))]
        - np.logaddexp.reduce(span_scores, axis=0)
    )
    letters_by_lang, weighted_letters = np.zeros((2, len(texts), len(model.languages)))
    np.add.at(
        letters_by_lang, (text_ids, span_labels), segment_sums(letter_counts, offsets)
    )
    np.add.at(
        weighted_letters,
        (text_ids, span_labels),
        segment_sums(letter_counts, offsets) * confidence,
    )

    lang_codes = pa.array([*model.languages, UNDETERMINED])
    total_letters = letters_by_lang.sum(axis=1)
    top_labels = letters_by_lang.argmax(axis=1)
    bounds = np.stack(
        [
            words.text_edges[text_ids],
            words.starts[offsets[:-1]],
            words.ends[offsets[1:] - 1],
        ]
    )
    text_starts, starts, ends = words.code_points_before(bounds)
    spans = pa.StructArray.from_arrays(
        [lang_codes.take(span_labels), starts - text_starts, ends - text_starts],
        fields=list(_SPAN_TYPE),
    )
    has_letters = total_letters[text_ids] > 0
    fields = [
        lang_codes.take(np.where(total_letters > 0, top_labels, len(model.languages))),
        np.minimum(
            weighted_letters[np.arange(len(texts)), top_labels]
            / np.maximum(total_letters, 1),
            1,
        ),
        pa.ListArray.from_arrays(
            np.searchsorted(text_ids[has_letters], np.arange(len(texts) + 1)),
            spans.filter(has_letters),
        ),
    ]
    return pa.StructArray.from_arrays(fields, fields=list(_PREDICTION_TYPE))
