"""Spectral components of term co-occurrence: a truncated SVD of the sparse document-term matrix.

Uses subspace iteration. Each iteration multiplies a thin block of vectors by the matrix and by its
transpose in a single scan of the documents, so the term-term matrix is never materialized. The
matrix is normalized as in spectral co-clustering (Dhillon, 2001), where each well-separated cluster
of terms has an eigenvalue near 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from viatica.operators.frames import summarize
from viatica.shipping import ship_package

# Terms are hashed into this many buckets, which bounds the vector size regardless of the vocabulary.
TERM_BUCKETS = 1 << 16
TERM_BUCKETS_EXPR = (
    f"array_distinct(transform(terms, term -> pmod(hash(term), {TERM_BUCKETS})))"
)

_INITIAL_SUBSPACE_DIM = 32
_MAX_ITERATIONS = 40
# Eigenvalues have converged when they change by less than this in one iteration.
_CONVERGENCE_TOLERANCE = 0.004
# Relative to the largest eigenvalue: the minimum for a topic, and the eigengap that sets the topic count.
_WEAK, _CLEAR_DROP = 0.45, 0.1


def fit_spectral_components(
    documents: DataFrame, min_topic_share: float, num_topics: int | None = None
) -> np.ndarray:
    """Return one row of bucket weights per topic. ``documents`` needs ``buckets`` and a ``trips`` count.

    Unless ``num_topics`` is given, it is chosen at the largest eigengap, and the subspace is
    enlarged until it contains that cutoff. Terms used by less than ``min_topic_share`` of the
    trips do not form their own topic, but still contribute to the topic they co-occur with.
    """
    ship_package(documents.sparkSession)
    exploded = documents.selectExpr("explode(buckets) AS bucket", "trips")
    bucket_counts = (
        summarize(exploded, ["bucket"], trips="sum(trips)").toArrow().sort_by("bucket")
    )
    if not len(bucket_counts):
        return np.zeros((0, TERM_BUCKETS))
    active_buckets = bucket_counts["bucket"].to_numpy()
    total_trips = documents.selectExpr("sum(trips)").first()[0]
    scales = (
        bucket_counts["trips"].to_numpy() + max(1, min_topic_share * total_trips)
    ) ** -0.5

    def to_bucket_weights(vectors: np.ndarray) -> np.ndarray:
        weights = np.zeros((len(vectors), TERM_BUCKETS), np.float32)
        weights[:, active_buckets] = vectors * scales
        return weights

    subspace_dim = max(_INITIAL_SUBSPACE_DIM, 2 * (num_topics or 0))
    randn = np.random.default_rng(1).standard_normal
    while True:
        block, eigenvalues = (
            randn((min(subspace_dim, len(active_buckets)), len(active_buckets))),
            np.inf,
        )
        for _ in range(_MAX_ITERATIONS):
            basis, prev_eigenvalues = np.linalg.qr(block.T)[0].T, eigenvalues
            block = (
                _multiply_cooccurrence(documents, to_bucket_weights(basis))[
                    :, active_buckets
                ]
                * scales
            )
            eigenvalues, eigenvectors = (
                part[..., ::-1] for part in np.linalg.eigh(block @ basis.T)
            )
            estimated_topics, is_conclusive = _estimate_topic_count(eigenvalues)
            if (
                np.abs(eigenvalues - prev_eigenvalues)[
                    : num_topics or estimated_topics
                ].max()
                < _CONVERGENCE_TOLERANCE
            ):
                break
        if num_topics or is_conclusive or subspace_dim >= len(active_buckets):
            return to_bucket_weights(
                eigenvectors.T[: num_topics or estimated_topics] @ basis
            )
        subspace_dim *= 2


def project_onto_components(components: np.ndarray, buckets_col: str) -> Column:
    """Project each document onto ``components`` as an L2-normalized array, or zeros if it has no buckets."""

    def project(buckets: pa.Array) -> pa.Array:
        embeddings = np.column_stack(
            [_row_sums(buckets, component) for component in components]
        )
        embeddings /= np.maximum(
            np.linalg.norm(embeddings, axis=1, keepdims=True), np.finfo(float).tiny
        )
        return pa.ListArray.from_arrays(
            np.arange(len(embeddings) + 1) * len(components), embeddings.ravel()
        )

    return arrow_udf(project, "array<double>")(buckets_col)


def _estimate_topic_count(eigenvalues: np.ndarray) -> tuple[int, bool]:
    """Return the topic count implied by descending eigenvalues, and whether it would hold given more of them.

    The first component only reflects overall term frequency, so the eigengap after it is ignored.
    """
    ratios = eigenvalues / eigenvalues[0]
    gaps = np.where(ratios > _WEAK, ratios - np.append(ratios[1:], ratios[-1]), 0)[1:]
    num_significant = int((ratios > _WEAK).sum())
    if gaps.max(initial=0) >= _CLEAR_DROP:
        return int(gaps.argmax()) + 2, True
    return num_significant, num_significant < len(ratios)


def _multiply_cooccurrence(documents: DataFrame, vectors: np.ndarray) -> np.ndarray:
    """Multiply each vector by the bucket co-occurrence matrix, weighting each document by trips / bucket count."""
    broadcast_vectors = documents.sparkSession.sparkContext.broadcast(vectors)

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(broadcast_vectors.value.shape)
        for batch in batches:
            buckets = batch["buckets"].flatten().to_numpy()
            sizes = batch["buckets"].value_lengths().to_numpy()
            for total, vector in zip(totals, broadcast_vectors.value):
                weighted_means = (
                    _row_sums(batch["buckets"], vector)
                    / sizes
                    * batch["trips"].to_numpy()
                )
                total += np.bincount(
                    buckets, np.repeat(weighted_means, sizes), TERM_BUCKETS
                )
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "value": totals.ravel()[cells]})

    partial_sums = documents.select("buckets", "trips").mapInArrow(
        multiply_partition, "cell long, value double"
    )
    sums = summarize(partial_sums, ["cell"], value="sum(value)").toArrow()
    broadcast_vectors.destroy()
    return np.bincount(sums["cell"], sums["value"], vectors.size).reshape(vectors.shape)


def _row_sums(buckets: pa.ListArray, vector: np.ndarray) -> np.ndarray:
    row_indices = np.repeat(np.arange(len(buckets)), buckets.value_lengths().to_numpy())
    return np.bincount(
        row_indices, vector[buckets.flatten().to_numpy()], len(buckets)
    ).astype(float)
