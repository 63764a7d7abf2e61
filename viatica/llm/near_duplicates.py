"""Near-duplicate document detection based on the Hamming distance between SimHash fingerprints.

Fingerprints are deduplicated first, so exact duplicates add no further cost. Distinct fingerprints
are bucketed by Golay key, and the Hamming distance is checked for every pair in a bucket. Each
bucket emits only enough edges to keep its components connected, rather than all matching pairs.

Hot keys are split into parts, with one bucket for each pair of parts. This bounds the bucket size
under skew without missing any pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame

from viatica.llm import golay
from viatica.llm.batches import as_bytes, map_text_column
from viatica.llm.components import find_connected_components, union_labels
from viatica.llm.rows import (
    materialize_document_metrics,
    restore_original_columns,
    materialize_with_row_ids,
)
from viatica.operators.frames import summarize
from viatica.operators.skew import lookup_join
from viatica.shipping import ship_package
from viatica.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42
# Approximate maximum number of fingerprints per bucket; a bucket that pairs two parts holds twice as many.
PART_SIZE = 2048
# Each fingerprint expands to about 100 keys, so a task gets far fewer fingerprints than a file split holds.
FINGERPRINTS_PER_TASK = 250_000
_SAMPLES_PER_PART = 32
_HASH_BATCH_SIZE = 1 << 16


def simhash(text: Column | str = "text", shingle_size: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a long.

    Features are the XXH64 hashes of all shingles of ``shingle_size`` words, after ASCII lowercasing;
    a shorter text forms a single shingle. A bit is set if it is set in more than half of the features.
    Null text or text with no words hashes to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> np.ndarray:
        return np.frombuffer(
            b"".join(_simhash(text, shingle_size) for text in as_bytes(texts)), "<i8"
        )

    return map_text_column(compute_fingerprints, pa.int64(), text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and each
    connected component is identified by its smallest id. Null and empty texts have fingerprint 0
    and are matched normally. Duplicate rows are preserved. Null ids sort last, so ``component_id``
    is null only if every id in the group is null. Other columns are dropped.
    """
    grouped = _with_canonical_rows(
        materialize_with_row_ids(
            docs, doc_id="doc_id", fingerprint=simhash("text", shingle_size)
        ),
        max_distance,
    )
    return grouped.selectExpr(
        "doc_id", "fingerprint", "nvl(keeper.doc_id, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the smallest id per ``find_near_duplicate_groups`` group, preserving all columns."""
    metrics, originals = materialize_document_metrics(
        docs, doc_id="doc_id", fingerprint=simhash("text", shingle_size)
    )
    duplicates = materialize(
        _with_canonical_rows(metrics, max_distance)
        .filter("keeper.tag <> tag")
        .select("tag")
    )
    return restore_original_columns(
        lookup_join(
            originals, duplicates, ["tag"], "left_anti", spread_by="tag", source=metrics
        )
    )


def build_similarity_edges(
    fingerprints: DataFrame, max_distance: int, part_size: int = PART_SIZE
) -> DataFrame:
    """Build ``src``/``dst`` edges with the same connectivity as all ``fingerprint`` pairs within ``max_distance``.

    The fingerprints must be distinct and should be read directly from files. The number of parts
    per key is estimated from a sample, which does not affect the resulting components.
    """
    if not 0 <= max_distance <= golay.MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"distance must be from 0 to {golay.MAX_SUPPORTED_DISTANCE}")
    sample_modulus = max(1, part_size // _SAMPLES_PER_PART)
    sampled_keys = generate_golay_keys(
        fingerprints.filter(f"pmod(xxhash64(fingerprint), {sample_modulus}) = 0"),
        max_distance,
    )
    hot_keys = summarize(
        sampled_keys, ["key"], parts=f"ceil(count(*) * {sample_modulus} / {part_size})"
    ).filter("parts > 1")
    keys = generate_golay_keys(fingerprints, max_distance)
    part_pairs = lookup_join(
        keys, materialize(hot_keys), ["key"], "left", spread_by="fingerprint"
    ).selectExpr(
        "*",
        "pmod(hash(fingerprint), nvl(parts, 1)) AS own",
        "explode(sequence(0, nvl(parts, 1) - 1)) AS other",
    )
    buckets = part_pairs.selectExpr(
        "xxhash64(key, least(own, other), greatest(own, other)) AS bucket",
        "fingerprint",
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _find_spanning_edges(*chunk, max_distance)
            for chunk in _iter_complete_buckets(batches)
        )

    return (
        buckets.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(verify_candidates, "src long, dst long")
    )


def generate_golay_keys(
    fingerprints: DataFrame, max_distance: int, per_task: int = FINGERPRINTS_PER_TASK
) -> DataFrame:
    """Return one row per ``fingerprint`` and Golay ``key``. Fingerprints within ``max_distance`` bits share a key."""

    def expand_to_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key_fingerprints, keys in golay.generate_fuzzy_keys(
                batch["fingerprint"].to_numpy().view(np.uint64), max_distance
            ):
                yield pa.record_batch(
                    {
                        "fingerprint": key_fingerprints.view(np.int64),
                        "key": keys.view(np.int64),
                    }
                )

    spark = fingerprints.sparkSession
    ship_package(spark)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, fingerprints.count() // per_task + 1
    )
    return fingerprints.repartition(num_partitions, "fingerprint").mapInArrow(
        expand_to_keys, "fingerprint long, key long"
    )


def _with_canonical_rows(doc_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``keeper``, the ``doc_id`` and ``tag`` of each group's canonical row; null for rows with no duplicates."""
    canonical_expr = "min(struct(doc_id IS NULL AS is_unnamed, doc_id, tag))"
    distinct = materialize(
        summarize(
            doc_fingerprints, ["fingerprint"], keeper=canonical_expr, copies="count(*)"
        )
    )
    components = find_connected_components(
        build_similarity_edges(distinct.select("fingerprint"), max_distance)
    ).toDF("fingerprint", "leader")
    members = materialize(
        distinct.join(components, "fingerprint", "left")
        .filter("leader IS NOT NULL OR copies > 1")
        .selectExpr("fingerprint", "nvl(leader, fingerprint) AS leader", "keeper")
    )
    canonical_by_component = materialize(
        summarize(members, ["leader"], keeper="min(keeper)")
    )
    canonical_by_fingerprint = materialize(
        lookup_join(members.drop("keeper"), canonical_by_component, ["leader"]).drop(
            "leader"
        )
    )
    return lookup_join(
        doc_fingerprints,
        canonical_by_fingerprint,
        ["fingerprint"],
        "left",
        spread_by="tag",
    )


def _simhash(text: bytes, shingle_size: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_size, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _iter_complete_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rechunk batches sorted by bucket into ``(buckets, fingerprints)`` arrays that never split a bucket."""
    pending = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack(
            [pending, [batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield complete
    yield pending


def _find_spanning_edges(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare all pairs within each bucket and return edges from each component's root to its other members."""
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    labels = np.arange(len(nodes))
    bits = fingerprints.view(np.uint64)
    bucket_ends = np.searchsorted(buckets, buckets, "right")
    rows = np.arange(len(buckets))
    for offset in count(1):
        rows = rows[rows + offset < bucket_ends[rows]]
        if not len(rows):
            break
        matches = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
        ]
        labels = union_labels(
            labels, node_indices[matches], node_indices[matches + offset]
        )
    non_roots = np.flatnonzero(labels != np.arange(len(nodes)))
    return pa.record_batch({"src": nodes[labels[non_roots]], "dst": nodes[non_roots]})
