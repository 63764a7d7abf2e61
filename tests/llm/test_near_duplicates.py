"""Test Golay blocking keys against every bit-error pattern, and clusters against an all-pairs comparison."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations, combinations_with_replacement

import numpy as np
import pytest
import xxhash

from tests.brute_force import merge_overlapping_groups
from tests.llm.corpus import edge_case_rows, split_words
from tests.support import assert_rows_equal, largest_task_share
from viatica.llm import golay
from viatica.llm.components import find_connected_components
from viatica.llm.near_duplicates import (
    build_similarity_edges,
    drop_near_duplicates,
    generate_golay_keys,
)
from viatica.llm.queries import near_duplicate_documents


def reference_simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if (hashes >> bit & 1).sum() > len(hashes) / 2
    )


def pairs_within_distance(values, distance: int = 4) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(set(values), 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    """Return (document ID, fingerprint, smallest ID in the cluster, cluster) for each row."""
    fingerprints = [reference_simhash(text) for _, text, *_ in rows]
    cluster_by_fingerprint = {
        value: cluster
        for cluster in merge_overlapping_groups(pairs_within_distance(fingerprints))
        for value in cluster
    }
    clusters = [cluster_by_fingerprint.get(value, value) for value in fingerprints]
    ids_by_cluster = defaultdict(set)
    for row, cluster in zip(rows, clusters):
        ids_by_cluster[cluster] |= {row[0]} - {None}
    return [
        (row[0], f"{value:016x}", min(ids_by_cluster[c], default=None), c)
        for row, value, c in zip(rows, fingerprints, clusters)
    ]


def blocking_keys_by_value(values: list[int], distance: int) -> dict[int, set[int]]:
    keys = defaultdict(set)
    for batch_values, batch_keys in golay.generate_fuzzy_keys(
        np.array(values, np.uint64), distance
    ):
        for value, key in zip(batch_values.tolist(), batch_keys.tolist()):
            keys[value].add(key)
    return keys


def test_words_two_bits_apart_share_one_of_at_most_six_codewords():
    # The code is linear, so testing the words whose data bits are all zero covers every case.
    errors = [
        1 << a | 1 << b
        for a, b in combinations_with_replacement(range(golay.WORD_BITS), 2)
    ]
    words = np.unique(np.arange(2048)[:, None] ^ np.array(errors))
    indices_by_word = defaultdict(set)
    rows, codeword_indices = golay.find_nearby_codewords(words)
    for word, index in zip(words[rows].tolist(), codeword_indices.tolist()):
        indices_by_word[word].add(index)
    assert {len(codeword_indices) for codeword_indices in indices_by_word.values()} == {
        1,
        6,
    }
    assert all(
        indices_by_word[word] & indices_by_word[word ^ error]
        for word in range(2048)
        for error in errors
    )


@pytest.mark.parametrize("distance", range(golay.MAX_SUPPORTED_DISTANCE + 1))
def test_similar_fingerprints_share_a_key_and_unrelated_ones_rarely_collide(distance):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(3000)]
    perturbed = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), distance))
        for value in values
    ]
    keys = blocking_keys_by_value(values + perturbed, distance)
    assert all(keys[a] & keys[b] for a, b in zip(values, perturbed))
    assert sum(bool(keys[a] & keys[b]) for a, b in zip(values, values[1:])) <= 5


def test_clusters_match_brute_force(spark, corpus):
    corpus_dir, rows = corpus
    assert_rows_equal(
        near_duplicate_documents(spark, corpus_dir),
        [row[:3] for row in brute_force_clusters(rows)],
    )


def test_keeps_exactly_one_row_per_cluster(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        {
            cluster: (min_id,)
            for _, _, min_id, cluster in brute_force_clusters(edge_case_rows())
        }.values(),
    )


def test_splitting_skewed_keys_preserves_connectivity(spark, spread_out):
    rng = random.Random(6)
    values = list({-(2**63) + rng.getrandbits(24) for _ in range(900)})
    edges_df = build_similarity_edges(
        spark.createDataFrame(zip(values), "fingerprint long"), 4, part_size=32
    )
    assert merge_overlapping_groups(
        list(map(tuple, edges_df.collect()))
    ) == merge_overlapping_groups(pairs_within_distance(values))
    assert largest_task_share(edges_df) < 0.25


def test_key_generation_parallelizes_single_partition_input(spark):
    fingerprints_df = spark.range(2000, numPartitions=1).selectExpr(
        "xxhash64(id) AS fingerprint"
    )
    assert (
        largest_task_share(generate_golay_keys(fingerprints_df, 4, per_task=200)) < 0.15
    )


def test_rejects_unsupported_hamming_distance(spark):
    with pytest.raises(ValueError, match="from 0 to 5"):
        build_similarity_edges(spark.range(1).toDF("fingerprint"), 6)


def test_connected_components_merge_across_partitions(spark):
    rng = random.Random(7)
    edges = [(n, n + 1) for n in range(400)] + [
        (-5, leaf) for leaf in range(1000, 1300)
    ]
    edges += [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(180)]
    nodes_by_component = defaultdict(set)
    for node, component_id in find_connected_components(
        spark.createDataFrame([*edges, (9, 9)], "src long, dst long"), 200
    ).collect():
        nodes_by_component[component_id].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == merge_overlapping_groups(
        edges
    )
