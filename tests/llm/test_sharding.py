"""Test that shards are balanced, follow the consistent hash ring, and stay mostly stable as rows or shards are added."""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import edge_case_rows
from tests.support import assert_rows_equal, get_executed_plan
from viatica.llm.queries import document_shards
from viatica.llm.sharding import assign_shards, write_shards

NUM_KEYS = 6000


def shard_sizes(sharded_df) -> list[int]:
    """Assert that each shard's slots are contiguous from zero, and return the row count per shard."""
    slots_by_shard = defaultdict(list)
    for row in sharded_df.select("shard", "slot").collect():
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [len(slots) for _, slots in sorted(slots_by_shard.items())]


def shards_by_key(spark, num_keys: int, num_shards: int, **options) -> dict[int, int]:
    return dict(
        assign_shards(spark.range(num_keys), num_shards, "id", **options)
        .select("id", "shard")
        .collect()
    )


def test_all_documents_are_assigned_and_shard_sizes_differ_by_at_most_one(
    spark, corpus
):
    data_dir, rows = corpus
    sharded_df = document_shards(spark, data_dir)
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    assert_rows_equal(
        sharded_df.drop("shard", "slot"),
        [(i, len(t) + 16, zlib.crc32(t), "rows", None) for i, t in texts],
    )
    base_size, remainder = divmod(len(rows), 40)
    assert shard_sizes(sharded_df) == [
        size for shard in range(40) if (size := base_size + (shard < remainder))
    ]
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(sharded_df)
    )


def test_clockwise_ring_lookup_skips_only_full_shards(spark):
    virtual_nodes = (
        spark.range(8 * 3)
        .selectExpr("xxhash64('node', int(id div 3), id % 3)", "id div 3")
        .collect()
    )
    node_hashes, node_shards = zip(*sorted(virtual_nodes))
    assignments = shards_by_key(spark, NUM_KEYS, 8, replicas=3, slack=0.1)
    loads = Counter(assignments.values())
    overflow_count = 0
    assert max(loads.values()) <= NUM_KEYS / 8 * 1.1 + 1
    for key, key_hash in (
        spark.range(NUM_KEYS).selectExpr("id", "xxhash64(id)").collect()
    ):
        probe_order = (node_shards * 2)[bisect_left(node_hashes, key_hash) :]
        skipped_shards = probe_order[: probe_order.index(assignments[key])]
        assert all(loads[shard] >= int(NUM_KEYS / 8 * 1.1) for shard in skipped_shards)
        overflow_count += bool(skipped_shards)
    assert overflow_count


def test_adding_a_shard_and_rows_reassigns_few_keys(spark):
    before = shards_by_key(spark, NUM_KEYS, 10)
    after = shards_by_key(spark, NUM_KEYS + 100, 11)
    assert sum(before[key] != after[key] for key in before) < 2 * NUM_KEYS / 11


def test_shards_stay_balanced_with_skewed_null_key(spark):
    skewed_df = spark.range(1000).selectExpr("if(id % 2 = 0, NULL, 'k' || id) AS name")
    assert shard_sizes(assign_shards(skewed_df, 5, "name")) == [200] * 5


def test_sharding_preserves_columns_and_writes_in_slot_order(odd_docs, tmp_path):
    sharded_df = assign_shards(odd_docs, 3, slack=3)
    assert [name.lower() for name in sharded_df.columns] == [
        name.lower() for name in odd_docs.columns
    ]
    assert_rows_equal(
        sharded_df.select("doc_id", "text", "tag.name"),
        [(*row[:2], "tag") for row in edge_case_rows()],
    )

    write_shards(sharded_df.select("text", "shard", "slot"), str(tmp_path / "shards"))
    for shard, size in enumerate(shard_sizes(sharded_df)):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(size))


def test_zero_shard_count_raises(spark):
    with pytest.raises(ValueError, match="positive"):
        assign_shards(spark.range(1), 0, "id")
