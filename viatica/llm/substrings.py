"""Find and remove duplicate passages in a corpus using prefix doubling.

A window can only be repeated if both its halves are. All short windows are therefore compared
once, and only the repeated ones are doubled in length, until none remain or the target length
is reached (Karp, Miller and Rosenberg, 1972). A longer window's hash is derived from the hashes
of its halves, so later levels do not read the text.

Documents are grouped into blocks of a few megabytes, and windows are hash-partitioned into
buckets of bounded size. Each window is shuffled as eight bytes (its hash and its position in
the block), packed with the other windows for the same bucket. Each block deduplicates the
windows it sends for comparison, and each bucket is read in batches and stores each hash once.
Memory use is thus unaffected by skew, even if a passage appears in a third of the corpus.

Hash collisions cause false positives: with the default sizes, about one in ten million of the
unique windows whose halves are both repeated. There are no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from viatica.llm.arrays import (
    combine_hashes,
    window_coverage_mask,
    lengths_to_offsets,
    duplicate_mask,
    run_offsets,
    mix64,
    segment_sums,
)
from viatica.llm.batches import (
    binary_array,
    flatten_binary,
    coalesce_batches,
    configure_workers,
    iter_slices,
)
from viatica.llm.words import Words
from viatica.operators.frames import union_all
from viatica.session import session_defaults, get_shuffle_partitions
from viatica.sources.scratch import delete_materialized, materialize

INITIAL_WINDOW_LENGTH = 9
BLOCK_BYTES = 4 << 20
WINDOWS_PER_BUCKET = 2_000_000
BUCKETS_PER_PARTITION = 4
BLOCKS_PER_BATCH = 5

# Each level is materialized, so its shuffle files can be deleted without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_PACKED_WINDOWS_SCHEMA = "block long, bucket long, windows binary"
_CANDIDATES_SCHEMA = f"{_PACKED_WINDOWS_SCHEMA}, is_repeated boolean"
# Sentinel block id for a window that has already been emitted.
_REPORTED = -1


def remove_repeated_passages(
    docs: DataFrame,
    window: int,
    first_length: int = INITIAL_WINDOW_LENGTH,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` consecutive words that occurs more than once.

    All occurrences are removed, within and across documents, and repeats are detected on the
    original input. Each output row has ``doc_id``, ``n_words``, ``n_removed`` and the remaining
    ``text``. A word is removed along with its trailing whitespace, and null text becomes empty.
    Duplicate rows count as repeats of each other, ids may be null, and other columns are dropped.
    """
    if window < 1 or first_length < 1:
        raise ValueError("window and first_length must be positive")
    blocks, layout = _store_in_blocks(docs, block_bytes)
    *_, (_, repeats) = _iter_repeats_by_length(
        blocks, layout, min(first_length, window), window
    )

    def remove_from_block(texts: pa.Table, packed: pa.Table) -> pa.Table:
        return _remove_windows(
            texts.sort_by("first_place"), layout.unpack(packed)[0], window
        )

    schema = f"doc_id {blocks.dtypes[0][1]}, n_words long, n_removed long, text string"
    return (
        blocks.groupBy("block")
        .cogroup(repeats.groupBy("block"))
        .applyInArrow(remove_from_block, schema)
    )


def profile_repeated_windows(
    docs: DataFrame,
    first_length: int = INITIAL_WINDOW_LENGTH,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Count ``repeated_windows`` at each doubled ``length`` that has any, to help choose a window length."""
    blocks, layout = _store_in_blocks(docs, block_bytes)

    def count_windows(packed: pa.Table) -> pa.Table:
        return pa.table({"found": [len(layout.unpack(packed)[0])]})

    counts = []
    for length, repeats in _iter_repeats_by_length(
        blocks, layout, first_length, math.inf
    ):
        per_block = repeats.groupBy("block").applyInArrow(count_windows, "found long")
        counts.append(
            materialize(
                per_block.selectExpr(
                    f"{length}L AS length", "sum(found) AS repeated_windows"
                )
            )
        )
    delete_materialized(blocks)
    return union_all(counts).filter("repeated_windows > 0")


@dataclass(frozen=True)
class _WindowLayout:
    """Bit layout of a packed window: high hash bits select the bucket, low bits are stored above the position."""

    buckets: int
    place_bits: int
    lot_bytes: int

    def pack(
        self, block_id: int, positions: np.ndarray, hashes: np.ndarray
    ) -> pa.Table:
        """Pack a block's windows into ``_CANDIDATES_SCHEMA`` rows, flagging in-block duplicates as repeated."""
        order = np.argsort(hashes)
        hashes = hashes[order]
        buckets = ((hashes >> 32) * np.uint64(self.buckets) >> 32).astype(np.int64)
        windows = hashes << self.place_bits | positions[order].astype(np.uint64)
        tables = []
        for is_repeated, selected in (
            (False, run_offsets(hashes)[:-1]),
            (True, duplicate_mask(hashes)),
        ):
            offsets = run_offsets(buckets[selected])
            columns = {
                "block": np.full(len(offsets) - 1, block_id),
                "bucket": buckets[selected][offsets[:-1]],
                "windows": binary_array(windows[selected], offsets),
                "is_repeated": np.full(len(offsets) - 1, is_repeated),
            }
            tables.append(pa.table(columns))
        return pa.concat_tables(tables)

    def unpack(self, packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct positions of a block's packed windows, and their hashes."""
        windows, offsets = _unpack_windows(packed)
        buckets = np.repeat(
            packed["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
        )
        positions, first_idx = np.unique(
            (windows & (2**self.place_bits - 1)).astype(np.int64), return_index=True
        )
        return positions, mix64(
            combine_hashes(buckets[first_idx], windows[first_idx] >> self.place_bits)
        )


class _Bucket:
    """Deduplication state for a bucket: one window per hash seen so far, with its source block."""

    def __init__(self, bucket_id: int, place_bits: int) -> None:
        self._number = bucket_id
        self._place_bits = place_bits
        self._windows = np.empty(0, np.uint64)
        self._blocks = np.empty(0, np.int64)

    def new_repeats(self, packed: pa.Table) -> pa.RecordBatch:
        """Add windows and return newly detected repeats, including earlier windows, as ``_PACKED_WINDOWS_SCHEMA``."""
        incoming, offsets = _unpack_windows(packed)
        windows = np.concatenate([self._windows, incoming])
        blocks = np.concatenate(
            [self._blocks, np.repeat(packed["block"].to_numpy(), np.diff(offsets))]
        )
        order = np.argsort(windows)
        hashes = windows[order] >> self._place_bits
        is_repeated, is_first = np.zeros((2, len(windows)), bool)
        is_repeated[order[duplicate_mask(hashes)]] = True
        is_first[order[run_offsets(hashes)[:-1]]] = True
        self._windows, self._blocks = (
            windows[is_first],
            np.where(is_repeated, _REPORTED, blocks)[is_first],
        )

        repeat_idx = np.flatnonzero(is_repeated & (blocks != _REPORTED))
        offsets = run_offsets(blocks[repeat_idx])
        return pa.record_batch(
            {
                "block": blocks[repeat_idx[offsets[:-1]]],
                "bucket": np.full(len(offsets) - 1, self._number),
                "windows": binary_array(windows[repeat_idx], offsets),
            }
        )


def _store_in_blocks(
    docs: DataFrame, block_bytes: int
) -> tuple[DataFrame, _WindowLayout]:
    """Materialize each document with a ``block`` id and word positions in that block starting at ``first_place``."""
    configure_workers(docs.sparkSession)

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in iter_slices(batch["text"], block_bytes)
        )
        for block_id, chunk in enumerate(chunks, TaskContext.get().partitionId() << 32):
            # One padding position after each text stops windows from extending into the next document.
            offsets = lengths_to_offsets(Words(chunk["text"]).counts + 1)
            block_cols = {
                "block": np.full(len(chunk), block_id),
                "first_place": offsets[:-1],
                "end_place": offsets[1:],
            }
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "text": chunk["text"], **block_cols}
            )

    texts = docs.selectExpr("doc_id", "CAST(text AS string) AS text")
    schema = f"doc_id {texts.dtypes[0][1]}, text string, block long, first_place long, end_place long"
    blocks = materialize(texts.mapInArrow(assign_blocks, schema), compression="zstd")
    n_positions, max_end = blocks.selectExpr(
        "nvl(sum(end_place - first_place), 0)", "nvl(max(end_place), 1)"
    ).first()
    n_buckets = max(
        n_positions // WINDOWS_PER_BUCKET + 1,
        BUCKETS_PER_PARTITION * get_shuffle_partitions(docs.sparkSession),
    )
    return blocks, _WindowLayout(
        n_buckets, max_end.bit_length(), BLOCKS_PER_BATCH * block_bytes
    )


def _iter_repeats_by_length(
    blocks: DataFrame, layout: _WindowLayout, length: int, max_length: float
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each length with its packed repeated windows. Each DataFrame is valid only until the next is yielded."""
    repeats = _filter_repeated_windows(
        _build_initial_windows(blocks, layout, length), layout
    )
    yield length, repeats
    while length < max_length and not repeats.isEmpty():
        # Overlap the two halves if doubling would exceed max_length.
        shift = min(length, max_length - length)
        previous = repeats
        repeats = _filter_repeated_windows(
            _extend_windows(repeats, layout, shift), layout
        )
        delete_materialized(previous)
        length += shift
        yield length, repeats


def _build_initial_windows(
    blocks: DataFrame, layout: _WindowLayout, length: int
) -> DataFrame:
    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[a:b]
            for batch in batches
            for a, b in pairwise(run_offsets(batch["block"].to_numpy()))
        ):
            words = Words(chunk["text"])
            text_idx, starts, hashes = words.windows(length)
            positions = (
                starts + (chunk["first_place"].to_numpy() - words.edges[:-1])[text_idx]
            )
            yield from layout.pack(
                chunk["block"][0].as_py(), positions, hashes
            ).to_batches()

    return blocks.select("block", "first_place", "text").mapInArrow(
        hash_windows, _CANDIDATES_SCHEMA
    )


def _extend_windows(repeats: DataFrame, layout: _WindowLayout, shift: int) -> DataFrame:
    """Build longer candidates from pairs of repeated windows that start ``shift`` words apart."""

    def extend(packed: pa.Table) -> pa.Table:
        positions, hashes = layout.unpack(packed)
        right_idx = np.minimum(
            np.searchsorted(positions, positions + shift), len(positions) - 1
        )
        has_pair = positions[right_idx] == positions + shift
        return layout.pack(
            packed["block"][0].as_py(),
            positions[has_pair],
            mix64(combine_hashes(hashes, hashes[right_idx])[has_pair]),
        )

    return repeats.groupBy("block").applyInArrow(extend, _CANDIDATES_SCHEMA)


def _filter_repeated_windows(candidates: DataFrame, layout: _WindowLayout) -> DataFrame:
    """Materialize the repeated candidates. Known repeats are salted to avoid skew and skip the comparison."""

    def find_repeats(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bucket = _Bucket(key[0].as_py(), layout.place_bits)
        for batch in coalesce_batches(batches, layout.lot_bytes):
            packed = batch.select(["block", "bucket", "windows"])
            yield from packed.filter(batch["is_repeated"]).to_batches()
            yield bucket.new_repeats(packed.filter(pc.invert(batch["is_repeated"])))

    salted = candidates.selectExpr(
        "*",
        f"pmod(bucket + if(is_repeated, hash(block), 0), {layout.buckets}) AS route",
    )
    with session_defaults(candidates.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(
            salted.groupBy("route").applyInArrow(find_repeats, _PACKED_WINDOWS_SCHEMA),
            compression="none",
        )


def _unpack_windows(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_binary(packed["windows"])
    return data.view(np.uint64), offsets // 8


def _remove_windows(block: pa.Table, positions: np.ndarray, length: int) -> pa.Table:
    words = Words(block["text"])
    padding_before = (
        np.searchsorted(block["first_place"].to_numpy(), positions, "right") - 1
    )
    is_removed = window_coverage_mask(
        positions - padding_before, length, len(words.starts)
    )
    text_ends = np.repeat(words.text_edges[1:], words.counts)
    ends = np.minimum(
        np.append(words.starts[1:], len(words.data))[: len(text_ends)], text_ends
    )
    deltas = np.zeros(len(words.data) + 1, np.int8)
    deltas[words.starts[is_removed]] += 1
    deltas[ends[is_removed]] -= 1
    output_lengths = np.diff(words.text_edges) - segment_sums(
        (ends - words.starts) * is_removed, words.edges
    )
    text = binary_array(
        words.data[np.cumsum(deltas[:-1], dtype=np.int8) == 0],
        lengths_to_offsets(output_lengths),
    )
    counts = {
        "n_words": words.counts,
        "n_removed": segment_sums(is_removed, words.edges),
    }
    return pa.table(
        {"doc_id": block["doc_id"], **counts, "text": text.view(pa.string())}
    )
