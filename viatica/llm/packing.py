"""Bin packing of document pieces into as few training sequences as possible, without further splitting.

Pieces are sorted by length and assigned to groups round-robin. All groups therefore have the same
bounded size and the same length distribution as the full corpus, so packing them independently
loses almost no efficiency. Only lengths and row identifiers are sent to the packing tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from viatica.llm.arrays import lengths_to_offsets
from viatica.llm.rows import (
    restore_original_columns,
    materialize_with_row_ids,
    row_as_struct,
)
from viatica.llm.swaps import best_fit_decreasing, improve_by_swaps
from viatica.operators.frames import summarize
from viatica.operators.ordered import with_row_numbers
from viatica.shipping import ship_package

PIECES_PER_GROUP = 20_000


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_group: int = PIECES_PER_GROUP
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    Each piece needs a ``doc_id``, which is only a tie-breaker and may be null or duplicated, and a
    ``length`` from 1 to ``capacity``; any other length, including null, raises ``ValueError``. All
    columns are preserved, except that an existing ``sequence_id`` or ``offset`` is overwritten.
    Empty input yields empty output.
    """
    ship_package(pieces.sparkSession)
    materialized = materialize_with_row_ids(
        pieces,
        original=row_as_struct(),
        length=col("length").cast("long"),
        lot=xxhash64("doc_id"),
    )
    short_count, invalid_count = materialized.selectExpr(
        f"count_if(length < {capacity})",
        f"count_if((length BETWEEN 1 AND {capacity}) IS NOT TRUE)",
    ).first()
    if invalid_count:
        raise ValueError(
            f"{invalid_count} pieces do not have a length from 1 to {capacity}"
        )

    def pack(group: pa.Table) -> pa.Table:
        return _pack_group(group.sort_by("number"), capacity)

    ranked = with_row_numbers(
        materialized.select("tag", "length", "lot"), ["length", "lot", "tag"], "number"
    )
    num_groups = max(1, math.ceil(short_count / pieces_per_group))
    short_pieces = ranked.filter(f"length < {capacity}").selectExpr(
        "tag", "length", "number", f"number % {num_groups} AS hand"
    )
    packed_pieces = short_pieces.groupBy("hand").applyInArrow(
        pack, "tag long, sequence_id long, offset long"
    )
    full_length_pieces = ranked.filter(f"length = {capacity}").selectExpr(
        "tag", "number AS sequence_id", "0L AS offset"
    )
    return restore_original_columns(
        materialized.join(packed_pieces.unionByName(full_length_pieces), "tag"),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``ids`` and their ``doc_ids`` and ``offsets``."""
    grouped = summarize(
        packed_pieces,
        ["sequence_id"],
        parts="sort_array(collect_list(struct(offset, doc_id, ids)))",
    )
    return grouped.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (earlier, ids) -> concat(earlier, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def _pack_group(group: pa.Table, capacity: int) -> pa.Table:
    """Bin-pack one group, using the row number of each sequence's first piece as its ``sequence_id``."""
    lengths = group["length"].to_pylist()
    bins = improve_by_swaps(best_fit_decreasing(lengths, capacity), lengths, capacity)
    pieces_per_bin = [len(items) for items in bins]
    packed = group.take(np.concatenate(bins))
    bin_starts = np.repeat(lengths_to_offsets(pieces_per_bin)[:-1], pieces_per_bin)
    group_offsets = lengths_to_offsets(packed["length"].to_numpy())[:-1]
    return pa.table(
        {
            "tag": packed["tag"],
            "sequence_id": packed["number"].take(bin_starts),
            "offset": group_offsets - group_offsets[bin_starts],
        }
    )
