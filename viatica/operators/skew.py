"""Joins for skewed data, where a single key may account for a large share of the rows.

Adaptive query execution splits a skewed partition only above a size threshold, and only if no
downstream step relies on the partitioning. Salting works in every plan and under any session settings.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from viatica.operators.frames import summarize
from viatica.session import get_shuffle_partitions

ROW_ID_EXPR = "monotonically_increasing_id()"

SALTS_PER_PARTITION = 4
SAMPLE_FRACTION = 0.01
# Below this count, a key's estimated frequency is mostly sampling noise.
MIN_SAMPLED_ROWS = 20

BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 48

# A Bloom filter has at most this many 64-bit words, so that it can always be broadcast.
FILTER_WORDS = 1 << 19
_BITS_PER_KEY = 4


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str = ROW_ID_EXPR,
    source: DataFrame | None = None,
) -> DataFrame:
    """Broadcast-join ``lookup`` if it is small enough, to avoid shuffling ``rows``; otherwise use ``salted_join``.

    Measuring the lookup takes an extra scan, so it should be read directly from files.
    """
    if not fits_broadcast(lookup):
        # Without the hint, Spark might still broadcast the lookup based on its compressed file size.
        return salted_join(
            rows, lookup.hint("merge"), keys, how, spread_by=spread_by, source=source
        )
    return _broadcast_join(rows, lookup, keys, how)


def sparse_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str = ROW_ID_EXPR,
) -> DataFrame:
    """Join like ``lookup_join`` when few ``rows`` match ``lookup``, avoiding a shuffle of the rest.

    A lookup too large to broadcast is reduced to a Bloom filter, and only the rows that pass it
    are shuffled for the exact join. Beyond roughly ten million keys the false positive rate
    grows, which does not affect the result. The Bloom filter path scans ``rows`` twice, so they
    should be read directly from files.
    """
    if fits_broadcast(lookup):
        return _broadcast_join(rows, lookup, keys, how)
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"pmod({key_hash}, {FILTER_WORDS}) AS _word"
    bit_mask = " | ".join(
        f"(1L << int(({key_hash} >> {32 + 6 * n}) & 63))" for n in range(_BITS_PER_KEY)
    )
    bloom_filter = summarize(lookup, [word_index], _set=f"bit_or({bit_mask})")
    probed = rows.selectExpr("*", word_index, f"{bit_mask} AS _bits").join(
        broadcast(bloom_filter), "_word", "left"
    )
    might_match = expr("(nvl(_set, 0) & _bits) = _bits")
    candidates = probed.filter(might_match).select(rows.columns)
    unmatched = probed.filter(~might_match).select(rows.columns)
    joined = salted_join(
        candidates, lookup.hint("merge"), keys, how, spread_by=spread_by, source=rows
    )
    keeps_unmatched = {
        "inner": False,
        "left_semi": False,
        "left": True,
        "left_anti": True,
    }[how]
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if keeps_unmatched
        else joined
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` fit in ``BROADCAST_BYTES`` of memory, using a scan rather than plan estimates."""
    size_bytes = rows.selectExpr(
        f"sum({_ROW_OVERHEAD_BYTES} + octet_length(CAST(struct(*) AS string)))"
    ).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str = ROW_ID_EXPR,
    source: DataFrame | None = None,
) -> DataFrame:
    """Perform a salted inner, left, semi or anti join of ``rows`` to a ``lookup`` with few rows per key.

    Each hot key's rows are distributed over a number of salts based on its frequency, and its
    lookup rows are replicated for each salt. Hot keys are detected by sampling, which does not
    affect the result.

    The defaults suit rows read directly from files. For shuffled rows, pass a ``spread_by``
    expression that varies within a key and is deterministic across task retries, and a
    ``source`` with the same keys that is cheap to sample.
    """
    salts = build_salt_count_expr(rows if source is None else source, keys)
    return join_with_salts(rows, lookup, keys, salts, how, spread_by=spread_by)


def join_with_salts(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salts: str | None,
    how: str = "inner",
    *,
    spread_by: str,
) -> DataFrame:
    """Join like ``salted_join``, reusing ``salts`` from ``build_salt_count_expr`` so a loop samples only once."""
    key_hash = f"xxhash64({', '.join(keys)})"
    row_join_key = lookup_join_key = key_hash
    if salts:
        row_join_key = f"{key_hash} ^ pmod(hash({spread_by}), {salts})"
        lookup_join_key = f"{key_hash} ^ _salt"
        lookup = lookup.selectExpr("*", f"explode(sequence(0, {salts} - 1)) AS _salt")
    # Using the hash as the first join key also avoids comparing long, similar strings in the sort.
    joined = rows.selectExpr("*", f"{row_join_key} AS _lane").join(
        lookup.selectExpr("*", f"{lookup_join_key} AS _lane"), ["_lane", *keys], how
    )
    return _select_left_columns_first(joined.drop("_lane", "_salt"), rows)


def build_salt_count_expr(rows: DataFrame, keys: Sequence[str]) -> str | None:
    """Build a SQL expression for the number of salts per key, or return ``None`` if no key needs salting.

    Each salt should hold at most ``1 / SALTS_PER_PARTITION`` of a partition's rows. Since key
    frequencies sum to one, the partition count bounds both the hot keys and their salts.
    Inputs with a single partition are not sampled.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    hashes = rows.selectExpr(f"{key_hash} AS key_hash")
    if hashes.rdd.getNumPartitions() <= 1:
        return None
    total_salts = SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    counts = hashes.sample(SAMPLE_FRACTION, seed=0).rollup("key_hash").count()
    top_counts = dict(
        counts.filter(f"count >= {MIN_SAMPLED_ROWS}")
        .orderBy(desc("count"))
        .take(total_salts + 1)
    )
    sample_size = top_counts.pop(None, 0)
    hot_keys = defaultdict(list)
    for hash_value, count in top_counts.items():
        if count * total_salts > sample_size:
            hot_keys[
                2 ** math.ceil(math.log2(count * total_salts / sample_size))
            ].append(str(hash_value))
    cases = " ".join(
        f"WHEN {key_hash} IN ({', '.join(values)}) THEN {salts}"
        for salts, values in hot_keys.items()
    )
    return f"CASE {cases} ELSE 1 END" if hot_keys else None


def _broadcast_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    return _select_left_columns_first(
        rows.join(broadcast(lookup), list(keys), how), rows
    )


def _select_left_columns_first(joined: DataFrame, rows: DataFrame) -> DataFrame:
    return joined.selectExpr(
        *rows.columns, *(name for name in joined.columns if name not in rows.columns)
    )
