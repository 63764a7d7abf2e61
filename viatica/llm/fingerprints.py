"""Homomorphic multiset fingerprints of a text's paragraphs, implemented in native Spark SQL.

Each paragraph is hashed to a wide vector, and a text's fingerprint is the sum of these vectors
modulo 2**32 in every lane (based on Bellare and Micciancio, 1997). The fingerprint is therefore
independent of paragraph order and can be updated incrementally: inserting or deleting a paragraph
is an addition or subtraction that does not need to read the rest of the text.

A paragraph's lane values are small and zero-centred, so the sum is also a random projection, and
the angle between two fingerprints estimates the paragraph overlap of their texts. The
fingerprints detect accidental changes but are not secure against deliberate forgery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    greatest,
    least,
    lit,
    lower,
    sha2,
    shiftleft,
    shiftright,
    split,
    sqrt,
    substring,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from viatica.operators.skew import salted_join

FINGERPRINT_DIMENSIONS = 128
_TERM_BITS = 12


def fingerprint(
    text: Column | str = "text", lanes: int = FINGERPRINT_DIMENSIONS
) -> Column:
    """Compute the fingerprint of a text as an array of ``lanes`` integers.

    Paragraphs are the non-empty segments between line feeds, and duplicates count once per
    occurrence. Null or empty text produces an all-zero fingerprint.
    """
    paragraphs = array_remove(split(coalesce(text, lit("")), "\n"), "")
    digests = transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256)))

    def add_paragraph(totals: Column, digest: Column) -> Column:
        # Force terms to be odd, so a repeated paragraph cannot sum to zero with fewer than 2**32 copies.
        return transform(
            totals,
            lambda total, lane: total
            + shiftright(xxhash64(lane, digest), 64 - _TERM_BITS).bitwiseOR(1),
        )

    zeros = array_repeat(lit(0).cast("long"), lanes)
    return aggregate(
        digests, zeros, add_paragraph, lambda totals: transform(totals, _wrap_to_int32)
    )


def add_fingerprints(base: Column | str, delta: Column | str) -> Column:
    """Return the fingerprint after inserting paragraphs whose fingerprint is ``delta``."""
    return zip_with(base, delta, lambda a, b: _wrap_to_int32(a.cast("long") + b))


def subtract_fingerprints(base: Column | str, delta: Column | str) -> Column:
    """Return the fingerprint after deleting paragraphs whose fingerprint is ``delta``."""
    return zip_with(base, delta, lambda a, b: _wrap_to_int32(a.cast("long") - b))


def estimate_cosine_similarity(left: Column, right: Column) -> Column:
    """Estimate the cosine similarity (0 to 1) of two texts' paragraph counts; exactly 1 for equal fingerprints.

    The standard error is at most ``1 / sqrt(lanes)``. An empty text has similarity 0 to any non-empty text.
    """
    cosine = try_divide(
        _dot_product(left, right),
        sqrt(_dot_product(left, left) * _dot_product(right, right)),
    )
    return when(left == right, 1.0).otherwise(
        least(greatest(cosine, lit(0.0)), lit(1.0))
    )


def fingerprint_to_hex(lanes: Column | str) -> Column:
    """Format a fingerprint as a string with eight lowercase hex digits per lane."""
    return lower(
        array_join(
            transform(lanes, lambda lane: substring(F.hex(lane + lit(2**33)), -8, 8)),
            "",
        )
    )


def fingerprint_documents(
    docs: DataFrame, lanes: int = FINGERPRINT_DIMENSIONS
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, including duplicate and null ids, without a shuffle."""
    return docs.select("doc_id", fingerprint("text", lanes).alias("fingerprint"))


def apply_edits(
    fingerprints: DataFrame, edits: DataFrame, lanes: int = FINGERPRINT_DIMENSIONS
) -> DataFrame:
    """Incrementally update stored fingerprints without reading their texts.

    Each edit has a ``doc_id`` and the ``inserted`` and ``deleted`` paragraphs, either of which may
    be null. All edits are applied, and order does not matter. Edits with an unknown or null id are ignored.
    """
    delta = subtract_fingerprints(
        fingerprint("inserted", lanes), fingerprint("deleted", lanes)
    )
    deltas_df = aggregate_fingerprints(
        edits.select("doc_id", delta.alias("fingerprint")), "doc_id", lanes=lanes
    )
    joined_df = salted_join(
        fingerprints.select("doc_id", "fingerprint"),
        deltas_df.toDF("doc_id", "net"),
        ["doc_id"],
        "left",
    )
    return joined_df.select(
        "doc_id",
        coalesce(add_fingerprints("fingerprint", "net"), "fingerprint").alias(
            "fingerprint"
        ),
    )


def aggregate_fingerprints(
    fingerprints: DataFrame, *keys: str, lanes: int = FINGERPRINT_DIMENSIONS
) -> DataFrame:
    """Sum fingerprints into one ``fingerprint`` per group, or one for the whole corpus if no keys are given.

    Use this to check whether two copies of a corpus contain the same text, regardless of ordering or
    sharding. Each task partially aggregates its own rows first, so groups can be any size.
    """
    # Sum the low and high 16 bits of each lane separately, so up to 2**47 rows fit in a long without overflow.
    low_sums = (
        F.sum(col("fingerprint")[lane].bitwiseAND(0xFFFF)) for lane in range(lanes)
    )
    high_sums = (
        F.sum(shiftright(col("fingerprint")[lane], 16)) for lane in range(lanes)
    )
    total = zip_with(
        array(*low_sums),
        array(*high_sums),
        lambda low, high: coalesce(
            _wrap_to_int32(low + shiftleft(high.bitwiseAND(0xFFFF), 16)), lit(0)
        ),
    )
    return fingerprints.groupBy(*keys).agg(total.alias("fingerprint"))


def _wrap_to_int32(value: Column) -> Column:
    """Wrap a long modulo 2**32 to a signed 32-bit integer."""
    return shiftright(shiftleft(value, 32), 32).cast("int")


def _dot_product(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a.cast("double") * b),
        lit(0.0),
        lambda acc, x: acc + x,
    )
