"""Weighted mixing of data sources, with each source sampled to its exact budget.

A source's budget consists of a number of full epochs plus a remainder. To fill the remainder,
documents are ordered pseudo-randomly by a hash of their id, using range partitioning so that a
large source is spread over many tasks. Prefix sums of the document sizes locate the cutoff at
which the remainder is exhausted. Only the cutoff is joined back, which avoids shuffling the text.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    split,
    struct,
    when,
    xxhash64,
)

from viatica.llm.rows import (
    materialize_document_metrics,
    restore_original_columns,
    materialize_with_row_ids,
)
from viatica.llm.words import WHITESPACE_CHARS, word_count
from viatica.operators.frames import summarize
from viatica.operators.ordered import with_row_numbers, with_running_totals
from viatica.operators.skew import lookup_join
from viatica.sources.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

_ORDER_COLUMNS = ("lot", "tag")
_SORT_KEY_EXPR = f"struct({', '.join(_ORDER_COLUMNS)})"


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default)))
    )


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    weight = lit([float(weight) for weight in weights])[
        (col("rank") - 1) % len(weights)
    ]
    return lambda sources: with_row_numbers(
        sources, [asc_nulls_last("source")], "rank"
    ).withColumn("weight", weight)


def plan_mixture(
    docs: DataFrame,
    weighting: Weighting,
    scale: float = 1.0,
    most_epochs: float = 2.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, sampled amount (``taken``), ``source``, ``source_size`` and ``target``.

    A total budget of ``scale`` times the corpus size is allocated to the sources by weight. Each
    target is capped at ``most_epochs`` times the source's size, and the excess is redistributed to
    the other sources by weight. The total sampled from a source, including repeats, equals its
    target rounded to an integer; at most one document per source is truncated.

    Sizes default to word counts; pass ``size`` to use another measure, such as token counts. Null
    or negative sizes count as 0. A null source is treated as a regular source. Rows with duplicate
    or null ids are counted separately and are adjacent in the sampling order. Other columns are
    dropped, and empty input yields empty output.
    """
    size = greatest((word_count() if size is None else size).cast("long"), lit(0))
    sizes = materialize_with_row_ids(
        docs,
        doc_id="doc_id",
        size=size,
        **_build_sampling_keys("source", "doc_id", seed),
    )
    planned = lookup_join(
        sizes,
        _compute_cutoffs(sizes, weighting, scale, most_epochs),
        ["origin"],
        spread_by="tag",
    )
    sampled_size_expr = f"epochs * size + CASE WHEN {_SORT_KEY_EXPR} < cut THEN size WHEN {_SORT_KEY_EXPR} = cut THEN part ELSE 0 END AS taken"
    return planned.selectExpr(
        "doc_id", "size", "source_size", "target", sampled_size_expr, "origin.source"
    )


def mix_documents(
    docs: DataFrame,
    weighting: Weighting,
    scale: float = 1.0,
    most_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Build the mixture defined by ``plan_mixture``, emitting each row once per zero-based ``epoch`` that samples it.

    The ``text`` at a source's cutoff is truncated after the last word within budget. Documents with
    no words are dropped. Other columns are preserved, except that an existing ``epoch`` is overwritten.
    """
    sizes, originals = materialize_document_metrics(
        docs, size=word_count(), **_build_sampling_keys("source", "doc_id", seed)
    )
    keyed = originals.withColumns(
        _build_sampling_keys("original.source", "original.doc_id", seed)
    )
    planned = lookup_join(
        keyed,
        _compute_cutoffs(sizes, weighting, scale, most_epochs),
        ["origin"],
        spread_by="tag",
        source=sizes,
    )
    text = col("original.text")
    replicated = (
        planned.filter(text.rlike(f"[^{WHITESPACE_CHARS}]"))
        .selectExpr("*", f"int(epochs) + if({_SORT_KEY_EXPR} <= cut, 1, 0) AS copies")
        .filter("copies > 0")
        .selectExpr("*", "explode(sequence(0, copies - 1)) AS epoch")
    )
    words = split(text, f"(?<=[^{WHITESPACE_CHARS}])(?=[{WHITESPACE_CHARS}])")
    truncated_text = array_join(F.slice(words, 1, replicated.part.cast("int")), "")
    output_text = when(
        expr(f"epoch = epochs AND {_SORT_KEY_EXPR} = cut AND is_partial"),
        truncated_text,
    ).otherwise(text)
    return restore_original_columns(
        replicated.withColumn("text", output_text), "text", "epoch"
    )


def _build_sampling_keys(
    source_col: str, doc_id_col: str, seed: int
) -> dict[str, Column]:
    """Build the pseudo-random sort key ``lot`` and the null-safe join key ``origin`` (the source in a struct)."""
    return {
        "origin": struct(col(source_col).alias("source")),
        "lot": xxhash64(lit(seed), doc_id_col),
    }


def _compute_cutoffs(
    sizes: DataFrame, weighting: Weighting, scale: float, most_epochs: float
) -> DataFrame:
    """Compute each source's budget, plus the sort key (``cut``) and sampled size (``part``) of its cutoff document."""
    if scale < 0 or most_epochs < 0:
        raise ValueError("scale and most_epochs must not be negative")
    sources = materialize(
        summarize(sizes, ["origin.source AS source"], source_size="sum(size)")
    )
    budgets = _compute_budgets(materialize(weighting(sources)), scale, most_epochs)
    running_totals = with_running_totals(
        sizes.select("origin", *_ORDER_COLUMNS, "size"),
        ["origin"],
        _ORDER_COLUMNS,
        "size",
    )
    cutoffs = (
        lookup_join(
            running_totals,
            budgets.select("origin", "rest"),
            ["origin"],
            spread_by="tag",
            source=sizes,
        )
        .filter("running - size < rest AND rest <= running")
        .selectExpr(
            "origin",
            f"{_SORT_KEY_EXPR} AS cut",
            "rest - (running - size) AS part",
            "rest < running AS is_partial",
        )
    )
    return materialize(budgets.join(cutoffs, "origin", "left"))


def _compute_budgets(sources: DataFrame, scale: float, most_epochs: float) -> DataFrame:
    """Compute each source's ``target`` and split it into full ``epochs`` and a remainder (``rest``)."""
    cap_expr = f"{float(most_epochs)}D * source_size"
    target_expr = f"least({cap_expr}, {_solve_size_per_weight(sources, scale, cap_expr)}D * weight)"
    budget_expr = f"CAST(least(round({target_expr}), {cap_expr}) AS long)"
    return sources.selectExpr(
        "struct(source) AS origin",
        "source_size",
        f"{target_expr} AS target",
        f"{budget_expr} div greatest(source_size, 1) AS epochs",
        f"{budget_expr} % greatest(source_size, 1) AS rest",
    )


def _solve_size_per_weight(sources: DataFrame, scale: float, cap_expr: str) -> float:
    """Return the size allocated per unit of weight after redistributing the excess from capped sources.

    Uses water-filling: each iteration runs one aggregation over the sources and caps more of them.
    """
    size_per_weight, prev_uncapped_count = 0.0, None
    while True:
        is_uncapped = f"{size_per_weight}D * weight < {cap_expr}"
        uncapped_count, next_size_per_weight, invalid_count = sources.selectExpr(
            f"count_if({is_uncapped})",
            f"try_divide({float(scale)}D * sum(source_size) - sum(if({is_uncapped}, 0, {cap_expr})),"
            f" sum(weight) FILTER (WHERE {is_uncapped}))",
            "count_if((weight >= 0) IS NOT TRUE)",
        ).first()
        if invalid_count:
            raise ValueError(f"{invalid_count} sources have a negative weight or none")
        if next_size_per_weight is None or uncapped_count == prev_uncapped_count:
            return size_per_weight
        size_per_weight = max(size_per_weight, next_size_per_weight)
        prev_uncapped_count = uncapped_count
