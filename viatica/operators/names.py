"""Case- and accent-insensitive grouping by name."""

from __future__ import annotations

from pyspark.sql import DataFrame

from viatica.functions.text import collate_insensitive
from viatica.operators.frames import summarize


def merge_name_variants(df: DataFrame, name: str, **measures: str) -> DataFrame:
    """Aggregate rows whose ``name`` differs only in case or accents.

    Each group is labelled with the spelling that sorts first by code point.
    """
    groups = summarize(
        df,
        [f"{collate_insensitive(name)} AS _group"],
        **{name: f"min({name})"},
        **measures,
    )
    return groups.drop("_group")


def sum_by_name(df: DataFrame, name: str, *, maxima: tuple[str, ...] = ()) -> DataFrame:
    """Group by ``name``, ignoring case and accents; take the max of ``maxima`` and sum the other columns.

    Collated comparisons are slow and prevent hash aggregation, so rows are pre-aggregated by
    exact spelling and the collation is applied only to the distinct spellings.
    """
    measures = {
        c: f"max({c})" if c in maxima else f"sum({c})" for c in df.columns if c != name
    }
    return merge_name_variants(summarize(df, [name], **measures), name, **measures)
