"""Column profiling for raw tables: cleaning impact, length violations and type conversion failures."""

from __future__ import annotations

from pyspark.sql import DataFrame

from viatica.functions.parsing import PARSERS, STATUS_FUNCTIONS
from viatica.functions.text import longer_than
from viatica.model import Entity, FieldKind
from viatica.operators.frames import summarize, unpivot_text


def profile_conversions(raw: DataFrame, entity: Entity, kind: FieldKind) -> DataFrame:
    """Return each distinct string per column of the given ``kind``, with its count, parse status and parsed value."""
    unpivoted = unpivot_text(raw, entity.columns_of(kind), "raw_text")
    return summarize(
        unpivoted, ["column_name", "raw_text"], occurrences="count(*)"
    ).selectExpr(
        f"'{entity.raw.name}' AS table_name",
        "*",
        f"{STATUS_FUNCTIONS[kind]('raw_text')} AS status",
        f"{PARSERS[kind]('raw_text')} AS parsed",
    )


def profile_text_columns(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return the row, null, blank, space-padded and exact distinct value counts per column."""
    value_counts = summarize(
        unpivot_text(raw, entity.raw_columns, "text"),
        ["column_name", "trim(text) AS trimmed"],
        cells="count(*)",
        padded_cells="count_if(startswith(text, ' ') OR endswith(text, ' '))",
    )
    # Add a zero-count row per column so that an empty table's columns still appear in the profile.
    column_names = ", ".join(f"'{name}'" for name in entity.raw_columns)
    zero_counts = raw.sparkSession.sql(
        f"SELECT explode(array({column_names})) AS column_name, 0L AS cells"
    )
    return summarize(
        value_counts.unionByName(zero_counts, allowMissingColumns=True),
        [f"'{entity.raw.name}' AS table_name", "column_name"],
        row_count="sum(cells)",
        nulls="sum(if(trimmed IS NULL, cells, 0))",
        blanks="sum(if(trimmed = '', cells, 0))",
        padded="sum(if(trimmed <> '', padded_cells, 0))",
        distinct_values="count_if(trimmed <> '')",
    )


def profile_text_lengths(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return each column's length limit, maximum length and over-limit counts before and after trimming."""
    stats_structs = ", ".join(f"""struct(
            '{f.name}' AS column_name,
            {f.limit} AS declared_length,
            max(length({f.name})) AS longest,
            count_if({longer_than(f.name, f.limit)}) AS too_long,
            count_if({longer_than(f.name, f.limit, trimmed=True)}) AS too_long_trimmed
        )""" for f in entity.fields)
    length_stats = raw.selectExpr(f"array({stats_structs}) AS measured")
    return length_stats.selectExpr(
        f"'{entity.raw.name}' AS table_name", "inline(measured)"
    )
