"""Setup phase: create the four raw and four silver tables, empty, with their length limits and constraints."""

from __future__ import annotations

import re
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from viatica.concurrency import run_concurrently
from viatica.model import ENTITIES, Table
from viatica.operators.frames import empty_frame
from viatica.sources.warehouse import Warehouse

LAYER_TABLES = (
    *((entity.raw, entity.raw_schema) for entity in ENTITIES),
    *((entity.silver, entity.silver_schema) for entity in ENTITIES),
)

_DESCRIPTION_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "ordinal": pa.int32(),
        "column_name": pa.string(),
        "data_type": pa.string(),
        "max_length": pa.int32(),
        "required": pa.bool_(),
    }
)


def create_tables(warehouse: Warehouse) -> DataFrame:
    """Create or replace the eight tables and return their column metadata. Other tables are unaffected."""
    spark = warehouse.spark
    run_concurrently(
        spark,
        (
            partial(warehouse.replace, t, empty_frame(spark, schema))
            for t, schema in LAYER_TABLES
        ),
    )
    columns = [
        column
        for table, _ in LAYER_TABLES
        for column in _describe_table(warehouse, table)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(columns, _DESCRIPTION_SCHEMA))


def _describe_table(warehouse: Warehouse, table: Table) -> list[dict]:
    """Return a table's column metadata from the catalog."""
    qualified_name = warehouse.qualified(table.name)
    properties = dict(
        warehouse.spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect()
    )
    required_cols = properties.get("constraint.not_null", "").split(",")
    columns = []
    for ordinal, column in enumerate(
        warehouse.spark.sql(f"DESCRIBE TABLE {qualified_name}").collect(), start=1
    ):
        varchar_match = re.fullmatch(r"varchar\((\d+)\)", column.data_type)
        columns.append(
            {
                "table_name": table.name,
                "ordinal": ordinal,
                "column_name": column.col_name,
                "data_type": "string" if varchar_match else column.data_type,
                "max_length": int(varchar_match[1]) if varchar_match else None,
                "required": column.col_name in required_cols,
            }
        )
    return columns
