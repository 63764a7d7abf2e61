"""Helpers to build input tables and to compare results."""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from viatica.definitions import build_definition_sql
from viatica.model import ENTITIES
from viatica.sources.inputs import ARCHIVES, POSTINGS, RAW_INPUTS, REVISIONS, Input

INPUT_TABLES = (*RAW_INPUTS.values(), ARCHIVES, REVISIONS, POSTINGS)

# Disable automatic broadcast joins and partition coalescing so small inputs are planned like large ones.
FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


class Crash(Exception):
    """Simulated failure partway through a job."""


def create_arrow_table(table: Input, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the input table's schema. Missing columns default to null."""
    columns = (column.split() for column in table.schema.split(", "))
    return pa.Table.from_pylist(
        list(rows), pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns})
    )


def create_input_df(spark: SparkSession, table: Input, *rows: dict) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows))


def write_inputs(folder: Path, **tables: Iterable[dict]) -> str:
    """Write each input table as a single Parquet file. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(table, tables.get(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def append_input_file(folder: Path, table: Input, rows: Iterable[dict]) -> None:
    """Atomically add a Parquet file to an input table stored as a directory."""
    table_dir = folder / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(table, rows), folder / "in-transit")
    (folder / "in-transit").rename(
        table_dir / f"delivery-{len(list(table_dir.iterdir()))}.parquet"
    )


def read_input_rows(data_dir: str, table: Input) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def trip(trip_id: str | None, **values: object) -> dict:
    return {"id_viagem": trip_id, "nome_orgao_superior": "Órgão", **values}


def payment(trip_id: str | None, valor: str | None = "1,00", **values: object) -> dict:
    return {"id_viagem": trip_id, "tipo_pagamento": "DIÁRIA", "valor": valor, **values}


def posting(
    posting_id: int, day: int, trip_id: str, valor: str | None = "1,00"
) -> dict:
    return payment(
        trip_id, valor, id_lancamento=posting_id, lancado_em=datetime(2025, 7, day)
    )


def revision(
    revision_id: int, day: int, trip_id: str, operacao: str = "U", **values: str
) -> dict:
    return trip(
        trip_id,
        **values,
        id_revisao=revision_id,
        publicado_em=datetime(2025, 7, day),
        operacao=operacao,
    )


def archive(archive_id: int, content: bytes | None) -> dict:
    return {
        "id_arquivo": archive_id,
        "nome_arquivo": "a.zip",
        "recebido_em": datetime(2025, 7, 1),
        "conteudo": content,
    }


def to_csv_text(records: Iterable[Sequence[str]], **dialect: object) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";", **dialect).writerows(records)
    return buffer.getvalue()


def build_zip(
    year: int = 2025, method: int = zipfile.ZIP_DEFLATED, **members: str | None
) -> bytes:
    """Build a ZIP archive from text keyed by entity name. Members default to a header only; ``None`` omits one."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for entity in ENTITIES:
            if (text := members.get(entity.name, "header\n")) is not None:
                zip_file.writestr(
                    zipfile.ZipInfo(entity.member_name(year)),
                    text.encode("latin-1", "replace"),
                    method,
                )
    return buffer.getvalue()


def run_reference_query(name: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run the named reference SQL query in DuckDB over the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(data_dir, f"{table.name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table.name)
    return connection.sql(build_definition_sql(name))


def get_reference_rows(name: str, data_dir: str) -> list[dict]:
    result = run_reference_query(name, data_dir)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_matches_reference(actual: DataFrame, name: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the reference query result."""
    expected = run_reference_query(name, data_dir)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, types))
    assert_rows_equal(actual, expected.fetchall())


def assert_rows_equal(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows are equal, ignoring order. Floats are compared with a small relative tolerance."""

    def sort_key(row: Sequence) -> list:
        return [
            (value is None, value)
            for value in sorted(row, key=lambda value: isinstance(value, float))
        ]

    actual_rows = sorted(map(tuple, actual.collect()), key=sort_key)
    expected_rows = sorted(map(tuple, expected), key=sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
    assert len(actual_rows) == len(expected_rows)


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition, as a measure of skew."""
    sizes = [
        size
        for _, size in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Run a query and return the number of rows scanned. The query must read one table and have no shuffle."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Run a query and return the number of rows written by shuffles whose schema includes ``column``."""

    def sum_shuffle_records(node) -> int:
        name = node.nodeName()
        if name.endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        shuffles_column = name == "Exchange" and column in list(
            node.schema().fieldNames()
        )
        children = node.children()
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return sum_shuffle_records(
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    )


def track_shuffled_rows(monkeypatch: pytest.MonkeyPatch, column: str) -> list[int]:
    """Patch Parquet writes to append ``count_shuffled_rows`` to the returned list for each DataFrame with ``column``."""
    original_write = DataFrameWriter.parquet
    counts = []

    def count_and_write(writer: DataFrameWriter, path: str) -> None:
        if column in writer._df.columns:
            counts.append(count_shuffled_rows(writer._df, column))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    return counts
