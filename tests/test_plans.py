"""Test the physical plan properties needed to scale to large datasets."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    INPUT_TABLES,
    append_input_file,
    get_executed_plan,
    largest_task_share,
    payment,
    trip,
)
from viatica.catalog import QUERIES
from viatica.layers.silver import open_silver
from viatica.model import LEGS, PAYMENTS, TRIPS, FieldKind
from viatica.plans.transformation import load_table, store_silver
from viatica.sources.inputs import RAW_INPUTS

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.mark.parametrize(
    "name",
    [
        "top_bodies_by_cost",
        "legs_by_mode",
        "overlapping_trips",
        "trip_itineraries",
        "dq_constraint_report",
    ],
)
def test_report_has_no_python_udfs_or_keyless_joins(spark, small_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, small_dir))
    assert not re.search("Python|InArrow|InPandas|CartesianProduct|NestedLoop", plan)


def test_cleaning_scans_trips_once_and_prunes_raw_only_columns(spark, small_dir):
    plan = get_executed_plan(QUERIES["top_bodies_by_cost"](spark, small_dir))
    assert plan.count("FileScan") == 1
    assert not [name for name in TRIPS.columns_of(FieldKind.RAW_ONLY) if name in plan]
    assert "TakeOrderedAndProject" in plan


def test_report_on_stored_silver_uses_predicate_pushdown_and_column_pruning(
    spark, warehouse, small_dir
):
    store_silver(warehouse, open_silver(spark, small_dir), [])
    plan = get_executed_plan(
        QUERIES["longest_trips_with_cost"](spark, warehouse.root.location)
    )
    assert "GreaterThan(valor_total,0.00)" in plan
    assert (
        "ReadSchema: struct<id_viagem:string,valor_total:decimal(12,2),duracao_dias:int>"
        in plan
    )
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "entity", [TRIPS, PAYMENTS, LEGS], ids=lambda entity: entity.name
)
def test_load_writes_valid_rows_once_without_shuffle(
    spark, warehouse, small_dir, monkeypatch, entity
):
    silver = open_silver(spark, small_dir)
    original_parquet = DataFrameWriter.parquet
    writes = []

    def spy_parquet(writer: DataFrameWriter, path: str) -> None:
        writes.append((writer._df.count(), get_executed_plan(writer._df)))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    loaded_count = load_table(
        warehouse, silver.raw(entity), entity, silver.trips
    ).count()
    (plan,) = (plan for row_count, plan in writes if row_count > loaded_count / 2)
    assert not re.search(r"\bExchange", plan)


def test_top_travellers_per_body_applies_group_limit_before_shuffle(spark, small_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(QUERIES["top_travellers_per_body"](spark, small_dir)),
    )


@pytest.fixture(scope="module")
def lopsided_dir(tmp_path_factory):
    """Write skewed multi-file inputs: one trip has a third of the child rows, and its duplicates are a third of the trips."""
    input_dir = tmp_path_factory.mktemp("lopsided")
    for table in INPUT_TABLES:
        append_input_file(input_dir, table, [])
    for file_index in range(4):
        row_ids = range(file_index * 6000, (file_index + 1) * 6000)
        trip_ids = {i: "busy" if i % 3 == 0 else f"T{i}" for i in row_ids}
        append_input_file(input_dir, RAW_INPUTS[TRIPS], map(trip, trip_ids.values()))
        append_input_file(
            input_dir, RAW_INPUTS[PAYMENTS], map(payment, trip_ids.values())
        )
        append_input_file(
            input_dir,
            RAW_INPUTS[LEGS],
            (
                {"id_viagem": trip_ids[i], "sequencia_trecho": str(i // 4)}
                for i in row_ids
            ),
        )
    return str(input_dir)


@pytest.mark.parametrize("child", [PAYMENTS, LEGS], ids=lambda child: child.name)
def test_child_rows_of_skewed_trip_are_distributed_across_tasks(
    spark, configure, lopsided_dir, child
):
    configure({"spark.sql.adaptive.enabled": "false"})
    assert largest_task_share(open_silver(spark, lopsided_dir).table(child)) < 0.25
