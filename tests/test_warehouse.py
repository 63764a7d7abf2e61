"""Tests that table writes are atomic and never delete data owned by other jobs."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.support import Crash, assert_rows_equal
from viatica.concurrency import run_concurrently
from viatica.model import Table
from viatica.sources import scratch
from viatica.sources.folders import Folder
from viatica.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_scope,
    replace_materialized,
)
from viatica.sources.warehouse import (
    MAX_RETAINED_VERSIONS,
    MissingTableError,
    Warehouse,
)

NUMBERS = Table("numbers")


def assert_table_contents(warehouse: Warehouse, expected: list[int]) -> None:
    """Assert that both a direct file read and a catalog query return the expected IDs."""
    for df in warehouse.read(NUMBERS), warehouse.sql("SELECT * FROM numbers"):
        assert sorted(row.id for row in df.collect()) == expected


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.root.location, warehouse.schema)


def test_replacing_table_from_itself_preserves_earlier_snapshot(spark, warehouse):
    snapshot_df = warehouse.replace(NUMBERS, spark.range(3))
    warehouse.replace(NUMBERS, snapshot_df.selectExpr("id + 10 AS id"))
    assert_table_contents(warehouse, [10, 11, 12])
    assert_rows_equal(snapshot_df, [(0,), (1,), (2,)])


@pytest.mark.parametrize("write", [Warehouse.replace, Warehouse.append])
def test_failed_write_leaves_table_unchanged(spark, warehouse, crash_at, write):
    warehouse.replace(NUMBERS, spark.range(2))
    crash_at(NUMBERS.name)
    with pytest.raises(Crash):
        write(warehouse, NUMBERS, spark.range(5, 7))
    assert_table_contents(reopen_warehouse(warehouse), [0, 1])


def test_uncommitted_files_from_killed_job_are_ignored(spark, warehouse):
    warehouse.replace(NUMBERS, spark.range(2))
    for folder in "numbers", f"numbers/{warehouse.version(NUMBERS)}":
        spark.range(50, 60).write.parquet(
            warehouse.root.path(f"{folder}/_draft-abandoned")
        )
    warehouse.append(NUMBERS, spark.range(2, 3))
    assert_table_contents(warehouse, [0, 1, 2])


def test_writes_with_same_batch_id_are_idempotent(spark, warehouse):
    for batch_id, start in ("b-1", 0), ("b-11", 1), ("b-1", 7), ("b-11", 8):
        reopen_warehouse(warehouse).append(
            NUMBERS, spark.range(start, start + 1), batch_id
        )
    assert_table_contents(warehouse, [0, 1])
    for _ in range(2):
        warehouse.replace(
            NUMBERS, warehouse.read(NUMBERS).selectExpr("id + 1 AS id"), "b-12"
        )
    assert_table_contents(warehouse, [1, 2])


def test_compaction_preserves_rows_and_committed_batch_ids(spark, warehouse):
    for number in range(3):
        warehouse.append(NUMBERS, spark.range(number, number + 1), f"b-{number}")
    assert len(warehouse.compact(NUMBERS).inputFiles()) == 1
    warehouse.append(NUMBERS, spark.range(3, 4), "b-3")
    warehouse.compact(NUMBERS)
    for number in range(4):
        reopen_warehouse(warehouse).append(NUMBERS, spark.range(9), f"b-{number}")
    assert_table_contents(warehouse, [0, 1, 2, 3])


def test_only_missing_keys_are_appended(spark, warehouse):
    warehouse.append_missing(NUMBERS, spark.range(3), "id")
    warehouse.append_missing(NUMBERS, spark.range(1, 5), "id")
    assert_table_contents(warehouse, [0, 1, 2, 3, 4])


def test_append_allows_new_columns_and_rejects_missing_columns(spark, warehouse):
    warehouse.replace(NUMBERS, spark.range(1))
    warehouse.append(NUMBERS, spark.sql("SELECT 1L AS id, 'new' AS note"))
    assert_rows_equal(
        reopen_warehouse(warehouse).read(NUMBERS), [(0, None), (1, "new")]
    )
    assert_rows_equal(warehouse.sql("SELECT * FROM numbers"), [(0, None), (1, "new")])
    with pytest.raises(ValueError, match="note"):
        warehouse.append(NUMBERS, spark.range(1))


def test_retention_deletes_only_versions_from_current_run(spark, warehouse):
    previous_run_df = reopen_warehouse(warehouse).replace(NUMBERS, spark.range(1))
    for _ in range(MAX_RETAINED_VERSIONS + 2):
        warehouse.replace(NUMBERS, spark.range(2, numPartitions=1))
    assert (
        len(list(Path(warehouse.root.path("numbers").removeprefix("file:")).iterdir()))
        == MAX_RETAINED_VERSIONS + 1
    )
    assert_rows_equal(previous_run_df, [(0,)])


def test_folder_remove_rejects_paths_it_did_not_create(spark, tmp_path):
    (tmp_path / "precious").mkdir()
    with pytest.raises(ValueError, match="not made by this run"):
        Folder(spark, str(tmp_path)).remove("precious")
    assert (tmp_path / "precious").exists()


def test_conflicting_write_to_same_version_fails(spark, tmp_path, monkeypatch):
    first_writer = Folder(spark, str(tmp_path))
    second_writer = Folder(spark, str(tmp_path))
    monkeypatch.setattr(second_writer, "newest_edition", lambda name: None)
    version = first_writer.add_edition("numbers", spark.range(1).write.parquet)
    with pytest.raises(OSError, match="could not make"):
        second_writer.add_edition("numbers", spark.range(5).write.parquet)
    assert_rows_equal(spark.read.parquet(first_writer.path(version)), [(0,)])


def test_managed_table_with_same_name_is_not_overwritten(spark, tmp_path):
    spark.range(3).withColumnRenamed("id", "mine").write.saveAsTable("default.numbers")
    with pytest.raises(ValueError, match="left alone"):
        Warehouse(spark, str(tmp_path), "default").replace(NUMBERS, spark.range(1))
    assert spark.table("default.numbers").count() == 3


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(MissingTableError, match="numbers"):
        warehouse.read(NUMBERS)
    assert warehouse.read_or_empty(NUMBERS, "id bigint").isEmpty()


def test_root_path_supports_spaces_and_quotes(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "the team's data"), "odd_root")
    warehouse.replace(NUMBERS, spark.range(1))
    warehouse.append(NUMBERS, spark.range(1, 2))
    assert_table_contents(warehouse, [0, 1])


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            CHECKPOINT_SETTING: str(tmp_path),
        }
    )
    (tmp_path / "of another job").mkdir()
    with scratch_scope():
        df, _ = run_concurrently(spark, [lambda: materialize(spark.range(3))] * 2)
        assert df.count() == 3
        assert len(list(tmp_path.iterdir())) == 3
    assert [entry.name for entry in tmp_path.iterdir()] == ["of another job"]


def test_materialize_falls_back_to_warehouse_dir_without_checkpoint_dir(
    spark, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.checkpoint.dir.unset")
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    assert all(
        warehouse_dir in file for file in materialize(spark.range(1)).inputFiles()
    )


def test_replace_materialized_retains_only_latest_state(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            CHECKPOINT_SETTING: str(tmp_path),
        }
    )
    with scratch_scope():
        state_df = spark.range(1)
        for _ in range(3):
            state_df = replace_materialized(
                state_df, state_df.selectExpr("id + 1 AS id")
            )
        assert state_df.first().id == 3
        assert len(list(tmp_path.iterdir())) == 1
    assert not list(tmp_path.iterdir())


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    counts = []

    def fail() -> None:
        raise Crash

    with pytest.raises(Crash):
        run_concurrently(spark, [fail, lambda: counts.append(spark.range(5).count())])
    assert counts == [5]
