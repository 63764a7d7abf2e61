"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import lru_cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from viatica.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_active_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_cleanup_stacks: WeakKeyDictionary[DataFrame, ExitStack] = WeakKeyDictionary()


def get_scratch_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``, or else one below ``spark.sql.warehouse.dir``."""
    location = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return _get_folder(
        spark,
        location or f"{spark.conf.get('spark.sql.warehouse.dir')}/viatica-scratch",
    )


def materialize(rows: DataFrame, *partition_by: str, **options: object) -> DataFrame:
    """Write ``rows`` to temporary Parquet files with the given writer ``options`` and read them back.

    This truncates the lineage, freezes non-deterministic values and gives the planner accurate size
    statistics. The files are kept until ``delete_materialized`` is called, the enclosing
    ``scratch_scope`` exits or the application ends.
    """
    spark = rows.sparkSession
    folder = get_scratch_folder(spark)
    name = folder.new_entry("viatica-step")
    rows.write.options(**options).partitionBy(*partition_by).parquet(folder.path(name))
    folder.remove_at_exit(name)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path(name))
    cleanup_stack = _cleanup_stacks[materialized_df] = ExitStack()
    cleanup_stack.callback(folder.remove, name)
    if scope := _active_scope.get():
        scope.push(cleanup_stack)
    return materialized_df


def materialize_with_cleanup(
    compute: Callable[..., DataFrame], *args: object
) -> DataFrame:
    """Materialize the result of ``compute``, then delete the intermediate results that it materialized."""
    with ExitStack() as scope:
        with _activate_scope(scope):
            result_df = compute(*args)
        return materialize(result_df)


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing materialized DataFrames that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if cleanup_stack := _cleanup_stacks.pop(df, None):
            cleanup_stack.close()


def replace_materialized(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize the result of a loop iteration, then delete the files backing ``previous_df``."""
    materialized_df = materialize(rows)
    delete_materialized(previous_df)
    return materialized_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the intermediate results materialized inside the block when it exits."""
    with ExitStack() as scope, _activate_scope(scope):
        yield


@contextmanager
def _activate_scope(scope: ExitStack) -> Iterator[None]:
    token = _active_scope.set(scope)
    try:
        yield
    finally:
        _active_scope.reset(token)


@lru_cache(maxsize=1)
def _get_folder(spark: SparkSession, location: str) -> Folder:
    return Folder(spark, location)
