"""The silver layer: rows that pass row-level validation, key uniqueness and referential integrity checks."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from viatica.functions.digests import digest
from viatica.layers.rules import filter_valid_rows
from viatica.model import LEGS, PAYMENTS, TICKETS, TRIP_ID, TRIPS, Entity
from viatica.operators.frames import summarize
from viatica.operators.ordered import with_row_numbers
from viatica.operators.skew import ROW_ID_EXPR, salted_join
from viatica.sources.inputs import RAW_INPUTS
from viatica.sources.warehouse import Warehouse

MAX_BROADCAST_TRIPS = 250_000


class Silver(ABC):
    """Read interface to the four silver tables and their raw sources, used by reports and models."""

    @abstractmethod
    def raw(self, entity: Entity) -> DataFrame:
        """Return the entity's raw table."""

    @abstractmethod
    def table(self, entity: Entity) -> DataFrame:
        """Return the entity's silver table."""

    def unlinked(self, child: Entity) -> DataFrame:
        """Return a child table that may still contain orphans.

        Intended for callers that join to the trips themselves: they can pre-aggregate per trip
        and need one join instead of two.
        """
        return self.table(child)

    def linked(self, child: Entity, trips: DataFrame) -> DataFrame:
        """Inner join a child table to ``trips``, appending the trip columns.

        Trip ids are unique, so the join cannot duplicate rows. Unlike a semi join it is not pushed down
        below the cleaning step, so it shuffles typed, pruned columns instead of all the raw text.
        """
        child_rows = self.unlinked(child)
        # Trip ids compress so well that Spark underestimates their size and would broadcast millions of them.
        if self._files(TRIPS).count() > MAX_BROADCAST_TRIPS:
            trips = trips.hint("merge")
        return salted_join(
            child_rows,
            trips,
            [TRIP_ID],
            spread_by=child.generated_key,
            source=self._files(child),
        )

    @abstractmethod
    def _files(self, entity: Entity) -> DataFrame:
        """Return the file scan underlying a silver table, with no transformations applied."""

    @cached_property
    def trips(self) -> DataFrame:
        return self.table(TRIPS)

    @property
    def payments(self) -> DataFrame:
        return self.table(PAYMENTS)

    @property
    def tickets(self) -> DataFrame:
        return self.table(TICKETS)

    @property
    def legs(self) -> DataFrame:
        return self.table(LEGS)


class StoredSilver(Silver):
    """Silver tables stored in a warehouse, already cleaned by its transformation phase."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse

    def raw(self, entity: Entity) -> DataFrame:
        return self._warehouse.read(entity.raw)

    def table(self, entity: Entity) -> DataFrame:
        return self._warehouse.read(entity.silver)

    def _files(self, entity: Entity) -> DataFrame:
        return self.table(entity)


class DerivedSilver(Silver):
    """Silver tables derived lazily from a directory of raw inputs. Cleaning runs as part of each query plan."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir

    def raw(self, entity: Entity) -> DataFrame:
        return RAW_INPUTS[entity].read(self._spark, self._data_dir)

    def table(self, entity: Entity) -> DataFrame:
        return (
            self.linked(entity, self.trips.select(TRIP_ID))
            if entity.is_child
            else clean(self.raw(entity), entity)
        )

    def unlinked(self, child: Entity) -> DataFrame:
        return clean(self.raw(child), child)

    def _files(self, entity: Entity) -> DataFrame:
        return self.raw(entity)


def open_silver(spark: SparkSession, location: str) -> Silver:
    """Open the stored tables if ``location`` is a warehouse; otherwise derive them from its raw inputs."""
    warehouse = Warehouse(spark, location)
    return (
        StoredSilver(warehouse)
        if warehouse.version(TRIPS.silver)
        else DerivedSilver(spark, location)
    )


def clean(raw: DataFrame, entity: Entity) -> DataFrame:
    """Convert the valid rows, generate surrogate keys and enforce the entity's unique key."""
    # Surrogate keys come from the scan position, so they are stable across task retries.
    key_exprs = [f"{ROW_ID_EXPR} AS {entity.generated_key}"] if entity.is_child else []
    valid = filter_valid_rows(raw, entity, keep=key_exprs)
    return _deduplicate_by_key(valid, entity) if entity.unique_key else valid


def semi_join_trips(per_trip: DataFrame, trips: DataFrame) -> DataFrame:
    """Keep rows whose trip id has an exact match in ``trips``. Intended for child tables aggregated per trip."""
    return per_trip.join(trips.selectExpr(TRIP_ID), TRIP_ID).selectExpr(
        *per_trip.columns
    )


def with_surrogate_keys(df: DataFrame, entity: Entity) -> DataFrame:
    """Reassign a child table's surrogate keys from 1, ordered by value so they are stable across rebuilds."""
    # The old key only breaks ties between identical rows, and lets a large group of them span several tasks.
    return with_row_numbers(
        df, [*entity.value_columns, entity.generated_key], entity.generated_key
    )


def _deduplicate_by_key(df: DataFrame, entity: Entity) -> DataFrame:
    """Keep one row per key if its rows are identical, and drop all of them if they conflict.

    This uses a single aggregation, so duplicates are combined before the shuffle. Rows are
    compared by digest, so columns that a query does not use are never shuffled.
    """
    key_columns = entity.unique_key
    row_digest = digest(
        [f.name for f in entity.kept_fields if f.name not in key_columns]
    )
    # A row with a null key column is never a duplicate, so it gets its own group.
    has_null_key = " OR ".join(f"{name} IS NULL" for name in key_columns)
    null_key_group = (
        f"if({has_null_key}, {entity.generated_key}, NULL)" if entity.is_child else "0"
    )
    agg_exprs = {
        name: f"any_value({name})"
        for name in entity.value_columns
        if name not in key_columns
    }
    if entity.is_child:
        agg_exprs[entity.generated_key] = f"min({entity.generated_key})"
    # Ids share a prefix of leading zeros, so grouping by their hash first makes sorting much faster.
    aggregated = summarize(
        df.selectExpr("*", f"{row_digest} AS _version", f"{null_key_group} AS _alone"),
        [f"hash({', '.join(key_columns)}) AS _hash", *key_columns, "_alone"],
        _agreed="min(_version) = max(_version)",
        **agg_exprs,
    )
    return aggregated.filter("_agreed").selectExpr(*df.columns)
