"""Versioned Parquet tables with atomic overwrite and append, registered in the Spark catalog.

Spark's built-in overwrite deletes a Parquet table before it writes the new rows. Here a table is stored
in ``<root>/<table>/<version>/<part>/``, and a version or part becomes visible only once it is complete.
An interrupted job leaves the table unchanged, and a table can be overwritten by a query that reads
from it. Each table supports one writer at a time.
"""

from __future__ import annotations

import logging
import re
import threading
import uuid
from collections import defaultdict, deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from viatica.model import Table
from viatica.operators.frames import empty_frame
from viatica.sources.folders import Folder, format_version_name
from viatica.sources.scratch import get_scratch_folder

# Streams overwrite their totals on every trigger. Retain this many of the current run's versions
# for in-flight queries; versions from earlier runs are never deleted.
MAX_RETAINED_VERSIONS = 10
# File in a rewritten version that lists the batches committed to earlier versions.
_BATCH_HISTORY = "_batches"

_log = logging.getLogger(__name__)


class MissingTableError(LookupError):
    """Raised when a job requires a table that no upstream job has written."""


class Warehouse:
    """Tables stored under one root directory and registered under one catalog schema."""

    def __init__(self, spark: SparkSession, root: str, schema: str = "viatica") -> None:
        if not re.fullmatch(r"\w+", schema, re.ASCII):
            raise ValueError(
                f"schema name {schema!r} must consist of letters, digits and underscores"
            )
        self.spark = spark
        self.schema = schema
        self.root = Folder(spark, root)
        self._columns: dict[str, tuple[str, StructType]] = {}
        self._own_versions: dict[str, deque[str]] = defaultdict(deque)
        self._lenders: dict[str, Warehouse] = {}
        self._catalog_lock = threading.Lock()
        self._has_schema = False

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory for a one-off run."""
        name = f"viatica_{uuid.uuid4().hex}"
        return cls(spark, get_scratch_folder(spark).path(name), name)

    def replace(
        self, table: Table, df: DataFrame, batch: str | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the updated table.

        If ``batch`` is given and has already been committed to the table, the write is skipped.
        """
        if not (batch and self.holds(table, batch)):
            self._add_version(table, df, format_version_name(1, batch))
        return self.read(table)

    def rewrite(
        self, table: Table, df: DataFrame, batch: str | None = None
    ) -> DataFrame:
        """Overwrite the table with data derived from its own rows, preserving its batch history."""
        labels = (
            part.partition(".")[2]
            for part in Folder(self.spark, self._location(table)).names()
        )
        batch_history = "\n".join(
            [*self._earlier_batches(table), *filter(None, labels)]
        )

        def write_batch_history(temp_dir: str) -> None:
            Folder(self.spark, temp_dir).write_bytes(
                _BATCH_HISTORY, batch_history.encode()
            )

        self._add_version(table, df, format_version_name(1, batch), write_batch_history)
        return self.read(table)

    @contextmanager
    def staging(self, table: Table) -> Iterator[str]:
        """Yield a hidden staging path, relative to the root, for ``adopt``. Leftover files are deleted on exit."""
        staging_dir = self.root.new_entry(f"{table.name}/_staged")
        try:
            yield staging_dir
        finally:
            self.root.remove(staging_dir)

    def adopt(self, table: Table, staged_dir: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` plus any Parquet files in ``staged_dir``.

        Staged files are moved rather than rewritten. Any of their columns that are not in ``df`` are ignored on read.
        """

        def move_staged_files(temp_dir: str) -> None:
            if self.root.has(staged_dir):
                self.root.move(staged_dir, f"{temp_dir}/{format_version_name(1)}")

        self._add_version(table, df, format_version_name(2), move_staged_files)
        return self.read(table)

    def borrow(self, table: Table, source_warehouse: Warehouse) -> None:
        """Make another warehouse's table readable from this one without copying its data."""
        self._lenders[table.name] = source_warehouse

    def append(
        self, table: Table, df: DataFrame, batch: str | None = None
    ) -> DataFrame:
        """Append ``df`` to the table, creating it if needed, and return the updated table.

        ``df`` may add new columns, which are null for existing rows. If ``batch`` is given and
        has already been committed to the table, the write is skipped.
        """
        version = self.version(table)
        if version is None:
            return self.replace(table, df, batch)
        if not (batch and self.holds(table, batch)):
            existing_df = self.read(table)
            if missing_columns := set(existing_df.dtypes) - set(df.dtypes):
                raise ValueError(
                    f"rows for {table.name} lack its columns {sorted(missing_columns)}"
                )
            part = self.root.add_edition(
                f"{table.name}/{version}",
                _repartition_and_sort(df, table).write.parquet,
                batch,
            )
            _log.info("appended %s", self.root.path(part))
            self._register(table, df.schema)
        return self.read(table)

    def append_missing(self, table: Table, df: DataFrame, key: str) -> DataFrame:
        """Append the rows whose ``key`` is not already in the table and return the updated table."""
        existing_df = self.read_or_empty(table, df.schema)
        return self.append(
            table, df.join(existing_df, key, "left_anti").select(*df.columns)
        )

    def compact(self, table: Table) -> DataFrame:
        """Compact the table's small parts into one. The table's writer must be stopped first."""
        return self.rewrite(table, self.read(table).hint("rebalance"))

    def read(self, table: Table) -> DataFrame:
        """Return a snapshot of the table. Later writes are not visible in the returned DataFrame."""
        reader = self.spark.read.schema(self._columns_of(table)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self._location(table))

    def read_or_empty(self, table: Table, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if it does not exist yet."""
        return (
            self.read(table) if self.version(table) else empty_frame(self.spark, schema)
        )

    def version(self, table: Table) -> str | None:
        """Return the current version, which changes on every overwrite, or ``None`` if the table does not exist."""
        return self.root.newest_edition(table.name)

    def table_names(self) -> list[str]:
        return [
            *self._lenders,
            *(
                name
                for name in self.root.names()
                if self.root.newest_edition(f"{name}/[0-9]*")
            ),
        ]

    def holds(self, table: Table, batch: str) -> bool:
        """Return whether the table's current version includes ``batch``."""
        if not re.fullmatch(r"[\w-]+", batch, re.ASCII):
            raise ValueError(
                f"batch name {batch!r} must consist of letters, digits, '_' and '-'"
            )
        version = self.version(table)
        if version is None:
            return False
        return bool(
            self.root.last_match(f"{table.name}/{version}/*.{batch}")
        ) or batch in self._earlier_batches(table)

    def attach(self, table: Table) -> str:
        """Register an existing table in the catalog and return its qualified name."""
        self._register(table, self._columns_of(table))
        return self.qualified(table.name)

    def qualified(self, name: str) -> str:
        """Return the schema-qualified name of a table or view in this warehouse."""
        return f"{self._catalog_schema()}.{name}"

    def sql(self, query: str) -> DataFrame:
        """Run SQL, resolving unqualified table and view names against this warehouse's schema."""
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self._catalog_schema())
        try:
            return self.spark.sql(query)
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def _catalog_schema(self) -> str:
        """Return the schema name, creating the schema lazily so that reads do not modify the catalog."""
        with self._catalog_lock:
            if not self._has_schema:
                self.spark.sql(
                    f"CREATE SCHEMA IF NOT EXISTS {self.schema} LOCATION {_to_sql_literal(self.root.location)}"
                )
                self._has_schema = True
        return self.schema

    def _current(self, table: Table) -> str:
        version = self.version(table)
        if version is None:
            raise MissingTableError(f"{self.root.location} holds no table {table.name}")
        return f"{table.name}/{version}"

    def _location(self, table: Table) -> str:
        source_warehouse = self._lenders.get(table.name, self)
        return source_warehouse.root.path(source_warehouse._current(table))

    def _earlier_batches(self, table: Table) -> list[str]:
        history_file = f"{self._current(table)}/{_BATCH_HISTORY}"
        return (
            self.root.read_bytes(history_file).decode().split()
            if self.root.has(history_file)
            else []
        )

    def _newest_part(self, table: Table) -> str:
        version_dir = self._current(table)
        return f"{version_dir}/{self.root.newest_edition(version_dir)}"

    def _columns_of(self, table: Table) -> StructType:
        if source_warehouse := self._lenders.get(table.name):
            return source_warehouse._columns_of(table)
        part = self._newest_part(table)
        cached_part, schema = self._columns.get(table.name, (None, None))
        if cached_part != part:
            schema = self.spark.read.parquet(self.root.path(part)).schema
            self._columns[table.name] = part, schema
        return schema

    def _register(self, table: Table, schema: StructType) -> None:
        """Register the current version as an external table, so the catalog does not manage its files."""
        if table.name not in self._lenders:
            self._columns[table.name] = self._newest_part(table), schema
        name = self.qualified(table.name)
        location = _to_sql_literal(self._location(table))
        if self.spark.catalog.tableExists(name):
            if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} is a view or owns its files, and is left alone; choose another schema"
                )
            if self.spark.table(name).schema.simpleString() == schema.simpleString():
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
                return
            self.spark.sql(f"DROP TABLE {name}")
        types = {f.name: f.dataType.simpleString() for f in schema}
        types |= {
            column: f"varchar({limit})"
            for column, limit in table.limits.items()
            if column in types
        }
        columns = ", ".join(
            f"`{column}` {sql_type}" for column, sql_type in types.items()
        )
        properties = ", ".join(
            f"{_to_sql_literal(k)} = {_to_sql_literal(v)}"
            for k, v in table.properties.items()
        )
        self.spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet OPTIONS (recursiveFileLookup = true)"
            f" LOCATION {location}"
            + (f" TBLPROPERTIES ({properties})" if properties else "")
        )

    def _add_version(
        self,
        table: Table,
        df: DataFrame,
        part: str,
        before_commit: Callable[[str], None] | None = None,
    ) -> None:
        def write_version(temp_dir: str) -> None:
            _repartition_and_sort(df, table).write.parquet(f"{temp_dir}/{part}")
            if before_commit:
                before_commit(temp_dir)

        version = self.root.add_edition(table.name, write_version)
        self._lenders.pop(table.name, None)
        _log.info("replaced %s", self.root.path(version))
        self._register(table, df.schema)
        retained_versions = self._own_versions[table.name]
        retained_versions.append(version)
        if len(retained_versions) > MAX_RETAINED_VERSIONS:
            self.root.remove(retained_versions.popleft())


def _repartition_and_sort(df: DataFrame, table: Table) -> DataFrame:
    return (
        df.repartitionByRange(*table.order).sortWithinPartitions(*table.order)
        if table.order
        else df
    )


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
