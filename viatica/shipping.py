"""Distribute this package so tasks can import it on executors that do not have it installed."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from viatica.sources.scratch import get_scratch_folder

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package's modules and ship them to all current and future executors, once per application."""
    with _lock:
        if spark.sparkContext in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for path, module in _iter_modules(files(__package__), __package__):
                archive.writestr(path, module.read_bytes())
        folder = get_scratch_folder(spark)
        zip_name = folder.new_entry("viatica-code", ".zip")
        folder.write_bytes(zip_name, buffer.getvalue())
        folder.remove_at_exit(zip_name)
        spark.sparkContext.addPyFile(folder.path(zip_name))
        _shipped_contexts.add(spark.sparkContext)


def _iter_modules(folder: Traversable, path: str) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry
