"""Arrow helpers for processing text inside tasks, a few megabytes at a time.

A task's memory usage is a small multiple of ``SLICE_BYTES`` or of the longest text, whichever is larger.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

from viatica.shipping import ship_package

SLICE_BYTES = 2 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "12m"


def configure_workers(spark: SparkSession) -> None:
    """Ship the package to executors, and lower the Arrow batch size unless the session already sets it."""
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)


def map_text_column(
    func: Callable[[pa.Array], pa.Array | np.ndarray | list],
    result_type: pa.DataType,
    text_col: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of ``text_col`` in an Arrow UDF. ``func`` must return one value per text."""
    configure_workers(SparkSession.active())

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts, slice_bytes):
                yield pa.array(func(texts[row_slice]), result_type)

    column = col(text_col) if isinstance(text_col, str) else text_col
    return arrow_udf(map_slices, from_arrow_type(result_type))(column.cast("string"))


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices with at most ``slice_bytes`` of text. An oversized text gets its own slice."""
    offsets = flatten_binary(texts)[1]
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + slice_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Buffer record batches into tables, flushing whenever the buffer reaches ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def as_bytes(texts: pa.Array) -> list[bytes]:
    return _to_non_null_array(texts).to_pylist()


def as_strings(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def flatten_binary(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets, including 0 and the final end offset."""
    values = _to_non_null_array(values)
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at ``offsets``. The inverse of ``flatten_binary``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _to_non_null_array(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    values = values.cast(pa.large_binary()).fill_null(b"")
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
