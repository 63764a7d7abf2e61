"""Extract zip archives inside Spark tasks, since Spark has no built-in zip reader.

Each member is decompressed block by block in a single pass that both verifies its checksum and
yields its records. Records go into Arrow buffers without becoming Python objects. This module is
pickled by value for the executors, so it must not import anything else from the package.
"""

from __future__ import annotations

import hashlib
import io
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from typing import IO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

OK = "ok"
UNREADABLE = "unreadable"
MISSING_MEMBER = "missing_member"
CORRUPT_MEMBER = "corrupt_member"
# The ``part`` value of a member's final status row. Data rows use the member's name instead.
MEMBER_STATUS = "verdict"

BLOCK_BYTES = 128 << 10
BATCH_BYTES = 16 << 20
# A longer record cannot fit any table. It is still emitted as one record, with its field count and sizes capped.
MAX_RECORD_BYTES = 64 << 20
_ABRIDGED_FIELDS, _ABRIDGED_BYTES = 100, 16 << 10

# Exceptions the zip reader raises for corrupt, truncated, encrypted or unsupported content.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# A quote at the start of a field opens a value that runs to the closing quote. Any other quote is a literal.
_QUOTED_FIELD_PATTERN = re.compile(rb'"(?<![^;\n]")[^"]*+(?:""[^"]*+)*+"?')
_FIELD_PATTERN = re.compile(rb';(?:("[^"]*+(?:""[^"]*+)*+)("?))?([^;]*+)')
_MAY_PRECEDE_QUOTE = np.isin(np.arange(256), list(b';\n"'))

ROWS = pa.schema(
    {
        "id_arquivo": pa.int64(),
        "part": pa.string(),
        "first_record_no": pa.int64(),
        "fields_left_out": pa.int64(),
        "content_sha256": pa.string(),
        "status": pa.string(),
        "members_found": pa.int32(),
        "csv_bytes": pa.int64(),
        "records": pa.list_(pa.binary()),
    }
)


class StorageError(Exception):
    """A storage read failed. This does not imply a corrupt archive, so the task fails and is retried."""


def unpack_member(
    batches: Iterable[pa.RecordBatch],
    member: str,
    expected: Sequence[str],
    with_records: bool,
) -> Iterator[pa.RecordBatch]:
    """Extract one of the ``expected`` members from each (id, archive bytes or path) row, using the ``ROWS`` schema."""
    rows, buffered_bytes = [], 0
    for archive_id, source in (row for batch in batches for row in zip(*batch.columns)):
        with (
            _SeekableFileReader(source.as_py())
            if _is_path(source)
            else io.BytesIO(source.as_py())
        ) as file:
            # Hash the whole archive only once, when processing the first member.
            checksum = (
                hashlib.file_digest(file, "sha256").hexdigest()
                if member == expected[0]
                else None
            )
            for row in read_member(file, member, expected, with_records):
                rows.append(
                    row | {"id_arquivo": archive_id.as_py(), "content_sha256": checksum}
                )
                buffered_bytes += row["records"].nbytes if "records" in row else 0
                if buffered_bytes >= BATCH_BYTES:
                    yield _to_record_batch(rows)
                    rows, buffered_bytes = [], 0
    if rows:
        yield _to_record_batch(rows)


def read_member(
    file: IO[bytes], member: str, expected: Sequence[str], with_records: bool
) -> Iterator[dict]:
    """Yield a member's records in blocks, followed by a status row. The header is record 0."""
    try:
        archive = zipfile.ZipFile(file)
    except _CORRUPTION_ERRORS:
        yield {"part": MEMBER_STATUS, "status": UNREADABLE, "members_found": 0}
        return
    status_row = {
        "part": MEMBER_STATUS,
        "members_found": len(set(expected) & set(archive.namelist())),
    }
    if status_row["members_found"] < len(expected):
        yield status_row | {"status": MISSING_MEMBER}
        return
    try:
        member_file, record_no = archive.open(member), 0
        for records, dropped_fields in (
            split_records(member_file) if with_records else ()
        ):
            yield {
                "part": member,
                "first_record_no": record_no,
                "records": records,
                "fields_left_out": dropped_fields,
            }
            record_no += len(records)
        # Reading a member to EOF verifies its checksum.
        while member_file.read(BLOCK_BYTES):
            pass
        yield status_row | {"status": OK, "csv_bytes": member_file.tell()}
    except _CORRUPTION_ERRORS:
        yield status_row | {"status": CORRUPT_MEMBER}


def split_records(
    member: IO[bytes],
    block_bytes: int = BLOCK_BYTES,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> Iterator[tuple[pa.Array, int | None]]:
    """Yield arrays of complete CSV records, stripping line terminators and skipping empty lines.

    A truncated record is yielded alone with its number of dropped fields; other arrays are paired with ``None``.
    """
    buffer, dropped_fields, at_eof = b"", None, False
    while not at_eof:
        if len(buffer) > max_record_bytes:
            buffer, newly_dropped = _truncate_record(buffer)
            dropped_fields = (dropped_fields or 0) + newly_dropped
        chunk = member.read(max(block_bytes, min(len(buffer), max_record_bytes // 4)))
        buffer, at_eof = buffer + chunk, not chunk
        ends = np.array([len(buffer)]) if at_eof else _find_record_ends(buffer)
        if buffer and len(ends):
            records = _extract_records(buffer, ends)
            buffer = buffer[ends[-1] + 1 :]
            if dropped_fields is not None:
                yield records[:1], dropped_fields
                records, dropped_fields = records[1:], None
            yield records, None


def _find_record_ends(text: bytes) -> np.ndarray:
    """Return the offsets of unquoted line feeds, using quote parity with a regex fallback for stray quotes."""
    data = np.frombuffer(text, np.uint8)
    quotes = np.flatnonzero(data == ord('"'))
    line_feeds = np.flatnonzero(data == ord("\n"))
    opening_quotes = quotes[::2]
    if not _MAY_PRECEDE_QUOTE[data[opening_quotes[opening_quotes > 0] - 1]].all():
        quotes = [
            offset
            for match in _QUOTED_FIELD_PATTERN.finditer(text)
            for offset in match.span()
        ]
    return line_feeds[np.searchsorted(quotes, line_feeds, "right") % 2 == 0]


def _extract_records(text: bytes, ends: np.ndarray) -> pa.Array:
    starts = np.append(0, ends[:-1] + 1)
    ends = ends - (
        (ends > starts) & (np.frombuffer(text, np.uint8)[ends - 1] == ord("\r"))
    )
    offsets = np.column_stack([starts, ends]).astype(np.int32)
    segments = pa.Array.from_buffers(
        pa.binary(), offsets.size - 1, [None, *map(pa.py_buffer, (offsets, text))]
    )
    return segments.take(2 * np.flatnonzero(ends > starts))


def _truncate_record(record: bytes) -> tuple[bytes, int]:
    """Truncate a partial record, preserving its quoting state. Return it with the number of dropped fields."""
    fields, dropped_fields = [], 0
    for field in _FIELD_PATTERN.finditer(b";" + record):
        if len(fields) == _ABRIDGED_FIELDS:
            fields.pop()
            dropped_fields += 1
        fields.append(field)
    parts = []
    for quoted, closing_quote, unquoted in (field.groups(b"") for field in fields):
        quoted = quoted[:_ABRIDGED_BYTES]
        # Truncation must not split an escaped quote ("").
        parts.append(
            (quoted if quoted.count(b'"') % 2 else quoted[:-1])
            + closing_quote
            + unquoted[:_ABRIDGED_BYTES]
        )
    return b";".join(parts), dropped_fields


def _is_path(source: pa.Scalar) -> bool:
    return isinstance(source, pa.StringScalar)


def _to_record_batch(rows: list[dict]) -> pa.RecordBatch:
    blocks = [
        row.pop("records") if "records" in row else pa.array([], pa.binary())
        for row in rows
    ]
    records = pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, blocks)]), pa.concat_arrays(blocks)
    )
    return pa.RecordBatch.from_pylist(rows, ROWS).set_column(
        len(ROWS) - 1, "records", records
    )


class _SeekableFileReader(io.RawIOBase):
    """A seekable reader that fetches byte ranges from storage on demand, so files of any size can be read."""

    def __init__(self, path: str) -> None:
        filesystem, file_path = FileSystem.from_uri(
            quote(re.sub("^s3[an]:", "s3:", path), safe=":/@")
        )
        self._file = filesystem.open_input_file(file_path)
        self._size, self._place = self._file.size(), 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._place, self._size)[whence]
        if position < 0:
            raise OSError("seek before the start of the file")
        self._place = position
        return position

    def read(self, size: int = -1) -> bytes:
        remaining = max(self._size - self._place, 0)
        try:
            content = self._file.read_at(
                remaining if size < 0 else min(size, remaining), self._size - remaining
            )
        except OSError as error:
            raise StorageError(error) from error
        self._place += len(content)
        return content

    def readinto(self, buffer: bytearray) -> int:
        content = self.read(len(buffer))
        buffer[: len(content)] = content
        return len(content)
