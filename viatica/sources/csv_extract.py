"""Read and write folders of CSV files in the publisher's format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from viatica.functions.text import longer_than
from viatica.model import Entity
from viatica.sources.folders import Folder

# Source format: Latin-1, one header row, ';' delimiter, embedded quotes escaped by doubling.
ENCODING = "ISO-8859-1"
FIELD_FORMAT = {
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
FILE_FORMAT = {**FIELD_FORMAT, "encoding": ENCODING, "header": "true"}

# A multiline CSV file is not splittable and is read by one task, so cap the file size.
RECORDS_PER_FILE = 250_000


def write_extract(
    df: DataFrame, entity: Entity, export_root: str, extra_columns: Sequence[str] = ()
) -> str:
    """Write raw rows in the source format as a new version that supersedes earlier exports; return its folder.

    Nulls become empty fields, and characters outside Latin-1 become ``?``. Any ``extra_columns``
    are written after the raw columns.
    """
    export_df = df.select(*entity.raw_columns, *extra_columns)
    writer = export_df.write.options(
        **FILE_FORMAT, emptyValue="", maxRecordsPerFile=RECORDS_PER_FILE
    )
    export_folder = Folder(df.sparkSession, export_root)
    return export_folder.path(
        export_folder.add_edition(f"{entity.name}_csv", writer.csv)
    )


def read_extract(
    spark: SparkSession, entity: Entity, path: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Read CSV files verbatim as raw rows, mapping columns by position and empty fields to ``''``.

    A record with the wrong number of fields fails the read, even if only some columns are selected.
    """
    schema = ", ".join(
        f"{name} string" for name in (*entity.raw_columns, *extra_columns)
    )
    reader = spark.read.schema(schema).options(**FILE_FORMAT)
    return (
        reader.options(multiLine=True, mode="FAILFAST", columnPruning=False)
        .csv(path)
        .fillna("")
    )


def first_oversized_field_expr(entity: Entity) -> str:
    """Build SQL returning the name of the first field whose untrimmed length exceeds its limit, or null if none."""
    return f"CASE {' '.join(f'WHEN {longer_than(f.name, f.limit)} THEN {f.name!r}' for f in entity.fields)} END"
