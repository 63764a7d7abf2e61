"""Ingestion of downloaded zip archives: validation, decompression and CSV parsing.

A compressed member can only be read sequentially, so its task only decompresses it and splits it
into blocks on record boundaries. Each member uses a separate scan of the archives, so the members
of one archive are decompressed in parallel and no archive is shuffled.
The blocks are staged as splittable Parquet, so Spark can distribute decoding and parsing across
the cluster even for a single very large member.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, decode, expr, from_csv, inline
from pyspark.sql.pandas.types import from_arrow_schema

from viatica.model import ARCHIVE_ID, DEFAULT_YEAR, ENTITIES, Entity
from viatica.operators.frames import union_all, summarize
from viatica.operators.skew import lookup_join
from viatica.sources import unzip
from viatica.sources.csv_extract import (
    ENCODING,
    FIELD_FORMAT,
    first_oversized_field_expr,
)
from viatica.sources.scratch import materialize
from viatica.sources.unzip import OK, MEMBER_STATUS

DUPLICATE = "resent"
INTAKE_SCHEMA = f"{ARCHIVE_ID} bigint, content_sha256 string, status string, members_found int, csv_bytes bigint"

# Small row groups and frequent size checks keep the staged blocks splittable and cheap to read.
_STAGING_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.max": 100,
}
# Spark's CSV parser fails the whole job on a record with more fields than this.
_PARSER_FIELD_LIMIT = 20_000
# The number of delimiters outside quoted fields, plus one.
_FIELD_COUNT = r"""regexp_count(regexp_replace(record, '(?<![^;])"(?:[^"]++|"")*+"?', ''), ';') + 1"""

# Pickle by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(unzip)


@dataclass(frozen=True)
class UnpackedArchives:
    """The status of each archive, and the numbered records of accepted archives keyed by entity.

    Pass the records to ``well_formed`` and ``malformed`` for parsing.
    """

    intake: DataFrame
    records: dict[Entity, DataFrame]


def read_zip_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per archive for a zip file or a folder of zip files. The id is a hash of the path.

    Rows hold the ``path`` instead of the file contents. Tasks stream the files through PyArrow,
    so there is no file size limit.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path)
    return files.selectExpr(
        f"xxhash64(path) AS {ARCHIVE_ID}",
        "substring_index(path, '/', -1) AS nome_arquivo",
        "CAST(modificationTime AS timestamp_ntz) AS recebido_em",
        "path",
    )


def unpack(
    archives: DataFrame,
    entities: Sequence[Entity],
    year: int = DEFAULT_YEAR,
    known: DataFrame | None = None,
) -> UnpackedArchives:
    """Decompress and validate every member in one pass, staging the records of ``entities``.

    An archive's status is unreadable, missing_member, corrupt_member, resent or ok. Valid archives
    are deduplicated by content: the one with the smallest id is ok, unless its ``content_sha256``
    is in ``known``, the checksums of previously loaded archives.
    """
    staged = materialize(
        decompress_archives(archives, entities, year), "part", **_STAGING_OPTIONS
    )
    statuses = materialize(
        _derive_archive_status(staged.where(f"part = '{MEMBER_STATUS}'"), known)
    )
    rejected_ids = statuses.where(f"status <> '{OK}'").select(ARCHIVE_ID)
    blocks = staged.where(f"part <> '{MEMBER_STATUS}'")
    records = (
        lookup_join(
            blocks, rejected_ids, [ARCHIVE_ID], "left_anti", spread_by="first_record_no"
        )
        .selectExpr("*", "posexplode(records) AS (pos, bytes)")
        .withColumn("record", decode("bytes", ENCODING))
        .selectExpr(
            ARCHIVE_ID,
            "part",
            "first_record_no + pos AS record_no",
            "record",
            "fields_left_out",
        )
        .where("record_no > 0")
    )
    return UnpackedArchives(
        statuses,
        {
            entity: records.where(f"part = '{entity.member_name(year)}'")
            for entity in entities
        },
    )


def decompress_archives(
    archives: DataFrame, entities: Sequence[Entity], year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return a status row for each archive member, plus record blocks for the members of ``entities``."""
    sources = archives.select(
        ARCHIVE_ID, "conteudo" if "conteudo" in archives.columns else "path"
    )
    expected_members = [entity.member_name(year) for entity in ENTITIES]
    readers = (
        partial(
            unzip.unpack_member,
            member=member,
            expected=expected_members,
            with_records=entity in entities,
        )
        for entity, member in zip(ENTITIES, expected_members)
    )
    return union_all(
        sources.mapInArrow(reader, from_arrow_schema(unzip.ROWS)) for reader in readers
    )


def admitted(statuses: DataFrame) -> DataFrame:
    """Return the status rows of archives accepted for loading."""
    return statuses.where(f"status = '{OK}'")


def well_formed(records: DataFrame, entity: Entity) -> DataFrame:
    """Return records that conform to the raw schema, with unmodified values and their archive id."""
    valid_records = _parse_fields(records, entity).where(
        "_misfit IS NULL AND _too_long IS NULL"
    )
    return valid_records.selectExpr(
        ARCHIVE_ID, *(f"nvl({name}, '') AS {name}" for name in entity.raw_columns)
    )


def malformed(records: DataFrame, entity: Entity) -> DataFrame:
    """Return the location, rejection reason and content of records with a wrong field count or oversized field.

    Records over ``unzip.MAX_RECORD_BYTES`` are truncated and flagged ``is_abridged``; the archive has the full text.
    """
    expected_count = len(entity.fields)
    field_count_expr = (
        f"int(least({_FIELD_COUNT} + nvl(fields_left_out, 0), {2**31 - 1}))"
    )
    # Nearly all records are clearly valid, and a regex filters them out far more cheaply than parsing.
    valid_pattern = ";".join(
        f'(?:"[^"]{{0,{f.limit}}}+"|[^";]{{0,{f.limit}}}+)' for f in entity.fields
    )
    return (
        _parse_fields(
            records.where(~col("record").rlike(rf"\A{valid_pattern}\z")), entity
        )
        .where("_misfit IS NOT NULL OR _too_long IS NOT NULL")
        .withColumn(
            "field_count",
            expr(f"if(_misfit IS NULL, {expected_count}, {field_count_expr})"),
        )
        .selectExpr(
            ARCHIVE_ID,
            "part AS member_name",
            "record_no",
            "field_count",
            f"""CASE WHEN _misfit IS NULL THEN 'too_long'
                     WHEN field_count > {expected_count} THEN 'too_many_fields'
                     ELSE 'too_few_fields' END AS reason""",
            "if(_misfit IS NULL, _too_long, NULL) AS column_name",
            "record",
            "fields_left_out IS NOT NULL AS is_abridged",
        )
    )


def _derive_archive_status(
    member_statuses: DataFrame, known: DataFrame | None
) -> DataFrame:
    """Aggregate member statuses into one status per archive. An archive's failed members all report the same error."""
    archives = summarize(
        member_statuses,
        [ARCHIVE_ID],
        content_sha256="max(content_sha256)",
        fault=f"max(nullif(status, '{OK}'))",
        members_found="max(members_found)",
        csv_bytes="sum(csv_bytes)",
    )
    checksums = member_statuses.where("content_sha256 IS NOT NULL")
    canonical_ids = summarize(
        checksums, ["content_sha256"], **{ARCHIVE_ID: f"min({ARCHIVE_ID})"}
    )
    if known is not None:
        canonical_ids = canonical_ids.join(known, "content_sha256", "left_anti")
    status_expr = f"coalesce(fault, if(is_first, '{OK}', '{DUPLICATE}'))"
    return archives.join(
        canonical_ids.selectExpr(ARCHIVE_ID, "true AS is_first"), ARCHIVE_ID, "left"
    ).selectExpr(
        ARCHIVE_ID,
        "content_sha256",
        f"{status_expr} AS status",
        "members_found",
        f"if({status_expr} = '{OK}', csv_bytes, NULL) AS csv_bytes",
    )


def _parse_fields(records: DataFrame, entity: Entity) -> DataFrame:
    """Parse fields into the raw columns by position, and add the error columns ``_misfit`` and ``_too_long``."""
    options = {**FIELD_FORMAT, "columnNameOfCorruptRecord": "_misfit"}
    may_exceed_limit = f"octet_length(record) >= {_PARSER_FIELD_LIMIT} AND {_FIELD_COUNT} > {len(entity.fields)}"
    # The parser treats a NUL in the last field as the end of input, so append an empty field.
    csv_text = expr(f"concat(if({may_exceed_limit}, '', record), ';')")
    fields = from_csv(
        csv_text, f"{entity.raw_schema}, _end string, _misfit string", options
    )
    # The generator blocks predicate pushdown, so each record is parsed once rather than once per reference.
    return records.select("*", inline(array(fields))).withColumn(
        "_too_long", expr(first_oversized_field_expr(entity))
    )
