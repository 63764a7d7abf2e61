"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory.
Every stage except the last returns the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from viatica.llm import recipe
from viatica.llm.mixing import mix_documents, cyclic_weights
from viatica.llm.near_duplicates import drop_near_duplicates
from viatica.llm.packing import pack_pieces
from viatica.llm.personal_data import mask_personal_data
from viatica.llm.quality import fit_quality_rules, filter_by_quality
from viatica.llm.queries import DOCUMENTS
from viatica.llm.tokens import tokenize_into_pieces
from viatica.sources.scratch import delete_materialized, materialize_with_cleanup

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible, including null and empty texts.

    Compression thresholds are fitted on all rows, then each row is evaluated independently of its
    ID. As in every stage, extra columns are dropped and empty input produces empty output.
    """
    return filter_by_quality(docs.select(*COLUMNS), fit_quality_rules(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each near-duplicate cluster.

    Exact duplicates are reduced to one row. All null and empty texts form a single cluster.
    """
    return drop_near_duplicates(
        docs.select(*COLUMNS), recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE
    )


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask email addresses, IP addresses, card numbers and phone numbers. Preserves all rows and nulls."""
    return _recompute_n_chars(mask_personal_data(docs.select(*COLUMNS)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, drop or truncate documents so that each source reaches its target share of words.

    Null counts as its own source. Upsampled copies keep their original ID. Texts with no words are dropped.
    """
    weighting = cyclic_weights(recipe.SOURCE_WEIGHTS)
    return _recompute_n_chars(
        mix_documents(
            docs.select(*COLUMNS), weighting, recipe.MIXTURE_SCALE, recipe.MAX_EPOCHS
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates and null texts, and assign each piece a sequence and offset.

    Each piece includes its token ``ids`` (``recipe.ID_BYTES`` bytes per token), which
    ``assemble_sequences`` concatenates into the final sequences.
    """
    pieces = tokenize_into_pieces(
        docs,
        recipe.SEQUENCE_TOKENS,
        recipe.END_OF_DOCUMENT_ID,
        id_bytes=recipe.ID_BYTES,
    )
    return pack_pieces(pieces, recipe.SEQUENCE_TOKENS).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("pii_masking", mask_identifiers),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        stage_input = docs
        docs = materialize_with_cleanup(stage, spark, docs, sf_dir)
        delete_materialized(stage_input)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(*COLUMNS)
