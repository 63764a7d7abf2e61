"""Queries that apply each corpus operator to a full table. Each takes a SparkSession and an input directory.

When an operator's output is as large as the corpus, the query returns counts and checksums instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, lower, lpad, regexp_replace, sha2, trim

from viatica.llm import recipe
from viatica.llm.fingerprints import fingerprint_to_hex, fingerprint_documents
from viatica.llm.languages import identify_languages, train_language_model
from viatica.llm.main_text import extract_main_text, bootstrap_labels, train_extractor
from viatica.llm.mixing import plan_mixture, cyclic_weights
from viatica.llm.near_duplicates import find_near_duplicate_groups
from viatica.llm.packing import pack_pieces
from viatica.llm.personal_data import PII_KINDS, find_personal_data
from viatica.llm.quality import fit_quality_rules, evaluate_quality
from viatica.llm.sharding import assign_shards
from viatica.llm.substrings import remove_repeated_passages
from viatica.llm.tokens import tokenize_into_pieces
from viatica.llm.words import WHITESPACE_CHARS
from viatica.sources.inputs import Input

DOCUMENTS = Input(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
PAGES = Input("pages", "page_id bigint, url string, html string")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, with shard row counts differing by at most one."""
    docs_df = DOCUMENTS.read(spark, data_dir).selectExpr(
        "doc_id",
        "nvl(octet_length(text), 0) + 16L AS size",
        "crc32(nvl(text, '')) AS text_crc32",
        "'rows' AS law",
    )
    return assign_shards(docs_df, recipe.NUM_SHARDS).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint for each document that is independent of paragraph order."""
    return fingerprint_documents(DOCUMENTS.read(spark, data_dir)).withColumn(
        "fingerprint", fingerprint_to_hex("fingerprint")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each tokenized document piece in the packed training sequences."""
    docs_df = DOCUMENTS.read(spark, data_dir)
    pieces_df = tokenize_into_pieces(
        docs_df,
        recipe.SEQUENCE_TOKENS,
        recipe.END_OF_DOCUMENT_ID,
        id_bytes=recipe.ID_BYTES,
    )
    return pack_pieces(pieces_df.drop("ids"), recipe.SEQUENCE_TOKENS)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans for each document, plus counts and a checksum of the unobfuscated ones."""

    def serialize_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    spans_df = find_personal_data(DOCUMENTS.read(spark, data_dir))
    return spans_df.selectExpr(
        "*", "filter(spans, span -> NOT span.disguised) AS plain"
    ).selectExpr(
        "doc_id",
        *(
            f"CAST(size(filter(plain, span -> span.kind = '{kind}')) AS long) AS n_{kind}"
            for kind in PII_KINDS
        ),
        f"sha2({serialize_spans_sql('plain')}, 256) AS base_sha256",
        f"{serialize_spans_sql('spans')} AS spans",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, adverts, notices and comments."""
    pages_df = PAGES.read(spark, data_dir)
    texts_df = extract_main_text(pages_df, train_extractor(bootstrap_labels(pages_df)))
    return texts_df.withColumn("n_chars", length("text").cast("long"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mixture, with its source's size and target."""
    weighting = cyclic_weights(recipe.SOURCE_WEIGHTS)
    return plan_mixture(
        DOCUMENTS.read(spark, data_dir),
        weighting,
        recipe.MIXTURE_SCALE,
        recipe.MAX_EPOCHS,
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, compression ratio, ``kept`` flag and rejection reason."""
    docs_df = DOCUMENTS.read(spark, data_dir)
    return evaluate_quality(docs_df, fit_quality_rules(docs_df))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated passages and return each document's removed word count and a checksum of the remaining text."""
    cleaned_df = remove_repeated_passages(
        DOCUMENTS.read(spark, data_dir), recipe.PASSAGE_WORDS
    )
    # Nearly all word separators are already single spaces, so the pattern skips those.
    normalized_text = trim(
        regexp_replace(
            "text", rf"[\x09-\x0D][{WHITESPACE_CHARS}]*| [{WHITESPACE_CHARS}]+", " "
        )
    )
    return cleaned_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and per-language spans with a model trained without the holdout set."""
    docs_df = DOCUMENTS.read(spark, data_dir)
    predictions_df = identify_languages(
        docs_df,
        train_language_model(docs_df.filter(f"NOT ({recipe.HOLDOUT_PREDICATE})")),
    )
    return predictions_df.selectExpr(
        "doc_id",
        f"{recipe.HOLDOUT_PREDICATE} AS held_out",
        "lang_pred",
        "score",
        "array_join(transform(spans, span -> concat_ws(':', span.lang, span.start, span.end)), ',') AS spans",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        DOCUMENTS.read(spark, data_dir),
        recipe.SHINGLE_WORDS,
        recipe.MAX_HAMMING_DISTANCE,
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
