"""Small test corpora. All texts are synthetic, including the addresses and numbers in them."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, length, lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Output and intermediate column names used by the operators, plus two names that need quoting.
CONFLICTING_COLUMNS = """original tag point arc number shard SLOT fingerprint keeper size lot origin taken epoch target document
    verdict kept spans found length ids piece offset block n_words lang_pred a.b x`y""".split()

_SYLLABLES = {
    "en": "th er an ing ed wh st ou sh ly ble ion",
    "de": "sch ein ung keit ver ge ä ü tz pf lich ber",
    "es": "ción ado ñ ll rr os as mente ó que ja ue",
    "ru": "ст но ов ен ра ли ко то пр ть ый ция",
}


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate pseudo-words from the syllables of ``lang``, 12 words per line."""
    syllables = _SYLLABLES[lang].split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )


def edge_case_rows() -> list[tuple]:
    """Return ``SCHEMA`` rows with a skewed source, many duplicates, a shared passage and other edge cases."""
    rng = random.Random(11)
    duplicate_text = generate_text(rng, 90)
    passage = generate_text(rng, 50)
    long_text = generate_text(rng, 900)
    rows = []
    for index in range(150):
        lang = rng.choice(["en", "en", "de", "es"])
        text = generate_text(rng, rng.choice([3, 20, 60, 200, 700]), lang)
        if index % 3 == 0:
            text, lang = duplicate_text, "en"
        elif index % 10 == 1:
            text = f"{text} {passage}\t{generate_text(rng, 8, lang)}"
        elif index % 10 == 2:
            text, lang = f"{long_text} {generate_text(rng, 2)}", "en"
        rows.append(
            (
                index * 7 - 20,
                text,
                lang,
                rng.choice(["big"] * 4 + ["B", "a", "é", "😀", "￮", None]),
            )
        )
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "12 34 --",
        "A\xa0b C\x1c\x85d\0 É é 😀 <|endoftext|>  x\n\n y ",
    ]
    texts += [
        "echo " * 80,
        "same line\n" * 9,
        generate_text(rng, 30_000),
        "x" * 20_000,
        f"mail ana@example.org {passage}",
    ]
    rows += [(2000 + index, text, None, "odd") for index, text in enumerate(texts)]
    rows += [
        (None, generate_text(rng, 40), "en", "a"),
        (None, None, None, None),
        (None, duplicate_text, "en", "big"),
    ]
    rows += [
        (2**63 - 1, generate_text(rng, 45), "en", "a"),
        (-(2**63), "", "de", "silent"),
        (rows[4][0], "twin", "en", "B"),
    ]
    return rows + rows[4:8]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``SCHEMA`` rows and add ``n_chars``. Omitted trailing columns default to null."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return (
        spark.createDataFrame(table)
        .withColumn("n_chars", length("text").cast("long"))
        .repartition(partitions)
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add map columns that expose name collisions, since an operator cannot sort, hash or sum them."""
    return docs.select(
        "*",
        *(
            create_map(lit("name"), lit(name)).alias(name)
            for name in CONFLICTING_COLUMNS
        ),
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
