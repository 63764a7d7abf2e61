"""Main text extraction from web pages, using a conditional random field (CRF) over leaf blocks.

Each block is classified as main text or boilerplate based on its DOM ancestors, its text and its
neighbours. Using the neighbours lets the model keep a short line in the middle of an article and
drop a long one in the comments. The model is trained on a bounded sample of labelled pages.
Extraction parses each page once and requires no shuffle.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from viatica.llm.batches import as_strings, configure_workers, map_text_column
from viatica.llm.crf import LinearChainCRF, fit_crf
from viatica.llm.page_blocks import HEADINGS, Page, parse_page
from viatica.llm.page_features import NUM_DOM_RELATIONS, extract_block_features
from viatica.llm.page_layouts import composed_page
from viatica.sources.scratch import materialize

# Training sample limits: the number of pages, and the block count above which a page is skipped.
MAX_TRAINING_PAGES = 1500
MAX_TRAINING_PAGE_BLOCKS = 400

_BETWEEN_BLOCKS, _BETWEEN_FEATURES = "\n\n", ";"
_PLAIN_TAGS = HEADINGS | {"p"}
# Keep slices small, as parsed pages use many times the memory of their raw HTML.
_SLICE_BYTES = 1 << 20


def extract_main_text(pages: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Replace ``html`` with a ``text`` column containing the article's blocks, separated by blank lines.

    Null, empty or all-boilerplate HTML yields an empty string. Malformed markup is parsed as in a
    browser. All rows, including duplicates, and all other columns are preserved, except that an
    existing ``text`` column is overwritten.
    """

    def extract_batch(htmls: pa.Array) -> list[str]:
        parsed_pages = [parse_page(html) for html in as_strings(htmls)]
        labels = model.decode(
            [list(extract_block_features(page)) for page in parsed_pages]
        )
        return [
            _BETWEEN_BLOCKS.join(
                block.text
                for block, is_main in zip(page.blocks, page_labels)
                if is_main
            )
            for page, page_labels in zip(parsed_pages, labels)
        ]

    return pages.withColumn(
        "text", map_text_column(extract_batch, pa.string(), "html", _SLICE_BYTES)
    ).drop("html")


def train_extractor(
    labelled_pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    most_blocks: int = MAX_TRAINING_PAGE_BLOCKS,
) -> LinearChainCRF:
    """Train the CRF on ``html`` and ground-truth ``main_text``, skipping rows where either is null.

    Training uses a deterministic sample of at most ``max_pages`` pages. Sampled pages with more
    than ``most_blocks`` blocks are skipped.
    """
    configure_workers(labelled_pages.sparkSession)
    sample = _sample_pages(
        labelled_pages.select("html", "main_text").dropna(), max_pages
    )
    schema = "features array<string>, joints array<int>, labels array<boolean>"
    rows = sample.mapInArrow(
        partial(_build_training_sequences, most_blocks=most_blocks), schema
    ).toArrow()
    if not len(rows):
        raise ValueError("there is no labelled page to learn from")
    split_features = cache(
        lambda joined: tuple(map(sys.intern, joined.split(_BETWEEN_FEATURES)))
    )
    pages = zip(rows["features"], rows["joints"])
    sequences = [
        list(zip(map(split_features, features.as_py()), relations.as_py()))
        for features, relations in pages
    ]
    return fit_crf(sequences, rows["labels"].to_pylist(), NUM_DOM_RELATIONS)


def bootstrap_labels(
    pages: DataFrame, num_synthetic: int = 1000, sample_size: int = 200
) -> DataFrame:
    """Build training data for an unlabelled crawl.

    Combines ``num_synthetic`` synthetic pages with up to ``sample_size`` heuristically labelled crawl pages.
    """

    def infer_labels(htmls: pa.Array) -> list[str | None]:
        return [_extract_plain_article(parse_page(html)) for html in as_strings(htmls)]

    sample = _sample_pages(pages.select("html").dropna(), sample_size)
    sample = sample.withColumn(
        "main_text", map_text_column(infer_labels, pa.string(), "html")
    )
    return materialize(
        generate_synthetic_pages(pages.sparkSession, num_synthetic).unionByName(sample)
    )


def generate_synthetic_pages(
    spark: SparkSession, count: int, first_seed: int = 0
) -> DataFrame:
    """Generate ``html`` and ``main_text`` for synthetic pages with common layouts."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            htmls, main_texts = zip(*map(composed_page, batch["id"].to_pylist()))
            yield pa.record_batch({"html": htmls, "main_text": main_texts})

    configure_workers(spark)
    return spark.range(first_seed, first_seed + count).mapInArrow(
        generate_batches, "html string, main_text string"
    )


def _extract_plain_article(page: Page) -> str | None:
    """Return the main text if the markup is unambiguous: a single ``article`` with an ``h1`` and plain paragraphs."""
    articles = [element for element in page.elements if element.tag == "article"]
    article_elements = set(articles)
    for element in page.elements:
        if element.parent in article_elements:
            article_elements.add(element)
    blocks = [block for block in page.blocks if block.element in article_elements]
    containers = [block.element.block for block in blocks]
    is_plain = (
        len(articles) == 1
        and all(
            container.parent is articles[0]
            and container.tag in _PLAIN_TAGS
            and not container.names
            for container in containers
        )
        and any(container.tag == "h1" for container in containers)
        and all(block.link_share < 0.4 for block in blocks)
    )
    return _BETWEEN_BLOCKS.join(block.text for block in blocks) if is_plain else None


def _sample_pages(pages: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` distinct pages by hash, pre-filtering so only about twice that many are shuffled."""
    sample_modulus = max(1, pages.count() // max(2 * size, 1))
    candidates = pages.filter(
        pmod(xxhash64("html"), lit(sample_modulus)) == 0
    ).distinct()
    return candidates.orderBy(F.hash("html"), "html").limit(size)


def _build_training_sequences(
    batches: Iterator[pa.RecordBatch], most_blocks: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for html, main_text in zip(
            as_strings(batch["html"]), as_strings(batch["main_text"])
        ):
            page = parse_page(html)
            if 0 < len(page.blocks) <= most_blocks:
                main_blocks = {
                    " ".join(block.split())
                    for block in main_text.split(_BETWEEN_BLOCKS)
                }
                features, relations = zip(*extract_block_features(page))
                yield pa.record_batch(
                    {
                        "features": [list(map(_BETWEEN_FEATURES.join, features))],
                        "joints": [np.array(relations, np.int32)],
                        "labels": [
                            [block.text in main_blocks for block in page.blocks]
                        ],
                    }
                )
