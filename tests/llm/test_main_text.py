"""Test HTML parsing on hand-written cases, CRF decoding against brute force, and extraction on unseen pages.

The pages defined here are synthetic.
"""

from __future__ import annotations

import html
import random
import re
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal
from viatica.llm.crf import LinearChainCRF, fit_crf
from viatica.llm.main_text import (
    generate_synthetic_pages,
    extract_main_text,
    train_extractor,
)
from viatica.llm.page_blocks import parse_page
from viatica.llm.queries import PAGES, page_main_texts

TITLE = "The river bridge reopens"
BODY = [
    "The old bridge opened again on Monday, after eleven months of repairs & two delays caused by the floods.",
    "It was late.",
    "Engineers replaced most of the deck and all of the cables, and the council expects it to last sixty years.",
]
ONE, TWO, THREE = map(html.escape, BODY)
MENU = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ("Home", "News", "Sport", "Contact")
)
READER_COMMENT = "I drove over it this morning, and I must say that it does not look any different from the way it was."
LAYOUTS = {
    "semantic": f"""<header><h1><a href="/">Town Post</a></h1><nav><ul>{MENU}</ul></nav></header><main><article>
        <header><h1>{TITLE}</h1></header><p>{ONE}<aside><p>{READER_COMMENT}</p></aside><p>{TWO}<p>{THREE}
        <footer>Filed under roads</footer><section id="comments"><article><p>{READER_COMMENT}</p></article></section>
        </article></main><form><p>Get the news by mail every single morning.</p></form><footer>© Town Post</footer>""",
    "named": f"""<div id="cookieNotice"><p>This site stores small files on your device to work properly.</p></div>
        <div class="top-menu"><ul>{MENU}</ul></div><div class="page has-sidebar"><div class="post"><h1>{TITLE}</h1>
        <div class="post-text"><p>{ONE}</p><div class="ad_unit">{READER_COMMENT}</div><p>{TWO}</p><p>{THREE}</p></div></div>
        <div class="user-comments"><div class="comment-content"><p>{READER_COMMENT}</p><p>{READER_COMMENT}</p></div></div>
        <div id="sidebar"><h3>About</h3><p>{READER_COMMENT}</p></div></div><div id="footer">Town Post, since 1901</div>""",
    "bare": f"""<div><ul>{MENU}</ul></div><div><div><h1>{TITLE}</h1><p>{ONE}</p><p>{TWO}</p><p>{THREE}</p></div>
        <div><h3>2 comments</h3><div><div>Bo says:</div><p>{READER_COMMENT}</p></div><div><p>{READER_COMMENT}</p></div></div></div>
        <div><h3>More</h3><ul>{MENU}</ul></div><div>© Town Post. All rights reserved.</div>""",
    "table": f"""<table><tr><td><ul>{MENU}</ul><td><h2>{TITLE}</h2><p>{ONE}<p>{TWO}<p>{THREE}</table>
        <div><a href="/">Home</a> | <a href="/legal">Legal</a></div>""",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(generate_synthetic_pages(spark, 1000))


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a <b>b</b>c<br>d\n\te&nbsp;&lt;&#233;&amp;amp;<p>f",
            ["a bc d e <é&amp;", "f"],
        ),
        ("<div>a<div>b</div>c</div>d", ["a", "b", "c", "d"]),
        (
            "<title>t</title><style>p{}</style><script>x='</p><p>y'</script><!-- <p>z -->a",
            ["a"],
        ),
        (
            '<p hidden>a<p style="display: none">b<p>c<button>d</button><select><option>e</select>',
            ["c"],
        ),
        ("<p>a <noscript><div>b</div><p>c</p></noscript>d</p>e", ["a d", "e"]),
        ("</div></b><ul><li>a<li>b</ul>1 < 2<p><i>c", ["a", "b", "1 < 2", "c"]),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"]),
        ("<![bad <?x <a href='", []),
    ],
    ids=[
        "spaces",
        "nesting",
        "code",
        "unseen",
        "unseen blocks",
        "stray tags",
        "deep",
        "references",
        "cut off",
    ],
)
def test_parses_html_into_text_blocks(markup, blocks):
    assert [block.text for block in parse_page(markup).blocks] == blocks


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(1)
    crf = LinearChainCRF(
        dict(zip("abc", rng.normal(size=3))), rng.normal(size=(2, 2, 2))
    )
    chains = [
        [(tuple(rng.choice([*"abcx"], 2)), rng.integers(2)) for _ in range(n % 8)]
        for n in range(40)
    ]

    def score_path(chain, labels) -> float:
        emission_score = sum(
            crf.weights.get(feature, 0) * label
            for (features, _), label in zip(chain, labels)
            for feature in features
        )
        return emission_score + sum(
            crf.transitions[edge_type, *pair]
            for (_, edge_type), pair in zip(chain[1:], pairwise(labels))
        )

    for chain, labels in zip(chains, crf.decode(chains), strict=True):
        best_score = max(
            score_path(chain, candidate)
            for candidate in product((0, 1), repeat=len(chain))
        )
        assert score_path(chain, labels.astype(int)) == pytest.approx(best_score)


def test_crf_infers_ambiguous_label_from_neighbours():
    chains = [
        [((feature,), 0), (("vague",), 0), ((feature,), 0)]
        for feature in ("yes", "no") * 20
    ]
    labels = [[chain[0][0] == ("yes",)] * 3 for chain in chains]
    assert [
        predicted.tolist()
        for predicted in fit_crf(chains, labels, joint_kinds=1).decode(chains)
    ] == labels


def test_extracts_only_article_from_hand_written_layouts(spark, model):
    pages = [
        (name, f"<title>{TITLE} - Town Post</title><body>{body}")
        for name, body in LAYOUTS.items()
    ]
    result_df = extract_main_text(
        spark.createDataFrame(pages, "layout string, html string"), model
    )
    assert dict(result_df.collect()) == dict.fromkeys(
        LAYOUTS, "\n\n".join([TITLE, *BODY])
    )


def test_block_precision_and_recall_on_unseen_pages(spark, model):
    pages = extract_main_text(
        generate_synthetic_pages(spark, 300, first_seed=10_000), model
    ).collect()
    actual, expected = (
        {(n, block) for n, page in enumerate(pages) for block in page[c].split("\n\n")}
        for c in (1, 0)
    )
    assert len(actual & expected) > 0.97 * max(len(actual), len(expected))


def test_handles_edge_case_pages(spark, model):
    lines = generate_text(random.Random(1), 60_000).split("\n")
    long_page = f"<nav>{MENU}</nav><article><h1>{TITLE}</h1><p>{'<p>'.join(lines)}"
    rows = [
        (1, None, "x"),
        (None, "", "x"),
        *[(2, f"<nav><ul>{MENU}</ul></nav>", "x")] * 2,
        (3, long_page, None),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string, text string")
    )
    expected = [
        (1, ""),
        (None, ""),
        (2, ""),
        (2, ""),
        (3, "\n\n".join([TITLE, *lines])),
    ]
    assert_rows_equal(
        extract_main_text(pages, model).select("page_id", "text"), expected
    )


def test_query_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(s).split())
                    for s in re.split("<.*?>", article)
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(page_main_texts(spark, sample_dir), expected)


def test_empty_input_returns_no_rows_and_empty_training_set_raises(spark, tmp_path):
    spark.createDataFrame([], PAGES.schema).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert page_main_texts(spark, str(tmp_path)).isEmpty()
    with pytest.raises(ValueError, match="no labelled page"):
        train_extractor(generate_synthetic_pages(spark, 0))
