"""Test the pipeline end to end on synthetic documents, and each stage on edge-case and empty input."""

from __future__ import annotations

import random
from pydoc_data.topics import topics

import pytest

from corpus_pipeline import COLUMNS, STAGES, run
from tests.llm.corpus import create_documents_df, split_words
from tests.support import assert_rows_equal
from viatica.sources.scratch import CHECKPOINT_SETTING, materialize


def make_pipeline_rows() -> list[tuple]:
    rng = random.Random(8)
    vocabulary = topics["objects"].split()
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.choice([80, 1500]))) for _ in range(24)
    ]
    texts[3] += " Write to ana [at] example [dot] org or call +1 (555) 010-0199."
    long_text = max(texts[4:], key=len)
    texts += [
        texts[0],
        long_text.upper(),
        f"{long_text} again",
        "too short",
        None,
        "spam and eggs " * 50,
    ]
    return [
        (doc_id, text, "en", "abc"[doc_id % 3]) for doc_id, text in enumerate(texts)
    ]


def test_pipeline_applies_all_stages_and_removes_intermediate_checkpoints(
    spark, configure, tmp_path
):
    docs_df = create_documents_df(spark, make_pipeline_rows())
    stage_outputs = []
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in STAGES:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        stage_outputs.append(docs_df.collect())
    filtered, deduplicated, masked, mixed, packed = stage_outputs

    assert sorted(row.doc_id for row in filtered) == list(range(27))
    assert sorted(row.doc_id for row in deduplicated) == list(range(24))
    (changed_row,) = set(masked) - set(deduplicated)
    assert changed_row.text.endswith("Write to <EMAIL> or call <PHONE>.")
    assert all(row.n_chars == len(row.text) for row in masked + mixed)
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows) for rows in (masked, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=2)
    assert sorted(row.doc_id for row in packed if row.piece == 0) == sorted(
        row.doc_id for row in mixed
    )

    checkpoint_dir = tmp_path / "scratch"
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            CHECKPOINT_SETTING: str(checkpoint_dir),
        }
    )
    assert_rows_equal(run(spark, str(tmp_path)), packed)
    assert len(list(checkpoint_dir.iterdir())) == 1


@pytest.mark.parametrize(("name", "stage"), STAGES, ids=dict(STAGES))
def test_stage_handles_edge_case_and_empty_input(spark, odd_docs, name, stage):
    edge_case_df = stage(spark, odd_docs, "")
    empty_df = stage(spark, create_documents_df(spark, []), "")
    assert edge_case_df.collect() and not empty_df.collect()
    assert edge_case_df.dtypes == empty_df.dtypes
    assert (tuple(edge_case_df.columns) == COLUMNS) == (name != STAGES[-1][0])
