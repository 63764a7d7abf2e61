"""Test token chunking against the reference tokenizer, and packing against its lower bound and a brute-force search."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate, combinations, pairwise, permutations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpus import create_documents_df, edge_case_rows
from tests.support import assert_rows_equal
from viatica.llm.packing import assemble_sequences, pack_pieces
from viatica.llm.queries import packed_sequences
from viatica.llm.swaps import best_fit_decreasing, improve_by_swaps
from viatica.llm.tokens import DEFAULT_TOKENIZER, Encoder, tokenize_into_pieces

FRAGMENTS = [
    *" \n\t\r'\xa0\x85 \x1c\0aZ7.éß×ɏΩ中😀",
    " ",
    " ",
    "'s",
    "'ll",
    "the",
    "ing",
    "<|endoftext|>",
]


@cache
def tokenizer_and_encoder(name: str = DEFAULT_TOKENIZER) -> tuple[Tokenizer, Encoder]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json)


def encode_text(text: str | None, name: str = DEFAULT_TOKENIZER) -> list[int]:
    return (
        tokenizer_and_encoder(name)[0].encode(text or "", add_special_tokens=False).ids
    )


def expected_chunks(text: str | None, length: int) -> list[tuple]:
    ids = np.array([*encode_text(text), 2], "<u4")
    bounds = [0, *range(len(ids) % length or length, len(ids) + 1, length)]
    return [
        (piece, start, end - start, ids[start:end].tobytes())
        for piece, (start, end) in enumerate(pairwise(bounds))
    ]


def validate_and_count_sequences(packed_df, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequences = defaultdict(list)
    for row in packed_df.select("sequence_id", "offset", "length").collect():
        sequences[row.sequence_id].append(row[1:])
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        *starts, end = accumulate(lengths, initial=0)
        assert list(offsets) == starts and end <= capacity
    return len(sequences)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=400, database=None)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_encoder_matches_reference_tokenizer(name, texts):
    ids, offsets = tokenizer_and_encoder(name)[1].encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        encode_text(text, name) for text in texts
    ]


def test_packing_preserves_all_tokens_and_is_near_optimal(spark, corpus):
    data_dir, rows = corpus
    packed_df = packed_sequences(spark, data_dir)
    pieces = [
        (i, *position, zlib.crc32(ids))
        for i, text, *_ in rows
        for *position, ids in expected_chunks(text, 1024)
    ]
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), pieces)
    assert validate_and_count_sequences(packed_df, 1024) <= math.ceil(
        sum(piece[3] for piece in pieces) / 1024 * 1.02
    )


def test_assembled_sequences_preserve_piece_token_ids(odd_docs):
    sequences_df = assemble_sequences(
        pack_pieces(tokenize_into_pieces(odd_docs, 300, 2), 300, pieces_per_group=40)
    )
    actual = [
        (doc_id is None, doc_id, bytes(row.ids[4 * start : 4 * end]))
        for row in sequences_df.collect()
        for doc_id, (start, end) in zip(row.doc_ids, pairwise([*row.offsets, 300]))
    ]
    assert sorted(actual) == sorted(
        (i is None, i, ids)
        for i, t, *_ in edge_case_rows()
        for *_, ids in expected_chunks(t, 300)
    )


def test_uint16_ids_preserve_values_and_checksum_and_reject_overflow(spark, odd_docs):
    expected = [
        (
            doc_id,
            *position,
            np.frombuffer(ids, "<u4").astype("<u2").tobytes(),
            zlib.crc32(ids),
        )
        for doc_id, text, *_ in edge_case_rows()
        for *position, ids in expected_chunks(text, 300)
    ]
    assert_rows_equal(tokenize_into_pieces(odd_docs, 300, 2, id_bytes=2), expected)
    with pytest.raises(PythonException, match="id 65536 does not fit 2 bytes"):
        tokenize_into_pieces(
            create_documents_df(spark, [(1, "a")], partitions=1), 300, 2**16, id_bytes=2
        ).collect()


def test_small_groups_pack_efficiently_regardless_of_partitioning(spark):
    pieces_df = spark.range(4000).selectExpr(
        "id AS doc_id", "1 + pmod(hash(id), 100) AS length", "0 AS tag", "0 AS hand"
    )
    packed_df, repacked_df = (
        pack_pieces(df, 100, pieces_per_group=500)
        for df in (pieces_df, pieces_df.repartition(5))
    )
    assert (
        validate_and_count_sequences(packed_df, 100)
        <= len(best_fit_decreasing([row.length for row in pieces_df.collect()], 100))
        + 8
    )
    assert_rows_equal(repacked_df, packed_df.collect())


@pytest.mark.parametrize("length", ["0", "11", "int(NULL)"])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(spark.sql(f"SELECT 1 AS doc_id, {length} AS length"), 10)


def test_swaps_reduce_best_fit_bin_count():
    lengths = [4] * 20 + [3] * 40
    initial_bins = best_fit_decreasing(lengths, 10)
    assert (len(initial_bins), len(improve_by_swaps(initial_bins, lengths, 10))) == (
        24,
        20,
    )


@pytest.mark.parametrize("seed", range(20))
def test_swap_search_reaches_local_maximum_of_squared_bin_loads(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(rng.choice([1, 20]), 60) for _ in range(40)]
    bins = improve_by_swaps([[item] for item in range(40)], lengths, 100)
    assert sorted(sum(bins, [])) == list(range(40))
    lengths_by_bin = [[lengths[item] for item in items] for items in bins]
    assert max(map(sum, lengths_by_bin)) <= 100
    for target, source in permutations(lengths_by_bin, 2):
        for delta in (
            sum(a) - sum(b)
            for a in combinations([*source, 0], 2)
            for b in combinations([*target, 0, 0], 2)
        ):
            assert delta <= 0 or not sum(source) < sum(target) + delta <= 100
