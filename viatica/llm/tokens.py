"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from viatica.llm.arrays import lengths_to_offsets, concat_ranges
from viatica.llm.batches import (
    as_strings,
    binary_array,
    flatten_binary,
    configure_workers,
    iter_slices,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

# Pre-tokenization pattern that byte-level tokenizers apply before BPE merges.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# A space followed only by characters whose classes are stable across Unicode versions.
_PLAIN_WORD = r"^ [\n -~\x{c0}-\x{24f}]*[!-~\x{c0}-\x{24f}]$"


def tokenize_into_pieces(
    docs: DataFrame,
    length: int,
    end_id: int,
    tokenizer_file: str | None = None,
    id_bytes: int = ID_TYPE.itemsize,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the ids into pieces of at most ``length``.

    Each output row has ``doc_id``, the zero-based ``piece`` index, its ``start`` token offset in
    the document, its ``length``, its ``ids`` as little-endian unsigned integers and their
    ``ids_crc32``. Only documents exceeding ``length`` are split, and only their first piece may
    be short. Null or empty text yields just ``end_id``. Duplicate rows and rows with a null id
    are processed normally, and other columns are dropped.

    Setting ``id_bytes`` to 2 instead of 4 halves downstream storage and shuffle size, and raises
    an error if an id overflows. The checksum is always computed on the four-byte representation.

    ``tokenizer_file`` is read on the driver. It defaults to ``DEFAULT_TOKENIZER`` in the
    directory given by the ``TOKENIZER_DIR`` environment variable.
    """
    if length < 1 or id_bytes not in (2, 4):
        raise ValueError("length must be positive, and id_bytes must be 2 or 4")
    spark = docs.sparkSession
    configure_workers(spark)
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    definition = spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))
    texts = docs.selectExpr("doc_id", "CAST(text AS string) AS text")
    schema = f"doc_id {texts.dtypes[0][1]}, piece int, start long, length long, ids binary, ids_crc32 long"
    tokenize_batches = partial(
        _pieces, definition=definition, length=length, end_id=end_id, id_bytes=id_bytes
    )
    return texts.mapInArrow(tokenize_batches, schema)


class Encoder:
    """Tokenizer wrapper with two byte-level BPE optimizations that do not change the output ids.

    Each distinct word in a batch is encoded only once, and plain Latin words are encoded with
    ``tiktoken``, which applies the same merges several times faster.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = None
        if ranks := _get_byte_level_ranks(json.loads(definition)):
            self._merger = tiktoken.Encoding(
                "bpe",
                pat_str=_BYTE_LEVEL_SPLIT,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
            self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if self._merger is None:
            ids, offsets = flatten_binary(self._ids_of_any(texts))
            return ids.view(ID_TYPE), offsets // ID_TYPE.itemsize
        data, text_offsets = flatten_binary(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = binary_array(data, word_offsets).dictionary_encode()
        ids, offsets = flatten_binary(
            self._ids_of_words(words.dictionary.view(pa.string())).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            offsets[np.searchsorted(word_offsets, text_offsets)] // ID_TYPE.itemsize,
        )

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        is_plain = np.array(pc.match_substring_regex(words, _PLAIN_WORD)) & (
            np.array(pc.binary_length(words)) < 256
        )
        for token in self._tokenizer.get_added_tokens_decoder().values():
            is_plain &= ~np.array(pc.match_substring(words, token.content))
        ids = pa.concat_arrays(
            [
                self._ids_of_any(words.filter(~is_plain)),
                self._ids_of_plain(words.filter(is_plain)),
            ]
        )
        return ids.take(np.argsort(np.argsort(is_plain, kind="stable"), kind="stable"))

    def _ids_of_any(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in as_strings(texts)
        )
        return pa.array(
            [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings],
            pa.binary(),
        )

    def _ids_of_plain(self, words: pa.Array) -> pa.Array:
        """Encode plain words as one concatenated string, which is safe because no token spans two of them."""
        data, offsets = flatten_binary(words)
        ids = self._merger.encode_to_numpy(data.tobytes().decode()).astype(ID_TYPE)
        return binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _get_byte_level_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a standard byte-level BPE with ids in merge order; otherwise return None."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    if not (
        definition["normalizer"] is None
        and (
            model["type"],
            pre_tokenizer.get("type"),
            pre_tokenizer.get("add_prefix_space"),
        )
        == ("BPE", "ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token["rstrip"] or " " in token["content"]
            for token in definition["added_tokens"]
        )
    ):
        return None
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged_ids != sorted(set(merged_ids)):
        return None
    # In the tokenizer file, printable bytes map to themselves and the rest to code points starting at U+0100.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    byte_decoder = dict(
        enumerate((byte for byte in range(256) if byte not in printable), 0x100)
    )
    added = {token["content"] for token in definition["added_tokens"]}
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if token not in added
    }


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets of text boundaries and of spaces after visible ASCII or a two-byte character from U+00C0 up."""
    after_visible = np.zeros(len(data) + 1, bool)
    after_visible[1:] = (data > 0x20) & (data < 0x7F)
    after_visible[2:] |= data[:-1] >= 0xC3
    is_boundary = after_visible & np.append(data == 0x20, False)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _pieces(
    batches: Iterator[pa.RecordBatch],
    definition: Broadcast[str],
    length: int,
    end_id: int,
    id_bytes: int,
) -> Iterator[pa.RecordBatch]:
    encoder = _get_encoder(definition.value)
    for docs in (
        batch[rows] for batch in batches for rows in iter_slices(batch["text"])
    ):
        ids, offsets = encoder.encode(docs["text"])
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // length)
        doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        ends = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * length
        starts = np.maximum(ends - length, 0)
        ids, offsets = np.insert(ids, offsets[1:], end_id), lengths_to_offsets(
            ends - starts
        )
        if int(ids.max()) >= 256**id_bytes:
            raise ValueError(f"id {ids.max()} does not fit {id_bytes} bytes")
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": starts,
                "length": ends - starts,
                "ids": binary_array(ids.astype(f"<u{id_bytes}", copy=False), offsets),
                "ids_crc32": [
                    zlib.crc32(ids[a:b]) for a, b in pairwise(offsets.tolist())
                ],
            }
        )
