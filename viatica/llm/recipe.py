"""Operator settings shared by the built-in queries and the corpus pipeline."""

from __future__ import annotations

NUM_SHARDS = 40

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
# Enough for a vocabulary of up to 65,536 tokens.
ID_BYTES = 2

# Weights are assigned to sources round-robin. The mixture targets 1.5x the corpus size, with at most 2 epochs per source.
SOURCE_WEIGHTS = (5, 2, 1)
MIXTURE_SCALE = 1.5
MAX_EPOCHS = 2

PASSAGE_WORDS = 35

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4

# Selects the 25% of documents held out when training the language identification model.
HOLDOUT_PREDICATE = "crc32(CAST(doc_id AS string)) % 4 <=> 2"
