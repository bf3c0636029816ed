"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
import os
import re
from functools import partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from tokenizers import Tokenizer

from candlewick.llm.arrays import (
    as_lists,
    as_structs,
    flatten_to_numpy,
    lengths_to_offsets,
    expand_ranges,
)
from candlewick.llm.texts import TextBatch, map_texts

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Each distinct word is encoded once per slice, so larger slices reduce repeated work.
_SLICE_BYTES = 12 << 20
_WORDS_PER_STRING = 128
_STRINGS_PER_CALL = 64
_PIECES_SCHEMA = (
    "pieces ARRAY<STRUCT<piece: INT, start: BIGINT, length: BIGINT, ids: BINARY>>"
)


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int = 1024,
    end_id: int = 2,
    vocabulary: str | None = None,
) -> DataFrame:
    """Tokenize each document and return one row per piece of at most ``capacity`` tokens.

    Output columns are ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids``
    (little-endian 32-bit integers). ``end_id`` is appended to every document, so null or empty text
    yields only that token. Only documents longer than ``capacity`` are split, and only the first
    piece may be shorter than ``capacity``. Each input row produces its own pieces, even if its
    ``doc_id`` is null or duplicated. Extra input columns are ignored.

    ``vocabulary`` is the path to a byte-level tokenizer file and defaults to ``byte_bpe_50k.json``
    in ``TOKENIZER_DIR``. It is read on the driver, so executors do not need a local copy.
    """
    path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    definition = path.read_text(encoding="utf-8")
    tokenize_batch = partial(
        _build_pieces,
        definition=definition,
        token_bytes=_token_byte_lengths(json.loads(definition)),
        capacity=capacity,
        end_id=end_id,
    )
    tokenized = docs.select(
        "doc_id", map_texts(tokenize_batch, _PIECES_SCHEMA, _SLICE_BYTES).alias("found")
    )
    return tokenized.select("doc_id", inline("found.pieces"))


def _token_byte_lengths(config: dict) -> np.ndarray:
    """Validate the tokenizer config and return each token's byte length, indexed by token id."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
        or pre_tokenizer["add_prefix_space"]
        or any(config[step] for step in ("normalizer", "truncation", "padding"))
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or any(re.search(r"[\s.,]", token["content"]) for token in added_tokens)
    ):
        raise ValueError(
            "the tokenizer must split bytes into words and leave them as they are"
        )
    lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array(
        [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)], np.int32
    )


def _build_pieces(
    texts: TextBatch,
    definition: str,
    token_bytes: np.ndarray,
    capacity: int,
    end_id: int,
) -> dict[str, pa.Array]:
    # Spark already runs one task per core, so tokenizer parallelism is unnecessary.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    ids, offsets = _encode(texts, Tokenizer.from_str(definition), token_bytes)
    ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    piece_indices = expand_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        np.repeat(doc_lengths - (piece_counts - 1) * capacity, piece_counts)
        + piece_indices * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    buffers = [
        None,
        pa.py_buffer(4 * lengths_to_offsets(ends - starts)),
        pa.py_buffer(ids),
    ]
    packed_ids = pa.Array.from_buffers(pa.large_binary(), len(ends), buffers)
    pieces = as_structs(
        piece=piece_indices, start=starts, length=ends - starts, ids=packed_ids
    )
    return {"pieces": as_lists(pieces, piece_counts)}


def _encode(
    texts: TextBatch, tokenizer: Tokenizer, token_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the offsets that delimit each text.

    Each distinct word is encoded only once. Word boundaries are recovered from token byte lengths.
    """
    boundaries = _splits_before_space(texts)
    is_punctuation = (texts.data == ord(".")) | (texts.data == ord(","))
    boundaries[1:-1] |= texts.between("a", "z")[:-1] & is_punctuation[1:]
    boundaries[texts.offsets] = True
    boundaries = np.flatnonzero(boundaries)
    words = _split_at_offsets(texts, boundaries).dictionary_encode()

    # Long strings encode faster, so words stay joined where the tokenizer will split them anyway.
    distinct_words = TextBatch(words.dictionary)
    split_mask = ~_splits_before_space(distinct_words)[distinct_words.offsets]
    split_mask[::_WORDS_PER_STRING] = True
    strings = _split_at_offsets(
        distinct_words, distinct_words.offsets[split_mask]
    ).to_pylist()
    encode = partial(
        tokenizer.encode_batch_fast, is_pretokenized=True, add_special_tokens=False
    )
    id_batches = (
        encode([batch])[0].ids for batch in batched(strings, _STRINGS_PER_CALL)
    )
    ids = np.fromiter(chain.from_iterable(id_batches), np.uint32)

    word_offsets = np.searchsorted(
        lengths_to_offsets(token_bytes[ids]), distinct_words.offsets
    )
    encoded = as_lists(ids, np.diff(word_offsets)).take(words.indices)
    return flatten_to_numpy(encoded), flatten_to_numpy(encoded.offsets)[
        np.searchsorted(boundaries, texts.offsets)
    ].astype(int)


def _splits_before_space(texts: TextBatch) -> np.ndarray:
    """Return a mask of the offsets where whitespace follows a known non-whitespace character.

    The tokenizer always splits at these offsets. In UTF-8, non-ASCII whitespace has a lead byte of
    0xC2 or 0xE1 to 0xE3.
    """
    is_non_space = texts.between("!", "~")
    is_non_space[1:] |= texts.data[:-1] > 0xC2
    is_non_space[2:] |= texts.data[:-2] > 0xE3
    split_mask = np.zeros(len(is_non_space) + 1, bool)
    split_mask[1:-1] = is_non_space[:-1] & texts.is_space()[1:]
    return split_mask


def _split_at_offsets(texts: TextBatch, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(texts.data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
