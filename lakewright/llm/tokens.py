"""Tokenize whole documents with a public byte-level BPE tokenizer and split the ids into pieces that fit a sequence."""

import json
import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from lakewright.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    to_byte_buffer,
    pretokenize,
    chunk_slices,
    text_chunk_slices,
    sanitize_text,
    word_start_mask,
)

_CHUNK_BYTES = 9_000_000
_CHUNK_WORDS = 200_000
_WORDS_PER_CALL = 100


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder`` (default ``$TOKENIZER_DIR``). Only the driver reads it."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def _load_tokenizer(path: Path | str) -> tuple[str, np.ndarray]:
    """Return a tokenizer's JSON definition and the byte length of each token, indexed by id."""
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_at_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if config["normalizer"] or not splits_at_words or pre_tokenizer["add_prefix_space"]:
        raise ValueError(
            f"{path} is not a byte-level tokenizer that leaves its text unchanged"
        )
    vocabulary = config["model"]["vocab"]
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    byte_lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
    return definition, byte_lengths


def _encode_words(
    words: pa.Array, tokenizer: Tokenizer, byte_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of ``words`` and each word's offset into them.

    Words with a leading space are batched into shared tokenizer calls.
    """
    data, offsets = to_byte_buffer(words)
    is_segment_start = ~word_start_mask(data, offsets)[offsets]
    is_segment_start[::_WORDS_PER_CALL] = True
    segments = (
        to_binary_array(data, offsets[is_segment_start]).cast(pa.string()).to_pylist()
    )
    encoded = [
        np.array(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4"
        )
        for text in segments
    ]
    ids = np.concatenate([np.empty(0, "<u4"), *encoded])
    return ids, np.searchsorted(lengths_to_offsets(byte_lengths[ids]), offsets)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
    lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
    columns = [
        doc_ids.take(doc_indices),
        starts,
        lengths,
        doc_lengths[doc_indices],
        to_binary_array(ids, lengths_to_offsets(lengths)),
    ]
    return pa.record_batch(
        columns, names=["doc_id", "start", "length", "doc_tokens", "ids"]
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], loaded: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    definition, byte_lengths = loaded.value
    tokenizer = None
    for batch in batches:
        tokenizer = tokenizer or Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        for chunk in text_chunk_slices(batch["text"], _CHUNK_BYTES):
            words = pretokenize(batch["text"][chunk])
            word_token_ids, word_offsets = _encode_words(
                words.distinct, tokenizer, byte_lengths
            )
            tokens_per_word = np.diff(word_offsets)
            for doc_slice in chunk_slices(np.diff(words.offsets), _CHUNK_WORDS):
                bounds = words.offsets[doc_slice.start : doc_slice.stop + 1]
                codes = words.codes[bounds[0] : bounds[-1]]
                lengths = tokens_per_word[codes]
                doc_offsets = lengths_to_offsets(lengths)[bounds - bounds[0]]
                ids = np.insert(
                    word_token_ids[concat_ranges(word_offsets[codes], lengths)],
                    doc_offsets[1:],
                    end_id,
                )
                yield _split_into_pieces(
                    batch["doc_id"][chunk][doc_slice],
                    ids,
                    np.diff(doc_offsets) + 1,
                    capacity,
                )


def tokenize_documents(
    docs: DataFrame, tokenizer_path: Path | str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of ``capacity`` ids; the last may be shorter.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit).
    The ids match those from encoding the full text at any length, though each distinct word of a batch is encoded
    only once. Special-token strings inside a text are treated as plain text. A null or empty text yields just
    ``end_id``. Every row counts as a document, even with a null or duplicate id; other columns are ignored.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        _load_tokenizer(tokenizer_path)
    )
    texts = docs.select(
        docs["doc_id"].cast("long"), sanitize_text("text").alias("text")
    )
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return texts.mapInArrow(
        partial(
            _tokenize_batches,
            loaded=broadcast_tokenizer,
            capacity=capacity,
            end_id=end_id,
        ),
        schema,
    )
