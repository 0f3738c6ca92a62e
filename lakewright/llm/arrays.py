"""Vectorized NumPy helpers for tasks that process Arrow batches of text."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.functions.columns import ColumnOrName, as_column

# Lookup table covering the leading UTF-8 byte of every whitespace character.
_MAY_START_SPACE = np.zeros(256, bool)
_MAY_START_SPACE[[*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = True


def sanitize_text(text: ColumnOrName) -> Column:
    """Prepare text for tasks: replace null with '' and invalid UTF-8 with the Unicode replacement character."""
    return F.coalesce(F.make_valid_utf8(as_column(text).cast("string")), F.lit(""))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def chunk_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices, each totalling at most ``target_size`` plus the size of its last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def text_chunk_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Group whole texts into slices of roughly ``target_bytes`` to bound a task's memory usage."""
    return chunk_slices(pc.binary_length(texts).to_numpy(), target_bytes)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one contiguous byte buffer, along with their offsets into it."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array of the bytes of ``values`` between consecutive offsets."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


class DictionaryEncodedWords(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is the concatenation of ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def word_start_mask(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask over the ``to_byte_buffer`` positions, marking spaces followed by a word in the same text."""
    is_word_start = np.zeros(len(data) + 1, bool)
    space_offsets = np.flatnonzero(data[:-1] == ord(" "))
    is_word_start[space_offsets[~_MAY_START_SPACE[data[space_offsets + 1]]]] = True
    is_word_start[text_offsets - 1] = False
    return is_word_start


def pretokenize(texts: pa.Array) -> DictionaryEncodedWords:
    """Split texts before each space that starts a word. Byte-level tokens never span these boundaries.

    Expensive per-word operations can then run once per distinct word.
    """
    data, text_offsets = to_byte_buffer(texts)
    is_boundary = word_start_mask(data, text_offsets)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = to_binary_array(data, boundaries).dictionary_encode()
    return DictionaryEncodedWords(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(boundaries, text_offsets),
    )
