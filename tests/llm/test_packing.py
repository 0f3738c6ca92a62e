"""Test token chunks against the reference tokenizer, and packing by reading documents back from sequences."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakewright.llm.packing import pack, compute_packing_patterns, build_sequences
from lakewright.llm.tokens import tokenize_documents, resolve_vocabulary_path
from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import assert_rows, make_df, collect_rows, values

CHUNK_SCHEMA = "doc_id long, start long, length long"


def cut(docs, capacity: int):
    return tokenize_documents(
        docs, resolve_vocabulary_path("byte_bpe_50k.json"), capacity, end_id=1
    )


def test_chunks_match_full_text_tokenization():
    rng = random.Random(3)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
        "　",
        "a",
        "the",
        "'s",
        "é",
        "森",
        "12",
    ]
    fragments += ["!", "“", "🙂", "<|endoftext|>"]
    rows = [*EDGE_CASE_ROWS, (99, "z" * 50_000)]
    rows += [
        (100 + n, "".join(rng.choices(fragments, k=rng.randrange(40))))
        for n in range(1500)
    ]
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens = True
    expected = []
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = [(start, ids[start : start + 32]) for start in range(0, len(ids), 32)]
        expected += [
            (doc_id, start, len(chunk), len(ids), chunk.tobytes())
            for start, chunk in chunks
        ]
    assert_rows(cut(documents(*rows), 32), expected)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_documents(
            documents(), resolve_vocabulary_path("word_bpe_49k.json"), 32, end_id=1
        )


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**12)))
@settings(deadline=None, database=None)
def test_packing_patterns_cover_all_chunks_in_any_histogram(histogram):
    patterns = compute_packing_patterns(histogram, 64)
    packed_counts = Counter()
    for pattern, count in patterns:
        assert 0 < sum(length * num_chunks for length, num_chunks in pattern) <= 64
        packed_counts.update(
            {length: num_chunks * count for length, num_chunks in pattern}
        )
    assert packed_counts == histogram and len(patterns) <= 2 * len(histogram)


def test_chunks_are_assigned_to_shortest_pack_first():
    assert compute_packing_patterns({7: 1, 6: 1, 3: 1}, 10) == [
        (((7, 1),), 1),
        (((6, 1), (3, 1)), 1),
    ]
    assert compute_packing_patterns({3: 7}, 10) == [(((3, 3),), 2), (((3, 1),), 1)]


def test_sequences_round_trip_all_chunks_with_little_padding(no_coalescing):
    rng = random.Random(4)
    rows = [
        *EDGE_CASE_ROWS,
        *[
            (100 + n, "x " * (9 if n % 3 == 0 else int(rng.expovariate(0.03))))
            for n in range(900)
        ],
    ]
    packed = pack(with_conflicting_columns(cut(documents(*rows), 128)), 128)
    sequences = {
        row[0]: row[1:] for row in collect_rows(build_sequences(packed, 128, pad_id=0))
    }
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_id, offset, ids in collect_rows(
        packed, "sequence_id", "offset", "ids"
    ):
        _, boundaries, token_bytes = sequences[sequence_id]
        assert offset in boundaries and token_bytes[4 * offset :].startswith(ids)
    for n_tokens, boundaries, token_bytes in sequences.values():
        assert len(set(boundaries)) == len(boundaries) and not any(
            token_bytes[4 * n_tokens :]
        )
        assert len(token_bytes) == 4 * (n_tokens if n_tokens.bit_count() == 1 else 128)
    assert sum(values(packed, "length")) > 0.99 * 128 * len(sequences)
    assert set(values(packed, "_rank")) == {"unrelated"}


def test_chunks_with_invalid_lengths_remain_unassigned():
    chunks = make_df(
        f"{CHUNK_SCHEMA}, offset string",
        *[(None, None, length, "old") for length in (None, 0, 9, 4, 4)],
    )
    packed = pack(chunks, 8).select("length", "sequence_id", "offset")
    assert_rows(
        packed,
        [(None, None, None), (0, None, None), (9, None, None), (4, 0, 0), (4, 0, 4)],
    )
    assert build_sequences(pack(cut(documents(), 8), 8), 8, pad_id=0).isEmpty()
