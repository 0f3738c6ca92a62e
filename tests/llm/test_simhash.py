"""Test SimHash fingerprints against Spark's XXH64, and groups against brute-force pairwise comparison."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakewright.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
    simhash,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    get_component_min_ids,
)
from tests.support import assert_rows, make_df, collect_rows


def test_simhash_bits_follow_strict_majority_of_shingle_hashes():
    shingles_by_text = {
        None: [],
        " \n": [],
        "One": ["one"],
        " É\tb\N{NO-BREAK SPACE}c ": ["É b\N{NO-BREAK SPACE}c"],
        "a b\x0bc d": ["a b c", "b c d"],
        "A b a\r\nB a": ["a b a", "b a b", "a b a"],
    }
    df = make_df("text string, shingles array<string>", *shingles_by_text.items())
    hashed = df.select(
        simhash("text"), F.transform("shingles", lambda shingle: F.xxhash64(shingle))
    )
    for actual, hashes in collect_rows(hashed):
        majority_bits = [
            bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        ]
        assert actual % 2**64 == sum(1 << bit for bit in majority_bits)


@pytest.mark.parametrize(
    ("max_distance", "shard_size"), [(2, 1024), (2, 5), (3, 40), (0, 1024), (7, 1024)]
)
def test_groups_match_brute_force(max_distance, shard_size):
    rng = random.Random(9)
    centres = [0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(200)]]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_distance + 2)))
        for _ in range(1500)
    ]
    fingerprints = np.array(
        [
            (centres[2] if rng.random() < 1 / 3 else rng.choice(centres)) ^ mask
            for mask in flip_masks
        ],
        "u8",
    )
    ids = rng.sample(range(10_000), len(fingerprints))
    adjacency = np.bitwise_count(fingerprints ^ fingerprints[:, None]) <= max_distance
    expected = get_component_min_ids(ids, lambda node: np.flatnonzero(adjacency[node]))
    df = make_df(
        "doc_id long, node long", *zip(ids, fingerprints.view(np.int64).tolist())
    )
    assert_rows(
        group_fingerprints(df, max_distance, shard_size).select(
            "doc_id", "component_id"
        ),
        zip(ids, expected),
    )


def test_deduplicates_edge_case_rows_and_near_duplicates():
    docs = documents(
        *EDGE_CASE_ROWS,
        (8, LONG_TEXT.upper() + " postscript"),
        (9, "A text without an ID"),
    )
    groups = find_near_duplicate_groups(docs)
    expected = [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (5, 5),
        (6, 6),
        (6, 6),
        (6, 6),
        (7, 7),
        (8, 7),
        (9, 9),
        (None, 9),
    ]
    assert_rows(groups.select("doc_id", "component_id"), expected)
    assert groups.filter(F.col("fingerprint") == "0" * 16).count() == 3
    assert_rows(
        drop_near_duplicates(docs),
        docs.filter("doc_id IN (1, 4, 5, 6, 7, 9)").distinct(),
    )


def test_handles_empty_input_and_rejects_excessive_max_distance():
    assert (
        find_near_duplicate_groups(documents()).isEmpty()
        and drop_near_duplicates(documents()).isEmpty()
    )
    with pytest.raises(ValueError, match="7 bits"):
        find_near_duplicate_groups(documents(), max_distance=8)
