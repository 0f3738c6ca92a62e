"""Test the grid order join against a brute-force cosine similarity matrix."""

import math

import numpy as np
import pytest

from lakewright.llm.embeddings import (
    find_near_duplicate_vectors,
    iter_candidate_intervals,
    append_residual_norms,
    rows_per_block,
    prefilter_candidates,
)
from tests.llm.support import get_component_min_ids, with_conflicting_columns
from tests.support import assert_rows, make_df

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize(
    ("size", "min_cosine", "block_bytes"),
    [(3, 0.998, 6_080), (24, 0.95, 224_000), (96, 0.95, 2**26)],
)
def test_neighbor_counts_and_components_match_brute_force(
    size, min_cosine, block_bytes
):
    rng = np.random.default_rng(size)
    centres = rng.normal(size=(150, size))[
        np.where(rng.random(4000) < 1 / 3, 0, rng.integers(150, size=4000))
    ]
    vectors = centres + rng.normal(size=centres.shape) * rng.choice(
        [0, 0.2, 0.3], (4000, 1)
    )
    ids = rng.permutation(4000).tolist()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    labels = get_component_min_ids(ids, lambda node: np.flatnonzero(adjacency[node]))
    expected = [
        (vec_id, int(row.sum()) - 1, label, vec_id == label)
        for vec_id, row, label in zip(ids, adjacency, labels)
    ]
    df = make_df(EMBEDDING_SCHEMA, *zip(ids, vectors.tolist()))
    assert_rows(
        find_near_duplicate_vectors(df, min_cosine, block_bytes=block_bytes), expected
    )


def test_distant_intervals_are_skipped():
    points = np.random.default_rng(0).random((40_000, 2))
    points = points[np.lexsort((points // 0.1).T[::-1])]
    full_range = slice(0, len(points))
    num_comparisons = sum(
        (a.stop - a.start) * (b.stop - b.start)
        for a, b in iter_candidate_intervals(points, full_range, full_range, 0.1)
    )
    assert num_comparisons < 0.3 * len(points) ** 2 / 2


def test_prefilter_keeps_only_near_duplicates_among_isotropic_vectors():
    vectors = np.random.default_rng(1).normal(size=(1000, 64))
    vectors[700] = vectors[30] + 0.2 * vectors[700]
    reduced_vectors = append_residual_norms(
        (vectors / np.linalg.norm(vectors, axis=1, keepdims=True))[:, :26]
    )
    left_indices, right_indices = prefilter_candidates(
        reduced_vectors, slice(0, 500), slice(500, 1000), 0.95
    )
    assert (left_indices.tolist(), right_indices.tolist()) == ([30], [700])


@pytest.mark.parametrize(("size", "axes"), [(2, 2), (64, 63), (64, 64), (1024, 1024)])
def test_prefilter_keeps_pairs_at_threshold_despite_rounding(size, axes):
    rng = np.random.default_rng(size)
    for _ in range(500):
        pair = rng.normal(size=size) + 0.23 * rng.normal(size=(2, size))
        pair /= np.linalg.norm(pair, axis=1, keepdims=True)
        left_indices, right_indices = prefilter_candidates(
            append_residual_norms(pair[:, :axes]),
            slice(0, 1),
            slice(1, 2),
            float(pair[0] @ pair[1]),
        )
        assert (left_indices.tolist(), right_indices.tolist()) == ([0], [1])


def test_block_size_respects_memory_limit_and_core_count():
    for dim in (2, 64, 4096):
        assert (
            0
            < rows_per_block(10**9, dim, cores=4000, block_bytes=2**26) * dim * 8
            <= 2**26
        )
    assert rows_per_block(40_000, 64, cores=8, block_bytes=2**26) == 10_000
    assert rows_per_block(5, 10**8, cores=8, block_bytes=2**26) == 1


def test_handles_edge_case_vectors():
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [1e300, 1e300]),
        (11, [1e-300, 1e-300]),
        (None, [1.0, 1.1]),
        (12, [-1.0, -1.0]),
    ]
    rows += [
        (13, [1.0, 1.0, 0.0]),
        (13, [1.0, 1.0, 0.0]),
        (14, [1.0, 1.0, 0.1]),
        (15, [1.0] * 5000),
    ]
    assert_rows(
        find_near_duplicate_vectors(
            with_conflicting_columns(make_df(EMBEDDING_SCHEMA, *rows))
        ),
        [(vec_id, 0, vec_id, True) for vec_id in (*range(8), 12, 15)]
        + [(vec_id, 2, 10, vec_id == 10) for vec_id in (10, 11, None)]
        + [(vec_id, 2, 13, vec_id == 13) for vec_id in (13, 13, 14)],
    )
    assert find_near_duplicate_vectors(make_df(EMBEDDING_SCHEMA)).isEmpty()


def test_single_precision_vectors_with_signed_zeros_and_infinities():
    vectors = [
        [0.0, -1.0],
        [-0.0, -1.0],
        [-0.0, 0.0],
        [-0.0, 0.0],
        [1.0, -math.inf],
        [1.0, -math.inf],
        [None],
        [None],
    ]
    groups = find_near_duplicate_vectors(
        make_df("vec_id long, embedding array<float>", *enumerate(vectors))
    )
    assert_rows(
        groups,
        [
            (0, 1, 0, True),
            (1, 1, 0, False),
            *[(vec_id, 0, vec_id, True) for vec_id in range(2, 8)],
        ],
    )
