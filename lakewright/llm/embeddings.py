"""Near-duplicate detection for embeddings using an epsilon grid order join (Böhm et al., 2001).

Unit vectors have cosine similarity of at least ``c`` if and only if they lie within ``epsilon = sqrt(2 - 2c)``.
Vectors are sorted by cell in a grid of that width over the leading principal axes. The sorted sequence is then
self-joined recursively: a pair of intervals is pruned if their bounding boxes are more than epsilon apart,
and split otherwise. Projection never increases distance, so no match is missed. The upper levels of the
recursion are Spark joins on bounding boxes. Each candidate block pair is then processed in a single task,
and only vectors within epsilon of the other block's bounding box are shuffled to it.

Pruning efficiency depends on the data. When variance is spread evenly over many axes, vectors are close on any
few of them and most bounding boxes overlap. Leaf intervals are therefore also prefiltered, using enough
leading axes to separate typical vectors, and only the remaining candidates are compared on all dimensions.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.llm.components import Forest, connected_components
from lakewright.llm.ordering import with_row_index
from lakewright.runtime.scratch import materialize
from lakewright.runtime.small_tables import create_literal_df

_FAN_OUT = 16
_LEAF_ROWS = 512
# Per-vector memory overhead in a task: keys, counts and the projected point.
_ROW_BYTES = 128
# Added to epsilon so that rounding in the projection cannot drop a pair at the threshold.
_TOLERANCE = 1e-6
# The prefilter adds leading axes until the mean squared distance on them reaches this multiple of epsilon squared.
_PREFILTER_SPREAD = 8
_LINKS_SCHEMA = "node long, other long, n_links long"


def _normalize_rows(vectors: pa.Array) -> np.ndarray:
    """L2-normalize each vector, first scaling by its largest absolute component to avoid overflow and underflow."""
    rows = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    rows /= np.maximum(rows.max(axis=1), -rows.min(axis=1))[:, None]
    rows /= np.sqrt(np.vecdot(rows, rows))[:, None]
    return rows


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute ``X.T @ X`` for a partition's unit vectors. An appended column of ones also gives their sum and count."""
    augmented = (
        np.pad(_normalize_rows(batch["vector"]), ((0, 0), (0, 1)), constant_values=1)
        for batch in batches
    )
    sums = np.ravel(sum((rows.T @ rows for rows in augmented), 0.0))
    yield pa.record_batch({"place": np.arange(len(sums)), "value": sums})


def _compute_principal_axes(
    nodes: DataFrame, size: int, min_axes: int, epsilon: float
) -> np.ndarray:
    """Return the leading principal axes as orthonormal columns: enough for the prefilter, and at least ``min_axes``.

    Only ``(size + 1) ** 2`` sums are collected to the driver.
    """
    partials = nodes.select("vector").mapInArrow(
        _compute_moments, "place long, value double"
    )
    moments = (
        partials.groupBy("place")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("place")
    )
    sums = moments["value"].to_numpy().reshape(size + 1, size + 1)
    scatter = sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1]) / sums[-1, -1]
    variances, axes = np.linalg.eigh(scatter / sums[-1, -1])
    n_below_threshold = np.count_nonzero(
        2 * np.cumsum(variances[::-1]) < _PREFILTER_SPREAD * epsilon**2
    )
    return axes[:, ::-1][:, : max(n_below_threshold + 1, min_axes)].copy()


def _sort_by_grid_cell(nodes: DataFrame, axes: np.ndarray, epsilon: float) -> DataFrame:
    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        points = _normalize_rows(vectors) @ axes
        return pa.ListArray.from_arrays(
            np.arange(len(points) + 1) * points.shape[1], points.ravel()
        )

    cells = [F.floor(F.col("point")[axis] / epsilon) for axis in range(axes.shape[1])]
    return with_row_index(
        nodes.withColumn("point", project("vector")),
        [*cells, F.col("point")[0], "node"],
        "place",
    )


def _boxes_within_epsilon(
    left: Column, right: Column, n_axes: int, epsilon: float
) -> Column:
    """Check whether two bounding boxes (structs of ``low`` and ``high`` arrays) are within epsilon of each other."""
    gaps = [
        F.greatest(
            left["low"][axis] - right["high"][axis],
            right["low"][axis] - left["high"][axis],
            F.lit(0.0),
        )
        for axis in range(n_axes)
    ]
    return sum(gap * gap for gap in gaps) <= epsilon**2


def _find_candidate_block_pairs(
    sorted_df: DataFrame, n_axes: int, n_blocks: int, epsilon: float
) -> DataFrame:
    """Search top-down for block pairs (``one <= other``) that may contain a match, including their bounding boxes."""

    def aggregate_corner(name: str, agg_func: Callable[[Column], Column]) -> Column:
        return F.array(
            *[agg_func(F.col("box")[name][axis]) for axis in range(n_axes)]
        ).alias(name)

    bbox = F.struct(aggregate_corner("low", F.min), aggregate_corner("high", F.max))
    leaves = materialize(sorted_df.groupBy("block").agg(bbox.alias("box")))
    pairs = create_literal_df(sorted_df.sparkSession, [(0, 0)], "one long, other long")
    span = _FAN_OUT
    while span < n_blocks:
        span *= _FAN_OUT
    while span := span // _FAN_OUT:
        boxes = leaves.groupBy(F.expr(f"block div {span}")).agg(bbox)
        pairs = pairs.select("one", "other")
        for side in ("one", "other"):
            children = F.explode(
                F.sequence(F.col(side) * _FAN_OUT, (F.col(side) + 1) * _FAN_OUT - 1)
            )
            pairs = pairs.withColumn(side, children).join(
                boxes.toDF(side, f"{side}_box"), side
            )
        in_range = _boxes_within_epsilon(
            F.col("one_box"), F.col("other_box"), n_axes, epsilon
        )
        pairs = materialize(pairs.filter("one <= other").filter(in_range))
    return pairs


def iter_candidate_intervals(
    points: np.ndarray, left: slice, right: slice, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Yield leaf interval pairs that cover each pair of points within epsilon exactly once.

    ``left`` must equal or precede ``right``.
    """
    if left.start >= min(left.stop, right.stop) or right.start >= right.stop:
        return
    gaps = np.maximum(
        points[left].min(0) - points[right].max(0),
        points[right].min(0) - points[left].max(0),
    )
    if np.linalg.norm(gaps.clip(min=0)) > epsilon:
        return
    left_splits = _bisect_interval(left)
    right_splits = _bisect_interval(right)
    if len(left_splits) == len(right_splits) == 1:
        yield left, right
        return
    for left_split in left_splits:
        for right_split in right_splits:
            yield from iter_candidate_intervals(
                points, left_split, right_split, epsilon
            )


def _bisect_interval(rows: slice) -> list[slice]:
    middle = (rows.start + rows.stop) // 2
    return (
        [slice(rows.start, middle), slice(middle, rows.stop)]
        if rows.stop - rows.start > _LEAF_ROWS
        else [rows]
    )


def append_residual_norms(points: np.ndarray) -> np.ndarray:
    """Append the residual norm to each projected unit vector and cast to float32.

    By the Cauchy-Schwarz inequality, the dot product of two augmented projections is an upper bound on the
    cosine similarity of the original vectors.
    """
    residual_norms = np.sqrt((1 - np.vecdot(points, points)).clip(min=0))
    return np.column_stack([points, residual_norms]).astype(np.float32)


def prefilter_candidates(
    augmented: np.ndarray, left: slice, right: slice, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each interval's row indices that may match a row in the other, allowing for worst-case rounding error."""
    threshold = min_cosine - (augmented.shape[1] + 4) * np.finfo(np.float32).eps
    upper_bounds = augmented[left] @ augmented[right].T
    right_idx = np.flatnonzero(upper_bounds.max(axis=0) >= threshold)
    left_idx = np.flatnonzero((upper_bounds[:, right_idx] >= threshold).any(axis=1))
    return left_idx + left.start, right_idx + right.start


def _join_blocks(
    table: pa.Table, axes: np.ndarray, grid_axes: int, min_cosine: float, epsilon: float
) -> pa.Table:
    """Join a block with itself or another block, returning each matched row's match count and spanning-forest edge."""
    table = table.sort_by("place")
    normalized = _normalize_rows(table["vector"].combine_chunks())
    nodes, copies, blocks = (
        table[name].to_numpy() for name in ("node", "copies", "block")
    )
    block_pair = table["one"][0].as_py(), table["other"][0].as_py()
    left_block, right_block = (
        slice(*np.searchsorted(blocks, [block, block + 1])) for block in block_pair
    )
    forest = Forest(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    points = normalized @ axes
    augmented = append_residual_norms(points)
    for left, right in iter_candidate_intervals(
        np.asfortranarray(points[:, :grid_axes]), left_block, right_block, epsilon
    ):
        left_idx, right_idx = prefilter_candidates(augmented, left, right, min_cosine)
        matches = (normalized[left_idx] @ normalized[right_idx].T >= min_cosine) & (
            left_idx[:, None] < right_idx
        )
        if matches.any():
            n_links[left_idx] += matches @ copies[right_idx]
            n_links[right_idx] += copies[left_idx] @ matches
            left_matches, right_matches = np.nonzero(matches)
            forest.link(left_idx[left_matches], right_idx[right_matches])
    return pa.table(
        {"node": nodes, "other": nodes[forest.roots], "n_links": n_links}
    ).filter(n_links > 0)


def rows_per_block(count: int, size: int, cores: int, block_bytes: int) -> int:
    """Return the largest block size that fits ``block_bytes`` as doubles and gives about one block pair per core.

    A vector is shuffled once for each block within epsilon of it, so fewer blocks reduce shuffle volume.
    """
    target_rows = max(math.ceil(count / math.isqrt(2 * cores)), _LEAF_ROWS)
    return max(min(target_rows, block_bytes // (8 * size + _ROW_BYTES)), 1)


def _grid_join(
    nodes: DataFrame,
    size: int,
    count: int,
    min_cosine: float,
    grid_axes: int,
    block_bytes: int,
) -> DataFrame:
    epsilon = math.sqrt(2 - 2 * min_cosine) + _TOLERANCE
    block_rows = rows_per_block(
        count, size, nodes.sparkSession.sparkContext.defaultParallelism, block_bytes
    )
    principal_axes = _compute_principal_axes(nodes, size, grid_axes, epsilon)
    axes = principal_axes[:, :grid_axes].copy()
    point_box = F.struct(F.col("point").alias("low"), F.col("point").alias("high"))
    block = F.expr(f"place div {block_rows}")
    sorted_df = _sort_by_grid_cell(nodes, axes, epsilon).withColumns(
        {"block": block, "box": point_box}
    )
    pairs = _find_candidate_block_pairs(
        sorted_df, axes.shape[1], math.ceil(count / block_rows), epsilon
    )
    stack_expr = (
        "stack(2, one, other_box, nullif(other, one), one_box) AS (block, facing)"
    )
    in_range = _boxes_within_epsilon(
        F.col("box"), F.col("facing"), axes.shape[1], epsilon
    )
    candidates = (
        sorted_df.join(pairs.selectExpr("one", "other", stack_expr), "block")
        .filter(in_range)
        .drop("point", "box", "facing")
    )
    return candidates.groupBy("one", "other").applyInArrow(
        lambda table: _join_blocks(
            table, principal_axes, grid_axes, min_cosine, epsilon
        ),
        _LINKS_SCHEMA,
    )


def _is_valid_vector(vector: Column) -> Column:
    """Check that a vector is finite and non-zero.

    NaN is rejected because it sorts above infinity, and null components because ``array_contains`` returns null.
    """
    low = F.array_min(vector)
    high = F.array_max(vector)
    return (
        ~F.array_contains(vector, -math.inf)
        & (high < math.inf)
        & ((low != 0) | (high != 0))
    )


def _hash_vector(vector: Column) -> Column:
    """Return a 128-bit hash used as a join key, so rows can match their deduplicated vector without shuffling it."""
    return F.struct(
        *[F.xxhash64(F.lit(half), vector).alias(half) for half in ("high", "low")]
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    grid_axes: int = 8,
    block_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. Two rows match when their
    double-precision cosine similarity is at least ``min_cosine``, and every match is found. ``component_id``
    is the smallest id in the connected component, and the row with that id is marked ``kept``.

    Null, empty and zero vectors never match, nor do vectors with a null or non-finite component or vectors of
    different dimensions. Identical vectors, including duplicate rows, match each other but are deduplicated
    before comparison. A null id is never kept or chosen as a component's id. Empty input produces empty output.
    Each task holds two blocks of at most ``block_bytes`` each and never emits the full list of matching pairs.
    """
    vector = F.col("embedding")
    hashed = materialize(
        vectors.select(
            "vec_id",
            F.when(_is_valid_vector(vector), _hash_vector(vector)).alias("digest"),
        )
    )
    valid = hashed.filter(F.col("digest").isNotNull())

    nodes = materialize(
        vectors.filter(_is_valid_vector(vector))
        .groupBy(vector.alias("vector"))
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumns(
            {
                "digest": _hash_vector(F.col("vector")),
                "node": F.monotonically_increasing_id(),
            }
        )
    )
    find_edges = partial(
        _grid_join, min_cosine=min_cosine, grid_axes=grid_axes, block_bytes=block_bytes
    )
    edges_by_dim = [
        find_edges(
            nodes.filter(F.size("vector") == size).select("node", "copies", "vector"),
            size,
            count,
        )
        for size, count in nodes.groupBy(F.size("vector"))
        .count()
        .filter("count > 1")
        .collect()
    ]
    edges = materialize(
        reduce(
            DataFrame.unionByName,
            edges_by_dim,
            create_literal_df(vectors.sparkSession, [], _LINKS_SCHEMA),
        )
    )

    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(nodes.drop("vector"), edges).join(
        degrees, "node", "left"
    )
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    clustered = valid.join(components, "digest").select(
        "vec_id", n_links.alias("n_links"), "component_id"
    )
    invalid = hashed.filter(F.col("digest").isNull()).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return clustered.unionByName(invalid).withColumn(
        "kept", F.expr("coalesce(vec_id = component_id, false)")
    )
