"""Exact nearest-neighbour and radius joins on the sphere, implemented as equi-joins on grid cubes.

Points are unit vectors, and space is partitioned into cubes of side ``1 / per_unit``. Each cube has a list of
candidate places. A cube with many points and many candidates is subdivided, and each child cube keeps
only the candidates that can affect its results. This avoids a full cross join in dense areas.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.sphere import (
    AXES,
    squared_chord_to_metres,
    metres_to_chord,
    is_valid_coordinate,
    squared_chord,
    unit_vector,
)
from lakewright.operators.joins import join_dimension, salted_join, semi_join, anti_join
from lakewright.operators.rows import spread, union_by_name
from lakewright.runtime.scratch import materialize

COORDINATE_COLUMNS = ("latitude", "longitude")

_SPLIT_BITS = 3
_SPLIT_FACTOR = 1 << _SPLIT_BITS
# The nearest-site search refines cubes from 400 km down to 12 m, until points average at most _FEW_SITES
# candidates. It allows SPARE_PAIRS extra pairs, which are cheaper to evaluate than another split.
_SITE_GRIDS = tuple(16 * _SPLIT_FACTOR**level for level in range(6))
_FEW_SITES, SPARE_PAIRS = 3, 2_000_000
# The radius search splits a cube that exceeds both the point and candidate thresholds, up to three times.
_CROWD_POINTS = 256
_CROWD_PLACES = 256
_RADIUS_SPLITS = 3
# Each child cube stores its own candidates, so splitting only helps if children average more points than this.
_POINTS_PER_PART = 16
# A cube's candidates are collected into one row, so a cube with more than this is split regardless of point count.
_LONGEST_LIST = 16_384


def _xyz_struct(coordinates: Sequence[Column]) -> Column:
    return F.struct(*[value.alias(axis) for axis, value in zip(AXES, coordinates)])


def _point_to_cube(per_unit: float | Column) -> Column:
    point = F.col("_point")
    return _xyz_struct([F.floor(point[axis] * per_unit) for axis in AXES])


def _parent_cube(cube_col: str, bits: int) -> Column:
    """Return the enclosing cube that is ``2 ** bits`` times as wide."""
    return _xyz_struct([F.shiftright(f"{cube_col}.{axis}", bits) for axis in AXES])


def _centre(per_unit: float) -> Column:
    cube = F.col("_cube")
    return _xyz_struct([(cube[axis] + 0.5) / per_unit for axis in AXES])


def _explode_to_nearby_cubes(
    places_df: DataFrame, per_unit: float, reach: float
) -> DataFrame:
    """Explode each place into one row per cube within ``reach`` of it along each axis."""
    for axis in AXES:
        coordinate = F.col(f"_place.{axis}")
        cube_indices = F.sequence(
            F.floor((coordinate - reach) * per_unit),
            F.floor((coordinate + reach) * per_unit),
        )
        places_df = places_df.withColumn(f"_{axis}", F.explode(cube_indices))
    axis_cols = [f"_{axis}" for axis in AXES]
    return places_df.withColumn(
        "_cube", _xyz_struct([F.col(name) for name in axis_cols])
    ).drop(*axis_cols)


def _inherit_parent_candidates(
    children_df: DataFrame, candidates_df: DataFrame, bits: int
) -> DataFrame:
    """Join each child cube in ``children_df._part`` to its parent cube's candidates."""
    joined_df = join_dimension(
        children_df.withColumn("_cube", _parent_cube("_part", bits)),
        candidates_df,
        ["_cube"],
        ["_part"],
        "inner",
    )
    return joined_df.drop("_cube").withColumnRenamed("_part", "_cube")


def _flag_nearest_candidates(candidates_df: DataFrame, per_unit: float) -> DataFrame:
    """Flag candidates that are not dominated throughout their cube by the candidate nearest to its centre.

    This is the filtering test of Kanungo et al. (2002). For unit vectors, the nearer place has the greater
    dot product. The margin between two candidates is linear in the point, so its minimum is at a corner.
    """
    with_centre_df = candidates_df.withColumn("_centre", _centre(per_unit))
    squared_distance = squared_chord("_centre", "_place")
    nearest_df = with_centre_df.groupBy("_cube").agg(
        _xyz_struct(
            [F.min_by(f"_place.{axis}", squared_distance) for axis in AXES]
        ).alias("_leader")
    )
    min_margin_sql = " + ".join(
        f"_centre.{axis} * (_leader.{axis} - _place.{axis}) - {0.5 / per_unit}D * abs(_leader.{axis} - _place.{axis})"
        for axis in AXES
    )
    joined_df = join_dimension(
        with_centre_df, materialize(nearest_df), ["_cube"], ["_place"], "inner"
    )
    return joined_df.withColumn(
        "_can_be_nearest", F.expr(f"{min_margin_sql} < 1e-15")
    ).drop("_centre", "_leader")


def find_nearest_site(
    points_df: DataFrame,
    point_id: str,
    sites_df: DataFrame,
    site_id: str,
    max_extra_pairs: int = SPARE_PAIRS,
) -> DataFrame:
    """Return each point's id, nearest site id and distance_m, with no distance limit. Ties go to the lowest site id.

    The search starts from a coarse global grid and subdivides only cubes that contain points.
    The points are read twice, so they should be materialized.
    """
    point_vectors_df = points_df.select(
        point_id, F.when(is_valid_coordinate(), unit_vector()).alias("_point")
    )
    distinct_sites_df = (
        sites_df.filter(is_valid_coordinate())
        .groupBy(*COORDINATE_COLUMNS)
        .agg(F.min(site_id).alias(site_id))
    )
    candidates_df = _explode_to_nearby_cubes(
        distinct_sites_df.select(site_id, unit_vector().alias("_place")),
        per_unit=0.5,
        reach=2.0,
    )
    bits = (2 * _SITE_GRIDS[0]).bit_length() - 1
    for per_unit in _SITE_GRIDS:
        point_counts_df = point_vectors_df.groupBy(
            _point_to_cube(per_unit).alias("_part")
        ).agg(F.count("*").alias("_points"))
        inherited_df = _inherit_parent_candidates(
            materialize(point_counts_df), candidates_df.drop("_points"), bits
        )
        pruned_df = _flag_nearest_candidates(inherited_df, per_unit).filter(
            "_can_be_nearest"
        )
        candidates_df = materialize(pruned_df.drop("_can_be_nearest"))
        bits = _SPLIT_BITS
        cube_counts_df = candidates_df.groupBy("_cube", "_points").count()
        if not cube_counts_df.selectExpr(
            f"sum(_points * count) > sum(_points) * {_FEW_SITES} + {max_extra_pairs}"
        ).first()[0]:
            break

    indexed_points_df = point_vectors_df.withColumn("_cube", _point_to_cube(per_unit))
    pairs_df = join_dimension(
        indexed_points_df, candidates_df.drop("_points"), ["_cube"], [point_id]
    )
    nearest = F.min(F.struct(squared_chord("_point", "_place").alias("gap"), site_id))
    return pairs_df.groupBy(point_id).agg(
        nearest[site_id].alias(site_id),
        squared_chord_to_metres(nearest["gap"]).alias("distance_m"),
    )


def _prune_radius_candidates(
    candidates_df: DataFrame, per_unit: float, reach: float, category_col: str
) -> DataFrame:
    """Drop places out of range of the entire cube, and pre-aggregate those in range of all of it into counts.

    Pre-aggregated rows have a null ``_place``. An aggregated place that could be nearest is also kept, with a zero count.
    """
    distance = F.sqrt(squared_chord(_centre(per_unit), "_place"))
    half_diagonal = 0.867 / per_unit
    in_range_df = candidates_df.filter(
        F.isnull("_place") | (distance <= reach + half_diagonal)
    )
    covers_cube = F.isnull("_place") | (distance <= reach - half_diagonal)
    aggregated_df = (
        in_range_df.filter(covers_cube)
        .groupBy("_cube", category_col)
        .agg(F.sum("place_count").alias("place_count"))
    )
    remaining_df = _flag_nearest_candidates(in_range_df, per_unit).filter(
        ~covers_cube | F.col("_can_be_nearest")
    )
    remaining_count = F.when(covers_cube, 0).otherwise(F.col("place_count"))
    return union_by_name(
        [
            remaining_df.withColumn("place_count", remaining_count).drop(
                "_can_be_nearest"
            ),
            aggregated_df,
        ]
    )


def _find_radius_candidates(
    points_df: DataFrame,
    point_id: str,
    places_df: DataFrame,
    reach: float,
    category_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the points, each with its leaf cube's resolution in ``_grid``, and the candidates for those cubes."""
    per_unit = 1 / (2 * reach)
    candidates_df = materialize(_explode_to_nearby_cubes(places_df, per_unit, reach))
    leaf_candidate_dfs = []
    assigned_df = points_df.withColumn("_grid", F.lit(per_unit))
    split_condition = f"_places > {_LONGEST_LIST} OR _points > greatest({_CROWD_POINTS}, _parts * {_POINTS_PER_PART})"
    for _ in range(_RADIUS_SPLITS):
        candidate_counts_df = candidates_df.groupBy("_cube").agg(
            F.count("*").alias("_places")
        )
        dense_cubes_df = materialize(
            candidate_counts_df.filter(F.col("_places") > _CROWD_PLACES)
        )
        if dense_cubes_df.isEmpty():
            break
        cube = _point_to_cube(per_unit)
        child_per_unit = per_unit * _SPLIT_FACTOR
        dense_cube_points_df = semi_join(
            points_df.withColumn("_cube", cube), dense_cubes_df.select("_cube")
        )
        children_df = materialize(
            dense_cube_points_df.groupBy(
                "_cube", _point_to_cube(child_per_unit).alias("_part")
            ).count()
        )
        occupancy_df = children_df.groupBy("_cube").agg(
            F.sum("count").alias("_points"), F.count("*").alias("_parts")
        )
        cubes_to_split_df = materialize(
            dense_cubes_df.join(occupancy_df, "_cube", "left")
            .filter(split_condition)
            .select("_cube")
        )
        if cubes_to_split_df.isEmpty():
            break
        leaf_candidate_dfs.append(
            anti_join(candidates_df, cubes_to_split_df).withColumn(
                "_grid", F.lit(per_unit)
            )
        )
        splits_df = cubes_to_split_df.withColumn("_finer", F.lit(child_per_unit))
        joined_df = join_dimension(
            assigned_df.withColumn("_cube", cube), splits_df, ["_cube"], [point_id]
        )
        assigned_df = joined_df.withColumn("_grid", F.coalesce("_finer", "_grid")).drop(
            "_cube", "_finer"
        )
        per_unit = child_per_unit
        split_children_df = spread(
            semi_join(children_df, cubes_to_split_df).select("_part"), "_part"
        )
        inherited_df = _inherit_parent_candidates(
            split_children_df,
            materialize(semi_join(candidates_df, cubes_to_split_df)),
            _SPLIT_BITS,
        )
        candidates_df = materialize(
            _prune_radius_candidates(inherited_df, per_unit, reach, category_col)
        )
    return assigned_df, union_by_name(
        [*leaf_candidate_dfs, candidates_df.withColumn("_grid", F.lit(per_unit))]
    )


def aggregate_within_radius(
    points_df: DataFrame,
    point_id: str,
    places_df: DataFrame,
    radius_m: float,
    category_col: str,
) -> DataFrame:
    """Return each point's id with place_count, sorted distinct categories and nearest_m for places within the radius.

    Each point is shuffled once to join its cube's candidate array, which is then aggregated within the row, so
    point-place pairs are never shuffled or stored. The points are read repeatedly, so they should be materialized.
    """
    reach = metres_to_chord(radius_m)
    place_counts_df = (
        places_df.filter(is_valid_coordinate())
        .groupBy(*COORDINATE_COLUMNS, category_col)
        .agg(F.count("*").alias("place_count"))
    )
    place_counts_df = place_counts_df.select(
        unit_vector().alias("_place"), category_col, "place_count"
    )
    point_vectors_df = points_df.select(
        point_id, F.when(is_valid_coordinate(), unit_vector()).alias("_point")
    )
    assigned_df, candidates_df = _find_radius_candidates(
        point_vectors_df, point_id, place_counts_df, reach, category_col
    )

    cube_cols, point_cols = (
        {f"{name}_{axis}": F.col(name)[axis] for axis in AXES}
        for name in ("_cube", "_point")
    )
    probe_df = assigned_df.withColumn(
        "_cube", _point_to_cube(F.col("_grid"))
    ).withColumns(cube_cols | point_cols)
    entry = F.struct("_place.*", F.col(category_col).alias("category"), "place_count")
    join_keys = [*cube_cols, "_grid"]
    entries_df = candidates_df.withColumns({**cube_cols, "_entry": entry})
    joined_df = salted_join(
        probe_df,
        entries_df.groupBy(*join_keys).agg(F.collect_list("_entry").alias("_list")),
        join_keys,
        [point_id],
    )

    def squared_distance_to(place: Column) -> Column:
        """Compute the squared chord length, reading each coordinate once because Spark lambdas bypass codegen."""
        dx2, dy2, dz2 = (
            F.pow(F.col(f"_point_{axis}") - place[axis], 2) for axis in AXES
        )
        return dx2 + dy2 + dz2

    # Pre-aggregated entries have a null distance and are in range of their entire cube.
    in_range = F.filter(
        "_list",
        lambda _, index: F.coalesce(F.get("_gaps", index), F.lit(0.0)) <= reach * reach,
    )
    distances_df = joined_df.withColumn(
        "_gaps", F.transform("_list", squared_distance_to)
    )
    matches_df = distances_df.withColumns(
        {"_near": F.coalesce(in_range, F.array()), "_gap": F.array_min("_gaps")}
    )
    return matches_df.select(
        point_id,
        F.expr(
            "aggregate(_near.place_count, 0L, (total, more) -> total + more) AS place_count"
        ),
        F.sort_array(F.array_compact(F.array_distinct("_near.category"))).alias(
            "categories"
        ),
        F.when(F.col("_gap") <= reach * reach, squared_chord_to_metres("_gap")).alias(
            "nearest_m"
        ),
    )
