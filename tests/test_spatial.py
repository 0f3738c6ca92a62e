"""Tests for spatial joins, zones and H3 cell ids against brute-force results and grid invariants."""

import math
import random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakewright.functions.sphere import unit_vector
from lakewright.operators.containment import aggregate_containing_areas
from lakewright.operators.global_grid import with_h3_cells
from lakewright.operators.proximity import (
    SPARE_PAIRS,
    find_nearest_site,
    aggregate_within_radius,
)
from lakewright.operators.zones import with_zone_id
from tests.support import (
    assert_rows,
    make_df,
    collect_rows,
    get_physical_plan,
    written_plans,
)

POINT = "id int, latitude double, longitude double"
INVALID_COORDINATES = [(None, 1.0), (math.nan, 1.0), (95.0, 0.0)]
EDGE_CASE_COORDINATES = [(45.0, -100.0), (0.0, 179.999), (89.998, 10.0), (0.0, 0.0)]


def generate_random_points(
    rng: random.Random, centre: tuple[float, float], max_offset_deg: float, count: int
) -> list[tuple[float, float]]:
    return [
        (
            min(90.0, centre[0] + rng.uniform(-max_offset_deg, max_offset_deg)),
            (centre[1] + rng.uniform(-max_offset_deg, max_offset_deg) + 180) % 360
            - 180,
        )
        for _ in range(count)
    ]


def add_row_ids(points: list[tuple]) -> list[tuple]:
    return [(row_id, *point) for row_id, point in enumerate(points)]


def haversine(point: tuple[float, float], targets: np.ndarray) -> np.ndarray:
    (lat, lon), (target_lats, target_lons) = np.radians(point), np.radians(targets).T
    hav_angle = (
        np.sin((target_lats - lat) / 2) ** 2
        + np.cos(lat) * np.cos(target_lats) * np.sin((target_lons - lon) / 2) ** 2
    )
    return 2 * 6_371_000 * np.arcsin(np.sqrt(hav_angle))


@pytest.mark.parametrize("spare_pairs", [0, SPARE_PAIRS])
def test_nearest_site_matches_brute_force(spare_pairs):
    rng = random.Random(8)
    sites = [
        site
        for centre in EDGE_CASE_COORDINATES[:2]
        for site in generate_random_points(rng, centre, 0.5, 200)
    ] + [(89.9, 0.0), (89.95, -170.0)]
    sites += sites[:20]
    points = [
        point
        for centre in EDGE_CASE_COORDINATES
        for point in generate_random_points(rng, centre, 0.6, 100)
    ]
    points += generate_random_points(rng, (0.0, 80.0), 89, 100) + sites[:5]
    expected = []
    for point_id, point in enumerate(points):
        distances = haversine(point, np.array(sites))
        expected.append((point_id, int(distances.argmin()), float(distances.min())))
    expected += [
        (len(points) + offset, None, None) for offset in range(len(INVALID_COORDINATES))
    ]

    sites_df = make_df(
        POINT, *add_row_ids(sites + INVALID_COORDINATES)
    ).withColumnRenamed("id", "site")
    assert_rows(
        find_nearest_site(
            make_df(POINT, *add_row_ids(points + INVALID_COORDINATES)),
            "id",
            sites_df,
            "site",
            spare_pairs,
        ),
        expected,
    )


def test_nearest_site_is_null_without_valid_sites():
    invalid_sites_df = make_df(
        POINT, *add_row_ids(INVALID_COORDINATES)
    ).withColumnRenamed("id", "site")
    assert collect_rows(
        find_nearest_site(make_df(POINT, (1, 0.0, 0.0)), "id", invalid_sites_df, "site")
    ) == [(1, None, None)]


def test_radius_search_matches_brute_force_including_dense_clusters():
    rng = random.Random(9)
    places = [
        place
        for centre in EDGE_CASE_COORDINATES
        for place in generate_random_points(rng, centre, 0.01, 60)
    ]
    places += generate_random_points(rng, (50.0, 8.0), 0.006, 4000) + places[:30]
    categories = [
        rng.choice(["retail", "Retail", "", None]) if n % 50 else f"rare{n}"
        for n in range(len(places))
    ]
    points = [
        point
        for centre in EDGE_CASE_COORDINATES
        for point in generate_random_points(rng, centre, 0.02, 60)
    ]
    points += (
        generate_random_points(rng, (50.0, 8.0), 0.0004, 1500)
        + generate_random_points(rng, (50.0, 8.0), 0.012, 300)
        + places[:5] * 2
    )

    expected, place_coords = [], np.array(places)
    for point_id, point in enumerate(points):
        distances = haversine(point, place_coords)
        nearby_indices = np.flatnonzero(distances <= 500)
        nearby_categories = sorted(
            {categories[index] for index in nearby_indices} - {None}
        )
        expected.append(
            (
                point_id,
                len(nearby_indices),
                nearby_categories,
                float(distances.min()) if len(nearby_indices) else None,
            )
        )
    expected.append((len(points), 0, [], None))

    places_df = make_df(
        "latitude double, longitude double, category string",
        *[
            (*place, category)
            for place, category in zip(
                places + INVALID_COORDINATES, categories + ["lost"] * 3
            )
        ],
    )
    assert_rows(
        aggregate_within_radius(
            make_df(POINT, *add_row_ids(points + INVALID_COORDINATES[:1])),
            "id",
            places_df,
            500,
            "category",
        ),
        expected,
    )


def test_radius_search_does_not_materialize_or_shuffle_joined_pairs(no_broadcast):
    places_df = make_df(
        "latitude double, longitude double, category string",
        (1.0, 1.0, "a"),
        (1.001, 1.0, "b"),
    )
    with written_plans() as plans:
        result_df = aggregate_within_radius(
            make_df(POINT, (1, 1.0, 1.0), (2, 1.006, 1.0)),
            "id",
            places_df,
            500,
            "category",
        )
    assert [plan for plan in plans if "_point" in plan] == []
    post_join_plan, _ = get_physical_plan(result_df).split("SortMergeJoin")
    assert "Exchange" not in post_join_plan
    assert_rows(result_df, [(1, 2, ["a", "b"], 0.0), (2, 0, [], None)])


def test_radius_search_handles_duplicate_points_when_places_exceed_list_limit():
    rng = random.Random(11)
    places = generate_random_points(
        rng, (50.0, 8.0), 0.006, 2000
    ) + generate_random_points(rng, (20.0, 8.0), 0.001, 400)
    points = add_row_ids(generate_random_points(rng, (50.0, 8.0), 0.012, 20)) * 2 + [
        (None, *places[0]),
        (0, *places[1]),
    ]
    expected = []
    for point_id, *point in points:
        nearby_distances = [
            float(distance)
            for distance in haversine(point, np.array(places))
            if distance <= 500
        ]
        expected.append(
            (
                point_id,
                len(nearby_distances),
                ["shop"] if nearby_distances else [],
                min(nearby_distances, default=None),
            )
        )

    shops_df = make_df("latitude double, longitude double", *places).withColumn(
        "category", F.lit("shop")
    )
    with patch("lakewright.operators.proximity._LONGEST_LIST", 300):
        assert_rows(
            aggregate_within_radius(
                make_df(POINT, *points), "id", shops_df, 500, "category"
            ),
            expected,
        )


def test_point_in_polygon_excludes_boundaries_holes_and_concavities():
    areas_df = make_df(
        "name string, wkt string",
        ("holed", "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (4 4, 6 4, 6 6, 4 6, 4 4))"),
        ("notched", "polygon((20 0,24 0,24 4,22 2,20 4,20 0))"),
        ("tiny", "POLYGON ((1 1, 1.0001 1, 1.0001 1.0001, 1 1.0001, 1 1))"),
        ("west", "POLYGON ((-1e3 -1e3, -30 -1e3, -30 1e3, -1e3 1e3, -1e3 -1e3))"),
        ("open", "POLYGON ((0 0, 50 0, 50 50, 0 50))"),
        ("cut", "POLYGON ((0 0, 50 0, 50 50, 0 50, 0 0"),
        ("short", "POLYGON ((0 0, 50 50, 0 0))"),
        *[("other", wkt) for wkt in ("POLYGON EMPTY", "POINT (1 1)", "", None)],
    )
    inside = {
        (2, 2): ["holed"],
        (2, 4): ["holed"],
        (1.00005, 1.00005): ["holed", "tiny"],
        (21, 2): ["notched"],
        (-179, 89): ["west"],
    }
    outside = [
        (0, 5),
        (10, 10),
        (5, 0),
        (5, 5),
        (4, 5),
        (6, 6),
        (11, 5),
        (22, 3),
        (22, 2),
        (23, 3),
        (19, 2),
        (19, 4),
        (30, 30),
    ]
    expected = inside | dict.fromkeys(outside, [])
    points_df = make_df(
        "longitude double, latitude double",
        *[(float(x), float(y)) for x, y in expected],
    )
    result_df = aggregate_containing_areas(
        points_df, points_df.columns, areas_df, F.sort_array(F.collect_list("name"))
    )
    assert {(x, y): names for x, y, names in collect_rows(result_df)} == expected
    assert aggregate_containing_areas(
        points_df, points_df.columns, areas_df.limit(0), F.min("name")
    ).count() == len(expected)


def test_zones_match_flood_fill_including_long_cell_chains():
    rng = random.Random(10)
    random_cells = {
        (rng.randrange(60, 110), rng.randrange(60, 110)) for _ in range(1500)
    }
    u_shaped_chain = {(q, r) for q in range(-6000, 6000) for r in (0, 2)} | {(5999, 1)}
    cells_by_group = {
        "a": random_cells | u_shaped_chain | {(400_000, -250_000)},
        None: {(0, 1), (1, 0), (2, 1)},
    }

    expected = []
    for group, cells in cells_by_group.items():
        unvisited = set(cells)
        while unvisited:
            zone = [unvisited.pop()]
            for q, r in zone:
                neighbours = unvisited & {
                    (q + 1, r),
                    (q - 1, r),
                    (q, r + 1),
                    (q, r - 1),
                    (q + 1, r - 1),
                    (q - 1, r + 1),
                }
                unvisited -= neighbours
                zone.extend(neighbours)
            cell_ids = sorted(f"11:{q}:{r}" for q, r in zone)
            expected += [(group, cell_id, cell_ids[0]) for cell_id in cell_ids]
    assert_rows(
        with_zone_id(
            make_df("grp string, cell_id string", *[row[:2] for row in expected]),
            ["grp"],
        ),
        expected,
    )


def test_h3_cells_match_published_examples():
    examples = {
        (37.3615593, -122.0553238, 5): "85283473fffffff",
        (37.775938728915946, -122.41795063018799, 9): "8928308280fffff",
        (40.689167, -74.044444, 10): "8a2a1072b59ffff",
        (0.0, 0.0, 0): "8075fffffffffff",
        (91.0, 0.0, 5): None,
        (None, 0.0, 9): None,
    }
    points_df = make_df("latitude double, longitude double, resolution int", *examples)
    actual = {
        row[:3]: row[f"h3_r{row.resolution}"]
        for row in with_h3_cells(points_df, 0, 5, 9, 10).collect()
    }
    assert actual == examples
    with pytest.raises(ValueError):
        with_h3_cells(points_df, 16)


@pytest.mark.parametrize("resolution", [0, 1, 2, 3])
def test_h3_cells_tile_the_globe(spark, resolution):
    """Check that every cell occurs, pentagons omit the deleted subsequence, and distant points never share an id."""
    num_samples = 600_000
    fibonacci_points_df = spark.range(num_samples).selectExpr(
        f"degrees(asin((2 * id + 1) / {num_samples} - 1)) AS latitude",
        "pmod(id * 137.50776405003785D, 360) - 180 AS longitude",
    )
    indexed_df = with_h3_cells(fibonacci_points_df, resolution).withColumn(
        "point", unit_vector()
    )
    width_expr = F.greatest(
        *[F.max(f"point.{axis}") - F.min(f"point.{axis}") for axis in "xyz"]
    )
    cell_widths = dict(
        collect_rows(indexed_df.groupBy(f"h3_r{resolution}").agg(width_expr))
    )
    assert len(cell_widths) == 2 + 120 * 7**resolution
    assert max(cell_widths.values()) < 0.45 / math.sqrt(7) ** resolution

    pentagon_base_cells = {4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117}
    digit_sequences = [
        f"{int(cell_id, 16) % 8**15:015o}"
        for cell_id in cell_widths
        if int(cell_id, 16) >> 45 & 127 in pentagon_base_cells
    ]
    assert not any(sequence.lstrip("0").startswith("1") for sequence in digit_sequences)
