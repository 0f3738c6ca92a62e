"""Tests for column expressions with valid, boundary and invalid inputs."""

import hashlib
import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from lakewright.functions import hexgrid, money, text, times
from lakewright.functions.columns import matching_labels
from tests.support import assert_rows, make_df, collect_rows, utc, values


def assert_maps(column_func, input_type: str, cases: dict) -> None:
    results = values(
        make_df(f"given {input_type}", *[(value,) for value in cases]).select(
            column_func("given")
        )
    )
    assert dict(zip(cases, results)) == cases


def test_iso_timestamp_validates_input_and_defaults_to_utc():
    noon = utc("2025-06-01T12:00")
    valid_inputs = (
        "2025-06-01T12:00:00Z",
        "2025-06-01T12:00:00",
        "2025-06-01T12:00Z",
        "2025-06-01T07:00:00-05:00",
    )
    invalid_inputs = (
        "2025-02-30T00:00:00Z",
        "2025-06-01",
        "2025-06-01 12:00:00",
        "2025-06-01T12:00:00Z\n",
        "now",
        "",
        None,
    )
    subsecond_case = {"2025-06-01T12:00:00.25Z": utc("2025-06-01T12:00:00.250")}
    assert_maps(
        times.iso_timestamp,
        "string",
        dict.fromkeys(valid_inputs, noon)
        | dict.fromkeys(invalid_inputs)
        | subsecond_case,
    )


def test_date_parsing_requires_exact_format():
    invalid_inputs = (
        "2025-02-29",
        "2025-6-01",
        " 2025-06-01",
        "2025-06-01T00",
        "0000-01-01",
        None,
    )
    assert_maps(
        times.iso_date,
        "string",
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_inputs),
    )
    assert_maps(
        times.us_date,
        "string",
        {"03/04/2025": date(2025, 3, 4), "3/4/2025": None, "2025-03-04": None},
    )
    assert_maps(
        times.us_month,
        "string",
        {"03/2025": date(2025, 3, 1), "13/2025": None, "03/04/2025": None},
    )


def test_parses_billing_months_in_four_formats():
    valid_inputs = ("2024-03", "03/2024", "202403", "Mar-2024", "mAR-2024")
    invalid_inputs = (
        "2024-03-15",
        "3/2024",
        " 2024-03",
        "2024-13",
        "202400",
        "Foo-2024",
        "0000-03",
        "２０２４-03",
        "",
        None,
    )
    assert_maps(
        times.month_in_any_form,
        "string",
        dict.fromkeys(valid_inputs, date(2024, 3, 1)) | dict.fromkeys(invalid_inputs),
    )


def test_utc_functions_ignore_session_time_zone():
    just_before_epoch = utc("1969-12-31T23:59:59.999999")
    after_midnight = utc("2025-06-15T00:00:00.120")
    assert_maps(
        times.utc_date,
        "timestamp",
        {just_before_epoch: date(1969, 12, 31), after_midnight: date(2025, 6, 15)},
    )
    format_cases = {
        after_midnight: "2025-06-15 00:00:00.12",
        utc("2025-11-02T04:00"): "2025-11-02 04:00:00",
        None: None,
    }
    assert_maps(times.utc_text, "timestamp", format_cases)
    assert_maps(
        times.utc_midnight, "date", {date(2025, 6, 15): utc("2025-06-15T00:00")}
    )


def test_normalizes_cdc_operation_names_and_codes():
    cases = {
        None: "INSERT",
        " u ": "UPDATE",
        "Delete": "DELETE",
        "I": "INSERT",
        "": None,
        "MERGE": None,
    }
    assert_maps(text.change_operation, "string", cases)


def test_fingerprint_avoids_concat_md5_collisions():
    df = make_df(
        "a string, b string",
        ("x", None),
        (None, "x"),
        ("x", ""),
        ("x||", "y"),
        ("x", "||y"),
    )
    assert len(set(values(df.select(text.fingerprint("a", "b"))))) == 5
    assert (
        values(df.select(text.concat_md5("a", "b")))[:2]
        == [hashlib.md5(b"x").hexdigest()] * 2
    )


def test_matching_labels_preserves_order_and_skips_null_conditions():
    df = make_df("a boolean, b boolean", (True, True), (None, True), (False, None))
    assert values(df.select(matching_labels({"z": F.col("a"), "y": F.col("b")}))) == [
        ["z", "y"],
        ["y"],
        [],
    ]


def test_money_arithmetic_matches_python_decimal():
    rng = random.Random(1)

    def generate_amount() -> Decimal:
        return Decimal(
            rng.randint(-(10 ** rng.randint(1, 9)), 10 ** rng.randint(1, 9))
        ).scaleb(-rng.randint(0, 6))

    rounding_cases = [
        (Decimal("5.005"), Decimal(100)),
        (Decimal("-0.29"), Decimal(8)),
        (Decimal("5.0049999999"), Decimal(100)),
    ]
    pairs = [
        (left, right)
        for left, right in [
            *rounding_cases,
            *[(generate_amount(), generate_amount()) for _ in range(3000)],
        ]
        if right
    ]
    df = make_df(
        "a double, b double", *[(float(left), float(right)) for left, right in pairs]
    )
    actual_rows = collect_rows(
        df.select(
            money.exact_product("a", "b"),
            money.exact_difference("a", "b"),
            money.rounded_ratio("a", "b", 100),
        )
    )
    for (left, right), (product, difference, percent) in zip(pairs, actual_rows):
        assert difference == float(left - right)
        if left.as_tuple().exponent >= -8:
            assert product == float(left * right)
        if abs(percent) < 1e12:
            assert percent == float(
                (100 * left / right).quantize(Decimal("0.01"), ROUND_HALF_UP)
            ), (left, right)


def test_money_arithmetic_handles_extreme_values():
    df = make_df(
        "a double, b double",
        (1e300, 4.0),
        (1.0, 0.0),
        (None, 1.0),
        (1e-20, 2.0),
        (-0.0001, 1.0),
    )
    actual_df = df.select(
        money.exact_product("a", "b"),
        money.exact_difference("a", "b"),
        money.rounded_ratio("a", "b"),
    )
    assert_rows(
        actual_df,
        [
            (4e300, 1e300, 2.5e299),
            (0.0, 1.0, None),
            (None,) * 3,
            (2e-20, -2.0, 0.0),
            (-0.0001, -1.0001, 0.0),
        ],
    )
    assert_maps(
        money.finite,
        "double",
        {math.inf: None, -math.inf: None, math.nan: None, -1.5: -1.5},
    )


def test_exact_sum_avoids_float_error_and_returns_null_for_all_null_group():
    df = make_df(
        "part string, amount double",
        *[("cents", 0.1)] * 3,
        ("none", None),
        ("huge", 1e30),
        ("huge", 1.0),
    )
    totals_df = df.groupBy("part").agg(money.exact_sum("amount"))
    assert dict(collect_rows(totals_df)) == {"cents": 0.3, "none": None, "huge": 1e30}


def find_nearest_cell(latitude: float, longitude: float, resolution: int) -> str:
    x = 111320 * math.cos(math.pi / 4) * longitude
    y = 111320 * latitude
    edge_length = 25 * math.sqrt(7) ** (11 - resolution)
    approx_r = round(y / edge_length / 1.5)
    approx_q = round(x / edge_length / math.sqrt(3) - approx_r / 2)
    candidates = [
        (q, r)
        for q in range(approx_q - 2, approx_q + 3)
        for r in range(approx_r - 2, approx_r + 3)
    ]
    q, r = min(
        candidates,
        key=lambda c: math.hypot(
            x - edge_length * math.sqrt(3) * (c[0] + c[1] / 2),
            y - 1.5 * edge_length * c[1],
        ),
    )
    return f"{resolution}:{q}:{r}"


def test_point_maps_to_cell_with_nearest_centre():
    rng = random.Random(2)
    points = [
        (rng.uniform(-90, 90), rng.uniform(-180, 180), rng.randint(4, 11))
        for _ in range(2000)
    ]
    points += [(0.0, 0.0, 11), (0.0004, 0.0, 11), (90.0, 180.0, 11), (-90.0, -180.0, 7)]
    points_df = make_df("latitude double, longitude double, resolution int", *points)
    cells_df = points_df.select(
        "resolution", hexgrid.point_to_cell(F.col("resolution")).alias("cell")
    )
    assert values(cells_df, "cell") == [find_nearest_cell(*point) for point in points]
    # Exclude the two corner cells from the round-trip check: their centres are outside the valid coordinate range.
    round_trip_cells = values(
        cells_df.select(
            hexgrid.point_to_cell(F.col("resolution"), *hexgrid.cell_centre("cell"))
        )
    )
    assert round_trip_cells[:-2] == values(cells_df, "cell")[:-2]


def test_invalid_coordinates_have_no_cell_ring_or_boundary():
    points_df = make_df(
        "latitude double, longitude double",
        (None, 1.0),
        (math.nan, 1.0),
        (91.0, 0.0),
        (0.0, -math.inf),
    )
    cells_df = points_df.select(hexgrid.point_to_cell(11).alias("cell"))
    assert_rows(
        cells_df.select(
            "cell", hexgrid.cell_ring("cell"), hexgrid.cell_boundary("cell")
        ),
        [(None, [], [])] * 4,
    )


def test_origin_cell_ring_and_boundary():
    origin_df = make_df("cell string", ("11:0:0",))
    [(ring_k1, ring_k2, boundary)] = collect_rows(
        origin_df.select(
            hexgrid.cell_ring("cell"),
            hexgrid.cell_ring("cell", 2),
            hexgrid.cell_boundary("cell"),
        )
    )
    assert sorted(ring_k1) == [
        "11:-1:0",
        "11:-1:1",
        "11:0:-1",
        "11:0:0",
        "11:0:1",
        "11:1:-1",
        "11:1:0",
    ]
    assert len(set(ring_k2)) == 19
    assert boundary[:2] + boundary[4:5] == [
        "0.000112,0.000275",
        "0.000225,0.000000",
        "-0.000225,0.000000",
    ]
