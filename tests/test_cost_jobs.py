"""Tests for cost feed ingestion, business rule thresholds, approximate percentiles and ML models."""

import json
import math
import random
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakewright.plans.costs import attribution, feeds, models, queries
from lakewright.sources.tables import read_table
from tests.support import (
    assert_rows,
    append_source_file,
    make_df,
    collect_rows,
    source,
    values,
    write_file,
)

CSV_HEADER = "asset_id,latitude,longitude,cost_amount,supplier_id"


def lines(*rows: dict):
    return source(
        "cost_feed",
        *[
            {"line_id": line_id, "asset_category": "poles", **row}
            for line_id, row in enumerate(rows)
        ],
    )


def test_feed_ingestion_is_idempotent_evolves_schema_and_isolates_failures(
    spark, lake, tmp_path
):
    write_file(
        tmp_path / "day1/poles/a.csv", f"{CSV_HEADER}\n007,1,2,3.5,s\n008,1,2,n/a,s"
    )
    write_file(tmp_path / "day1/power_supply/a.csv", f"{CSV_HEADER}\n009,1,2,4,s")
    for _ in range(2):
        outcome = feeds.ingest_feeds(
            lake, feeds.get_standard_feeds(str(tmp_path / "day1")), date(2025, 6, 14)
        )
        assert outcome.results == {"poles": 2, "power_supply": 1}
        assert outcome.failures.keys() == {"underground_cable", "right_of_way"}

    write_file(tmp_path / "day2/poles/a.csv", f"{CSV_HEADER},height\n010,1,2,5,s,9")
    feeds.ingest_feeds(
        lake, feeds.get_standard_feeds(str(tmp_path / "day2")), date(2025, 6, 15)
    )
    assert "height" in feeds.feed_table(lake, "poles").read().columns
    assert_rows(
        spark.table(feeds.UNIFIED_VIEW).select(
            "asset_id", "asset_category", "cost_amount"
        ),
        [
            ("007", "poles", 3.5),
            ("008", "poles", None),
            ("009", "power_supply", 4.0),
            ("010", "poles", 5.0),
        ],
    )


def test_feed_files_are_ingested_once_with_default_options(spark, lake, tmp_path):
    def ingest(day: int) -> dict[str, int]:
        pole_and_cable_feeds = feeds.get_standard_feeds(str(tmp_path / "in"))[1:3]
        return feeds.ingest_feeds(
            lake, pole_and_cable_feeds, date(2025, 6, day)
        ).raise_failures()

    write_file(
        tmp_path / "in/poles/a.csv", f'{CSV_HEADER}\r\n"a ""x"", b",1,2,3.5,s\r\n'
    )
    write_file(
        tmp_path / "in/poles/b.csv", 'height,cost_amount,asset_id\n9,4,"two\nlines"'
    )
    for schema, row in (
        ("asset_id string", ("c",)),
        ("asset_id string, depth int", ("d", 2)),
    ):
        make_df(schema, row).write.parquet(
            str(tmp_path / "in/underground_cable"), mode="append"
        )
    assert ingest(14) == {"poles": 2, "underground_cable": 2}
    write_file(tmp_path / "in/poles/later.csv", f"{CSV_HEADER}\ne,1,2,5,s")
    assert ingest(14)["poles"] == 3 and ingest(15)["poles"] == 0

    poles_df = (
        feeds.feed_table(lake, "poles")
        .read()
        .select("asset_id", "cost_amount", "height")
    )
    assert_rows(
        poles_df, [('a "x", b', 3.5, None), ("two\nlines", 4.0, "9"), ("e", 5.0, None)]
    )
    assert_rows(
        feeds.feed_table(lake, "underground_cable").read().select("asset_id", "depth"),
        [("c", None), ("d", 2)],
    )


def test_long_category_name_is_written_to_gold(lake):
    category = "c" * 300
    bills_df = lines({"asset_category": category})
    attribution.build_attribution(
        lake, bills_df, source("cost_centres"), source("supplier_terms"), 2025
    )
    assert values(attribution.attributed_costs(lake).read(), "asset_category") == [
        category
    ]


def test_flags_overspend_above_five_percent_after_rounding():
    terms_df = source(
        "supplier_terms", {"supplier_id": "s", "benchmark_rate_per_unit": 0.1}
    )
    bills = [
        (105.0, 1000.0),
        (105.005, 1000.0),
        (105.00499, 1000.0),
        (1.0, 0.0),
        (math.inf, 1.0),
        (1.0, math.nan),
        (0.3, 3.0),
    ]
    bills_df = lines(
        *[
            {"supplier_id": "s", "cost_amount": cost, "quantity": quantity}
            for cost, quantity in bills
        ],
        {"supplier_id": "S"},
    )
    actual_rows = collect_rows(
        attribution.with_benchmark(bills_df, terms_df),
        "cost_variance",
        "cost_variance_pct",
        "is_overspend",
    )
    null_row = (None, None, None)
    assert actual_rows == [
        (5.0, 5.0, False),
        (5.005, 5.01, True),
        (5.00499, 5.0, False),
        (1.0, None, None),
        null_row,
        null_row,
        (0.0, 0.0, False),
        null_row,
    ]


def test_anomaly_score_handles_degenerate_groups_and_null_keys(no_broadcast):
    costs_by_region = {
        "one": [7.0],
        "equal": [0.1] * 9 + [None],
        None: [1.0] * 20 + [math.nan, 100.0],
    }
    scored_df = attribution.with_anomaly_score(
        lines(
            *[
                {"region": region, "cost_amount": cost}
                for region, costs in costs_by_region.items()
                for cost in costs
            ]
        )
    )
    actual_rows = collect_rows(scored_df.orderBy("line_id"), "z_score", "is_anomaly")
    assert actual_rows[:11] == [(0.0, False)] * 11
    assert [is_anomaly for _, is_anomaly in actual_rows[11:]] == [False] * 20 + [
        None,
        True,
    ]


def test_age_category_boundaries():
    asset_age_df = attribution.with_asset_age(
        lines(*[{"install_year": 2025 - age} for age in (-1, 4, 5, 9, 10, 19, 20)], {}),
        2025,
    )
    categories = [
        category and category.split(" ")[0]
        for category in values(asset_age_df, "age_category")
    ]
    assert categories == [
        "New",
        "New",
        "Mid-life",
        "Mid-life",
        "Mature",
        "Mature",
        "End-of-life",
        None,
    ]


@pytest.fixture
def made_up_bills(tmp_path) -> str:
    """Write synthetic bills whose supplier and cost correlate with asset age, with some null and invalid values."""
    rng, bills = random.Random(12), []
    for line_id in range(12_000):
        asset_index = line_id % 3000
        install_year = 1990 + asset_index % 30 + asset_index % 7 // 3
        bill = {
            "asset_id": f"asset{asset_index}",
            "supplier_id": f"supplier{asset_index % 30}",
            "region": rng.choice(["NORTH", "north"]),
            "billing_period": f"{2022 + line_id // 3000}-03",
            "quantity": 10.0,
            "cost_amount": round(100 + (2015 - install_year) / 2 + rng.gauss(0, 1), 2),
            "install_year": install_year,
            "latitude": 45.0,
            "longitude": 7.0,
        }
        invalid_values = {
            "cost_amount": math.nan,
            "quantity": math.inf,
            "latitude": math.nan,
            "install_year": 0,
            "region": "",
        }
        if line_id % 11 == 0:
            corrupt_column = rng.choice(list(bill))
            bill[corrupt_column] = rng.choice(
                [None, invalid_values.get(corrupt_column)]
            )
        bills.append({"line_id": line_id, "asset_category": "poles", **bill})
    append_source_file(tmp_path, "cost_feed", *bills)
    append_source_file(
        tmp_path,
        "supplier_terms",
        *[
            {"supplier_id": f"supplier{n}", "benchmark_rate_per_unit": 10.0}
            for n in range(29)
        ],
    )
    return str(tmp_path)


@pytest.fixture(params=["made up", "sample"])
def data_dir(request, data_root) -> str:
    return (
        request.getfixturevalue("made_up_bills")
        if request.param == "made up"
        else str(data_root / "sf0.1")
    )


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    costs_by_group = defaultdict(list)
    for *group_key, cost in collect_rows(
        read_table(spark, data_dir, "cost_feed"),
        "asset_category",
        "region",
        "cost_amount",
    ):
        if cost is not None and math.isfinite(cost):
            costs_by_group[tuple(group_key)].append(cost)
    report_rows = collect_rows(queries.cost_percentiles(spark, data_dir))
    assert_rows(
        [row[:3] for row in report_rows],
        [(*group_key, len(costs)) for group_key, costs in costs_by_group.items()],
    )
    for category, region, count, *estimates in report_rows:
        costs = np.array(costs_by_group[category, region])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in costs
            assert (costs < estimate).sum() <= (quantile + 0.005) * count + 1
            assert (costs <= estimate).sum() >= (quantile - 0.005) * count - 1


@pytest.fixture
def bills_and_terms(spark, data_dir):
    return tuple(
        read_table(spark, data_dir, name) for name in ("cost_feed", "supplier_terms")
    )


def test_install_year_model_beats_mean_baseline_without_test_set_leakage(
    lake, bills_and_terms
):
    bills_df, terms_df = bills_and_terms
    scored_df = models.impute_install_years(lake, bills_df, terms_df, 2025)
    train_pdf, test_pdf = (
        scored_df.where(F.col("split") == split).toPandas()
        for split in ("train", "test")
    )
    mae = (test_pdf.predicted_year - test_pdf.known_year).abs().mean()
    assert mae < 0.4 * (test_pdf.known_year - train_pdf.known_year.mean()).abs().mean()
    assert json.loads(*values(models.model_runs(lake).read(), "metrics"))[
        "test_mean_absolute_error"
    ] == pytest.approx(mae)

    predictions_df = scored_df.select("asset_id", "predicted_year")
    reloaded_predictions_df = models.load_latest_model(
        lake, models.INSTALL_YEAR_SPEC
    ).predict(models.build_asset_features(bills_df, terms_df, 2025))
    assert_rows(
        reloaded_predictions_df.select("asset_id", "prediction"), predictions_df
    )

    altered_test_labels_df = bills_df.withColumn(
        "install_year", F.expr("IF(md5(asset_id) < '3', 1950, install_year)")
    )
    rescored_df = models.impute_install_years(
        lake, altered_test_labels_df.repartition(5), terms_df, 2025
    )
    assert sorted(collect_rows(rescored_df, "asset_id", "predicted_year")) == sorted(
        collect_rows(predictions_df)
    )


def test_overspend_model_ranks_new_bills_without_target_leakage(lake, bills_and_terms):
    bills_df, terms_df = bills_and_terms
    scored_df = models.score_overspend_risk(lake, bills_df, terms_df, 2025)
    labeled_pdf = scored_df.where("is_overspend IS NOT NULL").toPandas()
    positive_count = labeled_pdf.is_overspend.sum()
    roc_auc = (
        labeled_pdf.risk.rank()[labeled_pdf.is_overspend].mean()
        - (positive_count + 1) / 2
    ) / (len(labeled_pdf) - positive_count)
    assert roc_auc > 0.85 and labeled_pdf.risk.between(0, 1).all()

    is_current_year = F.col("billing_period").contains("2025")
    altered_amounts_df = bills_df.withColumn(
        "cost_amount", F.when(is_current_year, 1.0).otherwise(F.col("cost_amount"))
    )
    rescored_df = models.score_overspend_risk(
        lake, altered_amounts_df.repartition(5), terms_df, 2025
    )
    assert sorted(collect_rows(rescored_df, "line_id", "risk")) == sorted(
        collect_rows(scored_df, "line_id", "risk")
    )


def test_models_handle_empty_and_single_row_training_sets(lake):
    terms_df = source(
        "supplier_terms", {"supplier_id": "s", "benchmark_rate_per_unit": 1.0}
    )
    new_bill = {
        "asset_id": "b",
        "supplier_id": "s",
        "quantity": 1.0,
        "billing_period": "2025-01",
    }
    assert collect_rows(
        models.impute_install_years(lake, lines(new_bill), terms_df, 2025)
    ) == [("b", "impute", None, None)]
    assert collect_rows(
        models.score_overspend_risk(lake, lines(new_bill), terms_df, 2025)
    ) == [(0, None, None)]
    training_bill = {**new_bill, "billing_period": "2024-01", "cost_amount": 2.0}
    assert collect_rows(
        models.score_overspend_risk(
            lake, lines(new_bill, training_bill), terms_df, 2025
        )
    ) == [(0, None, 1.0)]
