"""Models trained on billing data to impute missing install years and score overspend risk."""

import json
from collections.abc import Mapping
from dataclasses import asdict
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.hexgrid import point_to_cell
from lakewright.operators.learning import Forest, ForestSpec
from lakewright.plans.costs.attribution import with_benchmark, with_billing_period
from lakewright.runtime.scratch import materialize
from lakewright.runtime.small_tables import create_literal_df
from lakewright.storage.lake import Lake
from lakewright.storage.tables import AppendTable

EARLIEST_INSTALL_YEAR = 1900

INSTALL_YEAR_SPEC = ForestSpec(
    row_id="asset_id",
    label="known_year",
    categories=("supplier_id", "district", "market"),
    numbers=("mean_variance_pct", "quantity", "latitude", "longitude"),
)
OVERSPEND_SPEC = ForestSpec(
    row_id="line_id",
    label="overspent",
    categories=("asset_id", "supplier_id", "market"),
    numbers=("install_year", "quantity", "benchmark_rate_per_unit"),
    smoothing=2.0,
)

# Cell edges of about 22 km group assets on the same corridor segment, which were built at the same time.
_DISTRICT_RESOLUTION = 4
# Variances beyond this percentage are outliers (spikes and credits) that carry no signal about asset wear.
_NORMAL_VARIANCE_PERCENT = 25
_MODEL_RUN_SCHEMA = "label string, model_path string, parameters string, training_rows bigint, metrics string, run_ts timestamp"


def model_runs(lake: Lake) -> AppendTable:
    """Return the audit table that records each training run's model path, parameters and holdout metrics."""
    return lake.append_table("audit.model_runs")


def _save_run(lake: Lake, model: Forest, metrics: Mapping[str, float | None]) -> None:
    path = lake.path(f"models.{model.spec.label}.{uuid4().hex}")
    model.save(path)
    parameters = json.dumps(asdict(model.spec))
    run_ts = datetime.now(timezone.utc)
    run_record = (
        model.spec.label,
        path,
        parameters,
        model.training_rows,
        json.dumps(metrics),
        run_ts,
    )
    model_runs(lake).append(
        create_literal_df(lake.spark, [run_record], _MODEL_RUN_SCHEMA)
    )


def load_latest_model(lake: Lake, spec: ForestSpec) -> Forest:
    """Load the most recently trained model for the spec's label."""
    runs = model_runs(lake).read().filter(F.col("label") == spec.label)
    path = runs.agg(F.max_by("model_path", "run_ts")).first()[0]
    if path is None:
        raise LookupError(f"No model for {spec.label} has been trained")
    return Forest.load(lake.spark, path)


def _market_key() -> Column:
    return F.concat_ws("/", "asset_category", "region")


def _with_prediction(model: Forest | None, df: DataFrame) -> DataFrame:
    return (
        model.predict(df)
        if model
        else df.withColumn("prediction", F.lit(None).cast("double"))
    )


def build_asset_features(lines: DataFrame, terms: DataFrame, year: int) -> DataFrame:
    """Return one row per asset with its latest valid install year (known_year) and features from other columns only."""
    install_year = F.col("install_year")
    variance_pct = F.col("cost_variance_pct")
    columns = {
        "known_year": F.when(
            install_year.between(EARLIEST_INSTALL_YEAR, year), install_year
        ),
        "district": point_to_cell(_DISTRICT_RESOLUTION),
        "market": _market_key(),
        **{
            name: F.col(name)
            for name in ("supplier_id", "quantity", "latitude", "longitude")
        },
    }
    last_non_null = [
        F.expr(f"max_by({name}, line_id) FILTER (WHERE {name} IS NOT NULL) AS {name}")
        for name in columns
    ]
    # Whole basis points sum exactly, so the mean is deterministic regardless of row order.
    variance_bps = F.when(
        F.abs(variance_pct) <= _NORMAL_VARIANCE_PERCENT, F.rint(variance_pct * 100)
    )
    benchmarked = with_benchmark(
        lines.filter("asset_id IS NOT NULL"), terms
    ).withColumns(columns)
    return benchmarked.groupBy("asset_id").agg(
        *last_non_null, (F.avg(variance_bps) / 100).alias("mean_variance_pct")
    )


def impute_install_years(
    lake: Lake, lines: DataFrame, terms: DataFrame, year: int
) -> DataFrame:
    """Train and save the install-year model; return every asset's split, known_year and predicted_year.

    About 3/16 of the assets with a known year are held out as a test set, selected by a hash of asset_id.
    """
    split_sql = "CASE WHEN known_year IS NULL THEN 'impute' WHEN md5(asset_id) < '3' THEN 'test' ELSE 'train' END"
    assets = materialize(
        build_asset_features(lines, terms, year).withColumn("split", F.expr(split_sql))
    )
    model = Forest.fit(assets.filter("split = 'train'"), INSTALL_YEAR_SPEC)
    predictions = _with_prediction(model, assets).withColumnRenamed(
        "prediction", "predicted_year"
    )
    scored = materialize(
        predictions.select("asset_id", "split", "known_year", "predicted_year")
    )
    if model:
        metrics = scored.filter("split = 'test'").agg(
            F.avg(F.abs(F.col("predicted_year") - F.col("known_year"))).alias(
                "test_mean_absolute_error"
            ),
            F.avg(F.abs(F.col("known_year") - model.mean)).alias(
                "baseline_mean_absolute_error"
            ),
        )
        _save_run(lake, model, metrics.first().asDict())
    return scored


def build_bill_features(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Return one row per bill with its label and, to avoid target leakage, only features known before its amount."""
    benchmarked = with_benchmark(with_billing_period(lines), terms)
    labelled = benchmarked.withColumns(
        {"market": _market_key(), "overspent": F.col("is_overspend").cast("int")}
    )
    feature_cols = [*OVERSPEND_SPEC.categories, *OVERSPEND_SPEC.numbers]
    return labelled.select(
        "line_id", "billing_year", "is_overspend", "overspent", *feature_cols
    )


def score_overspend_risk(
    lake: Lake, lines: DataFrame, terms: DataFrame, year: int
) -> DataFrame:
    """Train and save a model on bills before ``year``; return is_overspend and risk for bills from ``year`` onward."""
    bills = materialize(build_bill_features(lines, terms))
    model = Forest.fit(
        bills.filter((F.col("billing_year") < year) & F.isnotnull("overspent")),
        OVERSPEND_SPEC,
    )
    predictions = _with_prediction(model, bills.filter(F.col("billing_year") >= year))
    scored = materialize(
        predictions.selectExpr("line_id", "is_overspend", "prediction AS risk")
    )
    if model:
        holdout = scored.filter("is_overspend IS NOT NULL").selectExpr(
            "risk", "double(is_overspend) AS label"
        )
        roc_auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(
            holdout
        )
        _save_run(lake, model, {"area_under_roc": roc_auc})
    return scored
