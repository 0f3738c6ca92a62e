"""Test joins, deduplication, ranking and quality checks, including code paths used only for large inputs."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakewright.operators.joins import fits_broadcast, join_dimension
from lakewright.operators.per_file import try_apply_codec
from lakewright.operators.quality import (
    Rule,
    broken_rules,
    summarize_health,
    compute_quality_scores,
    reconcile,
    validate,
)
from lakewright.operators.ranking import rank_descending
from lakewright.operators.rows import latest, split_by_boundaries
from lakewright.runtime.scratch import materialize
from tests.support import (
    assert_rows,
    make_df,
    collect_rows,
    get_physical_plan,
    utc,
    values,
)


def skewed_facts(spark):
    """Return a fact DataFrame where a third of the rows share one hot key and a sixth have a null key."""
    return spark.range(6000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 6 != 1 THEN id % 500 END AS key"
    )


def make_lookup_df():
    return make_df(
        "key bigint, label string",
        *[(key, f"label{key}") for key in range(400)],
        (1, "again"),
        (None, "none"),
    )


@pytest.mark.parametrize(("how", "null_safe"), [("left", False), ("inner", True)])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, how, null_safe):
    facts_df = skewed_facts(spark)
    dimension_df = make_lookup_df()
    join_condition = (
        facts_df.key.eqNullSafe(dimension_df.key)
        if null_safe
        else facts_df.key == dimension_df.key
    )
    expected_df = facts_df.join(dimension_df, join_condition, how).select(
        "id", facts_df.key, "label"
    )
    assert_rows(
        join_dimension(facts_df, dimension_df, ["key"], ["id"], how, null_safe),
        expected_df,
    )


def test_salted_join_distributes_hot_and_null_keys_across_partitions(
    spark, no_broadcast, no_coalescing
):
    joined_df = join_dimension(skewed_facts(spark), make_lookup_df(), ["key"], ["id"])
    partition_sizes = values(joined_df.groupBy(F.spark_partition_id()).count(), "count")
    assert len(partition_sizes) == 8 and max(partition_sizes) < 0.2 * sum(
        partition_sizes
    )


def test_small_dimension_is_broadcast_without_shuffling_facts(spark):
    plan = get_physical_plan(
        join_dimension(skewed_facts(spark), make_lookup_df(), ["key"], ["id"])
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_chained_dimension_joins_evaluate_facts_once(spark, no_broadcast):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    joined_df = join_dimension(
        skewed_facts(spark).mapInArrow(count_rows, "id long, key long"),
        make_lookup_df(),
        ["key"],
        ["id"],
    )
    assert (
        join_dimension(
            joined_df, make_lookup_df().toDF("id", "other"), ["id"], ["key"]
        ).count()
        > 6000
    )
    assert row_counter.value == 6000


def test_small_file_with_high_row_count_is_not_broadcast(spark):
    compressible_df = materialize(
        spark.range(1_200_000).selectExpr(
            "id % 2 + 1000 AS key", "'the same text' AS label"
        )
    )
    assert not fits_broadcast(compressible_df)
    assert "SortMergeJoin" in get_physical_plan(
        join_dimension(skewed_facts(spark), compressible_df, ["key"], ["id"])
    )


def test_latest_reduces_each_key_before_shuffle(spark):
    latest_df = latest(skewed_facts(spark), ["key"], ["id"])
    assert_rows(
        latest_df.select("key", "id"), skewed_facts(spark).groupBy("key").max("id")
    )
    assert "Partial" in get_physical_plan(latest_df).split("Exchange")[1]
    assert collect_rows(
        latest(make_df("k int, v int", (1, None), (1, -5)), ["k"], ["v"])
    ) == [(1, -5)]


def test_split_by_boundaries_assigns_each_row_to_one_batch():
    df = make_df(
        "at timestamp", (None,), *[(utc(f"2025-06-0{day}"),) for day in range(1, 6)]
    )
    assert [
        batch_df.count()
        for batch_df in split_by_boundaries(
            df, "at", utc("2025-06-02"), utc("2025-06-05")
        )
    ] == [2, 3, 1]


def test_rank_and_ntile_match_window_functions_when_ties_span_ranges(no_coalescing):
    rng = random.Random(7)
    groups = ["big"] * 1500 + [None] * 37 + ["tiny"] * 3 + ["ten"] * 10
    df = make_df(
        "grp string, value double, id int",
        *[
            (group, rng.choice([None, 5.0, 5.0, float(rng.randrange(60))]), row_id)
            for row_id, group in enumerate(groups)
        ],
    )
    rank_window = Window.partitionBy("grp").orderBy(F.desc_nulls_last("value"))
    ntile_window = Window.partitionBy("grp").orderBy(F.desc_nulls_last("value"), "id")
    expected_df = df.select(
        "*", F.rank().over(rank_window), F.ntile(10).over(ntile_window)
    )
    assert_rows(rank_descending(df, ["grp"], "value", ["id"], tiles=10), expected_df)


def test_validate_treats_null_results_as_failures_and_keeps_all_rows():
    df = make_df("n int", (5,), (-1,), (None,))
    validated_df = validate(df, {"positive": F.col("n") > 0, "small": F.col("n") < 9})
    assert collect_rows(validated_df) == [
        (5, True, None),
        (-1, False, "positive"),
        (None, False, "positive|small"),
    ]


def test_quality_scores_handle_threshold_boundary_and_empty_input():
    loads_df = make_df(
        "load int, is_valid boolean",
        *[(1, n > 0) for n in range(20)],
        *[(2, n > 0) for n in range(19)],
    )
    assert_rows(
        compute_quality_scores(loads_df, ["load"]),
        [(1, 20, 19, 1, 95.0, False), (2, 19, 18, 1, 1800 / 19, True)],
    )
    assert_rows(compute_quality_scores(loads_df.limit(0)), [(0, 0, 0, 0.0, False)])


def test_summarize_health_counts_null_as_one_key():
    df = make_df(
        "id string, at int", ("a", 1), ("a", 2), ("A", 3), (None, 4), (None, 5)
    )
    assert collect_rows(summarize_health(df, "id", "at")) == [(5, 2, 2, 5)]
    assert collect_rows(summarize_health(df.limit(0), "id", "at")) == [(0, 0, 0, None)]


def test_reconciliation_fails_on_one_cent_difference():
    detail_df = make_df("amount double", (0.1,), (0.2,), (None,))
    assert collect_rows(
        reconcile(detail_df, "amount", make_df("t double", (0.3,)), "t")
    ) == [(0.3, 0.3, 0.0, "PASS")]
    assert collect_rows(
        reconcile(detail_df, "amount", make_df("t double", (0.29,)), "t")
    ) == [(0.3, 0.29, 0.01, "FAIL")]
    assert collect_rows(
        reconcile(detail_df.limit(0), "amount", make_df("t double"), "t")
    ) == [(0.0, 0.0, 0.0, "PASS")]


def test_each_rule_kind_is_enforced_and_nulls_violate_only_required_rules():
    rules = [
        Rule("present", "required", "id"),
        Rule("shaped", "pattern", "id", pattern="a|b"),
        Rule("within", "range", "n", minimum=0),
        Rule("known", "reference", "id", reference="ids"),
        Rule("once", "unique", "id", within="file"),
    ]
    lines = [
        ("f", "a", 0),
        ("f", "a", 1),
        ("g", "a", -1),
        ("f", " a", 1),
        ("f", "b", 1),
        ("f", None, None),
        ("f", None, 1),
    ]
    df = make_df(
        "line int, file string, id string, n int",
        *[(line_number, *line) for line_number, line in enumerate(lines)],
    )
    validated_df = broken_rules(
        df, rules, ["line"], {"ids": make_df("id string", ("a",), ("a",))}
    ).orderBy("line")
    assert values(validated_df, "broken_rules") == [
        [],
        ["once"],
        ["within"],
        ["shaped"],
        ["known"],
        ["present"],
        ["present"],
    ]
    with pytest.raises(ValueError, match="unknown kind"):
        broken_rules(df, [Rule("odd", "spelling", "id")], ["line"], {})


def test_codec_errors_are_isolated_per_row():
    results_df = make_df("content binary", (b"12",), (b"x",), (None,)).select(
        try_apply_codec(int, "content", "int").alias("read")
    )
    [valid, invalid, missing] = values(results_df)
    assert (valid, missing) == (
        {"value": 12, "error": None},
        {"value": None, "error": None},
    )
    assert invalid["value"] is None and invalid["error"].startswith("ValueError")
