"""Tests for table consistency under retried writes, interrupted writes and schema evolution."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakewright.operators.history import ChangeRules
from lakewright.operators.rows import latest
from lakewright.runtime.concurrency import run_isolated
from lakewright.runtime.filesystem import Folder
from lakewright.runtime.scratch import materialize, scratch_path, scratch_scope
from lakewright.storage.clustering import cluster_table
from lakewright.storage.declared import TableSchema
from lakewright.storage.ledger import Ledger, FileLedger
from lakewright.storage.merges import ChangeTarget, upsert
from lakewright.storage.tables import build_partition_filter
from lakewright.streaming.deduplication import append_new_rows, read_days
from tests.support import (
    assert_rows,
    make_df,
    collect_rows,
    get_physical_plan,
    settings,
    values,
    written_plans,
)

ROW_SCHEMA = "id int, part string, version int"


def with_injected_failure(df):
    return df.withColumn(
        "version", F.expr("IF(id = 2, raise_error('made to fail'), version)")
    )


def test_batch_append_is_idempotent_and_atomic(lake):
    table = lake.append_table("log", "part")
    assert not table.exists()
    table.append(make_df(ROW_SCHEMA, (1, "a", 1)), "first")
    table.append(make_df(ROW_SCHEMA, (1, "a", 1)), "first")
    with pytest.raises(PySparkException):
        table.append(
            with_injected_failure(make_df(ROW_SCHEMA, (1, "a", 2), (2, "b", 2))),
            "second",
        )
    assert table.batches() == ["first"]
    table.append(make_df(ROW_SCHEMA, (2, None, 2)), "second")
    assert_rows(
        table.read(with_batch=True), [(1, "a", 1, "first"), (2, None, 2, "second")]
    )
    assert_rows(table.read(["second"]), [(2, None, 2)])


def test_replace_rewrites_only_affected_files(lake):
    table = lake.snapshot_table("rows", "part")
    edge_case_partitions = ["a b+c", "50% /x=y?", "é{*}", "007", "", None]
    table.overwrite(
        make_df(
            ROW_SCHEMA,
            (0, "plain", 1),
            *[(row_id, part, 1) for part in edge_case_partitions for row_id in (1, 2)],
        )
    )
    unaffected_files = table.files("part = 'plain'")
    before_df = table.read()
    table.replace_keys(make_df("id int", (1,)), make_df(ROW_SCHEMA, (1, "new", 2)))
    assert_rows(
        table.read(),
        [
            (0, "plain", 1),
            (1, "new", 2),
            *[(2, part, 1) for part in edge_case_partitions],
        ],
    )
    assert unaffected_files.keys() < table.files().keys()
    assert before_df.count() == 13 and len(table.superseded_partitions()) == len(
        edge_case_partitions
    )

    table.replace_where(
        build_partition_filter(
            make_df("part string", *[(part,) for part in edge_case_partitions]), "part"
        ),
        make_df(ROW_SCHEMA),
    )
    assert_rows(table.read(), [(0, "plain", 1), (1, "new", 2)])


def test_failed_overwrite_leaves_table_unchanged(lake):
    table = lake.snapshot_table("rows", "part")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.overwrite(make_df(ROW_SCHEMA, (1, "a", 1)))
    with pytest.raises(PySparkException):
        table.overwrite(
            with_injected_failure(make_df(ROW_SCHEMA, (1, "a", 2), (2, "b", 2)))
        )
    assert_rows(table.read(), [(1, "a", 1)])
    table.overwrite(make_df(ROW_SCHEMA))
    assert table.read().isEmpty()


def test_upsert_moves_keys_between_partitions_and_ignores_older_rows(lake):
    table = lake.snapshot_table("rows", "part", keys=["id"])
    initial_df = latest(
        make_df(ROW_SCHEMA, (1, "a", 1), (1, "b", 2), (2, "c", 5), (3, "c", 1)),
        ["id"],
        ["version"],
    )
    upsert(table, initial_df, ["version"])
    before_df = table.read()
    for _ in range(2):
        upsert(
            table,
            make_df(ROW_SCHEMA, (1, None, 3), (2, "a", 4), (4, "c", 1)),
            ["version"],
        )
        assert_rows(table.read(), [(1, None, 3), (2, "c", 5), (3, "c", 1), (4, "c", 1)])
        assert_rows(before_df, [(1, "b", 2), (2, "c", 5), (3, "c", 1)])


@pytest.mark.parametrize("keeps_history", [False, True])
def test_merge_of_contiguous_keys_scans_once_and_leaves_most_files_unchanged(
    spark, lake, keeps_history
):
    def make_changes_df(keys: range, epoch_seconds: int):
        columns = [
            "lpad(id, 6, '0') AS id",
            f"{epoch_seconds} AS state",
            f"timestamp_seconds({epoch_seconds}) AS eff_from",
        ]
        return spark.range(keys.start, keys.stop).selectExpr(*columns)

    target = ChangeTarget(lake, "target", ChangeRules(["id"], ["state"]))
    table = (
        target.table if keeps_history else lake.snapshot_table("target", keys=["id"])
    )
    merge = (
        target.merge if keeps_history else lambda df: upsert(table, df, ["eff_from"])
    )
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        merge(make_changes_df(range(20_000), 1))
    files_before = table.files()
    with written_plans() as plans:
        merge(make_changes_df(range(5_000, 5_100), 2))
    assert (
        len(files_before) == 8 and len(files_before.keys() & table.files().keys()) >= 6
    )
    [scan_node] = [
        line for plan in plans for line in plan.splitlines() if "(8 paths)" in line
    ]
    assert "GreaterThanOrEqual(id,005000)" in scan_node
    assert_rows(
        table.read().groupBy("state").count(),
        [(1, 20_000 if keeps_history else 19_900), (2, 100)],
    )


def test_partition_values_can_exceed_directory_name_limit(lake):
    table = lake.snapshot_table("rows", "part")
    partitions = ["x" * 300, "é/" * 200, "short"]
    table.overwrite(
        make_df(
            ROW_SCHEMA, *[(row_id, part, 1) for row_id, part in enumerate(partitions)]
        )
    )
    table.replace_keys(
        make_df("id int", (0,)), make_df(ROW_SCHEMA, (0, partitions[0], 2))
    )
    assert_rows(
        table.read(), [(0, partitions[0], 2), (1, partitions[1], 1), (2, "short", 1)]
    )


def test_registered_tables_reflect_upserts_and_schema_evolution(spark, lake):
    table = lake.snapshot_table("silver.rows", "part", keys=["id"])
    upsert(table, make_df(ROW_SCHEMA, (1, "007", 1), (2, "007", 1)), ["version"])
    lake.register_tables("test_")
    upsert(table, make_df(ROW_SCHEMA, (1, "b", 2)), ["version"])
    upsert(
        table, make_df(f"{ROW_SCHEMA}, colour string", (3, "b", 1, "red")), ["version"]
    )
    lake.append_table("bronze.log").append(make_df(ROW_SCHEMA, (9, None, 1)))
    expected = [(1, "b", 2, None), (2, "007", 1, None), (3, "b", 1, "red")]
    assert_rows(spark.sql("SELECT * FROM test_silver_rows"), expected)
    assert values(spark.sql("SELECT id FROM test_bronze_log")) == [9]


def test_retried_append_commits_rows_staged_by_first_attempt(lake):
    table = lake.append_table("log")
    with pytest.raises(ZeroDivisionError):
        table.append_after(lambda: 1 / 0, make_df(ROW_SCHEMA, (1, "first", 1)), "batch")
    assert table.batches() == []
    table.append_after(lambda: None, make_df(ROW_SCHEMA, (1, "second", 1)), "batch")
    assert values(table.read(), "part") == ["first"]


def test_file_counts_as_loaded_only_after_batch_commits(lake):
    table = lake.append_table("log")
    files_df = make_df("file_path string, modified_ts timestamp", ("a", None))
    ledger = FileLedger(table)
    ledger.record(files_df, "batch")
    assert ledger.new_among(files_df).count() == 1
    table.append(make_df(ROW_SCHEMA), "batch")
    assert ledger.new_among(files_df).isEmpty()


def test_deduplication_prunes_batches_by_date(lake):
    table = lake.append_table("seen", "day")
    days = [date(2025, 6, 1), date(2025, 6, 2)]
    for index, day in enumerate(days):
        append_new_rows(
            table,
            make_df("id int, day date", (index, day)),
            ["id"],
            "day",
            f"batch{index}",
        )
    incoming_df = make_df("id int, day date", (1, days[1]), (2, days[1]))
    assert values(append_new_rows(table, incoming_df, ["id"], "day", "last")) == [2]
    assert "(2 paths)" in get_physical_plan(read_days(table, "day", days[1:]))


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_files = (
            run_isolated(spark, {"thread": lambda: materialize(spark.range(3))})
            .results["thread"]
            .inputFiles()
        )
    assert (
        outer_df.count() == 3
        and inner_files
        and not any(Path(file.removeprefix("file:")).exists() for file in inner_files)
    )


def test_ledger_tracks_pending_batches_per_consumer(lake):
    table = lake.append_table("log")
    ledger = Ledger(table)
    assert ledger.pending(["a"]) == {}
    for batch_id in ("1", "2"):
        table.append(make_df(ROW_SCHEMA), batch_id)
    ledger.mark({"a": ["1", "2"], "b": ["1"]})
    assert ledger.pending(["a", "b", "c"]) == {"b": ["2"], "c": ["1", "2"]}


def test_table_schema_rejects_rows_with_null_required_columns(lake):
    schema = TableSchema("id string, n int, unit string", ["id", "n"], {"unit": "m"})
    table = lake.append_table("rows")
    validation_df = schema.load(
        table, make_df("n string, id string, extra int", ("1", "", 0), ("x", None, 0))
    )
    assert collect_rows(validation_df) == [
        ("", 1, "m", [], True),
        (None, None, None, ["id", "n"], False),
    ]
    assert collect_rows(table.read()) == [("", 1, "m")]


@pytest.fixture
def fragmented(spark, lake):
    table = lake.snapshot_table("events", "day")
    for batch_index in range(3):
        day_expr = "CASE id % 100 WHEN 0 THEN 1 WHEN 1 THEN 2 ELSE 3 END AS day"
        batch_df = spark.range(batch_index * 10_000, (batch_index + 1) * 10_000)
        table.append(
            batch_df.selectExpr(
                "id",
                "pmod(hash(id), 1000) AS x",
                "pmod(hash(id, 1), 1000) AS y",
                day_expr,
            )
        )
    return table


def get_file_key_ranges(table, key: str) -> list[tuple]:
    file_stats_df = (
        table.read(with_files=True)
        .filter("day = 3")
        .groupBy("data_file")
        .agg(F.min(key), F.max(key))
    )
    return sorted(row[1:] for row in collect_rows(file_stats_df))


def test_clustering_compacts_small_partitions_and_splits_large_ones_by_range(
    fragmented,
):
    rows_before = collect_rows(fragmented.read())
    unaffected_files = fragmented.files("day = 1")
    cluster_table(fragmented, ["x", "y"], "day >= 2", target_file_bytes=60_000)
    assert_rows(fragmented.read(), rows_before)
    assert fragmented.files("day = 1") == unaffected_files
    assert len(fragmented.files("day = 2")) == 1
    stored_order = values(fragmented.read().filter("day = 2"), "x")
    assert stored_order == sorted(stored_order)
    ranges = get_file_key_ranges(fragmented, "x")
    assert len(ranges) > 2 and all(
        prev[1] <= curr[0] for prev, curr in zip(ranges, ranges[1:])
    )


def test_z_order_narrows_file_ranges_for_every_key(fragmented):
    cluster_table(fragmented, ["x", "y"], z_order=True, target_file_bytes=8_000)
    for key in ("x", "y"):
        ranges = get_file_key_ranges(fragmented, key)
        assert sum(high - low for low, high in ranges) / len(ranges) < 500
    assert fragmented.read().count() == 30_000


def test_interrupted_clustering_leaves_table_files_unchanged(fragmented, monkeypatch):
    files_before = fragmented.files()
    monkeypatch.setattr(Folder, "publish", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        cluster_table(fragmented, ["x"])
    assert fragmented.files() == files_before


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        Path(checkpoint_dir.removeprefix("file:")).as_posix() in file
        for file in materialized_df.inputFiles()
    )
    assert scratch_path(spark, "a") != scratch_path(spark, "a")


def test_scratch_path_requires_checkpoint_dir_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(spark, "step")


def test_failing_job_does_not_stop_other_jobs(spark):
    outcomes = run_isolated(
        spark, {"good": lambda: spark.range(3).count(), "bad": lambda: 1 / 0}
    )
    assert outcomes.results == {"good": 3} and list(outcomes.failures) == ["bad"]
    with pytest.raises(ExceptionGroup):
        outcomes.raise_failures()
