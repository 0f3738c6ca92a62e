"""Test Hilbert curve adjacency, shard balance and data skipping."""

import re
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from lakewright.llm.sharding import (
    assign_shards,
    shard_bounds,
    with_hilbert_index,
    write_shards,
)
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import assert_rows, make_df, collect_rows, get_physical_plan, values


@pytest.mark.parametrize(
    ("axes", "bits"), [("x", 4), ("xy", 4), ("xyz", 3), ("wxyz", 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = list(product(range(2**bits), repeat=len(axes)))
    df = make_df(", ".join(f"{axis} int" for axis in axes), *cells).withColumn(
        "cell", F.array(*axes)
    )
    visited = sorted(
        collect_rows(with_hilbert_index(df, list(axes), bits, "index"), "index", "cell")
    )
    assert [index for index, _ in visited] == list(range(len(cells)))
    assert all(
        sum(abs(a - b) for a, b in zip(cell, next_cell)) == 1
        for (_, cell), (_, next_cell) in pairwise(visited)
    )


def test_shards_are_balanced_contiguous_curve_ranges_despite_skew(spark, no_coalescing):
    df = spark.range(5003).selectExpr(
        "id", "IF(id % 3 = 0, 'hot', string(id % 40)) AS source", "id % 3 * id AS size"
    )
    sharded = assign_shards(df, ["source", "size"], 8, ["id"])
    assignments = collect_rows(sharded.orderBy("curve_index", "id"), "shard", "slot")
    sizes = [
        sum(shard == shard_id for shard, _ in assignments) for shard_id in range(8)
    ]
    assert assignments == [
        (shard, slot) for shard in range(8) for slot in range(sizes[shard])
    ]
    assert set(sizes) == {625, 626} and not re.search(
        "Python|Arrow|Pandas", get_physical_plan(sharded)
    )
    assert_rows(
        assign_shards(df.repartition(3), ["source", "size"], 8, ["id"]), sharded
    )


def test_filter_on_any_dimension_prunes_most_written_shards(spark, tmp_path):
    df = spark.range(8000).selectExpr(
        "id",
        "exp(pmod(hash(id), 500) / 20) AS skewed",
        "date_from_unix_date(pmod(hash(id, 1), 500)) AS day",
    )
    write_shards(
        assign_shards(df, ["skewed", "day"], 16, ["id"]), str(tmp_path / "shards")
    )
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(stored.select(*df.columns), df)
    bounds = shard_bounds(stored, ["skewed", "day"])
    for value, column in (("exp(3)", "skewed"), ("date_from_unix_date(440)", "day")):
        assert (
            bounds.where(f"{value} BETWEEN {column}.low AND {column}.high").count() == 4
        )


def test_preserves_columns_of_edge_case_rows():
    docs = documents(*EDGE_CASE_ROWS).withColumn("nothing", F.lit(None).cast("int"))
    sharded = assign_shards(
        docs.withColumn("shard", F.lit("old")),
        ["lang", "source", "nothing"],
        16,
        ["doc_id"],
    )
    assert_rows(sharded.drop("shard", "slot", "curve_index"), docs)
    assert len(set(values(sharded, "shard"))) == len(EDGE_CASE_ROWS) and set(
        values(sharded, "slot")
    ) == {0}
    assert assign_shards(documents(), ["lang", "source"], 8, ["doc_id"]).isEmpty()
