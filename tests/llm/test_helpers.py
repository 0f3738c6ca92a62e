"""Test distributed row indexing, running sums and connected components against single-machine references."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakewright.llm.arrays import pretokenize, chunk_slices
from lakewright.llm.components import Forest, connected_components
from lakewright.llm.ordering import (
    with_row_index,
    temp_column_names,
    with_exclusive_running_sum,
)
from tests.llm.support import get_component_min_ids
from tests.support import assert_rows, make_df, values


def test_row_index_is_contiguous_across_range_partitions_and_ties(spark, no_coalescing):
    df = spark.range(3000).selectExpr("IF(id % 3 = 0, NULL, id % 700) AS value")
    indexed = with_row_index(df, [F.desc("value")], "place").orderBy("place")
    assert values(indexed, "place") == list(range(3000))
    assert values(indexed, "value") == values(df.orderBy(F.desc("value")))
    assert with_row_index(df.limit(0), ["value"], "place").isEmpty()


def test_running_sum_matches_window_and_splits_skewed_group(spark, no_coalescing):
    df = spark.range(3000).selectExpr(
        "id", "IF(id % 3 > 0, NULL, id % 7) AS _part", "id % 5 AS value"
    )
    window = Window.partitionBy("_part").orderBy("id")
    summed = with_exclusive_running_sum(df, "_part", ["id"], "value", "before")
    assert_rows(
        summed, df.withColumn("before", F.sum("value").over(window) - F.col("value"))
    )
    skewed_group = summed.withColumn("task", F.spark_partition_id()).filter(
        "_part IS NULL AND before >= 0"
    )
    assert len(set(values(skewed_group, "task"))) > 2


def test_connected_components_of_long_chains_hubs_and_isolated_nodes(no_broadcast):
    rng = random.Random(1)
    chain = rng.sample(range(120), 120)
    edges = [
        *zip(chain, chain[1:]),
        *[(399, spoke) for spoke in range(120, 250)],
        (7, 7),
    ]
    edges += [(rng.randrange(250, 399), rng.randrange(250, 399)) for _ in range(70)]
    ids = rng.sample(range(10_000), 400)
    expected = get_component_min_ids(
        ids, lambda node: [a + b - node for a, b in edges if node in (a, b)]
    )
    actual = connected_components(
        make_df("node long, first_id long", *enumerate(ids)),
        make_df("node long, other long", *edges),
    )
    assert_rows(actual.select("node", "component_id"), enumerate(expected))

    forest = Forest(400)
    for batch in np.array_split(np.array(edges), 3):
        forest.link(*batch.T)
    assert [expected[root] for root in forest.roots] == expected and len(
        set(forest.roots)
    ) == len(set(expected))


def test_pretokenized_words_concatenate_to_original_text():
    texts = ["skipped", "a b  a b", "", "ends ", "x \n y \N{NO-BREAK SPACE}z", " é 森"]
    words = pretokenize(pa.array(texts)[1:])
    words_per_text = [
        words.distinct.take(codes).to_pylist()
        for codes in np.split(words.codes, words.offsets[1:-1])
    ]
    assert [b"".join(parts).decode() for parts in words_per_text] == texts[1:]
    assert words_per_text[0] == [b"a", b" b ", b" a", b" b"] and words_per_text[2] == [
        b"ends "
    ]


def test_chunk_slices_cover_items_of_any_size():
    assert [
        (chunk.start, chunk.stop)
        for chunk in chunk_slices(np.array([4, 4, 30, 0, 1]), 10)
    ] == [(0, 3), (3, 5)]
    assert list(chunk_slices(np.array([], int), 10)) == []


def test_temp_column_names_avoid_case_insensitive_collisions():
    assert temp_column_names(make_df("_A int, __b int"), "a", "b") == ["___a", "___b"]
