"""Test source targets against hand-computed values and weighted sampling against its definition."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakewright.llm.mixing import (
    MixConfig,
    mix_documents,
    plan_mix,
    prose_quality,
    word_count,
)
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import assert_rows, make_df, collect_rows, values


def build_mix_plan(docs, config: MixConfig):
    return plan_mix(docs, config, word_count("text"), prose_quality("text"))


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(no_coalescing):
    sources = ["B"] * 5 + ["a"] * 40 + ["é"] * 200 + [None] * 355
    docs = documents(
        *[(doc_id, "one two", None, source) for doc_id, source in enumerate(sources)]
    )
    plan = build_mix_plan(docs, MixConfig((5, 2, 1)))
    # "B" is capped immediately; "a" exceeds its cap only with the excess from "B"; the other two split the rest 1:5.
    totals = plan.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.min("copies"), F.max("copies")
    )
    capped_sources = [("B", 10, 30.0, 30, 3, 3), ("a", 80, 240.0, 240, 3, 3)]
    assert_rows(
        totals,
        [*capped_sources, ("é", 400, 155.0, 154, 0, 1), (None, 710, 775.0, 774, 1, 2)],
    )
    assert_rows(build_mix_plan(docs.repartition(5), MixConfig((5, 2, 1))), plan)


def test_sampling_is_weighted_by_document_quality(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'s' AS source", "array(1, 4, 0)[int(id % 3)] AS quality"
    )
    plan = plan_mix(docs, MixConfig({"s": 1}, share=0.1), F.lit(1), "quality")
    exclusion_rates = dict(
        collect_rows(plan.groupBy(F.col("doc_id") % 3).agg(1 - F.avg("copies")))
    )
    # A sampling key exceeds a threshold t with probability exp(-quality * t).
    assert (
        exclusion_rates[1] == pytest.approx(exclusion_rates[0] ** 4, abs=0.03)
        and exclusion_rates[2] == 1
    )
    assert sum(exclusion_rates.values()) == pytest.approx(2.7)


def test_edge_case_rows_are_replicated_as_planned_with_all_columns():
    docs = documents(*EDGE_CASE_ROWS, (8, "", "en", "empty"))
    config = MixConfig({"a": 1, "b": 1, None: 1, "empty": 1})
    plan = build_mix_plan(docs, config)
    mixed = mix_documents(docs, config, word_count("text"), prose_quality("text"))
    assert_rows(
        plan.filter("source IS DISTINCT FROM 'a'").select("doc_id", "size", "taken"),
        [(2, 0, 0), (4, 1, 3), (5, 7, 21), (6, 5, 0), (None, 5, 15), (8, 0, 0)],
    )
    assert (
        plan.count() == docs.count()
        and mixed.schema == docs.schema
        and mixed.subtract(docs).isEmpty()
    )
    copies = dict(
        collect_rows(plan.filter("copies > 0").groupBy("doc_id").sum("copies"))
    )
    assert Counter(values(mixed, "doc_id")) == copies


def test_empty_input_or_null_text_yields_empty_mix():
    assert build_mix_plan(documents(), MixConfig((1,))).isEmpty()
    assert mix_documents(
        documents((1, None)), MixConfig((1,)), word_count("text"), F.lit(1)
    ).isEmpty()


def test_prose_quality_penalizes_symbols():
    texts = make_df(
        "text string", ("plain text",), ("plain tex!",), ("12345 !!!!",), ("",), (None,)
    )
    assert values(texts.select(prose_quality("text"))) == [1, 0.5, 2**-9, None, None]
