"""Test the queries and corpus pipeline on the sample tables and edge-case rows."""

import html
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lakewright.llm import packing, queries, tokens
from lakewright.runtime.scratch import materialize
from tests.llm.support import EDGE_CASE_ROWS, documents, read_reference_sql
from tests.support import assert_matches_sql, assert_rows, collect_rows, values


@pytest.fixture
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def test_embedding_groups_match_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.embedding_groups(spark, data_dir),
        read_reference_sql("embedding_groups"),
        data_dir,
    )


def test_source_mix_is_within_half_a_document_of_reference_targets(spark, data_dir):
    plan = queries.source_mix(spark, data_dir)
    assert_matches_sql(
        plan.select("doc_id", "size", "source_size", "target"),
        read_reference_sql("source_targets"),
        data_dir,
    )
    within_tolerance = F.abs(F.sum("taken") - F.max("target")) <= F.max("size") / 2
    assert all(
        values(plan.groupBy("source").agg(within_tolerance.alias("is_near")), "is_near")
    )


def test_model_beats_unigram_baseline_on_held_out_documents(spark, data_dir):
    scored = materialize(queries.document_scores(spark, data_dir))
    held_out_ids = [
        doc_id
        for doc_id in values(scored, "doc_id")
        if zlib.crc32(str(doc_id).encode()) % 5 == 1
    ]
    sql = f"WITH held_out AS (SELECT unnest({held_out_ids}) AS doc_id) FROM ({read_reference_sql('unigram_baseline')})"
    assert_matches_sql(scored.drop("score"), sql, data_dir)
    assert scored.filter("held_out AND score > base_score").count() > 0.95 * len(
        held_out_ids
    )


def test_language_identification_accuracy_on_held_out_documents(spark, data_dir):
    predictions = queries.document_languages(spark, data_dir).join(
        queries.read_corpus(spark, data_dir), "doc_id"
    )
    rows = collect_rows(predictions, "doc_id", "held_out", "lang_pred", "lang")
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, *_ in rows
    )
    match_counts = Counter(
        predicted == lang for _, held_out, predicted, lang in rows if held_out
    )
    assert match_counts[True] > 0.98 * match_counts.total()


def test_page_texts_match_article_element_blocks(spark, data_dir):
    def extract_reference_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = collect_rows(queries.read_corpus(spark, data_dir, "pages"))
    expected = [
        (page_id, url, extract_reference_text(page), len(extract_reference_text(page)))
        for page_id, url, page in pages
    ]
    assert_rows(queries.page_texts(spark, data_dir), expected)


def test_shards_contain_all_documents(spark, data_dir):
    shards = queries.document_shards(spark, data_dir)
    docs = collect_rows(queries.read_corpus(spark, data_dir))
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text, *_ in docs
    ]
    assert_rows(shards.select("doc_id", "size", "text_crc32"), expected)
    assert_rows(
        shards.select("shard", "slot"),
        [divmod(index, len(docs) // 8) for index in range(len(docs))],
    )


def test_each_pipeline_stage_applies_its_transformation(spark, data_dir):
    corpus = queries.read_corpus(spark, data_dir)
    results = [
        corpus.unionByName(
            corpus.filter("doc_id = 0").withColumns(
                {"doc_id": F.lit(-1), "text": F.lit("4 8 15")}
            )
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    _, filtered, deduplicated, mixed, packed = results
    assert filtered.schema == deduplicated.schema == mixed.schema == corpus.schema
    assert (
        filtered.subtract(corpus).isEmpty() and filtered.count() > 0.99 * corpus.count()
    )
    assert (
        deduplicated.count()
        == deduplicated.select("text").distinct().count()
        > 0.85 * corpus.count()
    )
    assert (
        mixed.subtract(deduplicated).isEmpty()
        and 1 < max(Counter(values(mixed, "doc_id")).values()) <= 3
    )
    assert_rows(packed.filter("start = 0").select("doc_id"), mixed.select("doc_id"))
    assert (
        max(
            values(
                packed.groupBy("sequence_id").agg(F.sum("length").alias("tokens")),
                "tokens",
            )
        )
        == 2048
    )


def test_final_stage_stores_token_ids_for_all_documents(spark, data_dir):
    docs, (_, stage) = documents(*EDGE_CASE_ROWS), corpus_pipeline.STAGES[-1]
    packed = materialize(stage(spark, docs, data_dir))
    sequences = dict(
        collect_rows(
            packing.build_sequences(packed, 2048, pad_id=0), "sequence_id", "ids"
        )
    )
    assignments = collect_rows(
        packed, "doc_id", "start", "sequence_id", "offset", "length"
    )
    actual = [
        (doc_id, start, sequences[sequence_id][4 * offset : 4 * (offset + length)])
        for doc_id, start, sequence_id, offset, length in assignments
    ]

    tokenizer = Tokenizer.from_file(
        str(tokens.resolve_vocabulary_path("byte_bpe_50k.json"))
    )
    expected = []
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        ids = np.array(
            [
                *tokenizer.encode(text or "", add_special_tokens=False).ids,
                queries.EOS_TOKEN_ID,
            ],
            "<u4",
        )
        expected += [
            (doc_id, start, ids[start : start + 2048].tobytes())
            for start in range(0, len(ids), 2048)
        ]
    assert Counter(actual) == Counter(expected)
    assert_rows(
        packed.drop("ids", "sequence_id", "offset"),
        queries.build_packing_layout(docs).drop("sequence_id", "offset"),
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_and_empty_tables(spark, tmp_path, rows):
    documents(*rows).write.parquet(str(tmp_path / "documents.parquet"))
    packed_doc_ids = set(values(corpus_pipeline.run(spark, str(tmp_path)), "doc_id"))
    assert (
        packed_doc_ids.isdisjoint({1, 2, 3}) and packed_doc_ids >= {5, 6, 7, None}
        if rows
        else not packed_doc_ids
    )
