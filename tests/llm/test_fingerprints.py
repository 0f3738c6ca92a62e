"""Test the multiset hash against a hashlib reference and check its algebraic properties."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from lakewright.llm.fingerprints import (
    aggregate_fingerprints,
    delete_paragraphs,
    fingerprint,
    insert_paragraphs,
    fingerprint_similarity,
    to_hex,
)
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import assert_rows, make_df, collect_rows, get_physical_plan, values


def compute_reference_fingerprint(text: str | None) -> str:
    digests = [
        hashlib.sha512(line.encode()).hexdigest()
        for line in (text or "").split("\n")
        if line
    ]
    return "".join(
        f"{sum(2 * int(digest[lane], 16) - 15 for digest in digests) % 2**32:08x}"
        for lane in range(128)
    )


def lines(numbers: range) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_edge_cases_match_reference_without_python_udfs_or_shuffle():
    rows = [*EDGE_CASE_ROWS, (8, lines(range(3000))), (9, "a\r\n\n\na\r\n")]
    fingerprints_df = documents(*rows).select("doc_id", to_hex(fingerprint("text")))
    assert_rows(
        fingerprints_df,
        [(row[0], compute_reference_fingerprint(row[1])) for row in rows],
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(fingerprints_df))
    assert documents().select(fingerprint("text")).isEmpty()


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates():
    texts = ("a\nb\nc", "c\n\na\nb\n", "a\na\nb\nc", "a\nb", "ab\nc")
    fingerprints = values(
        make_df("text string", *zip(texts)).select(to_hex(fingerprint("text")))
    )
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == 4


def test_inserts_and_deletes_update_fingerprint_incrementally():
    edits = make_df(
        "text string, added string, removed string, edited string",
        ("a\nb\nb", "c\nd", "b\na", "d\nb\nc"),
    )
    updated = delete_paragraphs(
        insert_paragraphs(fingerprint("text"), "added"), "removed"
    )
    assert values(edits.select(updated == fingerprint("edited"))) == [True]
    max_int_lanes = F.array_repeat(F.lit(2**31 - 1), 128)
    assert values(
        edits.select(
            delete_paragraphs(insert_paragraphs(max_int_lanes, "added"), "added")
            == max_int_lanes
        )
    ) == [True]


def test_similarity_estimates_paragraph_overlap():
    pairs = [
        (lines(range(100)), lines(range(shift, shift + 100)))
        for shift in (0, 20, 50, 100)
    ]
    pairs += [(None, ""), ("", "a")]
    actual = values(
        make_df("one string, other string", *pairs).select(
            fingerprint_similarity(fingerprint("one"), fingerprint("other"))
        )
    )
    assert actual[1:4] == pytest.approx([0.8, 0.5, 0], abs=0.2)
    assert (actual[0], *actual[4:]) == (1, 1, 0)


def test_aggregated_fingerprint_matches_combined_paragraphs():
    fingerprints_df = documents(
        (1, "a\nb", "en"), (2, "c\na", "en"), (3, None, None)
    ).withColumn("lanes", fingerprint("text"))
    actual = dict(
        collect_rows(
            aggregate_fingerprints(fingerprints_df, ["lang"], "lanes").select(
                "lang", to_hex("lanes")
            )
        )
    )
    assert actual == {
        "en": compute_reference_fingerprint("a\na\nb\nc"),
        None: compute_reference_fingerprint(""),
    }
