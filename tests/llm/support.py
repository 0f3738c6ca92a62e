"""Small test corpora and brute-force reference helpers. All text is synthetic."""

import random
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright import llm
from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Names of the operators' output and intermediate columns, which may collide with input columns.
CONFLICTING_COLUMNS = """size key _key _place _found _copy _rank _slot _cell0 _part node root row count word language draw
    target copies fingerprint component_id vector digest leaf a.b""".split()
LONG_TEXT = " ".join(f"word{i % 997}" for i in range(30_000))
EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, None),
    (3, " \t\n", "en", "a"),
    (4, "One", "en", "b"),
    (5, "one two\x0bthree  FOUR\nÉtat\N{NO-BREAK SPACE}x 森林 🙂", "fr", "b"),
    (6, "the same row twice", "en", "a"),
    (6, "the same row twice", "en", "a"),
    (6, "another text under that id", "en", "é"),
    (None, "a text without an id", "en", None),
    (7, LONG_TEXT, "en", "a"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("unrelated")
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def documents(*rows: tuple) -> DataFrame:
    """Build a documents DataFrame with the conflicting columns added. Omitted lang and source default to null."""
    return with_conflicting_columns(
        make_df(DOCUMENT_SCHEMA, *[(*row, None, None)[:4] for row in rows])
    )


def generate_random_text(
    rng: random.Random, syllables: Sequence[str], num_words: int
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def get_component_min_ids(
    ids: Sequence[int], get_neighbors: Callable[[int], Sequence[int]]
) -> list[int]:
    """Return the minimum id in each index's connected component. ``get_neighbors`` returns adjacent indices."""
    labels: dict[int, int] = {}
    for start in sorted(range(len(ids)), key=ids.__getitem__):
        stack = [start]
        while stack:
            if (index := stack.pop()) not in labels:
                labels[index] = ids[start]
                stack.extend(get_neighbors(index))
    return [labels[index] for index in range(len(ids))]


def read_reference_sql(name: str) -> str:
    return (Path(llm.__file__).parent / "sql" / f"{name}.sql").read_text()
