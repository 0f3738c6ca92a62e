"""Connected components (zones) on a hexagonal grid.

Label propagation needs a full pass over the cells each time a zone's diameter doubles. On a grid it is
cheaper to run union-find on each square block in a single task, then merge progressively larger blocks
using only their boundary edges. Four levels cover the Earth, and regardless of zone size a task
processes at most one block's cells or the edges between its sub-blocks.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.hexgrid import parse_cell
from lakewright.operators.joins import join_on, join_dimension
from lakewright.operators.rows import spread
from lakewright.runtime.scratch import materialize

_FIRST_BLOCK_BITS = 8
_BITS_PER_LEVEL = 4
# Offset that makes the coordinates positive, so all cells eventually fall into a single block.
_ORIGIN = 0x2AAAAAAA
_FORWARD_NEIGHBOUR_OFFSETS = "array(struct(1, 0), struct(0, 1), struct(1, -1))"


def _build_adjacency_edges(cells: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one edge per pair of adjacent cells, with their ids (``one`` and ``other``) and coordinates."""
    _, q, r = parse_cell("cell_id")
    vertices = cells.select(
        *group_cols, "cell_id", (q + _ORIGIN).alias("q"), (r + _ORIGIN).alias("r")
    )
    candidate_edges = vertices.selectExpr(
        "*", f"inline({_FORWARD_NEIGHBOUR_OFFSETS}) AS (dq, dr)"
    ).selectExpr(
        *group_cols,
        "cell_id AS one",
        "q AS from_q",
        "r AS from_r",
        "q + dq AS q",
        "r + dr AS r",
    )
    return join_on(
        candidate_edges,
        vertices.withColumnRenamed("cell_id", "other"),
        [*group_cols, "q", "r"],
    )


def _merge_block_labels(
    edges: DataFrame, group_cols: Sequence[str], bits: int
) -> DataFrame:
    """Map each label to the minimum label of its connected component within a block, omitting unchanged labels."""

    def union_find(block: pa.Table) -> pa.Table:
        parents: dict[str, str] = {}

        def find_root(label: str) -> str:
            while label in parents:
                grandparent = parents.get(parents[label], parents[label])
                parents[label] = grandparent
                label = grandparent
            return label

        for edge in zip(block["one"].to_pylist(), block["other"].to_pylist()):
            min_root, max_root = sorted(map(find_root, edge))
            if min_root != max_root:
                parents[max_root] = min_root
        labels = list(parents)
        merges = {
            "label": pa.array(labels, pa.string()),
            "merged_into": pa.array(map(find_root, labels), pa.string()),
        }
        return pa.table(
            {**{name: block[name][: len(labels)] for name in group_cols}, **merges}
        )

    schema = edges.selectExpr(
        *group_cols, "one AS label", "other AS merged_into"
    ).schema
    block_edges = edges.selectExpr(
        *group_cols,
        f"q >> {bits} AS block_q",
        f"r >> {bits} AS block_r",
        "one",
        "other",
    )
    block_keys = [*group_cols, "block_q", "block_r"]
    return (
        spread(block_edges, *block_keys)
        .groupBy(*block_keys)
        .applyInArrow(union_find, schema)
    )


def _apply_label_merges(
    df: DataFrame, label_col: str, merges: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    merges = merges.withColumnRenamed("label", label_col)
    joined = join_dimension(df, merges, merges.columns[:-1], spread_by, null_safe=True)
    return joined.withColumn(label_col, F.coalesce("merged_into", label_col)).drop(
        "merged_into"
    )


def with_zone_id(cells: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``zone_id``: the minimum cell_id in each cell's connected component.

    Cells must share one resolution and be unique within each ``group_cols`` group; zones never span
    groups. The input is read three times, so it should be materialized first.
    """
    labelled_cells = cells.withColumn("zone_id", F.col("cell_id"))
    edges = materialize(_build_adjacency_edges(cells, group_cols))
    bits = _FIRST_BLOCK_BITS
    while not edges.isEmpty():
        in_same_block = F.expr(
            f"q >> {bits} = from_q >> {bits} AND r >> {bits} = from_r >> {bits}"
        )
        merges = materialize(
            _merge_block_labels(edges.filter(in_same_block), group_cols, bits)
        )
        labelled_cells = _apply_label_merges(
            labelled_cells, "zone_id", merges, ["cell_id"]
        )
        cross_block_edges = edges.filter(~in_same_block)
        for endpoint_col in ("one", "other"):
            cross_block_edges = _apply_label_merges(
                cross_block_edges, endpoint_col, merges, ["q", "r"]
            )
        edges = materialize(cross_block_edges.filter("one != other"))
        bits = bits + _BITS_PER_LEVEL
    return labelled_cells
