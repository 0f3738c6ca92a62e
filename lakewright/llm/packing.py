"""Pack token chunks into fixed-length sequences with shortest-pack-first histogram packing (Krell et al., 2021).

The packing plan is computed from the length histogram alone, so its cost depends on the sequence length and
not on the corpus size. Chunks are then assigned to slots by their rank in descending order of length.
"""

import heapq
from collections.abc import Iterator, Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.llm.ordering import with_row_index, temp_column_names
from lakewright.runtime.scratch import materialize
from lakewright.runtime.small_tables import create_literal_df

# The contents of a pack, run-length encoded as (chunk length, chunk count) pairs, longest first.
Pattern = tuple[tuple[int, int], ...]

_SLOT_SCHEMA = (
    "struct<size:long, first:long, pieces:long, per_pack:long, pack:long, offset:long>"
)


def _extend_pattern(pattern: Pattern, length: int, num_chunks: int = 1) -> Pattern:
    if pattern and pattern[-1][0] == length:
        return (*pattern[:-1], (length, pattern[-1][1] + num_chunks))
    return (*pattern, (length, num_chunks))


def compute_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Pattern, int]]:
    """Return the (pattern, pack count) pairs that cover every chunk in a length histogram.

    Chunks are placed longest first, always into the currently shortest packs. If those have no room,
    new packs are filled with chunks of that length. Each distinct length adds at most two patterns.
    """
    pack_heap: list[tuple[int, Pattern, int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and pack_heap and pack_heap[0][0] + length <= capacity:
            pack_length, pattern, num_packs = heapq.heappop(pack_heap)
            num_placed = min(num_packs, remaining)
            heapq.heappush(
                pack_heap,
                (pack_length + length, _extend_pattern(pattern, length), num_placed),
            )
            if num_placed < num_packs:
                heapq.heappush(
                    pack_heap, (pack_length, pattern, num_packs - num_placed)
                )
            remaining -= num_placed
        num_full_packs, leftover = divmod(remaining, capacity // length)
        for num_chunks, num_packs in (
            (capacity // length, num_full_packs),
            (leftover, 1),
        ):
            if num_chunks and num_packs:
                heapq.heappush(
                    pack_heap,
                    (
                        num_chunks * length,
                        _extend_pattern((), length, num_chunks),
                        num_packs,
                    ),
                )
    return sorted(
        ((pattern, num_packs) for _, pattern, num_packs in pack_heap), reverse=True
    )


def _iter_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield a slot for each run of each pattern, with the range of ranks that fills it across the pattern's packs."""
    lengths = sorted(histogram, reverse=True)
    next_rank = dict(
        zip(lengths, accumulate((histogram[length] for length in lengths), initial=0))
    )
    first_pack = 0
    for pattern, num_packs in compute_packing_patterns(histogram, capacity):
        offset = 0
        for length, per_pack in pattern:
            yield length, next_rank[
                length
            ], num_packs * per_pack, per_pack, first_pack, offset
            next_rank[length] += num_packs * per_pack
            offset += length * per_pack
        first_pack += num_packs


def pack(chunks_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, both zero-based and without gaps.

    The input needs ``doc_id``, ``start`` and ``length``. Existing ``sequence_id`` and ``offset`` columns
    are replaced, and other columns pass through. Chunks of equal length are ranked by a hash of ``doc_id``
    and ``start``, which also randomizes the corpus order. Duplicate rows and rows with null IDs each get
    their own position. Chunks whose length is null or outside 1 to ``capacity`` are left unassigned, with
    nulls in both new columns. Empty input gives empty output.

    Only the histogram (at most ``capacity`` rows) is collected to the driver. The broadcast slot table
    holds at most ``2 * capacity`` patterns of ``sqrt(2 * capacity)`` runs each.
    """
    rank_col, slot_col = temp_column_names(chunks_df, "rank", "slot")
    chunks_df = materialize(chunks_df.drop("sequence_id", "offset"))
    length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(
        chunks_df.filter(length.isNotNull()).groupBy("length").count().collect()
    )
    slots_df = create_literal_df(
        chunks_df.sparkSession,
        zip(_iter_slots(histogram, capacity)),
        f"{slot_col} {_SLOT_SCHEMA}",
    )

    ranked_df = with_row_index(
        chunks_df,
        [length.desc_nulls_last(), F.xxhash64("doc_id", "start"), "doc_id", "start"],
        rank_col,
    )
    slot = F.col(slot_col)
    position = F.col(rank_col) - slot["first"]
    joined_df = ranked_df.join(
        F.broadcast(slots_df),
        (length == slot["size"]) & position.between(0, slot["pieces"] - 1),
        "left",
    )
    sequence_id = slot["pack"] + F.call_function("div", position, slot["per_pack"])
    offset = slot["offset"] + position % slot["per_pack"] * length
    return joined_df.withColumns({"sequence_id": sequence_id, "offset": offset}).drop(
        rank_col, slot_col
    )


def build_sequences(packed_df: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Concatenate the ``ids`` of packed chunks into training sequences.

    Returns ``sequence_id``, ``n_tokens``, ``boundaries`` and ``ids``. ``boundaries`` holds each chunk's
    offset, for masking attention between documents. Sequences are padded to ``capacity`` unless their
    token count is a power of two. Unassigned chunks are dropped.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    grouped_df = (
        packed_df.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces"))
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        capacity - F.col("n_tokens")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    return grouped_df.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("boundaries"),
        F.concat(ids, padding).alias("ids"),
    )
