"""Detect near-duplicate documents with SimHash and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight byte positions.
The index keeps a posting list of fingerprints for each (position, byte). Scanning a fingerprint's lists
counts the bytes it shares with each candidate, and only candidates with at least ``8 - d`` are verified.

In a single global index, each posting list would hold 1/256 of the corpus. The index is therefore sharded by
combinations of bytes, chosen so that any two fingerprints that can pass the filter share at least one shard.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lakewright.functions.columns import ColumnOrName
from lakewright.llm.arrays import concat_ranges, chunk_slices, sanitize_text
from lakewright.llm.components import Forest, connected_components
from lakewright.llm.ordering import temp_column_names
from lakewright.runtime.scratch import materialize

_SEED = 42
_FINGERPRINT_BYTES = 8
_MAX_MATCHES_PER_CHUNK = 1_000_000


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *[
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "big", signed=True
    )


def simhash(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text: a bit is set if it is set in the XXH64 of over half the shingles.

    A to Z are lowercased and words are split on ASCII whitespace. A text with fewer than ``shingle_words``
    words is a single shingle; a null, empty or blank text has fingerprint zero.
    """

    @F.arrow_udf("long")
    def compute_simhashes(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return compute_simhashes(sanitize_text(text).cast("binary"))


def _shard_masks(n_blocks: int, max_distance: int) -> list[int]:
    """Split the bytes into blocks and return a mask for each way to omit ``max_distance``, the most that can differ."""
    masks = [
        sum(0xFF << 8 * int(byte) for byte in block)
        for block in np.array_split(range(_FINGERPRINT_BYTES), n_blocks)
    ]
    combined_masks = [
        sum(subset) for subset in combinations(masks, n_blocks - max_distance)
    ]
    return np.array(combined_masks, np.uint64).view(np.int64).tolist()


def _explode_shard_keys(
    nodes: DataFrame, n_blocks: int, max_distance: int
) -> DataFrame:
    masks = F.array(
        *[F.lit(mask).cast("long") for mask in _shard_masks(n_blocks, max_distance)]
    )
    return nodes.select("node", F.explode(masks).alias("mask")).withColumn(
        "key", F.expr("node & mask")
    )


def _shard_fingerprints(
    nodes: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return one row per fingerprint and shard. Oversized shards are resharded on keys of ``8 - d`` bytes.

    Each resulting shard holds at most ``256 ** d`` distinct fingerprints, however many documents are similar.
    """
    entries = _explode_shard_keys(
        nodes, min(_FINGERPRINT_BYTES, max_distance + 2), max_distance
    )
    hot_keys = materialize(
        entries.groupBy("mask", "key").count().filter(F.col("count") > shard_size)
    )
    to_reshard = (
        entries.join(hot_keys, ["mask", "key"], "left_semi").select("node").distinct()
    )
    return entries.join(hot_keys, ["mask", "key"], "left_anti").unionByName(
        _explode_shard_keys(to_reshard, _FINGERPRINT_BYTES, max_distance)
    )


def _shard_ids(entries: np.ndarray) -> np.ndarray:
    fingerprints, masks = entries
    keys = fingerprints & masks
    return np.concatenate(
        [[0], np.cumsum((masks[1:] != masks[:-1]) | (keys[1:] != keys[:-1]))]
    )


def _rebatch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup batches sorted by shard into arrays of fingerprints and masks that end on shard boundaries."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["node"].to_numpy(), batch["mask"].to_numpy()]]
        )
        shards = _shard_ids(buffer)
        if last_shard_start := np.searchsorted(shards, shards[-1]):
            yield buffer[:, :last_shard_start]
            buffer = buffer[:, last_shard_start:]
    if buffer.size:
        yield buffer


def _iter_candidate_pairs(
    entries: np.ndarray, min_shared_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in bounded chunks, index pairs of entries in the same shard that share at least ``min_shared_bytes``."""
    fingerprints, masks = entries
    size = len(fingerprints)
    shards = _shard_ids(entries)
    shifts = 8 * np.arange(_FINGERPRINT_BYTES)
    # All members of a shard share the bytes of its key, so only the other positions need posting lists.
    in_key = (masks[:, None] >> shifts) & 1
    entry_ids, positions = np.nonzero(in_key == 0)
    terms = (shards[entry_ids] * _FINGERPRINT_BYTES + positions) * 256 + (
        (fingerprints[entry_ids] >> shifts[positions]) & 0xFF
    )
    order = np.argsort(terms, kind="stable")
    postings = entry_ids[order]
    ranks = np.argsort(order)
    n_hits = np.searchsorted(terms[order], terms, side="right") - ranks - 1
    bytes_needed = min_shared_bytes - in_key.sum(axis=1)

    # If the key alone meets the threshold, skip the posting lists: every later member of the shard is a candidate.
    n_key_hits = np.where(
        bytes_needed > 0,
        0,
        np.searchsorted(shards, shards, side="right") - np.arange(size) - 1,
    )
    n_hits[bytes_needed[entry_ids] <= 0] = 0
    for probes in chunk_slices(
        np.bincount(entry_ids, n_hits, size).astype(np.int64) + n_key_hits,
        _MAX_MATCHES_PER_CHUNK,
    ):
        span = slice(*np.searchsorted(entry_ids, [probes.start, probes.stop]))
        pair_keys = (
            np.repeat(entry_ids[span], n_hits[span]) * size
            + postings[concat_ranges(ranks[span] + 1, n_hits[span])]
        )
        pairs, shared_counts = np.unique(pair_keys, return_counts=True)
        yield np.divmod(pairs[shared_counts >= bytes_needed[pairs // size]], size)
        probe_ids = np.arange(probes.start, probes.stop)
        yield np.repeat(probe_ids, n_key_hits[probes]), concat_ranges(
            probe_ids + 1, n_key_hits[probes]
        )


def _link_shards(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for entries in _rebatch_by_shard(batches):
        fingerprints = entries[0]
        forest = Forest(entries.shape[1])
        for left, right in _iter_candidate_pairs(
            entries, _FINGERPRINT_BYTES - max_distance
        ):
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            forest.link(left[is_match], right[is_match])
        is_non_root = fingerprints != fingerprints[forest.roots]
        yield pa.record_batch(
            {
                "node": fingerprints[is_non_root],
                "other": fingerprints[forest.roots][is_non_root],
            }
        )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, shard_size: int = 1024
) -> DataFrame:
    """Add ``root`` and ``component_id`` to a materialized DataFrame of ``doc_id`` and ``node``, a 64-bit fingerprint.

    Identical fingerprints are indexed once, and tasks emit a spanning forest instead of all matching pairs.
    ``shard_size`` only controls how the work is partitioned; no match is lost at any size.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError("A byte index finds distances from 0 to 7 bits")
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    shards = (
        _shard_fingerprints(nodes, max_distance, shard_size)
        .repartition("mask", "key")
        .sortWithinPartitions("key", "mask")
    )
    edges = shards.mapInArrow(
        partial(_link_shards, max_distance=max_distance), "node long, other long"
    )
    return fingerprints.join(
        connected_components(nodes, edges).drop("first_id"), "node"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null, empty and blank texts have fingerprint zero and are matched like any other. Texts are never
    truncated. Duplicate rows or ids each get an output row based on their own text; a null id never labels a
    component. Other columns are ignored, and empty input gives empty output.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("node"))
    )
    hex_digits = F.lower(F.lpad(F.hex("node"), 16, "0"))
    return group_fingerprints(fingerprints, max_distance).select(
        "doc_id", hex_digits.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the full row with the smallest id (nulls last) in each group of ``find_near_duplicate_groups``.

    Ties on the id are broken by a hash of the text, then of the row, so exact duplicates are kept once. The texts
    are shuffled once, on a key that includes the id and so differs between copies of a text.
    """
    key_col, rank_col = temp_column_names(docs, "key", "place")
    doc_key = F.concat_ws(":", "doc_id", F.xxhash64("text"))
    fingerprints = materialize(
        docs.select(
            "doc_id",
            doc_key.alias(key_col),
            simhash("text", shingle_words).alias("node"),
        )
    )
    first_key = F.min_by(key_col, F.struct(F.col("doc_id").isNull(), "doc_id", key_col))
    canonical_keys = (
        group_fingerprints(fingerprints, max_distance)
        .groupBy("root")
        .agg(first_key.alias(key_col))
        .select(key_col)
    )
    row_hash = F.xxhash64(F.to_json(F.struct(docs.colRegex("`(?!text$).*`"))))
    canonical_docs = docs.withColumns({key_col: doc_key, rank_col: row_hash}).join(
        canonical_keys, key_col, "left_semi"
    )
    ranked = canonical_docs.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    )
    return ranked.filter(F.col(rank_col) == 1).drop(key_col, rank_col)
