"""Document fingerprints using a homomorphic multiset hash of paragraphs (based on Bellare and Micciancio, 1997).

Each paragraph is hashed to a vector of 128 lanes, and a fingerprint is the sum of those vectors modulo
2 ** 32. Fingerprints are independent of paragraph order and can be updated incrementally when paragraphs
are inserted or deleted, without reading the rest of the text.

A paragraph's lanes are the 128 hex digits of its SHA-512 digest, mapped to the odd numbers from -15 to 15.
Because the lanes are small and zero-centred, the sum is also a random projection, so the angle between two
fingerprints estimates paragraph overlap. The hash detects accidental changes but is not cryptographically
secure. It uses only column expressions, so computing a fingerprint needs no Python UDF or shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.columns import ColumnOrName, as_column

NUM_LANES = 128

_MODULUS = 2**32
# Digests are read as 64-bit words. The mask keeps one hex digit per 32-bit half, so one addition updates two lanes.
_WORD_DIGITS = 16
_DIGIT_PAIR = 0x0000000F_0000000F


def _wrap_int32(total: Column) -> Column:
    """Reduce a sum modulo 2 ** 32 and return it as a signed 32-bit integer."""
    return (F.pmod(total + _MODULUS // 2, F.lit(_MODULUS)) - _MODULUS // 2).cast("int")


def _lane_pairs(digest: Column) -> Column:
    def extract_pairs(word: Column) -> Column:
        return F.array(
            *[
                F.shiftright(word, shift).bitwiseAND(_DIGIT_PAIR)
                for shift in range(28, -1, -4)
            ]
        )

    words = [
        F.conv(F.substring(digest, start, _WORD_DIGITS), 16, -10)
        for start in range(1, NUM_LANES, _WORD_DIGITS)
    ]
    return F.flatten(F.transform(F.array(*words).cast("array<bigint>"), extract_pairs))


def _add_paragraph(sums: Column, pairs: Column) -> Column:
    pair_sums = F.zip_with(sums["pairs"], pairs, lambda total, pair: total + pair)
    return F.struct(
        pair_sums.alias("pairs"), (sums["paragraphs"] + 1).alias("paragraphs")
    )


def _centred_lanes(sums: Column) -> Column:
    """Unpack the digit sums into digest order and centre them on zero."""

    def unpack_word(pairs: Column) -> Column:
        high_lanes = F.transform(pairs, lambda pair: F.shiftright(pair, 32))
        return F.concat(high_lanes, F.transform(pairs, lambda pair: pair % _MODULUS))

    pairs_per_word = _WORD_DIGITS // 2
    words = F.array(
        *[
            F.slice(sums["pairs"], start, pairs_per_word)
            for start in range(1, NUM_LANES // 2, pairs_per_word)
        ]
    )
    digit_sums = F.flatten(F.transform(words, unpack_word))
    return F.transform(
        digit_sums, lambda total: _wrap_int32(2 * total - 15 * sums["paragraphs"])
    )


def fingerprint(text: ColumnOrName) -> Column:
    """Compute the fingerprint of a full text of any length, as an array of 128 ints.

    Paragraphs are the non-empty, newline-delimited segments, and duplicates are counted each time. Null or
    empty text produces an all-zero fingerprint. The result depends only on the text, so identical texts
    have identical fingerprints regardless of other columns.
    """
    paragraphs = F.array_remove(
        F.split(F.coalesce(as_column(text), F.lit("")), "\n"), ""
    )
    hashed = F.transform(
        F.transform(paragraphs, lambda paragraph: F.sha2(paragraph, 512)), _lane_pairs
    )
    zero = F.lit(0).cast("long")
    initial_state = F.struct(
        F.array_repeat(zero, NUM_LANES // 2).alias("pairs"), zero.alias("paragraphs")
    )
    return F.aggregate(hashed, initial_state, _add_paragraph, _centred_lanes)


def _update_fingerprint(
    current: ColumnOrName,
    paragraphs: ColumnOrName,
    op: Callable[[Column, Column], Column],
) -> Column:
    return F.zip_with(
        current,
        fingerprint(paragraphs),
        lambda lane, delta: _wrap_int32(op(lane.cast("long"), delta)),
    )


def insert_paragraphs(current: ColumnOrName, paragraphs: ColumnOrName) -> Column:
    """Update the ``current`` fingerprint for the insertion of ``paragraphs`` (a text column) at any position."""
    return _update_fingerprint(current, paragraphs, lambda lane, delta: lane + delta)


def delete_paragraphs(current: ColumnOrName, paragraphs: ColumnOrName) -> Column:
    """Update the ``current`` fingerprint for the deletion of ``paragraphs`` (a text column)."""
    return _update_fingerprint(current, paragraphs, lambda lane, delta: lane - delta)


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the cosine similarity of two texts' paragraph counts from their fingerprints.

    The result is between 0 and 1, with an error of about 0.09. Identical fingerprints return 1.
    """
    left, right = as_column(left), as_column(right)

    def dot(u: Column, v: Column) -> Column:
        products = F.zip_with(u, v, lambda a, b: a.cast("double") * b)
        return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)

    cosine = F.try_divide(dot(left, right), F.sqrt(dot(left, left) * dot(right, right)))
    return F.when(left == right, 1.0).otherwise(
        F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0))
    )


def to_hex(lanes: ColumnOrName) -> Column:
    """Encode a fingerprint as a lowercase hex string with eight digits per lane."""
    return F.lower(
        F.array_join(
            F.transform(
                lanes, lambda lane: F.right(F.hex(lane + 2 * _MODULUS), F.lit(8))
            ),
            "",
        )
    )


def aggregate_fingerprints(
    df: DataFrame, group_cols: Sequence[str], fingerprint_col: str
) -> DataFrame:
    """Combine the fingerprints in each group into one, for use as a checksum when comparing copies of a dataset.

    Lanes are partially aggregated before the shuffle, so groups can be any size. Null fingerprints count as empty.
    """
    totals = [
        F.coalesce(F.sum(F.col(fingerprint_col)[i].cast("decimal(10)")), F.lit(0))
        for i in range(NUM_LANES)
    ]
    return df.groupBy(*group_cols).agg(
        F.transform(F.array(*totals), _wrap_int32).alias(fingerprint_col)
    )
