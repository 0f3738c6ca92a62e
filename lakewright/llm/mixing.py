"""Mix sources to target weights with Efraimidis-Spirakis weighted sampling.

Each source is first repeated for as many full epochs as fit in its target size. The remainder is sampled
without replacement: each document gets an exponentially distributed key divided by its quality, and
documents are selected in ascending key order until their cumulative size is closest to the remainder.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.columns import ColumnOrName, as_column
from lakewright.llm.ordering import (
    with_row_index,
    temp_column_names,
    with_exclusive_running_sum,
)
from lakewright.operators.joins import join_on
from lakewright.runtime.scratch import materialize

_MIN_QUALITY = 1e-9


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a corpus mix.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence assigned
    round-robin to the sources in code point order, nulls last. The total budget, ``share`` times the corpus
    size, is allocated by weight. Each source is capped at ``max_epochs`` times its own size, and any excess
    is redistributed to the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0


def word_count(text: ColumnOrName) -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def prose_quality(text: ColumnOrName) -> Column:
    """Return a quality score of at most 1, or null for empty text.

    The score halves for every 10% of the text that consists of ASCII digits and punctuation.
    """
    return F.pow(
        0.5,
        10 * F.try_divide(F.regexp_count(text, F.lit("[!-@]")), F.octet_length(text)),
    )


def _sampling_key(quality: ColumnOrName, seed: int) -> Column:
    """Build the sampling key, with ``doc_id`` as tiebreaker. Hashing keeps it deterministic across retries and runs."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
    ) / 2.0**52
    weight = F.greatest(
        F.nanvl(as_column(quality).cast("double"), F.lit(0.0)), F.lit(_MIN_QUALITY)
    )
    return F.struct(
        (-F.log(uniform) / weight).alias("draw"), F.col("doc_id").alias("id")
    )


def _assign_source_weights(
    sources_df: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources_df.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    weight = F.lit([float(weight) for weight in weights])[
        (F.col("place") % len(weights)).cast("int")
    ]
    return (
        with_row_index(sources_df, [F.asc_nulls_last("source")], "place")
        .withColumn("weight", weight)
        .drop("place")
    )


def _compute_source_targets(sized_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size, target size and number of full epochs.

    Uses water-filling: the size per unit of weight is increased until no more sources reach their cap.
    """
    source_sizes_df = materialize(
        sized_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources_df = _assign_source_weights(source_sizes_df, config.weights)
    max_size = F.col("source_size") * float(config.max_epochs)
    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale >= max_size
        remaining_budget = F.sum(
            F.col("source_size") * float(config.share)
            - F.when(is_capped, max_size).otherwise(0)
        )
        next_scale = sources_df.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            break
        scale = next_scale
    target = F.least(max_size, F.col("weight") * scale)
    epochs = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0))
    return sources_df.select(
        "source", "source_size", target.alias("target"), epochs.alias("epochs")
    )


def _compute_sizes_and_keys(
    docs: DataFrame, config: MixConfig, size: ColumnOrName, quality: ColumnOrName
) -> DataFrame:
    size = F.greatest(as_column(size).cast("long"), F.lit(0))
    return materialize(
        docs.select(
            "doc_id",
            "source",
            size.alias("size"),
            _sampling_key(quality, config.seed).alias("key"),
        )
    )


def _compute_quotas(sized_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return the source targets with ``last_key``, the largest key sampled in the fractional epoch (null if none)."""
    targets_df = _compute_source_targets(sized_df, config)
    cumulative_df = join_on(
        with_exclusive_running_sum(sized_df, "source", ["key"], "size", "before"),
        targets_df,
        ["source"],
    )
    remaining_size = F.col("target") - F.col("epochs") * F.col("source_size")
    sampled_df = cumulative_df.filter(
        F.col("before") + F.col("size") / 2 < remaining_size
    )
    last_keys_df = sampled_df.groupBy("source").agg(F.max("key").alias("last_key"))
    return materialize(join_on(targets_df, last_keys_df, ["source"], "left"))


def _copies(key: Column, epochs: Column, last_key: Column) -> Column:
    return epochs + F.when(key <= last_key, 1).otherwise(0)


def plan_mix(
    docs: DataFrame, config: MixConfig, size: ColumnOrName, quality: ColumnOrName
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns one row per input row with ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``,
    ``source`` and ``copies``. Each source's sampled size is within half a document of its target.

    A null source forms its own group, a null size counts as 0, and a source of size 0 contributes nothing.
    Documents without a positive quality are sampled last. Ties on the key are broken by ID; duplicate rows
    tie on both, so each is counted and they are sampled together. Extra columns are ignored, and empty
    input gives empty output. Sorting and summing are range-partitioned to scale to sources of any size,
    and the text is never shuffled.
    """
    sized_df = _compute_sizes_and_keys(docs, config, size, quality)
    copies = _copies(F.col("key"), F.col("epochs"), F.col("last_key"))
    plan_df = join_on(
        sized_df, _compute_quotas(sized_df, config), ["source"]
    ).withColumn("copies", copies)
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def mix_documents(
    docs: DataFrame, config: MixConfig, size: ColumnOrName, quality: ColumnOrName
) -> DataFrame:
    """Return the mixed corpus, repeating each row of ``docs`` as ``plan_mix`` specifies and keeping all columns.

    The documents are joined only to a quota table with one row per source, which determines their copy counts.
    """
    source_col, epochs_col, last_key_col, copy_col = temp_column_names(
        docs, "source", "epochs", "last_key", "copy"
    )
    quotas_df = _compute_quotas(
        _compute_sizes_and_keys(docs, config, size, quality), config
    ).select("source", "epochs", "last_key")
    joined_df = docs.join(
        quotas_df.toDF(source_col, epochs_col, last_key_col),
        F.col("source").eqNullSafe(F.col(source_col)),
    )
    copies = _copies(
        _sampling_key(quality, config.seed), F.col(epochs_col), F.col(last_key_col)
    )
    exploded_df = joined_df.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), copies.cast("int")))
    )
    return exploded_df.drop(source_col, epochs_col, last_key_col, copy_col)
