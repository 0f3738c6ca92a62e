"""Score whole documents with a GRU language model trained on the corpus itself.

Tokens are words split on ASCII whitespace, with A to Z lowercased, plus one end-of-sequence (EOS) token. The network
predicts the most frequent ("named") words individually and rare words by hash bucket; a rare word gets a share of its
bucket's probability proportional to its smoothed count. Unseen words are a single outcome in the first bucket.
The model is thus a distribution over the same outcomes as the unigram baseline, which it equals before training.

The full word counts stay in a DataFrame. Only a bounded number of short, frequent words is broadcast, which
keeps hot keys out of the join; the remaining words are joined to the counts.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    text_chunk_slices,
    sanitize_text,
)
from lakewright.llm.recurrent import EOS_ID, Network, frequency_class_bounds
from lakewright.runtime.scratch import materialize

_FIRST_RARE_ID = EOS_ID + 1
_SMOOTHING = 0.5
_MAX_BROADCAST_WORD_LENGTH = 64
_CHUNK_BYTES = 12_000_000
# Each training document is used in exactly one round. The short early rounds give all shards a common warm start.
_ROUND_PERCENTILES = (0, 4, 20, 100)


@dataclass(frozen=True)
class ModelSpec:
    """Model and training settings.

    ``named_words``, ``rare_classes`` and ``width`` size the network; a task trains on about ``shard_tokens`` tokens.
    ``broadcast_words``, at least ``named_words``, only controls which counts are joined and does not affect scores.
    """

    named_words: int = 2048
    width: int = 16
    shard_tokens: int = 2_000_000
    broadcast_words: int = 200_000
    rare_classes: int = 1024


@dataclass(frozen=True)
class _Lexicon:
    """Total and distinct training token counts, plus the frequent tokens: EOS first, then by descending count."""

    tokens: int
    distinct: int
    words: pa.Array
    counts: np.ndarray

    @property
    def mass(self) -> float:
        return self.tokens + _SMOOTHING * (self.distinct + 1)


@dataclass(frozen=True)
class _Vocabulary:
    """The network's tokens in id order: EOS, the first hash bucket, the named words, and the other non-empty buckets.

    ``frequencies`` holds their smoothed counts, and ``class_ids`` maps each hash bucket to its token id.
    """

    named_words: int
    class_ids: np.ndarray
    frequencies: np.ndarray

    def rare_ids(self, words: pa.Array) -> np.ndarray:
        encoded = words.dictionary_encode()
        hashes = np.fromiter(
            map(zlib.crc32, encoded.dictionary.cast(pa.binary()).to_numpy(False)),
            np.int64,
        )
        return self.class_ids[hashes % len(self.class_ids)][encoded.indices.to_numpy()]


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into tokens. Appending a space produces a trailing empty string, which represents EOS."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunk_slices(batch["text"], _CHUNK_BYTES):
            token_counts = _tokenize(batch["text"][chunk]).flatten().value_counts()
            yield pa.record_batch(token_counts.flatten(), names=["word", "count"])


def _build_lexicon(counts: DataFrame, max_words: int) -> _Lexicon:
    """Build the lexicon, collecting only a histogram of the counts and up to ``max_words`` words to the driver.

    The histogram has fewer than ``sqrt(2 * n_tokens)`` rows.
    """
    histogram = sorted(
        counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    )
    cum_words = np.cumsum([n_words for _, n_words in histogram])
    min_count = (
        histogram[min(np.searchsorted(cum_words, max_words + 1), len(histogram) - 1)][0]
        if histogram
        else 0
    )
    is_word = F.col("word") != ""
    is_frequent = (F.col("count") >= min_count) & (
        F.octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH
    )
    frequent = counts.filter(is_frequent | ~is_word).orderBy(
        is_word, F.desc("count"), "word"
    )
    top = (
        frequent.limit(max_words + 1).toArrow()
        if histogram
        else pa.table({"word": [""], "count": [0]})
    )
    n_tokens = sum(count * n_words for count, n_words in histogram)
    n_distinct = sum(n_words for _, n_words in histogram)
    return _Lexicon(
        n_tokens,
        n_distinct,
        top["word"].combine_chunks().cast(pa.string()),
        top["count"].to_numpy(),
    )


def _build_vocabulary(
    counts: DataFrame, lexicon: _Lexicon, spec: ModelSpec
) -> _Vocabulary:
    """Build the vocabulary, collecting only one sum per hash bucket and then subtracting the named words' counts."""
    bucket_sums = counts.groupBy(F.crc32("word") % spec.rare_classes).agg(
        F.sum(F.col("count") + _SMOOTHING)
    )
    masses = np.zeros(spec.rare_classes)
    named_masses = lexicon.counts[: spec.named_words + 1] + _SMOOTHING
    for bucket, mass in bucket_sums.collect():
        masses[bucket] = mass
    # Without any training text, EOS is in the lexicon but was never counted.
    for word, mass in zip(
        lexicon.words.cast(pa.binary()), named_masses[: lexicon.distinct]
    ):
        masses[zlib.crc32(word.as_py()) % spec.rare_classes] -= mass
    non_empty = (
        1 + np.argsort(-masses[1:], kind="stable")[: np.count_nonzero(masses[1:])]
    )
    class_ids = np.full(spec.rare_classes, _FIRST_RARE_ID, np.uint16)
    class_ids[non_empty] = len(named_masses) + 1 + np.arange(len(non_empty))
    frequencies = np.append(
        np.insert(named_masses, _FIRST_RARE_ID, masses[0] + _SMOOTHING),
        masses[non_empty],
    )
    return _Vocabulary(len(named_masses) - 1, class_ids, frequencies)


def _encode_documents(
    batches: Iterator[pa.RecordBatch], frequent: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Encode each document as token ids, partial sums over its frequent tokens, and the infrequent words to join."""
    words, counts, rare_ids, vocabulary = frequent.value
    ranks = np.arange(len(words) + 1)
    is_named = ranks <= vocabulary.named_words
    network_ids = np.where(
        is_named, ranks + (ranks > EOS_ID), np.append(rare_ids, _FIRST_RARE_ID)
    ).astype(np.uint16)
    log_counts = np.append(np.log10(counts + _SMOOTHING), 0)
    terms = {
        "n_known": np.append(counts > 0, 0),
        "named_logs": log_counts * is_named,
        "rare_logs": log_counts * ~is_named,
    }
    for batch in batches:
        for chunk in text_chunk_slices(batch["text"], _CHUNK_BYTES):
            tokens = _tokenize(batch["text"][chunk])
            offsets = tokens.offsets.to_numpy().astype(np.int64)
            word_indices = (
                pc.index_in(tokens.values, words).fill_null(len(words)).to_numpy()
            )
            ids = network_ids[word_indices]
            unmatched = np.flatnonzero(word_indices == len(words))
            infrequent = pa.ListArray.from_arrays(
                np.searchsorted(unmatched, offsets), tokens.values.take(unmatched)
            )
            ids[unmatched] = vocabulary.rare_ids(infrequent.values)
            positions = unmatched - np.repeat(offsets[:-1], np.diff(infrequent.offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk],
                    "trains": batch["trains"][chunk],
                    "n_tokens": np.diff(offsets),
                    **{
                        name: np.add.reduceat(term[word_indices], offsets[:-1])
                        for name, term in terms.items()
                    },
                    "ids": to_binary_array(ids, offsets),
                    "others": pc.binary_join(infrequent, " "),
                    "places": pa.ListArray.from_arrays(
                        infrequent.offsets, positions.astype(np.int32)
                    ),
                }
            )


_ENCODED_SCHEMA = """doc_id long, trains boolean, n_tokens long, n_known long,
    named_logs double, rare_logs double, ids binary, others string, places array<int>"""


def _train_shard(shard: pa.Table, initial_model: Broadcast) -> pa.Table:
    """Train for one pass over a shard and return the weights scaled by its token count, for weighted averaging."""
    bounds, width, weights = initial_model.value
    data, _ = to_byte_buffer(
        shard.sort_by([("draw", "ascending"), ("ids", "ascending")])[
            "ids"
        ].combine_chunks()
    )
    network = Network(bounds, width, weights.copy())
    tokens = data.view(np.uint16)
    network.train(tokens)
    return pa.table(
        {
            "place": np.arange(len(weights)),
            "weighted": network.weights.astype(float) * len(tokens),
        }
    )


def _train(encoded: DataFrame, network: Network, shard_tokens: int) -> None:
    """Train ``network`` in place for one epoch. Each round trains its shards independently and averages their weights.

    Documents are sharded by a hash of ``doc_id``, so the model does not depend on how the input is partitioned.
    """
    train_docs = encoded.filter("trains").select(
        F.xxhash64("doc_id").alias("draw"), "n_tokens", "ids"
    )
    percentile = F.pmod("draw", F.lit(100))
    token_counts = dict(train_docs.groupBy(percentile).sum("n_tokens").collect())
    for low, high in pairwise(_ROUND_PERCENTILES):
        if n_tokens := sum(token_counts.get(bucket, 0) for bucket in range(low, high)):
            initial_model = encoded.sparkSession.sparkContext.broadcast(
                (network.bounds, network.width, network.weights)
            )
            n_shards = math.ceil(n_tokens / shard_tokens)
            shard_weights = (
                train_docs.filter(percentile.between(low, high - 1))
                .select(
                    F.pmod(F.hash("draw"), F.lit(n_shards)).alias("shard"),
                    "draw",
                    "ids",
                )
                .repartitionById(n_shards, "shard")
                .groupBy("shard")
                .applyInArrow(
                    lambda shard: _train_shard(shard, initial_model),
                    "place long, weighted double",
                )
            )
            weight_sums = (
                shard_weights.groupBy("place")
                .agg(F.sum("weighted").alias("weighted"))
                .toArrow()
            )
            network.weights[weight_sums["place"].to_numpy()] = (
                weight_sums["weighted"].to_numpy() / n_tokens
            )
            initial_model.unpersist()


def _network_score(
    encoded: DataFrame, network: Network, vocabulary: _Vocabulary
) -> Column:
    """Return the log10 probability of ``ids``, minus the log10 count of each rare word's hash bucket.

    Tokens at the ``unseen`` positions are first remapped to the bucket for unseen words.
    """
    trained_model = encoded.sparkSession.sparkContext.broadcast(
        (network.bounds, network.width, network.weights)
    )
    bucket_log_counts = np.zeros_like(vocabulary.frequencies)
    bucket_log_counts[vocabulary.class_ids] = np.log10(
        vocabulary.frequencies[vocabulary.class_ids]
    )

    @F.arrow_udf("double")
    def score_tokens(ids: pa.Array, unseen: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(ids)
        tokens, offsets = data.view(np.uint16).copy(), offsets // 2
        doc_starts = np.repeat(
            offsets[:-1], unseen.value_lengths().fill_null(0).to_numpy()
        )
        tokens[doc_starts + unseen.flatten().to_numpy()] = _FIRST_RARE_ID
        log_probs = Network(*trained_model.value).log_likelihoods(
            tokens, offsets
        ) / np.log(10)
        return pa.array(
            log_probs
            - [
                bucket_log_counts[tokens[start:stop]].sum()
                for start, stop in pairwise(offsets)
            ]
        )

    return score_tokens("ids", "unseen")


def _aggregate_infrequent_words(encoded: DataFrame, counts: DataFrame) -> DataFrame:
    """Aggregate each row's infrequent words into a known-word count, a sum of log counts and the unseen positions.

    Adaptive query execution handles join skew from words that are frequent only outside the training set.
    """
    word_positions = F.arrays_zip(
        F.split("others", " ").alias("word"), F.col("places").alias("place")
    )
    words = encoded.filter(F.col("others") != "").select(
        "row", F.inline(word_positions)
    )
    log_count = F.log10(F.coalesce("count", F.lit(0)) + _SMOOTHING)
    joined = words.join(counts.hint("shuffle_hash"), "word", "left")
    return joined.groupBy("row").agg(
        F.count("count").alias("joined_known"),
        F.sum(log_count).alias("joined_logs"),
        F.collect_list(F.when(F.isnull("count"), F.col("place"))).alias("unseen"),
    )


def score_documents(
    docs: DataFrame, trains: Column, spec: ModelSpec = ModelSpec()
) -> DataFrame:
    """Train on all rows where ``trains`` is true, then score the full text of every row.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    and two log10 probabilities of the text: the unigram ``base_score`` and the model's ``score``. The hidden
    state is carried through a document of any length. A null, empty or blank text is a single EOS token.
    Rows where ``trains`` is null are held out. Rows with duplicate or null ids are counted and scored
    individually, other columns are ignored, and empty input gives empty output. With no training data,
    the model assigns each token probability 0.5.
    """
    if not spec.named_words <= min(
        spec.broadcast_words, np.iinfo(np.uint16).max - spec.rare_classes
    ):
        raise ValueError(
            "The named words must be among the broadcast words and, with the classes, have 16-bit ids"
        )
    if spec.rare_classes < 1:
        raise ValueError("The rare words need at least one class")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(trains, F.lit(False)).alias("trains"),
        sanitize_text("text").alias("text"),
    )
    partial_counts = (
        texts.filter("trains")
        .select("text")
        .mapInArrow(_count_tokens, "word string, count long")
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    lexicon = _build_lexicon(counts, spec.broadcast_words)

    vocabulary = _build_vocabulary(counts, lexicon, spec)
    lookup = (
        lexicon.words,
        lexicon.counts,
        vocabulary.rare_ids(lexicon.words),
        vocabulary,
    )
    encoded = texts.mapInArrow(
        partial(
            _encode_documents, frequent=docs.sparkSession.sparkContext.broadcast(lookup)
        ),
        _ENCODED_SCHEMA,
    )
    encoded = materialize(encoded.withColumn("row", F.monotonically_increasing_id()))

    frequencies = vocabulary.frequencies
    network = Network.untrained(
        frequencies,
        frequency_class_bounds(frequencies, singles=_FIRST_RARE_ID + 1),
        spec.width,
    )
    _train(encoded, network, spec.shard_tokens)

    rare_log_sum = F.col("rare_logs") + F.coalesce("joined_logs", F.lit(0.0))
    return encoded.join(
        _aggregate_infrequent_words(encoded, counts), "row", "left"
    ).select(
        "doc_id",
        (~F.col("trains")).alias("held_out"),
        "n_tokens",
        (F.col("n_known") + F.coalesce("joined_known", F.lit(0))).alias("n_known"),
        F.lit(lexicon.tokens).cast("long").alias("train_tokens"),
        (
            F.col("named_logs")
            + rare_log_sum
            - F.col("n_tokens") * math.log10(lexicon.mass)
        ).alias("base_score"),
        (_network_score(encoded, network, vocabulary) + rare_log_sum).alias("score"),
    )
