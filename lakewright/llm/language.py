"""Language identification with one unigram model per language over a fixed, public vocabulary of byte pieces.

Each model assigns a probability to every piece. The likelihood of a text is the product of its piece
probabilities, summed over all segmentations, which the forward algorithm computes exactly. Pieces never
cross word boundaries, so the likelihood factorizes over words, and each distinct word in a batch is
scored only once. The probabilities are fitted by expectation maximisation (EM).

A long text in an unseen language can still get a high posterior when only the trained languages are compared.
The predicted language must therefore also outscore a uniform baseline in which all pieces are equally likely.
"""

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewright.functions.columns import ColumnOrName
from lakewright.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    pretokenize,
    text_chunk_slices,
    sanitize_text,
)
from lakewright.llm.ordering import temp_column_names
from lakewright.runtime.scratch import materialize
from lakewright.runtime.small_tables import collect_settings

UNDETERMINED = "und"

_CHUNK_BYTES = 9_000_000
_LATTICE_CELLS = 600_000
_PSEUDO_COUNT = 0.01
_DOCUMENTS_PER_BUCKET = 20
# The uniform baseline's total mass is below 1, so it never outscores a model left near-uniform by sparse training data.
_UNIFORM_MASS = 0.5
_UNIFORM_PRIOR = 1e-3

# One entry per depth: the transition keys (parent * 256 + byte), and the id of the piece ending at each, or -1.
Trie = list[tuple[np.ndarray, np.ndarray]]


def read_pieces(path: Path | str) -> list[bytes]:
    """Read the vocabulary from a rank file, which has a base64-encoded piece and its rank on each line."""
    return [
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
        if line
    ]


def build_trie(pieces: Sequence[bytes]) -> Trie:
    if len({piece for piece in pieces if len(piece) == 1}) < 256:
        raise ValueError(
            "The vocabulary must hold every single byte, so that any text can be cut into pieces"
        )
    piece_ids = {piece: index for index, piece in enumerate(pieces)}
    trie, parents = [], {b"": 0}
    while pieces := [piece for piece in pieces if len(piece) > len(trie)]:
        nodes = sorted({piece[: len(trie) + 1] for piece in pieces})
        transitions = [parents[node[:-1]] * 256 + node[-1] for node in nodes]
        trie.append(
            (
                np.array(transitions, np.int32),
                np.array([piece_ids.get(node, -1) for node in nodes], np.int32),
            )
        )
        parents = {node: index for index, node in enumerate(nodes)}
    return trie


class Lattice:
    """Segmentation lattice for a batch of words. Each occurrence of a piece is an arc between two byte boundaries."""

    def __init__(self, words: pa.Array, trie: Trie):
        data, offsets = to_byte_buffer(words)
        lengths = np.diff(offsets)
        self.firsts = offsets[:-1] + np.arange(len(words))
        self.lasts = self.firsts + lengths
        self.owners = np.repeat(np.arange(len(words)), lengths + 1)
        depths = np.arange(len(self.owners)) - self.firsts[self.owners]
        next_bytes = np.insert(
            data.astype(np.int32), offsets[1:], np.iinfo(np.int32).min
        )

        self._arcs = []
        starts = np.argsort(
            depths.astype(np.min_scalar_type(lengths.max())), kind="stable"
        )
        nodes = np.zeros(len(starts), np.int32)
        for step, (transitions, pieces) in enumerate(trie):
            nodes = (
                pc.index_in(
                    nodes * 256 + next_bytes[starts + step], pa.array(transitions)
                )
                .fill_null(-1)
                .to_numpy()
            )
            active = np.flatnonzero(nodes >= 0)
            if not len(active):
                break
            starts, nodes = starts[active], nodes[active]
            terminal = np.flatnonzero(pieces[nodes] >= 0)
            depth_offsets = lengths_to_offsets(
                np.bincount(depths[starts[terminal]], minlength=lengths.max())
            )
            self._arcs.append(
                (starts[terminal], pieces[nodes[terminal]], depth_offsets)
            )

    def _steps(
        self, direction: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of arc starts, ends and piece ids, ordered by byte offset within the word.

        No two arcs in a batch share a boundary.
        """
        has_arcs = np.column_stack(
            [np.diff(depth_offsets) > 0 for _, _, depth_offsets in self._arcs]
        )
        for depth, step in np.argwhere(has_arcs)[::direction]:
            starts, pieces, depth_offsets = self._arcs[step]
            arc_slice = slice(depth_offsets[depth], depth_offsets[depth + 1])
            yield starts[arc_slice], starts[arc_slice] + (step + 1), pieces[arc_slice]

    def sums(self, log_probs: np.ndarray, direction: int = 1) -> np.ndarray:
        """Return forward log-probabilities per boundary and language, or backward ones if ``direction`` is -1."""
        totals = np.full((len(self.owners), log_probs.shape[1]), -np.inf)
        totals[self.firsts if direction > 0 else self.lasts] = 0
        for starts, ends, pieces in self._steps(direction):
            src, dst = (starts, ends)[::direction]
            incoming = totals.take(src, 0) + log_probs.take(pieces, 0)
            current = totals.take(dst, 0)
            totals[dst] = np.maximum(incoming, current) + np.log1p(
                np.exp(-np.abs(incoming - current).clip(max=700))
            )
        return totals

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute the expected count of each piece under one language model using the forward-backward algorithm."""
        forward, backward = (
            self.sums(log_probs[:, None], direction)[:, 0] for direction in (1, -1)
        )
        backward += (np.log(word_counts) - forward[self.lasts])[self.owners]
        return sum(
            np.bincount(
                pieces,
                np.exp(forward[starts] + log_probs[pieces] + backward[starts + length]),
                len(log_probs),
            )
            for length, (starts, pieces, _) in enumerate(self._arcs, 1)
        )


def log_likelihoods(texts: pa.Array, trie: Trie, log_probs: np.ndarray) -> np.ndarray:
    """Return the natural log-likelihood of each lowercased text (rows) under each language model (columns)."""
    words = pretokenize(pc.utf8_lower(texts))
    word_scores = np.empty((log_probs.shape[1], len(words.distinct)))
    for word_chunk in text_chunk_slices(
        words.distinct, _LATTICE_CELLS // log_probs.shape[1]
    ):
        lattice = Lattice(words.distinct[word_chunk], trie)
        word_scores[:, word_chunk] = lattice.sums(log_probs)[lattice.lasts].T
    text_idx = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    return np.column_stack(
        [
            np.bincount(text_idx, lang_scores[words.codes], len(texts))
            for lang_scores in word_scores
        ]
    )


def _confidence(log_joint: np.ndarray, log_uniform: np.ndarray) -> np.ndarray:
    """Return the lower of the top language's posteriors against the other languages and the uniform baseline."""
    best = log_joint.max(axis=1)
    return np.minimum(
        1 / np.exp(log_joint - best[:, None]).sum(axis=1),
        np.exp(best - np.logaddexp(best, log_uniform)),
    )


@dataclass(frozen=True)
class LanguageModels:
    """Fitted unigram models. ``log_probs`` has shape (pieces, languages), independent of corpus size."""

    languages: list[str]
    log_priors: np.ndarray
    trie: Trie
    log_probs: np.ndarray

    def identify(self, text: ColumnOrName) -> Column:
        """Return a struct of the most probable language, ``lang``, and its posterior probability, ``score``.

        The prediction uses the full text and no other input. Returns ``und`` with score 0 if the text is null
        or has no letters, or if no languages were trained. Ties are broken alphabetically by language.
        Text that resembles no trained language is assigned the closest one, with a score near 0.
        """
        uniform = np.full(
            len(self.log_probs), np.log(_UNIFORM_MASS / len(self.log_probs))
        )
        shared = SparkSession.active().sparkContext.broadcast(
            (self.trie, np.column_stack([self.log_probs, uniform]))
        )
        labels = [*self.languages, UNDETERMINED]
        log_priors = np.append(self.log_priors, np.log(_UNIFORM_PRIOR))
        n_languages = len(self.languages)

        @F.arrow_udf("struct<lang: string, score: double>")
        def identify_language(texts: pa.Array) -> pa.Array:
            label_idx = np.full(len(texts), n_languages)
            scores = np.zeros(len(texts))
            for chunk in text_chunk_slices(texts, _CHUNK_BYTES) if n_languages else ():
                log_joint = log_likelihoods(texts[chunk], *shared.value) + log_priors
                has_letter = pc.match_substring_regex(texts[chunk], r"\pL").to_numpy(
                    zero_copy_only=False
                )
                label_idx[chunk] = np.where(
                    has_letter, log_joint[:, :n_languages].argmax(axis=1), n_languages
                )
                scores[chunk] = has_letter * _confidence(
                    log_joint[:, :n_languages], log_joint[:, n_languages]
                )
            return pa.StructArray.from_arrays(
                [pa.array(labels).take(label_idx), pa.array(scores)], ["lang", "score"]
            )

        return identify_language(sanitize_text(text))


def _expected_counts(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    trie, log_probs = shared.value
    counts = np.zeros(log_probs.shape)
    for batch in batches:
        for language in pc.unique(batch["language"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for chunk in text_chunk_slices(texts, _CHUNK_BYTES):
                words = pretokenize(pc.utf8_lower(texts[chunk]))
                word_counts = np.bincount(words.codes)
                lang_log_probs = log_probs[:, language].copy()
                for word_chunk in text_chunk_slices(words.distinct, _LATTICE_CELLS):
                    counts[:, language] += Lattice(
                        words.distinct[word_chunk], trie
                    ).expected_counts(lang_log_probs, word_counts[word_chunk])
    nonzero_idx = np.flatnonzero(counts)
    yield pa.record_batch({"cell": nonzero_idx, "count": counts.flat[nonzero_idx]})


def _sample_per_language(
    labelled: DataFrame, doc_counts: dict[str, int], max_docs: int
) -> DataFrame:
    """Sample up to ``max_docs`` texts per language by hashing ``doc_id``.

    Rows are downsampled before the shuffle and the limit is enforced per hash bucket, which avoids sending
    an entire language to one task.
    """
    language = (F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1).cast(
        "int"
    )
    hashed = labelled.select(
        language.alias("language"), F.xxhash64("doc_id").alias("draw"), "text"
    )
    sampled = hashed.filter(
        F.pmod("draw", F.lit(list(doc_counts.values()))[F.col("language")]) < max_docs
    )
    n_buckets = max(max_docs // _DOCUMENTS_PER_BUCKET, 1)
    window = Window.partitionBy(
        "language", F.pmod(F.hash("draw"), F.lit(n_buckets))
    ).orderBy("draw", "text")
    capped = sampled.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= max_docs // n_buckets
    )
    return materialize(capped.select("language", sanitize_text("text").alias("text")))


def fit_language_models(
    docs: DataFrame,
    pieces: Sequence[bytes],
    documents_per_language: int = 1000,
    iterations: int = 3,
) -> LanguageModels:
    """Fit the models on ``text`` and ``lang``, using at most ``documents_per_language`` documents per language.

    ``doc_id`` is used only for sampling; priors are computed from all labelled rows. Rows with a null ``lang``
    are skipped, null and empty texts contribute no piece counts, rows are not deduplicated, and other columns
    are ignored. If there are no labelled rows, the result contains no languages.
    """
    labelled = docs.filter(F.col("lang").isNotNull())
    doc_counts = dict(
        sorted(collect_settings(labelled.groupBy("lang").count(), "languages"))
    )
    trie = build_trie(pieces)
    log_probs = np.full((len(pieces), len(doc_counts)), -np.log(len(pieces)))
    if not doc_counts:
        return LanguageModels([], np.empty(0), trie, log_probs)

    sample = _sample_per_language(labelled, doc_counts, documents_per_language)
    for _ in range(iterations):
        shared = docs.sparkSession.sparkContext.broadcast((trie, log_probs))
        partials = sample.mapInArrow(
            partial(_expected_counts, shared=shared), "cell long, count double"
        )
        expected = partials.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        shared.unpersist()
        counts = np.full(log_probs.shape, _PSEUDO_COUNT)
        counts.flat[expected["cell"].to_numpy()] += expected["count"].to_numpy()
        log_probs = np.log(counts / counts.sum(axis=0))
    priors = np.array(list(doc_counts.values())) / sum(doc_counts.values())
    return LanguageModels(list(doc_counts), np.log(priors), trie, log_probs)


def filter_by_language(
    docs: DataFrame,
    models: LanguageModels,
    min_score: float = 0.65,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, identified as one of ``languages`` (default: all trained) with ``min_score`` or more."""
    [prediction_col] = temp_column_names(docs, "found")
    is_allowed = F.col(prediction_col)["lang"].isin(
        list(models.languages if languages is None else languages)
    )
    is_confident = F.col(prediction_col)["score"] >= min_score
    return (
        docs.withColumn(prediction_col, models.identify("text"))
        .filter(is_allowed & is_confident)
        .drop(prediction_col)
    )
