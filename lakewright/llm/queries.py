"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.llm import (
    embeddings,
    language,
    mixing,
    packing,
    pages,
    scoring,
    sharding,
    simhash,
    tokens,
)

SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 1
MIX_CONFIG = mixing.MixConfig(weights=(5, 2, 1), share=1.0, max_epochs=3)
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2


def read_corpus(
    spark: SparkSession, sf_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in ``fold``, assigned deterministically by the CRC-32 of its ID. Null IDs match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def train_language_models(docs: DataFrame) -> language.LanguageModels:
    """Train language identification models on the labelled documents, holding out a quarter of them."""
    vocabulary = language.read_pieces(
        tokens.resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken")
    )
    return language.fit_language_models(
        docs.filter(~in_fold(2, 4)), vocabulary, documents_per_language=1000
    )


def _tokenize_corpus(docs: DataFrame) -> DataFrame:
    return tokens.tokenize_documents(
        docs,
        tokens.resolve_vocabulary_path("byte_bpe_50k.json"),
        SEQUENCE_TOKENS,
        EOS_TOKEN_ID,
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Return ``build_packing_layout`` rows with each chunk's ``ids``, for ``packing.build_sequences`` to concatenate and pad."""
    packed_df = packing.pack(_tokenize_corpus(docs), SEQUENCE_TOKENS)
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token IDs."""
    chunks_df = _tokenize_corpus(docs)
    checksums_df = chunks_df.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack(checksums_df, SEQUENCE_TOKENS)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, returning one row per chunk."""
    return build_packing_layout(read_corpus(spark, sf_dir))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted language, its probability and whether the document was held out of training."""
    docs = read_corpus(spark, sf_dir)
    predictions_df = docs.select(
        "doc_id", train_language_models(docs).identify("text").alias("found")
    )
    held_out = in_fold(2, 4).alias("held_out")
    return predictions_df.select(
        "doc_id", held_out, F.col("found.lang").alias("lang_pred"), "found.score"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count each document contributes to a corpus-sized mix, with round-robin source weights 5, 2, 1."""
    return mixing.plan_mix(
        read_corpus(spark, sf_dir),
        MIX_CONFIG,
        mixing.word_count("text"),
        mixing.prose_quality("text"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the article from each web page as plain text."""
    extracted_df = read_corpus(spark, sf_dir, "pages").select(
        "page_id", "url", pages.extract_main_text("html").alias("text")
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to eight shards with equal row counts, clustered by language, source and size.

    Identical texts with the same language and source are adjacent.
    """
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text).cast("long") + 1).alias("size")
    checksum = F.crc32(text).alias("text_crc32")
    metadata_df = read_corpus(spark, sf_dir).select(
        "doc_id", "lang", "source", size, checksum
    )
    sharded_df = sharding.assign_shards(
        metadata_df,
        ["lang", "source", "size"],
        shards=8,
        tiebreak=["text_crc32", "doc_id"],
    )
    balance_strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_strategy,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's links and near-duplicate group (cosine similarity >= 0.95), flagging each group's representative."""
    return embeddings.find_near_duplicate_vectors(
        read_corpus(spark, sf_dir, "embeddings"), min_cosine=0.95
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a recurrent model and a unigram baseline, with a 20% holdout."""
    return scoring.score_documents(read_corpus(spark, sf_dir), trains=~in_fold(1, 5))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group."""
    return simhash.find_near_duplicate_groups(
        read_corpus(spark, sf_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
