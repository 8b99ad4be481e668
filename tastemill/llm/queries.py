"""Queries that run each corpus operator on a data directory and summarize its result per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
)

from tastemill.llm import bpe, lexical_search
from tastemill.llm.decontamination import flag_contaminated
from tastemill.llm.divergence import audit_sources
from tastemill.llm.embedding_dedup import find_similar_vectors
from tastemill.llm.inputs import (
    PIECE_BPE_FILE,
    WORD_BPE_FILE,
    load_benchmark_items,
    load,
    get_tokenizer_path,
)
from tastemill.llm.language_id import fit_language_model, identify_languages
from tastemill.llm.line_dedup import remove_common_blocks
from tastemill.llm.minhash import MinHashConfig, find_near_duplicates
from tastemill.llm.nearest_vectors import build_hnsw_index, find_nearest
from tastemill.llm.quality import fit_quality_model, score_quality
from tastemill.llm.sharding import assign_shards
from tastemill.llm.substring_dedup import remove_repeated_substrings
from tastemill.llm.token_counts import PieceModel, count_tokens
from tastemill.sources.scratch import materialize

SHARDS = 24
CONTEXT_TOKENS = 4096


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))


def _is_in_fold(fold: int, folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 size-balanced shards, and checksum its text."""
    docs = load(spark, data_dir, "documents").withColumn(
        "text_crc32", crc32(_text_or_empty())
    )
    return assign_shards(docs, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    codec = bpe.BytePairCodec(get_tokenizer_path(WORD_BPE_FILE))
    joined_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return bpe.round_trip(load(spark, data_dir, "documents"), codec).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the worst leak for each."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contaminated(docs, load_benchmark_items(spark, data_dir)).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained with a fifth of the labels held out."""
    docs = load(spark, data_dir, "documents")
    is_held_out = _is_in_fold(0, 5)
    model = fit_quality_model(
        docs, load(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_df = score_quality(docs, model, threshold=0.3)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with Jaccard similarity of at least 0.85."""
    groups_df = find_near_duplicates(
        load(spark, data_dir, "documents"), MinHashConfig(similarity=0.85)
    )
    return groups_df.select("doc_id", "n_shingles", "component_id", "kept")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with blocks of lines found in an earlier document removed."""
    deduped_df = remove_common_blocks(load(spark, data_dir, "documents"))
    num_removed = size("removed_lines").cast("bigint").alias("n_removed_lines")
    return deduped_df.select("doc_id", num_removed, "text")


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans found in an earlier document; return word counts and a text digest."""
    deduped_df = remove_repeated_substrings(
        load(spark, data_dir, "documents"), window=13
    )
    normalized_text = trim(regexp_replace(_text_or_empty(), r"\s{2,}|[\t-\r]", " "))
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def similar_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings, linking same-label pairs with cosine similarity of at least 0.98."""
    groups_df = find_similar_vectors(
        load(spark, data_dir, "embeddings"), 0.98, within="label"
    )
    return groups_df.select("vec_id", "n_links", "component_id", "kept")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with a third of them held out."""
    docs = load(spark, data_dir, "documents")
    is_held_out = _is_in_fold(1, 3)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the 4,096-token context limit."""
    model = PieceModel(get_tokenizer_path(PIECE_BPE_FILE))
    return count_tokens(load(spark, data_dir, "documents"), model).select(
        "doc_id",
        octet_length(_text_or_empty()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise source divergence per language and each source's top ten overused terms."""
    return audit_sources(load(spark, data_dir, "documents"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by lexical search score for each benchmark item."""
    index = materialize(lexical_search.build_index(load(spark, data_dir, "documents")))
    return lexical_search.search(index, load(spark, data_dir, "benchmark"), k=20)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest other embeddings for each embedding whose id is divisible by 50."""
    embeddings = load(spark, data_dir, "embeddings")
    index = materialize(build_hnsw_index(embeddings))
    return find_nearest(index, embeddings.filter(col("vec_id") % 50 == 0), k=5)
