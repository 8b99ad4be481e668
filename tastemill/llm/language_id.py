"""Nearest-centroid language identification with several centroids per language.

Each text is represented as the L2-normalized TF-IDF vector of the hashed byte trigrams of its
lowercased words. Each language's texts are clustered with spherical k-means (Dhillon and Modha,
2001), so a language with several scripts or registers gets a centroid for each. A text is assigned
the language of the centroid with the highest cosine similarity, and is rejected if that is too low.

Short texts have low similarity to every centroid, so the rejection threshold is calibrated on
training texts of the same language with a similar number of distinct trigrams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    map_from_arrays,
    posexplode,
    stddev,
)

from tastemill.functions import arrays
from tastemill.functions.keys import uniform
from tastemill.llm import words
from tastemill.llm.frames import make_text_udf, iter_text_chunks, with_struct_fields
from tastemill.operators.ranking import top_k
from tastemill.sources.scratch import materialize

UNDETERMINED = "und"

FEATURE_BITS = 16
NUM_FEATURES = 1 << FEATURE_BITS

# Every task holds all centroids in memory, at 256 kB each.
MAX_CENTROIDS = 1024

_KMEANS_ITERATIONS = 10

# The 32-bit Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# A text's feature indices and their weights.
SparseVector = tuple[np.ndarray, np.ndarray]


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed trigrams per text, returning CSR-style feature indices, counts and offsets."""
    tokens = words.split(words.normalize_text(texts), words.ALPHABETIC)
    byte_offsets = tokens.bounds[np.append(0, np.cumsum(tokens.counts))]
    lengths = np.diff(byte_offsets)
    row_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, lengths
    )
    padded = np.pad(tokens.data, (1, 2), constant_values=words.SPACE)
    trigrams = np.ndarray(len(row_bits), "<u4", padded, strides=(1,)) & 0xFFFFFF
    packed_keys = trigrams * _HASH_MULTIPLIER >> 32 - FEATURE_BITS | row_bits
    # The trigram centered on a text's trailing space spans the next text, so put it in a dummy row.
    packed_keys[byte_offsets[1:][lengths > 0] - 1] = len(texts) << FEATURE_BITS
    features, counts, offsets = words.count_cells(packed_keys, len(texts), FEATURE_BITS)
    return features[: offsets[-1]], counts[: offsets[-1]], offsets


def _iter_tfidf_vectors(
    ngram_counts: arrays.ColumnArrays, idf: np.ndarray
) -> Iterator[SparseVector]:
    features, counts, offsets = ngram_counts
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    for start, end in pairwise(offsets.tolist()):
        row_weights = weights[start:end]
        yield features[start:end], row_weights / np.sqrt(row_weights @ row_weights)


def _cosine_similarities(
    vectors: list[SparseVector], centroids: np.ndarray
) -> np.ndarray:
    return np.array(
        [weights @ centroids.take(features, axis=0) for features, weights in vectors]
    )


def _compute_centroids(
    vectors: list[SparseVector], assignments: np.ndarray
) -> np.ndarray:
    """Return the L2-normalized mean of each non-empty cluster, one per column."""
    _, assignments = arrays.encode_small_ints(assignments)
    sums = np.zeros((NUM_FEATURES, assignments.max() + 1), np.float32)
    for (features, weights), cluster_id in zip(vectors, assignments):
        sums[features, cluster_id] += weights
    return sums / np.maximum(np.linalg.norm(sums, axis=0), np.finfo(np.float32).tiny)


def spherical_k_means(vectors: list[SparseVector], clusters: int) -> np.ndarray:
    """Fit up to `clusters` centroids, one per column, using k-means++ initialization."""
    rng = np.random.default_rng(0)
    seeds = [vectors[rng.integers(len(vectors))]]
    centroids = _compute_centroids(seeds, np.arange(1))
    while len(seeds) < min(clusters, len(vectors)):
        distances = np.maximum(
            1.0 - _cosine_similarities(vectors, centroids).max(axis=1).astype(float),
            1e-9,
        )
        seeds.append(vectors[rng.choice(len(vectors), p=distances / distances.sum())])
        centroids = _compute_centroids(seeds, np.arange(len(seeds)))
    for _ in range(_KMEANS_ITERATIONS):
        centroids = _compute_centroids(
            vectors, _cosine_similarities(vectors, centroids).argmax(axis=1)
        )
    return centroids


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with one centroid per column, mapped to `languages` indices by `language_of`.

    `usual` holds the baseline cosine similarities: the training mean minus two standard deviations.
    It has a row per language and a column per band, the bit length of a text's feature count.
    """

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    language_of: np.ndarray
    usual: np.ndarray

    def nearest(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's nearest `language` index, `cosine` similarity and length `band`."""
        vectors = list(_iter_tfidf_vectors(_count_ngrams(texts), self.idf))
        cosines = _cosine_similarities(vectors, self.centroids)
        columns = {
            "language": self.language_of[cosines.argmax(axis=1)],
            "cosine": np.clip(cosines.max(axis=1), 0, 1).astype(float),
            "band": [len(features).bit_length() for features, _ in vectors],
        }
        return pa.record_batch(columns).to_struct_array()

    def predict(self, texts: pa.Array, min_closeness: float) -> pa.StructArray:
        """Compute the `lang_pred`, `score` and `rejected` columns for `identify_languages`."""
        has_letter = (
            pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(False)
        )
        labels = np.full(len(texts), UNDETERMINED)
        cosine = threshold = np.zeros(len(texts))
        if self.languages:
            language_idx, cosine, band = (
                field.to_numpy() for field in self.nearest(texts).flatten()
            )
            labels = np.array(self.languages)[language_idx]
            threshold = min_closeness * self.usual[language_idx, band]
        columns = {
            "lang_pred": np.where(has_letter, labels, UNDETERMINED),
            "score": cosine * has_letter,
            "rejected": ~has_letter | (cosine < threshold),
        }
        return pa.record_batch(columns).to_struct_array()


def _collect_corpus_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each row's `lang` and `draw`, then one row of document frequencies in `holders`."""
    doc_freqs = np.zeros(NUM_FEATURES, np.int64)
    list_type = pa.list_(pa.int64())
    schema = pa.schema(
        {"lang": pa.string(), "draw": pa.float64(), "holders": list_type}
    )
    for chunk, texts in iter_text_chunks(batches):
        doc_freqs += np.bincount(_count_ngrams(texts)[0], minlength=NUM_FEATURES)
        columns = [chunk["lang"], chunk["draw"], pa.nulls(chunk.num_rows, list_type)]
        yield pa.record_batch(columns, schema=schema)
    yield pa.record_batch(
        {"lang": [None], "draw": [None], "holders": [doc_freqs]}, schema=schema
    )


def _compute_idf(stats_df: DataFrame, num_docs: int) -> np.ndarray:
    partial_counts_df = (
        stats_df.select(posexplode("holders"))
        .toDF("feature", "holders")
        .filter("holders > 0")
    )
    doc_freq_table = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(NUM_FEATURES)
    doc_freqs[arrays.values(doc_freq_table, "feature")] = arrays.values(
        doc_freq_table, "holders"
    )
    return (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)


def _extract_ngram_features(texts: pa.Array) -> pa.StructArray:
    *columns, offsets = _count_ngrams(texts)
    list_arrays = [
        arrays.to_list_array(column.astype(np.int32), np.diff(offsets))
        for column in columns
    ]
    return pa.StructArray.from_arrays(list_arrays, ["features", "counts"])


def _cluster_languages(
    examples_df: DataFrame,
    distinct_counts: dict[str, int],
    idf: np.ndarray,
    clusters: int,
    sample_size: int,
) -> pa.Table:
    """Cluster each language's sample in a single task and return `lang` and `centroid` rows.

    Only trigram counts are shuffled, so row size is bounded by the number of features.
    """

    def fit_centroids(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("rank")
        features = arrays.flatten_list_column(sample, "features")
        counts = arrays.flatten_list_column(sample, "counts")
        offsets = np.append(arrays.spans(sample, "counts")[0], len(counts))
        vectors = list(_iter_tfidf_vectors((features, counts, offsets), idf))
        centroids = arrays.matrix_to_list_array(spherical_k_means(vectors, clusters).T)
        return pa.table(
            {"lang": sample["lang"][: len(centroids)], "centroid": centroids}
        )

    count_by_lang = map_from_arrays(
        lit(list(distinct_counts)), lit(list(distinct_counts.values()))
    )
    oversampled_df = examples_df.filter(
        col("draw") * count_by_lang[col("lang")] < 2 * sample_size
    )
    ngrams = make_text_udf(
        _extract_ngram_features, "features array<int>, counts array<int>"
    )("text")
    features_df = with_struct_fields(oversampled_df, ngrams).drop("text").distinct()
    sample_df = top_k(features_df, ["lang"], ["draw"], sample_size)
    centroids_df = sample_df.groupBy("lang").applyInArrow(
        fit_centroids, "lang string, centroid array<float>"
    )
    return centroids_df.toArrow().sort_by("lang")


def _compute_baseline_cosines(
    examples_df: DataFrame, model: LanguageModel
) -> np.ndarray:
    """Compute `LanguageModel.usual` from all correctly classified training examples."""
    nearest_udf = make_text_udf(
        model.nearest, "language bigint, cosine double, band bigint"
    )
    predictions_df = with_struct_fields(examples_df, nearest_udf("text"))
    correct_df = predictions_df.filter(
        lit(model.languages)[col("language")] == col("lang")
    )
    mean = avg("cosine")
    lower_bound = coalesce(mean - 2 * stddev("cosine"), mean / 2).alias("low")
    lower_bounds = correct_df.groupBy("language", "band").agg(lower_bound).toArrow()
    baselines = np.zeros((len(model.languages), FEATURE_BITS + 2))
    for language_idx, row in enumerate(baselines):
        observed = (
            lower_bounds.filter(pc.field("language") == language_idx)
            .sort_by("band")
            .to_pydict()
        )
        row[:] = np.interp(
            np.arange(len(row)), [0, *observed["band"]], [0, *observed["low"]]
        )
    return baselines.round(6)


def fit_language_model(
    docs_df: DataFrame,
    *,
    clusters: int = 4,
    sample_size: int = 500,
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Fit a language classifier on the labeled rows whose text contains at least one letter.

    Document frequencies and rejection thresholds use all such rows, including duplicates. Only
    clustering uses a deduplicated sample of at most `sample_size` untruncated texts per language.
    If no rows qualify, the model has no languages.
    """
    examples_df = docs_df.select(
        col(label).cast("string").alias("lang"), make_valid_utf8(text).alias("text")
    ).filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    examples_df = examples_df.withColumn("draw", uniform(0, "clustering", "text"))
    schema = "lang string, draw double, holders array<bigint>"
    stats_df = materialize(examples_df.mapInArrow(_collect_corpus_stats, schema))
    approx_distinct = approx_count_distinct("draw").alias("distinct")
    lang_counts = (
        stats_df.dropna(subset="lang")
        .groupBy("lang")
        .agg(count("*").alias("rows"), approx_distinct)
    )
    lang_counts = lang_counts.orderBy("lang").take(MAX_CENTROIDS + 1)
    if len(lang_counts) * clusters > MAX_CENTROIDS:
        raise ValueError(f"languages times clusters must not exceed {MAX_CENTROIDS}")
    if not lang_counts:
        return LanguageModel([], *np.zeros((4, 0)))
    idf = _compute_idf(stats_df, sum(row.rows for row in lang_counts))
    distinct_counts = {row.lang: row.distinct for row in lang_counts}
    centroid_table = _cluster_languages(
        examples_df, distinct_counts, idf, clusters, sample_size
    )
    languages, language_indices = arrays.encode(centroid_table["lang"])
    centroids = np.ascontiguousarray(arrays.matrix(centroid_table, "centroid").T)
    model = LanguageModel(
        languages.to_pylist(), idf, centroids, language_indices, np.zeros(0)
    )
    return replace(model, usual=_compute_baseline_cosines(examples_df, model))


def identify_languages(
    docs_df: DataFrame,
    model: LanguageModel,
    *,
    min_closeness: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add the predicted language `lang_pred`, its cosine similarity `score`, and a `rejected` flag.

    A text is rejected if its similarity is below `min_closeness` times the baseline; it is still
    assigned the nearest language. A text that is null or has no letters is labeled `und`, scores 0
    and is rejected. A model with no languages also labels all other texts `und`, but does not
    reject them. Ties go to the language that sorts first. Rows are classified independently and
    texts are never truncated. Empty input gives empty output, and other columns pass through unless
    an output column has the same name.
    """
    predict = partial(model.predict, min_closeness=min_closeness)
    predict_udf = make_text_udf(
        predict, "lang_pred string, score double, rejected boolean"
    )
    return with_struct_fields(docs_df, predict_udf(make_valid_utf8(text)))
