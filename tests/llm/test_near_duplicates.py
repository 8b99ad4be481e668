import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, collect_list, expr, lit, struct

from tastemill.llm import blocking, embedding_dedup, minhash
from tastemill.llm.minhash import MinHashConfig
from tests.brute_force import components
from tests.llm.samples import EDGE_CASE_TEXTS, random_words, random_text, split_words
from tests.support import assert_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_shingles(text):
    words = [word.encode().lower() for word in split_words(text)]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def make_near_duplicate_texts():
    """Return texts by ID: tight and loose clusters, an edit chain, a shared passage, and edge cases."""
    rng = random.Random(10)

    def apply_edits(words, num_edits):
        positions = rng.sample(range(len(words)), num_edits)
        return [
            f"edit{rng.random()}" if i in positions else word
            for i, word in enumerate(words)
        ]

    tight_base, loose_base, chain_words = (random_words(rng, 150) for _ in range(3))
    texts = [apply_edits(tight_base, 1) for _ in range(60)] + [tight_base] * 30
    texts += [apply_edits(loose_base, rng.randint(1, 3)) for _ in range(60)]
    texts += [chain_words := apply_edits(chain_words, 2) for _ in range(25)]
    texts += [tight_base[:70] + random_words(rng, 15) for _ in range(40)]
    texts = [" ".join(words) for words in texts] + ["A b", "a\tB ", "a b c", "É", "é"]
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return dict(zip(range(-50, 10**6, 7), texts))


@pytest.mark.parametrize("block_shingles", [1200, 10**6])
def test_near_duplicate_groups_match_brute_force(
    documents, monkeypatch, many_partitions, block_shingles
):
    monkeypatch.setattr(minhash, "FIRST_BLOCK_SHINGLES", block_shingles)
    monkeypatch.setattr(minhash, "SECOND_BLOCK_SHINGLES", 3 * block_shingles)
    monkeypatch.setattr(minhash, "_FAN_OUT", 3)
    texts = make_near_duplicate_texts()
    shingles = {doc_id: make_shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 85 * len(shingles[a] | shingles[b])
    ]
    component_ids = components(shingles, edges)
    result_df = minhash.find_near_duplicates(
        documents(texts), MinHashConfig(0.85)
    ).drop("text")
    assert_rows(
        result_df,
        [
            (n, len(shingles[n]), component_ids[n], component_ids[n] == n)
            for n in shingles
        ],
    )


def test_threshold_is_inclusive_and_first_document_is_kept(documents):
    first, second = ([f"{letter}{n}" for n in range(104)] for letter in "ab")
    docs_df = documents(
        [" ".join(words) for words in (first, first[:84], second, second[:83])]
    )
    assert_rows(minhash.drop_near_duplicates(docs_df).drop("text"), zip([0, 2, 3]))


def test_circulant_signatures_estimate_jaccard_similarity():
    config = MinHashConfig()
    rng = random.Random(11)
    agreements = []
    permutations = config.permutations()
    for _ in range(50):
        shared_prefix = random_text(rng, 304)
        shingle_sets = config.shingle_sets(
            pa.array([f"{shared_prefix} {random_text(rng, 100)}" for _ in range(2)])
        )
        agreements.append(
            np.equal(
                *(
                    minhash.compute_signature(shingles, *permutations)
                    for shingles in shingle_sets
                )
            )
        )
    assert np.mean(agreements) == pytest.approx(300 / 500, abs=0.02)


def test_large_bucket_splits_into_bounded_tiles_covering_each_pair_once(spark):
    items_df = spark.range(300).select(col("id").alias("node"), lit(1).alias("weight"))
    buckets = array(col("node") % 2, col("node") % 3 + 10)
    candidates_df = blocking.find_candidates(items_df.withColumn("buckets", buckets))
    assignments_df = blocking.assign_candidates_to_tiles(
        candidates_df.withColumn("settled", expr("bigint(NULL)")), 20
    )
    compared_pairs = []
    member_struct = struct("node", "left", "right")
    for _, members in (
        assignments_df.groupBy("tile").agg(collect_list(member_struct)).collect()
    ):
        assert len(members) < 80
        pairs = combinations(sorted(members), 2)
        compared_pairs += [
            (a.node, b.node)
            for a, b in pairs
            if (a.left and b.right) or (a.right and b.left)
        ]
    assert len(compared_pairs) == len(set(compared_pairs))
    assert set(compared_pairs) >= {
        (a, b) for a, b in combinations(range(300), 2) if math.gcd(b - a, 6) > 1
    }


def test_high_weight_items_share_one_tile_with_bounded_replication(table):
    schema = "node bigint, weight bigint, buckets array<bigint>, family bigint, settled bigint"
    candidates_df = table(schema, [(node, 10**6, [7], 0, None) for node in range(2)])
    assignments = blocking.assign_candidates_to_tiles(candidates_df, 1000).collect()
    first_tiles, second_tiles = (
        {row.tile for row in assignments if row.node == node} for node in range(2)
    )
    assert len(first_tiles & second_tiles) == 1 and len(assignments) <= 16


@pytest.mark.parametrize("block_vectors", [8, 256])
def test_similar_vectors_match_brute_force(
    table, monkeypatch, many_partitions, block_vectors
):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", block_vectors)
    rng = np.random.default_rng(12)
    noise_scales = rng.choice([0, 0.02, 0.1, 0.15, 0.3, 5], (900, 1))
    vectors = rng.normal(size=(4, 16))[rng.integers(4, size=900)]
    vectors = vectors + noise_scales * rng.normal(size=(900, 16))
    labels = rng.integers(2, size=900)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels == labels[:, None])
    component_ids = components(range(900), np.argwhere(adjacency).tolist())
    vectors_df = table(
        VECTOR_SCHEMA, zip(range(900), vectors.tolist(), labels.tolist())
    )
    result_df = embedding_dedup.find_similar_vectors(vectors_df, 0.98, within="label")
    expected = [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(900)
    ]
    assert_rows(result_df.drop("embedding", "label"), expected)


def test_tight_cluster_is_counted_without_pairwise_comparison(table, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_link_tile", lambda tile, min_cosine: 1 / 0)
    vectors = 1 + 0.01 * np.random.default_rng(19).normal(size=(1000, 8))
    vectors_df = table(
        VECTOR_SCHEMA, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    )
    result_df = embedding_dedup.find_similar_vectors(vectors_df, 0.98).select(
        "n_links", "component_id"
    )
    assert_rows(result_df, [(999, 0)] * 1000)


def test_invalid_vectors_and_null_labels_have_no_matches(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(vector, 1) for vector in invalid_vectors * 2] + [([1.0, 2.0], None)] * 2
    rows += [([1.0, 2.0, 0.0], 1), ([1e-300, 2e-300], 1), ([1e300, 2e300], 1)]
    vectors_df = table(VECTOR_SCHEMA, [(n, *row) for n, row in enumerate(rows)])
    result_df = embedding_dedup.find_similar_vectors(vectors_df, 0.98, within="label")
    singletons = [(n, 0, n, True) for n in range(15)]
    assert_rows(
        result_df.drop("embedding", "label"),
        [*singletons, (15, 1, 15, True), (16, 1, 15, False)],
    )
