import math

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit

from tastemill.llm import hnsw
from tastemill.llm.nearest_vectors import (
    HnswConfig,
    build_hnsw_index,
    find_nearest,
    measure_recall,
)
from tastemill.operators import tiles
from tastemill.sources.scratch import materialize
from tests.support import assert_rows

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize(
    "spread", [100, 0.3, 1e-4], ids=["uniform", "clusters", "near copies"]
)
def test_hnsw_search_has_high_recall_with_small_beam_width(spread):
    rng = np.random.default_rng(23)
    centers = rng.normal(size=(12, 24))[rng.zipf(1.5, 3200) % 12]
    points = l2_normalize(centers + spread * rng.normal(size=centers.shape)).astype(
        np.float32
    )
    points, queries = points[:3000], points[3000:]
    approx_neighbors = hnsw.HnswGraph.build(points, 16, 80).search(queries, 40)[:, :5]
    exact_neighbors = [
        np.argsort(np.square(points.astype(float) - q).sum(axis=1))[:5] for q in queries
    ]
    assert (
        np.mean(
            [
                np.isin(approx, exact)
                for approx, exact in zip(approx_neighbors, exact_neighbors)
            ]
        )
        >= 0.95
    )


def test_layers_shrink_geometrically_and_edges_stay_within_layer():
    points = l2_normalize(np.random.default_rng(24).normal(size=(700, 8))).astype(
        np.float32
    )
    graph = hnsw.HnswGraph.build(points, 4, 20)
    assert [np.sum(graph.levels >= layer) for layer in range(6)] == [
        700,
        175,
        43,
        10,
        2,
        0,
    ]
    for layer in range(5):
        nodes = np.flatnonzero(graph.levels >= layer)
        for node, links in zip(nodes, graph.links[graph.places(nodes, layer)]):
            neighbors = links[links != node]
            assert (
                0 < len(neighbors) == len(set(neighbors))
                and np.isin(neighbors, nodes).all()
            )


def test_sharded_search_matches_brute_force_with_duplicate_vectors(
    table, many_partitions, monkeypatch
):
    monkeypatch.setattr(tiles, "BLOCK_ENTRIES", 600)
    vectors = np.random.default_rng(25).normal(size=(900, 12))
    vectors[::3] = vectors[0]
    vectors_df = table(EMBEDDING_SCHEMA, enumerate(vectors))
    index_df = materialize(build_hnsw_index(vectors_df, HnswConfig(shard_vectors=200)))
    assert index_df.select("shard").distinct().count() == 5
    assert_rows(index_df.select(explode("ids")), zip(range(900)))

    expected = []
    for query_id in range(0, 900, 10):
        cosines = (l2_normalize(vectors) * l2_normalize(vectors)[query_id]).sum(axis=1)
        neighbors = [
            vec_id
            for vec_id in np.argsort(-cosines, kind="stable")
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, cosines[vec_id])
            for rank, vec_id in enumerate(neighbors[:5], 1)
        ]
    assert_rows(find_nearest(index_df, vectors_df.filter("vec_id % 10 = 0")), expected)


def test_measure_recall_reflects_missed_neighbors(table):
    vectors = np.random.default_rng(26).normal(size=(800, 24))
    vectors_df = table(EMBEDDING_SCHEMA, enumerate(vectors))
    index_df = materialize(
        build_hnsw_index(vectors_df, HnswConfig(shard_vectors=400, degree=3, breadth=6))
    )
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    cosines = l2_normalize(vectors) @ l2_normalize(vectors).T
    hits = dict.fromkeys(range(0, 800, 20), 0)
    for row in find_nearest(index_df, queries_df, breadth=6).collect():
        hits[row.query_id] += row.vec_id in np.argsort(-cosines[row.query_id])[1:6]
    assert 0 < sum(hits.values()) < 5 * len(hits)
    assert_rows(
        measure_recall(index_df, queries_df, breadth=6),
        [(n, 5, num_hits) for n, num_hits in hits.items()],
    )


def test_handles_edge_case_vectors_ids_and_extra_columns(table):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [1, 0]),
        (1, [1e-300, 0]),
        (2, [0, 1e300]),
    ]
    rows += [(3, [-1, 0]), (3, [3, 4]), (3, [3, 4]), (4, [1, 2, 3])]
    rows += [(5, [1.0] * 50_000), (6, [-2.0] * 50_000)]
    extra_columns = dict.fromkeys(
        ["id", "vector", "shard", "bucket", "score", "a.b"], lit("foreign")
    )
    rows = table(EMBEDDING_SCHEMA, rows).withColumns(extra_columns)
    index_df = materialize(build_hnsw_index(rows))
    expected = [
        (1, 1, 3, 0.6),
        (1, 2, 2, 0),
        (2, 1, 3, 0.8),
        (2, 2, 1, 0),
        (3, 1, 2, 0.8),
    ]
    expected += [(3, 2, 1, 0.6), (5, 1, 6, -1), (6, 1, 5, -1)]
    assert_rows(find_nearest(index_df, rows), expected)
    external_query_df = table(EMBEDDING_SCHEMA, [(1, [5, 0])])
    assert_rows(
        find_nearest(index_df, external_query_df, 1, besides_itself=False),
        [(1, 1, 1, 1)],
    )


@pytest.mark.parametrize("rows", [[], [(0, None)]], ids=["no rows", "only nulls"])
def test_empty_input_returns_no_results(table, rows):
    rows = table(EMBEDDING_SCHEMA, rows)
    assert_rows(find_nearest(materialize(build_hnsw_index(rows)), rows), [])
