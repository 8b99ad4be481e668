"""Approximate nearest neighbor search by cosine similarity, with one HNSW graph per shard.

Vectors are hash-partitioned by id, so shards stay balanced however the vectors cluster. Within a
shard, duplicate vectors share one node, since they would otherwise crowd out each other's links.
The index is a table of nodes with flattened adjacency lists. Query batches search every shard's
graph, the candidates are rescored exactly against the original vectors, and the per-shard results
are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    col,
    count,
    count_if,
    desc,
    forall,
    greatest,
    lit,
    shiftleft,
    shiftright,
    size,
)

from tastemill.functions import arrays
from tastemill.functions.keys import explode_block_ids, hash_block
from tastemill.llm import hnsw
from tastemill.llm.frames import deduplicate_by_id, iter_sorted_groups
from tastemill.operators import tiles
from tastemill.operators.ranking import top_k
from tastemill.sources.scratch import materialize, materialize_with_metrics

# Default size of the candidate list during a search (efSearch in HNSW).
SEARCH_BREADTH = 240

# A shard id packs the vector dimension in its high bits and the shard number in these low bits.
_SHARD_BITS = 28

_CELLS_AT_ONCE = 1 << 22
_PRODUCT_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class HnswConfig:
    """Target shard size and graph construction parameters.

    Each new node links to `degree` of the `breadth` nearest candidates found during insertion.
    """

    shard_vectors: int = 16_384
    degree: int = 16
    breadth: int = 80
    seed: int = 0

    def __post_init__(self) -> None:
        if self.degree < 2 or self.shard_vectors < 1:
            raise ValueError(
                "a graph needs a degree of at least 2, and a shard at least a vector"
            )


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Return `id`, `vector` and `dimension` for finite, nonzero vectors, one per non-null id."""
    df = df.select(col(key).cast("bigint").alias("id"), col(vector).alias("vector"))
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    has_no_nulls = forall("vector", lambda component: component.isNotNull())
    df = df.dropna().filter(has_no_nulls & (max_abs > 0) & (max_abs < math.inf))
    return deduplicate_by_id(df, "id", "vector").withColumn("dimension", size("vector"))


def _rescale_with_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rescaled vectors in double precision, along with their L2 norms.

    Scaling by a power of two avoids overflow and underflow when squaring, and preserves cosines.
    """
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    vectors = np.ldexp(vectors.astype(np.float64), -exponents)
    return vectors, np.sqrt(np.square(vectors).sum(axis=1))


def _to_unit_vectors(vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """L2-normalize the vectors so that the nearest neighbor has the highest cosine similarity."""
    return (vectors / norms[:, None]).astype(np.float32)


def _build_index_shards(
    batches: Iterator[pa.RecordBatch], config: HnswConfig
) -> Iterator[pa.RecordBatch]:
    for shard_rows in iter_sorted_groups(batches, "shard"):
        vectors, inverse = np.unique(
            arrays.matrix(shard_rows, "vector"), axis=0, return_inverse=True
        )
        order = np.random.default_rng(config.seed).permutation(len(vectors))
        vectors = vectors[order]
        node_idx = np.argsort(order)[inverse]
        ids = arrays.values(shard_rows, "id")
        graph = hnsw.HnswGraph.build(
            _to_unit_vectors(*_rescale_with_norms(vectors)),
            config.degree,
            config.breadth,
        )
        columns = {
            "shard": pa.repeat(shard_rows["shard"][0], len(vectors)),
            "node": np.arange(len(vectors), dtype=np.int32),
            "ids": arrays.to_list_array(
                ids[np.lexsort((ids, node_idx))], np.bincount(node_idx)
            ),
            "vector": arrays.matrix_to_list_array(vectors),
            "links": arrays.to_list_array(graph.links, graph.sizes),
        }
        yield pa.record_batch(columns)


def _assign_shard(df: DataFrame, shard_number_col: str) -> DataFrame:
    shard = shiftleft(col("dimension").cast("bigint"), _SHARD_BITS) + col(
        shard_number_col
    )
    return df.select(shard.alias("shard"), "id", "vector")


def build_hnsw_index(
    df: DataFrame,
    config: HnswConfig = HnswConfig(),
    *,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Build a sharded HNSW index with columns `shard`, `node`, `ids`, `vector` and `links`.

    Persist the index to reuse it across `find_nearest` calls. A row is skipped if it has no integer
    `key`, or if its vector is null, empty or zero, or has a null or non-finite component. The
    remaining rows are deduplicated by key, keeping the vector that sorts last. Vectors of different
    dimensions are indexed separately. Empty input gives an empty index. Other columns are ignored.
    """
    valid_df = _select_valid_vectors(df, key, vector)
    num_shards = ceil(count("*") / config.shard_vectors).alias("shards")
    shard_counts_df, metrics = materialize_with_metrics(
        valid_df.groupBy("dimension").agg(num_shards), shards=F.sum("shards")
    )
    assigned_df = valid_df.join(shard_counts_df, "dimension").withColumn(
        "number", hash_block("id", col("shards"))
    )
    partition_id = (col("shard") % (1 << _SHARD_BITS)).cast("int")
    partitioned_df = _assign_shard(assigned_df, "number").repartitionById(
        metrics["shards"] or 1, partition_id
    )
    schema = (
        f"shard bigint, node int, ids array<bigint>, vector {dict(valid_df.dtypes)['vector']},"
        " links array<int>"
    )
    return partitioned_df.sortWithinPartitions("shard").mapInArrow(
        lambda batches: _build_index_shards(batches, config), schema
    )


def _brute_force_search(
    query_vectors: np.ndarray, vectors: np.ndarray, norms: np.ndarray, k: int
) -> np.ndarray:
    """Return the `k` nearest nodes for each query by exhaustive comparison."""
    k = min(k, len(vectors))
    return np.argpartition(query_vectors @ vectors.T / norms, -k)[:, -k:]


def _search_shard(
    queries: pa.Table,
    nodes: pa.Table,
    k: int,
    breadth: int,
    besides_itself: bool,
    scans: bool,
) -> Iterator[arrays.ColumnArrays]:
    """Yield query id, neighbor id and cosine similarity for each query's top `k` in one shard."""
    nodes = nodes.sort_by("node")
    vectors, norms = _rescale_with_norms(arrays.matrix(nodes, "vector"))
    links = arrays.flatten_list_column(nodes, "links"), arrays.spans(nodes, "links")[1]
    graph = hnsw.HnswGraph(_to_unit_vectors(vectors, norms), *links)
    ids, (id_offsets, id_counts) = arrays.flatten_list_column(
        nodes, "ids"
    ), arrays.spans(nodes, "ids")
    cells_per_query = max(
        breadth * vectors.shape[1], _CELLS_AT_ONCE // hnsw.SEARCH_BATCH_SIZE
    )
    for query_slice in arrays.chunk_by_fixed_cost(
        queries.num_rows, cells_per_query, _CELLS_AT_ONCE
    ):
        query_vectors, query_norms = _rescale_with_norms(
            arrays.matrix(queries[query_slice], "vector")
        )
        if scans:
            candidates = _brute_force_search(query_vectors, vectors, norms, breadth)
        else:
            candidates = graph.search(
                _to_unit_vectors(query_vectors, query_norms), breadth
            )
        query_idx, node_idx = (
            np.nonzero(candidates >= 0)[0],
            candidates[candidates >= 0],
        )
        pair_chunks = arrays.chunk_by_fixed_cost(
            len(query_idx), vectors.shape[1], _PRODUCT_BATCH_SIZE
        )
        dots = [
            (query_vectors[query_idx[chunk]] * vectors[node_idx[chunk]]).sum(axis=1)
            for chunk in pair_chunks
        ]
        cosine = np.concatenate(dots) / (query_norms[query_idx] * norms[node_idx])
        # Duplicates tie, so only a node's lowest ids can rank. Take k + 1, as one may be the query.
        repeats = np.minimum(id_counts[node_idx], k + 1)
        query_ids = arrays.values(queries[query_slice], "id")[query_idx].repeat(repeats)
        cosine = cosine.repeat(repeats)
        neighbor_ids = ids[arrays.concat_ranges(id_offsets[node_idx], repeats)]
        order = np.lexsort((neighbor_ids, -cosine, query_ids))
        if besides_itself:
            order = order[query_ids[order] != neighbor_ids[order]]
        top_idx = order[arrays.places(query_ids[order]) < k]
        yield query_ids[top_idx], neighbor_ids[top_idx], cosine[top_idx]


def _search_all_shards(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    breadth: int,
    besides_itself: bool,
    scans: bool = False,
) -> DataFrame:
    """Search every shard, by brute force if `scans` is set, and merge the top `k` per query.

    `queries` must come from `_select_valid_vectors`.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    dimension = shiftright("shard", _SHARD_BITS).cast("int").alias("dimension")
    num_shards = (F.max("shard") % (1 << _SHARD_BITS) + 1).alias("shards")
    shard_counts_df = materialize(index.groupBy(dimension).agg(num_shards))
    routed_df = materialize(queries.join(shard_counts_df, "dimension"))
    routed_df = _assign_shard(
        routed_df.withColumn("number", explode_block_ids(col("shards"))), "number"
    )
    breadth = max(breadth, k + 1)
    candidates_df = tiles.map_tiles(
        tiles.TileInput(
            routed_df.withColumnRenamed("shard", "bucket"), "id", size("vector") + k
        ),
        # Shards are already sized and must not be split.
        tiles.TileInput(index.withColumnRenamed("shard", "bucket"), "bucket", lit(0)),
        partial(
            _search_shard,
            k=k,
            breadth=breadth,
            besides_itself=besides_itself,
            scans=scans,
        ),
        "query_id bigint, vec_id bigint, score double",
    )
    top_k_df = top_k(candidates_df, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def find_nearest(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    *,
    breadth: int = SEARCH_BREADTH,
    besides_itself: bool = True,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Find each query's approximate `k` nearest neighbors in a persisted `index`.

    Returns `query_id`, `rank`, `vec_id` and `score`. The score is the cosine similarity in double
    precision, with ties broken by lowest id. `breadth` is the size of the candidate list; larger
    values improve recall. With `besides_itself`, the indexed row with the query's id is excluded.

    Queries are validated as in `build_hnsw_index`, so invalid ones produce no rows. Each query is
    compared only with vectors of the same dimension.
    """
    return _search_all_shards(
        index, _select_valid_vectors(queries, key, vector), k, breadth, besides_itself
    )


def measure_recall(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    *,
    breadth: int = SEARCH_BREADTH,
    besides_itself: bool = True,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Count the true neighbors (`possible`) and the `hits` of `find_nearest` per `query_id`.

    Use this to tune `breadth`. Ground truth comes from a brute-force scan of every shard, and a
    vector tied with the last true neighbor also counts as a hit. Queries without candidates are
    omitted.
    """
    valid_queries_df = _select_valid_vectors(queries, key, vector)
    exact_df = _search_all_shards(
        index, valid_queries_df, k, breadth, besides_itself, scans=True
    )
    thresholds_df = exact_df.groupBy("query_id").agg(
        count("*").alias("possible"), F.min("score").alias("bar")
    )
    joined_df = thresholds_df.join(
        _search_all_shards(index, valid_queries_df, k, breadth, besides_itself),
        "query_id",
        "left",
    )
    hits = count_if(col("score") >= col("bar")).alias("hits")
    return joined_df.groupBy("query_id", "possible").agg(hits)
