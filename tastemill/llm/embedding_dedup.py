"""Find near-duplicate vectors with random-hyperplane LSH (Charikar, 2002), verified by exact cosine.

In each hash table, a vector's bucket is given by the signs of its projections onto random
hyperplanes. The number of hyperplanes grows logarithmically with the input so that chance
collisions stay rare, and the number of tables is chosen to keep recall the same at every size.
Edges are counted in the tiles that find them, and only a spanning subset is passed to connected
components.

Groups of duplicates avoid pairwise comparison. Identical vectors are deduplicated first, using a
128-bit digest. In a large candidate group (a *family*), the vectors within half the threshold angle
of the centroid form a *core*, which is guaranteed to be a clique.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    exists,
    forall,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from tastemill.functions import arrays
from tastemill.llm import blocking, words
from tastemill.llm.collisions import find_shared_buckets
from tastemill.llm.frames import broadcast_if_small, deduplicate_by_id, join_results
from tastemill.operators.components import connected_components, compute_spanning_edges
from tastemill.operators.skew import prepare_for_skew_join
from tastemill.session import empty_df
from tastemill.sources.scratch import materialize, materialize_with_count

BLOCK_VECTORS = 128

# Extra hyperplanes per table, beyond the number needed to give every vector its own bucket.
SPARE_BITS = 8

# Number of vector-hyperplane dot products held in memory at once.
_PROJECTIONS = 1 << 21

# Tolerance that exceeds the floating-point error of a cosine.
_ROUNDING = 1e-12

_DIGEST = ["high", "low"]


@dataclass(frozen=True)
class HyperplaneLSH:
    """An LSH scheme with `tables` hash tables of `bits` random hyperplanes each."""

    bits: int
    tables: int
    seed: int

    @classmethod
    def sized_for(
        cls, num_vectors: int, min_cosine: float, miss_rate: float, seed: int
    ) -> HyperplaneLSH:
        """Size the tables to miss a pair at exactly `min_cosine` with probability at most `miss_rate`."""
        bits = min(num_vectors.bit_length() + SPARE_BITS, 64)
        collision_prob = (1 - math.acos(min_cosine) / math.pi) ** bits
        return cls(
            bits, math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)), seed
        )

    def buckets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each vector's bucket in every table. Each `scope` gets separate buckets."""
        planes, num_planes = {}, self.tables * self.bits
        bit_weights = np.uint64(1) << np.arange(self.bits, dtype=np.uint64)
        for batch in batches:
            dims = arrays.spans(batch, "vector")[1]
            for dim in np.unique(dims):
                if dim not in planes:
                    planes = {
                        dim: np.random.default_rng(self.seed).normal(
                            size=(dim, num_planes)
                        )
                    }
                dim_batch = batch.filter(dims == dim)
                for rows in arrays.chunk_by_fixed_cost(
                    dim_batch.num_rows, num_planes, _PROJECTIONS
                ):
                    signs = _rescale_vectors(dim_batch[rows]) @ planes[dim] > 0
                    codes = signs.reshape(-1, self.tables, self.bits) @ bit_weights
                    scopes = arrays.values(dim_batch[rows], "scope").view(np.uint64)[
                        :, None
                    ]
                    table_salts = words.mixed(
                        scopes + np.arange(self.tables, dtype=np.uint64)
                    )
                    buckets = arrays.matrix_to_list_array(
                        words.mixed(table_salts + codes).view(np.int64)
                    )
                    yield pa.record_batch(
                        {"node": dim_batch["node"][rows], "buckets": buckets}
                    )


def _rescale_vectors(rows: arrays.Batch) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow and underflow when squaring."""
    vectors = arrays.matrix(rows, "vector").astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _link_tile(tile: pa.Table, min_cosine: float) -> arrays.ColumnArrays:
    """Return each linked node with its lowest reachable node and its degree within the tile."""
    nodes = arrays.values(tile, "node")
    copies = arrays.values(tile, "copies")
    left_idx, right_idx = (
        np.flatnonzero(arrays.values(tile, side)) for side in ("left", "right")
    )
    vectors = _rescale_vectors(tile)
    norms = np.linalg.norm(vectors, axis=1)
    cosines = (
        vectors[left_idx]
        @ vectors[right_idx].T
        / np.outer(norms[left_idx], norms[right_idx])
    )
    is_diagonal_tile = np.array_equal(left_idx, right_idx)
    src, dst = np.nonzero(
        (np.triu(cosines, 1) if is_diagonal_tile else cosines) >= min_cosine
    )
    src, dst = left_idx[src], right_idx[dst]
    degrees = np.bincount(np.append(src, dst), copies[np.append(dst, src)], len(nodes))
    node_order = np.argsort(nodes)
    roots = nodes.copy()
    members, member_roots = compute_spanning_edges(nodes[src], nodes[dst])
    roots[node_order[nodes.searchsorted(members, sorter=node_order)]] = member_roots
    return nodes[degrees > 0], roots[degrees > 0], degrees[degrees > 0]


def _dot(left: Column | str, right: Column | str) -> Column:
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def _l2_normalize(rows: DataFrame, name: str) -> DataFrame:
    for scale in (
        array_max(transform(name, lambda x: F.abs(x))),
        sqrt(_dot(name, name)),
    ):
        scaled = zip_with(name, array_repeat(scale, size(name)), try_divide)
        rows = rows.withColumn(name, scaled)
    return rows


def _find_cores(
    candidates: DataFrame, unique_vectors: DataFrame, min_cosine: float
) -> DataFrame:
    """Return each core `node`, the core's lowest node (`root`) and its degree in the core (`links`)."""
    family_sizes = candidates.groupBy("family").count()
    large_families, num_large = materialize_with_count(
        family_sizes.filter(col("count") > BLOCK_VECTORS)
    )
    if not num_large:
        return empty_df(
            unique_vectors.sparkSession, "node bigint, root bigint, links bigint"
        )
    group_cols = ["family", "scope"]
    members = candidates.select("node", "family").join(
        large_families, "family", "left_semi"
    )
    members = materialize(_l2_normalize(members.join(unique_vectors, "node"), "vector"))
    by_dimension = members.select(*group_cols, posexplode("vector")).groupBy(
        *group_cols, "pos"
    )
    centroid = sort_array(collect_list(struct("pos", "total")))["total"].alias("center")
    centroids = (
        by_dimension.agg(F.sum("col").alias("total")).groupBy(*group_cols).agg(centroid)
    )
    is_in_core = _dot("vector", "center") >= math.sqrt((1 + min_cosine) / 2) + _ROUNDING
    core_members = members.join(
        materialize(_l2_normalize(centroids, "center")), group_cols
    ).filter(is_in_core)
    totals = core_members.groupBy(group_cols).agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    degree = (col("total") - col("copies")).alias("links")
    return materialize(
        core_members.join(materialize(totals), group_cols).select(
            "node", "root", degree
        )
    )


def _find_similarity_edges(
    unique_vectors: DataFrame, count: int, lsh: HyperplaneLSH, min_cosine: float
) -> DataFrame:
    """Return (`node`, `root`) edges with partial degrees (`links`) that count each neighbor once."""
    scoped = unique_vectors.select("node", xxhash64("scope").alias("scope"), "vector")
    shared_buckets = find_shared_buckets(scoped, lsh.buckets, count * lsh.tables)
    candidates = blocking.find_candidates(shared_buckets.withColumn("weight", lit(1)))
    cores = _find_cores(candidates, unique_vectors, min_cosine)
    candidates = candidates.join(
        cores.drop("links").toDF("node", "settled"), "node", "left"
    )
    tiled = blocking.assign_candidates_to_tiles(candidates, BLOCK_VECTORS).join(
        unique_vectors, "node"
    )
    tiled = tiled.withColumn("tile", concat_ws(" ", "tile", "scope"))
    compare = partial(_link_tile, min_cosine=min_cosine)
    return materialize(blocking.apply_per_tile(tiled, compare, cores.columns)).union(
        cores
    )


def _deduplicate_vectors(valid_vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return unique vectors with their number of `copies`, and duplicates with their `original`.

    The lowest node among identical vectors is the original.
    """
    digest_cols = (
        xxhash64(lit(name), "scope", "vector").alias(name) for name in _DIGEST
    )
    digests = materialize(valid_vectors.select("node", *digest_cols))
    groups = digests.groupBy(_DIGEST).agg(
        F.min("node").alias("original"), F.count("*").alias("copies")
    )
    duplicates, num_duplicates = materialize_with_count(
        digests.join(prepare_for_skew_join(groups.filter("copies > 1")), _DIGEST).drop(
            *_DIGEST
        )
    )
    joined = valid_vectors.join(
        broadcast_if_small(duplicates, num_duplicates), "node", "left"
    )
    unique_vectors = joined.filter("original IS NULL OR original = node").fillna(
        {"copies": 1}
    )
    return unique_vectors.drop("original"), duplicates.filter("original < node").drop(
        "copies"
    )


def find_similar_vectors(
    rows: DataFrame,
    min_cosine: float,
    *,
    within: str | None = None,
    miss_rate: float = 1e-6,
    seed: int = 0,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Add `n_links`, `component_id` (the lowest id in the connected component) and `kept`.

    Two vectors are linked if their cosine similarity, in double precision, is at least
    `min_cosine`. If `within` names a column, its values must also be equal and non-null. Vectors of
    different dimensions are never linked, and a vector that is null, empty, zero, or has a null or
    non-finite element has no links. Rows are deduplicated by their integer id, keeping the vector
    that sorts last. A row with a null id is kept, with no links and a null component. Empty input
    gives empty output, and other columns pass through unless an output column has the same name.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("min_cosine must lie between 0 and 1")
    rows = deduplicate_by_id(rows, key, vector)
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    blocking_key = col(within).cast("string") if within else lit("")
    valid_vectors = rows.filter(
        is_finite & exists(vector, lambda value: value != 0)
    ).select(
        col(key).cast("bigint").alias("node"),
        concat(size(vector).cast("string"), lit(" "), blocking_key).alias("scope"),
        col(vector).alias("vector"),
    )
    unique_vectors, duplicates = _deduplicate_vectors(valid_vectors.dropna())
    unique_vectors, num_unique = materialize_with_count(unique_vectors)

    lsh = HyperplaneLSH.sized_for(num_unique, min_cosine, miss_rate, seed)
    edges = _find_similarity_edges(unique_vectors, num_unique, lsh, min_cosine)
    components = connected_components(edges.select("node", "root"))
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = blocking.with_component(unique_vectors, "node", components).join(
        degrees, "node", "left"
    )
    num_links = coalesce("links", lit(0)) + col("copies") - 1
    nodes = materialize(
        nodes.filter(num_links > 0).select(
            "node", num_links.alias("links"), "component"
        )
    )
    duplicate_results = duplicates.join(
        nodes.withColumnRenamed("node", "original"), "original"
    )
    results = nodes.unionByName(duplicate_results.drop("original"))

    def build_output(result: Column) -> Column:
        component = coalesce(result["component"], col(key).cast("bigint"))
        return struct(
            coalesce(result["links"], lit(0)).alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(col(key)).alias("kept"),
        )

    return join_results(rows, col(key), results, build_output)
