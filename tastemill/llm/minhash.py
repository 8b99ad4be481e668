"""Near-duplicate detection with circulant MinHash (Li and Li, 2022), verified by exact Jaccard.

One permutation maps the shingles to positions on a ring. A second one, circularly shifted by one
step per coordinate, produces the whole signature. Documents that share an LSH band are candidates.

Only the connected components are needed, so already connected pairs need not be compared:

1. Documents with identical shingle sets are deduplicated before banding.
2. Each block of candidates is compared with itself and with one other block in its `family`. This
   is linear in the size of a near-duplicate group and almost always connects it.
3. Buckets that still span several components are then compared exhaustively, tile by tile, skipping
   documents that share too few shingles with other components to match them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tastemill.functions import arrays
from tastemill.llm import blocking, words
from tastemill.llm.frames import (
    filter_by_ids,
    materialize_for_join,
    deduplicate_by_id,
    make_text_udf,
    iter_text_chunks,
    join_results,
)
from tastemill.operators.components import connected_components, compute_spanning_edges
from tastemill.operators.skew import prepare_for_skew_join
from tastemill.session import shuffle_partition_count
from tastemill.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

CIRCLE_BITS = 20

# Block size in shingles for the first pass, and maximum block size for the second. A document's
# weight is its shingle count plus `ROW_WEIGHT`, which also bounds the number of rows per block.
FIRST_BLOCK_SHINGLES = 16_000
SECOND_BLOCK_SHINGLES = 128_000
ROW_WEIGHT = 250

# Children per parent in the tree formed by a family's blocks in the first pass.
_FAN_OUT = 64

# Chunk sizes: shingles hashed per step, and tile matrix cells multiplied per step.
_SHINGLE_STEP = 2048
_TILE_CELLS = 1 << 22


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of
    at least `similarity`. Each band has `band_rows` coordinates, and the number of bands is chosen
    so that the false negative rate at exactly that similarity is at most `miss_rate`. More similar
    pairs are missed far less often.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    band_rows: int = 5
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.similarity < 1:
            raise ValueError("similarity must lie between 0 and 1")

    @property
    def bands(self) -> int:
        """The number of LSH bands."""
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-self.similarity**self.band_rows)
        )

    def is_enough(
        self, intersection_size: np.ndarray | Column, union_size: np.ndarray | Column
    ):
        """Return whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        threshold = Fraction(self.similarity).limit_denominator(10**6)
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. Short texts are padded to one shingle."""
        tokens = words.split(texts, words.ASCII_LOWERED)
        shingle_size = self.shingle_words
        pad_counts = np.maximum(shingle_size - tokens.counts, 0)
        padded = np.insert(
            tokens.hashes(), np.repeat(np.cumsum(tokens.counts), pad_counts), 0
        )
        shingles = words.gram_hashes(padded, shingle_size).view(np.int64)
        bounds = pairwise(np.append(0, np.cumsum(tokens.counts + pad_counts)).tolist())
        return [
            arrays.distinct(
                shingles[start : end - shingle_size + 1 if count else start]
            )
            for count, (start, end) in zip(tokens.counts, bounds)
        ]

    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first permutation and, per position, the second one's value under every shift."""
        rng = np.random.default_rng(self.seed)
        num_shifts = self.bands * self.band_rows
        first, second = (
            rng.permutation(1 << CIRCLE_BITS).astype(np.int32) for _ in range(2)
        )
        wrapped = np.append(second, second[: num_shifts - 1])
        return first, np.lib.stride_tricks.sliding_window_view(wrapped, num_shifts)

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each document's shingle count, 128-bit shingle set fingerprint and LSH bucket keys."""
        permutations = self.permutations()
        for chunk, texts in iter_text_chunks(batches):
            shingle_sets = self.shingle_sets(texts)
            signatures = np.array(
                [
                    compute_signature(shingles, *permutations)
                    for shingles in shingle_sets
                ],
                np.uint64,
            )
            buckets = words.mixed(np.arange(self.bands, dtype=np.uint64))
            for band_row in np.split(signatures, self.band_rows, axis=1):
                buckets = words.mixed(buckets + band_row)
            columns = {
                "node": chunk["node"],
                "size": pa.array(map(len, shingle_sets), pa.int64()),
                "fingerprint": [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ],
                "buckets": arrays.matrix_to_list_array(buckets.view(np.int64)),
            }
            yield pa.record_batch(columns)

    def link_tile(self, tile: pa.Table) -> arrays.ColumnArrays:
        """Return spanning edges with the same connected components as all similar pairs in a tile."""
        nodes = arrays.values(tile, "node")
        sizes = arrays.spans(tile, "shingles")[1]
        intersections = _count_pairwise_intersections(
            arrays.flatten_list_column(tile, "shingles"), sizes
        )
        src, dst = np.nonzero(
            np.triu(
                self.is_enough(intersections, sizes + sizes[:, None] - intersections)
            )
        )
        return compute_spanning_edges(nodes[src], nodes[dst])


def compute_signature(
    shingles: np.ndarray, first_perm: np.ndarray, shifted_perms: np.ndarray
) -> np.ndarray:
    """Return the minimum over the shingle positions for each shift of the second permutation."""
    positions = first_perm[shingles.view(np.uint64) >> 64 - CIRCLE_BITS]
    signature = np.full(shifted_perms.shape[1], len(first_perm), np.int32)
    for start in range(0, len(positions), _SHINGLE_STEP):
        np.minimum(
            signature,
            shifted_perms[positions[start : start + _SHINGLE_STEP]].min(axis=0),
            out=signature,
        )
    return signature


def _count_pairwise_intersections(
    shingles: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes of concatenated sets, valid only off the diagonal."""
    order = np.argsort(shingles)
    starts = arrays.find_run_starts(shingles[order])
    doc_freqs = np.diff(starts, append=len(order))
    rows = words.owners(sizes)[order]
    starts = starts[doc_freqs > 1]
    doc_freqs = doc_freqs[doc_freqs > 1]
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for chunk in arrays.chunk_by_fixed_cost(len(starts), len(sizes), _TILE_CELLS):
        incidence = np.zeros((len(sizes), len(starts[chunk])), np.float32)
        incidence[
            rows[arrays.concat_ranges(starts[chunk], doc_freqs[chunk])],
            words.owners(doc_freqs[chunk]),
        ] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _assign_first_pass_tiles(blocked_candidates: DataFrame) -> DataFrame:
    """Pair each block with its parent and each of its children. The root is paired with itself."""
    block = col("block")
    last_block = col("blocks") - 1
    first_child = block * _FAN_OUT + 1
    parent = array(floor(greatest(block - 1, lit(0)) / _FAN_OUT))
    children = sequence(first_child, least(first_child + _FAN_OUT - 1, last_block))
    partners = when(first_child <= last_block, concat(parent, children)).otherwise(
        parent
    )
    paired = blocked_candidates.withColumn("partner", explode(partners))
    return paired.select(
        "node", *blocking.tile_assignment_columns(col("family"), col("partner"))
    )


def _find_unresolved_candidates(candidates: DataFrame) -> DataFrame:
    """Restrict candidates to the buckets that span multiple components and multiple blocks."""
    members = candidates.withColumn("bucket", explode("buckets")).drop("buckets")
    has_multiple = {
        name: F.min(name) < F.max(name) for name in ("component", "family", "block")
    }
    is_unresolved = has_multiple["component"] & (
        has_multiple["family"] | has_multiple["block"]
    )
    unresolved_buckets = (
        members.groupBy("bucket").agg(is_unresolved.alias("is_open")).filter("is_open")
    )
    members = members.join(
        prepare_for_skew_join(unresolved_buckets), "bucket", "left_semi"
    )
    by_node = members.groupBy("node", "weight", "family", "component")
    return by_node.agg(collect_list("bucket").alias("buckets"))


def _filter_linkable_candidates(
    candidates: DataFrame, shingle_sets: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Keep candidates whose component shares enough shingles with other components to match.

    The shared count is the component's distinct shingles minus those exclusive to it, which avoids
    a join on shingles.
    """
    shingle = explode("shingles").alias("shingle")
    component_shingles = (
        candidates.join(shingle_sets, "node").select("component", shingle).distinct()
    )
    shingle_stats = component_shingles.groupBy("shingle").agg(
        F.min("component").alias("only"), F.count("*").alias("n")
    )
    exclusive_shingles = shingle_stats.filter(col("n") == 1).select("only", lit(-1))
    signed_counts = component_shingles.select("component", lit(1).alias("sign")).union(
        exclusive_shingles
    )
    shared_counts = signed_counts.groupBy("component").agg(
        F.sum("sign").alias("common")
    )
    is_linkable = minhash.is_enough(col("common"), col("weight") - ROW_WEIGHT)
    return (
        candidates.join(prepare_for_skew_join(shared_counts), "component")
        .filter(is_linkable)
        .drop("common")
    )


def _assign_second_pass_tiles(candidates: DataFrame, total_weight: int) -> DataFrame:
    """Assign tiles covering all pairs that share a bucket, except pairs within a large component.

    Small candidate sets use smaller blocks so that each task still gets several tiles.
    """
    balanced_weight = total_weight // math.isqrt(
        8 * shuffle_partition_count(candidates.sparkSession)
    )
    block_weight = min(
        max(balanced_weight, FIRST_BLOCK_SHINGLES), SECOND_BLOCK_SHINGLES
    )
    large_component_id = when(F.sum("weight") > block_weight, col("component")).alias(
        "settled"
    )
    components = prepare_for_skew_join(
        candidates.groupBy("component").agg(large_component_id)
    )
    return blocking.assign_candidates_to_tiles(
        candidates.join(components, "component"), block_weight
    )


def _find_components(
    texts: DataFrame, unique_sketches: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Return `node` and `root` for each node in `unique_sketches` connected to a lower node ID."""

    def compute_shingle_lists(batch: pa.Array) -> pa.ListArray:
        batch_sets = minhash.shingle_sets(batch)
        return arrays.to_list_array(
            np.concatenate(batch_sets), list(map(len, batch_sets))
        )

    def find_edges(tile_assignments: DataFrame) -> DataFrame:
        return blocking.apply_per_tile(
            tile_assignments.join(shingle_sets, "node"),
            minhash.link_tile,
            ["node", "root"],
        )

    candidates = blocking.find_candidates(unique_sketches)
    candidate_texts = texts.join(
        materialize_for_join(candidates.select("node")), "node", "left_semi"
    )
    shingles = make_text_udf(compute_shingle_lists, "array<bigint>")("text").alias(
        "shingles"
    )
    shingle_sets = materialize(candidate_texts.select("node", shingles))
    blocked_candidates = materialize(
        blocking.assign_blocks(candidates, FIRST_BLOCK_SHINGLES)
    )
    components = connected_components(
        find_edges(_assign_first_pass_tiles(blocked_candidates))
    )

    labeled_candidates = blocking.with_component(blocked_candidates, "node", components)
    unresolved, count = materialize_with_count(
        _find_unresolved_candidates(labeled_candidates)
    )
    if not count:
        return components
    linkable = _filter_linkable_candidates(unresolved, shingle_sets, minhash)
    linkable, metrics = materialize_with_metrics(linkable, weight=F.sum("weight"))
    if not metrics["weight"]:
        return components
    return connected_components(
        components.union(
            find_edges(_assign_second_pass_tiles(linkable, metrics["weight"]))
        )
    )


def _find_duplicate_groups(docs: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Return `node`, shingle count (`size`) and `component` per document. IDs must be unique."""
    texts = docs.select(col("doc_id").cast("bigint").alias("node"), "text").dropna(
        subset="node"
    )
    schema = "node bigint, size bigint, fingerprint binary, buckets array<bigint>"
    sketches = materialize(texts.mapInArrow(minhash.sketch, schema))
    non_empty = sketches.filter(col("size") > 0)
    unique_sketches = materialize(
        non_empty.groupBy("fingerprint").agg(
            F.min("node").alias("node"),
            (F.max("size") + ROW_WEIGHT).alias("weight"),
            any_value("buckets").alias("buckets"),
        )
    )
    labeled_sketches = blocking.with_component(
        unique_sketches, "node", _find_components(texts, unique_sketches, minhash)
    )
    grouped = non_empty.join(
        labeled_sketches.select("fingerprint", "component"), "fingerprint"
    )
    empty = sketches.filter(col("size") == 0).select("node", "size", "node")
    return grouped.select("node", "size", "component").union(empty)


def find_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the lowest `doc_id` in the connected component) and `kept`.

    `docs` must have an integer `doc_id` and a `text` column. Text is tokenized on ASCII whitespace,
    and only ASCII letters are lowercased. A text that is null or has no words has no shingles and
    matches nothing. Rows with the same ID are treated as one document, using the text that sorts
    last. Rows with a null ID are kept but not compared, so their other two output columns are null.
    Long texts are not truncated. Empty input produces empty output, and other columns pass through
    unless an output column has the same name.
    """

    def build_result(match: Column) -> Column:
        return struct(
            match["size"].alias("n_shingles"),
            match["component"].alias("component_id"),
            match["component"].eqNullSafe(match["node"]).alias("kept"),
        )

    docs = deduplicate_by_id(docs, "doc_id", "text")
    return join_results(
        docs, col("doc_id"), _find_duplicate_groups(docs, minhash), build_result
    )


def find_duplicate_ids(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the `doc_id` of each document that `find_near_duplicates` would not mark as `kept`."""
    return _find_duplicate_ids(deduplicate_by_id(docs, "doc_id", "text"), minhash)


def _find_duplicate_ids(docs: DataFrame, minhash: MinHashConfig) -> DataFrame:
    return (
        _find_duplicate_groups(docs, minhash)
        .filter("node != component")
        .select(col("node").alias("doc_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` would mark as `kept`, unchanged."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    return filter_by_ids(docs, _find_duplicate_ids(docs, minhash), "left_anti")
