"""Blocked comparison of items that share a hash bucket, without materializing candidate pairs.

Each item is assigned to a *family*, identified by the smallest node ID in any of its buckets, and
each family is split into *blocks* of bounded weight. A *tile* is a pair of blocks, or a single
block, that one task compares with one matrix multiplication. A group of near-duplicates is
therefore compared once rather than once per bucket, and regardless of its size, no task holds more
than two of its blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tastemill.functions import arrays
from tastemill.llm.frames import iter_sorted_groups
from tastemill.operators.skew import prepare_for_skew_join
from tastemill.session import shuffle_partition_count
from tastemill.sources.scratch import materialize

# Items are never split across blocks, so extra blocks for a very heavy item would only waste work.
_MAX_BLOCKS_PER_ITEM = 4

_RESULT_BATCH_ROWS = 1 << 16


def find_candidates(items_df: DataFrame) -> DataFrame:
    """Return the items that share a bucket with at least one other item.

    Expects the columns `node`, `weight` and `buckets`. The result keeps only the shared `buckets`
    and adds each item's `family`.
    """
    memberships_df = items_df.select(
        "node", "weight", explode("buckets").alias("bucket")
    )
    bucket_stats_df = memberships_df.groupBy("bucket").agg(
        F.min("node").alias("lowest"), count("*").alias("n")
    )
    collisions_df = memberships_df.join(
        prepare_for_skew_join(bucket_stats_df.filter(col("n") > 1)), "bucket"
    )
    return materialize(
        collisions_df.groupBy("node").agg(
            F.max("weight").alias("weight"),
            collect_list("bucket").alias("buckets"),
            F.min("lowest").alias("family"),
        )
    )


def assign_blocks(candidates_df: DataFrame, block_weight: int) -> DataFrame:
    """Add the number of `blocks` in each item's family, and the item's hash-assigned `block`."""
    capped_weight = least("weight", lit(_MAX_BLOCKS_PER_ITEM * block_weight))
    block_counts_df = candidates_df.groupBy("family").agg(
        ceil(F.sum(capped_weight) / block_weight).alias("blocks")
    )
    block = pmod(xxhash64("node"), col("blocks"))
    return candidates_df.join(
        prepare_for_skew_join(block_counts_df), "family"
    ).withColumn("block", block)


def tile_assignment_columns(other_family: Column, other_block: Column) -> list[Column]:
    """Return the `tile` key pairing an item's block with another, and its `left` and `right` flags.

    Both flags are true when a block is paired with itself.
    """
    own_key = concat_ws(".", "family", "block")
    other_key = concat_ws(".", other_family, other_block)
    tile_key = concat_ws(" ", least(own_key, other_key), greatest(own_key, other_key))
    return [
        tile_key.alias("tile"),
        (own_key <= other_key).alias("left"),
        (own_key >= other_key).alias("right"),
    ]


def assign_candidates_to_tiles(
    candidates_df: DataFrame, block_weight: int
) -> DataFrame:
    """Assign items to tiles so that any two that share a bucket are compared in exactly one tile.

    Returns `node` and the `tile_assignment_columns`. Items with the same non-null `settled` value
    do not need to be compared with each other, and form a separate family.
    """
    is_settled = isnotnull("settled")
    family = concat_ws(" ", when(is_settled, "settled"), coalesce("settled", "family"))
    blocked_df = assign_blocks(
        materialize(candidates_df.withColumn("family", family)), block_weight
    )
    memberships_df = blocked_df.withColumn("bucket", explode("buckets")).drop("buckets")
    other_family = struct("family", "blocks").alias("other")
    matches_df = memberships_df.join(
        prepare_for_skew_join(memberships_df.select("bucket", other_family).distinct()),
        "bucket",
    )
    matches_df = matches_df.filter(~is_settled | (col("family") != col("other.family")))
    matches_df = matches_df.select("node", "family", "block", "other").distinct()
    matches_df = matches_df.withColumn(
        "their_block", explode(sequence(lit(0), col("other.blocks") - 1))
    )
    return matches_df.select(
        "node", *tile_assignment_columns(col("other.family"), col("their_block"))
    )


def apply_per_tile(
    tiled_df: DataFrame,
    compare: Callable[[pa.Table], arrays.ColumnArrays],
    column_names: list[str],
) -> DataFrame:
    """Apply `compare` to the rows of each `tile` and return its output as bigint columns."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in arrays.rebatch(
            map(compare, iter_sorted_groups(batches, "tile")), _RESULT_BATCH_ROWS
        ):
            yield pa.record_batch(
                [column.astype(np.int64) for column in columns], column_names
            )

    partitioned_df = tiled_df.repartition(
        shuffle_partition_count(tiled_df.sparkSession), "tile"
    )
    schema = ", ".join(f"{name} bigint" for name in column_names)
    return partitioned_df.sortWithinPartitions("tile").mapInArrow(compare_tiles, schema)


def with_component(df: DataFrame, node_col: str, components_df: DataFrame) -> DataFrame:
    """Set `component` to the `connected_components` root of `node_col`, defaulting to the node."""
    roots_df = components_df.withColumnRenamed("node", node_col)
    joined_df = df.join(roots_df, node_col, "left")
    return joined_df.withColumn("component", coalesce("root", node_col)).drop("root")
