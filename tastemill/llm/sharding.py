"""Size-balanced sharding using sampled split points (as in sample sort; Blelloch et al., 1991).

Each record's position is a sort key built from a hash of its text followed by a hash of its id.
This mixes the sources while keeping identical texts adjacent. Split points are quantiles of a
size-weighted sample of positions. The resulting ranges are measured exactly, and oversized ones are
resampled and split again. A large group of duplicates gets dedicated ranges, all assigned to the
same shard. Slots are numbered per range, so no task ever holds an entire shard or large duplicate
group. Only the samples and one row per range are collected to the driver.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    least,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from tastemill.functions import arrays
from tastemill.functions.keys import uniform
from tastemill.llm.frames import get_unused_column_name
from tastemill.sources.scratch import materialize

# Bytes counted per record in addition to its text.
RECORD_OVERHEAD_BYTES = 8

MAX_RANGE_BYTES = 512 << 20

# Minimum number of splits for an oversized range, and the number of records sampled per split.
MIN_SPLITS = 16
SAMPLES_PER_SPLIT = 8

# The low bits of a position come from the id hash, and the rest from the text hash.
_ID_MASK = (1 << 22) - 1


class _RangeStats(NamedTuple):
    """Exact bounds, byte sizes and row counts of the non-empty ranges, sorted by position."""

    lowest: np.ndarray
    highest: np.ndarray
    size: np.ndarray
    rows: np.ndarray


def _lookup_by_range(
    position: Column, starts: np.ndarray, **values: np.ndarray
) -> Column:
    """Return a struct column of the integer `values` for the range containing each position."""

    def lookup_values(positions: pa.Array) -> pa.Array:
        range_idx = np.searchsorted(starts, positions.to_numpy(), "right") - 1
        return pa.StructArray.from_arrays(
            [array[range_idx] for array in values.values()], list(values)
        )

    return arrow_udf(lookup_values, ", ".join(f"{name} bigint" for name in values))(
        position
    )


def _collect_range_stats(records_df: DataFrame, range_key: Column) -> _RangeStats:
    stats_df = records_df.groupBy(range_key.alias("range")).agg(
        F.min("position").alias("lowest"),
        F.max("position").alias("highest"),
        F.sum("size").alias("size"),
        count("*").alias("rows"),
    )
    sorted_stats = stats_df.toArrow().sort_by("lowest")
    return _RangeStats(
        *(arrays.values(sorted_stats, name) for name in _RangeStats._fields)
    )


def _count_required_splits(ranges: _RangeStats, max_bytes: float) -> np.ndarray:
    """Return the number of splits per range, targeting half of `max_bytes` per split.

    Ranges that are within the limit or cannot be split get 0.
    """
    needs_split = (ranges.size > max_bytes) & (ranges.lowest < ranges.highest)
    split_counts = np.minimum(np.ceil(2 * ranges.size / max_bytes), ranges.rows)
    return needs_split * np.maximum(split_counts, MIN_SPLITS).astype(np.int64)


def _sample_split_points(
    records_df: DataFrame, ranges: _RangeStats, split_counts: np.ndarray, attempt: int
) -> list[np.ndarray]:
    """Return size-weighted quantiles of sampled positions for each range that needs splitting."""
    range_info = _lookup_by_range(
        col("position"),
        ranges.lowest,
        samples=split_counts * SAMPLES_PER_SPLIT,
        size=ranges.size,
    )
    sample_prob = least(
        col("size") / col("range.size") * col("range.samples"), lit(1.0)
    )
    sample = (
        records_df.withColumn("range", range_info)
        .filter(uniform(attempt, "splitter", "position") < sample_prob)
        .groupBy("position")
        .agg(F.sum(ceil(col("size") / sample_prob)).alias("weight"))
        .toArrow()
        .sort_by("position")
    )
    positions = arrays.values(sample, "position")
    weights = arrays.values(sample, "weight")
    split_points = []
    for i in np.flatnonzero(split_counts):
        lowest = ranges.lowest[i]
        highest = ranges.highest[i]
        in_range = slice(
            positions.searchsorted(lowest), positions.searchsorted(highest, "right")
        )
        # Always include the highest position, so the range is split even if the sample is empty.
        cum_weights = np.cumsum(np.append(weights[in_range], 1))
        target_weights = np.linspace(0, cum_weights[-1], split_counts[i] + 1)[1:]
        quantiles = np.append(positions[in_range], highest)[
            cum_weights.searchsorted(target_weights)
        ]
        is_single_text = (lowest | _ID_MASK) == (highest | _ID_MASK)
        split_points.append(
            quantiles if is_single_text else _align_split_points(quantiles)
        )
    return split_points


def _align_split_points(quantiles: np.ndarray) -> np.ndarray:
    """Move each split point to the start of its group of identical texts.

    A group containing multiple split points is also split at its end, giving it a dedicated range.
    """
    group_starts, counts = np.unique(quantiles & ~_ID_MASK, return_counts=True)
    return np.append(group_starts, group_starts[counts > 1] + _ID_MASK + 1)


def _refine_ranges(
    records_df: DataFrame, full_range: _RangeStats, max_bytes: float
) -> _RangeStats:
    """Split `full_range` repeatedly until no splittable range exceeds `max_bytes`."""
    ranges, attempt = full_range, 0
    while (split_counts := _count_required_splits(ranges, max_bytes)).any():
        split_points = _sample_split_points(
            records_df, ranges, split_counts, attempt := attempt + 1
        )
        starts = arrays.distinct(np.concatenate((ranges.lowest, *split_points)))
        ranges = _collect_range_stats(
            records_df, _lookup_by_range(col("position"), starts, start=starts)["start"]
        )
    return ranges


def _assign_ranges_to_shards(
    ranges: _RangeStats, num_shards: int, tolerance_bytes: float
) -> np.ndarray:
    """Return the shard id of each range. Ranges of the same text are assigned as one group.

    Groups larger than `tolerance_bytes` are assigned first, largest first, to the least loaded
    shard. The rest fill the shards to a common target size in position order, so shard boundaries
    fall at quantiles of the remaining data.
    """
    group_starts = arrays.find_run_starts(ranges.highest | _ID_MASK)
    sizes = np.add.reduceat(ranges.size, group_starts)
    is_large = sizes > tolerance_bytes
    shard_ids = np.zeros(len(sizes), np.int64)
    load_heap = [(0, shard_id) for shard_id in range(num_shards)]
    for group in np.argsort(-sizes, kind="stable")[: is_large.sum()]:
        load, shard_ids[group] = load_heap[0]
        heapq.heapreplace(load_heap, (load + sizes[group], shard_ids[group]))
    used_bytes = np.bincount(shard_ids[is_large], sizes[is_large], num_shards)
    small_sizes = sizes[~is_large]
    target_size = np.min(
        (np.cumsum(np.sort(used_bytes)) + small_sizes.sum())
        / np.arange(1, num_shards + 1)
    )
    shard_ends = np.cumsum(np.maximum(target_size - used_bytes, 0))
    shard_ids[~is_large] = shard_ends.searchsorted(
        np.cumsum(small_sizes) - small_sizes / 2
    )
    return np.repeat(shard_ids, np.diff(group_starts, append=len(ranges.size)))


def _compute_slot_offsets(row_counts: np.ndarray, shard_ids: np.ndarray) -> np.ndarray:
    """Return the number of rows that precede each range within its shard."""
    order = np.argsort(shard_ids, kind="stable")
    offsets = np.cumsum(row_counts[order]) - row_counts[order]
    return (offsets - offsets[shard_ids[order].searchsorted(shard_ids[order])])[
        np.argsort(order)
    ]


def assign_shards(
    docs: DataFrame,
    shards: int,
    *,
    tolerance: float = 0.01,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add each row's `size` in bytes, `shard`, and `slot` within the shard (consecutive from 0).

    Identical texts always share a shard. Shard sizes deviate from the mean by at most the fraction
    `tolerance`, unless records or duplicate groups larger than this margin overfill a shard on
    their own. Such a shard receives nothing else, and the rest are balanced within the same margin.

    Every row gets a unique slot. A null text counts as zero bytes, and a null id is treated like
    any other id. Rows with the same id and text stay together as if they were one record. With
    fewer records than shards, some shards are empty. Texts are never split, however long. Empty
    input gives empty output. Other columns pass through unless an output column has the same name.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    size = coalesce(octet_length(text), lit(0)).cast("bigint") + RECORD_OVERHEAD_BYTES
    id_bits = xxhash64(key).bitwiseAND(_ID_MASK)
    position = xxhash64(text).bitwiseAND(~_ID_MASK).bitwiseOR(id_bits)
    records_df = materialize(
        docs.select(position.alias("position"), size.alias("size"))
    )
    full_range = _collect_range_stats(records_df, lit(0))
    tolerance_bytes = max(tolerance * full_range.size.sum() / shards, 1)
    ranges = _refine_ranges(
        records_df, full_range, min(tolerance_bytes, MAX_RANGE_BYTES)
    )
    shard_ids = _assign_ranges_to_shards(ranges, shards, tolerance_bytes)
    slot_offsets = _compute_slot_offsets(ranges.rows, shard_ids)

    record_col = get_unused_column_name(docs)
    docs = docs.withColumn(
        record_col, struct(position.alias("position"), size.alias("size"))
    )
    range_col = get_unused_column_name(docs)
    position = col(record_col)["position"]
    range_info = _lookup_by_range(
        position, ranges.lowest, start=ranges.lowest, shard=shard_ids, slot=slot_offsets
    )
    row_number = F.row_number().over(
        Window.partitionBy(col(range_col)["start"]).orderBy(position, key)
    )
    output_columns = {
        "size": col(record_col)["size"],
        "shard": col(range_col)["shard"].cast("int"),
        "slot": col(range_col)["slot"] + row_number - 1,
    }
    return (
        docs.withColumn(range_col, range_info)
        .withColumns(output_columns)
        .drop(record_col, range_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
