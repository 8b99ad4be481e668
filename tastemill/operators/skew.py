"""Partitioning helpers for joins and aggregations on skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import broadcast

from tastemill.operators.tiles import block_count_for, round_up_to_full_waves
from tastemill.session import task_slots

# Maximum row count for broadcasting a narrow table (a few numeric columns).
BROADCAST_ROWS = 1_000_000

# Estimated size of one row in a sort or an aggregation, measured in tile array elements.
_ENTRIES_PER_ROW = 2


def broadcast_if_small(df: DataFrame, row_count: float) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its estimated `row_count` is small enough."""
    return broadcast(df) if row_count <= BROADCAST_ROWS else df


def partition_count_for(row_count: float) -> int:
    """Return the partition count needed to sort or group `row_count` rows in bounded memory."""
    return block_count_for(row_count * _ENTRIES_PER_ROW)


def repartition_by_size(df: DataFrame, row_count: float, *keys: str) -> DataFrame:
    """Repartition up to `row_count` rows by `keys`, scaling the partition count to bound task size.

    Spark sizes tasks by compressed bytes, and narrow rows take many times that in memory.
    """
    return df.repartition(
        round_up_to_full_waves(
            partition_count_for(row_count), task_slots(df.sparkSession)
        ),
        *keys,
    )


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance a per-key aggregate before joining it back to rows that may have hot keys.

    Spark splits a skewed join key across tasks only if both sides come directly from a shuffle.
    A side that was just grouped by that key would reuse its partitioning, so that partitioning is
    discarded here. A materialized table does not need this.
    """
    return aggregated_df.hint("rebalance")


def group_for_collect_list(df: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys` for `collect_list`. Duplicate rows of hot keys must already be collapsed.

    Partial aggregation does not make lists smaller, so the rows are shuffled before aggregating.
    """
    return df.repartition(*keys).sortWithinPartitions(*keys).groupBy(*keys)


def repartition_for_join(
    df: DataFrame, row_count: float, keys_df: DataFrame, key_count: int
) -> DataFrame:
    """Repartition for an inner join with `keys_df`, pre-filtering if the keys can be broadcast."""
    if key_count <= BROADCAST_ROWS:
        df = df.join(broadcast(keys_df), keys_df.columns, "left_semi")
    return repartition_by_size(df, row_count, *keys_df.columns)
