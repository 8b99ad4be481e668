"""Skew-safe ranking and running totals that avoid processing a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from tastemill.functions.keys import lookup_by_index
from tastemill.sources.scratch import materialize, materialize_with_count

SortOrder = Sequence[Column | str]

# Maximum number of rows in a group that is ranked by a single task.
GROUP_ROWS = 500_000


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int, name: str = "rank"
) -> DataFrame:
    """Return the top `k` rows of each group, ranked from 1.

    Spark's window group limit trims each group to `k` rows per task before the shuffle, but only
    up to a configured threshold. A larger `k` falls back to filtering a full distributed ranking.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = rank_rows(df, keys, order_by, name).filter(col(name) <= k)
        return ranked.withColumn(name, col(name).cast("int"))
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(name, rank).filter(col(name) <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_k(df, keys, order_by, 1, "_place").drop("_place")


def rank_rows(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, name: str = "rank"
) -> DataFrame:
    """Assign row numbers from 1 within each group, or globally if `keys` is empty.

    Uses a regular window function when there are keys and no group exceeds `GROUP_ROWS`.
    """
    rows, row_count = _with_row_ids(df)
    if keys and (row_count <= GROUP_ROWS or not _has_large_group(rows, keys)):
        rank = row_number().over(
            Window.partitionBy(*keys).orderBy(*order_by, "_serial")
        )
    else:
        rows = _range_partition(rows, keys, order_by, lit(1))
        rank = col("_before") + col("_serial") - col("_first") + 1
    return rows.select(*df.columns, rank.cast("bigint").alias(name))


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, weight: str, name: str
) -> DataFrame:
    """Add a per-group running total of the integer column `weight`, including the current row."""
    rows, _ = _with_row_ids(df)
    window = Window.partitionBy("_slice", *keys).orderBy("_serial")
    running_total = col("_before") + F.sum(weight).over(window)
    return _range_partition(rows, keys, order_by, col(weight)).select(
        *df.columns, running_total.alias(name)
    )


def _with_row_ids(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` with a unique `_serial` row ID and return it with its row count."""
    return materialize_with_count(
        df.withColumn("_serial", monotonically_increasing_id())
    )


def _has_large_group(rows: DataFrame, keys: Sequence[str]) -> bool:
    group_sizes = rows.groupBy(*keys).agg(count("*").alias("_size"))
    return not group_sizes.filter(col("_size") > GROUP_ROWS).isEmpty()


def _range_partition(
    rows: DataFrame, keys: Sequence[str], order_by: SortOrder, weight: Column
) -> DataFrame:
    """Range-partition and sort the output of `_with_row_ids` to spread large groups across tasks.

    Each row gets its partition ID (`_slice`), a row ID that is consecutive within the partition
    (`_serial`), its group's first row ID in that partition (`_first`), and its group's total weight
    in all preceding partitions (`_before`).
    """
    sort_cols = [*keys, *order_by, "_serial"]
    partitioned = materialize(
        rows.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    agg_exprs = [F.min("_serial").alias("_first"), F.sum(weight).alias("_weight")]
    if not keys:
        # Safe to collect: one row per partition.
        partition_stats = {
            pid: stats
            for pid, *stats in partitioned.groupBy("_slice").agg(*agg_exprs).collect()
        }
        first_ids, weights = zip(
            *(
                partition_stats.get(pid, (0, 0))
                for pid in range(max(partition_stats, default=0) + 1)
            )
        )
        offset = lookup_by_index(accumulate(weights, initial=0), "_slice")
        return partitioned.withColumns(
            {"_first": lookup_by_index(first_ids, "_slice"), "_before": offset}
        )
    # Wrap the keys in a struct to make the join null-safe.
    partitioned = partitioned.withColumn("_group", struct(*keys))
    cumulative_weight = F.sum("_weight").over(
        Window.partitionBy("_group").orderBy("_slice")
    )
    partition_stats = partitioned.groupBy("_group", "_slice").agg(*agg_exprs)
    return partitioned.join(
        partition_stats.withColumn("_before", cumulative_weight - col("_weight")),
        ["_group", "_slice"],
    )
