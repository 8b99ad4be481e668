"""Hash collision detection: separate the few shared buckets from the many singleton buckets.

With many hash tables, an item's bucket IDs take more space than the item itself. They are therefore
packed into arrays and shuffled only once, to logical partitions (`part`) of bounded size, where
sorting groups equal buckets together.

To detect a collision, an item only needs to be co-located with one other item from its bucket. Each
task therefore distributes a bucket's items in pairs: the first pair goes to the bucket's hash
partition, along with the first pairs from other tasks, and the rest go round-robin to subsequent
partitions. This avoids skew by spreading a hot bucket across all partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tastemill.functions import arrays
from tastemill.llm.frames import iter_sorted_groups
from tastemill.operators.tiles import round_up_to_full_waves
from tastemill.session import task_slots
from tastemill.sources.scratch import materialize

# Approximate number of (item, bucket) memberships sorted at once, before and after the shuffle.
PART_MEMBERS = 1 << 20

# Maximum number of tasks. Beyond this, a task processes several logical partitions sequentially.
_MOST_TASKS = 100_000

# Maps batches of input rows to batches with `node` and `buckets` columns.
BucketHasher = Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]


def _explode_memberships(items: pa.RecordBatch) -> arrays.ColumnArrays:
    bucket_counts = arrays.spans(items, "buckets")[1]
    return arrays.values(items, "node").repeat(
        bucket_counts
    ), arrays.flatten_list_column(items, "buckets")


def assign_partitions(buckets: np.ndarray, num_partitions: int) -> np.ndarray:
    """Return each membership's partition ID. A bucket's unpaired last item joins its last pair."""
    order = np.argsort(buckets, kind="stable")
    pair_idx = np.empty(len(buckets), np.int64)
    positions = arrays.places(buckets[order])
    is_last = np.append(positions[1:] == 0, True)
    pair_idx[order] = np.maximum(positions - is_last, 0) // 2
    return (buckets % num_partitions + pair_idx) % num_partitions


def _pack_partitions(
    items: Iterable[pa.RecordBatch], num_partitions: int
) -> Iterator[pa.RecordBatch]:
    for nodes, buckets in arrays.rebatch(
        map(_explode_memberships, items), PART_MEMBERS
    ):
        partition_ids = assign_partitions(buckets, num_partitions)
        order = np.argsort(partition_ids, kind="stable")
        starts = arrays.find_run_starts(partition_ids[order])
        sizes = np.diff(starts, append=len(order))
        list_columns = (
            arrays.to_list_array(column[order], sizes) for column in (nodes, buckets)
        )
        yield pa.record_batch(
            [partition_ids[order[starts]], *list_columns], ["part", "nodes", "buckets"]
        )


def _find_collisions(parcels: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for partition in iter_sorted_groups(parcels, "part"):
        nodes = arrays.flatten_list_column(partition, "nodes")
        buckets = arrays.flatten_list_column(partition, "buckets")
        order = np.argsort(buckets)
        bucket_sizes = np.diff(
            arrays.find_run_starts(buckets[order]), append=len(order)
        )
        collision_idx = order[np.repeat(bucket_sizes > 1, bucket_sizes)]
        collision_idx = collision_idx[np.argsort(nodes[collision_idx])]
        colliding_nodes, counts = np.unique(nodes[collision_idx], return_counts=True)
        columns = {
            "node": colliding_nodes,
            "buckets": arrays.to_list_array(buckets[collision_idx], counts),
        }
        yield pa.record_batch(columns)


def find_shared_buckets(
    rows: DataFrame, hasher: BucketHasher, num_memberships: int
) -> DataFrame:
    """Return each `node` with the `buckets` it shares with other nodes, possibly over several rows.

    `num_memberships` estimates the total number of (node, bucket) pairs that `hasher` produces.
    `rows` must be materialized, so that a retried task assigns the same partitions as its first
    attempt.
    """
    num_partitions = round_up_to_full_waves(
        1 + num_memberships // PART_MEMBERS, task_slots(rows.sparkSession)
    )
    schema = "part bigint, nodes array<bigint>, buckets array<bigint>"
    packed_df = rows.mapInArrow(
        lambda batches: _pack_partitions(hasher(batches), num_partitions), schema
    )
    num_tasks = min(num_partitions, _MOST_TASKS)
    partitioned_df = packed_df.repartitionById(
        num_tasks, (col("part") % num_tasks).cast("int")
    )
    sorted_df = partitioned_df.sortWithinPartitions("part")
    return materialize(
        sorted_df.mapInArrow(_find_collisions, "node bigint, buckets array<bigint>")
    )
