from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm import collisions
from tastemill.sources.scratch import materialize
from tests.support import assert_rows

ITEM_SCHEMA = "node bigint, buckets array<bigint>"
BUCKETS = st.lists(
    st.sampled_from([-(2**63), -1, 0, 1, 5, 2**63 - 1]), min_size=1, max_size=12
)


@settings(deadline=None)
@given(st.lists(BUCKETS, max_size=4), st.integers(1, 9))
def test_member_is_colocated_with_another_iff_bucket_is_shared(
    buckets_per_task, num_partitions
):
    bucket_sizes = Counter()
    colocated_counts = Counter()
    for buckets in buckets_per_task:
        bucket_sizes.update(buckets)
        colocated_counts.update(
            zip(
                buckets, collisions.assign_partitions(np.array(buckets), num_partitions)
            )
        )
    assert all(
        (count > 1) == (bucket_sizes[bucket] > 1)
        for (bucket, _), count in colocated_counts.items()
    )


def test_skewed_bucket_is_spread_evenly_across_partitions():
    buckets = np.append(np.arange(20_000), np.full(10_000, -7))
    partition_sizes = np.bincount(collisions.assign_partitions(buckets, 50))
    assert partition_sizes.max() <= 1.01 * partition_sizes.mean()


def test_shared_buckets_match_brute_force_counts(table, monkeypatch):
    monkeypatch.setattr(collisions, "PART_MEMBERS", 40)
    monkeypatch.setattr(collisions, "_MOST_TASKS", 3)
    items = [
        (n, [n // 2 if n < 100 else n, 1000 + n % 170, *[-1] * (n % 2)])
        for n in range(200)
    ]
    bucket_sizes = Counter(bucket for _, buckets in items for bucket in buckets)
    items_df = materialize(table(ITEM_SCHEMA, [*items, (200, [])]).repartition(5))
    shared_df = collisions.find_shared_buckets(items_df, iter, bucket_sizes.total())
    expected = [
        (node, bucket)
        for node, buckets in items
        for bucket in buckets
        if bucket_sizes[bucket] > 1
    ]
    assert_rows(shared_df.selectExpr("node", "explode(buckets)"), expected)


def test_empty_input_has_no_shared_buckets(table):
    assert collisions.find_shared_buckets(table(ITEM_SCHEMA, []), iter, 0).isEmpty()
