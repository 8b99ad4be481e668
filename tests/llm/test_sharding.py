import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id, xxhash64

from tastemill.llm import sharding
from tests.llm.samples import random_text
from tests.support import assert_rows


def checked_shard_sizes(rows):
    """Validate row sizes and slot contiguity, then return each shard's size in bytes."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        assert row.size == len((row.text or "").encode()) + 8
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


@pytest.fixture(scope="module")
def skewed(documents):
    rng = random.Random(1)
    texts = [random_text(rng, rng.choice([1, 5, 40]), "cc") for _ in range(6000)]
    return documents(
        texts + texts[:500] + [random_text(rng, 20)] * 4000 + [None, ""] * 100
    )


@pytest.mark.parametrize("shards, overfull", [(2, 0), (7, 1)])
def test_duplicate_texts_share_a_shard_under_heavy_skew(
    skewed, many_partitions, shards, overfull
):
    assigned_df = sharding.assign_shards(skewed, shards)
    rows = assigned_df.withColumn("task", spark_partition_id()).collect()
    sizes, [(hot_text, _)] = checked_shard_sizes(rows), Counter(
        row.text for row in rows
    ).most_common(1)
    assert sorted(sizes) == list(range(shards))
    assert len({(row.text, row.shard) for row in rows}) == len(
        {row.text for row in rows}
    )
    assert len({row.task for row in rows if row.text == hot_text}) > 4

    tolerance = 0.01 * sizes.total() / shards
    balanced_sizes = sorted(sizes.values())[: shards - overfull]
    assert all(
        abs(size - sum(balanced_sizes) / len(balanced_sizes)) <= tolerance
        for size in balanced_sizes
    )
    assert not overfull or max(sizes.values()) == sum(
        row.size for row in rows if row.text == hot_text
    )


def test_duplicate_pairs_share_a_shard_regardless_of_size(documents):
    texts = [f"{n} " * (50 + n) for n in range(60)]
    rows = sharding.assign_shards(documents(texts * 2), 24).collect()
    assert len({(row.text, row.shard) for row in rows}) == 60
    assert len(checked_shard_sizes(rows)) == 24


def test_shards_match_global_sort_within_boundary_tolerance(documents):
    docs_df = documents([f"{n} " * (1 + n % 3) for n in range(9000)])
    rows = sharding.assign_shards(docs_df, 5).orderBy(xxhash64("text")).collect()
    assert [row[-2:] for row in rows] == sorted(row[-2:] for row in rows)
    mean_size = checked_shard_sizes(rows).total() / 5
    offset = 0.0
    for row in rows:
        midpoint = offset + row.size / mean_size / 2
        offset = offset + row.size / mean_size
        assert row.shard == int(midpoint) or abs(midpoint - round(midpoint)) <= 0.005


def test_assignment_is_independent_of_partitioning(skewed):
    expected = sharding.assign_shards(skewed.coalesce(1), 3).collect()
    assert_rows(sharding.assign_shards(skewed.repartition(5), 3), expected)


def test_assigns_slots_to_oversized_duplicate_and_null_records(table):
    rows = [(1, "x" * 100_000), (2, "a"), (2, "a"), (None, None), (None, None), (3, "")]
    assigned_rows = sharding.assign_shards(
        table("doc_id bigint, text string", rows), 24
    ).collect()
    assert Counter((row.doc_id, row.text) for row in assigned_rows) == Counter(rows)
    assert set(checked_shard_sizes(assigned_rows)) <= set(range(24))


def test_write_shards_preserves_all_rows(spark, skewed, tmp_path):
    assigned_df = sharding.assign_shards(skewed, 4)
    sharding.write_shards(assigned_df, str(tmp_path / "shards"))
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 4
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(written_df.select(assigned_df.columns), assigned_df.collect())
