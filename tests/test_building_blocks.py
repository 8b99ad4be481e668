"""Tests for ranking, tiling, skew joins and connected components."""

import random
from collections import Counter
from itertools import accumulate, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from tastemill.operators import ranking, tiles
from tastemill.operators.components import connected_components
from tastemill.operators.ranking import rank_rows, with_running_total, top_k
from tastemill.operators.skew import prepare_for_skew_join
from tests.brute_force import components
from tests.support import assert_rows


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(1)
    rows = [(rng.choice(["a", "b", None]), rng.randrange(50)) for _ in range(1200)]
    return rows + [("hot", 7)] * 1200


def reference_row_numbers(rows):
    counts = Counter()
    for key, value in sorted(rows, key=lambda row: -row[1]):
        counts[key] += 1
        yield key, value, counts[key]


@pytest.mark.parametrize(
    "group_rows", [100, 1200, 5000], ids=["slices", "small groups", "small"]
)
def test_ranks_are_contiguous_across_partitions_including_null_keys(
    table, skewed, many_partitions, monkeypatch, group_rows
):
    monkeypatch.setattr(ranking, "GROUP_ROWS", group_rows)
    df = table("key string, value bigint", skewed)
    assert_rows(rank_rows(df, ["key"], [desc("value")]), reference_row_numbers(skewed))


def test_duplicate_rows_are_spread_across_range_partitions(
    table, skewed, many_partitions
):
    df, _ = ranking._with_row_ids(table("key string, value bigint", skewed))
    partitioned_df = ranking._range_partition(df, ["key"], ["value"], lit(1))
    assert (
        partitioned_df.groupBy("_slice").count().agg(F.max("count")).first()[0]
        < len(skewed) / 4
    )


@pytest.mark.parametrize("k", [3, 1100])
def test_top_k_with_small_and_large_k(table, skewed, k):
    top_df = top_k(
        table("key string, value bigint", skewed), ["key"], [desc("value")], k
    )
    assert_rows(top_df, [row for row in reference_row_numbers(skewed) if row[2] <= k])


def test_global_ranks_and_running_totals(table, many_partitions):
    weights = [n % 5 for n in range(500)]
    df = table("at bigint, weight bigint", enumerate(weights))
    assert_rows(rank_rows(df.select("at"), [], ["at"]), zip(range(500), range(1, 501)))
    totals_df = with_running_total(df, [], ["at"], "weight", "total")
    assert_rows(totals_df, zip(range(500), weights, accumulate(weights)))


TILE_PAIR_SCHEMA = "a bigint, b bigint, size bigint"
LEFT = [(n, 0 if n < 60 else n % 4) for n in range(90)]
RIGHT = [(n, 0 if n < 50 else 2 + n % 4) for n in range(70)]


@pytest.fixture
def meet():
    """Return a kernel that emits every pair in a tile, with the row count of its larger side."""

    def kernel(left, right):
        pairs = list(product(left["id"].to_pylist(), right["id"].to_pylist()))
        size = max(left.num_rows, right.num_rows)
        yield *np.array(pairs).T, np.full(len(pairs), size)

    return kernel


@pytest.fixture
def side(table):
    return lambda rows: tiles.TileInput(
        table("id bigint, bucket int", rows), "id", lit(20)
    )


def test_connected_components_on_long_chain_star_and_self_loop(table, many_partitions):
    chain = random.Random(3).sample(range(-150, 150), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1200, n) for n in range(1000, 1200)),
        (7000, 7000),
        (801, 800),
    ]
    roots = components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        table("a bigint, b bigint", edges).repartition(8)
    )
    assert_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_aqe_splits_skewed_partition_when_joining_to_aggregate(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    df = session.range(0, 90_000, 1, 8).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined_df = df.join(prepare_for_skew_join(df.groupBy("key").count()), "key")
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
