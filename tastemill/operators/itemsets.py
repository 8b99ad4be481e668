"""Frequent itemset mining over baskets."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    explode,
    get,
    lit,
    size,
    sort_array,
)

from tastemill.functions.keys import uniform
from tastemill.operators.cooccurrence import pair_sums
from tastemill.session import task_slots
from tastemill.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

MIN_SUPPORT = 0.01

# Number of standard errors the sampling margin must cover. Determines the sample size.
_SAMPLING_SIGMAS = 7


def min_support_count(num_baskets: int, min_support: float) -> int:
    """Return the minimum basket count that meets `min_support`.

    Uses exact arithmetic, so 7 of 100 baskets meet a support of 0.07.
    """
    if not 0 < min_support <= 1:
        raise ValueError(f"min_support must lie in (0, 1], not {min_support}")
    return max(1, math.ceil(Fraction(str(min_support)) * num_baskets))


def mine_frequent_itemsets(
    baskets: DataFrame, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Mine the itemsets that meet `min_support`. A basket's `items` must not contain duplicates.

    Returns the sorted `items`, the number of `baskets` containing them and the `total` basket count.
    """
    items = baskets.select("items").persist()
    try:
        num_baskets = items.count()
        # Subtract half a basket so FPGrowth's rounding cannot drop itemsets at the threshold.
        adjusted_support = (min_support_count(num_baskets, min_support) - 0.5) / max(
            num_baskets, 1
        )
        num_partitions = max(
            task_slots(baskets.sparkSession), items.rdd.getNumPartitions()
        )
        itemsets = (
            FPGrowth(minSupport=adjusted_support, numPartitions=num_partitions)
            .fit(items)
            .freqItemsets
        )
        return materialize(
            itemsets.select(
                sort_array("items").alias("items"),
                col("freq").alias("baskets"),
                lit(num_baskets).cast("bigint").alias("total"),
            )
        )
    finally:
        items.unpersist()


def mine_itemsets_by_sampling(
    baskets: DataFrame,
    min_support: float = MIN_SUPPORT,
    margin: float = 0.4,
    seed: int = 0,
) -> DataFrame:
    """Run `mine_frequent_itemsets` on a sample and verify on the full data (Toivonen, 1996).

    Candidates are mined from a deterministic sample, with the support threshold lowered by the
    fraction `margin`. They are then counted over all baskets, so supports are exact and there are
    no false positives. The sample is large enough that false negatives are extremely unlikely.
    """
    baskets, num_baskets = materialize_with_count(baskets.select("basket_id", "items"))
    sample_size = (_SAMPLING_SIGMAS / margin) ** 2 / min_support
    sample = baskets.filter(
        uniform(seed, "basket", "basket_id") * num_baskets < sample_size
    )
    candidates = (
        mine_frequent_itemsets(sample, min_support * (1 - margin))
        .select("items")
        .toDF("itemset")
    )
    return (
        join_contained_itemsets(baskets.groupBy("items").count(), candidates, "itemset")
        .groupBy(col("itemset").alias("items"))
        .agg(
            F.sum("count").alias("baskets"),
            lit(num_baskets).cast("bigint").alias("total"),
        )
        .filter(col("baskets") >= min_support_count(num_baskets, min_support))
    )


def count_frequent_pairs(
    basket_items: DataFrame, min_support: float = MIN_SUPPORT
) -> tuple[DataFrame, int]:
    """Return `pair_sums` of the frequent items in (`basket_id`, `item`) rows, and the basket count.

    Both items of a frequent pair must be frequent, so pruning infrequent items first is safe.
    """
    cells = materialize(
        basket_items.select(col("basket_id").alias("row"), "item").distinct()
    )
    num_baskets = cells.select("row").distinct().count()
    frequent_items, metrics = materialize_with_metrics(
        cells.groupBy("item")
        .count()
        .filter(col("count") >= min_support_count(num_baskets, min_support)),
        items=count("*"),
        cells=F.sum("count"),
    )
    frequent_cells = cells.join(frequent_items, "item", "left_semi")
    return (
        pair_sums(frequent_cells, metrics["cells"] or 0, metrics["items"]),
        num_baskets,
    )


def join_contained_itemsets(
    baskets: DataFrame, itemsets: DataFrame, itemset_col: str
) -> DataFrame:
    """Join each basket to the rows of `itemsets` whose itemset is a subset of its `items`.

    Only the first item of each itemset is used as the join key, which avoids duplicate matches.
    """
    return (
        baskets.withColumn("_anchor", explode("items"))
        .join(itemsets.withColumn("_anchor", get(itemset_col, 0)), "_anchor")
        .filter(size(array_except(itemset_col, "items")) == 0)
        .drop("_anchor")
    )
