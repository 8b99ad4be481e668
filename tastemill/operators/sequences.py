"""Sequential pattern mining over the services that customers buy in different months.

A customer *supports* a sequence of services if they bought them in that order, in strictly
increasing months, regardless of other purchases. Sequences are extended one service at a time
(Pei et al., 2004). Only the earliest month in which a customer completed a sequence is tracked,
since that leaves the most room for extensions.

Purchases are aggregated once into one timeline per customer. Customer-sequence matches far
outnumber customers, so they are neither materialized nor shuffled: the frequent sequences are
broadcast to the timelines, and only the counts are aggregated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    inline,
    lag,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    try_divide,
)

from tastemill.operators.itemsets import MIN_SUPPORT, min_support_count
from tastemill.operators.skew import broadcast_if_small
from tastemill.session import single_row_df
from tastemill.sources.scratch import materialize_with_count

# Minimum support count: one customer is never enough for a rule, even in a small dataset.
MIN_CUSTOMERS = 2


def _build_timelines(purchases: DataFrame) -> DataFrame:
    """Build each user's `timeline` of `service`, `month` and that service's `previous` month."""
    distinct_purchases = (
        purchases.select("user_id", "service", "month")
        .distinct()
        .repartition("user_id")
    )
    previous_month = lag("month").over(
        Window.partitionBy("user_id", "service").orderBy("month")
    )
    return (
        distinct_purchases.withColumn("previous", coalesce(previous_month, lit("")))
        .groupBy("user_id")
        .agg(collect_list(struct("service", "month", "previous")).alias("timeline"))
    )


def _find_sequence_extensions(matches: DataFrame) -> DataFrame:
    """For each match, return every `service` bought after `since` and its first such `month`."""
    entries = matches.select("*", inline("timeline"))
    return entries.filter("previous <= since AND since < month")


def _match_sequences(
    timelines: DataFrame, sequences: DataFrame, sequence_count: int, length: int
) -> DataFrame:
    """Return one row per `timeline` and supported sequence (`list`), completed in month `since`.

    `sequences` has `sequence_count` rows of the given `length`, with their prefix IDs in `path`.
    """
    matches = timelines.select("timeline", "list", "since")
    for i in range(length):
        transitions = sequences.select(
            col("path")[i], col("services")[i], col("path")[i + 1]
        )
        transitions = broadcast_if_small(
            transitions.toDF("list", "service", "longer").distinct(), sequence_count
        )
        extended = _find_sequence_extensions(matches).join(
            transitions, ["list", "service"]
        )
        matches = extended.select("timeline", "longer", "month").toDF(*matches.columns)
    return matches


def mine_frequent_sequences(
    purchases: DataFrame, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Return all sequences of `services`, of any length, with a support of at least `min_support`.

    `customers` is the sequence's support count, `earlier_customers` that of the sequence without
    its last service, and `total` the number of users. Timeline size is bounded by one entry per
    service and month, regardless of purchase volume.
    """
    initial_state = {"list": lit(0).cast("bigint"), "since": lit("")}
    timelines, user_count = materialize_with_count(
        _build_timelines(purchases).withColumns(initial_state)
    )
    timelines = timelines.dropna(subset="user_id")
    min_count = max(min_support_count(user_count, min_support), MIN_CUSTOMERS)
    user_count_col = lit(user_count).cast("bigint")
    sequences = single_row_df(purchases.sparkSession).select(
        array().cast("array<string>").alias("services"),
        array("id").alias("path"),
        user_count_col.alias("customers"),
    )
    sequence_count, levels = 1, []
    while sequence_count:
        extensions = _find_sequence_extensions(
            _match_sequences(timelines, sequences, sequence_count, len(levels))
        )
        frequent = (
            extensions.groupBy("list", "service")
            .count()
            .filter(col("count") >= min_count)
        )
        next_level = frequent.join(
            sequences.withColumn("list", element_at("path", -1)), "list"
        ).select(
            array_append("services", col("service")).alias("services"),
            concat("path", array(monotonically_increasing_id())).alias("path"),
            col("count").alias("customers"),
            col("customers").alias("earlier_customers"),
        )
        sequences, sequence_count = materialize_with_count(next_level)
        levels.append(sequences)
    return (
        reduce(DataFrame.union, levels).drop("path").withColumn("total", user_count_col)
    )


def sequence_rules(purchases: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Derive an `earlier` -> `next_service` rule from each frequent multi-service sequence.

    `support` is `customers` as a fraction of all users, and `confidence` as a fraction of those who
    support the `earlier` prefix. Duplicate purchases and the order within a month have no effect.
    """
    services = col("services")
    return (
        mine_frequent_sequences(purchases, min_support)
        .filter(size(services) > 1)
        .select(
            F.slice(services, 1, size(services) - 1).alias("earlier"),
            element_at(services, -1).alias("next_service"),
            "customers",
            try_divide("customers", "total").alias("support"),
            (col("customers") / col("earlier_customers")).alias("confidence"),
        )
    )
