"""Streaming jobs on the raw purchase log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    isnull,
    lit,
    size,
    sort_array,
)

from tastemill.operators.baskets import clean_purchases
from tastemill.operators.cooccurrence import pair_sums
from tastemill.operators.itemsets import MIN_SUPPORT
from tastemill.operators.rules import pair_rules, recommend_for_items
from tastemill.session import single_row_df
from tastemill.sources.scratch import materialize_with_metrics
from tastemill.streaming.base import StreamJob

_PURCHASE_KEY = ["user_id", "service", "created_at"]


class MonthlyBaskets(StreamJob):
    """Maintains each basket's `items`, deduplicated `purchases` count and `last_purchase` time."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "basket_id string, items array<string>, purchases bigint, last_purchase timestamp_ntz"
        self.baskets = self._state("baskets", schema, "basket_id")

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        return (
            clean_purchases(stream_df)
            .dropDuplicates(_PURCHASE_KEY)
            .groupBy("basket_id")
            .agg(
                sort_array(collect_set("service")).alias("items"),
                count("*").alias("purchases"),
                F.max("created_at").alias("last_purchase"),
            )
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.baskets.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.baskets.read()


class PairRules(StreamJob):
    """Derives association rules between service pairs from incrementally updated basket counts.

    When a basket changes, its previous pair counts are retracted and its current ones are added.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_support: float = MIN_SUPPORT
    ):
        super().__init__(spark, folder)
        self.min_support = min_support
        self.baskets = self._state(
            "baskets",
            "month string, user_id bigint, items array<string>",
            "month",
            "user_id",
        )
        self.pairs = self._state(
            "pair_counts", "item_1 string, item_2 string, n bigint", "item_1", "item_2"
        )
        self.total = self._table("basket_total", "baskets bigint")

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        grouped_purchases = clean_purchases(stream_df).groupBy("month", "user_id")
        return grouped_purchases.agg(collect_set("service").alias("items"))

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        current_df = self.baskets.upsert(batch_df, batch_id)
        items_df = current_df.select("month", explode("items").alias("service"))
        stats_df = items_df.agg(F.min("month"), approx_count_distinct("service"))
        min_month, num_services = stats_df.first()
        # The month filter lets file statistics skip files that contain only earlier months.
        previous_df = self.baskets.rows_of(current_df, batch_id - 1).filter(
            col("month") >= lit(min_month)
        )
        joined_df, metrics = materialize_with_metrics(
            current_df.join(
                previous_df.withColumnRenamed("items", "before"),
                list(self.baskets.key),
                "left",
            ),
            cells=coalesce(F.sum(size("items")), lit(0)),
            new_baskets=count_if(isnull("before")),
        )

        def count_pairs(items_col: str) -> DataFrame:
            row_key = concat_ws("_", *self.baskets.key).alias("row")
            cells_df = joined_df.select(row_key, explode(items_col).alias("item"))
            return pair_sums(cells_df, metrics["cells"], num_services)

        deltas_df = count_pairs("items").union(
            count_pairs("before").withColumn("n", -col("n"))
        )
        net_deltas_df = (
            deltas_df.groupBy(*self.pairs.key)
            .agg(F.sum("n").alias("n"))
            .filter("n != 0")
        )
        self.pairs.add(net_deltas_df, batch_id)
        total = lit(self._total(batch_id - 1) + metrics["new_baskets"]).cast("bigint")
        self.total.replace(
            single_row_df(self.spark).select(total.alias("baskets")), batch_id
        )

    def _total(self, batch_id: int) -> int:
        return sum(row.baskets for row in self.total.read(batch_id).take(1))

    def result(self) -> DataFrame:
        # The total is written last, so its latest batch has been committed to every table.
        batch_id = self.total.last_number()
        return pair_rules(
            self.pairs.read(batch_id), self._total(batch_id), self.min_support
        )


class PurchaseRecommendations(StreamJob):
    """Deduplicates purchases and enriches each with the top recommended service."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        offer_schema = "recommended string, lift double"
        self.offers = self._table("offers", f"service string, {offer_schema}")
        self.answers = self._table(
            "answers",
            f"user_id bigint, service string, created_at timestamp_ntz, {offer_schema}",
        )
        self._offers_in_use: DataFrame | None = None

    def use_rules(self, rules_df: DataFrame) -> PurchaseRecommendations:
        """Use these rules from the next query start. The stored rules apply until replaced."""
        top_offers_df = recommend_for_items(rules_df, count=1)
        self.offers.replace(
            top_offers_df.select(col("seed").alias("service"), "recommended", "lift")
        )
        return self

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        self._offers_in_use = self.offers.read()
        return clean_purchases(stream_df).select(_PURCHASE_KEY).dropDuplicates()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.answers.append(
            batch_df.join(self._offers_in_use, "service", "left"), batch_id
        )

    def result(self) -> DataFrame:
        return self.answers.read()
