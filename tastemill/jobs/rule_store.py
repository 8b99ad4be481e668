"""Incrementally updated baskets and association rules, without rereading earlier purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_union, coalesce, isnull, sort_array, when

from tastemill.jobs.output import Output
from tastemill.operators.baskets import clean_purchases, monthly_baskets
from tastemill.operators.itemsets import MIN_SUPPORT
from tastemill.operators.rules import METRICS, mine_rules
from tastemill.sources.scratch import clears_scratch, materialize
from tastemill.sources.state import BUCKETS, KeyedState
from tastemill.sources.stored import StoredTable
from tastemill.sources.tables import InputFormat, read_purchases

_SIDE_COLUMNS = ["antecedent", "consequent"]


class RuleStore:
    """Basket and rule tables under `base_path`. Batches are numbered from 0 and applied in order.

    `rules` is written last, so it acts as the commit marker for a batch. Each batch builds on the
    previous batch's version of the baskets, so an interrupted batch is safe to retry.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        min_support: float = MIN_SUPPORT,
        buckets: int = BUCKETS,
    ):
        self.min_support = min_support
        basket_schema = "user_id bigint, month string, items array<string>"
        key_columns = ("user_id", "month")
        self.baskets = KeyedState(
            spark, f"{base_path}/baskets", basket_schema, key_columns, buckets
        )
        rule_fields = [f"{side} array<string>" for side in _SIDE_COLUMNS] + [
            f"{m} double" for m in METRICS
        ]
        self.rules = StoredTable(spark, f"{base_path}/rules", ", ".join(rule_fields))

    def apply(self, batch: int, purchases: DataFrame) -> None:
        """Upsert a batch of raw purchases and re-mine the rules. Skip batches already applied."""
        if not self.rules.awaits(batch):
            return
        key_columns = list(self.baskets.key)
        incoming_df = materialize(
            monthly_baskets(clean_purchases(purchases)).select(*key_columns, "items")
        )
        existing_df = self.baskets.rows_of(incoming_df, batch - 1).withColumnRenamed(
            "items", "earlier"
        )
        merged_items = sort_array(
            array_union("items", coalesce("earlier", "items"))
        ).alias("items")
        self.baskets.upsert(
            incoming_df.join(existing_df, key_columns, "left").select(
                *key_columns, merged_items
            ),
            batch,
        )
        self.rules.replace(
            mine_rules(self.baskets.read(batch), self.min_support), batch
        )

    def changes(self, batch: int) -> DataFrame:
        """Diff the rules before and after a batch, labeling each `new`, `kept` or `dropped`."""
        current_df, previous_df = (
            self.rules.read(version).select(*_SIDE_COLUMNS, "support", "lift")
            for version in (batch, batch - 1)
        )
        joined_df = current_df.join(
            previous_df.toDF(*_SIDE_COLUMNS, "old_support", "old_lift"),
            _SIDE_COLUMNS,
            "full",
        )
        change_type = when(isnull("old_support"), "new").when(
            isnull("support"), "dropped"
        )
        return joined_df.select(
            *_SIDE_COLUMNS,
            change_type.otherwise("kept").alias("change"),
            *joined_df.columns[2:],
        )


@clears_scratch
def refresh_rules(
    spark: SparkSession,
    purchases: str,
    output: str,
    *,
    batch: int,
    input_format: InputFormat = "parquet",
    min_support: float = MIN_SUPPORT,
    buckets: int = BUCKETS,
) -> Output:
    """Merge a numbered batch of purchases into the stored baskets and rules; 0 is the initial load.

    Maintains `baskets` (bucketed by user into `buckets` buckets) and `rules`, and writes `changes`
    for this batch.
    """
    out = Output(spark, output)
    rule_store = RuleStore(spark, output, min_support, buckets)
    rule_store.apply(
        batch, read_purchases(spark, purchases, input_format, out.quarantine)
    )
    out.write("changes", rule_store.changes(batch))
    return out
