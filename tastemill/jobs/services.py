"""Batch jobs over the service purchase log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tastemill.jobs.output import Output
from tastemill.operators import reshape
from tastemill.operators.baskets import (
    build_basket_matrix,
    clean_purchases,
    monthly_baskets,
)
from tastemill.operators.itemsets import MIN_SUPPORT, mine_frequent_itemsets
from tastemill.operators.rules import (
    DEFAULT_NUM_RECOMMENDATIONS,
    recommend_for_requests,
    generate_association_rules,
    recommend_for_items,
)
from tastemill.operators.sequences import sequence_rules
from tastemill.sources.scratch import clears_scratch, materialize_with_metrics
from tastemill.sources.stored import StoredTable
from tastemill.sources.tables import InputFormat, read_purchases, to_text_df


@clears_scratch
def mine_service_rules(
    spark: SparkSession,
    purchases: str,
    output: str,
    *,
    input_format: InputFormat = "parquet",
    min_support: float = MIN_SUPPORT,
    keep_by: str = "support",
    keep_from: float = 0.0,
) -> Output:
    """Mine association rules from monthly baskets, for use by `recommend-from-rules`.

    Writes `rules`, and a `report` with the number of skipped purchases. Only rules whose metric
    `keep_by` is at least `keep_from` are kept.
    """
    out = Output(spark, output)
    raw_df = read_purchases(spark, purchases, input_format, out.quarantine)
    baskets_df, metrics = materialize_with_metrics(
        monthly_baskets(clean_purchases(raw_df)).select("items", "purchases"),
        baskets=F.count("*"),
        purchases=coalesce(F.sum("purchases"), lit(0)),
    )
    itemsets = mine_frequent_itemsets(baskets_df, min_support)
    out.write("rules", generate_association_rules(itemsets, keep_by, keep_from))
    out.report(**metrics, skipped_purchases=raw_df.count() - metrics["purchases"])
    return out


@clears_scratch
def recommend_from_rules(
    spark: SparkSession,
    rules: str,
    output: str,
    *,
    seeds: Sequence[str] | DataFrame,
    count: int = DEFAULT_NUM_RECOMMENDATIONS,
    rank_by: str = "lift",
) -> Output:
    """Recommend the top services for each seed service (e.g. 2_0), using only stored rules.

    Writes `recommendations`. If `seeds` is a DataFrame with a `list_length` column, that column
    overrides `count` for each seed.
    """
    out = Output(spark, output)
    has_list_length = isinstance(seeds, DataFrame) and "list_length" in seeds.columns
    if not has_list_length:
        seeds = to_text_df(spark, "seed", seeds).withColumn("list_length", lit(count))
    out.write(
        "recommendations",
        recommend_for_requests(StoredTable(spark, rules).read(), seeds, rank_by),
    )
    return out


@clears_scratch
def recommend_services(
    spark: SparkSession,
    purchases: str,
    output: str,
    *,
    input_format: InputFormat = "parquet",
    min_support: float = MIN_SUPPORT,
    keep_by: str = "support",
    keep_from: float = 0.0,
    count: int = DEFAULT_NUM_RECOMMENDATIONS,
    rank_by: str = "lift",
) -> Output:
    """Mine rules from monthly baskets and recommend the top services to offer with each service.

    Writes the outputs of `mine-service-rules`, plus `recommendations`.
    """
    options = {"min_support": min_support, "keep_by": keep_by, "keep_from": keep_from}
    out = mine_service_rules(
        spark, purchases, output, input_format=input_format, **options
    )
    out.write("recommendations", recommend_for_items(out["rules"], count, rank_by))
    return out


@clears_scratch
def mine_sequence_rules(
    spark: SparkSession,
    purchases: str,
    output: str,
    *,
    input_format: InputFormat = "parquet",
    min_support: float = MIN_SUPPORT,
) -> Output:
    """Mine sequential rules that predict which service a customer buys in a later month.

    Writes `rules`.
    """
    out = Output(spark, output)
    raw_df = read_purchases(spark, purchases, input_format, out.quarantine)
    out.write("rules", sequence_rules(clean_purchases(raw_df), min_support))
    return out


@clears_scratch
def export_basket_matrix(
    spark: SparkSession,
    purchases: str,
    output: str,
    *,
    input_format: InputFormat = "parquet",
    page_columns: int | None = None,
) -> Output:
    """Export the basket-by-service matrix with one column per service.

    Writes purchase counts as `counts/page_0`, 0/1 flags as `presence/page_0`, and `compact` with
    each row serialized as two strings. If `page_columns` is set, the matrix is split into numbered
    pages of at most that many service columns.
    """
    out = Output(spark, output)
    raw_df = read_purchases(spark, purchases, input_format, out.quarantine)
    cells_df = build_basket_matrix(clean_purchases(raw_df))
    counts = reshape.sparse_rows(cells_df, "basket_id", "service", "purchases")
    for name, matrix in (("counts", counts), ("presence", reshape.presence(counts))):
        for page_number, page_df in enumerate(
            reshape.wide_pages(matrix, 0, page_columns)
        ):
            out.write(f"{name}/page_{page_number}", page_df)
    compact_df = counts.rows.select(
        "basket_id",
        reshape.dense_text(col("entries"), counts.width, ",").alias("counts"),
        reshape.dense_text(reshape.as_flags(col("entries")), counts.width, "").alias(
            "flags"
        ),
    )
    out.write("compact", compact_df)
    return out
