"""Derive baskets from purchase logs that have no basket ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, desc, isnotnull, sort_array

from tastemill.functions.keys import basket_key, year_month, service_key
from tastemill.functions.parsing import parse_time
from tastemill.operators.ranking import first_per_group, rank_rows

# Invoice numbers with this prefix are cancellations.
CANCELLED_PREFIX = "C"


def with_basket_keys(purchases: DataFrame, time_col: str = "created_at") -> DataFrame:
    """Add `service`, `month` and `basket_id` columns, taking the month from `time_col`."""
    month = year_month(col(time_col))
    return purchases.withColumns(
        {
            "service": service_key(col("service_id"), col("category_id")),
            "month": month,
            "basket_id": basket_key(col("user_id"), month),
        }
    )


def clean_purchases(raw: DataFrame) -> DataFrame:
    """Drop rows with a null id or invalid timestamp, cast the timestamp and add basket keys."""
    id_cols = ["user_id", "service_id", "category_id"]
    create_date = col("create_date")
    valid = (
        raw.select(*id_cols, create_date)
        .dropna(subset=id_cols)
        .filter(parse_time(create_date).isNotNull())
    )
    typed = valid.withColumn("created_at", create_date.try_cast("timestamp_ntz"))
    return with_basket_keys(typed, "create_date").drop(
        "service_id", "category_id", "create_date"
    )


def monthly_baskets(purchases: DataFrame) -> DataFrame:
    """Return the sorted, distinct services (`items`) and `purchases` count per user and month.

    Partial aggregation reduces a heavy buyer's purchases to one set per task before the shuffle.
    """
    return (
        purchases.groupBy("user_id", "month")
        .agg(
            sort_array(collect_set("service")).alias("items"),
            count("*").alias("purchases"),
        )
        .withColumn("basket_id", basket_key(col("user_id"), col("month")))
    )


def build_basket_matrix(purchases: DataFrame) -> DataFrame:
    """Return the basket-by-service matrix in long format: `basket_id`, `service`, `purchases`."""
    return purchases.groupBy("basket_id", "service").agg(count("*").alias("purchases"))


def extract_invoice_items(lines: DataFrame) -> DataFrame:
    """Return `basket_id` and `item` for uncancelled lines with a stock code and positive quantity."""
    is_sale = (col("quantity") > 0) & ~col("invoice").startswith(CANCELLED_PREFIX)
    return lines.filter(is_sale & isnotnull("stock_code")).select(
        col("invoice").alias("basket_id"), col("stock_code").alias("item")
    )


def rank_purchases_by_recency(purchases: DataFrame) -> DataFrame:
    """Rank the purchases of each service, newest first."""
    rows = purchases.select("service", "user_id", "created_at")
    return rank_rows(rows, ["service"], [desc("created_at"), "user_id"])


def get_last_services(purchases: DataFrame) -> DataFrame:
    """Return the service of each user's latest purchase as `last_service`."""
    rows = purchases.select(
        "user_id", "created_at", col("service").alias("last_service")
    )
    latest = first_per_group(rows, ["user_id"], [desc("created_at"), "last_service"])
    return latest.drop("created_at")
