"""Market basket analysis plans: baskets, frequent itemsets and association rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, size, to_date

from tastemill.jobs import services as jobs
from tastemill.jobs.rule_store import RuleStore
from tastemill.operators import baskets, itemsets, rules
from tastemill.plans import CUTOFF
from tastemill.session import single_row_df
from tastemill.sources.scratch import materialize, scratch_path
from tastemill.sources.tables import load, table_path
from tastemill.sources.workbooks import RETAIL_SHEET


def _load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.clean_purchases(load(spark, data_dir, "service_purchases"))


def _load_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.monthly_baskets(_load_purchases(spark, data_dir))


def _services_column() -> Column:
    return array_join("items", ",").alias("services")


def _support_column() -> Column:
    return (col("baskets") / col("total")).alias("support")


def monthly_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the services each customer bought in each calendar month."""
    return _load_baskets(spark, data_dir).select(
        "basket_id",
        "user_id",
        "month",
        _services_column(),
        size("items").alias("service_count"),
        "purchases",
    )


def recent_service_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each service's purchases by recency to find its latest buyers."""
    ranked_df = baskets.rank_purchases_by_recency(_load_purchases(spark, data_dir))
    return ranked_df.select("service", "rank", "user_id", "created_at")


def basket_service_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basket-by-service matrix, one row per basket, as purchase counts and 0/1 flags."""
    source_path = table_path(data_dir, "service_purchases")
    return jobs.export_basket_matrix(
        spark, source_path, scratch_path(spark, "basket-matrix")
    )["compact"]


def frequent_service_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the service itemsets with at least 1% support in the monthly baskets."""
    itemsets_df = itemsets.mine_frequent_itemsets(_load_baskets(spark, data_dir))
    return itemsets_df.select(
        _services_column(),
        size("items").alias("set_size"),
        "baskets",
        _support_column(),
    )


def approx_frequent_service_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets using candidates from a sample, computing support over all baskets."""
    return itemsets.mine_itemsets_by_sampling(_load_baskets(spark, data_dir)).select(
        _services_column(), _support_column()
    )


def service_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine service association rules with support, confidence, lift, leverage and conviction."""
    return rules.format_rule_sides(rules.mine_rules(_load_baskets(spark, data_dir)))


def service_rule_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top four recommendations for each service, ranked by lift."""
    source_path = table_path(data_dir, "service_purchases")
    outputs = jobs.recommend_services(
        spark, source_path, scratch_path(spark, "services")
    )
    return outputs["recommendations"]


def service_recommendations_by_confidence(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Rank recommendations by confidence, which favors likely services over high-lift ones."""
    source_path = table_path(data_dir, "service_purchases")
    output_dir = scratch_path(spark, "services")
    return jobs.recommend_services(
        spark, source_path, output_dir, rank_by="confidence"
    )["recommendations"]


def stored_rule_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine and persist rules once, then recommend the top four for 2_0 and top one per service."""
    source_path = table_path(data_dir, "service_purchases")
    output_dir = scratch_path(spark, "rules")
    rules_table = jobs.mine_service_rules(spark, source_path, output_dir).table("rules")
    top_one_seeds_df = (
        _load_purchases(spark, data_dir).select("service", lit(1)).distinct()
    )
    seeds_df = top_one_seeds_df.union(
        single_row_df(spark).select(lit("2_0"), lit(4))
    ).toDF("seed", "list_length")
    return jobs.recommend_from_rules(
        spark, rules_table.path, output_dir, seeds=seeds_df
    )["recommendations"]


def refresh_service_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store rules from purchases before 2024-01-16, apply later ones and return the changes."""
    purchases_df = load(spark, data_dir, "service_purchases")
    initial_load_filter = "create_date < '2024-01-16'"
    store = RuleStore(spark, scratch_path(spark, "rules"))
    store.apply(0, purchases_df.filter(initial_load_filter))
    store.apply(1, purchases_df.filter(f"NOT {initial_load_filter}"))
    return rules.format_rule_sides(store.changes(1))


def next_service_for_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to four services per customer, based on their latest purchase."""
    recommendations_df = materialize(
        rules.recommend_for_items(rules.mine_rules(_load_baskets(spark, data_dir)))
    )
    return (
        baskets.get_last_services(_load_purchases(spark, data_dir))
        .join(
            recommendations_df.withColumnRenamed("seed", "last_service"), "last_service"
        )
        .select("user_id", "rank", "last_service", "recommended", "lift")
    )


def basket_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the four most likely services not already in each monthly basket."""
    baskets_df = materialize(
        _load_baskets(spark, data_dir).select("basket_id", "items")
    )
    return rules.recommend_for_baskets(baskets_df, rules.mine_rules(baskets_df))


def rule_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly rule metrics to distinguish seasonal and declining rules from stable ones."""
    baskets_df = materialize(_load_baskets(spark, data_dir).select("month", "items"))
    return rules.format_rule_sides(
        rules.compute_monthly_metrics(
            baskets_df, itemsets.mine_frequent_itemsets(baskets_df)
        )
    )


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train recommendations on the months before the cutoff and compute hit rates on the rest."""
    baskets_df = materialize(_load_baskets(spark, data_dir).select("month", "items"))
    is_train = to_date("month", "yyyy-MM") < CUTOFF
    recommendations_df = materialize(
        rules.recommend_for_items(rules.mine_rules(baskets_df.filter(is_train)))
    )
    return rules.compute_hit_rates(baskets_df.filter(~is_train), recommendations_df)


def invoice_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine pairwise association rules between retail products, treating invoices as baskets."""
    invoice_lines_df = load(spark, data_dir, "retail_lines").filter(
        col("sheet") == RETAIL_SHEET
    )
    return rules.pair_rules(
        *itemsets.count_frequent_pairs(baskets.extract_invoice_items(invoice_lines_df))
    )


def service_sequence_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sequential rules for purchases in later months, which monthly baskets cannot capture."""
    source_path = table_path(data_dir, "service_purchases")
    output_dir = scratch_path(spark, "sequences")
    rules_df = jobs.mine_sequence_rules(spark, source_path, output_dir)["rules"]
    return rules_df.withColumn("earlier", array_join("earlier", ","))
