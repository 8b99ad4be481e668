"""Association rule mining and rule-based recommendations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    expr,
    getbit,
    lit,
    map_from_entries,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tastemill.functions.stats import round_score
from tastemill.operators.itemsets import (
    MIN_SUPPORT,
    mine_frequent_itemsets,
    join_contained_itemsets,
    min_support_count,
)
from tastemill.operators.ranking import top_k
from tastemill.operators.skew import prepare_for_skew_join
from tastemill.sources.scratch import materialize_with_metrics

METRICS = (
    "antecedent_support",
    "consequent_support",
    "support",
    "confidence",
    "lift",
    "leverage",
    "conviction",
)
CORE_METRICS = ("support", "confidence", "lift")
DEFAULT_NUM_RECOMMENDATIONS = 4

_LEVERAGE_DECIMALS = 12


def _with_metrics(rules: DataFrame) -> DataFrame:
    """Add the `METRICS` columns, computed from basket counts. Division by zero yields null."""
    joint, antecedent, consequent, total = (
        col(name).cast("double")
        for name in ("baskets", "antecedent_baskets", "consequent_baskets", "total")
    )
    conviction = try_divide(
        (total - consequent) * antecedent, total * (antecedent - joint)
    )
    leverage = (joint * total - antecedent * consequent) / (total * total)
    return rules.withColumns(
        {
            "antecedent_support": antecedent / total,
            "consequent_support": consequent / total,
            "support": joint / total,
            "confidence": try_divide(joint, antecedent),
            "lift": try_divide(joint * total, antecedent * consequent),
            "leverage": round_score(leverage, _LEVERAGE_DECIMALS),
            "conviction": when(joint == antecedent, float("inf")).otherwise(conviction),
        }
    )


def _validate_metric(metric: str) -> str:
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; choose from {METRICS}")
    return metric


def _join_rule_sides(
    rules: DataFrame, lookup: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    """Add `antecedent_<value_col>` and `consequent_<value_col>` by joining each side to `lookup`."""
    for side in ("antecedent", "consequent"):
        side_lookup = lookup.select(
            col(key_col).alias(side), col(value_col).alias(f"{side}_{value_col}")
        )
        rules = rules.join(side_lookup, side)
    return rules


def generate_association_rules(
    itemsets: DataFrame, metric: str = "support", min_threshold: float = 0.0
) -> DataFrame:
    """Generate every `antecedent`/`consequent` split of each frequent itemset, with its `METRICS`.

    MLlib only generates single-item consequents, so splits are enumerated here using bitmasks over
    each itemset. Rules whose `metric` is below `min_threshold` are filtered out.
    """
    max_mask = expr("shiftleft(1L, size(items)) - 2")

    def filter_items_by_mask(bit: int) -> Column:
        return F.filter("items", lambda _, index: getbit("mask", index) == bit)

    splits = (
        itemsets.filter(size("items") > 1)
        .withColumn("mask", explode(sequence(lit(1), max_mask)))
        .select(
            filter_items_by_mask(1).alias("antecedent"),
            filter_items_by_mask(0).alias("consequent"),
            "baskets",
            "total",
        )
    )
    return (
        _with_metrics(_join_rule_sides(splits, itemsets, "items", "baskets"))
        .filter(col(_validate_metric(metric)) >= min_threshold)
        .select("antecedent", "consequent", *METRICS)
    )


def mine_rules(baskets: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Mine frequent itemsets from `baskets` and generate all their association rules."""
    return generate_association_rules(mine_frequent_itemsets(baskets, min_support))


def pair_rules(
    pair_counts: DataFrame, num_baskets: int, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Generate item-to-item rules from `pair_sums` output, where self-pairs hold the item counts."""
    frequent_pairs = pair_counts.select(
        col("item_1").alias("antecedent"),
        col("item_2").alias("consequent"),
        col("n").alias("baskets"),
    ).filter(col("baskets") >= min_support_count(num_baskets, min_support))
    is_self_pair = col("antecedent") == col("consequent")
    pairs = _join_rule_sides(
        frequent_pairs.filter(~is_self_pair),
        frequent_pairs.filter(is_self_pair),
        "antecedent",
        "baskets",
    )
    return _with_metrics(pairs.withColumn("total", lit(num_baskets))).select(
        "antecedent", "consequent", "baskets", *CORE_METRICS
    )


def format_rule_sides(rules: DataFrame) -> DataFrame:
    """Format `antecedent` and `consequent` as comma-separated strings."""
    return rules.withColumns(
        {side: array_join(side, ",") for side in ("antecedent", "consequent")}
    )


def _rank_consequents(
    candidates: DataFrame, key: str, metric: str, count: int
) -> DataFrame:
    max_scores = candidates.groupBy(key, "recommended").agg(
        round_score(F.max(_validate_metric(metric))).alias(metric)
    )
    ranked = top_k(max_scores, [key], [desc(metric), "recommended"], count)
    return ranked.select(key, "rank", "recommended", metric)


def _explode_rule_candidates(rules: DataFrame) -> DataFrame:
    rules_by_seed = rules.withColumn("seed", explode("antecedent"))
    return rules_by_seed.withColumn("recommended", explode("consequent"))


def recommend_for_items(
    rules: DataFrame, count: int = DEFAULT_NUM_RECOMMENDATIONS, rank_by: str = "lift"
) -> DataFrame:
    """Return the top consequent items per `seed`, from rules whose antecedent contains that seed."""
    return _rank_consequents(_explode_rule_candidates(rules), "seed", rank_by, count)


def recommend_for_requests(
    rules: DataFrame, requests: DataFrame, rank_by: str = "lift"
) -> DataFrame:
    """Recommend as in `recommend_for_items` for each distinct (`seed`, `list_length`) request."""
    requests = requests.select("seed", col("list_length").cast("int")).distinct()
    requests, request_stats = materialize_with_metrics(
        requests, longest=F.max("list_length")
    )
    candidates = _explode_rule_candidates(rules).join(requests, "seed", "left_semi")
    recommendations = _rank_consequents(
        candidates, "seed", rank_by, request_stats["longest"] or 0
    )
    return requests.join(recommendations, "seed").filter(
        col("rank") <= col("list_length")
    )


def recommend_for_baskets(
    baskets: DataFrame,
    rules: DataFrame,
    count: int = DEFAULT_NUM_RECOMMENDATIONS,
    rank_by: str = "confidence",
) -> DataFrame:
    """Recommend the top items not yet in each basket, from rules whose antecedent it fully contains.

    Baskets are deduplicated by `items`, so identical baskets are scored only once.
    """
    candidates = (
        rules.select(
            "antecedent",
            explode("consequent").alias("recommended"),
            _validate_metric(rank_by),
        )
        .groupBy("antecedent", "recommended")
        .agg(F.max(rank_by).alias(rank_by))
    )
    matched_candidates = join_contained_itemsets(
        baskets.select("items").distinct(), candidates, "antecedent"
    )
    new_items = matched_candidates.filter(~array_contains("items", col("recommended")))
    recommendations = _rank_consequents(new_items, "items", rank_by, count)
    return (
        baskets.select("basket_id", "items")
        .join(prepare_for_skew_join(recommendations), "items")
        .drop("items")
    )


def compute_monthly_metrics(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Compute metrics for each rule of `itemsets` separately for every month that has baskets."""
    basket_counts = baskets.groupBy("month", "items").count()

    def build_month_map(counts: DataFrame, *keys: str) -> DataFrame:
        monthly_counts = counts.groupBy(*keys, "month").agg(
            F.sum("count").alias("count")
        )
        entries = collect_list(struct("month", "count"))
        return monthly_counts.groupBy(*keys).agg(
            map_from_entries(entries).alias("months")
        )

    def get_month_count(map_col: str) -> Column:
        return coalesce(try_element_at(map_col, "month"), lit(0))

    itemset_keys = itemsets.select(col("items").alias("itemset"))
    itemset_counts = build_month_map(
        join_contained_itemsets(basket_counts, itemset_keys, "itemset"), "itemset"
    )
    rule_itemset = sort_array(concat("antecedent", "consequent")).alias("itemset")
    rules = generate_association_rules(itemsets).select(
        "antecedent", "consequent", rule_itemset
    )
    monthly_rules = (
        _join_rule_sides(
            rules.join(itemset_counts, "itemset"), itemset_counts, "itemset", "months"
        )
        .withColumn("totals", build_month_map(basket_counts).scalar())
        .select("*", explode("totals").alias("month", "total"))
        .withColumns(
            {
                "baskets": get_month_count("months"),
                "antecedent_baskets": get_month_count("antecedent_months"),
                "consequent_baskets": get_month_count("consequent_months"),
            }
        )
    )
    return _with_metrics(monthly_rules).select(
        "antecedent", "consequent", "month", "baskets", *CORE_METRICS
    )


def compute_hit_rates(baskets: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Compute the hit rate per seed over the baskets of two or more items that contain it.

    A basket is a hit if it also contains one of the seed's recommended items.
    """
    recommendation_lists = recommendations.groupBy("seed").agg(
        collect_list("recommended").alias("offered")
    )
    trials = baskets.filter(size("items") > 1).select(
        "items", explode("items").alias("seed")
    )
    return (
        trials.join(prepare_for_skew_join(recommendation_lists), "seed", "left")
        .groupBy("seed")
        .agg(
            F.count("*").alias("trials"),
            count_if(arrays_overlap("offered", "items")).alias("hits"),
        )
        .withColumn("hit_rate", col("hits") / col("trials"))
    )
