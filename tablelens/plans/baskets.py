"""Basket reports and the whole basket-mining job over the ``transactions`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators import patterns
from tablelens.session import results_root, shared_dir
from tablelens.sources.sinks import free_moment, sink_json
from tablelens.sources.tables import read_table

MIN_DATASET_TRANSACTIONS = 100


def _baskets(spark: SparkSession, root: str) -> DataFrame:
    return patterns.to_baskets(read_table(spark, root, "transactions"))


def to_baskets(spark: SparkSession, root: str) -> DataFrame:
    """One clean basket per distinct transaction."""
    return _baskets(spark, root).select("txn_id", "dataset_id", "basket", "size")


def item_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Baskets containing each item, most popular first."""
    return patterns.item_frequency(_baskets(spark, root)).select("item", "baskets", "share", "rank")


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Basket sizes per dataset."""
    return patterns.basket_size_distribution(_baskets(spark, root), "dataset_id")


def _mine(spark: SparkSession, root: str):
    baskets = _baskets(spark, root).select("txn_id", "basket")
    n = baskets.count()
    # A fitted model mines anew whenever its itemsets are read, so they are stored once for all that follows.
    shared_dir(spark)
    itemsets = patterns.fpgrowth_itemsets(patterns.fpgrowth_model(baskets), n).checkpoint()
    return baskets, itemsets, patterns.rules_from_itemsets(itemsets)


def frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """Every itemset in at least 5% of baskets."""
    return _mine(spark, root)[1]


def association_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rules with one consequent and confidence of at least 0.3."""
    return _mine(spark, root)[2]


def pattern_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts of itemsets, rules and transactions at the mining thresholds."""
    baskets, itemsets, rules = _mine(spark, root)
    return patterns.pattern_summary(itemsets, rules, baskets)


def basket_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Further items for every basket from the mined rules, strongest first."""
    baskets, _, rules = _mine(spark, root)
    return patterns.recommendations(baskets, rules)


def rules_by_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Association rules mined separately within each basket dataset of at least 100 transactions."""
    baskets = _baskets(spark, root).select("dataset_id", "txn_id", "basket")
    itemsets = patterns.levelwise_itemsets(baskets, ["dataset_id"], min_groups_rows=MIN_DATASET_TRANSACTIONS)
    return patterns.rules_from_itemsets(itemsets, ["dataset_id"])


def basket_rules_job(spark: SparkSession, root: str, results: str | None = None) -> DataFrame:
    """Clean baskets, mine itemsets and rules, save them with the summary, and return the ten strongest rules."""
    baskets, itemsets, rules = _mine(spark, root)
    summary = patterns.pattern_summary(itemsets, rules, baskets)
    out = results or results_root(spark)
    at = free_moment(spark, out, "frequent_itemsets", "association_rules", "pattern_summary")
    sink_json(itemsets, out, "frequent_itemsets", at)
    sink_json(rules, out, "association_rules", at)
    sink_json(summary, out, "pattern_summary", at)
    totals = summary.first()
    top = patterns.strongest_rules(rules, 10)
    return top.select(
        "rank", "antecedent", "consequent", "confidence", "lift",
        F.lit(totals["total_itemsets"]).cast("bigint").alias("total_itemsets"),
        F.lit(totals["total_rules"]).cast("bigint").alias("total_rules"),
        F.lit(totals["total_transactions"]).cast("bigint").alias("total_transactions"),
    )
