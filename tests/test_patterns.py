"""Baskets, itemsets and rules: hand-computed cases and agreement between the two miners and MLlib."""

import pytest
from pyspark.sql import functions as F

from tablelens.operators import patterns
from tablelens.sources.tables import read_table


def _txns(spark, rows):
    return spark.createDataFrame(rows, "txn_id bigint, dataset_id bigint, items_csv string, items array<string>")


def test_baskets_are_cleaned(spark):
    rows = [
        (1, 1, " a, b ,a,,", None),
        (1, 1, " a, b ,a,,", None),
        (2, 1, None, ["B", "b", " b", ""]),
        (3, 1, "", None),
        (4, 1, None, []),
        (5, 1, None, None),
        (6, 2, "x", ["y"]),
    ]
    got = {r.txn_id: (list(r.basket), r.size) for r in patterns.to_baskets(_txns(spark, rows)).collect()}
    assert got == {1: (["a", "b"], 2), 2: (["B", "b"], 2), 6: (["y"], 1)}


def test_small_baskets_by_hand(spark):
    rows = [(1, 1, "a,b", None), (2, 1, "a,b", None), (3, 1, "a", None), (4, 1, "c", None)]
    baskets = patterns.to_baskets(_txns(spark, rows))
    sets = {tuple(r["items"]): r.freq for r in patterns.levelwise_itemsets(baskets, min_support=0.5).collect()}
    assert sets == {("a",): 3, ("b",): 2, ("a", "b"): 2}
    rules = {(tuple(r.antecedent), r.consequent): (r.confidence, r.lift)
             for r in patterns.rules_from_itemsets(patterns.levelwise_itemsets(baskets, min_support=0.5), min_confidence=0.3).collect()}
    assert rules[(("b",), "a")] == (1.0, pytest.approx(4 / 3))
    assert rules[(("a",), "b")][0] == pytest.approx(2 / 3) and rules[(("a",), "b")][1] == pytest.approx(4 / 3)


def test_miners_agree_on_transactions(spark, sf001):
    baskets = patterns.to_baskets(read_table(spark, sf001, "transactions"))
    n = baskets.count()
    model = patterns.fpgrowth_model(baskets)
    fp = {tuple(r["items"]): r.freq for r in patterns.fpgrowth_itemsets(model, n).collect()}
    lw = {tuple(r["items"]): r.freq for r in patterns.levelwise_itemsets(baskets).collect()}
    assert fp == lw and len(fp) > 5
    exploded = baskets.select("txn_id", F.explode("basket").alias("i"))
    for items, freq in list(fp.items())[:8]:
        contained = exploded.where(F.col("i").isin(list(items))).groupBy("txn_id").count().where(F.col("count") == len(items))
        assert contained.count() == freq
    ours = {(tuple(r.antecedent), r.consequent): round(r.confidence, 12)
            for r in patterns.rules_from_itemsets(patterns.fpgrowth_itemsets(model, n)).collect()}
    mllib = {(tuple(r.antecedent), r.consequent): round(r.confidence, 12) for r in patterns.fpgrowth_rules(model).collect()}
    assert ours == mllib


def test_grouped_mining_equals_mining_each_group(spark, sf001):
    baskets = patterns.to_baskets(read_table(spark, sf001, "transactions"))
    grouped = patterns.levelwise_itemsets(baskets, ["dataset_id"], min_groups_rows=100)
    some = [r.dataset_id for r in grouped.select("dataset_id").distinct().limit(3).collect()]
    for d in some:
        alone = {tuple(r["items"]): r.freq for r in patterns.levelwise_itemsets(baskets.where(F.col("dataset_id") == d)).collect()}
        within = {tuple(r["items"]): r.freq for r in grouped.where(F.col("dataset_id") == d).collect()}
        assert alone == within
