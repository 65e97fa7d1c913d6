"""Baskets, frequent itemsets and association rules.

A basket is the clean set of items of one transaction: the ``items`` list when present, otherwise
``items_csv`` split on commas; items are trimmed of spaces, blanks dropped, repeats removed and the
rest sorted by code point. Transactions listed twice count once; null or empty baskets are left out
of every count, including the number of transactions ``N``.

Two miners give the same itemsets:

- :func:`fpgrowth_itemsets` uses MLlib's parallel FP-growth over the whole table.
- :func:`levelwise_itemsets` mines separately within groups (for example per dataset) with plain
  DataFrame steps: each level extends the frequent itemsets found in a basket by the basket's
  remaining frequent items with ``explode``, counts candidates with a grouped aggregate (combined
  on each task before the shuffle), and keeps the frequent ones. A group holding a third of the
  baskets is spread over as many tasks as its baskets fill. Each level is checkpointed so lineage
  stays short.

Itemsets and rules are never collected to the driver.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.operators.prefix import global_rank
from tablelens.session import shared_dir

MIN_SUPPORT = 0.05
MIN_CONFIDENCE = 0.3


def clean_basket(items: Column, items_csv: Column) -> Column:
    """The sorted distinct trimmed non-blank items of a list, or of comma-separated text."""
    raw = F.when(items.isNotNull(), items).otherwise(F.split(items_csv, ","))
    trimmed = F.transform(raw, lambda x: F.trim(x))
    kept = F.filter(trimmed, lambda x: x.isNotNull() & (x != ""))
    return F.array_sort(F.array_distinct(kept))


def to_baskets(transactions: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per distinct transaction with a non-empty basket: ``txn_id``, ``keep`` columns, ``basket``, ``size``."""
    keep = keep if keep is not None else ["dataset_id"]
    distinct = transactions.dropDuplicates(["txn_id"])
    baskets = distinct.select("txn_id", *keep, clean_basket(F.col("items"), F.col("items_csv")).alias("basket"))
    return baskets.where(F.size("basket") > 0).withColumn("size", F.size("basket").cast("int"))


def _group_counts(baskets: DataFrame, keys: list[str]) -> DataFrame:
    return baskets.groupBy(*keys).agg(F.count(F.lit(1)).alias("_N"))


def _with_group(baskets: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    if keys:
        return baskets, keys
    return baskets.withColumn("_all", F.lit(0)), ["_all"]


def item_frequency(baskets: DataFrame) -> DataFrame:
    """Per item: ``baskets`` containing it, ``share`` of all baskets, and ``rank`` by popularity."""
    n = baskets.count()
    counts = baskets.select(F.explode("basket").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("baskets"))
    shared = counts.select("item", "baskets", F.try_divide(F.col("baskets").cast("double"), F.lit(float(n))).alias("share"))
    return global_rank(shared, [F.desc("baskets"), F.asc("item")]).withColumn("rank", F.col("rank").cast("int"))


def basket_size_distribution(baskets: DataFrame, key: str = "dataset_id") -> DataFrame:
    """Per key and basket size: ``transactions`` and their ``share`` of the key's transactions."""
    sizes = baskets.groupBy(key, "size").agg(F.count(F.lit(1)).alias("transactions"))
    totals = baskets.groupBy(key).agg(F.count(F.lit(1)).alias("_N"))
    return sizes.join(totals, key).select(
        key, "size", "transactions", (F.col("transactions") / F.col("_N")).alias("share")
    )


def fpgrowth_model(baskets: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE,
                   num_partitions: int | None = None):
    """Fit MLlib FP-growth on the ``basket`` column; partitions default to the input's."""
    fp = FPGrowth(itemsCol="basket", minSupport=min_support, minConfidence=min_confidence)
    if num_partitions:
        fp.setNumPartitions(num_partitions)
    return fp.fit(baskets.select("basket"))


def fpgrowth_itemsets(model, n: Column | int) -> DataFrame:
    """Frequent itemsets of a fitted model: ``items`` sorted, ``size``, ``freq`` and ``support``."""
    sets = model.freqItemsets
    return sets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("freq"),
        (F.col("freq") / F.lit(n)).alias("support"),
    )


def fpgrowth_rules(model) -> DataFrame:
    """Rules of a fitted model: ``antecedent`` sorted, ``consequent``, ``confidence``, ``lift``, ``support``."""
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        "confidence",
        "lift",
        "support",
    )


def levelwise_itemsets(
    baskets: DataFrame,
    keys: list[str] | None = None,
    min_support: float = MIN_SUPPORT,
    min_groups_rows: int = 0,
    checkpoint: bool = True,
) -> DataFrame:
    """Frequent itemsets within each group of ``keys``: ``keys``, ``items``, ``size``, ``freq``, ``support``.

    An itemset is frequent in a group when at least ``min_support`` times the group's basket count
    contain it. Groups with fewer than ``min_groups_rows`` baskets are left out.
    """
    grouped = bool(keys)
    baskets, keys = _with_group(baskets, list(keys or []))
    base = baskets.select(*keys, "txn_id", "basket")
    totals = _group_counts(baskets, keys) if grouped else None
    n = None if grouped else baskets.count()

    def frequent_in(counts: DataFrame) -> DataFrame:
        """Counted itemsets that reach their group's threshold. Totals meet counts only, never the baskets."""
        counts = counts.join(totals, keys) if grouped else counts.withColumn("_N", F.lit(n).cast("bigint"))
        return counts.where((F.col("_N") >= min_groups_rows) & (F.col("freq") >= F.lit(min_support) * F.col("_N")))

    exploded = base.select(*keys, "txn_id", F.explode("basket").alias("item"))
    singles = frequent_in(exploded.groupBy(*keys, "item").agg(F.count(F.lit(1)).alias("freq")))
    singles = _materialize(singles, checkpoint)
    levels = [singles.select(*keys, F.array("item").alias("items"), "freq", "_N")]

    # Keep only frequent items in each basket; the pruned basket travels with its itemsets.
    kept = exploded.join(singles.select(*keys, "item"), [*keys, "item"], "left_semi")
    pruned = kept.groupBy(*keys, "txn_id").agg(F.array_sort(F.collect_list("item")).alias("basket"))
    state = pruned.where(F.size("basket") >= 2).select(*keys, "basket", F.explode("basket").alias("_last"))
    state = _materialize(state.select(*keys, "basket", F.array("_last").alias("items"), "_last"), checkpoint)

    while True:
        longer = F.explode(F.filter("basket", lambda x: x > F.col("_last"))).alias("_next")
        candidates = state.select(*keys, "basket", "items", longer).select(
            *keys, "basket", F.concat("items", F.array("_next")).alias("items"), F.col("_next").alias("_last")
        )
        frequent = frequent_in(candidates.groupBy(*keys, "items").agg(F.count(F.lit(1)).alias("freq")))
        frequent = _materialize(frequent, checkpoint)
        if frequent.isEmpty():
            break
        levels.append(frequent.select(*keys, "items", "freq", "_N"))
        state = _materialize(candidates.join(frequent.select(*keys, "items"), [*keys, "items"], "left_semi"), checkpoint)

    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    cols = [k for k in keys if k != "_all"]
    return out.select(
        *cols, "items", F.size("items").cast("int").alias("size"), F.col("freq").cast("bigint").alias("freq"),
        (F.col("freq") / F.col("_N")).alias("support"),
    )


def _materialize(df: DataFrame, checkpoint: bool) -> DataFrame:
    if not checkpoint:
        return df
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def rules_from_itemsets(
    itemsets: DataFrame, keys: list[str] | None = None, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Rules with one consequent from frequent itemsets (with ``support``) within each group.

    ``confidence`` = freq(itemset) / freq(antecedent); ``lift`` = confidence / support(consequent).
    """
    keys = list(keys or [])
    larger = itemsets.where(F.col("size") >= 2).select(
        *keys, "items", "freq", "support", F.explode("items").alias("consequent")
    ).withColumn("antecedent", F.array_except("items", F.array("consequent")))
    antecedents = itemsets.select(*keys, F.col("items").alias("antecedent"), F.col("freq").alias("_ant_freq"))
    consequents = itemsets.where(F.col("size") == 1).select(
        *keys, F.col("items")[0].alias("consequent"), F.col("support").alias("_cons_support")
    )
    rules = larger.join(antecedents, [*keys, "antecedent"]).join(consequents, [*keys, "consequent"])
    confidence = F.col("freq") / F.col("_ant_freq")
    return rules.where(confidence >= min_confidence).select(
        *keys, "antecedent", "consequent", confidence.alias("confidence"),
        (confidence / F.col("_cons_support")).alias("lift"), "support",
    )


def pattern_summary(itemsets: DataFrame, rules: DataFrame, baskets: DataFrame,
                    min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """One row: ``total_itemsets``, ``total_rules``, ``total_transactions`` and both thresholds.

    The three counts come from one aggregate over the tagged union of the three tables.
    """
    tagged = (
        itemsets.select(F.lit(0).alias("_kind"))
        .unionByName(rules.select(F.lit(1).alias("_kind")))
        .unionByName(baskets.select(F.lit(2).alias("_kind")))
    )
    return tagged.agg(
        F.count_if(F.col("_kind") == 0).alias("total_itemsets"),
        F.count_if(F.col("_kind") == 1).alias("total_rules"),
        F.count_if(F.col("_kind") == 2).alias("total_transactions"),
    ).select("*", F.lit(float(min_support)).alias("min_support"), F.lit(float(min_confidence)).alias("min_confidence"))


def strongest_rules(rules: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` strongest rules by confidence, then lift, then antecedent and consequent, with ``rank``."""
    order = [F.desc("confidence"), F.desc("lift"), F.asc("antecedent"), F.asc("consequent")]
    top = rules.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def recommendations(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Items to recommend for each basket: ``txn_id``, ``item``, ``confidence`` and ``rank``.

    A rule applies to baskets that hold its whole antecedent but not its consequent; an item takes the
    highest confidence of the rules that lead to it. Baskets meet the rules over the first item of the
    antecedent only, not every rule. Rules are few, so Spark broadcasts them after measuring their
    size; otherwise it splits the partitions of very popular items.
    """
    keyed = rules.select(F.col("antecedent")[0].alias("_first"), "antecedent", "consequent", "confidence")
    by_item = baskets.select("txn_id", "basket", F.explode("basket").alias("_first"))
    applying = by_item.join(keyed, "_first").where(
        (F.size(F.array_except("antecedent", "basket")) == 0) & ~F.array_contains("basket", F.col("consequent"))
    )
    best = applying.groupBy("txn_id", F.col("consequent").alias("item")).agg(F.max("confidence").alias("confidence"))
    order = Window.partitionBy("txn_id").orderBy(F.desc("confidence"), "item")
    return best.withColumn("rank", F.row_number().over(order).cast("int"))
