"""Outliers of measure columns: values far outside the quartiles of their group.

Quartiles are exact. Instead of holding the values of a group in one task, all values are sorted once
over the cluster and numbered; the few positions that a group's quartiles need are then looked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.stats import col
from tablelens.operators.prefix import global_rank
from tablelens.operators.skew import join_per_key

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
#: Values this close to a limit are on its inner side, whatever the rounding.
TOLERANCE = 1e-6


def measure_values(df: DataFrame, key: str, id_col: str, measures: list[str]) -> DataFrame:
    """``key``, ``id_col``, ``column_name`` and ``value`` of every finite value; repeats of an id count once."""
    cells = F.inline(F.array(*[F.struct(F.lit(m).alias("column_name"), col(m).cast("double").alias("value")) for m in measures]))
    values = df.dropDuplicates([id_col]).select(key, id_col, cells)
    return values.where(F.abs("value") < float("inf"))


def quartiles(values: DataFrame, key: str) -> DataFrame:
    """``count``, ``q1``, ``median`` and ``q3`` per ``key`` and ``column_name``, interpolated between neighbours."""
    group = [key, "column_name"]
    ranked = global_rank(values.select(*group, "value"), [F.asc(c) for c in (*group, "value")], "_rank")
    groups = ranked.groupBy(*group).agg(F.count(F.lit(1)).alias("count"), F.min("_rank").alias("_first"))
    place = {name: (F.col("count") - 1) * F.lit(p) for name, p in QUARTILES.items()}
    wanted = groups.select(
        *group, "count",
        F.inline(F.array(*[F.struct(F.lit(q).alias("_q"), h.alias("_place")) for q, h in place.items()])), "_first",
    )
    neighbours = F.inline(
        F.array(
            F.struct(F.floor("_place").alias("_at"), (F.floor("_place") + 1 - F.col("_place")).alias("_weight")),
            F.struct((F.floor("_place") + 1).alias("_at"), (F.col("_place") - F.floor("_place")).alias("_weight")),
        )
    )
    # Positions are unique over the whole table, so this join has no hot key.
    wanted = wanted.select(*group, "count", "_q", "_first", neighbours).where(F.col("_weight") > 0)
    found = wanted.withColumn("_rank", F.col("_first") + F.col("_at")).join(ranked.select("_rank", "value"), "_rank")
    return found.groupBy(*group, "count").agg(
        *[F.sum(F.when(F.col("_q") == q, F.col("value") * F.col("_weight"))).alias(q) for q in QUARTILES]
    )


def outliers(values: DataFrame, limits: DataFrame, key: str, id_col: str, reach: float = 1.5) -> DataFrame:
    """The rows of :func:`measure_values` more than ``reach`` quartile distances outside their group's quartiles."""
    spread = (F.col("q3") - F.col("q1")) * F.lit(reach)
    bounds = F.struct((F.col("q1") - spread - TOLERANCE).alias("low"), (F.col("q3") + spread + TOLERANCE).alias("high"))
    per_key = limits.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("column_name", bounds))).alias("_bounds"))
    bounded = join_per_key(values, per_key, key, id_col).withColumn("_bound", F.col("_bounds")[F.col("column_name")])
    outside = (F.col("value") < F.col("_bound.low")) | (F.col("value") > F.col("_bound.high"))
    return bounded.where(outside).select(id_col, key, "column_name", "value")


def outlier_report(keys: DataFrame, limits: DataFrame, found: DataFrame, key: str, measures: list[str]) -> DataFrame:
    """Per ``key`` of ``keys`` and measure: ``count``, quartiles and number of ``outliers``; also without any value."""
    groups = keys.select(key).distinct().select(key, F.explode(F.array(*[F.lit(m) for m in measures])).alias("column_name"))
    counts = found.groupBy(key, "column_name").agg(F.count(F.lit(1)).alias("outliers"))
    joined = groups.join(limits, [key, "column_name"], "left").join(counts, [key, "column_name"], "left")
    return joined.select(
        key, "column_name", F.coalesce("count", F.lit(0)).alias("count"), *QUARTILES,
        F.coalesce("outliers", F.lit(0)).alias("outliers"),
    )
