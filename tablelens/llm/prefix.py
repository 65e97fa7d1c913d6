"""Running totals inside groups of any size, without one task ever holding a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, keys: list[str], bucket: Column, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``keys`` that come earlier.

    Rows are ordered by ``bucket``, then by ``order``; the buckets should split a large group evenly.
    Each bucket is summed in a task of its own, and only one total per bucket is ordered per group.
    ``df`` is read twice, so it should be stored. Keys must not be null.
    """
    df = df.withColumn("_bucket", bucket)
    totals = df.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, "_bucket", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(totals, [*keys, "_bucket"])
        .withColumn(out, F.col("_before") + F.col("_inside"))
        .drop("_bucket", "_before", "_inside")
    )


def hash_bucket(hashed: Column, bits: int = 12) -> Column:
    """The leading ``bits`` of a 64-bit hash, in the order of the hash itself."""
    return F.shiftright(hashed, 64 - bits)
