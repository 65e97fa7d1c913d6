"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1_000_000


def per_class(rows: DataFrame, key: str, label: str, rows_per_class: int, seed: int = 7) -> DataFrame:
    """About ``rows_per_class`` rows of every label, or all when there are fewer, chosen by a hash of ``key``."""
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    rates = counts.select(label, F.ceil(F.lit(float(_STEPS * rows_per_class)) / F.col("_n")).alias("_rate"))
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(_STEPS))
    return rows.join(F.broadcast(rates), label).where(draw < F.col("_rate")).drop("_rate")
