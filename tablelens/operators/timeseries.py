"""Calendar rollups: parse raw date text and total a value per day, month or year.

The value and the parsed date are projected before period columns are derived, so an input column
named ``year``, ``month`` or ``day`` is never overwritten. Rows whose date cannot be parsed form one
group with null period columns. Sums keep the value's exact type (``DECIMAL`` stays exact); averages
are the total divided by the count, as doubles, and null when nothing was counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.dates import days_from_midnight, has_time_part, parse_date_text
from tablelens.functions.stats import col, ratio

PERIODS = {"daily": ["year", "month", "day"], "monthly": ["year", "month"], "yearly": ["year"]}


def period_columns(period: str) -> list[str]:
    """The period columns of ``'daily'``, ``'monthly'`` or ``'yearly'``; anything else is an error."""
    if period not in PERIODS:
        raise ValueError(f"unknown period {period!r}; use one of {sorted(PERIODS)}")
    return PERIODS[period]


def _parts(date: Column) -> dict[str, Column]:
    return {"year": F.year(date), "month": F.month(date), "day": F.dayofmonth(date)}


def date_parts(df: DataFrame, date_col: str = "observed_on", keep: list[str] | None = None) -> DataFrame:
    """Each row with its parsed ``date`` and that date's ``year``, ``month`` and ``day``.

    ``keep`` lists the columns carried through (by default every column except the new ones).
    """
    keep = keep if keep is not None else [c for c in df.columns if c not in ("date", "year", "month", "day")]
    dated = df.select(*[col(c) for c in keep], parse_date_text(col(date_col)).alias("date"))
    return dated.select(*[col(c) for c in keep], "date", *[v.alias(k) for k, v in _parts(F.col("date")).items()])


def rollup(
    df: DataFrame,
    date_col: str = "observed_on",
    value_col: str = "amount",
    period: str = "monthly",
    by: list[str] | None = None,
) -> DataFrame:
    """``total``, ``average`` and ``count`` of non-null values per calendar period (and ``by`` keys).

    One grouped aggregate; a period or key that holds much of the table is pre-aggregated on each
    task before the shuffle. Periods without rows are absent and no cut is applied.
    """
    parts = period_columns(period)
    by = by or []
    base = df.select(
        *[col(k).alias(k) for k in by],
        parse_date_text(col(date_col)).alias("_date"),
        col(value_col).alias("_value"),
    )
    derived = _parts(F.col("_date"))
    grouped = base.groupBy(*[F.col(k) for k in by], *[derived[p].alias(p) for p in parts]).agg(
        F.sum("_value").alias("_sum"), F.count("_value").alias("count")
    )
    total = F.coalesce(F.col("_sum"), F.lit(0).cast(grouped.schema["_sum"].dataType))
    return grouped.select(
        *by,
        *parts,
        total.alias("total"),
        ratio(total, F.col("count")).alias("average"),
        "count",
    )


def late_arrivals(
    df: DataFrame, date_col: str = "observed_on", arrived_col: str = "ingested_at", late_days: int = 30
) -> DataFrame:
    """Per year and month of the date: ``rows``, ``late_rows``, ``late_share`` and ``max_lag_days``.

    ``lag_days`` is the whole days from the date's midnight to the arrival time; a row is late at
    ``late_days`` or more. Rows without a date are left out.
    """
    dated = df.select(parse_date_text(col(date_col)).alias("_date"), col(arrived_col).alias("_arrived"))
    lagged = dated.where(F.col("_date").isNotNull()).select(
        F.year("_date").alias("year"),
        F.month("_date").alias("month"),
        days_from_midnight(F.col("_date"), F.col("_arrived")).alias("lag_days"),
    )
    return lagged.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag_days") >= late_days).alias("late_rows"),
        ratio(F.count_if(F.col("lag_days") >= late_days), F.count(F.lit(1))).alias("late_share"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    )


def date_quality(df: DataFrame, key: str = "dataset_id", date_col: str = "observed_on") -> DataFrame:
    """Per key: ``rows``, ``null_text``, ``unparsed``, ``with_time`` and ``bad_share`` of the date text."""
    text = col(date_col)
    parsed = parse_date_text(text)
    checked = df.select(col(key).alias(key), text.isNull().alias("_null"), parsed.isNull().alias("_bad"),
                        (parsed.isNotNull() & has_time_part(text)).alias("_time"))
    return checked.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_null").alias("null_text"),
        F.count_if(~F.col("_null") & F.col("_bad")).alias("unparsed"),
        F.count_if("_time").alias("with_time"),
        ratio(F.count_if("_bad"), F.count(F.lit(1))).alias("bad_share"),
    )
