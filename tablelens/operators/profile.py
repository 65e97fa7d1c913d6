"""Table profile: size, types, missing values, numeric summaries, distinct counts, correlations, top values.

Every statistic that needs only one pass is written as one wide aggregate over the table, so a whole
profile plans as one scan with partial aggregation on each task; the result is reshaped into one row
per column with ``inline``. Exact distinct counts need a second pass, an unpivot to
``(column, value)`` pairs that are de-duplicated map-side before the shuffle, so a value that
fills a third of the table costs one row per task, not one row per occurrence.

NaN counts as missing, like null, in every statistic unless ``nan_as_null=False``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.stats import (
    as_text,
    col,
    is_missing,
    is_numeric,
    numeric_columns,
    percentage,
    present,
    ratio,
    string_columns,
)

CORRELATIONS_TYPE = "array<struct<other:string,corr:double>>"
#: Per pair of columns: rows, sums, squares and product, and how often a value without a bound takes part.
_SUMS = ["n", "sa", "sb", "saa", "sbb", "sab", "wild"]
#: Share of the sum of squares below which a variance might be a rounding error.
_CLOSE = 1e-9


def _fields(df: DataFrame, columns: list[str] | None = None) -> list[T.StructField]:
    by_name = {f.name: f for f in df.schema.fields}
    return [by_name[c] for c in columns] if columns is not None else list(df.schema.fields)


def _inline(rows: list[Column]) -> Column:
    return F.inline(F.array(*rows))


def dataset_size(df: DataFrame) -> DataFrame:
    """One row: ``num_rows``, ``num_columns`` and ``total_cells``, their product."""
    n_cols = len(df.columns)
    return df.agg(F.count(F.lit(1)).alias("num_rows")).select(
        "num_rows",
        F.lit(n_cols).cast("int").alias("num_columns"),
        (F.col("num_rows") * F.lit(n_cols)).cast("bigint").alias("total_cells"),
    )


def schema_rows(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``position`` from 1 and ``dtype``, the type name as read.

    Built from the schema alone, so it costs no scan.
    """
    spark = df.sparkSession
    rows = [(f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "column_name string, position int, dtype string")


def dtype_distribution(df: DataFrame) -> DataFrame:
    """Number of columns of each type name."""
    return (
        schema_rows(df)
        .groupBy("dtype")
        .agg(F.count(F.lit(1)).cast("int").alias("num_columns"))
    )


def select_by_type(df: DataFrame, label: str | None = "y", n_default: int = 3) -> DataFrame:
    """Classify columns as ``numeric``, ``string`` or ``other`` and flag the default model features.

    The default features are the first ``n_default`` numeric columns in table order other than the
    label; any numeric type counts, decimals and small integers included.
    """
    spark = df.sparkSession
    rows, picked = [], 0
    for i, f in enumerate(df.schema.fields):
        role = "numeric" if is_numeric(f.dataType) else "string" if isinstance(f.dataType, T.StringType) else "other"
        default = role == "numeric" and f.name != label and picked < n_default
        picked += int(default)
        rows.append((f.name, i + 1, f.dataType.simpleString(), role, default))
    return spark.createDataFrame(
        rows, "column_name string, position int, dtype string, role string, default_feature boolean"
    )


def _missing_aggs(fields: list[T.StructField], nan_as_null: bool) -> list[Column]:
    return [
        F.count_if(is_missing(col(f.name), f.dataType, nan_as_null)).alias(f"_null_{i}")
        for i, f in enumerate(fields)
    ]


def missing_values(
    df: DataFrame,
    columns: list[str] | None = None,
    *,
    nan_as_null: bool = True,
) -> DataFrame:
    """Missing values per column: ``column_name``, ``null_count``, ``null_percentage``.

    ``null_percentage`` is ``100 * null_count / rows`` rounded half up to 2 decimals, 0 on an empty
    table.
    """
    fields = _fields(df, columns)
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *_missing_aggs(fields, nan_as_null))
    return wide.select(
        _inline(
            [
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.col(f"_null_{i}").alias("null_count"),
                    percentage(F.col(f"_null_{i}"), F.col("_rows")).alias("null_percentage"),
                )
                for i, f in enumerate(fields)
            ]
        )
    )


def missing_ranked(missing: DataFrame) -> DataFrame:
    """Columns with any missing value, worst first, from the rows of :func:`missing_values`."""
    order = Window.orderBy(F.desc("null_percentage"), F.desc("null_count"), F.asc("column_name"))
    return (
        missing.where(F.col("null_count") > 0)
        .withColumn("rank", F.row_number().over(order))
        .select("rank", "column_name", "null_count", "null_percentage")
    )


def missing_values_sampled(
    df: DataFrame, sample_rows: int = 1000, *, seed: int = 42, nan_as_null: bool = True
) -> DataFrame:
    """Missing-value percentages estimated from a uniform random sample of ``sample_rows`` rows.

    Each row gets a random key and the rows with the smallest keys are kept, which plans as a
    per-task top-k followed by one small merge, so the sample is uniform over the whole table and
    exactly ``min(rows, sample_rows)`` rows long. With every row sampled the result is exact.
    """
    fields = _fields(df)
    sample = df.withColumn("_key", F.rand(seed)).orderBy("_key").limit(sample_rows).drop("_key")
    wide = sample.agg(F.count(F.lit(1)).alias("_rows"), *_missing_aggs(fields, nan_as_null))
    return wide.select(
        _inline(
            [
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.col("_rows").alias("sampled"),
                    percentage(F.col(f"_null_{i}"), F.col("_rows")).alias("null_percentage"),
                )
                for i, f in enumerate(fields)
            ]
        )
    )


def _mean(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DecimalType):
        return F.try_divide(F.sum(c).cast("double"), F.count(c))
    return F.avg(c.cast("double"))


def _numeric_aggs(fields: list[T.StructField], nan_as_null: bool, prefix: str = "") -> list[Column]:
    aggs = []
    for i, f in enumerate(fields):
        v = present(col(f.name), f.dataType, nan_as_null)
        aggs += [
            F.count(v).alias(f"{prefix}_count_{i}"),
            F.min(v).cast("double").alias(f"{prefix}_min_{i}"),
            F.max(v).cast("double").alias(f"{prefix}_max_{i}"),
            _mean(v, f.dataType).alias(f"{prefix}_mean_{i}"),
            F.stddev_samp(v.cast("double")).alias(f"{prefix}_std_{i}"),
        ]
    return aggs


def _numeric_struct(i: int, name: str, prefix: str = "") -> Column:
    return F.struct(
        F.lit(name).alias("column_name"),
        F.col(f"{prefix}_count_{i}").alias("count"),
        F.col(f"{prefix}_min_{i}").alias("min"),
        F.col(f"{prefix}_max_{i}").alias("max"),
        F.col(f"{prefix}_mean_{i}").alias("mean"),
        F.col(f"{prefix}_std_{i}").alias("std"),
    )


def numeric_stats(
    df: DataFrame, columns: list[str] | None = None, *, nan_as_null: bool = True
) -> DataFrame:
    """``count``, ``min``, ``max``, ``mean`` and sample ``std`` of each numeric column, as doubles.

    Missing values are ignored; an undefined value (no values, or ``std`` of one value) is null, and
    a true zero stays zero. Decimal means are exact sums divided by the count.
    """
    names = columns if columns is not None else numeric_columns(df)
    fields = _fields(df, names)
    wide = df.agg(*_numeric_aggs(fields, nan_as_null))
    return wide.select(_inline([_numeric_struct(i, f.name) for i, f in enumerate(fields)]))


def numeric_stats_by(
    df: DataFrame, key: str, columns: list[str] | None = None, *, nan_as_null: bool = True
) -> DataFrame:
    """:func:`numeric_stats` per value of ``key``; every key gets a row per column, with count 0 when empty.

    One grouped aggregate with partial aggregation, so a key holding much of the table is combined on
    each task before the shuffle.
    """
    names = columns if columns is not None else [c for c in numeric_columns(df) if c != key]
    fields = _fields(df, names)
    wide = df.groupBy(col(key).alias(key)).agg(*_numeric_aggs(fields, nan_as_null))
    return wide.select(col(key), _inline([_numeric_struct(i, f.name) for i, f in enumerate(fields)]))


def missing_values_by(df: DataFrame, key: str, *, nan_as_null: bool = True) -> DataFrame:
    """Missing values per value of ``key`` and column: ``rows``, ``null_count``, ``null_percentage``."""
    fields = [f for f in df.schema.fields if f.name != key]
    wide = df.groupBy(col(key).alias(key)).agg(
        F.count(F.lit(1)).alias("_rows"), *_missing_aggs(fields, nan_as_null)
    )
    return wide.select(
        col(key),
        _inline(
            [
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.col("_rows").alias("rows"),
                    F.col(f"_null_{i}").alias("null_count"),
                    percentage(F.col(f"_null_{i}"), F.col("_rows")).alias("null_percentage"),
                )
                for i, f in enumerate(fields)
            ]
        ),
    )


def _countable(f: T.StructField, nan_as_null: bool) -> Column:
    """A column's values in a type that it may share with others: whole numbers as long, fractions as double."""
    value = present(col(f.name), f.dataType, nan_as_null)
    if isinstance(f.dataType, T.IntegralType):
        return value.cast("long")
    if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
        return value.cast("double")
    if isinstance(f.dataType, (T.AtomicType, T.NullType)) and f.dataType.typeName() != "variant":
        return value
    return as_text(value, f.dataType)


def _distinct_counts(df: DataFrame, fields: list[T.StructField], nan_as_null: bool) -> DataFrame:
    """``(column_name, values, missing, rows)`` per column.

    Columns of one type are counted together as pairs of column and value, in their own type, so the
    groups stay narrow. Each type reads only its own columns.
    """
    values = df.select(*(_countable(f, nan_as_null).alias(str(i)) for i, f in enumerate(fields)))
    by_type: dict[T.DataType, list[int]] = {}
    for i, f in enumerate(values.schema.fields):
        by_type.setdefault(f.dataType, []).append(i)
    counts = []
    for places in by_type.values():
        cells = [F.struct(F.lit(i).alias("place"), F.col(str(i)).alias("value")) for i in places]
        groups = values.select(_inline(cells)).groupBy("place", "value").agg(F.count(F.lit(1)).alias("rows"))
        counts.append(
            groups.groupBy("place").agg(
                F.count("value").alias("values"),
                F.max(F.col("value").isNull().cast("int")).alias("missing"),
                F.sum("rows").alias("rows"),
            )
        )
    names = F.array(*(F.lit(f.name) for f in fields))
    return reduce(DataFrame.union, counts).select(F.get(names, F.col("place")).alias("column_name"), "values", "missing", "rows")


def distinct_exact(
    df: DataFrame,
    columns: list[str] | None = None,
    *,
    count_null: bool = True,
    nan_as_null: bool = True,
) -> DataFrame:
    """Exact distinct values per column: ``column_name``, ``unique_values``, ``uniqueness_ratio``.

    With ``count_null`` a column with any missing value gets one more distinct value. Text is
    compared exactly. ``uniqueness_ratio`` is ``unique_values / rows`` to 4 decimals, 0 when empty.
    """
    fields = _fields(df, columns)
    counted = _distinct_counts(df, fields, nan_as_null).select(
        "column_name",
        (F.col("values") + (F.col("missing") if count_null else F.lit(0))).alias("unique_values"),
        F.col("rows").alias("_rows"),
    )
    names = df.sparkSession.createDataFrame([(f.name, i) for i, f in enumerate(fields)], "column_name string, _pos int")
    return (
        names.join(F.broadcast(counted), "column_name", "left")
        .select(
            "column_name",
            F.coalesce("unique_values", F.lit(0)).cast("bigint").alias("unique_values"),
            F.coalesce(ratio(F.col("unique_values"), F.col("_rows"), 4), F.lit(0.0)).alias("uniqueness_ratio"),
            "_pos",
        )
        .orderBy("_pos")
        .drop("_pos")
    )


def _approx_aggs(fields: list[T.StructField], nan_as_null: bool, rsd: float) -> list[Column]:
    return [
        F.approx_count_distinct(present(col(f.name), f.dataType, nan_as_null), rsd).alias(f"_approx_{i}")
        for i, f in enumerate(fields)
    ]


def _approx_value(i: int, count_null: bool) -> Column:
    estimate = F.col(f"_approx_{i}") + (
        (F.col(f"_null_{i}") > 0).cast("bigint") if count_null else F.lit(0)
    )
    return F.least(estimate, F.col("_rows")).cast("bigint")


def distinct_approx(
    df: DataFrame,
    columns: list[str] | None = None,
    *,
    rsd: float = 0.02,
    count_null: bool = True,
    nan_as_null: bool = True,
) -> DataFrame:
    """Distinct values per column estimated with HyperLogLog++ sketches, in one scan.

    Missing values count as one value with ``count_null``; estimates never exceed the row count.
    ``method`` is ``'approx'``.
    """
    fields = _fields(df, columns)
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"), *_missing_aggs(fields, nan_as_null), *_approx_aggs(fields, nan_as_null, rsd)
    )
    return wide.select(
        _inline(
            [
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    _approx_value(i, count_null).alias("unique_values"),
                    F.coalesce(ratio(_approx_value(i, count_null), F.col("_rows"), 4), F.lit(0.0)).alias(
                        "uniqueness_ratio"
                    ),
                    F.lit("approx").alias("method"),
                )
                for i, f in enumerate(fields)
            ]
        )
    )


def _pair_sums(df: DataFrame, means: list[float]) -> DataFrame:
    """Sums over the rows where both columns of a pair are present, one row per pair of positions ``a < b``.

    Tasks multiply blocks of rows with their masks of present values, which gives the sums of all pairs
    at once for any number of columns. Values are taken from ``means``, which avoids cancellation.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = np.triu_indices(len(means), 1)
        total = None
        for batch in batches:
            x = np.stack([c.fill_null(0).to_numpy(zero_copy_only=False) for c in batch.columns], axis=1) - means
            here = np.stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns], axis=1).astype(float)
            unbounded = ~np.isfinite(x)
            x[unbounded | (here == 0)] = 0
            squares, sums = (x * x).T @ here, x.T @ here
            parts = (here.T @ here)[a, b], sums[a, b], sums[b, a], squares[a, b], squares[b, a], (x.T @ x)[a, b]
            wild = unbounded.astype(float).T @ here if unbounded.any() else np.zeros_like(sums)
            parts = np.stack([*parts, (wild + wild.T)[a, b]])
            total = parts if total is None else total + parts
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (a, b, *total)], ["a", "b", *_SUMS])

    pairs = df.mapInArrow(run, "a long, b long, " + ", ".join(f"{name} double" for name in _SUMS))
    return pairs.groupBy("a", "b").agg(*(F.sum(name).alias(name) for name in _SUMS))


def _close_pairs(df: DataFrame, pairs: list[tuple[int, int]]) -> dict[tuple[int, int], float | None]:
    """Coefficients of single pairs from Spark's moment aggregates; None where a side has only one value."""
    cells = [
        F.struct(
            F.lit(a).alias("a"), F.lit(b).alias("b"),
            F.when(F.col(str(b)).isNotNull(), F.col(str(a))).alias("x"), F.when(F.col(str(a)).isNotNull(), F.col(str(b))).alias("y"),
        )
        for a, b in pairs
    ]
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    corr = F.try_divide(F.covar_samp("x", "y"), F.stddev_samp("x") * F.stddev_samp("y"))
    found = df.select(_inline(cells)).groupBy("a", "b").agg(F.when(varies, corr).alias("corr"))
    return {(r["a"], r["b"]): r["corr"] for r in found.collect()}


def _pair_correlations(
    df: DataFrame,
    fields: list[T.StructField],
    nan_as_null: bool,
    nulls: str,
    means: list[float | None] | None = None,
) -> dict[tuple[int, int], float | None]:
    """The Pearson coefficient of each pair of positions in ``fields``, not rounded; ``means`` saves a scan.

    A side whose values hardly differ where both are present might have one value only, which sums can't
    tell; such pairs are looked at again.
    """
    values = [present(col(f.name), f.dataType, nan_as_null).cast("double") for f in fields]
    if nulls == "zero":
        values = [F.coalesce(v, F.lit(0.0)) for v in values]
    rows = df.select(*(v.alias(str(i)) for i, v in enumerate(values)))
    if means is None or nulls == "zero":
        means = list(rows.agg(*(F.avg(str(i)) for i in range(len(fields)))).first())
    means = [m if m is not None and math.isfinite(m) else 0.0 for m in means]
    t = _pair_sums(rows, means).where("n >= 2").toPandas()
    n, pairs = t["n"].to_numpy(), list(zip(t["a"].tolist(), t["b"].tolist()))
    var_a, var_b = t["saa"] - t["sa"] ** 2 / n, t["sbb"] - t["sb"] ** 2 / n
    close = (var_a <= _CLOSE * t["saa"]) | (var_b <= _CLOSE * t["sbb"])
    with np.errstate(divide="ignore", invalid="ignore"):
        corr = ((t["sab"] - t["sa"] * t["sb"] / n) / np.sqrt(var_a * var_b)).clip(-1, 1)
    found = dict(zip(pairs, corr.where(t["wild"] == 0).tolist()))
    again = [pair for pair, near, wild in zip(pairs, close, t["wild"]) if near and not wild]
    # A side of zeros only, seen from its mean, has one value.
    constant = dict(zip(pairs, (t["saa"] == 0) | (t["sbb"] == 0)))
    found |= {pair: None for pair in again if constant[pair]}
    if again := [pair for pair in again if not constant[pair]]:
        found |= _close_pairs(rows, again)
    return found


def correlations(
    df: DataFrame,
    columns: list[str] | None = None,
    *,
    nulls: str = "pairwise",
    nan_as_null: bool = True,
) -> DataFrame:
    """Pearson correlation of every unordered pair of numeric columns, in one scan.

    ``corr`` uses the rows where both values are present (``nulls='zero'`` reads missing as 0
    instead), is rounded to 4 decimals, and is null when fewer than 2 rows remain or either side has
    zero variance. It is NaN where a value is infinite, or NaN without ``nan_as_null``.
    """
    names = columns if columns is not None else numeric_columns(df)
    fields = _fields(df, names)
    pairs = list(combinations(range(len(fields)), 2))
    found = _pair_correlations(df, fields, nan_as_null, nulls) if pairs else {}
    rows = [
        (fields[i].name, fields[j].name, f"{fields[i].name}_vs_{fields[j].name}", found.get((i, j))) for i, j in pairs
    ]
    table = df.sparkSession.createDataFrame(rows, "col_a string, col_b string, pair string, corr double")
    return table.withColumn("corr", F.round("corr", 4))


def correlations_by(df: DataFrame, key: str, columns: list[str], *, nan_as_null: bool = True) -> DataFrame:
    """Pearson correlation of every pair of ``columns`` within each value of ``key``.

    Each row becomes one row per column pair holding both values where both are present, and the
    coefficient comes from Spark's streaming moment aggregates grouped by key and pair, combined on
    each task first, so a key holding much of the table is spread over many tasks. Pairs without two
    usable rows or with a constant side are null.
    """
    fields = _fields(df, columns)
    pairs = list(combinations(range(len(fields)), 2))
    values = [present(col(f.name), f.dataType, nan_as_null).cast("double") for f in fields]
    rows = df.select(
        col(key).alias(key),
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(fields[i].name).alias("col_a"), F.lit(fields[j].name).alias("col_b"),
                        F.when(values[j].isNotNull(), values[i]).alias("_a"), F.when(values[i].isNotNull(), values[j]).alias("_b"),
                    )
                    for i, j in pairs
                ]
            )
        ),
    )
    corr = F.try_divide(F.covar_samp("_a", "_b"), F.stddev_samp("_a") * F.stddev_samp("_b"))
    return rows.groupBy(key, "col_a", "col_b").agg(F.round(corr, 4).alias("corr")).select(
        key, "col_a", "col_b", F.concat_ws("_vs_", "col_a", "col_b").alias("pair"), "corr"
    )


def top_values(df: DataFrame, columns: list[str] | None = None, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of each column, nulls as a group of their own.

    Ties are ordered by value ascending with null last. Counting is one grouped aggregate on
    ``(column, value)``; the rank filter plans as a per-task group limit before the final shuffle,
    so a column with millions of distinct values never gathers them in one task.
    """
    names = columns if columns is not None else string_columns(df)
    fields = _fields(df, names)
    cells = [F.struct(F.lit(f.name).alias("column_name"), col(f.name).cast("string").alias("value")) for f in fields]
    counts = df.select(_inline(cells)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    order = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc_nulls_last("value"))
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("column_name", F.col("rank").cast("int").alias("rank"), "value", "count")
    )


def profile_report(
    df: DataFrame,
    *,
    method: str = "exact",
    rsd: float = 0.02,
    approx_threshold: int = 10_000,
    nan_as_null: bool = True,
    with_method: bool = False,
) -> DataFrame:
    """The whole profile: one row per column with size, type, missing, distinct, numeric and correlations.

    ``method`` picks exact distinct counts, HyperLogLog++ estimates (``'approx'``), or ``'auto'``,
    which estimates above ``approx_threshold`` rows. The work is three aggregates: one row of counts,
    missing values and numeric summaries (its row count decides ``auto`` and its means shift the
    correlation sums), one pass of matrix products for all correlations, and the distinct counts. The
    report, one row per column, is assembled from those aggregated values.
    """
    if method not in ("exact", "approx", "auto"):
        raise ValueError(f"unknown distinct method {method!r}")
    spark = df.sparkSession
    fields = list(df.schema.fields)
    numeric = [i for i, f in enumerate(fields) if is_numeric(f.dataType)]
    num_fields = [fields[i] for i in numeric]
    stats = df.agg(
        F.count(F.lit(1)).alias("_rows"), *_missing_aggs(fields, nan_as_null), *_numeric_aggs(num_fields, nan_as_null, prefix="_n")
    ).first()
    rows = stats["_rows"]
    if method == "auto":
        method = "approx" if rows > approx_threshold else "exact"
    if method == "approx":
        sketch = df.agg(*_approx_aggs(fields, nan_as_null, rsd)).first()
        unique = {
            f.name: min(sketch[f"_approx_{i}"] + (1 if stats[f"_null_{i}"] > 0 else 0), rows) for i, f in enumerate(fields)
        }
    else:
        unique = {r.column_name: r.unique_values for r in distinct_exact(df, nan_as_null=nan_as_null).collect()}
    pairs = list(combinations(range(len(num_fields)), 2))
    means = [stats[f"_n_mean_{n}"] for n in range(len(num_fields))]
    corr = _pair_correlations(df, num_fields, nan_as_null, "pairwise", means) if pairs else {}
    out = []
    for i, f in enumerate(fields):
        nulls = stats[f"_null_{i}"]
        entry = [f.name, i + 1, f.dataType.simpleString(), rows, nulls,
                 round(100.0 * nulls / rows, 2) if rows else 0.0, unique[f.name],
                 round(unique[f.name] / rows, 4) if rows else 0.0]
        if i in numeric:
            n = numeric.index(i)
            entry += [stats[f"_n_{s}_{n}"] for s in ("min", "max", "mean", "std")]
            entry.append([(fields[numeric[m]].name, corr.get((min(n, m), max(n, m)))) for m in range(len(numeric)) if m != n])
        else:
            entry += [None, None, None, None, None]
        if with_method:
            entry.append(method)
        out.append(tuple(entry))
    schema = (
        "column_name string, position int, dtype string, num_rows bigint, null_count bigint, null_percentage double, "
        "unique_values bigint, uniqueness_ratio double, min double, max double, mean double, std double, "
        f"correlations {CORRELATIONS_TYPE}" + (", method string" if with_method else "")
    )
    report = spark.createDataFrame(out, schema)
    # Percentages and ratios are rounded by Spark, so every report rounds the same way.
    rounded = F.transform("correlations", lambda c: F.struct(c["other"].alias("other"), F.round(c["corr"], 4).alias("corr")))
    return report.withColumns(
        {
            "null_percentage": percentage(F.col("null_count"), F.col("num_rows")),
            "uniqueness_ratio": F.coalesce(ratio(F.col("unique_values"), F.col("num_rows"), 4), F.lit(0.0)),
            "correlations": rounded,
        }
    )


# Bytes counted per value of fixed-width types when estimating a table's payload.
FIXED_WIDTHS = {"tinyint": 1, "smallint": 2, "int": 4, "bigint": 8, "float": 4, "double": 8, "boolean": 1,
                "date": 4, "timestamp": 8, "timestamp_ntz": 8}


def table_info(df: DataFrame) -> DataFrame:
    """One row: ``num_rows``, ``num_columns``, ``column_names``, ``column_types``, ``payload_mib`` and ``has_missing``.

    ``payload_mib`` estimates the logical data size: fixed widths for numbers, dates and booleans,
    the UTF-8 length of strings, 16 bytes for decimals. One aggregate over the table.
    """
    fields = list(df.schema.fields)
    sizes = []
    for f in fields:
        name = f.dataType.simpleString()
        if isinstance(f.dataType, T.StringType):
            sizes.append(F.coalesce(F.sum(F.octet_length(col(f.name))), F.lit(0)))
        elif isinstance(f.dataType, T.DecimalType):
            sizes.append(F.count(col(f.name)) * F.lit(16))
        else:
            sizes.append(F.count(col(f.name)) * F.lit(FIXED_WIDTHS.get(name, 8)))
    missing = [F.max(is_missing(col(f.name), f.dataType).cast("int")) for f in fields]
    row = df.agg(
        F.count(F.lit(1)).alias("num_rows"),
        (sum(sizes, F.lit(0)) / F.lit(1024.0 * 1024.0)).alias("payload_mib"),
        (F.greatest(*missing, F.lit(0)) if missing else F.lit(0)).alias("_missing"),
    )
    return row.select(
        "num_rows",
        F.lit(len(fields)).alias("num_columns"),
        F.array(*[F.lit(f.name) for f in fields]).cast("array<string>").alias("column_names"),
        F.array(*[F.lit(f.dataType.simpleString()) for f in fields]).cast("array<string>").alias("column_types"),
        F.round("payload_mib", 4).alias("payload_mib"),
        (F.coalesce("_missing", F.lit(0)) > 0).alias("has_missing"),
    )


def validate_table(df: DataFrame, min_rows: int = 10, min_columns: int = 2) -> DataFrame:
    """One row: ``is_valid`` and the first failing ``reason`` among empty, too few rows, too few columns.

    Counting stops at ``min_rows`` rows, so a huge table is not scanned in full.
    """
    n_cols = len(df.columns)
    rows = df.limit(min_rows).agg(F.count(F.lit(1)).alias("_rows"))
    reason = (
        F.when((F.col("_rows") == 0) | F.lit(n_cols == 0), F.lit("Dataset is empty"))
        .when(F.col("_rows") < min_rows, F.lit(f"Dataset too small (minimum {min_rows} rows required)"))
        .when(F.lit(n_cols < min_columns), F.lit(f"Dataset must have at least {min_columns} columns"))
    )
    return rows.select(reason.isNull().alias("is_valid"), reason.alias("reason"))


def preview(df: DataFrame, n: int = 10, order: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order`` the first ``n`` by those columns, which is repeatable."""
    return (df.orderBy(*[col(c) for c in order]) if order else df).limit(n)
