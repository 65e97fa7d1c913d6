"""Feature preparation: usable rows, a repeatable hash split, string indexes, feature lists, scaling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.stats import col, is_floating
from tablelens.operators.prefix import global_rank

SPLIT_BUCKETS = 10_000


def usable(df: DataFrame, columns: list[str]) -> Column:
    """True when every listed column is present and, for floating columns, not NaN."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = F.lit(True)
    for c in columns:
        ok = col(c).isNotNull()
        if is_floating(types[c]):
            ok = ok & ~F.isnan(col(c))
        cond = cond & ok
    return cond


def split_side(key: Column, seed: int = 42, test_share: float = 0.2) -> Column:
    """``'train'`` or ``'test'`` from a hash of the seed and the key alone.

    Rows with the same key land on the same side whatever the partitioning or row order; another
    seed gives another split.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(SPLIT_BUCKETS))
    return F.when(bucket < F.lit(int(round(test_share * SPLIT_BUCKETS))), F.lit("test")).otherwise(F.lit("train"))


def train_test_split(df: DataFrame, key: str = "obs_id", seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Add ``split``: ``'train'`` or ``'test'``, by :func:`split_side` of ``key``."""
    return df.withColumn("split", split_side(col(key), seed, test_share))


def string_index_table(df: DataFrame, columns: list[str]) -> DataFrame:
    """Index of each distinct value of text columns: the most frequent value gets 0.

    Ties are broken by value ascending (code point order). A column with nulls gets one more row,
    value null, with the index equal to its number of distinct non-null values: the bucket for null
    and unseen values. Values are numbered by a global sort, not a per-column window, so a
    high-cardinality column is spread over tasks.
    """
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).cast("string").alias("value")) for c in columns]))
    counts = df.select(cells).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    seen = counts.where(F.col("value").isNotNull())
    ranked = global_rank(seen, [F.asc("column_name"), F.desc("count"), F.asc("value")], "_r")
    first = ranked.groupBy("column_name").agg(F.min("_r").alias("_first"), F.count(F.lit(1)).alias("_distinct"))
    indexed = ranked.join(first, "column_name").select(
        "column_name", "value", (F.col("_r") - F.col("_first")).cast("int").alias("index"), "count"
    )
    nulls = (
        counts.where(F.col("value").isNull())
        .join(first, "column_name", "left")
        .select("column_name", "value", F.coalesce("_distinct", F.lit(0)).cast("int").alias("index"), "count")
    )
    return indexed.unionByName(nulls)


def assemble(df: DataFrame, features: list[str], keep: list[str] | None = None) -> DataFrame:
    """Rows whose features are all usable, with ``features`` as an array of doubles in the given order."""
    keep = keep or []
    return df.where(usable(df, features)).select(
        *[col(k) for k in keep], F.array(*[col(c).cast("double") for c in features]).alias("features")
    )


def feature_stddevs(df: DataFrame, column: str, width: int) -> list[float | None]:
    """Sample standard deviation of each position of an array column, from one aggregate."""
    row = df.agg(*[F.stddev_samp(F.col(column)[i]).alias(f"s{i}") for i in range(width)]).first()
    return [row[f"s{i}"] for i in range(width)]


def scale_by(column: Column, stddevs: list[float | None]) -> Column:
    """Each position divided by its standard deviation, 0 where that is 0 or undefined; not centered."""
    parts = [
        (column[i] / F.lit(s)) if s else F.lit(0.0)
        for i, s in enumerate(stddevs)
    ]
    return F.array(*parts)


def scale_features(df: DataFrame, column: str = "features", out: str = "scaled", keep: list[str] | None = None) -> DataFrame:
    """Divide each feature by its sample standard deviation over all rows, without centering.

    The deviations are a model parameter (one number per feature) computed in one aggregate.
    """
    width = df.select(F.max(F.size(column))).first()[0] or 0
    stddevs = feature_stddevs(df, column, width)
    keep = keep if keep is not None else [c for c in df.columns if c != column]
    return df.select(*[col(k) for k in keep], scale_by(F.col(column), stddevs).alias(out))
