"""One regression per uploaded file, on columns chosen by type, from the cells of all files at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.operators.models import grouped_elastic_net, regression_metrics
from tablelens.operators.prefix import global_rank
from tablelens.operators.skew import join_per_key
from tablelens.operators.uploads import infer_types

FEATURES = ["feature_1", "feature_2", "feature_3"]
TEST_EVERY = 5


def model_columns(cells: DataFrame) -> DataFrame:
    """Per file: ``chosen``, its first numeric columns in header order. The first is the label, up to three more are features."""
    numeric = infer_types(cells).where(F.col("inferred_type").isin("int", "bigint", "double"))
    columns = F.array_sort(F.collect_list(F.struct("column_no", "column_name")))
    return numeric.groupBy("file_id").agg(F.slice(columns, 1, 1 + len(FEATURES)).alias("chosen"))


def model_rows(cells: DataFrame, columns: DataFrame) -> DataFrame:
    """Records with a label and all features: ``file_id``, ``record_no``, ``label``, the features and ``split``.

    In the order of its records, every fifth one of a file is a test row. A feature that a file has no
    column for is 0 throughout. Records are numbered by one sort over all files, so a very large file is
    spread over many tasks.
    """
    names = ["label", *FEATURES]
    joined = join_per_key(cells, columns.where(F.size("chosen") > 1), "file_id", "record_no")
    value = F.col("value").try_cast("double")
    records = joined.groupBy("file_id", "record_no").agg(
        *[F.max(F.when(F.col("column_no") == F.get("chosen", F.lit(i))["column_no"], value)).alias(n) for i, n in enumerate(names)],
        F.max(F.size("chosen")).alias("_width"),
    )
    filled = records.select(
        "file_id", "record_no", *[F.when(F.col("_width") > i, F.col(n)).otherwise(0.0).alias(n) for i, n in enumerate(names)]
    ).dropna()
    ranked = global_rank(filled, [F.asc("file_id"), F.asc("record_no")], "_rank")
    first = ranked.groupBy("file_id").agg(F.min("_rank").alias("_first"))
    place = F.col("_rank") - F.col("_first") + 1
    split = F.when(place % TEST_EVERY == 0, "test").otherwise("train")
    return join_per_key(ranked, first, "file_id", "record_no").select("file_id", "record_no", *names, split.alias("split"))


def fit_files(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Fit every one of ``files(file_id, num_rows)`` and test it on its own test rows.

    Returns ``file_id``, ``label``, ``features``, ``rows_dropped``, ``train_rows``, ``test_rows``, ``rmse``,
    ``mae``, ``r2``, ``intercept`` and ``coefficients``. A file without features keeps a row with an empty
    list; values that a file's numbers are too large for are null.
    """
    columns = model_columns(cells)
    rows = model_rows(cells, columns)
    fits = grouped_elastic_net(rows, "file_id", FEATURES, "label", split="split").drop("r2")
    coefficients = [F.col(f"coef_{f}") for f in FEATURES]
    prediction = sum((c * F.col(f) for c, f in zip(coefficients, FEATURES)), F.col("intercept"))
    tested = join_per_key(rows.where("split = 'test'"), fits, "file_id", "record_no")
    metrics = regression_metrics(tested.withColumn("prediction", prediction), "label", by=["file_id"]).drop("rows")
    names = F.transform("chosen", lambda c: c["column_name"])
    features = F.coalesce(F.slice(names, 2, len(FEATURES)), F.array().cast("array<string>"))
    fitted = F.size(features) > 0
    number = lambda c: F.when(~F.isnan(c) & (F.abs(c) < float("inf")), c)
    count = lambda c: F.when(fitted, F.coalesce(c, F.lit(0)))
    return files.join(columns, "file_id", "left").join(fits, "file_id", "left").join(metrics, "file_id", "left").select(
        "file_id", F.get(names, F.lit(0)).alias("label"), features.alias("features"),
        F.when(fitted, F.col("num_rows") - count(F.col("train_rows")) - count(F.col("test_rows"))).alias("rows_dropped"),
        count(F.col("train_rows")).alias("train_rows"), count(F.col("test_rows")).alias("test_rows"),
        *[number(F.col(m)).alias(m) for m in ("rmse", "mae", "r2", "intercept")],
        F.when(fitted, F.slice(F.array(*[number(c) for c in coefficients]), F.lit(1), F.size(features))).alias("coefficients"),
    )
