"""Regressions of uploaded files against MLlib's fit of the same records."""

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from tablelens.operators import upload_models


def test_files_are_fitted_like_mllib(spark):
    # Made-up uploads: three features with a gap, one feature, only a label, no numbers, numbers beyond doubles.
    tables = {
        1: [{"name": "n", "y": f"{3 * i % 17 + i / 7}", "a": str(i % 17), "b": f"{i / 7:.3f}", "c": "5"} for i in range(60)],
        2: [{"y": str(2 * i), "a": str(i)} for i in range(12)],
        3: [{"y": str(i), "name": "n"} for i in range(12)],
        4: [{"name": "n", "other": "m"} for i in range(12)],
        5: [{"y": "1e999" if i == 3 else str(i), "a": str(i)} for i in range(12)],
    }
    tables[1][7]["a"] = None
    cells = [
        (file, n, k, name, value)
        for file, rows in tables.items() for n, row in enumerate(rows, start=1) for k, (name, value) in enumerate(row.items(), start=1)
    ]
    cells = spark.createDataFrame(cells, "file_id bigint, record_no int, column_no int, column_name string, value string")
    files = spark.createDataFrame([(f, len(rows)) for f, rows in tables.items()], "file_id bigint, num_rows bigint")
    got = {r.file_id: r for r in upload_models.fit_files(files, cells).collect()}
    assert (got[1].label, got[1].features) == ("y", ["a", "b", "c"])
    assert (got[1].rows_dropped, got[1].train_rows, got[1].test_rows) == (1, 48, 11)
    assert (got[2].features, got[2].train_rows, got[2].test_rows) == (["a"], 10, 2)
    assert (got[3].label, got[3].features, got[3].train_rows, got[3].rmse) == ("y", [], None, None)
    assert (got[4].label, got[4].features, got[4].rows_dropped) == (None, [], None)
    assert got[5].rmse is None and got[5].train_rows == 10

    used = [tuple(float(row[c]) for c in ("y", "a", "b", "c")) for row in tables[1] if row["a"] is not None]
    sides = [[r for i, r in enumerate(used, start=1) if (i % 5 == 0) == test] for test in (False, True)]
    train, test = (
        VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(spark.createDataFrame(s, "y double, a double, b double, c double"))
        for s in sides
    )
    model = LinearRegression(labelCol="y", regParam=0.01, elasticNetParam=0.8).fit(train)
    assert got[1].coefficients == pytest.approx(list(model.coefficients), abs=1e-4)
    measured = model.evaluate(test)
    assert (got[1].rmse, got[1].mae, got[1].r2) == pytest.approx(
        (measured.rootMeanSquaredError, measured.meanAbsoluteError, measured.r2), abs=1e-4
    )
