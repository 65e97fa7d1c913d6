"""Inputs that differ from the usual ones: other columns, odd text, missing content, large values and reruns."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tablelens.functions.dates import parse_date_text
from tablelens.operators import models, uploads
from tablelens.plans import landing, models as fits, observations
from tablelens.sources import delimited, json_bodies
from tablelens.streaming import jobs as streaming


def test_reports_show_added_columns_and_changed_types(spark, sf001, scratch):
    rows = spark.read.parquet(os.path.join(sf001, "observations.parquet")).limit(50)
    changed = rows.withColumn("units", F.col("units").cast("long")).withColumn("added", F.lit(1.5))
    changed.write.parquet(f"{scratch}/observations.parquet")
    columns = len(rows.columns) + 1
    assert observations.dataset_size(spark, scratch).first().num_columns == columns
    roles = {r.column_name: r.dtype for r in observations.select_by_type(spark, scratch).collect()}
    assert (len(roles), roles["added"], roles["units"]) == (columns, "double", "bigint")
    types = {r.dtype: r.num_columns for r in observations.dtype_distribution(spark, scratch).collect()}
    assert sum(types.values()) == columns and "int" not in types
    for report in (observations.missing_values, observations.distinct_exact, observations.numeric_stats):
        assert "added" in {r.column_name for r in report(spark, scratch).collect()}


def test_reports_show_columns_that_only_some_files_have(spark, sf001, scratch):
    rows = spark.read.parquet(os.path.join(sf001, "observations.parquet")).limit(40).coalesce(1)
    path = f"{scratch}/observations.parquet"
    rows.drop("note").write.parquet(path)
    rows.withColumn("added", F.lit(1.5)).write.mode("append").parquet(path)
    columns = {*rows.columns, "added"}
    assert observations.dataset_size(spark, scratch).first().num_columns == len(columns)
    missing = {r.column_name: r.null_count for r in observations.missing_values(spark, scratch).collect()}
    assert set(missing) == columns and missing["added"] == 40 and missing["note"] >= 40
    assert {r.column_name for r in observations.profile_report(spark, scratch).collect()} == columns
    assert streaming.stream_observation_ingest(spark, scratch).columns == rows.columns


def test_text_edges(spark):
    dates = spark.createDataFrame([("2024-01-02\n",), ("2024-01-02",), ("2024-01-02T\n",)], "s string")
    assert [r[0] for r in dates.select(parse_date_text(F.col("s"))).collect()] == [None, *[dt.date(2024, 1, 2)] * 2]
    files = spark.createDataFrame([(1, "csv")], "file_id long, extension string")
    lines = spark.createDataFrame([(1, 1, "a,b\r"), (1, 2, "1,2\r\r")], "file_id long, line_no int, line string")
    assert delimited.parse_delimited(files, lines)[1].first().fields == ["1", "2\r"]
    bodies = [(1, '{"a": {"²": 1}}'), (2, '[{"a": NaN}]'), (3, '{"a": {"0": 1}}')]
    found = json_bodies.json_layouts(spark.createDataFrame(bodies, "file_id long, body string"))
    assert {r.file_id: r.layout for r in found.collect()} == {1: "lines", 2: "invalid", 3: "columns"}


def test_uploads_without_content_are_not_loaded(spark):
    admitted = spark.createDataFrame([(1, "csv", True), (2, "json", True)], "file_id long, extension string, accepted boolean")
    text = spark.createDataFrame([], "file_id long, num_rows long, num_columns int")
    bodies = spark.createDataFrame([], "file_id long, layout string, num_rows long, num_columns int")
    found = uploads.load_status(admitted, text, bodies).collect()
    assert [(r.status, r.num_rows, r.num_columns) for r in found] == [("no_content", None, None)] * 2
    assert uploads.validate(uploads.load_status(admitted, text, bodies)).count() == 0


def test_grouped_fit_of_large_values_and_ids(spark):
    key = 9007199254740993  # not a whole double
    rows = spark.range(400).select(
        F.lit(key).alias("g"), (F.lit(1.7e9) + F.col("id")).alias("x"), (F.col("id") * 3.0 + 5).alias("y"),
        F.when(F.col("id") % 5 == 0, "test").otherwise("train").alias("split"),
    )
    fit = models.grouped_elastic_net(rows, "g", ["x"], "y", split="split", reg=0.0).first()
    assert (fit.g, fit.train_rows, fit.test_rows) == (key, 320, 80)
    assert fit.coef_x == pytest.approx(3, abs=1e-6) and fit.r2 == pytest.approx(1, abs=1e-6)


def test_earlier_admissions_stay_readable(spark, sf001):
    first = landing.upload_admission(spark, sf001)
    small = landing.upload_admission(spark, sf001.replace("sf0.01", "sf0.001"))
    again = landing.upload_admission(spark, sf001)
    assert small.count() < first.count() and sorted(first.collect()) == sorted(again.collect())


def test_number_of_clusters(spark, sf001):
    assert fits.kmeans(spark, sf001, k=3).select("cluster").distinct().count() == 3
    with pytest.raises(ValueError):
        fits.kmeans(spark, sf001, k=11)
