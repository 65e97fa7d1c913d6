"""Reports saved one by one: a single file each, readable by Spark under their keys."""

import os

from pyspark.sql import functions as F

from tablelens.sources.sinks import sink_json


def test_each_report_is_one_file(spark, scratch):
    names = ["a", "b/c=d", "ü %", None]
    rows = [(name, i, None if i % 2 else i / 3) for name in names for i in range(50)]
    df = spark.createDataFrame(rows, "name string, n int, x double").repartition(7)
    path = sink_json(df, f"{scratch}/results", "test", per="name")
    folders = [f for f in os.listdir(path) if f.startswith("report=")]
    assert len(folders) == len(names) and os.path.exists(f"{path}/_SUCCESS")
    for folder in folders:
        assert len([f for f in os.listdir(f"{path}/{folder}") if f.endswith(".json")]) == 1
    saved = spark.read.schema("name string, n int, x double, report string").json(path)
    assert saved.where(~F.col("name").eqNullSafe(F.col("report"))).count() == 0
    assert sorted(map(str, saved.drop("report").collect())) == sorted(map(str, df.collect()))
    assert '"x":null' in open(f"{path}/report=a/part-00000.json").read()
