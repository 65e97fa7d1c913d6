"""Result sinks: run-stamped JSON folders that never overwrite earlier output."""

from __future__ import annotations

import datetime as _dt
import os
import re
import time
import uuid
from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablelens.session import mounted_path, path_exists, run_stamp


def stamped_folder(results_root: str, name: str, at: _dt.datetime | None = None) -> str:
    """``<results_root>/<YYYYmmdd_HHMMSS>_<name>_results``."""
    return f"{results_root.rstrip('/')}/{run_stamp(at)}_{name}_results"


def free_moment(spark: SparkSession, results_root: str, *names: str) -> _dt.datetime:
    """A time whose stamp none of the named results has yet, so that all results of one run can share it."""
    moment = _dt.datetime.now()
    while any(path_exists(spark, stamped_folder(results_root, name, moment)) for name in names):
        time.sleep(1.0 - moment.microsecond / 1e6)
        moment = _dt.datetime.now()
    return moment


def sink_json(
    df: DataFrame, results_root: str, name: str, at: _dt.datetime | None = None, per: str | None = None
) -> str:
    """Write ``df`` as JSON records into a new run-stamped folder and return its path.

    Every record holds every field, nulls written explicitly. An existing folder is never
    overwritten: without ``at``, the next free second is taken. With ``per``, the folder
    holds one sub-folder (one report) per value of that column; records keep the column. The rows of
    a report are brought together first, so that each report is one file.
    """
    spark = df.sparkSession
    path = stamped_folder(results_root, name, at or free_moment(spark, results_root, name))
    if path_exists(spark, path):
        raise FileExistsError(path)
    if per is None:
        df.write.mode("errorifexists").option("ignoreNullFields", False).json(path)
        return path
    reports = df.withColumn("report", df[per]).repartition("report")
    mounted = mounted_path(spark, path)
    if mounted:
        _write_reports(reports, df.columns, mounted)
    else:
        reports.write.mode("errorifexists").option("ignoreNullFields", False).partitionBy("report").json(path)
    return path


def _write_reports(reports: DataFrame, columns: list[str], folder: str) -> None:
    """Write one file per ``report`` into a folder on a mounted disk, laid out as Spark's writer does.

    Hadoop's local file system starts two processes for every file that it creates, which takes
    longer than all other work when there are very many small reports. Tasks therefore write the files themselves.
    """
    line = F.to_json(F.struct(*[reports[c] for c in columns]), {"ignoreNullFields": "false"})
    name = F.coalesce(F.col("report").cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))
    lines = reports.select(name.alias("report"), line.alias("line")).sortWithinPartitions("report")

    def write(rows: Iterator[Row]) -> None:
        for report, records in groupby(rows, key=lambda row: row.report):
            escaped = re.sub(r"[\x00-\x1f\x7f\"#%'*/:=?\\{\[\]^]", lambda c: f"%{ord(c[0]):02X}", report)
            target = f"{folder}/report={escaped}"
            os.makedirs(target, exist_ok=True)
            # A repeated task replaces the whole file; readers skip names that start with a dot.
            unfinished = f"{target}/.{uuid.uuid4().hex}"
            with open(unfinished, "w", encoding="utf-8", newline="") as out:
                out.writelines(f"{record.line}\n" for record in records)
            os.replace(unfinished, f"{target}/part-00000.json")

    os.makedirs(folder)
    lines.foreachPartition(write)
    open(f"{folder}/_SUCCESS", "x").close()


def read_json_results(spark, path: str, schema) -> DataFrame:
    """Read back a folder written by :func:`sink_json` with the schema it was written with."""
    return spark.read.schema(schema).json(path)
