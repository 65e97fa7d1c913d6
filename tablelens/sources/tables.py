"""Declared schemas and readers for the landing-zone tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a root folder. Reading with a
declared schema avoids inference on every load and fails early when a producer changes a type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, str] = {
    "cluster_configs": "config_name string, num_cores int, memory string, executors int, suite string",
    "datasets": "dataset_id bigint, title string, kind string, owner_id bigint, file_id bigint, "
    "created_at timestamp_ntz",
    "upload_files": "file_id bigint, folder string, file_name string, path string, size_bytes bigint, "
    "modified_at timestamp_ntz, user_id bigint, content_type string",
    "upload_lines": "file_id bigint, line_no int, line string",
    "upload_json": "file_id bigint, body string",
    "upload_blobs": "file_id bigint, content binary",
    "observations": "obs_id bigint, dataset_id bigint, file_id bigint, observed_on string, "
    "ingested_at timestamp_ntz, site string, region string, grade string, units int, x1 double, "
    "x2 double, x3 double, amount decimal(12,2), flagged boolean, y double, note string",
    "transactions": "txn_id bigint, dataset_id bigint, store string, txn_at timestamp_ntz, source string, "
    "items_csv string, items array<string>",
    "perf_runs": "run_id bigint, job_id bigint, run_order int, configuration string, num_cores int, "
    "memory string, model string, suite string, input_file_id bigint, started_at timestamp_ntz, "
    "data_load_time double, ml_execution_time double, error string",
}


def schema_of(name: str) -> T.StructType:
    """The declared schema of a landing-zone table."""
    return T._parse_datatype_string(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    """Path of a table under a root folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


#: Tables that are profiled as they are: columns and types come from their files.
AS_STORED = {"observations"}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a landing-zone table, with its declared schema unless it is read as stored.

    A table read as stored has the columns of all its files; a column that some files lack is null there.
    """
    reader = spark.read.option("mergeSchema", name in AS_STORED)
    if name in SCHEMAS and name not in AS_STORED:
        reader = reader.schema(schema_of(name))
    return reader.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing-zone table as a file stream with its declared schema.

    When ``<name>.parquet`` is a folder, every Parquet file landing in it is a new micro-batch;
    when it is a single file, the root folder is watched for files of that name.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
