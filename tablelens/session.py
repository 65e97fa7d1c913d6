"""Where jobs keep their durable intermediate data, and run stamps for saved results.

The library never builds or stops a session. Durable folders (streaming checkpoints, written
intermediate tables, saved reports) live under the cluster's shared checkpoint folder, which is read
from ``spark.checkpoint.dir``. Only a local-mode session without that setting gets a fresh private
folder, so tests and notebooks work out of the box.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    On a local-mode session where it is unset, a new private folder is created and registered as
    the checkpoint folder. On a cluster an unset value is an error: a folder local to the driver
    would not be visible to executors and would not survive the loss of a machine.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    # The setting cannot be changed once a session runs, so a folder made here is known to its context only.
    context_dir = spark.sparkContext.getCheckpointDir()
    if value and not context_dir:
        # Set as a session setting after start-up: checkpoints need it on the context too.
        spark.sparkContext.setCheckpointDir(value)
    value = value or context_dir
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder before running durable jobs")
    value = tempfile.mkdtemp(prefix="tablelens-")
    spark.sparkContext.setCheckpointDir(value)
    return value


def job_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of the named job under the shared folder."""
    return f"{shared_dir(spark)}/tablelens/{name}/{run_stamp()}_{uuid.uuid4().hex[:8]}"


def results_root(spark: SparkSession) -> str:
    """The default root for run-stamped result folders."""
    return f"{shared_dir(spark)}/tablelens/results"


def run_stamp(at: _dt.datetime | None = None) -> str:
    """The ``YYYYmmdd_HHMMSS`` stamp that names saved results."""
    return (at or _dt.datetime.now()).strftime("%Y%m%d_%H%M%S")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system so any scheme works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """The plain path of a folder on a local or mounted disk; None for a path in any other store."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hpath).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None
