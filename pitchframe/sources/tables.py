"""Readers for the raw input tables and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "match_log",
    "match_file_lines",
    "feature_push_log",
    "online_store_rows",
    "score_requests",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def stream_location(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name filter with which a stream reads ``<folder>/<name>.parquet``.

    A table of part files is a folder that can be read as it is.  Streams do
    not take the path of a single file, so that is picked out of its folder.
    """
    files = read_table(spark, folder, name).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    return (folder, f"{name}.parquet") if single else (os.path.join(folder, f"{name}.parquet"), None)


def shared_folder(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints, tables and models.

    Uses the session's ``spark.checkpoint.dir``.  Only when it is unset (a
    local run) a fresh local folder is created and registered.
    """
    conf = spark.sparkContext.getConf()
    base = conf.get("spark.checkpoint.dir", None)
    if not base:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return os.path.dirname(current.rstrip("/"))
        base = tempfile.mkdtemp(prefix="pitchframe-")
        spark.sparkContext.setCheckpointDir(base)
    return base


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_folder(spark), "pitchframe", job, uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whichever store the path names."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has made with ``run_folder``, in whichever store it lies."""
    made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)


def stored_table(df: DataFrame, job: str, name: str) -> DataFrame:
    """Write ``df`` as table ``name`` of a new run of ``job`` and return the table's rows."""
    path = os.path.join(run_folder(df.sparkSession, job), name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def utc_milliseconds(spark: SparkSession) -> Iterator[None]:
    """Parquet tables written inside hold their timestamps as UTC milliseconds."""
    name = "spark.sql.parquet.outputTimestampType"
    before = spark.conf.get(name)
    spark.conf.set(name, "TIMESTAMP_MILLIS")
    try:
        yield
    finally:
        spark.conf.set(name, before)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Jobs that run pandas functions on executors call this; the package is
    zipped on the driver and distributed with ``addPyFile``.
    """
    import pitchframe

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(pitchframe.__file__))
    archive = shutil.make_archive(
        os.path.join(tempfile.mkdtemp(prefix="pitchframe-pkg-"), "pitchframe"), "zip",
        root_dir=os.path.dirname(pkg_dir), base_dir="pitchframe",
    )
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
