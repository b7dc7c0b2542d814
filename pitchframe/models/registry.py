"""Model folder of the shared workspace: train once, score many times.

A model is stored under its name, its training parameters and a fingerprint
of the files it was trained on, so scoring, explanation and reporting jobs
load the model that was trained on the same data, and new data gets a new
model.  Each training run writes a folder of its own and is listed only once
it is complete.  The version listed last is in production; listing an earlier
one again takes back a later one.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from pitchframe.models.boosting import BoostedModel, BoostSpec
from pitchframe.sources.tables import path_exists, shared_folder


def data_fingerprint(spark: SparkSession, folder: str, tables: tuple[str, ...]) -> str:
    """Changes whenever a file of the tables is added, removed or rewritten; reads no file contents."""
    parts = []
    for table in tables:
        files = spark.read.format("binaryFile").load(os.path.join(folder, f"{table}.parquet"))
        each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
        parts.append(files.agg(F.count("*"), F.sum(each)).first())
    return str([tuple(map(str, p)) for p in parts])


def model_path(spark: SparkSession, name: str, folder: str, tables: tuple[str, ...], spec: BoostSpec) -> str:
    key = hashlib.sha256(f"{data_fingerprint(spark, folder, tables)}|{spec}".encode()).hexdigest()[:16]
    return os.path.join(shared_folder(spark), "pitchframe", "models", name, key)


def listed_versions(spark: SparkSession, path: str) -> list[str]:
    """Complete versions under ``path`` in the order of their listing; the last one is in production."""
    if not path_exists(spark, os.path.join(path, "versions", "_SUCCESS")):
        return []
    return [r["version"] for r in spark.read.parquet(os.path.join(path, "versions")).orderBy("stored_at").collect()]


def put_in_production(spark: SparkSession, path: str, version: str) -> None:
    """List a stored version as the latest one."""
    row = spark.range(1).select(F.current_timestamp().alias("stored_at"), F.lit(version).alias("version"))
    row.coalesce(1).write.mode("append").parquet(os.path.join(path, "versions"))


def train_and_store(spark: SparkSession, path: str, train: Callable[[], BoostedModel]) -> BoostedModel:
    model, version = train(), uuid.uuid4().hex
    model.save(os.path.join(path, version), spark)
    put_in_production(spark, path, version)
    return model


def stored_or_train(spark: SparkSession, path: str, train: Callable[[], BoostedModel]) -> BoostedModel:
    """Load the version in production under ``path`` if there is one, else train and store it."""
    versions = listed_versions(spark, path)
    return BoostedModel.load(spark, os.path.join(path, versions[-1])) if versions else train_and_store(spark, path, train)
