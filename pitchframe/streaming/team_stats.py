"""Structured Streaming jobs: per-team counters and online pushes.

The counter job reads the match log as a stream.  Each micro-batch is decoded
once; its records are counted by the batch job's own plan, which cuts a hot
team's records into days, and the totals that each team had before the batch
are added.  So every record gets one snapshot, the result does not depend on
how the log is cut into micro-batches, and no task holds a whole team.

A store folder holds ``snapshots`` and ``rejects`` by micro-batch, and
``totals`` as one version per micro-batch.  Offsets live in the checkpoint
folder.  A replayed micro-batch starts from the totals before it and replaces
what its first attempt wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.plans.features import arrival_stats_job
from pitchframe.schemas import COUNTERS
from pitchframe.sources import match_log
from pitchframe.sources.tables import remove_folder, run_folder

LOG_SCHEMA = "log_partition int, log_offset bigint, log_time timestamp, msg_key string, msg_value string"


def read_log_stream(spark: SparkSession, folder: str, glob: str | None = None,
                    max_files: int | None = None, fmt: str = "parquet", **options: str) -> DataFrame:
    """The match topic as an unbounded stream (file log folder or Kafka topic).

    A new query starts at the earliest data; a restarted one resumes at the
    offsets committed in its checkpoint.
    """
    if fmt == "kafka":
        raw = (spark.readStream.format("kafka").option("subscribe", folder)
               .option("startingOffsets", "earliest").options(**options).load())
        return raw.select(
            F.col("partition").alias("log_partition"), F.col("offset").alias("log_offset"),
            F.col("timestamp").alias("log_time"), F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("msg_value"),
        )
    reader = spark.readStream.schema(LOG_SCHEMA).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.options(**options).load(folder)


def with_earlier_totals(snapshots: DataFrame, totals: DataFrame | None) -> DataFrame:
    """Snapshots counted within one micro-batch, plus what each team had before it."""
    if totals is None:
        return snapshots
    before = totals.select("team_name", *[F.col(c).alias(f"_{c}") for c in COUNTERS])
    joined = snapshots.join(before, "team_name", "left")
    return joined.select(*[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).cast("int").alias(c) if c in COUNTERS else c for c in snapshots.columns])


def count_batch(store: str):
    """foreachBatch handler: writes a micro-batch's snapshots, rejects and new totals into the ``store`` folder."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = run_folder(spark, "stream_batches")
        match_log.decode_messages(batch).write.parquet(path)
        decoded = spark.read.parquet(path)
        match_log.rejected(decoded).write.mode("overwrite").parquet(os.path.join(store, "rejects", f"batch_id={batch_id}"))
        before = latest_version(spark, os.path.join(store, "totals"), before=batch_id)
        totals = spark.read.parquet(before) if before else None
        counted = with_earlier_totals(arrival_stats_job(match_log.accepted(decoded)), totals)
        counted.write.mode("overwrite").parquet(os.path.join(store, "snapshots", f"batch_id={batch_id}"))
        # A team's last snapshot is the one with the most matches.
        last = batch_snapshots(spark, store, batch_id).select("team_name", *COUNTERS)
        both = last if totals is None else last.unionByName(totals)
        newest = both.groupBy("team_name").agg(F.max_by(F.struct(*COUNTERS), "matches_played").alias("t")).select("team_name", "t.*")
        newest.write.mode("overwrite").parquet(os.path.join(store, "totals", f"v={batch_id:012d}"))
        remove_folder(spark, path)

    return handle


def batch_snapshots(spark: SparkSession, store: str, batch_id: int) -> DataFrame:
    return spark.read.parquet(os.path.join(store, "snapshots", f"batch_id={batch_id}"))


def run_counter_stream(spark: SparkSession, log_folder: str, store: str, checkpoint: str,
                       glob: str | None = None, max_files: int | None = None,
                       available_now: bool = True, max_batches: int | None = None) -> bool:
    """Run the counter job into a store folder (see ``count_batch``).

    ``available_now`` processes what is present and stops; otherwise the
    query triggers every 10 seconds (its checkpoint interval).  With
    ``max_batches`` the query is stopped after that many completed
    micro-batches, to be resumed later from the same checkpoint.  Returns
    True if the query ended by itself, having read all there was.
    """
    writer = read_log_stream(spark, log_folder, glob, max_files).writeStream.foreachBatch(count_batch(store))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    try:
        if max_batches is None:
            if available_now:
                q.awaitTermination()
                return True
            q.processAllAvailable()
            return False
        while not q.awaitTermination(1):
            if sum(p.numInputRows > 0 for p in q.recentProgress) >= max_batches:
                return False
        return True
    finally:
        if q.isActive:
            q.stop()


def push_batch(store: str):
    """foreachBatch handler: counts a micro-batch, appends its snapshots to the offline history once and writes a new online version.

    Online versions keep each row's arrival, which breaks ties between
    snapshots of one day; the history holds feature rows only.
    """
    count = count_batch(store)

    def handle(batch: DataFrame, batch_id: int) -> None:
        count(batch, batch_id)
        spark, online = batch.sparkSession, os.path.join(store, "online")
        current = batch_snapshots(spark, store, batch_id)
        history = current.select("team_name", *COUNTERS, "event_timestamp")
        history.write.mode("overwrite").parquet(os.path.join(store, "history", f"batch_id={batch_id}"))
        before = latest_version(spark, online, before=batch_id)
        merged = current if before is None else spark.read.parquet(before).unionByName(current)
        newest_per_team(merged).write.mode("overwrite").parquet(os.path.join(online, f"v={batch_id:012d}"))

    return handle


def newest_per_team(rows: DataFrame) -> DataFrame:
    """Greatest event time per team; ties go to the later arrival (home before away)."""
    from pitchframe.operators.latest import latest_per_key

    ranked = rows.withColumn("_away", ~F.col("is_home"))
    order = ["event_timestamp", "log_time", "log_partition", "log_offset", "_away"]
    cols = [*COUNTERS, "event_timestamp", "log_time", "log_partition", "log_offset", "is_home"]
    return latest_per_key(ranked, ["team_name"], order, cols)


def latest_version(spark: SparkSession, online_folder: str, before: int | None = None) -> str | None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(online_folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    names = sorted(
        s.getPath().getName() for s in fs.listStatus(path) if s.getPath().getName().startswith("v=")
    )
    if before is not None:
        names = [n for n in names if int(n[2:]) < before]
    return os.path.join(online_folder, names[-1]) if names else None


def run_online_stream(spark: SparkSession, log_folder: str, store: str, checkpoint: str,
                      glob: str | None = None, max_files: int | None = None) -> str:
    """Counters pushed to the offline history and the online snapshot; returns the latest version."""
    q = (read_log_stream(spark, log_folder, glob, max_files).writeStream.foreachBatch(push_batch(store))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return latest_version(spark, os.path.join(store, "online"))
