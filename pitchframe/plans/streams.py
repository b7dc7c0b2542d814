"""Entry points of the streaming jobs; each runs its query to completion."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pitchframe.plans import modeling
from pitchframe.schemas import COUNTERS
from pitchframe.sources.tables import read_table, run_folder, stream_location
from pitchframe.streaming import team_stats as ST

SNAPSHOT_COLUMNS = ["log_partition", "log_offset", "is_home", "team_name", *COUNTERS, "event_timestamp"]


def counter_snapshots(spark: SparkSession, log_folder: str, glob: str | None = None,
                      max_files: int | None = None, stop_every: int | None = None) -> DataFrame:
    """Run the counter stream over a log folder, resuming until it is consumed.

    With ``stop_every`` the query is stopped after that many micro-batches and
    restarted from its checkpoint, as often as needed.
    """
    out = run_folder(spark, "stream_team_stats")
    store, ckpt = os.path.join(out, "store"), os.path.join(out, "checkpoint")
    if stop_every is None:
        ST.run_counter_stream(spark, log_folder, store, ckpt, glob, max_files)
    else:
        while not ST.run_counter_stream(spark, log_folder, store, ckpt, glob, max_files, max_batches=stop_every):
            pass
    return spark.read.parquet(os.path.join(store, "snapshots")).select(*SNAPSHOT_COLUMNS)


def stream_team_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming per-team counters over the match log, one snapshot per record."""
    return counter_snapshots(spark, *stream_location(spark, folder, "match_log"))


def stream_online_features(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming counters pushed to the offline history and online snapshot; the final snapshot."""
    out = run_folder(spark, "stream_online_features")
    source, glob = stream_location(spark, folder, "match_log")
    latest = ST.run_online_stream(spark, source, os.path.join(out, "store"), os.path.join(out, "checkpoint"), glob=glob)
    return spark.read.parquet(latest).select("team_name", *COUNTERS, "event_timestamp")


def stream_match_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score match requests read as a stream; scored rows are appended to a results table."""
    model = modeling.match_model(spark, folder)
    online = read_table(spark, folder, "online_store_rows")
    source, glob = stream_location(spark, folder, "score_requests")
    reader = spark.readStream.schema(read_table(spark, folder, "score_requests").schema)
    requests = (reader.option("pathGlobFilter", glob) if glob else reader).parquet(source)
    scored = modeling.score_match_requests(requests, online, model).select(
        "request_id", "status", "missing", "probabilities", "prediction"
    )
    out = run_folder(spark, "stream_match_scoring")
    q = (scored.writeStream.format("parquet").option("path", os.path.join(out, "results"))
         .option("checkpointLocation", os.path.join(out, "checkpoint")).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(os.path.join(out, "results"))
