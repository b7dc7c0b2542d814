"""The streaming counter job equals the batch job and survives restarts."""

import os
import tempfile

from pitchframe.plans import features as FE
from pitchframe.plans import streams
from pitchframe.sources import match_log
from pitchframe.streaming import team_stats as ST

KEY = ["log_partition", "log_offset", "is_home"]
COLS = KEY + ["team_name", "matches_played", "wins", "draws", "losses", "goals_for", "goals_against"]


def _split_log(spark, src, parts):
    """Write the log as several files in arrival order, one per micro-batch."""
    folder = tempfile.mkdtemp(prefix="log-")
    log = spark.read.parquet(src)
    ranked = log.orderBy("log_time", "log_partition", "log_offset").toPandas()
    size = -(-len(ranked) // parts)
    for i in range(parts):
        chunk = ranked.iloc[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, log.schema).coalesce(1).write.parquet(os.path.join(folder, f"part={i:04d}"))
        os.utime(os.path.join(folder, f"part={i:04d}"))
    return folder


def _batch(spark, src):
    ev = match_log.accepted_events(spark.read.parquet(src))
    return sorted(tuple(r) for r in FE.arrival_stats_job(ev).select(*COLS).collect())


def test_stream_equals_batch_across_restarts(spark, small):
    src = f"{small}/match_log.parquet"
    folder = _split_log(spark, src, 4)
    expect = _batch(spark, src)
    files = [os.path.join(dp, f) for dp, _, fs in os.walk(folder) for f in fs if f.endswith(".parquet")]
    flat = tempfile.mkdtemp(prefix="flat-")
    for i, f in enumerate(sorted(files)):
        os.link(f, os.path.join(flat, f"{i:04d}.parquet"))
    got = streams.counter_snapshots(spark, flat, max_files=1, stop_every=1)
    assert sorted(tuple(r) for r in got.select(*COLS).collect()) == expect
    once = streams.counter_snapshots(spark, flat, max_files=2)
    assert sorted(tuple(r) for r in once.select(*COLS).collect()) == expect


def test_online_snapshot_stream(spark, small):
    snap = streams.stream_online_features(spark, small)
    rows = snap.collect()
    assert len({r.team_name for r in rows}) == len(rows)
    latest = ST.latest_version(spark, "/nonexistent-folder")
    assert latest is None


def test_a_replayed_batch_changes_nothing_and_rejects_are_kept(spark, small, tmp_path):
    log = spark.read.parquet(f"{small}/match_log.parquet").orderBy("log_time", "log_partition", "log_offset").limit(400).toPandas()
    parts = [spark.createDataFrame(log.iloc[i:i + 200], ST.LOG_SCHEMA) for i in (0, 200)]
    store = str(tmp_path)
    for batch_id in (0, 1, 1, 0, 1):
        ST.push_batch(store)(parts[batch_id], batch_id)
    whole = parts[0].unionByName(parts[1])
    expected = sorted(tuple(r) for r in FE.arrival_stats_job(match_log.accepted_events(whole)).select(*COLS).collect())
    assert sorted(tuple(r) for r in spark.read.parquet(f"{store}/snapshots").select(*COLS).collect()) == expected
    assert spark.read.parquet(f"{store}/rejects").count() == match_log.decode_rejects(whole).count() > 0
    history = spark.read.parquet(f"{store}/history").drop("batch_id")
    assert history.columns == ["team_name", *COLS[4:], "event_timestamp"] and history.count() == len(expected)
