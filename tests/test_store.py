"""Latest rows, as-of joins and online snapshot merges against brute force."""

import datetime as dt

import pandas as pd

from pitchframe import store
from pitchframe.operators.asof import asof_join
from pitchframe.plans import features as FE
from pitchframe.schemas import COUNTERS

T0 = dt.datetime(2024, 3, 1)


def _hist(spark, rows):
    return spark.createDataFrame(rows, "team_name string, matches_played int, wins int, draws int, losses int, "
                                       "goals_for int, goals_against int, event_timestamp timestamp, pushed_at timestamp")


def test_latest_is_one_whole_row(spark):
    h = _hist(spark, [
        ("a", 10, 4, 3, 3, 20, 10, T0, T0),
        ("a", 20, None, 5, 5, 30, 20, T0 + dt.timedelta(days=1), T0),
        ("a", None, 9, 9, 9, 9, 9, T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2)),
        ("b", 3, 1, 1, 1, 2, 2, T0, T0),
    ])
    got = {r.team_name: r for r in FE.latest_per_entity_job(h).collect()}
    assert got["a"].matches_played == 20 and got["a"].wins is None   # never filled from another row
    active = {r.team_name for r in FE.active_teams_job(h).collect()}
    assert active == {"a", "b"}
    lab = {r.team_name: r.label for r in FE.high_performer_label_job(FE.active_teams_job(h)).collect()}
    assert lab["a"] is None


def _brute_asof(probes, feats, ttl=None):
    out = []
    for p in probes.itertuples():
        c = feats[(feats.team_name == p.team_name) & (feats.event_timestamp <= p.probe_ts)]
        if ttl is not None:
            c = c[c.event_timestamp >= p.probe_ts - ttl]
        if len(c):
            c = c.assign(_mp=c.matches_played.fillna(-1)).sort_values(["event_timestamp", "_mp", "pushed_at"])
            best = c.iloc[-1]
            out.append((p.log_partition, p.log_offset, p.side, best.event_timestamp, best.matches_played))
        else:
            out.append((p.log_partition, p.log_offset, p.side, None, None))
    return sorted(out, key=lambda r: (r[0], r[1], r[2]))


def test_asof_against_brute_force(spark, small):
    hist = spark.read.parquet(f"{small}/feature_push_log.parquet")
    probes = FE.entity_frame(spark, small)
    got = FE.pit_job(probes, hist).select("log_partition", "log_offset", "side", "feature_ts", "matches_played").toPandas()
    ph, pp = hist.toPandas(), probes.toPandas()
    assert len(got) == len(pp)
    for ttl in (None, pd.Timedelta(days=365)):
        g = FE.pit_job(probes, hist, None if ttl is None else 365).select(
            "log_partition", "log_offset", "side", "feature_ts", "matches_played").toPandas()
        exp = _brute_asof(pp, ph, ttl)
        g = sorted(g.itertuples(index=False), key=lambda r: (r[0], r[1], r[2]))
        assert len(g) == len(exp)
        for a, b in zip(g, exp):
            assert (pd.isna(a[3]) and b[3] is None) or pd.Timestamp(a[3]) == pd.Timestamp(b[3]), (a, b)
            assert (pd.isna(a[4]) and pd.isna(b[4])) or a[4] == b[4], (a, b)


def test_asof_edges(spark):
    feats = _hist(spark, [("a", 1, 1, 0, 0, 1, 0, T0, T0), ("a", 2, 1, 1, 0, 2, 1, T0 + dt.timedelta(days=2), T0)])
    probes = spark.createDataFrame(
        [(0, "a", T0 - dt.timedelta(seconds=1)), (1, "a", T0), (2, "a", T0 + dt.timedelta(days=1)),
         (3, "a", T0 + dt.timedelta(days=1)), (4, "zz", T0), (5, "a", T0 + dt.timedelta(days=900))],
        "pid int, team_name string, probe_ts timestamp")
    got = {r.pid: r.matches_played for r in asof_join(
        probes, feats, "team_name", "probe_ts", "event_timestamp", ["matches_played", "pushed_at"], COUNTERS).collect()}
    assert got == {0: None, 1: 1, 2: 1, 3: 1, 4: None, 5: 2}
    ttl = {r.pid: r.matches_played for r in asof_join(
        probes, feats, "team_name", "probe_ts", "event_timestamp", ["matches_played", "pushed_at"], COUNTERS,
        ttl_seconds=365 * 86400).collect()}
    assert ttl[5] is None and ttl[2] == 1


def test_push_and_materialize_merge(spark):
    online = spark.createDataFrame(
        [("a", 1, 1, 0, 0, 1, 0, T0, T0), ("old", 5, 5, 0, 0, 5, 0, T0, T0)],
        "team_name string, matches_played int, wins int, draws int, losses int, goals_for int, "
        "goals_against int, event_timestamp timestamp, created timestamp")
    pushes = _hist(spark, [("a", 2, 1, 1, 0, 2, 1, T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=1)),
                           ("a", 9, 9, 0, 0, 9, 9, T0 - dt.timedelta(days=1), T0 + dt.timedelta(days=5)),
                           ("b", 1, 0, 0, 1, 0, 1, T0, T0)])
    snap = {r.team_name: r.matches_played for r in store.apply_pushes(online, pushes).collect()}
    assert snap == {"a": 2, "old": 5, "b": 1}
    mat = {r.team_name: r.matches_played for r in store.materialize_rows(
        pushes, online, T0 - dt.timedelta(days=10), T0 + dt.timedelta(days=10)).collect()}
    assert mat == {"a": 2, "old": 5, "b": 1}
