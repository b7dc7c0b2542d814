"""Team records, running counters and trailing frames against pandas."""

import datetime as dt

import numpy as np
import pandas as pd

from pitchframe.operators.ordered import trailing_frame
from pitchframe.plans import events as E
from pitchframe.sources import match_log
from pyspark.sql import functions as F


def _events(spark, rows):
    df = spark.createDataFrame(rows, "log_partition int, log_offset long, home_team string, away_team string, "
                                     "home_goals int, away_goals int, result string, match_date date")
    return df.withColumn("event_timestamp", F.timestamp_seconds(F.unix_date("match_date").cast("long") * 86400))


def test_records_split_and_counters(spark):
    d = dt.date(2024, 1, 1)
    ev = _events(spark, [
        (0, 0, "Flamengo", "Santos", 3, 1, "H", d),
        (0, 1, "Santos", "Flamengo", 2, 0, "H", d + dt.timedelta(days=1)),
        (0, 2, "Flamengo", "Atletico MG", 1, 1, "D", d + dt.timedelta(days=2)),
        (0, 3, "Sao Paulo", "Flamengo", None, None, None, d + dt.timedelta(days=3)),
    ])
    recs = {(r.log_offset, r.is_home): r for r in E.team_records_job(ev).collect()}
    assert (recs[(0, True)].result, recs[(0, True)].goals_for, recs[(0, True)].goals_against) == ("W", 3, 1)
    assert (recs[(0, False)].result, recs[(0, False)].goals_for) == ("L", 1)
    assert recs[(2, False)].team_name == "atletico_mg" and recs[(3, True)].team_name == "sao_paulo"
    stats = [r for r in E.cumulative_stats_job(ev).collect() if r.team_name == "flamengo"]
    last = max(stats, key=lambda r: r.matches_played)
    assert (last.matches_played, last.wins, last.draws, last.losses, last.goals_for, last.goals_against) == (4, 1, 1, 1, 4, 4)


def _pandas_counters(recs):
    recs = recs.sort_values(["team_name", "event_timestamp", "log_partition", "log_offset", "is_home"],
                            ascending=[True, True, True, True, False])
    g = recs.groupby("team_name")
    out = recs[["log_partition", "log_offset", "is_home"]].copy()
    out["matches_played"] = g.cumcount() + 1
    for code, name in (("W", "wins"), ("D", "draws"), ("L", "losses")):
        out[name] = (recs["result"] == code).astype(int).groupby(recs["team_name"]).cumsum()
    out["goals_for"] = recs["goals_for"].fillna(0).groupby(recs["team_name"]).cumsum()
    return out


def test_counters_match_pandas_on_dirty_log(spark, odd):
    ev = match_log.accepted_events(spark.read.parquet(f"{odd}/match_log.parquet"))
    recs = E.team_records_job(ev).toPandas()
    expect = _pandas_counters(recs).set_index(["log_partition", "log_offset", "is_home"]).sort_index()
    got = E.cumulative_stats_job(ev).toPandas().set_index(["log_partition", "log_offset", "is_home"]).sort_index()
    for c in ("matches_played", "wins", "draws", "losses", "goals_for"):
        assert (got[c].to_numpy() == expect[c].to_numpy()).all(), c


def test_trailing_frame_across_small_blocks(spark):
    rng = np.random.default_rng(7)
    n = 60
    pdf = pd.DataFrame({
        "team": rng.choice(["a", "b"], n), "day": rng.integers(0, 10, n), "pos": np.arange(n),
        "x": rng.integers(0, 5, n).astype(float),
    })
    pdf.loc[::7, "x"] = np.nan
    df = spark.createDataFrame(pdf)
    df = df.withColumn("x", F.when(~F.isnan("x"), F.col("x")))  # missing values as nulls

    def aggs(w):
        return {"m": F.avg("x").over(w)}

    got = trailing_frame(df, ["team"], "day", [F.col("pos")], 5, False, aggs, block=8).toPandas()
    s = pdf.sort_values(["team", "day", "pos"])
    s["m"] = s.groupby("team")["x"].transform(lambda v: v.shift(1).rolling(5, min_periods=1).mean())
    m = got.set_index("pos")["m"].sort_index()
    e = s.set_index("pos")["m"].sort_index()
    assert np.allclose(m.to_numpy(dtype=float), e.to_numpy(dtype=float), equal_nan=True)


def test_rest_days_and_last5(spark, odd):
    ev = match_log.accepted_events(spark.read.parquet(f"{odd}/match_log.parquet"))
    rest = E.rest_days_job(ev)
    assert rest.where("rest_days < 0").count() == 0
    last5 = E.last5_job(ev)
    assert last5.where("last5_n < 1 or last5_n > 5 or last5_wins + last5_draws + last5_losses > last5_n").count() == 0
