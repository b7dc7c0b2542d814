"""Match log decoding against a plain-Python decoder and hand-made messages."""

import datetime as dt
import json

import pandas as pd
import pytest

from pitchframe.plans import events, features, reports
from pitchframe.schemas import EVENT_FIELDS
from pitchframe.sources import match_log

TEXT = [j for j, _, k in EVENT_FIELDS if k == "text"]


def py_decode(value):
    """Plain-Python decoder: returns the decoded dict or None when rejected."""
    if value is None or value.strip() == "":
        return None
    try:
        obj = json.loads(value)
    except ValueError:
        return None
    if not isinstance(obj, dict) or set(obj) - {j for j, _, _ in EVENT_FIELDS}:
        return None
    out = {}
    for j, name, kind in EVENT_FIELDS:
        v = obj.get(j)
        if kind in ("text", "season") and v is None:
            return None
        if v is None:
            out[name] = None
            continue
        if kind in ("text", "result") and not isinstance(v, str):
            return None
        if kind in ("season", "goals") and (isinstance(v, bool) or not isinstance(v, int) or abs(v) > 2**31 - 1):
            return None
        if kind == "price" and (isinstance(v, bool) or not isinstance(v, (int, float))):
            return None
        out[name] = float(v) if kind == "price" else v
    try:
        out["match_date"] = dt.datetime.strptime(out["match_date"], "%Y-%m-%d").date()
        if len(obj["matchDate"]) != 10:
            return None
    except ValueError:
        return None
    return out


def _log(spark, rows):
    return spark.createDataFrame(
        [(0, i, dt.datetime(2024, 1, 1), None, v) for i, v in enumerate(rows)],
        "log_partition int, log_offset long, log_time timestamp, msg_key string, msg_value string",
    )


def test_handmade_messages(spark):
    # A match between clubs made up for the test.
    good = {"eventId": "m-77", "matchDate": "2021-09-03", "matchTime": "20:30", "season": 2021,
            "country": "Freedonia", "league": "Harbour League", "homeTeam": "Port Rovers", "awayTeam": "Hill Town",
            "homeGoals": 0, "awayGoals": 2, "result": "A"}
    cases = [
        json.dumps(good),                                   # no odds fields: accepted
        "{\"eventId\": ", "", None,                           # cut off, empty
        json.dumps({**good, "venue": "x"}),                 # unknown field
        json.dumps({**good, "homeTeam": 7}),                # number as team name
        json.dumps({**good, "season": "2021"}),             # season as text
        json.dumps({**good, "matchDate": "2021-02-30"}),    # impossible date
        json.dumps({**good, "matchDate": "03/09/2021"}),    # day-first date
        json.dumps({**good, "homeGoals": 2.0}),             # goals not an integer
        json.dumps({k: v for k, v in good.items() if k != "awayTeam"}),  # missing team
        json.dumps({**good, "homeGoals": None, "result": None}),          # postponed: accepted
        json.dumps({**good, "oddsPinnacleHome": 1.5}),      # one price: accepted
        *[json.dumps(good) + after for after in (" more", "{}", "}", "]", ",{}", ',"c":1')],  # text after the object
    ]
    d = match_log.decode_messages(_log(spark, cases)).orderBy("log_offset").collect()
    accepted = [r.log_offset for r in d if r.reject_reason is None]
    assert accepted == [0, 11, 12]
    assert d[0].odds_pinnacle_home is None and d[12].odds_pinnacle_home == 1.5
    assert d[11].home_goals is None and d[11].result is None
    assert d[0].event_timestamp == dt.datetime(2021, 9, 3)
    assert {d[i].reject_reason for i in (1, 2, 3)} <= {"malformed", "empty"}


def test_plain_messages_are_read_like_all_others(spark):
    # Matches made up for the test; only messages in wire order without escapes or exponents are plain.
    text = {j: "Äpfel, 3:1}" for j in TEXT}
    good = {j: {**text, "matchDate": "2021-09-03", "season": 2021, "homeGoals": 3, "awayGoals": 0, "result": "H"}.get(j, 2.25) for j, _, _ in EVENT_FIELDS}
    plain = [good, {**good, "oddsAvgAway": 7, "homeGoals": None, "result": None}, {j: v for j, v in good.items() if not j.startswith("odds")},
             {**good, "matchDate": "2021-02-30"}, {**good, "season": 0, "country": ""}]
    other = [dict(reversed(m.items())) for m in plain]
    texts = [json.dumps(m, ensure_ascii=False) for m in plain + other]
    doubtful = [texts[0].replace(*change) for change in (
        ("2021,", "02021,"), ("}", ",}"), ('"season"', '"country"'), ("2.25", "2.25e0"), ("2021,", "3000000000,"), ("Äpfel", "\t"), ('"H"', "1"), ("2.25}", "2.25}}"))]
    log = _log(spark, texts + doubtful)
    assert log.where(log.msg_value.rlike(match_log._PLAIN)).count() == len(plain)
    found = [r[5:] for r in match_log.decode_messages(log).orderBy("log_offset").collect()]
    assert found[:5] == found[5:10]
    assert [r[-1] for r in found[:5]] == [None, None, None, "bad date", None]
    assert [r[-1] is None for r in found[10:]] == [py_decode(t) is not None for t in doubtful]


def test_decode_matches_python_on_dirty_log(spark, odd):
    log = spark.read.parquet(f"{odd}/match_log.parquet")
    pdf = log.select("log_partition", "log_offset", "msg_value").toPandas()
    expect = {}
    for r in pdf.itertuples():
        v = py_decode(r.msg_value)
        if v is not None:
            expect[(r.log_partition, r.log_offset)] = v
    got = {(r.log_partition, r.log_offset): r.asDict() for r in match_log.event_decode(log).collect()}
    assert set(got) == set(expect)
    for k, v in expect.items():
        g = got[k]
        for name in ("event_id", "match_date", "season", "home_team", "away_team", "home_goals", "result",
                     "odds_pinnacle_home", "odds_avg_away"):
            assert g[name] == v[name] or (pd.isna(g[name]) and pd.isna(v[name])), (k, name)
    rejects = match_log.decode_rejects(log)
    assert rejects.count() + len(got) == log.count()


def test_each_message_is_parsed_once(spark, small):
    plan = match_log.accepted_events(spark.read.parquet(f"{small}/match_log.parquet"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") + plan.count("parse_json") == 1


@pytest.mark.parametrize("job", [events.last5_team_form, events.season_reset_stats, events.head_to_head, features.training_set, reports.favourite_predictions])
def test_jobs_that_read_events_repeatedly_decode_them_once(spark, small, job):
    plan = job(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "parseJson" not in plan and "parse_json" not in plan
