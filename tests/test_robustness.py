"""Tables of part files, rejected-only batches, short lines and null teams, on small inputs made up for the tests."""

import datetime as dt
import json
import os
import tempfile

from pitchframe.plans import events, history, streams
from pitchframe.schemas import CSV_HEADER

LOG = "log_partition int, log_offset long, log_time timestamp, msg_key string, msg_value string"


def _message(i):
    return json.dumps({"eventId": f"m{i}", "matchDate": "2021-09-03", "matchTime": "20:30", "season": 2021, "country": "Freedonia",
                       "league": "Harbour League", "homeTeam": "Port Rovers", "awayTeam": f"Visitors {i}", "homeGoals": i, "awayGoals": 1, "result": "H"})


def _part_files(spark, values):
    """A folder whose match_log is a folder of one file per message, in arrival order."""
    folder = tempfile.mkdtemp(prefix="parts-")
    for i, value in enumerate(values):
        row = (0, i, dt.datetime(2022, 1, 1, 0, 0, i), None, value)
        spark.createDataFrame([row], LOG).coalesce(1).write.mode("append").parquet(f"{folder}/match_log.parquet")
    return folder


def test_streams_read_part_files_and_pass_rejected_batches(spark):
    folder = _part_files(spark, [_message(2), *["not json"] * 3, _message(3)])
    once = streams.stream_team_stats(spark, folder)
    resumed = streams.counter_snapshots(spark, f"{folder}/match_log.parquet", max_files=1, stop_every=1)
    for got in (once, resumed):
        rows = sorted((r.log_offset, r.team_name, r.goals_for) for r in got.collect())
        assert rows == [(0, "port_rovers", 2), (0, "visitors_2", 1), (4, "port_rovers", 5), (4, "visitors_3", 1)]


def test_backfill_writes_equal_rows_again(spark, small):
    def rows(df):
        return sorted(map(tuple, df.collect()))

    first = events.team_stats_backfill(spark, small)
    expected = events.cumulative_team_stats(spark, small).select(*first.columns)
    assert rows(first) == rows(events.team_stats_backfill(spark, small)) == rows(expected)
    store = os.path.dirname(os.path.dirname(first.inputFiles()[0]))
    matches = events.matches_table(spark, small).drop("log_partition", "log_offset")
    assert spark.read.parquet(f"{store}/matches").exceptAll(matches).count() == 0


def test_lines_keep_their_columns_and_rows(spark):
    header = ",".join(name for name, _ in CSV_HEADER)
    lines = [(1, header), (2, ",L,2019,01/02/2019,12:00,Port Rovers,Hill Town,1,0,H"), (3, "F,L,2019,02/02/2019,12:00,Port Rovers")]
    table = spark.createDataFrame([("a.csv", n, line) for n, line in lines], "file_name string, line_no long, line string")
    scanned = history.scan_lines(table).orderBy("line_no").collect()
    assert [(r.country, r.league, r.home, r.away) for r in scanned] == [("", "L", "Port Rovers", "Hill Town"), ("F", "L", "Port Rovers", None)]
    parsed, _ = history.parse_matches_job(table)
    stats = history.import_stats_job(parsed).collect()
    assert sorted((r.line_no, r.is_home, r.team_name or "") for r in stats) == [
        (2, False, "hill_town"), (2, True, "port_rovers"), (3, False, ""), (3, True, "port_rovers")]
