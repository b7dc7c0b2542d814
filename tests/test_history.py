"""History CSV scanning and parsing rules on made-up export lines."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from pitchframe.operators.ordered import global_index
from pitchframe.plans import events
from pitchframe.plans import history as HI
from pitchframe.sources.csv_lines import files_missing_columns, read_export_folder, scan_lines

HEADER = "Country,League,Season,Date,Time,Home,Away,HG,AG,Res,PSCH,PSCD,PSCA,MaxCH,MaxCD,MaxCA,AvgCH,AvgCD,AvgCA"


def _lines(spark, files):
    rows = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_scan_quotes_bom_order_and_missing(spark):
    swapped = "Away,Home,Country,League,Season,Date,Time,HG,AG,Res,PSCH,PSCD,PSCA,MaxCH,MaxCD,MaxCA,AvgCH,AvgCD,AvgCA,Extra"
    files = {
        "a.csv": ["\ufeff" + HEADER,
                  'X,"Liga, A",2019/2020,31/02/2019,16:00,"Club ""One""",Two ,2.0, 1 ,h,NA,"1,85",NaN,0,1,2,3,4,5',
                  "", "X,L,2019,01/03/2019,16:00,A,B,1,0,H,1.5,4.0,6.0,1,1,1,1,1,1"],
        "b.csv": [swapped, "B,A,X,L,2019,02/03/2019,,0,0,D,2,3,4,1,1,1,1,1,1,zzz"],
        "c.csv": ["Country,League", "X,L"],
    }
    lines = _lines(spark, files)
    rows = {(r.file_name, r.line_no): r for r in scan_lines(lines).collect()}
    assert set(rows) == {("a.csv", 2), ("a.csv", 4), ("b.csv", 2)}
    r = rows[("a.csv", 2)]
    assert (r.league, r.home, r.away, r.pscd) == ("Liga, A", 'Club "One"', "Two ", "1,85")
    assert (rows[("b.csv", 2)].home, rows[("b.csv", 2)].away) == ("A", "B")
    assert [x.file_name for x in files_missing_columns(lines).collect()] == ["c.csv"]
    parsed, rejects = HI.parse_matches_job(lines)
    p = {(x.file_name, x.line_no): x for x in parsed.collect()}
    assert [(x.file_name, x.line_no) for x in rejects.collect()] == [("a.csv", 2)]
    good = p[("a.csv", 4)]
    assert (good.season, good.home_goals, good.result, good.odds_pinnacle_home) == (2019, 1, "H", 1.5)


def test_lenient_numbers(spark):
    files = {"a.csv": [HEADER, 'X,L, 2019 ,01/03/2019,,A,B,2.0, 3 , h ,NA,"1,85",NaN,0,,x,1e1,+2, -1']}
    p = HI.parse_matches_job(_lines(spark, files))[0].collect()[0]
    assert (p.season, p.home_goals, p.away_goals, p.result) == (2019, None, 3, "h")
    assert p.odds_pinnacle_home is None and p.odds_pinnacle_draw is None
    assert p.odds_pinnacle_away != p.odds_pinnacle_away  # NaN
    assert (p.odds_max_home, p.odds_max_draw, p.odds_max_away, p.odds_avg_home, p.odds_avg_draw) == (0.0, None, None, 10.0, 2.0)


def test_export_folder_reader(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    with open(os.path.join(folder, "x.csv"), "w", encoding="utf-8") as fh:
        fh.write("\ufeff" + HEADER + "\nX,L,2019,01/03/2019,16:00,A,B,1,0,H,1.5,4.0,6.0,1,1,1,1,1,1\n")
    lines = read_export_folder(spark, folder)
    assert lines.count() == 2
    assert scan_lines(lines).count() == 1


def test_form_features_complete(spark, small):
    form = HI.form_training_set(spark, small)
    pdf = form.toPandas()
    assert len(pdf) > 0 and not pdf.isna().any().any()
    assert ((pdf.ps_prob_h + pdf.ps_prob_d + pdf.ps_prob_a - 1).abs() < 1e-9).all()


def test_any_white_space_around_numbers_and_results_is_ignored(spark):
    line = "X,L,\t2019,01/03/2019,,A,B,\t2,3 ,\tH ,\t1.5,4.0 ,6.0,1,1,1,1,1,1"
    p = HI.parse_matches_job(_lines(spark, {"a.csv": [HEADER, line]}))[0].first()
    assert (p.season, p.home_goals, p.away_goals, p.result) == (2019, 2, 3, "H")
    assert (p.odds_pinnacle_home, p.odds_pinnacle_draw) == (1.5, 4.0)


def test_global_index_numbers_all_rows_in_order(spark):
    rows = [((i * 37) % 50 if i % 9 else None, f"f{i % 3}") for i in range(5000)]
    table = spark.createDataFrame(rows, "a long, b string").repartition(7)
    found = sorted(global_index(table, ["a", "b"], "n").collect(), key=lambda r: r.n)
    assert [r.n for r in found] == list(range(5000))
    assert [(r.a, r.b) for r in found] == sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    assert global_index(table.where("a < 0"), ["a", "b"], "n").count() == 0


def test_stored_team_stats_have_utc_milliseconds(spark, small):
    file = events.team_stats_backfill(spark, small).inputFiles()[0].removeprefix("file://")
    assert pq.read_schema(file).field("event_timestamp").type == pa.timestamp("ms", tz="UTC")
