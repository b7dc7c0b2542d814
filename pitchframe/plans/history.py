"""Jobs over the history CSV exports: parsing, publishing and form features."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.functions.columns import (
    implied_probabilities,
    lenient_double,
    lenient_int,
    trimmed,
    utc_midnight,
)
from pitchframe.operators.ordered import global_index, trailing_frame
from pitchframe.operators.quantiles import approx_quantiles, exact_summary
from pitchframe.operators.teams import running_counters, split_sides
from pitchframe.schemas import AVERAGE, COUNTERS, EVENT_FIELDS, FORM_FEATURES, MAXIMUM, ODDS_COLUMNS, PINNACLE
from pitchframe.sources.csv_lines import files_missing_columns, scan_lines
from pitchframe.sources.tables import path_exists, read_table, run_folder, stored_table

LINE_KEY = ["file_name", "line_no"]

# CSV field → event column for the price fields, in event order.
_PRICE_SOURCES = dict(zip(ODDS_COLUMNS, ["psch", "pscd", "psca", "maxch", "maxcd", "maxca", "avgch", "avgcd", "avgca"]))


def parse_all(scanned: DataFrame) -> DataFrame:
    """Typed match events for every scanned line, with ``_date_ok``."""
    fields = [F.col(c) for c in ("country", "league", "season", "date", "time", "home", "away",
                                 "hg", "ag", "res", *_PRICE_SOURCES.values())]
    event_id = F.sha2(F.to_json(F.array(*fields)), 256)
    season = lenient_int("season")
    res = trimmed("res")
    match_date = F.try_to_date(F.col("date"), "dd/MM/yyyy")
    return scanned.select(
        *LINE_KEY,
        event_id.alias("event_id"),
        match_date.alias("match_date"),
        F.col("time").alias("match_time"),
        F.coalesce(season, F.lit(0)).alias("season"),
        F.col("country"), F.col("league"),
        F.col("home").alias("home_team"), F.col("away").alias("away_team"),
        lenient_int("hg").alias("home_goals"), lenient_int("ag").alias("away_goals"),
        F.when(res != "", res).alias("result"),
        *[lenient_double(src).alias(dst) for dst, src in _PRICE_SOURCES.items()],
    )


PARSED_COLUMNS = LINE_KEY + [n for _, n, _ in EVENT_FIELDS]


def parse_matches_job(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed rows, rejected lines).  A line is rejected when its date is not dd/MM/yyyy."""
    parsed = parse_all(scan_lines(lines))
    good = parsed.where(F.col("match_date").isNotNull()).select(*PARSED_COLUMNS)
    bad = parsed.where(F.col("match_date").isNull()).select(*LINE_KEY, F.lit("bad date").alias("reason"))
    return good, bad


def event_messages_job(parsed: DataFrame) -> DataFrame:
    """Keyed JSON match messages in match-date order with a 0-based ``seq``."""
    ordered = global_index(parsed, ["match_date", "file_name", "line_no"], "seq")
    wire = F.struct(
        *[
            (F.date_format(F.col(n), "yyyy-MM-dd") if n == "match_date" else F.col(n)).alias(j)
            for j, n, _ in EVENT_FIELDS
        ]
    )
    return ordered.select("seq", F.col("home_team").alias("msg_key"), F.to_json(wire).alias("msg_value"))


def publish_to_log(messages: DataFrame, folder: str, partition: int = 0) -> None:
    """Append messages to an append-only log folder; ``seq`` becomes the offset.

    Offsets continue after the largest offset already in the folder's
    partition, so repeated publishing keeps the order of publication.
    """
    spark = messages.sparkSession
    start = 0
    if path_exists(spark, os.path.join(folder, "_SUCCESS")):
        last = spark.read.parquet(folder).where(F.col("log_partition") == partition).agg(F.max("log_offset")).first()[0]
        start = 0 if last is None else last + 1
    rows = messages.select(
        F.lit(partition).cast("int").alias("log_partition"),
        (F.col("seq") + F.lit(start)).cast("long").alias("log_offset"),
        F.current_timestamp().alias("log_time"),
        "msg_key", "msg_value",
    )
    rows.write.mode("append").parquet(folder)


def team_points_job(parsed: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Two rows per valid-result match with league points; ``carry`` columns ride along."""
    carry = carry or []
    valid = parsed.where(F.col("result").isin("H", "D", "A"))
    kept = [c for c in carry if c != "result"]
    sides = split_sides(
        valid.withColumn("_match_result", F.col("result")),
        [*LINE_KEY, "match_date", "_match_result", *kept], normalize=False,
    )
    pts = F.when(F.col("result") == "W", 3).when(F.col("result") == "D", 1).otherwise(0)
    extra = [F.col("_match_result").alias("result")] if "result" in carry else []
    return sides.select(
        *LINE_KEY, "is_home", F.col("team_name").alias("team"), "match_date",
        pts.cast("int").alias("points"), "goals_for", "goals_against", *extra, *kept,
    )


def _form_frame(points: DataFrame, keys: list[str], names: tuple[str, str, str],
                carry: list[str] | None = None) -> DataFrame:
    order = [F.col("file_name"), F.col("line_no"), F.col("is_home").desc()]

    def aggs(w):
        return {
            names[0]: F.avg("points").over(w),
            names[1]: F.avg("goals_for").over(w),
            names[2]: F.avg("goals_against").over(w),
        }

    out = trailing_frame(points, keys, "match_date", order, 5, False, aggs)
    extra = [c for c in (carry or []) if c not in (*LINE_KEY, "is_home", "team")]
    return out.select(*LINE_KEY, "is_home", "team", *names, *extra)


def rolling_form_job(points: DataFrame, carry: list[str] | None = None) -> DataFrame:
    return _form_frame(points, ["team"], ("roll_pts", "roll_gf", "roll_ga"), carry)


def home_away_form_job(points: DataFrame) -> DataFrame:
    return _form_frame(points, ["team", "is_home"], ("venue_pts", "venue_gf", "venue_ga"))


def _clean_probabilities(prices: list[str]) -> list[Column]:
    ok = F.lit(True)
    for p in prices:
        ok = ok & ~F.isnan(F.col(p))
    return [F.when(ok, c) for c in implied_probabilities(*prices)]


def form_training_job(parsed: DataFrame) -> DataFrame:
    """18 form-and-odds features per valid-result match, complete cases only.

    The implied probabilities and the label ride along with both team rows
    through the rolling frame; one aggregation by line folds the home and
    away rows back into a match row, so the parsed lines are read once.
    """
    probs = []
    for prefix, prices in (("ps", PINNACLE), ("avg", AVERAGE), ("max", MAXIMUM)):
        for side, c in zip(("h", "d", "a"), _clean_probabilities(prices)):
            probs.append(c.alias(f"{prefix}_prob_{side}"))
    prob_names = FORM_FEATURES[:9]
    with_probs = parsed.select("*", *probs)
    points = team_points_job(with_probs, carry=["result", *prob_names])
    roll = rolling_form_job(points, carry=["match_date", "result", *prob_names])
    side_cols = [
        F.max(F.when(F.col("is_home") == (s == "home"), F.col(f"roll_{m}"))).alias(f"{s}_roll_{m}")
        for s in ("home", "away") for m in ("pts", "gf", "ga")
    ]
    folded = roll.groupBy(*LINE_KEY).agg(
        F.first("match_date").alias("match_date"), F.first("result").alias("label"),
        *[F.first(c).alias(c) for c in prob_names], *side_cols,
    )
    folded = folded.select(
        "*",
        *[(F.col(f"home_roll_{m}") - F.col(f"away_roll_{m}")).alias(f"form_{m}_diff") for m in ("pts", "gf", "ga")],
    )
    complete = F.lit(True)
    for c in FORM_FEATURES:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return folded.where(complete).select(*LINE_KEY, "match_date", "label", *FORM_FEATURES)


def import_stats_job(parsed: DataFrame) -> DataFrame:
    """Running team counters over the history rows (match date, file, line, home first)."""
    sides = split_sides(parsed, [*LINE_KEY, "match_date"], normalize=True)
    order = [F.col("file_name"), F.col("line_no"), F.col("is_home").desc()]
    stats = running_counters(sides, ["team_name"], "match_date", order)
    return stats.select(
        *LINE_KEY, "is_home", "team_name", *COUNTERS, utc_midnight("match_date").alias("event_timestamp")
    )


def goals_per_season_job(parsed: DataFrame) -> DataFrame:
    valid = parsed.where(F.col("result").isin("H", "D", "A"))
    return valid.groupBy("season").agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.avg("home_goals").alias("mean_home_goals"),
        F.avg("away_goals").alias("mean_away_goals"),
    )


def missing_odds_job(parsed: DataFrame) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [
        F.sum((F.col(c).isNull() | F.isnan(F.col(c))).cast("long")).alias(c) for c in ODDS_COLUMNS
    ]
    wide = parsed.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}`" for c in ODDS_COLUMNS)
    return wide.selectExpr(f"stack({len(ODDS_COLUMNS)}, {stack}) as (column_name, n_missing)", "n_rows").select(
        "column_name", F.coalesce(F.col("n_missing"), F.lit(0)).cast("long").alias("n_missing"), "n_rows"
    )


def _long_features(form: DataFrame) -> DataFrame:
    stack = ", ".join(f"'{c}', `{c}`" for c in FORM_FEATURES)
    return form.selectExpr(f"stack({len(FORM_FEATURES)}, {stack}) as (feature, value)")


def feature_summary_job(form: DataFrame) -> DataFrame:
    s = exact_summary(_long_features(form), "feature", "value", [0.25, 0.5, 0.75])
    def r(c: str) -> Column:
        return F.round(F.col(c), 3)

    return s.select(
        "feature", "count", r("mean").alias("mean"), r("std").alias("std"), r("min").alias("min"),
        r("q0").alias("p25"), r("q1").alias("p50"), r("q2").alias("p75"), r("max").alias("max"),
    )


def approx_quantiles_job(form: DataFrame) -> DataFrame:
    return approx_quantiles(_long_features(form), "feature", "value", [0.25, 0.5, 0.75]).select(
        "feature", "count", F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75")
    )


# ------------------------------------------------------- entry points

def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return parse_matches_job(read_table(spark, folder, "match_file_lines"))[0]


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines of every export file with the 19 fields as text."""
    return scan_lines(read_table(spark, folder, "match_file_lines"))


def csv_missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Export files that lack a required column."""
    return files_missing_columns(read_table(spark, folder, "match_file_lines"))


def parse_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Typed match events of the exports (lines with bad dates excluded)."""
    return _parsed(spark, folder)


def parse_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines rejected by parsing."""
    return parse_matches_job(read_table(spark, folder, "match_file_lines"))[1]


def csv_to_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the exports as keyed JSON match messages to a new log; returns them with their offsets."""
    log = os.path.join(run_folder(spark, "csv_to_event_log"), "match_log")
    publish_to_log(event_messages_job(_parsed(spark, folder)), log)
    return spark.read.parquet(log).select(F.col("log_offset").alias("seq"), "msg_key", "msg_value")


def team_points(spark: SparkSession, folder: str) -> DataFrame:
    """League points and goals per side of each valid history match."""
    return team_points_job(_parsed(spark, folder))


def rolling_form(spark: SparkSession, folder: str) -> DataFrame:
    """Mean points and goals over each team's previous five matches."""
    return rolling_form_job(team_points_job(_parsed(spark, folder)))


def home_away_form(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling form split by venue."""
    return home_away_form_job(team_points_job(_parsed(spark, folder)))


def form_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """The 18-feature form-and-odds training set."""
    return form_training_job(_parsed(spark, folder))


def history_import_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Write running team counters over the exports as table team_stats and return its rows."""
    return stored_table(import_stats_job(_parsed(spark, folder)), "history_import", "team_stats")


def goals_per_season(spark: SparkSession, folder: str) -> DataFrame:
    """Mean home and away goals per season."""
    return goals_per_season_job(_parsed(spark, folder))


def missing_odds_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per odds column of the exports."""
    return missing_odds_job(_parsed(spark, folder))


def feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Exact descriptive statistics of the 18 form features."""
    return feature_summary_job(form_training_job(_parsed(spark, folder)))


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of the 18 form features in bounded memory."""
    return approx_quantiles_job(form_training_job(_parsed(spark, folder)))
