"""Jobs over the match log: decoding, team records, counters and feed audits.

Each public ``*_job`` takes DataFrames and returns a DataFrame; the
``(spark, folder)`` functions at the bottom read the input tables from a
folder and are the registered entry points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchframe.functions.columns import (
    implied_probabilities,
    normalize_team,
    utc_date,
    whole_days_between,
)
from pitchframe.operators.ordered import prefix_aggregate, trailing_frame
from pitchframe.operators.teams import record_order, running_counters, team_records
from pitchframe.schemas import AVERAGE, COUNTERS, MATCHES_COLUMNS, MAXIMUM, PINNACLE
from pitchframe.sources import match_log
from pitchframe.sources.tables import read_table, run_folder, stored_table, utc_milliseconds

POS = ["log_partition", "log_offset"]
REC_KEY = ["log_partition", "log_offset", "is_home"]


# ---------------------------------------------------------------- matches

def matches_job(events: DataFrame) -> DataFrame:
    """One row per decoded event: normalised teams, score, result, six prices."""
    return events.select(
        *POS,
        "event_id",
        "event_timestamp",
        normalize_team("home_team").alias("home_team"),
        normalize_team("away_team").alias("away_team"),
        "home_goals", "away_goals", "result", *PINNACLE, *AVERAGE,
    )


def labelled_job(matches: DataFrame) -> DataFrame:
    """Matches with a non-null result and their 0-based time-order row_index."""
    lab = matches.where(F.col("result").isNotNull())
    return with_row_index(lab, ["event_timestamp", *POS]).select(
        *POS, "event_id", "event_timestamp", "home_team", "away_team", "result", "row_index"
    )


def with_row_index(
    df: DataFrame, order: list[str], name: str = "row_index", buckets: int = 2
) -> DataFrame:
    """Exact 0-based global position in ``order`` without a single-task sort.

    The first ``buckets`` order columns form buckets (for matches: the
    midnight event time and the log partition).  Rows are counted per bucket,
    the small bucket table is prefix-summed in one window, and a position
    inside each bucket is added.
    """
    staged = df.withColumn("_all", F.lit(0))
    out = prefix_aggregate(
        staged, ["_all"], order[:buckets], [F.col(c) for c in order[buckets:]] or [F.lit(0)],
        {name: ("count", F.lit(1))}, inclusive=False,
    )
    return out.withColumn(name, F.col(name).cast("long")).drop("_all")


def implied_probabilities_job(events: DataFrame) -> DataFrame:
    cols = []
    for prefix, prices in (("ps", PINNACLE), ("avg", AVERAGE), ("max", MAXIMUM)):
        for side, c in zip(("h", "d", "a"), implied_probabilities(*prices)):
            cols.append(c.alias(f"{prefix}_prob_{side}"))
    return events.select(*POS, *cols)


# ----------------------------------------------------------- team records

def team_records_job(events: DataFrame) -> DataFrame:
    return team_records(events)


def cumulative_stats_job(events: DataFrame) -> DataFrame:
    """Running counters per team in event order (day, log position, home first)."""
    recs = team_records(events).withColumn("_day", utc_date("event_timestamp"))
    order = record_order()[1:]
    stats = running_counters(recs, ["team_name"], "_day", order)
    return stats.select(*REC_KEY, "team_name", *COUNTERS, "event_timestamp")


def season_reset_job(events: DataFrame) -> DataFrame:
    """Running counters per (team, season)."""
    recs = team_records(events, carry=["season"]).withColumn("_day", utc_date("event_timestamp"))
    stats = running_counters(recs, ["team_name", "season"], "_day", record_order()[1:])
    return stats.select(*REC_KEY, "team_name", "season", *COUNTERS, "event_timestamp")


def last5_job(events: DataFrame) -> DataFrame:
    recs = team_records(events).withColumn("_day", utc_date("event_timestamp"))
    res = F.col("result")

    def aggs(w):
        return {
            "last5_n": F.count(F.lit(1)).over(w).cast("int"),
            "last5_wins": F.sum(F.coalesce((res == "W").cast("int"), F.lit(0))).over(w).cast("int"),
            "last5_draws": F.sum(F.coalesce((res == "D").cast("int"), F.lit(0))).over(w).cast("int"),
            "last5_losses": F.sum(F.coalesce((res == "L").cast("int"), F.lit(0))).over(w).cast("int"),
            "last5_gf": F.sum(F.coalesce(F.col("goals_for"), F.lit(0))).over(w).cast("int"),
            "last5_ga": F.sum(F.coalesce(F.col("goals_against"), F.lit(0))).over(w).cast("int"),
        }

    out = trailing_frame(recs, ["team_name"], "_day", record_order()[1:], 5, True, aggs)
    return out.select(*REC_KEY, "team_name", "last5_n", "last5_wins", "last5_draws",
                      "last5_losses", "last5_gf", "last5_ga")


def rest_days_job(events: DataFrame) -> DataFrame:
    recs = team_records(events).withColumn("_day", utc_date("event_timestamp"))

    def aggs(w):
        return {"_prev_ts": F.max("event_timestamp").over(w)}

    out = trailing_frame(recs, ["team_name"], "_day", record_order()[1:], 1, False, aggs)
    return out.select(
        *REC_KEY, "team_name",
        whole_days_between("_prev_ts", "event_timestamp").cast("int").alias("rest_days"),
    )


def late_events_job(events: DataFrame) -> DataFrame:
    """Records whose team already had a later-dated record arrive before them."""
    recs = team_records(events, carry=["log_time"]).withColumn("_day", utc_date("log_time"))
    arrival = record_order(arrival=True)
    out = prefix_aggregate(
        recs, ["team_name"], "_day", arrival,
        {"max_prior_ts": ("max", F.col("event_timestamp"))}, inclusive=False,
    )
    late = out.where(F.col("max_prior_ts") > F.col("event_timestamp"))
    return late.select(
        *REC_KEY, "team_name", "event_timestamp", "max_prior_ts",
        F.greatest(whole_days_between("event_timestamp", "max_prior_ts"), F.lit(1))
        .cast("int").alias("days_late"),
    )


def head_to_head_job(matches: DataFrame) -> DataFrame:
    """Earlier meetings of the same unordered pair, from this row's home side.

    Meetings are totalled per (pair, day) and prefix-summed over earlier
    days, so a pair's history is never sorted in one task.
    """
    h, a = F.col("home_team"), F.col("away_team")
    lo, hi = F.least(h, a), F.greatest(h, a)
    res = F.col("result")
    # wins of the pair's first (lower) team and of its second team
    lo_home = h == lo
    lo_win = F.when(lo_home, res == "H").otherwise(res == "A")
    hi_win = F.when(lo_home, res == "A").otherwise(res == "H")
    m = matches.select(
        *POS, "home_team", lo.alias("_lo"), hi.alias("_hi"),
        utc_date("event_timestamp").alias("_day"),
        F.lit(1).alias("_n"),
        F.coalesce(lo_win.cast("int"), F.lit(0)).alias("_lw"),
        F.coalesce(hi_win.cast("int"), F.lit(0)).alias("_hw"),
        F.coalesce((res == "D").cast("int"), F.lit(0)).alias("_dr"),
    )
    valid = m.where(F.col("_lo").isNotNull() & F.col("_hi").isNotNull())
    day_tot = valid.groupBy("_lo", "_hi", "_day").agg(
        F.sum("_n").alias("n"), F.sum("_lw").alias("lw"), F.sum("_hw").alias("hw"), F.sum("_dr").alias("dr")
    )
    w = Window.partitionBy("_lo", "_hi").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    prior = day_tot.select(
        "_lo", "_hi", "_day",
        *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"p_{c}") for c in ("n", "lw", "hw", "dr")],
    )
    j = m.join(prior, ["_lo", "_hi", "_day"], "left")
    home_is_lo = F.col("home_team") == F.col("_lo")
    z = F.lit(0)
    return j.select(
        *POS,
        F.coalesce(F.col("p_n"), z).cast("int").alias("h2h_n"),
        F.coalesce(F.when(home_is_lo, F.col("p_lw")).otherwise(F.col("p_hw")), z).cast("int").alias("h2h_wins"),
        F.coalesce(F.col("p_dr"), z).cast("int").alias("h2h_draws"),
        F.coalesce(F.when(home_is_lo, F.col("p_hw")).otherwise(F.col("p_lw")), z).cast("int").alias("h2h_losses"),
    )


# ------------------------------------------------------------ feed audits

def team_name_variants_job(events: DataFrame) -> DataFrame:
    names = events.select(F.explode(F.array("home_team", "away_team")).alias("raw_name"))
    pairs = names.groupBy(normalize_team("raw_name").alias("team_key"), "raw_name").agg(
        F.count(F.lit(1)).alias("n_records")
    )
    # A key's window holds one row per spelling.
    spellings = F.count(F.lit(1)).over(Window.partitionBy("team_key"))
    return pairs.where(F.col("team_key").isNotNull()).select("team_key", "raw_name", "n_records", spellings.alias("n_spellings"))


def match_calendar_job(events: DataFrame) -> DataFrame:
    days = events.groupBy("match_date").agg(F.count(F.lit(1)).alias("n_events"))
    # one row per calendar day: the window over all days is bounded by the
    # calendar span, not by the data volume
    w = Window.orderBy("match_date")
    nxt = F.lead("match_date").over(w)
    return days.select(
        "match_date", "n_events", nxt.alias("next_date"),
        F.datediff(nxt, F.col("match_date")).alias("gap_days"),
    )


def _match_identity(events: DataFrame) -> DataFrame:
    return events.withColumn("_hk", normalize_team("home_team")).withColumn("_ak", normalize_team("away_team"))


def duplicate_events_job(events: DataFrame) -> DataFrame:
    e = _match_identity(events)
    first = F.struct("log_time", "log_partition", "log_offset")
    g = e.groupBy(F.col("match_date"), F.col("_hk").alias("home_key"), F.col("_ak").alias("away_key")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("event_id").alias("n_event_ids"),
        F.min(first).alias("_first"),
    )
    return g.where(F.col("n_events") > 1).select(
        "match_date", "home_key", "away_key", "n_events", "n_event_ids",
        F.col("_first.log_partition").alias("first_partition"),
        F.col("_first.log_offset").alias("first_offset"),
    )


def dedup_events_job(events: DataFrame) -> DataFrame:
    """Keep the first-arrived copy of each (date, home key, away key) match."""
    cols = [*POS, "event_id", "match_date", "home_team", "away_team", "home_goals",
            "away_goals", "result", "event_timestamp"]
    e = _match_identity(events)
    # min_by reduces each group of copies map-side, one shuffle in total
    kept = e.groupBy("match_date", "_hk", "_ak").agg(
        F.min_by(F.struct(*cols), F.struct("log_time", "log_partition", "log_offset")).alias("_f")
    )
    return kept.select(*[F.col(f"_f.{c}").alias(c) for c in cols])


def chronological_preview_job(events: DataFrame, n: int = 10) -> DataFrame:
    order = ["event_timestamp", "home_team", "log_partition", "log_offset"]
    top = events.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        *POS, "match_date", "home_team", "away_team", "home_goals", "away_goals", "result",
    )


# ------------------------------------------------------- entry points

def _events(spark: SparkSession, folder: str) -> DataFrame:
    return match_log.accepted_events(read_table(spark, folder, "match_log"))


def _team_events(spark: SparkSession, folder: str) -> DataFrame:
    """What team records need of the decoded events, for jobs that read it more than once.

    It is written first, as each read would decode the whole log again.
    """
    columns = [*POS, "log_time", "season", "home_team", "away_team", "home_goals", "away_goals", "result", "event_timestamp"]
    return stored_table(_events(spark, folder).select(*columns), "match_events", "teams")


def _priced_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The matches with their Pinnacle prices, for jobs that read them more than once; written first like team events."""
    return stored_table(matches_job(_events(spark, folder)).drop(*AVERAGE), "match_events", "matches")


def event_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed match events of the log, one row per accepted message."""
    return match_log.event_decode(read_table(spark, folder, "match_log"))


def decode_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write the messages that the decoder rejects, with position and reason, to a quarantine table and return it."""
    return stored_table(match_log.decode_rejects(read_table(spark, folder, "match_log")), "decode_rejects", "quarantine")


def team_records_query(spark: SparkSession, folder: str) -> DataFrame:
    """Two records per decoded event, one from each team's point of view."""
    return team_records_job(_events(spark, folder))


def cumulative_team_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-team counters after each match."""
    return cumulative_stats_job(_team_events(spark, folder))


def team_stats_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Build the offline store's team_stats and matches tables from the log; returns team_stats.

    The file listing at the start bounds the read.  Events are decoded once
    into a table that feeds both outputs.  Each run writes a new version, so
    readers of an earlier one are not disturbed, and a rerun gives equal rows.
    """
    out = run_folder(spark, "team_stats_backfill")
    _events(spark, folder).write.parquet(f"{out}/events")
    events = spark.read.parquet(f"{out}/events")
    with utc_milliseconds(spark):
        cumulative_stats_job(events).select("team_name", *COUNTERS, "event_timestamp").write.parquet(f"{out}/team_stats")
        matches_job(events).drop(*POS).write.parquet(f"{out}/matches")
    return spark.read.parquet(f"{out}/team_stats")


def season_reset_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Running counters that restart each season."""
    return season_reset_job(_team_events(spark, folder))


def last5_team_form(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and goal sums over each team's last five records, current included."""
    return last5_job(_team_events(spark, folder))


def rest_days(spark: SparkSession, folder: str) -> DataFrame:
    """Whole days since each team's previous record."""
    return rest_days_job(_team_events(spark, folder))


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Team records that arrive after a later-dated record of the same team."""
    return late_events_job(_team_events(spark, folder))


def matches_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the offline matches table and return its rows, with their log position."""
    return stored_table(matches_job(_events(spark, folder)), "matches_table", "matches")


def labelled_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Matches with a known result, with their time-order row index."""
    return labelled_job(_priced_matches(spark, folder))


def implied_probabilities_query(spark: SparkSession, folder: str) -> DataFrame:
    """Margin-free outcome probabilities for the three bookmaker price sets."""
    return implied_probabilities_job(_events(spark, folder))


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier meetings of each match's two teams, from the home side's view."""
    return head_to_head_job(_priced_matches(spark, folder))


def team_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Raw club spellings per normalised key."""
    return team_name_variants_job(_events(spark, folder))


def match_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Events per match day and the gap to the next match day."""
    return match_calendar_job(_events(spark, folder))


def duplicate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Matches published more than once."""
    return duplicate_events_job(_events(spark, folder))


def dedup_events(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded events without retried or replayed copies."""
    return dedup_events_job(_events(spark, folder))


def chronological_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten decoded matches in time order."""
    return chronological_preview_job(event_decode(spark, folder))
