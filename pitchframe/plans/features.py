"""Feature-store jobs: views, latest rows, point-in-time sets and pushes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchframe.functions.columns import iso_instant, utc_date
from pitchframe.operators.asof import asof_join
from pitchframe.operators.latest import latest_per_key
from pitchframe.operators.teams import record_order, running_counters, team_records
from pitchframe.plans.events import POS, REC_KEY, _events, _priced_matches, _team_events, matches_job, with_row_index
from pitchframe.schemas import COUNTERS, PINNACLE
from pitchframe.sources.tables import read_table, run_folder, stored_table
from pitchframe import store

UTC = dt.timezone.utc
LABEL_CODE = {"H": 0, "D": 1, "A": 2}
SIDES = ("home", "away")


# ------------------------------------------------------------------ jobs

def latest_per_entity_job(history: DataFrame) -> DataFrame:
    return store.latest_rows(history).select("team_name", *COUNTERS, "event_timestamp")


def active_teams_job(history: DataFrame) -> DataFrame:
    return latest_per_entity_job(history).where(F.col("matches_played") > 0)


def high_performer_label_job(active: DataFrame, threshold: float = 0.4) -> DataFrame:
    rate = F.try_divide(F.col("wins").cast("double"), F.col("matches_played").cast("double"))
    return active.select(
        "team_name",
        F.when(F.col("wins").isNotNull(), rate).alias("win_rate"),
        F.when(F.col("wins").isNotNull(), (rate >= F.lit(threshold)).cast("int")).alias("label"),
    )


def leaderboard_job(latest: DataFrame, k: int = 20) -> DataFrame:
    order = [
        F.col("wins").desc_nulls_last(), F.col("goals_for").desc_nulls_last(),
        F.col("goals_against").asc_nulls_last(), F.col("team_name").asc_nulls_last(),
    ]
    top = latest.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "team_name", *COUNTERS
    )


def team_history_job(history: DataFrame, team: str, n: int = 10) -> DataFrame:
    order = [F.col("event_timestamp").desc(), F.col("pushed_at").desc()]
    rows = history.where(F.col("team_name") == F.lit(team)).orderBy(*order).limit(n)
    return rows.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "team_name", *COUNTERS, "event_timestamp", "pushed_at",
    )


def entity_frame_job(labelled: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Two probes per match, one per side, 1 ms before the match's event time."""
    carry = carry or []
    sides = F.array(
        *[F.struct(F.lit(s).alias("side"), F.col(f"{s}_team").alias("team_name")) for s in SIDES]
    )
    probes = labelled.select(*POS, *carry, "event_timestamp", F.inline(sides))
    return probes.select(
        *POS, "side", "team_name",
        (F.col("event_timestamp") - F.expr("INTERVAL 1 MILLISECOND")).alias("probe_ts"),
        *carry,
    )


def pit_job(probes: DataFrame, history: DataFrame, ttl_days: int | None = None) -> DataFrame:
    return asof_join(
        probes, history, key="team_name", probe_ts="probe_ts", feature_ts="event_timestamp",
        tie_breaks=["matches_played", "pushed_at"], values=COUNTERS,
        ttl_seconds=None if ttl_days is None else ttl_days * 86400,
    )


def training_set_job(matches: DataFrame, history: DataFrame) -> DataFrame:
    """15 point-in-time features, Pinnacle odds and the encoded label per match.

    The odds, label and row index ride along with the probes through the
    as-of join, and the two sides are folded back with one aggregation by
    log position, so the decoded events are read once.
    """
    lab = matches.where(F.col("result").isin("H", "D", "A"))
    lab = with_row_index(lab, ["event_timestamp", *POS])
    label = F.create_map(*[x for k, v in LABEL_CODE.items() for x in (F.lit(k), F.lit(v))])[F.col("result")]
    lab = lab.withColumn("label", label.cast("int"))
    carry = ["row_index", "label", *PINNACLE]
    probes = entity_frame_job(lab, carry=carry + ["event_timestamp"]).withColumnRenamed(
        "event_timestamp", "match_ts"
    )
    joined = pit_job(probes, history)
    folded = joined.groupBy(*POS).agg(
        F.first("match_ts").alias("event_timestamp"),
        *[F.first(c).alias(c) for c in carry],
        *[
            F.max(F.when(F.col("side") == s, F.col(c).cast("double"))).alias(f"{s}_{c}")
            for s in SIDES for c in COUNTERS
        ],
    )
    return folded.select(
        *POS, "event_timestamp", "row_index",
        *[f"{s}_{c}" for s in SIDES for c in COUNTERS], *PINNACLE, "label",
    )


def with_time_split(rows: DataFrame, ratio: float = 0.8, index: str = "row_index") -> DataFrame:
    """'train' for row_index < floor(n * ratio), else 'test'.

    n comes from a one-row aggregate joined on a constant key (a broadcast
    of one row), so the plan stays lazy and distributed.
    """
    n = rows.agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(1))
    cut = F.floor(F.col("_n") * F.lit(ratio))
    j = rows.withColumn("_one", F.lit(1)).join(F.broadcast(n), "_one")
    return j.withColumn("split", F.when(F.col(index) < cut, "train").otherwise("test")).drop("_one", "_n")


def time_split_job(training: DataFrame, ratio: float = 0.8) -> DataFrame:
    return with_time_split(training, ratio).select(*POS, "row_index", "split")


def label_balance_job(training: DataFrame) -> DataFrame:
    split = with_time_split(training)
    counts = split.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("split"))
    return counts.select("split", "label", "n", (F.col("n") / total).alias("share"))


def explanation_set_job(matches: DataFrame, history: DataFrame, n: int = 250) -> DataFrame:
    full = matches.where(F.col("odds_pinnacle_home").isNotNull() & F.col("odds_pinnacle_draw").isNotNull()
                         & F.col("odds_pinnacle_away").isNotNull())
    recent = full.orderBy(*[F.col(c).desc() for c in ["event_timestamp", *POS]]).limit(n)
    latest = latest_per_entity_job(history)
    out = recent
    for s in SIDES:
        side = latest.select(F.col("team_name").alias(f"{s}_team"), *[F.col(c).cast("double").alias(f"{s}_{c}") for c in COUNTERS])
        out = out.join(side, f"{s}_team", "inner")
    return out.select(
        *POS, "home_team", "away_team", "result",
        *[f"{s}_{c}" for s in SIDES for c in COUNTERS], *PINNACLE,
    )


def arrival_stats_job(events: DataFrame) -> DataFrame:
    """Counters per team in arrival order (log time, position, home first).

    This is the batch form of the streaming counter job: the same snapshots
    for any cut of the log into micro-batches.
    """
    recs = team_records(events, carry=["log_time"]).withColumn("_day", utc_date("log_time"))
    stats = running_counters(recs, ["team_name"], "_day", record_order(arrival=True))
    return stats.select(*REC_KEY, "team_name", *COUNTERS, "event_timestamp", "log_time")


def push_payload_job(snapshots: DataFrame) -> DataFrame:
    df = F.struct(
        F.array("team_name").alias("team_name"),
        *[F.array(c).alias(c) for c in COUNTERS],
        F.array(iso_instant("event_timestamp")).alias("event_timestamp"),
    )
    payload = F.struct(
        F.lit("team_stats_push_source").alias("push_source_name"), df.alias("df"),
        F.lit("online_and_offline").alias("to"),
    )
    return snapshots.select(*REC_KEY, F.to_json(payload).alias("payload"))


def online_from_snapshots(snapshots: DataFrame) -> DataFrame:
    """Final online row per team: greatest event time, ties to the later arrival."""
    order = ["event_timestamp", "log_time", "log_partition", "log_offset", "is_home"]
    # home arrives before away, so the away snapshot is the later one
    ranked = snapshots.withColumn("is_home", ~F.col("is_home"))
    latest = latest_per_key(ranked, ["team_name"], order, [*COUNTERS, "event_timestamp"])
    return latest.select("team_name", *COUNTERS, "event_timestamp")


# ------------------------------------------------------- entry points

def _history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feature_push_log")


def feature_view_read(spark: SparkSession, folder: str) -> DataFrame:
    """The offline history read through the validated team_stats view."""
    view = store.TEAM_STATS_VIEW
    rows = view.read(_history(spark, folder))
    view.resolve([f"team_stats:{c}" for c in COUNTERS])
    matches = matches_job(_events(spark, folder))
    store.register_views(spark, rows, matches)
    return rows.select("team_name", "event_timestamp", *COUNTERS)


def latest_per_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Last feature row per team as one whole row."""
    return latest_per_entity_job(_history(spark, folder))


def active_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Latest feature rows of teams that have played."""
    return active_teams_job(_history(spark, folder))


def high_performer_label(spark: SparkSession, folder: str) -> DataFrame:
    """Win-rate label of each active team."""
    return high_performer_label_job(active_teams_job(_history(spark, folder)))


def leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 teams by their latest stats."""
    return leaderboard_job(latest_per_entity_job(_history(spark, folder)))


def team_history(spark: SparkSession, folder: str, team: str = "estrela_viajante") -> DataFrame:
    """The ten newest feature snapshots of one team."""
    return team_history_job(_history(spark, folder), team)


def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    m = _priced_matches(spark, folder)
    return m.where(F.col("result").isNotNull())


def entity_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Point-in-time probes for both sides of each labelled match."""
    return entity_frame_job(_labelled(spark, folder))


def point_in_time_join(spark: SparkSession, folder: str) -> DataFrame:
    """Latest feature row at or before each probe."""
    return pit_job(entity_frame_job(_labelled(spark, folder)), _history(spark, folder))


def point_in_time_join_ttl(spark: SparkSession, folder: str, ttl_days: int = 365) -> DataFrame:
    """As-of join with a 365-day feature age limit."""
    return pit_job(entity_frame_job(_labelled(spark, folder)), _history(spark, folder), ttl_days)


def training_set(spark: SparkSession, folder: str, matches: DataFrame | None = None) -> DataFrame:
    """The 15-feature match-result training set, stored for the jobs that read it more than once.

    ``matches`` are the folder's matches with their Pinnacle prices if they are at hand.
    """
    known = _priced_matches(spark, folder) if matches is None else matches
    return stored_table(training_set_job(known, _history(spark, folder)), "training_set", "rows")


def time_split(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest 80 percent of the training set for training, the rest for testing."""
    return time_split_job(training_set(spark, folder))


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Class counts of the training set per split."""
    return label_balance_job(training_set(spark, folder))


def explanation_set(spark: SparkSession, folder: str) -> DataFrame:
    """The 250 latest fully priced matches with both sides' latest stats."""
    return explanation_set_job(matches_job(_events(spark, folder)), _history(spark, folder))


def push_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Push messages of every streaming snapshot."""
    return push_payload_job(arrival_stats_job(_team_events(spark, folder)))


def feature_push(spark: SparkSession, folder: str) -> DataFrame:
    """Online snapshot after applying every received push, newest event time winning.

    Appends the pushes to a history folder once and writes the snapshot as a
    new version under the shared folder.
    """
    pushes = _history(spark, folder)
    online = read_table(spark, folder, "online_store_rows")
    out = run_folder(spark, "feature_push")
    store.append_history(pushes, f"{out}/history", batch_id="0")
    snapshot = store.apply_pushes(online, pushes)
    path = store.write_snapshot_version(snapshot, out)
    return spark.read.parquet(path)


def materialize(
    spark: SparkSession,
    folder: str,
    start: dt.datetime = dt.datetime(2012, 1, 1, tzinfo=UTC),
    end: dt.datetime = dt.datetime(2027, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Latest history rows within [start, end) merged into the online snapshot."""
    merged = store.materialize_rows(_history(spark, folder), read_table(spark, folder, "online_store_rows"), start, end)
    path = store.write_snapshot_version(merged, run_folder(spark, "materialize"))
    return spark.read.parquet(path)


# SQL stating the expected result (DuckDB dialect) over the raw tables registered as views.
LATEST_PER_ENTITY_SQL = """
SELECT team_name, matches_played, wins, draws, losses, goals_for, goals_against, event_timestamp
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY team_name
    ORDER BY event_timestamp DESC, matches_played DESC NULLS LAST, pushed_at DESC) AS rn
  FROM feature_push_log)
WHERE rn = 1
"""

ACTIVE_TEAMS_SQL = f"SELECT * FROM ({LATEST_PER_ENTITY_SQL}) WHERE matches_played > 0"

LEADERBOARD_SQL = f"""
SELECT CAST(row_number() OVER (
         ORDER BY wins DESC NULLS LAST, goals_for DESC NULLS LAST,
                  goals_against ASC NULLS LAST, team_name) AS INTEGER) AS rank,
       team_name, matches_played, wins, draws, losses, goals_for, goals_against
FROM ({LATEST_PER_ENTITY_SQL})
QUALIFY rank <= 20
"""

TEAM_HISTORY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY event_timestamp DESC, pushed_at DESC) AS INTEGER) AS rank,
       team_name, matches_played, wins, draws, losses, goals_for, goals_against, event_timestamp, pushed_at
FROM feature_push_log
WHERE team_name = 'estrela_viajante'
QUALIFY rank <= 10
"""
