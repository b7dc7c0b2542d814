"""Team-level views of match events: records per side and running counters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.columns import normalize_team
from pitchframe.operators.ordered import prefix_aggregate
from pitchframe.schemas import COUNTERS


def side_result(result: Column, is_home: bool) -> Column:
    """H/D/A from the home side's view to W/D/L for one side; other text is null."""
    win, loss = ("H", "A") if is_home else ("A", "H")
    return (
        F.when(result == F.lit(win), F.lit("W"))
        .when(result == F.lit("D"), F.lit("D"))
        .when(result == F.lit(loss), F.lit("L"))
    )


def split_sides(
    matches: DataFrame,
    carry: Sequence[str],
    home: str = "home_team",
    away: str = "away_team",
    home_goals: str = "home_goals",
    away_goals: str = "away_goals",
    result: str = "result",
    normalize: bool = True,
) -> DataFrame:
    """One row per side of each match, home first, from that team's point of view.

    Output: ``carry`` columns, ``is_home``, ``team_name``, ``goals_for``,
    ``goals_against`` and ``result`` (W/D/L or null).  A single ``inline``
    generator emits both sides, so the input is scanned once.
    """
    def side(is_home: bool) -> Column:
        team = F.col(home if is_home else away)
        gf, ga = (home_goals, away_goals) if is_home else (away_goals, home_goals)
        return F.struct(
            F.lit(is_home).alias("is_home"),
            (normalize_team(team) if normalize else team).alias("team_name"),
            F.col(gf).alias("goals_for"),
            F.col(ga).alias("goals_against"),
            side_result(F.col(result), is_home).alias("result"),
        )

    return matches.select(*carry, F.inline(F.array(side(True), side(False))))


def team_records(events: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Decoded events to team records (normalised names, UTC midnight time)."""
    base = ["log_partition", "log_offset"]
    extra = [c for c in carry if c not in base and c != "event_timestamp"]
    recs = split_sides(events, base + extra + ["event_timestamp"])
    return recs.select(
        *base, "is_home", "team_name", "goals_for", "goals_against", "result",
        "event_timestamp", *extra,
    )


def running_counters(
    records: DataFrame,
    keys: Sequence[str],
    day: str,
    order: Sequence[Column | str],
) -> DataFrame:
    """The six cumulative counters per key, including the current record.

    matches_played counts records (null result included), wins/draws/losses
    count W/D/L, goals are summed with null adding 0.  Never resets.
    """
    res = F.col("result")
    base = records.withColumnRenamed("goals_for", "_gf").withColumnRenamed("goals_against", "_ga")

    def flag(code: str) -> Column:
        return F.coalesce((res == F.lit(code)).cast("int"), F.lit(0))

    measures = {
        "matches_played": ("count", F.lit(1)),
        "wins": ("sum", flag("W")),
        "draws": ("sum", flag("D")),
        "losses": ("sum", flag("L")),
        "goals_for": ("sum", F.coalesce(F.col("_gf"), F.lit(0))),
        "goals_against": ("sum", F.coalesce(F.col("_ga"), F.lit(0))),
    }
    out = prefix_aggregate(base, keys, day, order, measures, inclusive=True)
    for c in COUNTERS:
        out = out.withColumn(c, F.col(c).cast("int"))
    return out.drop("_gf", "_ga")


def record_order(arrival: bool = False) -> list[Column]:
    """Tie-break order of a team's records after the day column.

    Event order: event time, log partition, log offset, home before away.
    Arrival order: log time, log partition, log offset, home before away.
    """
    first = "log_time" if arrival else "event_timestamp"
    return [F.col(first), F.col("log_partition"), F.col("log_offset"), F.col("is_home").desc()]
