"""Offline history and online snapshot of the team_stats feature view.

The offline store is a Parquet history of feature rows; the online store is
a snapshot with one row per entity.  Snapshots are written as new version
folders and history appends are keyed by batch id, so a rerun or a replayed
micro-batch never doubles rows and no job overwrites a path it reads.
"""

from __future__ import annotations

import os
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.operators.latest import latest_per_key
from pitchframe.schemas import COUNTERS


@dataclass(frozen=True)
class FeatureView:
    """A named set of typed features keyed by an entity with an event time."""

    name: str
    entity: str
    timestamp_field: str
    features: dict[str, str] = field(default_factory=dict)
    ttl_seconds: int = 0  # 0 = no age limit
    online: bool = True

    def columns(self) -> list[str]:
        return [self.entity, self.timestamp_field, *self.features]

    def read(self, source: DataFrame) -> DataFrame:
        """The view's columns from ``source``, cast to the declared types."""
        missing = [c for c in self.columns() if c not in source.columns]
        if missing:
            raise ValueError(f"source of feature view {self.name!r} lacks columns {missing}")
        return source.select(
            F.col(self.entity),
            F.col(self.timestamp_field),
            *[F.col(c).cast(t).alias(c) for c, t in self.features.items()],
        )

    def resolve(self, refs: list[str]) -> list[str]:
        """Feature names of references written ``view:feature``."""
        out = []
        for ref in refs:
            view, _, feat = ref.partition(":")
            if view != self.name or feat not in self.features:
                raise KeyError(f"unknown feature reference {ref!r}")
            out.append(feat)
        return out


TEAM_STATS_VIEW = FeatureView(
    name="team_stats",
    entity="team_name",
    timestamp_field="event_timestamp",
    features={c: "int" for c in COUNTERS},
    ttl_seconds=0,
    online=True,
)

# Order that picks the latest feature row: event time, then matches played
# (null lowest), then arrival.
LATEST_ORDER = ["event_timestamp", "matches_played", "pushed_at"]


def register_views(spark: SparkSession, team_stats: DataFrame, matches: DataFrame) -> None:
    """Expose the offline tables to SQL as ``team_stats`` and ``matches``."""
    team_stats.createOrReplaceTempView("team_stats")
    matches.createOrReplaceTempView("matches")


def latest_rows(history: DataFrame) -> DataFrame:
    """Latest feature row per team (exact key), one whole row each."""
    return latest_per_key(history, ["team_name"], LATEST_ORDER, [*COUNTERS, "event_timestamp"])


def apply_pushes(online: DataFrame, pushes: DataFrame) -> DataFrame:
    """New online snapshot: per team, the newest of its stored row and its pushes.

    Newest means greatest event time, then greatest arrival (``pushed_at``
    for pushes, ``created`` for the stored row).  Null features are stored.
    """
    stored = online.select("team_name", *COUNTERS, "event_timestamp", F.col("created").alias("_arr"))
    pushed = pushes.select("team_name", *COUNTERS, "event_timestamp", F.col("pushed_at").alias("_arr"))
    latest = latest_per_key(stored.unionByName(pushed), ["team_name"], ["event_timestamp", "_arr"])
    return latest.select("team_name", *COUNTERS, "event_timestamp", F.col("_arr").alias("created"))


def merge_latest(online: DataFrame, loaded: DataFrame) -> DataFrame:
    """Replace a team's online row when the loaded row is strictly newer."""
    cols = [*COUNTERS, "event_timestamp"]
    o = online.select("team_name", *[F.col(c).alias(f"o_{c}") for c in cols])
    n = loaded.select("team_name", *[F.col(c).alias(f"n_{c}") for c in cols])
    j = o.join(n, "team_name", "full_outer")
    take_new = F.col("o_event_timestamp").isNull() | (F.col("n_event_timestamp") > F.col("o_event_timestamp"))
    take_new = F.col("n_event_timestamp").isNotNull() & take_new
    return j.select(
        "team_name", *[F.when(take_new, F.col(f"n_{c}")).otherwise(F.col(f"o_{c}")).alias(c) for c in cols]
    )


def materialize_rows(history: DataFrame, online: DataFrame, start, end) -> DataFrame:
    """Load the latest history row per team with start <= event time < end."""
    window = history.where((F.col("event_timestamp") >= F.lit(start)) & (F.col("event_timestamp") < F.lit(end)))
    return merge_latest(online, latest_rows(window))


def write_snapshot_version(snapshot: DataFrame, store_folder: str) -> str:
    """Write the snapshot as a new version folder and return its path."""
    path = os.path.join(store_folder, "online", f"v={int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}")
    snapshot.write.mode("errorifexists").parquet(path)
    return path


def append_history(rows: DataFrame, history_folder: str, batch_id: str) -> None:
    """Append rows to the offline history exactly once per ``batch_id``.

    Rows are written to the batch's own partition folder with overwrite, so
    writing the same batch again replaces it instead of doubling it.
    """
    rows.write.mode("overwrite").parquet(os.path.join(history_folder, f"batch_id={batch_id}"))
