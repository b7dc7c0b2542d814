"""As-of (point-in-time) join without a per-key sort of the whole history.

For each probe (key, probe time) the chosen feature row is the one with the
same key and feature time at or before the probe time that is greatest in
(feature time, *tie-breaks).  It is returned as one whole row.

Plan, all DataFrame operations:

1. same-day candidate: probes and features of one (key, UTC day) are unioned
   and ordered by (time, features before probes, tie-breaks); the last
   feature row at or before each probe is carried forward;
2. earlier-day candidate: the best feature row of each (key, day) is reduced
   with ``max_by`` (map-side partial aggregation), and a window over the small
   per-key day table carries the latest earlier day forward to the probe days;
3. the same-day candidate wins when present.

A hot key therefore never lands in one task: step 1 partitions by day, and
step 2 works on one row per key and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.functions.columns import utc_date


def asof_join(
    probes: DataFrame,
    features: DataFrame,
    key: str,
    probe_ts: str,
    feature_ts: str,
    tie_breaks: Sequence[str],
    values: Sequence[str],
    ttl_seconds: int | None = None,
    out_ts: str = "feature_ts",
    feature_key: str | None = None,
) -> DataFrame:
    """Attach to each probe the latest feature row at or before its time.

    ``values`` are the feature columns returned (plus the feature time as
    ``out_ts``).  Ties in feature time go to the greatest ``tie_breaks``
    (nulls lowest).  A probe without a qualifying row keeps its row with
    nulls; every probe row gives exactly one output row.  With
    ``ttl_seconds`` a row older than ``probe_ts - ttl`` counts as absent.
    """
    tie_breaks = [c for c in tie_breaks if c != feature_ts]
    values = list(values)
    fkey = feature_key or key
    payload_fields = list(dict.fromkeys([feature_ts, *tie_breaks, *values]))
    f = features.where(F.col(fkey).isNotNull() & F.col(feature_ts).isNotNull())
    row_type = f.select(F.struct(*[F.col(c) for c in payload_fields]).alias("r")).schema["r"].dataType
    probe_struct = F.struct(*[F.col(c) for c in probes.columns])
    probe_type = probes.select(probe_struct.alias("p")).schema["p"].dataType

    feat_rows = f.select(
        F.col(fkey).alias("_k"),
        F.col(feature_ts).alias("_t"),
        F.lit(0).alias("_tag"),
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(tie_breaks)],
        F.struct(*[F.col(c) for c in payload_fields]).alias("_row"),
        F.lit(None).cast(probe_type).alias("_probe"),
    )
    probe_rows = probes.select(
        F.col(key).alias("_k"),
        F.col(probe_ts).alias("_t"),
        F.lit(1).alias("_tag"),
        *[F.lit(None).cast(f.schema[c].dataType).alias(f"_o{i}") for i, c in enumerate(tie_breaks)],
        F.lit(None).cast(row_type).alias("_row"),
        probe_struct.alias("_probe"),
    )
    both = feat_rows.unionByName(probe_rows).withColumn("_d", utc_date("_t"))

    # 1. same-day candidate: last feature row at or before the probe in its day
    order = [F.col("_t"), F.col("_tag")] + [F.col(f"_o{i}") for i in range(len(tie_breaks))]
    in_day = Window.partitionBy("_k", "_d").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    same_day = (
        both.select("_k", "_d", "_tag", "_probe", F.last("_row", ignorenulls=True).over(in_day).alias("_same"))
        .where(F.col("_tag") == 1)
        .drop("_tag")
    )

    # 2. earlier-day candidate, carried over one row per (key, day)
    ordering = F.struct(*[F.col(f"_row.{c}") for c in [feature_ts, *tie_breaks]])
    day_best = (
        feat_rows.withColumn("_d", utc_date("_t"))
        .groupBy("_k", "_d")
        .agg(F.max_by("_row", ordering).alias("_best"))
        .withColumn("_is_probe", F.lit(False))
    )
    probe_days = (
        probe_rows.where(F.col("_k").isNotNull() & F.col("_t").isNotNull())
        .select("_k", utc_date("_t").alias("_d"))
        .distinct()
        .withColumn("_best", F.lit(None).cast(row_type))
        .withColumn("_is_probe", F.lit(True))
    )
    # probe days sort before a feature day of the same date, so the frame
    # below holds strictly earlier days only
    earlier = (
        Window.partitionBy("_k")
        .orderBy(F.col("_d"), F.col("_is_probe").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = (
        day_best.unionByName(probe_days)
        .select("_k", "_d", "_is_probe", F.last("_best", ignorenulls=True).over(earlier).alias("_prev"))
        .where(F.col("_is_probe"))
        .drop("_is_probe")
    )
    joined = same_day.join(carried, ["_k", "_d"], "left")
    chosen = F.coalesce(F.col("_same"), F.col("_prev"))
    keep = chosen.isNotNull()
    chosen_ts = chosen.getField(feature_ts)
    if ttl_seconds is not None:
        limit = F.col(f"_probe.{probe_ts}") - F.make_dt_interval(
            F.lit(0), F.lit(0), F.lit(0), F.lit(ttl_seconds)
        )
        keep = keep & (chosen_ts >= limit)
    return joined.select(
        *[F.col(f"_probe.{c}").alias(c) for c in probes.columns],
        F.when(keep, chosen_ts).alias(out_ts),
        *[F.when(keep, chosen.getField(c)).alias(c) for c in values],
    )
