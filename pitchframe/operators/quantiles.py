"""Per-group descriptive statistics and quantiles.

``exact_summary`` finds exact interpolated quantiles without collecting a
group's values: values are first counted per distinct value (a map-side
reduced aggregate, so a repeated value collapses to one row).  Approximate
quantiles just below and above each wanted one cut a group into ranges;
exact counts per range tell which of them hold the order statistics at
``q * (n - 1)``, and only the values of those thin ranges are ranked.
``approx_quantiles`` uses Spark's mergeable quantile sketch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.sources.tables import stored_table


MARGIN = 0.001  # share of a group's values on each side of a wanted quantile that its range holds


def _covers(rank):
    return (F.col("_lo") <= rank) & (rank < F.col("_hi"))


def exact_summary(df: DataFrame, group: str, value: str, qs: Sequence[float]) -> DataFrame:
    """count, mean, std (sample), min, max and exact quantiles q0, q1, ... per group.

    Quantiles interpolate linearly between order statistics at q*(n-1).
    Null values are ignored.
    """
    vals = df.where(F.col(value).isNotNull())
    cuts = [min(1.0, max(0.0, q + side)) for q in qs for side in (-MARGIN, MARGIN)]
    stats = vals.groupBy(group).agg(
        F.count(value).alias("count"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        F.percentile_approx(value, cuts, 10_000).alias("_cuts"),
    )
    # Both are read several times below; as tables they cost one pass over the input each.
    stats = stored_table(stats, "quantiles", "stats")
    counts = stored_table(vals.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c")), "quantiles", "counts")
    above = sum((F.col(value) > F.col("_cuts")[i]).cast("int") for i in range(len(cuts)))
    ranged = counts.join(stats.select(group, "count", "_cuts"), group).withColumn("_range", above).drop("_cuts")
    sizes = ranged.groupBy(group, "_range").agg(F.sum("_c").alias("_n"), F.first("count").alias("count"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    sizes = sizes.withColumn("_hi", F.sum("_n").over(earlier)).withColumn("_lo", F.col("_hi") - F.col("_n"))
    wanted = F.lit(False)
    for q in qs:
        pos = F.lit(float(q)) * (F.col("count") - F.lit(1))
        wanted = wanted | _covers(F.floor(pos)) | _covers(F.ceil(pos))
    held = sizes.where(wanted).select(group, "_range", F.col("_lo").alias("_before"))
    w = Window.partitionBy(group, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranged.join(held, [group, "_range"]).withColumn("_hi", F.col("_before") + F.sum("_c").over(w))
    ranked = ranked.withColumn("_lo", F.col("_hi") - F.col("_c"))
    picks = []
    for i, q in enumerate(qs):
        pos = F.lit(float(q)) * (F.col("count") - F.lit(1))
        lo, hi = F.floor(pos), F.ceil(pos)
        picks += [
            F.max(F.when(_covers(lo), F.col(value))).alias(f"_l{i}"),
            F.max(F.when(_covers(hi), F.col(value))).alias(f"_h{i}"),
            F.first(pos - lo).alias(f"_f{i}"),
        ]
    chosen = ranked.groupBy(group).agg(*picks)
    out = stats.join(chosen, group)
    qcols = [
        (F.col(f"_l{i}") + F.col(f"_f{i}") * (F.col(f"_h{i}") - F.col(f"_l{i}"))).alias(f"q{i}")
        for i in range(len(qs))
    ]
    return out.select(group, "count", "mean", "std", "min", *qcols, "max")


def approx_quantiles(
    df: DataFrame, group: str, value: str, qs: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """count and approximate quantiles q0, q1, ... per group.

    The sketch keeps a bounded summary per partition and merges them; each
    reported value is one of the group's values with rank error at most
    ``1 / accuracy`` of the count.
    """
    vals = df.where(F.col(value).isNotNull())
    agg = vals.groupBy(group).agg(
        F.count(value).alias("count"),
        F.percentile_approx(value, list(qs), accuracy).alias("_q"),
    )
    return agg.select(group, "count", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(qs))])
