"""Per-key ordered computations that stay balanced when one key is hot.

A plain ``Window.partitionBy(team)`` sends a team's whole history to one
task; the touring club alone holds a tenth of all messages, and any key may
hold far more.  These operators split each key's sequence by calendar day:

* running aggregates are computed inside each (key, day) group and combined
  with exclusive prefix aggregates of the per-day totals.  The day table has
  one row per key and day, so its per-key window is bounded by the calendar
  span, not by the data volume;
* trailing row frames (the last K rows) use the exact per-key position from
  the running count, cut the sequence into fixed-size blocks and copy the
  last K rows of each block into the next one as context.

The order of a key's rows must sort by the day column first; callers pass
the remaining tie-break columns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.sources.tables import stored_table

Measure = tuple[str, Column]  # (kind, expression); kind is 'sum', 'max' or 'count'

_UNB = Window.unboundedPreceding


def _combine(kind: str, within: Column, before: Column) -> Column:
    if kind in ("sum", "count"):
        return F.coalesce(within, F.lit(0)) + F.coalesce(before, F.lit(0))
    if kind == "max":
        return F.greatest(within, before)
    if kind == "min":
        return F.least(within, before)
    raise ValueError(f"unknown measure kind {kind!r}")


def _agg(kind: str, c: Column) -> Column:
    if kind == "sum":
        return F.sum(c)
    if kind == "count":
        return F.count(c)
    if kind == "max":
        return F.max(c)
    if kind == "min":
        return F.min(c)
    raise ValueError(f"unknown measure kind {kind!r}")


def prefix_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    day: str | Sequence[str],
    order: Sequence[Column | str],
    measures: dict[str, Measure],
    inclusive: bool = True,
) -> DataFrame:
    """Add running aggregates per key over rows ordered by (day, *order).

    ``day`` is one bucket column or several; rows of a key must sort by the
    bucket columns first and by ``order`` within a bucket.  ``measures`` maps
    an output column to ``(kind, expression)``.  With ``inclusive`` the
    current row is part of its own total, otherwise only earlier rows are.
    The result has one row per input row.
    """
    keys = list(keys)
    buckets = [day] if isinstance(day, str) else list(day)
    staged = df.select("*", *[expr.alias(f"_m_{name}") for name, (_, expr) in measures.items()])
    in_day = Window.partitionBy(*keys, *buckets).orderBy(*order)
    in_day = in_day.rowsBetween(_UNB, 0 if inclusive else -1)
    with_within = staged.select(
        "*",
        *[_agg(kind, F.col(f"_m_{name}")).over(in_day).alias(f"_w_{name}")
          for name, (kind, _) in measures.items()],
    )
    day_tot = staged.groupBy(*keys, *buckets).agg(
        *[_agg(kind, F.col(f"_m_{name}")).alias(f"_d_{name}") for name, (kind, _) in measures.items()]
    )
    across = Window.partitionBy(*keys).orderBy(*buckets).rowsBetween(_UNB, -1)
    day_before = day_tot.select(
        *keys, *buckets,
        *[_agg("max" if kind == "max" else ("min" if kind == "min" else "sum"),
               F.col(f"_d_{name}")).over(across).alias(f"_b_{name}")
          for name, (kind, _) in measures.items()],
    )
    # A null key is a key of its own, as in the windows above.
    renamed = day_before.select(*[F.col(c).alias(f"_k_{c}") if c in (*keys, *buckets) else F.col(c) for c in day_before.columns])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in (*keys, *buckets)])
    joined = with_within.join(renamed, same, "inner")
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[_combine(kind, F.col(f"_w_{name}"), F.col(f"_b_{name}")).alias(name)
          for name, (kind, _) in measures.items()],
    )
    return out


def sequence_index(
    df: DataFrame, keys: Sequence[str], day: str | Sequence[str], order: Sequence[Column | str], name: str = "seq_index"
) -> DataFrame:
    """Add the exact 0-based position of each row within its key."""
    out = prefix_aggregate(df, keys, day, order, {name: ("count", F.lit(1))}, inclusive=False)
    return out.withColumn(name, F.col(name).cast("long"))


def global_index(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add the exact 0-based position of each row in ``order`` over the whole table.

    Rows are sorted by range partitioning and written once with their position
    inside the partition; one offset per partition, however many rows it has,
    then makes the positions global.
    """
    # Upper bits of the id are the partition's number, the lower 33 the place in it.
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    rows = stored_table(placed, "global_index", "rows").withColumn("_part", F.shiftright("_id", 33))
    sizes = rows.groupBy(F.col("_part").alias("_of")).count()
    starts = sizes.select("_of", F.coalesce(F.sum("count").over(Window.orderBy("_of").rowsBetween(_UNB, -1)), F.lit(0)).alias("_start"))
    found = rows.join(F.broadcast(starts), F.col("_part") == F.col("_of"))
    return found.select(*df.columns, (F.col("_start") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))).alias(name))


def trailing_frame(
    df: DataFrame,
    keys: Sequence[str],
    day: str | Sequence[str],
    order: Sequence[Column | str],
    size: int,
    include_current: bool,
    aggregates: Callable[[Window], dict[str, Column]],
    block: int = 4096,
) -> DataFrame:
    """Aggregate the last ``size`` rows of each key before (or up to) each row.

    ``aggregates`` receives the frame's window spec and returns output
    columns.  Blocks of ``block`` rows per key keep every window partition
    bounded; the last ``size`` rows of a block are copied into the next block
    so frames that cross a block border see their full context.
    """
    if size >= block:
        raise ValueError("frame size must be smaller than the block size")
    keys = list(keys)
    indexed = sequence_index(df, keys, day, order, "_idx")
    indexed = indexed.withColumn("_blk", F.floor(F.col("_idx") / F.lit(block)).cast("long"))
    own = indexed.withColumn("_halo", F.lit(False))
    halo = (
        indexed.where(F.col("_idx") % F.lit(block) >= F.lit(block - size))
        .withColumn("_blk", F.col("_blk") + F.lit(1))
        .withColumn("_halo", F.lit(True))
    )
    both = own.unionByName(halo)
    lo, hi = (-(size - 1), 0) if include_current else (-size, -1)
    w = Window.partitionBy(*keys, "_blk").orderBy("_idx").rowsBetween(lo, hi)
    cols = aggregates(w)
    out = both.select("*", *[c.alias(n) for n, c in cols.items()]).where(~F.col("_halo"))
    return out.drop("_idx", "_blk", "_halo")
