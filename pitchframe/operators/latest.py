"""Latest row per entity, taken as one whole row.

``max_by`` over a struct ordering key is a declarative aggregate with a
map-side partial step, so a hot entity is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row greatest in ``order`` (struct comparison, nulls lowest)."""
    keys = list(keys)
    cols = [c for c in (columns or df.columns) if c not in keys]
    ordering = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    row = F.struct(*[F.col(c) for c in cols])
    picked = df.groupBy(*keys).agg(F.max_by(row, ordering).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])
