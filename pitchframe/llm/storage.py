"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.sources.tables import remove_folder, run_folder

_WRITTEN: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    This cuts the lineage, so that a lost executor costs no earlier stage, and
    gives the planner the table's true size: small tables are then broadcast,
    large ones are joined by shuffle.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _WRITTEN[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables written by ``saved`` that nothing will read again."""
    for table in tables:
        path = _WRITTEN.pop(table, None)
        if path:
            remove_folder(table.sparkSession, path)


def split_by_ids(rows: DataFrame, key: str, ids: DataFrame, most_bits: int = 1 << 26) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` whose ``key`` may be in the one column of ``ids``, and those whose key is certainly not.

    A bit array with at least 16 bits for each id, but no more than
    ``most_bits`` (a table of a million longs), is broadcast, so that rows
    without a partner needn't be shuffled before an exact join with ``ids``.
    """
    bits = min(most_bits, max(1 << 16, 1 << (16 * ids.count()).bit_length()))
    name = ids.columns[0]

    def slot(value: str) -> Column:
        return F.xxhash64(value).bitwiseAND(F.lit(bits - 1))

    def bit(place: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))

    words = ids.select(slot(name).alias("s")).groupBy(F.shiftright("s", 6).alias("filter_word")).agg(F.bit_or(bit(F.col("s"))).alias("filter_bits"))
    joined = rows.join(F.broadcast(words), F.shiftright(slot(key), 6) == F.col("filter_word"), "left")
    found = F.coalesce(F.col("filter_bits").bitwiseAND(bit(slot(key))) != 0, F.lit(False))
    return joined.where(found).drop("filter_word", "filter_bits"), joined.where(~found).drop("filter_word", "filter_bits")


def probably_in(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` is in the one column of ``ids``, and a few others (see ``split_by_ids``)."""
    return split_by_ids(rows, key, ids)[0]
