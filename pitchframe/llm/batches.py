"""Per-row work on texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from pitchframe.sources.tables import ship_package


ROWS_AT_ONCE = 500


class WordCache(dict):
    """Remembers ``work(word)``; starts afresh between texts once it holds ``most`` words."""

    def __init__(self, work: Callable, most: int = 250_000):
        super().__init__()
        self.work, self.most = work, most

    def __missing__(self, word):
        value = self[word] = self.work(word)
        return value

    def bounded(self) -> "WordCache":
        if len(self) > self.most:
            self.clear()
        return self


def limit_transfers(spark: SparkSession, rows: int = ROWS_AT_ONCE) -> None:
    """Hand Python workers at most ``rows`` rows at a time, from now on in this session.

    Each running task holds such a transfer outside the heap, once in the
    executor and once in its worker, which adds up when rows are whole texts.
    A lower limit that the session has stays.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, str(rows))


def map_batches(df: DataFrame, value_col: str, make: Callable[[], Callable], fields: str, keep_value: bool = False) -> DataFrame:
    """Replace one column by columns ``fields`` computed from it, or add them to it if ``keep_value``; the others pass through.

    ``make`` runs once per task and returns a function from a list of values
    to one list for each new column.  Few rows are Python objects at a time.
    """
    ship_package(df.sparkSession)
    new = T.StructType.fromDDL(fields)
    passed = [f for f in df.schema if keep_value or f.name != value_col]
    types = list(to_arrow_schema(new))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, max(b.num_rows, 1), ROWS_AT_ONCE)):
            columns = work(batch.column(value_col).to_pylist()) if batch.num_rows else [[]] * len(types)
            made = [pa.array(v, type=t.type) for v, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in passed] + made, names=[f.name for f in passed] + [t.name for t in types])

    return df.mapInArrow(run, T.StructType(passed + new.fields))


def map_values(df: DataFrame, value_col: str, make: Callable[[], Callable], fields: str) -> DataFrame:
    """As ``map_batches``, with a function from one value to a tuple of the new columns' values."""
    def by_row():
        work = make()
        return lambda values: list(zip(*map(work, values), strict=True))

    return map_batches(df, value_col, by_row, fields)
