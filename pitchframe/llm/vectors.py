"""Searches of query vectors against all vectors, in blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.llm.storage import saved
from pitchframe.sources.tables import ship_package

ROWS_PER_BLOCK = 20_000
QUERIES_PER_BLOCK = 10_000
CHUNK = 128


def usable(vectors: DataFrame, id_col: str, vector_col: str, nonzero: bool) -> DataFrame:
    """(id, v) of the vectors that can be compared, as doubles.

    Null and empty vectors, those with a null, NaN or infinite component and,
    if asked, zero vectors are left out, as are ids that are null.
    """
    v = F.col(vector_col).cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), v.alias("v"), bad.alias("bad")).where("id is not null and v is not null and not bad and size(v) > 0")
    if nonzero:
        rows = rows.where(F.exists("v", lambda x: x != 0))
    return rows.select("id", "v")


def by_length(rows: DataFrame, search: Callable[[DataFrame, int, int], DataFrame]) -> DataFrame | None:
    """Union of ``search`` (rows, their number, their length) over the vectors of each length; None without rows.

    Vectors of different lengths have no inner product, so each length is a
    search of its own.
    """
    found = rows.groupBy(F.size("v").alias("length")).count().orderBy("length").collect()
    parts = [search(rows.where(F.size("v") == r["length"]), r["count"], r["length"]) for r in found]
    return reduce(DataFrame.unionByName, parts) if parts else None


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of an Arrow column of equally long lists."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = flat.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(flat), -1) if len(flat) else values.reshape(0, 0)


def block_of(key: str, count: Column | int) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(count)).cast("int")


def best_in_blocks(queries: DataFrame, rows: DataFrame, k: int, block_rows: int = ROWS_PER_BLOCK) -> DataFrame:
    """Each query's ``k`` best inner products in each block of the cells it visits: (query_id, vec_id, score).

    ``queries`` has (query_id, q, cell), ``rows`` (vec_id, v, cell).  Cells are
    cut into blocks of bounded size, and so are the queries that visit them,
    so that no task holds a whole cell.  A vector is copied once for every
    ``QUERIES_PER_BLOCK`` visits of its own cell.
    """
    ship_package(rows.sparkSession)
    sizes = saved(rows.groupBy("cell").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks")).join(
        queries.groupBy("cell").agg(F.ceil(F.count("*") / QUERIES_PER_BLOCK).cast("int").alias("parts")), "cell"), "vector-blocks")
    left = queries.join(sizes, "cell").select("query_id", "q", "cell", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), block_of("query_id", F.col("parts")).alias("part"))
    right = rows.join(sizes, "cell").select("vec_id", "v", "cell", block_of("vec_id", F.col("blocks")).alias("block"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))

    def search(wanted: pa.Table, found: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if wanted.num_rows and found.num_rows:
            asked, q = wanted["query_id"].to_numpy(), matrix(wanted["q"])
            ids, v = without_extra_copies(found["vec_id"].to_numpy(), matrix(found["v"]), k + 1)
            for at in range(0, len(q), CHUNK):
                out.append(_best(asked[at : at + CHUNK], q[at : at + CHUNK], ids, v, k))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    keys = ("cell", "block", "part")
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")


def without_extra_copies(ids: np.ndarray, v: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Keep the ``most`` smallest ids of each group of equal vectors.

    Equal vectors score alike and ties go to the smaller id, so the rest can
    never be among a query's best; one more than the wanted number is needed
    where the query itself is one of them.
    """
    order = np.argsort(ids, kind="stable")
    ids, v = ids[order], np.ascontiguousarray(v[order])
    _, group = np.unique(v.view(np.dtype((np.void, v.dtype.itemsize * v.shape[1]))).ravel(), return_inverse=True)
    together = np.argsort(group, kind="stable")
    place = np.arange(len(ids)) - np.searchsorted(group[together], group[together])
    kept = np.sort(together[place < most])
    return ids[kept], v[kept]


def _best(asked: np.ndarray, q: np.ndarray, ids: np.ndarray, v: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rough = q @ v.T
    rough[asked[:, None] == ids[None, :]] = -np.inf
    least = np.partition(rough, -k, 1)[:, -k] if len(ids) > k else np.full(len(q), -np.inf)
    slack = 1e-9 * np.linalg.norm(q, axis=1) * np.sqrt((v * v).sum(1).max())
    row, col = np.nonzero((rough >= (least - slack)[:, None]) & (rough > -np.inf))
    # Products are summed again in one fixed order, so that equal vectors have equal scores.
    score = (q[row] * v[col]).sum(1)
    order = np.lexsort((ids[col], -score, row))
    row, col, score = row[order], col[order], score[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return asked[row[place < k]], ids[col[place < k]], score[place < k]


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query: (query_id, rank, vec_id, score), ties to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def in_cells(rows: DataFrame, assign: Callable[[np.ndarray], dict[str, np.ndarray]], fields: str) -> DataFrame:
    """Add columns computed from the matrix of a batch's vectors ``v``."""
    ship_package(rows.sparkSession)
    names = rows.columns

    def run(batches):
        for batch in slices(batches):
            new = assign(matrix(batch.column("v")))
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, new.values())], names=[*names, *new])

    return rows.mapInArrow(run, f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in rows.schema)}, {fields}")


def sampled(rows: DataFrame, most: int, count: int) -> np.ndarray:
    """About ``most`` of ``count`` vectors, drawn by a hash of their ids."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(5), "id"), 11) / F.lit(float(2**53))
    return matrix(rows.where(draw < most / max(count, 1)).select("v").toArrow()["v"])


def cells_for(count: int) -> int:
    """Number of cells for ``count`` vectors: a power of two near the cube root of half of them.

    An index of this size can still be learned from a sample on the driver
    (1,024 cells for a billion vectors), while cells grow slower than the table.
    """
    return 2 ** max(0, round(np.log2(max(count, 2) / 2) / 3))


def slices(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Short pieces of all batches, so that a matrix of rows by cells stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
