"""Exact top-k inner products through distances to pivots."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.storage import saved
from pitchframe.llm.vectors import best_in_blocks, by_length, cells_for, in_cells, matrix, ranked, sampled, slices, usable

PIVOTS_PER_CELL = 4
RINGS = 8


def _distances(v: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (v * v).sum(1)[:, None] + (pivots * pivots).sum(1)[None, :] - 2 * v @ pivots.T
    return np.sqrt(np.maximum(squared, 0))


def upper_bounds(q: np.ndarray, pivots: np.ndarray, rings: np.ndarray) -> np.ndarray:
    """Highest inner product that a query can have in each ring.

    ``rings`` has a row (pivot, nearest, farthest, longest) per ring.  By the
    triangle inequality a vector in the ring is at least as far from the query
    as the ring's edge, and 2 q.x = |q|^2 + |x|^2 - |q - x|^2.  A small slack
    covers rounding.
    """
    far = _distances(q, pivots)[:, rings[:, 0].astype(int)]
    gap = np.maximum(0, np.maximum(far - rings[:, 2], rings[:, 1] - far) - 1e-6 * (1 + far))
    own = (q * q).sum(1)[:, None]
    by_distance = (own + rings[:, 3] ** 2 - gap**2) / 2
    return np.minimum(by_distance, np.sqrt(own) * rings[:, 3]) * (1 + 1e-9) + 1e-6 * (own + 1)


def exact_top(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` largest inner products of each query with all other vectors, exactly.

    Components become whole numbers floor(scale * x), so scores are exact.
    Vectors are keyed by their nearest pivot and cut into rings by distance
    from it.  A query first searches its most promising rings until they hold
    enough vectors; the k-th score found there is a floor, and of all other
    rings only those whose bound reaches it are searched.  Returns (query_id,
    rank, vec_id, score), ties to the smaller id.  Vectors that cannot be
    compared take no part, and only those of one length are compared; fewer than ``k`` others give fewer rows.
    """
    rows = usable(vectors, id_col, vector_col, nonzero=False)
    rows = rows.withColumn("v", F.transform("v", lambda x: F.floor(x * F.lit(float(scale))).cast("double")))
    asked = rows.withColumnRenamed("id", id_col).where(is_query).withColumnRenamed(id_col, "id")
    found = by_length(rows, lambda some, count, length: _search(some, asked.where(F.size("v") == length), k, count))
    if found is None:
        found = rows.select(F.col("id").alias("query_id"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score"))
    return ranked(found, k).withColumn("score", F.col("score").cast("long"))


def _search(rows: DataFrame, asked: DataFrame, k: int, count: int) -> DataFrame:
    """Pairs that hold the ``k`` best products of each of ``asked`` with ``rows``, all of one length."""
    wanted = PIVOTS_PER_CELL * cells_for(count)
    pivots = sampled(rows, 16 * wanted, count)
    pivots = pivots[:: max(1, len(pivots) // wanted)][:wanted] if len(pivots) else np.array([rows.first()["v"]])

    def keyed(v):
        far = _distances(v, pivots)
        near = far.argmin(1)
        return {"pivot": near.astype(np.int32), "far": far[np.arange(len(v)), near], "length": np.sqrt((v * v).sum(1))}

    keys = saved(in_cells(rows, keyed, "pivot int, far double, length double"), "exact-search")
    spread = keys.groupBy("pivot").agg(F.min("far").alias("low"), F.max("far").alias("high"))
    ring = F.least(F.lit(RINGS - 1), F.floor(F.lit(RINGS) * (F.col("far") - F.col("low")) / (F.col("high") - F.col("low") + 1e-9))).cast("int")
    cells = keys.join(F.broadcast(spread), "pivot").withColumn("cell", F.col("pivot") * RINGS + ring)
    # One row per ring: RINGS for each pivot, whose number grows with the cube root of the table.
    found = cells.groupBy("cell").agg(F.first("pivot"), F.min("far"), F.max("far"), F.max("length"), F.count("*").alias("rows")).orderBy("cell").collect()
    names, rings = np.array([r[0] for r in found]), np.array([list(r)[1:5] for r in found], float)
    held = np.array([r["rows"] for r in found])

    def first_rings(v):
        order = np.argsort(-upper_bounds(v, pivots, rings), 1, kind="stable")
        before = np.cumsum(held[order], 1) - held[order]
        return {"cells": [names[o[b <= k]].astype(np.int32) for o, b in zip(order, before)]}

    stored = cells.select(F.col("id").alias("vec_id"), "v", "cell")
    opened = saved(in_cells(asked, first_rings, "cells array<int>"), "exact-search")
    near = saved(best_in_blocks(opened.select(F.col("id").alias("query_id"), F.col("v").alias("q"), F.explode("cells").alias("cell")), stored, k), "exact-search")
    floors = ranked(near, k).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("floor"))

    def other_rings(batches):
        for batch in slices(batches):
            could = upper_bounds(matrix(batch.column("q")), pivots, rings) >= batch.column("floor").to_numpy()[:, None]
            done = batch.column("cells").to_pylist()
            left = [np.setdiff1d(names[c], d).astype(np.int32) for c, d in zip(could, done)]
            yield pa.RecordBatch.from_arrays([batch.column("query_id"), batch.column("q"), pa.array(left, pa.list_(pa.int32()))], names=["query_id", "q", "cells"])

    more = opened.join(floors, "id", "left").select(F.col("id").alias("query_id"), F.col("v").alias("q"), "cells", F.coalesce("floor", F.lit(float("-inf"))).alias("floor"))
    rest = saved(more.mapInArrow(other_rings, "query_id long, q array<double>, cells array<int>"), "exact-search")
    return near.unionByName(best_in_blocks(rest.select("query_id", "q", F.explode("cells").alias("cell")), stored, k))
