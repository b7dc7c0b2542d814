"""Approximate nearest neighbours through learned partitions."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.storage import saved
from pitchframe.llm.vectors import best_in_blocks, by_length, cells_for, in_cells, ranked, sampled, usable


def neighbour_graph(v: np.ndarray, k: int) -> np.ndarray:
    """Row numbers of the ``k`` largest inner products of each row with the others."""
    k = min(k, len(v) - 1)
    parts = []
    for at in range(0, len(v), 128):
        score = v[at : at + 128] @ v.T
        score[np.arange(len(score)), np.arange(at, at + len(score))] = -np.inf
        parts.append(np.argpartition(-score, k - 1, 1)[:, :k])
    return np.concatenate(parts)


def balanced_parts(v: np.ndarray, graph: np.ndarray, depth: int, seed: int = 3) -> np.ndarray:
    """Cut a neighbour graph into 2 ** depth parts of equal size with few edges between them.

    Each cut starts from a random direction, lets every node take the mean of
    its neighbours in the same part a few times, which brings linked nodes
    together, and splits at the median.
    """
    part, draw = np.zeros(len(v), np.int64), np.random.default_rng(seed)
    for _ in range(depth):
        value = v @ draw.normal(size=v.shape[1])
        same = part[graph] == part[:, None]
        for _ in range(20):
            value = 0.5 * value + 0.5 * np.where(same, value[graph], value[:, None]).mean(1)
            mean = np.bincount(part, value) / np.maximum(np.bincount(part), 1)
            value -= mean[part]
            value /= np.abs(value).max() + 1e-30
        order = np.lexsort((value, part))
        starts = np.searchsorted(part[order], part[order])
        upper = np.arange(len(v)) - starts >= (np.bincount(part)[part[order]] + 1) // 2
        part[order] = 2 * part[order] + upper
    return part


@dataclass(frozen=True)
class Router:
    """A network with one hidden layer from a vector to shares over partitions."""

    inner: np.ndarray
    outer: np.ndarray

    def shares(self, v: np.ndarray) -> np.ndarray:
        unit = v / np.linalg.norm(v, axis=1, keepdims=True)
        hidden = np.maximum(np.c_[unit, np.ones(len(v))] @ self.inner, 0)
        out = np.c_[hidden, np.ones(len(v))] @ self.outer
        out = np.exp(out - out.max(1, keepdims=True))
        return out / out.sum(1, keepdims=True)


def train_router(v: np.ndarray, shares: np.ndarray, width: int = 128, steps: int = 600, seed: int = 4) -> Router:
    """Fit a router to the wanted shares of each vector by Adam on the cross-entropy."""
    draw = np.random.default_rng(seed)
    x = np.c_[v / np.linalg.norm(v, axis=1, keepdims=True), np.ones(len(v))]
    weights = [draw.normal(size=(x.shape[1], width)) * 1.4 / np.sqrt(2), draw.normal(size=(width + 1, shares.shape[1])) * 0.01]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        rows = draw.integers(0, len(x), 256)
        hidden = np.maximum(x[rows] @ weights[0], 0)
        wide = np.c_[hidden, np.ones(len(rows))]
        out = wide @ weights[1]
        out = np.exp(out - out.max(1, keepdims=True))
        off = (out / out.sum(1, keepdims=True) - shares[rows]) / len(rows)
        slopes = [x[rows].T @ ((off @ weights[1][:-1].T) * (hidden > 0)), wide.T @ off]
        for k, slope in enumerate(slopes):
            slope = slope + 1e-4 * weights[k]
            first[k] += 0.1 * (slope - first[k])
            second[k] += 0.01 * (slope**2 - second[k])
            weights[k] -= 0.01 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return Router(*weights)


@dataclass(frozen=True)
class PartitionIndex:
    """Which partition holds a vector, and which ones hold a query's neighbours."""

    place: Router
    route: Router
    mass: float

    def visits(self, q: np.ndarray) -> np.ndarray:
        """True for the most probable partitions that together reach the mass."""
        shares = self.route.shares(q)
        order = np.argsort(-shares, 1)
        before = np.cumsum(np.take_along_axis(shares, order, 1), 1) - np.take_along_axis(shares, order, 1)
        chosen = np.zeros(shares.shape, bool)
        np.put_along_axis(chosen, order, before < self.mass, 1)
        return chosen


def learn_partitions(v: np.ndarray, depth: int, k: int = 20, recall: float = 0.97) -> PartitionIndex:
    """Learn 2 ** depth partitions from a sample of vectors.

    A first network learns the balanced partition of the neighbour graph and
    places all vectors.  A second one, fitted on one half of the sample,
    learns where neighbours were placed; on the other half the probability
    mass to visit is raised until the wanted recall is reached.
    """
    graph = neighbour_graph(v, k)
    parts = 2**depth
    place = train_router(v, np.eye(parts)[balanced_parts(v, graph, depth)])
    held = place.shares(v).argmax(1)
    shares = np.stack([np.bincount(held[row], minlength=parts) for row in graph]) / graph.shape[1]
    half = np.arange(len(v)) % 2 == 0
    route = train_router(v[half], shares[half])
    for mass in (0.5, 0.6, 0.7, 0.8, 0.85, 0.9, 0.93, 0.95, 0.97, 0.98, 0.99, 0.995, 0.999):
        index = PartitionIndex(place, route, mass)
        if (shares[~half] * index.visits(v[~half])).sum(1).mean() >= recall:
            return index
    return PartitionIndex(place, route, 1.1)


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20, sample: int = 8000,
) -> DataFrame:
    """About the ``k`` largest inner products of each query with all other vectors.

    Returns (query_id, rank, vec_id, score), best first, ties to the smaller
    id.  The number of partitions grows with the table (see ``cells_for``);
    they are learned from about ``sample`` vectors, or 32 for each partition
    if that is more.  Every vector is indexed, and the partitions a query
    visits are searched whole.  Vectors that cannot be
    compared (see ``usable``) take no part, and only vectors of one length are
    compared with each other; fewer than ``k`` others give fewer rows, and an
    empty table gives none.
    """
    rows = usable(vectors, id_col, vector_col, nonzero=True)

    def search(rows: DataFrame, count: int, length: int) -> DataFrame:
        parts = cells_for(count)
        # A table of one partition has nothing to learn.
        index = learn_partitions(sampled(rows, max(sample, 32 * parts), count), parts.bit_length() - 1) if parts > 1 else None

        def placed(v):
            return {"cell": (index.place.shares(v).argmax(1) if index else np.zeros(len(v))).astype(np.int32)}

        def visited(v):
            chosen = index.visits(v) if index else np.ones((len(v), 1), bool)
            return {"cells": [np.nonzero(row)[0].astype(np.int32) for row in chosen]}

        cells = saved(in_cells(rows, placed, "cell int"), "nearest").withColumnRenamed("id", "vec_id")
        asked = rows.withColumnRenamed("id", id_col).where(is_query).withColumnRenamed(id_col, "id")
        queries = in_cells(asked, visited, "cells array<int>").select(F.col("id").alias("query_id"), F.col("v").alias("q"), F.explode("cells").alias("cell"))
        return best_in_blocks(saved(queries, "nearest"), cells, k)

    found = by_length(rows, search)
    return ranked(rows.select(F.col("id").alias("query_id"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score")) if found is None else found, k)
