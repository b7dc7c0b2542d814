"""Vector searches against brute force, on small vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchframe.llm.exact_search import exact_top
from pitchframe.llm.nearest import nearest_neighbours


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 16))
    made = centres[draw.integers(0, 12, 1500)] + 0.3 * draw.normal(size=(1500, 16))
    made[100:140] = made[100]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(made)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] + [1.0] * 15), (2060, [None] + [1.0] * 15), (None, [1.0] * 16)]
    return made, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def test_exact_search_equals_brute_force(vectors):
    made, table = vectors
    found = {}
    for r in exact_top(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.vstack([np.floor(1024 * made), np.zeros((1, 16))])
    ids = np.append(np.arange(len(made)), 2020)
    for q in range(0, 1500, 100):
        score = whole @ whole[q]
        score[q] = -np.inf
        best = np.lexsort((ids, -score))[:10]
        assert found[q] == [(ids[i], int(score[i])) for i in best]


def test_nearest_neighbours_recall(vectors):
    made, table = vectors
    rows = nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    hits = 0
    for q in range(0, 1500, 20):
        score = made @ made[q]
        score[q] = -np.inf
        hits += len({i for _, i in found[q]} & set(np.lexsort((np.arange(1500), -score))[:20]))
        assert len(found[q]) == 20 and found[q] == sorted(found[q], key=lambda x: (-x[0], x[1]))
    assert hits >= 0.9 * 20 * 75 and set(found) == set(range(0, 1500, 20))


def test_few_and_no_vectors(vectors):
    _, table = vectors
    for search in (exact_top, nearest_neighbours):
        assert search(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0
        assert search(table.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2


def test_vectors_of_each_length_are_searched_apart_and_ties_go_to_small_ids(spark):
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(300)] + [(i, [float(i), 1.0]) for i in range(300, 340)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for search, k in ((exact_top, 10), (nearest_neighbours, 20)):
        found = {}
        for r in search(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
            found.setdefault(r.query_id, []).append(r.vec_id)
        assert set(found) == set(range(0, 340, 20))
        assert found[0] == list(range(1, k + 1)) and found[280] == list(range(k))
        assert found[320] == [i for i in range(339, 299, -1) if i != 320][:k]


def test_searches_of_an_empty_table_and_of_a_single_vector_are_empty(spark):
    for rows in ([], [(0, [1.0, 2.0])]):
        table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        assert exact_top(table, F.col("vec_id") == 0).count() == nearest_neighbours(table, F.col("vec_id") == 0).count() == 0
