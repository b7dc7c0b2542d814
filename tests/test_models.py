"""Boosted-tree wrappers, tree tables and TreeSHAP against brute-force Shapley values."""

import itertools
import math
import tempfile

import numpy as np
import pytest

from pitchframe.models.boosting import BoostedModel, BoostSpec
from pitchframe.models.registry import model_path, stored_or_train
from pitchframe.models.softmax import Block, Growing, matrix_of, staged_probabilities
from pitchframe.models.trees import Tree, build_forest, forest_shap, staged_margins, tree_shap
from pitchframe.plans import features as FE
from pitchframe.plans.events import _events, matches_job
from pitchframe.plans.modeling import MATCH_CLASSES, _feature_matrix
from pitchframe.schemas import MATCH_FEATURES
from pyspark.sql import functions as F

TINY = BoostSpec(max_depth=3, step_size=0.3, rounds=4)


def _cond_expectation(t: Tree, x, subset):
    def go(j):
        if t.feature[j] < 0:
            return t.value[j]
        a, b = t.left[j], t.right[j]
        if t.feature[j] in subset:
            return go(a if x[t.feature[j]] <= t.threshold[j] else b)
        return (t.cover[a] * go(a) + t.cover[b] * go(b)) / t.cover[j]
    return go(0)


def test_tree_shap_equals_brute_force():
    # a made-up tree of depth 3 over 3 features, one feature used twice
    t = Tree(1.0,
             feature=np.array([0, 1, -1, -1, 0, -1, -1]), threshold=np.array([0.5, 0.3, 0, 0, 0.8, 0, 0]),
             left=np.array([1, 2, -1, -1, 5, -1, -1]), right=np.array([4, 3, -1, -1, 6, -1, -1]),
             value=np.array([0, 0, 1.0, -2.0, 0, 3.0, 0.5]), cover=np.array([100, 60, 20, 40, 40, 30, 10.0]))
    X = np.array([[0.2, 0.1, 9.0], [0.9, 0.9, 0.0], [0.6, 0.2, 1.0]])
    phi = tree_shap(t, X, 3)
    m = 3
    for r, x in enumerate(X):
        for i in range(m):
            others = [k for k in range(m) if k != i]
            val = 0.0
            for size in range(m):
                for S in itertools.combinations(others, size):
                    w = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                    val += w * (_cond_expectation(t, x, set(S) | {i}) - _cond_expectation(t, x, set(S)))
            assert math.isclose(phi[r, i], val, abs_tol=1e-9)
    assert phi[:, 2].tolist() == [0.0, 0.0, 0.0]


@pytest.fixture(scope="module")
def tiny_model(spark, small):
    rows = FE.with_time_split(FE.training_set_job(matches_job(_events(spark, small)),
                                                  spark.read.parquet(f"{small}/feature_push_log.parquet")))
    letter = F.element_at(F.array(*[F.lit(c) for c in MATCH_CLASSES]), F.col("label") + 1)
    rows = rows.withColumn("result_letter", letter).persist()
    model = BoostedModel.fit(rows.where("split = 'train'"), MATCH_FEATURES, "result_letter", MATCH_CLASSES, TINY)
    path = tempfile.mkdtemp(prefix="model-")
    model.save(path, spark)
    return rows, model, path


def test_probabilities_roundtrip_and_margins(spark, tiny_model):
    rows, model, path = tiny_model
    p = model.predict_proba(rows).select("p_h", "p_d", "p_a").toPandas()
    assert np.allclose(p.sum(axis=1), 1.0, atol=1e-9) and ((p >= 0) & (p <= 1)).all().all()
    again = BoostedModel.load(spark, path).predict_proba(rows).select("p_h", "p_d", "p_a").toPandas()
    assert np.allclose(p.to_numpy(), again.to_numpy(), atol=1e-12)
    forest = build_forest([r.asDict() for r in model.node_table(spark, path).collect()])
    sample = model.margins(rows.limit(40)).toPandas()
    X = _feature_matrix(sample, MATCH_FEATURES)
    for c in MATCH_CLASSES:
        staged = staged_margins(forest[c], X)
        assert staged.shape[1] == TINY.rounds
        assert np.allclose(staged[:, -1], sample[f"margin_{c}"].to_numpy(), atol=1e-9)
        phi, base = forest_shap(forest[c], X)
        assert np.allclose(base + phi.sum(axis=1), sample[f"margin_{c}"].to_numpy(), atol=1e-6)


def test_binary_model_scores(spark):
    df = spark.createDataFrame([(float(i), float(i % 7), int(i > 20)) for i in range(40)], "a double, b double, y int")
    m = BoostedModel.fit(df, ["a", "b"], "y", None, TINY)
    s = m.predict_proba(df).select("score").toPandas()["score"]
    assert ((s >= 0) & (s <= 1)).all()


def test_refit_on_reordered_rows_gives_the_same_model(spark):
    spec = BoostSpec(max_depth=3, step_size=0.3, rounds=4, subsample=0.6)
    values = [(float(i * 37 % 101), float(i % 7), "HDA"[(i * i + i // 9) % 3]) for i in range(300)]
    probe = spark.createDataFrame(values[:60], "a double, b double, y string").coalesce(1)
    found = []
    for rows in (values, values[::-1], values[150:] + values[:150]):
        model = BoostedModel.fit(spark.createDataFrame(rows, "a double, b double, y string"), ["a", "b"], "y", ["H", "D", "A"], spec)
        found.append([tuple(r) for r in model.predict_proba(probe).select("p_h", "p_d", "p_a").collect()])
    assert found[0] == found[1] == found[2]


def test_new_data_gets_a_new_model(spark, tmp_path):
    table = str(tmp_path / "scores.parquet")

    def model(rows):
        df = spark.createDataFrame(rows, "a double, y int")
        path = model_path(spark, "test", str(tmp_path), ("scores",), TINY)
        return stored_or_train(spark, path, lambda: BoostedModel.fit(df, ["a"], "y", None, TINY)).path

    rows = [(float(i), int(i > 20)) for i in range(40)]
    spark.createDataFrame(rows, "a double, y int").write.parquet(table)
    first = model(rows)
    assert model(rows) == first
    spark.createDataFrame(rows, "a double, y int").write.mode("append").parquet(table)
    assert model(rows + rows) != first


def test_training_loss_never_rises_and_missing_values_split_apart(spark):
    # Made-up rows: the class follows from whether a value is missing, and from its sign.
    draw = np.random.default_rng(3)
    rows = [(None if i % 3 == 0 else float(draw.normal()), float(draw.normal())) for i in range(600)]
    labelled = [(a, b, "D" if a is None else "HA"[int((a > 0) != (draw.random() < 0.1))]) for a, b in rows]
    df = spark.createDataFrame(labelled, "a double, b double, y string")
    for spec in (BoostSpec(3, 0.3, 25), BoostSpec(3, 1.0, 25, subsample=0.3, feature_subset="0.5")):
        model = BoostedModel.fit(df, ["a", "b"], "y", ["H", "D", "A"], spec)
        x = matrix_of(np.array([(np.nan if a is None else a, b) for a, b, _ in labelled]))
        p = staged_probabilities(build_forest(model.nodes), model.classes, x)
        y = np.array(["HDA".index(c) for *_, c in labelled])
        loss = -np.log(p[np.arange(len(y)), :, y]).mean(0)
        assert loss.shape == (25,) and np.diff(loss).max() <= 1e-9 and loss[-1] < 0.5
        predicted = model.predict_proba(df.where("a is null")).selectExpr("min(p_d)").first()[0]
        assert predicted > 0.8


def test_sums_of_a_block_count_every_row_once():
    draw = np.random.default_rng(5)
    x, y = draw.integers(0, 6, (3, 500)).astype(np.uint8), draw.integers(0, 2, 500).astype(np.uint8)
    block = Block(x, y, np.arange(500, dtype=np.uint64), np.zeros((2, 500))).after([], 0, 0.7)
    tree = Growing(0.1)
    tree.split(0, 2, 3, 1.0, ((0.0, 1.0, 1.0), (0.0, 1.0, 1.0)))
    g, h, n = block.sums([tree, tree], [[2], []], 6)[0]
    rows = block.used & (x[2] > 3)
    for feature in range(3):
        for value in range(6):
            here = rows & (x[feature] == value)
            assert (g[0, feature, value], h[0, feature, value], n[0, feature, value]) == (block.g[0][here].sum(), block.h[0][here].sum(), here.sum())


def test_only_the_drawn_features_of_a_block_are_counted():
    draw = np.random.default_rng(6)
    x, y = draw.integers(0, 6, (4, 300)).astype(np.uint8), draw.integers(0, 2, 300).astype(np.uint8)
    block = Block(x, y, np.arange(300, dtype=np.uint64), np.zeros((2, 300))).after([], 0, 0.7)
    split = Growing(0.1)
    split.split(0, 0, 2, 1.0, ((0.0, 1.0, 1.0), (0.0, 1.0, 1.0)))
    for trees, leaves in (([Growing(0.1)] * 2, [[0], [0]]), ([split] * 2, [[1], [1, 2]])):
        for some, every in zip(block.sums(trees, leaves, 6, [1, 2, 3]), block.sums(trees, leaves, 6)):
            assert some.shape[2] == 3 and (some == every[:, :, 1:]).all() and some[2].sum() > 0
