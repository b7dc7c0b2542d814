"""Probabilities, evaluation tables, splits and summaries."""

import math

import numpy as np

from pitchframe.functions.columns import argmax_label, favourite_label, implied_probabilities
from pitchframe.operators.quantiles import approx_quantiles, exact_summary
from pitchframe.plans import features as FE
from pitchframe.plans import reports as RE


def test_implied_probabilities_and_labels(spark):
    df = spark.createDataFrame([(1.5, 4.0, 6.0), (1.5, None, 6.0), (0.0, 2.0, 2.0), (2.0, 2.0, 3.0)], "h double, d double, a double")
    rows = df.select(*[c.alias(n) for n, c in zip("xyz", implied_probabilities("h", "d", "a"))],
                     favourite_label("h", "d", "a").alias("fav")).collect()
    assert math.isclose(rows[0].x, 8 / 13) and math.isclose(rows[0].y, 3 / 13) and math.isclose(rows[0].z, 2 / 13)
    assert rows[1].x is None and rows[2].x is None
    assert rows[3].fav == "H"
    p = spark.createDataFrame([(0.4, 0.4, 0.2), (0.2, 0.4, 0.4), (0.3, 0.3, 0.4)], "a double, b double, c double")
    assert [r[0] for r in p.select(argmax_label("a", "b", "c")).collect()] == ["H", "D", "A"]


def test_evaluation_tables(spark):
    rows = [("H", "H")] * 5 + [("H", "D")] * 2 + [("D", "D")] * 3 + [("A", "H")] * 2
    pred = spark.createDataFrame(rows, "label string, prediction string")
    acc = RE.accuracy_job(pred).collect()[0]
    assert acc.n == 12 and math.isclose(acc.accuracy, 8 / 12)
    cm = {(r.label, r.prediction): r.n for r in RE.confusion_matrix_job(pred).collect()}
    assert len(cm) == 9 and cm[("A", "A")] == 0 and cm[("H", "D")] == 2
    rep = {r.class_name: r for r in RE.classification_report_job(pred).collect()}
    assert math.isclose(rep["H"].precision, 5 / 7) and math.isclose(rep["H"].recall, 5 / 7)
    assert rep["A"].precision == 0.0 and rep["A"].f1 == 0.0 and rep["A"].support == 2
    assert rep["macro avg"].support == 12
    assert math.isclose(rep["weighted avg"].recall, (5 / 7 * 7 + 1.0 * 3 + 0) / 12)


def test_time_split_and_majority(spark):
    df = spark.range(20).selectExpr("id as row_index", "CASE WHEN id < 9 THEN 'D' WHEN id < 15 THEN 'A' ELSE 'H' END as label")
    split = {r.row_index: r.split for r in FE.with_time_split(df, 0.75).collect()}
    assert [i for i in range(20) if split[i] == "train"] == list(range(15))
    tie = spark.range(10).selectExpr("id as row_index", "CASE WHEN id % 2 = 0 THEN 'H' ELSE 'D' END as label")
    m = RE.majority_baseline_job(tie).collect()[0]
    assert m.majority_label == "D" and m.n_test == 2


def test_random_split_is_exact_and_stable(spark):
    teams = spark.range(37).selectExpr("concat('team_', id) as team_name")
    a = {r.team_name: r.split for r in RE.random_split_job(teams).collect()}
    b = {r.team_name: r.split for r in RE.random_split_job(teams.repartition(5)).collect()}
    assert a == b and sum(v == "test" for v in a.values()) == math.ceil(0.2 * 37)


def test_exact_and_approx_quantiles(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.normal(size=501), 1)
    df = spark.createDataFrame([("f", float(v)) for v in vals], "feature string, value double")
    s = exact_summary(df, "feature", "value", [0.25, 0.5, 0.75]).collect()[0]
    for q, got in zip((0.25, 0.5, 0.75), (s.q0, s.q1, s.q2)):
        assert math.isclose(got, float(np.quantile(vals, q)), abs_tol=1e-12)
    assert math.isclose(s.std, float(np.std(vals, ddof=1)))
    a = approx_quantiles(df, "feature", "value", [0.25, 0.5, 0.75]).collect()[0]
    n = len(vals)
    for q, v in zip((0.25, 0.5, 0.75), (a.q0, a.q1, a.q2)):
        assert (vals < v).sum() <= q * n + 0.01 * n and (vals <= v).sum() >= q * n - 0.01 * n


def test_odds_baseline_skips_unpriced(spark, small):
    row = RE.odds_baseline_logloss(spark, small).collect()[0]
    assert row.n_matches > 0 and 0 < row.logloss < math.log(3) * 2
