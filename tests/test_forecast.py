"""Season backtest, team outlook and reason codes on small tables made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from pitchframe.models.boosting import BoostedModel, BoostSpec
from pitchframe.plans.modeling import MATCH_CLASSES
from pitchframe.plans.reasons import reason_codes_job
from pitchframe.schemas import MATCH_FEATURES, PINNACLE
from pitchframe.sources.tables import read_table

TINY = BoostSpec(max_depth=2, step_size=0.3, rounds=2)


def training_rows(seed_of_last):
    draw, rows = random.Random(1), []
    for year in (2019, 2020, 2021):
        if year == 2021:
            draw = random.Random(seed_of_last)
        for i in range(60):
            features = [float(draw.randint(0, 9)) if draw.random() < 0.9 else None for _ in MATCH_FEATURES[:-3]]
            prices = [None if i == 0 else 0.0 if i == 1 else draw.uniform(1.5, 5) for _ in PINNACLE]
            rows.append((dt.datetime(year, 3, 1 + i % 28), draw.choice(MATCH_CLASSES), *features, *prices))
    return rows


def test_reasons_add_up_to_the_margin_and_name_the_strongest_features(spark, small):
    schema = "event_timestamp timestamp, result_letter string, " + ", ".join(f"{c} double" for c in MATCH_FEATURES)
    model = BoostedModel.fit(spark.createDataFrame(training_rows(2), schema), MATCH_FEATURES, "result_letter", MATCH_CLASSES, TINY)
    found = reason_codes_job(read_table(spark, small, "score_requests"), read_table(spark, small, "online_store_rows"), model)
    by_request = {}
    for r in found.collect():
        by_request.setdefault(r.request_id, []).append(r)
    wide = found.groupBy("request_id", "prediction").pivot("feature", MATCH_FEATURES).agg(F.first("feature_value"))
    margins = {r.request_id: r[f"margin_{r.prediction}"] for r in model.margins(wide).collect()}
    assert by_request and set(by_request) == set(margins)
    for request, parts in by_request.items():
        parts.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in parts] == list(range(1, 16))
        assert parts == sorted(parts, key=lambda r: (-abs(r.shap), r.feature))
        assert parts[0].base_value + sum(r.shap for r in parts) == pytest.approx(margins[request], abs=1e-6)
        for r in parts:
            word = "supported_by_" if r.shap > 0 else "weakened_by_"
            assert r.reason_code == (word + r.feature if r["rank"] <= 3 and r.shap else None)


def test_requests_read_by_one_task_are_explained_by_many(spark, small):
    schema = "event_timestamp timestamp, result_letter string, " + ", ".join(f"{c} double" for c in MATCH_FEATURES)
    model = BoostedModel.fit(spark.createDataFrame(training_rows(2), schema), MATCH_FEATURES, "result_letter", MATCH_CLASSES, TINY)
    found = reason_codes_job(read_table(spark, small, "score_requests").coalesce(1), read_table(spark, small, "online_store_rows"), model)
    above, below = found._jdf.queryExecution().optimizedPlan().toString().split("MapInPandas", 1)
    assert "RepartitionByExpression" in below
