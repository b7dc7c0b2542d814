"""Reasons for served match predictions, kept in a prediction store."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchframe.functions.columns import argmax_label
from pitchframe.models.softmax import SoftmaxModel, matrix_of
from pitchframe.models.trees import build_forest, forest_shap
from pitchframe.plans import serving as SV
from pitchframe.plans.modeling import match_model
from pitchframe.sources.tables import read_table, ship_package, stored_table

#: Raise this when a tag's wording changes; stored reasons keep the version they were written with.
REASON_VERSION = 1
TOP_REASONS = 3


def reason_tag(feature: Column, shap: Column) -> Column:
    """Readable tag of a contribution, such as ``supported_by_home_wins``; it depends on its sign only."""
    return F.concat(F.when(shap > 0, "supported_by_").when(shap < 0, "weakened_by_"), feature)


def reason_codes_job(requests: DataFrame, online: DataFrame, model: SoftmaxModel) -> DataFrame:
    """What each feature adds to the margin of the predicted class, for every request that can be scored.

    ``base_value`` plus a request's contributions is that margin.  Features
    are ranked by absolute contribution, ties by name; the first three have a
    reason code unless they add nothing.
    """
    features, forest = model.features, build_forest(model.nodes)
    known = SV.matchup_features_job(SV.validate_requests_job(requests), online).where(F.size("missing") == 0)
    # Explaining takes far longer than reading: even requests that are read by one task are dealt out to all cores.
    dealt = known.repartition(requests.sparkSession.sparkContext.defaultParallelism * 4, "request_id")
    scored = model.predict_proba(dealt).select("request_id", argmax_label("p_h", "p_d", "p_a").alias("prediction"), *[F.col(c).cast("double").alias(c) for c in features])

    def explain(batches):
        for batch in batches:
            for name, part in batch.groupby("prediction"):
                values = part[features].to_numpy(float)
                shap, base = forest_shap(forest[name], matrix_of(values))
                yield pd.DataFrame({
                    "request_id": np.repeat(part["request_id"].to_numpy(), len(features)), "prediction": name,
                    "feature": np.tile(np.array(features, dtype=object), len(part)),
                    "feature_value": values.ravel(), "shap": shap.ravel(), "base_value": base})

    ship_package(requests.sparkSession)
    parts = scored.mapInPandas(explain, "request_id long, prediction string, feature string, feature_value double, shap double, base_value double")
    rank = F.row_number().over(Window.partitionBy("request_id").orderBy(F.abs("shap").desc(), "feature"))
    return parts.withColumn("rank", rank.cast("int")).select(
        "request_id", "prediction", "feature", "feature_value", "shap", "rank",
        F.when(F.col("rank") <= TOP_REASONS, reason_tag(F.col("feature"), F.col("shap"))).alias("reason_code"),
        "base_value", F.lit(REASON_VERSION).alias("reason_version"))


def reason_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Store features, predictions, contributions and reasons of all served match predictions; returns the stored rows."""
    found = reason_codes_job(read_table(spark, folder, "score_requests"), read_table(spark, folder, "online_store_rows"), match_model(spark, folder))
    return stored_table(found, "reason_codes", "predictions").drop("base_value", "reason_version")
