"""Training, scoring, evaluation and explanation jobs of the boosted-tree models."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchframe.functions.columns import argmax_label, mean_logloss_term, probability_map
from pitchframe.models.boosting import FORM_SPEC, HIGH_PERFORMER_SPEC, MATCH_RESULT_SPEC, BoostedModel
from pitchframe.models.registry import model_path, stored_or_train, train_and_store
from pitchframe.models.softmax import matrix_of, staged_probabilities
from pitchframe.models.trees import build_forest, forest_shap
from pitchframe.operators.ordered import global_index
from pitchframe.plans import features as FE
from pitchframe.plans import history as HI
from pitchframe.plans import reports as RE
from pitchframe.plans import serving as SV
from pitchframe.plans.events import POS, _priced_matches
from pitchframe.schemas import COUNTERS, FORM_FEATURES, MATCH_FEATURES
from pitchframe.sources.tables import read_table, run_folder, ship_package, stored_table

MATCH_CLASSES = ["H", "D", "A"]          # fixed encoding H=0, D=1, A=2
FORM_CLASSES = ["A", "D", "H"]           # alphabetical encoding A=0, D=1, H=2


# ------------------------------------------------------------ high performer

def high_performer_rows(history: DataFrame) -> DataFrame:
    active = FE.active_teams_job(history)
    labels = FE.high_performer_label_job(active).where(F.col("label").isNotNull())
    split = RE.random_split_job(active)
    return active.join(labels, "team_name").join(split, "team_name")


def fit_high_performer(rows: DataFrame) -> BoostedModel:
    return BoostedModel.fit(rows.where(F.col("split") == "train"), COUNTERS, "label", None, HIGH_PERFORMER_SPEC)


def high_performer_model(spark: SparkSession, folder: str, refit: bool = False) -> BoostedModel:
    path = model_path(spark, "high_performer", folder, ("feature_push_log",), HIGH_PERFORMER_SPEC)
    rows = high_performer_rows(read_table(spark, folder, "feature_push_log"))
    fn = train_and_store if refit else stored_or_train
    return fn(spark, path, lambda: fit_high_performer(rows))


def label_counts(rows: DataFrame) -> DataFrame:
    """Row and positive counts per split of the high-performer rows."""
    return rows.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"), F.sum(F.col("label").cast("long")).alias("n_positive"))


def high_performer_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many teams the high-performer model learns from and is tested on, and how many of them are positive."""
    return label_counts(high_performer_rows(read_table(spark, folder, "feature_push_log")))


def train_high_performer(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the high-performer classifier; one row per team with split, label and score."""
    rows = high_performer_rows(read_table(spark, folder, "feature_push_log"))
    model = high_performer_model(spark, folder, refit=True)
    return model.predict_proba(rows).select("team_name", "split", "label", "score")


def score_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Score single-team requests; unknown teams get a cold-start score of 0."""
    model = high_performer_model(spark, folder)
    looked = SV.online_lookup_job(read_table(spark, folder, "score_requests"), read_table(spark, folder, "online_store_rows"))
    scored = model.predict_proba(looked.where(F.col("found")))
    cold = looked.where(~F.col("found")).withColumn("score", F.lit(0.0))
    both = scored.unionByName(cold)
    return both.select("request_id", "team_name", F.col("score").cast("double"), (~F.col("found")).alias("cold_start"))


# ------------------------------------------------------------ match result

def match_rows(spark: SparkSession, folder: str, matches: DataFrame | None = None) -> DataFrame:
    ts = FE.training_set(spark, folder, matches)
    letter = F.element_at(F.array(*[F.lit(c) for c in MATCH_CLASSES]), F.col("label") + 1)
    return FE.with_time_split(ts).withColumn("result_letter", letter)


def match_model(
    spark: SparkSession, folder: str, refit: bool = False, rows: DataFrame | None = None, matches: DataFrame | None = None,
) -> BoostedModel:
    """The match-result model of a folder; ``rows`` are its ``match_rows``, ``matches`` its priced matches, if they are at hand."""
    path = model_path(spark, "match_result", folder, ("match_log", "feature_push_log"), MATCH_RESULT_SPEC)
    fn = train_and_store if refit else stored_or_train

    def fit():
        known = match_rows(spark, folder, matches) if rows is None else rows
        return BoostedModel.fit(known.where(F.col("split") == "train"), MATCH_FEATURES, "result_letter",
                                MATCH_CLASSES, MATCH_RESULT_SPEC)

    return fn(spark, path, fit)


def _class_logloss(df: DataFrame, label_col: str, classes: list[str]) -> DataFrame:
    p = F.element_at(F.array(*[F.col(f"p_{c.lower()}") for c in classes]), F.col(label_col) + 1)
    return df.withColumn("_loss", mean_logloss_term(p))


def train_match_result(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the three-class match model on the time split; probabilities per row."""
    return _fitted_match_rows(spark, folder)


def _fitted_match_rows(spark: SparkSession, folder: str, matches: DataFrame | None = None) -> DataFrame:
    rows = match_rows(spark, folder, matches)
    pred = match_model(spark, folder, refit=True, rows=rows).predict_proba(rows)
    return pred.select(*POS, "split", "label", "p_h", "p_d", "p_a")


def match_result_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bookmaker baseline beside the model's train and test log-loss."""
    matches = _priced_matches(spark, folder)
    pred = _fitted_match_rows(spark, folder, matches)
    model_loss = _class_logloss(pred, "label", MATCH_CLASSES).groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_loss").alias("logloss")
    )
    base = RE.odds_baseline_job(matches).select(
        F.lit("odds_baseline").alias("split"), F.col("n_matches").alias("n"), "logloss"
    )
    return model_loss.unionByName(base)


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Save the match model with its metadata, reload it in a new session, compare."""
    rows = match_rows(spark, folder)
    model = match_model(spark, folder, rows=rows)
    before = model.predict_proba(rows).select(*POS, *[F.col(f"p_{c}").alias(f"p_{c}_before") for c in ("h", "d", "a")])
    path = run_folder(spark, "model_roundtrip")
    model.save(path, spark)
    other = spark.newSession()
    loaded = BoostedModel.load(other, path)
    if loaded.features != MATCH_FEATURES or loaded.spec.rounds != MATCH_RESULT_SPEC.rounds:
        raise ValueError("reloaded model metadata differs")
    after = loaded.predict_proba(rows).select(*POS, *[F.col(f"p_{c}").alias(f"p_{c}_after") for c in ("h", "d", "a")])
    return before.join(after, POS).select(
        *POS, "p_h_before", "p_d_before", "p_a_before", "p_h_after", "p_d_after", "p_a_after"
    )


def _forest(spark: SparkSession, model: BoostedModel):
    nodes = model.node_table(spark, model.path).collect()  # model structure: rounds x nodes, not data
    return build_forest([r.asDict() for r in nodes])


def tree_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Every node of every tree of the match model."""
    return _named_nodes(spark, match_model(spark, folder))


def _named_nodes(spark: SparkSession, model: BoostedModel) -> DataFrame:
    names = F.array(*[F.lit(c) for c in model.features])
    return model.node_table(spark, model.path).withColumn(
        "feature", F.when(F.col("feature_index").isNotNull(), F.element_at(names, F.col("feature_index") + 1)))


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Split count, mean gain and mean cover per model feature, ranked by gain."""
    return importance_job(spark, match_model(spark, folder))


def importance_job(spark: SparkSession, model: BoostedModel) -> DataFrame:
    dump = _named_nodes(spark, model).where(~F.col("is_leaf"))
    per = dump.groupBy("feature").agg(
        F.count(F.lit(1)).alias("weight"), F.avg("gain").alias("gain"), F.avg("cover").alias("cover")
    )
    names = spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in model.features])).alias("feature"))
    j = names.join(per, "feature", "left").select(
        "feature",
        F.coalesce(F.col("weight"), F.lit(0)).cast("long").alias("weight"),
        F.coalesce(F.col("gain"), F.lit(0.0)).alias("gain"),
        F.coalesce(F.col("cover"), F.lit(0.0)).alias("cover"),
    )
    total = F.sum("gain").over(Window.partitionBy())
    rank = F.row_number().over(Window.orderBy(F.col("gain").desc(), F.col("feature")))
    return j.select("feature", rank.cast("int").alias("rank"), "weight", "gain", "cover",
                    F.when(total > 0, F.col("gain") / total).otherwise(F.lit(0.0)).alias("gain_share"))


def _feature_matrix(pdf: pd.DataFrame, features: list[str]) -> np.ndarray:
    return matrix_of(pdf[features].astype("float64").to_numpy())


def training_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Mean log-loss of the train and test rows after each boosting round."""
    known = match_rows(spark, folder)
    model = match_model(spark, folder, rows=known)
    forest = _forest(spark, model)
    features, classes = model.features, model.classes
    rows = known.select("split", "label", *features)

    def per_round(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            X = _feature_matrix(pdf, features)
            y = pdf["label"].to_numpy().astype(int)
            p = staged_probabilities(forest, classes, X)[np.arange(len(y)), :, y]
            loss = -np.log(np.clip(p, 1e-15, 1.0))
            for split in ("train", "test"):
                m = (pdf["split"] == split).to_numpy()
                if m.any():
                    yield pd.DataFrame({
                        "split": split, "round": np.arange(1, loss.shape[1] + 1, dtype=np.int32),
                        "loss_sum": loss[m].sum(axis=0), "n": np.int64(m.sum()),
                    })

    ship_package(spark)
    schema = "split string, round int, loss_sum double, n long"
    sums = rows.mapInPandas(per_round, schema)
    return sums.groupBy("split", "round").agg((F.sum("loss_sum") / F.sum("n")).alias("logloss"))


def _explained(spark: SparkSession, folder: str) -> tuple[BoostedModel, DataFrame]:
    """The match model and the matches to explain; a new model learns from the same decoded matches."""
    matches = _priced_matches(spark, folder)
    model = match_model(spark, folder, matches=matches)
    found = FE.explanation_set_job(matches, read_table(spark, folder, "feature_push_log"))
    return model, stored_table(found, "explanation_set", "rows")


def shap_values(spark: SparkSession, folder: str) -> DataFrame:
    """TreeSHAP contribution of each feature to each class margin, per explained match."""
    return shap_job(spark, *_explained(spark, folder))


def shap_job(spark: SparkSession, model: BoostedModel, explained: DataFrame) -> DataFrame:
    forest = _forest(spark, model)
    features, classes = model.features, model.classes
    rows = explained.select(*POS, *features)

    def explain(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            X = _feature_matrix(pdf, features)
            raw = pdf[features].astype("float64").to_numpy()
            for c in classes:
                phi, base = forest_shap(forest[c], X)
                n, k = phi.shape
                yield pd.DataFrame({
                    "log_partition": np.repeat(pdf["log_partition"].to_numpy(), k),
                    "log_offset": np.repeat(pdf["log_offset"].to_numpy(), k),
                    "class_name": c,
                    "feature": np.tile(np.array(features, dtype=object), n),
                    "feature_value": raw.reshape(-1),
                    "shap": phi.reshape(-1),
                    "base_value": base,
                })

    ship_package(spark)
    schema = ("log_partition int, log_offset long, class_name string, feature string, "
              "feature_value double, shap double, base_value double")
    return rows.mapInPandas(explain, schema)


def explain_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Contributions toward each explained match's predicted class, largest first."""
    model, explained = _explained(spark, folder)
    pred = model.predict_proba(explained).select(
        *POS, argmax_label("p_h", "p_d", "p_a").alias("predicted")
    )
    sv = shap_job(spark, model, explained)
    j = sv.join(pred, POS).where(F.col("class_name") == F.col("predicted"))
    rank = F.row_number().over(Window.partitionBy(*POS).orderBy(F.abs("shap").desc(), F.col("feature")))
    return j.select(*POS, "predicted", rank.cast("int").alias("rank"), "feature", "feature_value", "shap")


def shap_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute home-win contribution per feature, ranked."""
    sv = shap_values(spark, folder).where(F.col("class_name") == "H")
    g = sv.groupBy("feature").agg(F.avg(F.abs("shap")).alias("mean_abs_shap"),
                                  F.count_distinct(*POS).alias("n_matches"))
    rank = F.row_number().over(Window.orderBy(F.col("mean_abs_shap").desc(), F.col("feature")))
    return g.select("feature", rank.cast("int").alias("rank"), "mean_abs_shap", "n_matches")


def score_match_requests(requests: DataFrame, online: DataFrame, model: BoostedModel) -> DataFrame:
    """status, missing sides, probabilities and top label per match request.

    A single linear plan (validation, static lookups, model transform), so it
    runs unchanged on a request stream.
    """
    m = SV.matchups(SV.validate_requests_job(requests), online)
    scored = model.predict_proba(m)
    status = (
        F.when(F.col("status") == "invalid", "invalid")
        .when(F.size("missing") > 0, "not_found")
        .otherwise("ok")
    )
    is_ok = status == "ok"
    return scored.select(
        "request_id", "home_team", "away_team", status.alias("status"),
        F.when(F.col("status") == "ok", F.col("missing")).alias("missing"),
        F.when(is_ok, probability_map("p_h", "p_d", "p_a")).alias("probabilities"),
        F.when(is_ok, argmax_label("p_h", "p_d", "p_a")).alias("prediction"),
    )


def score_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Score every match request with the match-result model."""
    model = match_model(spark, folder)
    return score_match_requests(read_table(spark, folder, "score_requests"),
                                read_table(spark, folder, "online_store_rows"), model)


# ------------------------------------------------------------ form model

def form_rows(spark: SparkSession, folder: str) -> DataFrame:
    form = HI.form_training_job(HI._parsed(spark, folder))
    ordered = global_index(form, ["match_date", "file_name", "line_no"], "row_index")
    return FE.with_time_split(ordered)


def form_model(spark: SparkSession, folder: str, refit: bool = False, rows: DataFrame | None = None) -> BoostedModel:
    """The form model of a folder; ``rows`` are its ``form_rows`` if they are at hand."""
    path = model_path(spark, "form", folder, ("match_file_lines",), FORM_SPEC)
    fn = train_and_store if refit else stored_or_train

    def fit():
        known = form_rows(spark, folder) if rows is None else rows
        return BoostedModel.fit(known.where(F.col("split") == "train"), FORM_FEATURES, "label", FORM_CLASSES, FORM_SPEC)

    return fn(spark, path, fit)


def train_form_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the 18-feature form-and-odds model; probabilities per row."""
    rows = form_rows(spark, folder)
    pred = form_model(spark, folder, refit=True, rows=rows).predict_proba(rows)
    return pred.select("file_name", "line_no", "split", "label", "p_a", "p_d", "p_h")


def predicted_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out form-model probabilities with predicted and actual label."""
    rows = form_rows(spark, folder)
    pred = form_model(spark, folder, rows=rows).predict_proba(rows.where(F.col("split") == "test"))
    return pred.select("file_name", "line_no", "p_a", "p_d", "p_h",
                       argmax_label("p_h", "p_d", "p_a").alias("prediction"), F.col("label").alias("actual"))


def form_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """How good the form model is on held-out matches, one measure per row: report, item, measure, value.

    Holds the accuracy, precision, recall, F1 and support per class, the
    confusion matrix (item ``H>D``: label H predicted as D), the accuracy of
    always predicting the most common training label, and the features' share
    of gain.
    """
    known = form_rows(spark, folder)
    model = form_model(spark, folder, rows=known)
    rows = stored_table(model.predict_proba(known).select(
        "row_index", "split", "label", argmax_label("p_h", "p_d", "p_a").alias("prediction")), "form_model_report", "predictions")
    test = rows.where(F.col("split") == "test")
    per_class = RE.classification_report_job(test)
    parts = [
        ("accuracy", F.lit("test"), ["accuracy", "n"], RE.accuracy_job(test)),
        ("classification_report", F.col("class_name"), ["precision", "recall", "f1", "support"], per_class),
        ("confusion_matrix", F.concat_ws(">", "label", "prediction"), ["n"], RE.confusion_matrix_job(test)),
        ("majority_baseline", F.col("majority_label"), ["accuracy", "n_test"], RE.majority_baseline_job(rows.drop("split"))),
        ("feature_importance", F.col("feature"), ["gain_share"], importance_job(spark, model)),
    ]
    long = [df.select(F.lit(name).alias("report"), item.alias("item"), F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])).alias("m")) for name, item, measures, df in parts]
    return reduce(DataFrame.unionByName, long).select("report", "item", "m.measure", "m.value")
