"""Reports and evaluation jobs over the offline matches table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchframe.functions.columns import favourite_label, implied_probabilities, mean_logloss_term, utc_year
from pitchframe.plans.events import POS, _events, _priced_matches, matches_job, with_row_index
from pitchframe.plans.features import active_teams_job, with_time_split
from pitchframe.schemas import PINNACLE
from pitchframe.sources.tables import read_table, stored_table

CLASSES = ["H", "D", "A"]


def result_distribution_job(matches: DataFrame) -> DataFrame:
    counts = matches.where(F.col("result").isNotNull()).groupBy("result").agg(F.count(F.lit(1)).alias("n"))
    # one row per distinct result text: the windows run over that small table
    total = F.sum("n").over(Window.partitionBy())
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("result")))
    return counts.select(rank.cast("int").alias("rank"), "result", "n", F.round(F.col("n") / total, 3).alias("share"))


def season_results_job(matches: DataFrame) -> DataFrame:
    return matches.groupBy(utc_year("event_timestamp").alias("year"), "result").agg(
        F.count(F.lit(1)).alias("n")
    )


def season_pivot_job(season_results: DataFrame) -> DataFrame:
    def cell(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("long")

    r = F.col("result")
    return season_results.groupBy("year").agg(
        cell(r == "H").alias("n_h"), cell(r == "D").alias("n_d"), cell(r == "A").alias("n_a"),
        cell(r.isNull()).alias("n_none"),
    )


def label_encode_job(matches: DataFrame) -> DataFrame:
    distinct = matches.where(F.col("result").isNotNull()).select("result").distinct()
    fixed = F.create_map(*[x for i, c in enumerate(CLASSES) for x in (F.lit(c), F.lit(i))])[F.col("result")]
    alpha = F.row_number().over(Window.orderBy("result")) - 1
    return distinct.select("result", fixed.cast("int").alias("fixed_code"), alpha.cast("int").alias("alpha_code"))


def _scored_rows(matches: DataFrame) -> DataFrame:
    """Rows with result H/D/A and three non-zero Pinnacle prices, with their loss."""
    h, d, a = PINNACLE
    ok = F.col("result").isin(*CLASSES)
    for c in PINNACLE:
        ok = ok & F.col(c).isNotNull() & (F.col(c) != 0)
    ph, pd, pa = implied_probabilities(h, d, a)
    p = F.when(F.col("result") == "H", ph).when(F.col("result") == "D", pd).otherwise(pa)
    return matches.where(ok).withColumn("_loss", mean_logloss_term(p))


def odds_baseline_job(matches: DataFrame) -> DataFrame:
    return _scored_rows(matches).agg(F.count(F.lit(1)).alias("n_matches"), F.avg("_loss").alias("logloss"))


def odds_by_season_job(events: DataFrame) -> DataFrame:
    return _scored_rows(events).groupBy("season", "league").agg(
        F.count(F.lit(1)).alias("n_matches"), F.avg("_loss").alias("logloss")
    )


def favourite_predictions_job(matches: DataFrame) -> DataFrame:
    ok = F.col("result").isin(*CLASSES)
    for c in PINNACLE:
        ok = ok & F.col(c).isNotNull()
    rows = matches.where(ok).select(
        *POS, "event_timestamp", F.col("result").alias("label"), favourite_label(*PINNACLE).alias("prediction")
    )
    return with_row_index(rows, ["event_timestamp", *POS]).select(*POS, "row_index", "label", "prediction")


def accuracy_job(pred: DataFrame) -> DataFrame:
    return pred.agg(
        F.count(F.lit(1)).alias("n"),
        (F.sum((F.col("label") == F.col("prediction")).cast("long")) / F.count(F.lit(1))).alias("accuracy"),
    )


def _class_grid(spark: SparkSession) -> DataFrame:
    cls = F.explode(F.array(*[F.lit(c) for c in CLASSES]))
    return spark.range(1).select(cls.alias("label")).crossJoin(spark.range(1).select(cls.alias("prediction")))


def confusion_matrix_job(pred: DataFrame) -> DataFrame:
    counts = pred.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    grid = _class_grid(pred.sparkSession)
    return grid.join(counts, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def classification_report_job(pred: DataFrame) -> DataFrame:
    cm = confusion_matrix_job(pred)
    per = cm.groupBy().agg(
        *[
            x
            for c in CLASSES
            for x in (
                F.sum(F.when((F.col("label") == c) & (F.col("prediction") == c), F.col("n"))).alias(f"tp_{c}"),
                F.sum(F.when(F.col("prediction") == c, F.col("n"))).alias(f"pp_{c}"),
                F.sum(F.when(F.col("label") == c, F.col("n"))).alias(f"sup_{c}"),
            )
        ],
        F.sum("n").alias("total"),
    )
    rows = []
    for c in CLASSES:
        tp, pp, sup = F.col(f"tp_{c}"), F.col(f"pp_{c}"), F.col(f"sup_{c}")
        p = F.coalesce(F.try_divide(tp.cast("double"), pp.cast("double")), F.lit(0.0))
        r = F.coalesce(F.try_divide(tp.cast("double"), sup.cast("double")), F.lit(0.0))
        f1 = F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))
        rows.append(F.struct(F.lit(c).alias("class_name"), p.alias("precision"), r.alias("recall"), f1.alias("f1"), sup.alias("support")))
    per = per.select(F.array(*rows).alias("_rows"), "total")
    classes = per.select(F.inline("_rows"), "total")
    macro = classes.groupBy().agg(
        F.lit("macro avg").alias("class_name"), F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"), F.first("total").alias("support"),
    )
    def wsum(c: str):
        return F.try_divide(F.sum(F.col(c) * F.col("support")), F.sum("support").cast("double"))

    weighted = classes.groupBy().agg(
        F.lit("weighted avg").alias("class_name"),
        F.coalesce(wsum("precision"), F.lit(0.0)).alias("precision"),
        F.coalesce(wsum("recall"), F.lit(0.0)).alias("recall"),
        F.coalesce(wsum("f1"), F.lit(0.0)).alias("f1"),
        F.first("total").alias("support"),
    )
    cols = ["class_name", "precision", "recall", "f1", "support"]
    out = classes.select(*cols).unionByName(macro.select(*cols)).unionByName(weighted.select(*cols))
    return out.withColumn("support", F.col("support").cast("long"))


def majority_baseline_job(pred: DataFrame, ratio: float = 0.8) -> DataFrame:
    split = with_time_split(pred, ratio)
    train_counts = split.where(F.col("split") == "train").groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    # the most frequent label; ties go to the alphabetically first one
    majority = train_counts.agg(
        F.min_by("label", F.struct(-F.col("n"), F.col("label"))).alias("majority_label")
    ).withColumn("_one", F.lit(1))
    test = split.where(F.col("split") == "test").withColumn("_one", F.lit(1))
    j = test.join(F.broadcast(majority), "_one", "right")
    return j.groupBy("majority_label").agg(
        F.count("label").alias("n_test"),
        F.try_divide(F.sum((F.col("label") == F.col("majority_label")).cast("long")), F.count("label").cast("double")).alias("accuracy"),
    )


def random_split_job(active: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Exactly ceil(share * n) test rows, chosen by a seeded hash of team_name."""
    h = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("team_name")), 256)
    ranked = active.select("team_name", F.substring(h, 1, 2).alias("_b"), h.alias("_h"))
    ranked = with_row_index(ranked, ["_b", "_h", "team_name"], "_r", buckets=1)
    n = active.agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(1))
    j = ranked.withColumn("_one", F.lit(1)).join(F.broadcast(n), "_one")
    cut = F.ceil(F.col("_n") * F.lit(test_share))
    return j.select("team_name", F.when(F.col("_r") < cut, "test").otherwise("train").alias("split"))


# ------------------------------------------------------- entry points

def _matches(spark: SparkSession, folder: str) -> DataFrame:
    return matches_job(_events(spark, folder))


def result_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Matches per result with its share, largest first."""
    return result_distribution_job(_matches(spark, folder))


def season_results(spark: SparkSession, folder: str) -> DataFrame:
    """Match counts per calendar year and result."""
    return season_results_job(_matches(spark, folder))


def season_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Year by result counts with zero-filled gaps."""
    return season_pivot_job(season_results_job(_matches(spark, folder)))


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed and alphabetical class codes of the result letters."""
    return label_encode_job(_matches(spark, folder))


def odds_baseline_logloss(spark: SparkSession, folder: str) -> DataFrame:
    """Log-loss of the Pinnacle-implied probabilities."""
    return odds_baseline_job(_matches(spark, folder))


def odds_logloss_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Bookmaker log-loss per season and league."""
    return odds_by_season_job(_events(spark, folder))


def favourite_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Bookmaker-favourite prediction of each labelled, priced match."""
    return favourite_predictions_job(_priced_matches(spark, folder))


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the favourite predictions."""
    return accuracy_job(favourite_predictions(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Actual by predicted counts of the favourite predictions."""
    return confusion_matrix_job(favourite_predictions(spark, folder))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class and averaged precision, recall and F1 of the favourite predictions."""
    return classification_report_job(favourite_predictions(spark, folder))


def majority_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Test accuracy of always predicting the most common training label."""
    return majority_baseline_job(stored_table(favourite_predictions(spark, folder), "majority_baseline", "predictions"))


def random_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded 80/20 split of the active teams."""
    return random_split_job(active_teams_job(read_table(spark, folder, "feature_push_log")))
