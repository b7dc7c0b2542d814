"""Boosted-tree classifiers with their tree tables.

Models of a 0/1 label are MLlib ``GBTClassifier`` fits; models of several
classes are ``SoftmaxModel`` (see ``models/softmax.py``).  A missing input of
a binary model is encoded as a sentinel below the counters it learns from,
the same way when training and scoring.

A saved binary model is an MLlib folder plus a JSON metadata row (feature
names, round count).  The node table MLlib writes (``data/``) gives the tree
structure used for dumps and TreeSHAP.
"""

from __future__ import annotations

import json
import os
from dataclasses import asdict, dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.models.softmax import SoftmaxModel

MISSING = -1.0  # sentinel for a missing input; counters are >= 0
ROWS_PER_PARTITION = 250_000


@dataclass(frozen=True)
class BoostSpec:
    max_depth: int
    step_size: float
    rounds: int
    seed: int = 42
    subsample: float = 1.0
    feature_subset: str = "all"
    max_bins: int = 32


HIGH_PERFORMER_SPEC = BoostSpec(max_depth=3, step_size=0.1, rounds=50)
MATCH_RESULT_SPEC = BoostSpec(max_depth=4, step_size=0.1, rounds=100)
FORM_SPEC = BoostSpec(max_depth=4, step_size=0.05, rounds=300, subsample=0.8, feature_subset="0.8")


def assemble(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    filled = df.select("*", *[F.coalesce(F.col(c).cast("double"), F.lit(MISSING)).alias(f"_x_{c}") for c in features])
    va = VectorAssembler(inputCols=[f"_x_{c}" for c in features], outputCol=out, handleInvalid="keep")
    return va.transform(filled).drop(*[f"_x_{c}" for c in features])


def _fit_binary(train: DataFrame, label: str, spec: BoostSpec) -> GBTClassificationModel:
    gbt = GBTClassifier(
        featuresCol="features", labelCol=label, maxDepth=spec.max_depth, stepSize=spec.step_size,
        maxIter=spec.rounds, seed=spec.seed, subsamplingRate=spec.subsample,
        featureSubsetStrategy=spec.feature_subset, maxBins=spec.max_bins, lossType="logistic",
        cacheNodeIds=True, checkpointInterval=10,
    )
    return gbt.fit(train)


class BoostedModel:
    """A model of a 0/1 label; its one class is named ``1``."""

    binary = True
    classes = ["1"]

    def __init__(self, model: GBTClassificationModel, features: list[str], spec: BoostSpec):
        self.model, self.features, self.spec = model, features, spec
        self.path: str | None = None  # where it was last saved to or loaded from

    # -- training
    @classmethod
    def fit(cls, train: DataFrame, features: list[str], label: str, classes: list[str] | None,
            spec: BoostSpec) -> BoostedModel | SoftmaxModel:
        """Fit on ``train``; ``classes`` None means a 0/1 label.

        Rows are dealt out and ordered by their own values, so that seeded row
        sampling picks the same rows however the input was ordered.
        """
        if classes is not None:
            return SoftmaxModel.fit(train, features, label, classes, spec)
        values = [F.col(c).cast("double").alias(c) for c in features]
        rows = train.where(F.col(label).isNotNull()).select(*values, label).persist()
        n = rows.count()
        # tree fitting runs several small jobs per tree: size partitions by
        # rows so small sets use few tasks and large sets stay distributed
        parts = max(1, -(-n // ROWS_PER_PARTITION))
        dealt = rows.repartition(parts, F.xxhash64(*features, label)).sortWithinPartitions(*features, label)
        data = assemble(dealt, features).persist()
        try:
            return cls(_fit_binary(data.withColumn("_y", F.col(label).cast("double")), "_y", spec), features, spec)
        finally:
            data.unpersist()
            rows.unpersist()

    # -- scoring
    def margins(self, df: DataFrame) -> DataFrame:
        """Add ``margin_1``, the raw boosted score."""
        m = self.model.copy()
        m.setFeaturesCol("_feat").setPredictionCol("_pred").setProbabilityCol("_prob").setRawPredictionCol("_raw")
        out = m.transform(assemble(df, self.features, "_feat"))
        return out.withColumn("margin_1", vector_to_array(F.col("_raw"))[1]).drop("_pred", "_prob", "_raw", "_feat")

    def predict_proba(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1."""
        chance = F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * F.col("margin_1")))
        return self.margins(df).withColumn("score", chance).drop("margin_1")

    # -- persistence
    def save(self, path: str, spark: SparkSession) -> None:
        self.model.write().overwrite().save(os.path.join(path, "class_0"))
        meta = {"features": self.features, "classes": self.classes, "rounds": self.spec.rounds,
                "binary": True, "spec": asdict(self.spec)}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(
            os.path.join(path, "metadata")
        )
        self.path = path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedModel | SoftmaxModel:
        meta = json.loads(spark.read.text(os.path.join(path, "metadata")).first()[0])
        spec = BoostSpec(**meta["spec"])
        if meta["binary"]:
            model = cls(GBTClassificationModel.load(os.path.join(path, "class_0")), meta["features"], spec)
        else:
            nodes = [r.asDict() for r in SoftmaxModel.node_table(spark, path).collect()]
            model = SoftmaxModel(nodes, meta["features"], meta["classes"], spec)
        model.path = path
        return model

    # -- structure
    def node_table(self, spark: SparkSession, path: str) -> DataFrame:
        """Every node of every tree from a saved model folder.

        Columns: class_name, tree, tree_weight, node, feature_index, threshold,
        left, right, is_leaf, leaf_value, gain, cover.
        """
        parts = []
        for i, c in enumerate(self.classes):
            base = os.path.join(path, f"class_{i}")
            data = spark.read.parquet(os.path.join(base, "data"))
            # treesMetadata columns: tree id, tree metadata, tree weight
            weights = spark.read.parquet(os.path.join(base, "treesMetadata")).select(
                F.col("_1").alias("treeID"), F.col("_3").alias("tree_weight")
            )
            nodes = data.select(
                F.col("treeID"),
                F.col("nodeData.id").alias("node"),
                F.col("nodeData.split.featureIndex").alias("feature_index"),
                F.col("nodeData.split.leftCategoriesOrThreshold")[0].alias("threshold"),
                F.col("nodeData.leftChild").alias("left"),
                F.col("nodeData.rightChild").alias("right"),
                F.col("nodeData.prediction").alias("leaf_value"),
                F.col("nodeData.gain").alias("gain"),
                F.col("nodeData.rawCount").cast("double").alias("cover"),
            ).join(weights, "treeID")
            parts.append(nodes.withColumn("class_name", F.lit(c)))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        is_leaf = F.col("left") < 0
        return out.select(
            "class_name", F.col("treeID").alias("tree"), "tree_weight", "node",
            F.when(~is_leaf, F.col("feature_index")).alias("feature_index"),
            F.when(~is_leaf, F.col("threshold")).alias("threshold"),
            F.when(~is_leaf, F.col("left")).alias("left"), F.when(~is_leaf, F.col("right")).alias("right"),
            is_leaf.alias("is_leaf"), "leaf_value", F.when(~is_leaf, F.col("gain")).alias("gain"), "cover",
        )
