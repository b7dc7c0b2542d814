"""Multi-class boosted trees on the softmax log-loss, grown from histograms.

Each round fits one regression tree per class to the gradients of the
multi-class log-loss.  Training rows are cut into bins once and kept in blocks
together with their gradients, which are brought up to date once a round.  A
pass over the blocks adds up gradients per (class, node, feature, bin), which
is bounded by the model and not by the data, and the driver picks the splits.
One pass grows all classes' trees by one level.

Gradients are added as whole numbers, so a model doesn't depend on the order
or partitioning of its rows.  A missing value is smaller than every number.
If a round's trees raise the training loss, their weight is halved until they
don't.
"""

from __future__ import annotations

import itertools
import json
import os
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.models.trees import build_forest, staged_margins, tree_predict
from pitchframe.sources.tables import remove_folder, run_folder, ship_package

if TYPE_CHECKING:
    from pitchframe.models.boosting import BoostSpec

MISSING = float("-inf")
BLOCK_ROWS = 1 << 16
UNIT = 2.0**24  # gradients are rounded to this fraction
SHRINK = 1.0  # added to each leaf's curvature
LEAST_CURVATURE = 1.0
ROWS_PER_TASK = 50_000
ROUNDS_PER_TABLE = 20
NODE_FIELDS = ("class_name string, tree int, tree_weight double, node int, feature_index int, threshold double, left int, right int, "
               "is_leaf boolean, leaf_value double, gain double, cover double")


@dataclass
class Growing:
    """A tree over binned rows: node i splits ``feature[i]`` after ``bin[i]``, or is a leaf (feature -1)."""

    weight: float
    feature: list[int] = field(default_factory=lambda: [-1])
    bin: list[int] = field(default_factory=lambda: [0])
    left: list[int] = field(default_factory=lambda: [-1])
    right: list[int] = field(default_factory=lambda: [-1])
    value: list[float] = field(default_factory=lambda: [0.0])
    gain: list[float] = field(default_factory=lambda: [0.0])
    cover: list[float] = field(default_factory=lambda: [0.0])

    def place(self, x: np.ndarray, leaves: list[int]) -> np.ndarray:
        """Which of the ``leaves`` each row is in, counted from 1, or 0; ``x`` holds the rows' bins by feature."""
        inside = {0: np.ones(x.shape[1], bool)}
        for node, feature in enumerate(self.feature):  # a node stands before those below it
            if feature >= 0:
                low, both = x[feature] <= self.bin[node], inside.pop(node)
                inside[self.left[node]], inside[self.right[node]] = both & low, both & ~low
        place = np.zeros(x.shape[1], np.uint16)
        for i, leaf in enumerate(leaves, 1):
            place += inside[leaf] * np.uint16(i)
        return place

    def leaf_values(self, x: np.ndarray) -> np.ndarray:
        """What the tree adds to the margin of each row."""
        leaves = [node for node, feature in enumerate(self.feature) if feature < 0]
        return (self.weight * np.array([0.0, *(self.value[leaf] for leaf in leaves)]))[self.place(x, leaves)]

    def split(self, node: int, feature: int, last: int, gain: float, sums: tuple[np.ndarray, np.ndarray]) -> list[int]:
        """Turn a leaf into a split whose sides have the given (gradient, curvature, rows); returns the new leaves."""
        self.feature[node], self.bin[node], self.gain[node] = feature, last, gain
        self.left[node], self.right[node] = len(self.feature), len(self.feature) + 1
        for g, h, n in sums:
            for column, value in ((self.feature, -1), (self.bin, 0), (self.left, -1), (self.right, -1), (self.gain, 0.0),
                                  (self.value, -g / (h + SHRINK)), (self.cover, float(n))):
                column.append(value)
        return [self.left[node], self.right[node]]


def softmax(margins: np.ndarray, axis: int = -1) -> np.ndarray:
    """Probabilities of each row's margins, which lie along ``axis``."""
    p = np.exp(margins - margins.max(axis, keepdims=True))
    return p / p.sum(axis, keepdims=True)


def _drawn(keys: np.ndarray, turn: int, share: float) -> np.ndarray:
    """Which rows a round learns from, by a hash of their own values."""
    x = (keys ^ np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
    return ((x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(11)) * 2.0**-53 < share


@dataclass
class Block:
    """Some training rows: their bins by feature, classes, keys, margins, gradients and curvatures."""

    x: np.ndarray
    y: np.ndarray
    keys: np.ndarray
    margins: np.ndarray
    g: np.ndarray | None = None
    h: np.ndarray | None = None
    used: np.ndarray | None = None
    loss: int = 0

    def after(self, trees: list[Growing], turn: int, share: float) -> "Block":
        """The block once ``trees`` are part of the model, with all that round ``turn`` needs."""
        margins = np.stack([m + tree.leaf_values(self.x) for m, tree in zip(self.margins, trees)]) if trees else self.margins
        p = softmax(margins, 0)
        g = np.rint((p - (self.y == np.arange(len(p))[:, None])) * UNIT).astype(np.int32)
        h = np.rint(np.maximum(2 * p * (1 - p), 1e-6) * UNIT).astype(np.int32)
        loss = np.rint(-np.log(np.maximum(p[self.y, np.arange(len(self.y))], 1e-15)) * UNIT).sum()
        drawn, keys = (_drawn(self.keys, turn, share), self.keys) if share < 1 else (np.ones(len(self.y), bool), self.keys[:0])
        return Block(self.x, self.y, keys, margins, g, h, drawn, int(loss))

    def sums(self, trees: list[Growing], leaves: list[list[int]], bins: int, columns: list[int] | None = None) -> list[np.ndarray]:
        """Per class, sums (3, leaf, column, bin) of gradients, curvatures and rows in some leaves of its tree.

        The columns are those features, or all.
        """
        columns = list(range(len(self.x))) if columns is None else columns
        # Two features are counted at once, by a common bin; their own sums follow from that.
        x = self.x[columns + columns[:1] * (len(columns) % 2)]
        pairs = x[::2].astype(np.uint16) * np.uint16(bins) + x[1::2]
        found = [np.zeros((3, len(wanted), len(x), bins), np.int64) for wanted in leaves]
        everything = np.nonzero(self.used)[0]
        chosen = []
        for tree, wanted, g, h, out in zip(trees, leaves, self.g, self.h, found):
            if not wanted:
                continue
            rows, first = everything, np.int64(0)
            if len(tree.feature) > 1:
                place = tree.place(self.x, wanted) * self.used
                rows = np.nonzero(place)[0]
                first = (place[rows].astype(np.int64) - 1) * bins**2
            chosen.append((rows, first, g[rows].astype(float), h[rows].astype(float), out))
        for i, pair in enumerate(pairs):
            counted = None
            for rows, first, g, h, out in chosen:
                size = out.shape[1] * bins**2
                if rows is not counted:  # the classes' roots have their rows in common
                    cells = first + pair[rows]
                    n, counted = np.bincount(cells, minlength=size), rows
                for s, both in enumerate((np.bincount(cells, g, size), np.bincount(cells, h, size), n)):
                    both = both.reshape(-1, bins, bins)
                    out[s, :, 2 * i], out[s, :, 2 * i + 1] = both.sum(2), both.sum(1)
        return [out[:, :, : len(columns)] for out in found]


def best_split(sums: np.ndarray) -> tuple[float, int, int, tuple[np.ndarray, np.ndarray]] | None:
    """Best (gain, column, last bin on the left, sums of both sides) of a leaf's (column, bin, 3) sums; None if nothing is gained."""
    left = np.cumsum(sums, 1)
    whole = left[:, -1:]
    right = whole - left
    score = [s[..., 0] ** 2 / (s[..., 1] + SHRINK) for s in (left, right, whole)]
    fits = (np.minimum(left[..., 1], right[..., 1]) >= LEAST_CURVATURE) & (np.minimum(left[..., 2], right[..., 2]) >= 1)
    gain = np.where(fits, score[0] + score[1] - score[2], 0.0)
    feature, last = np.unravel_index(gain.argmax(), gain.shape)
    if gain[feature, last] <= 1e-9:
        return None
    return float(gain[feature, last]), int(feature), int(last), (left[feature, last], right[feature, last])


class Blocks:
    """The blocks of all rows, kept by the executors from one pass to the next."""

    def __init__(self, spark: SparkSession, blocks: RDD, bins: int):
        self.spark, self.blocks, self.bins = spark, blocks, bins
        self.path: str | None = None

    def after(self, trees: list[Growing], turn: int, share: float) -> "Blocks":
        following = Blocks(self.spark, self.blocks.map(lambda block: block.after(trees, turn, share)).persist(StorageLevel.MEMORY_AND_DISK_DESER), self.bins)
        following.path = self.path
        return following

    def sums(self, trees: list[Growing], leaves: list[list[int]], columns: list[int]) -> tuple[list[np.ndarray], int]:
        """Per class, sums (leaf, column, bin, 3) over all rows; and the loss of all rows."""
        bins = self.bins

        def added(blocks: Iterator[Block]) -> Iterator[tuple[list[np.ndarray], int]]:
            total, loss = [np.zeros((3, len(wanted), len(columns), bins), np.int64) for wanted in leaves], 0
            for block in blocks:
                total, loss = [a + b for a, b in zip(total, block.sums(trees, leaves, bins, columns))], loss + block.loss
            yield total, loss

        parts = [*added(iter(())), *self.blocks.mapPartitions(added).collect()]
        return [np.moveaxis(sum(each), 0, -1) / [UNIT, UNIT, 1.0] for each in zip(*(total for total, _ in parts))], sum(loss for _, loss in parts)

    def stored(self) -> "Blocks":
        """The same blocks read from a file, so that a lost executor costs only the rounds since."""
        path = run_folder(self.spark, "boosting")
        self.blocks.saveAsPickleFile(path)
        self.release()
        if self.path:
            remove_folder(self.spark, self.path)
        read = Blocks(self.spark, self.spark.sparkContext.pickleFile(path), self.bins)
        read.path = path
        return read

    def release(self) -> None:
        if self.blocks.is_cached:
            self.blocks.unpersist()


def grow(blocks: Blocks, width: int, classes: int, spec: "BoostSpec") -> list[list[Growing]]:
    """All rounds of trees, one per class each."""
    draw = np.random.default_rng(spec.seed)
    drawn = width if spec.feature_subset == "all" else max(1, round(float(spec.feature_subset) * width))
    done: list[list[Growing]] = []
    before = float("inf")

    def settled(turn: int, growing: list[Growing], columns: list[int]) -> list[np.ndarray]:
        """Sums of the next roots, once the last round doesn't raise the loss."""
        nonlocal before, blocks
        last = done[-1] if done else []
        while True:
            following = blocks.after(last, turn, spec.subsample)
            roots, loss = following.sums(growing, [[0]] * classes, columns)
            if loss <= before or not last:
                blocks.release()
                before, blocks = loss, following
                return roots
            following.release()
            for tree in last:
                tree.weight = tree.weight / 2 if tree.weight > 1e-6 else 0.0

    for turn in range(spec.rounds):
        if turn and turn % ROUNDS_PER_TABLE == 0:
            blocks = blocks.stored()
        growing = [Growing(spec.step_size) for _ in range(classes)]
        columns = sorted(draw.permutation(width)[:drawn].tolist())
        roots = settled(turn, growing, columns)
        for tree, sums in zip(growing, roots):
            g, h, n = sums[0, 0].sum(0)
            tree.value[0], tree.cover[0] = -g / (h + SHRINK), n
        leaves = [{0: sums[0]} for sums in roots]
        for depth in range(spec.max_depth):
            # Of each two new leaves, the one with fewer rows is counted; the other one holds what remains.
            split: list[list[tuple[int, int, np.ndarray]]] = []
            for tree, sums_of in zip(growing, leaves):
                split.append([])
                for leaf, sums in sorted(sums_of.items()):
                    if best := best_split(sums):
                        gain, column, last_bin, sides = best
                        small, large = sorted(tree.split(leaf, columns[column], last_bin, gain, sides), key=lambda new: tree.cover[new])
                        split[-1].append((small, large, sums))
            if depth == spec.max_depth - 1 or not any(split):
                break
            counted, _ = blocks.sums(growing, [[small for small, _, _ in pairs] for pairs in split], columns)
            leaves = [{new: sums for (small, large, both), own in zip(pairs, found) for new, sums in ((small, own), (large, both - own))}
                      for pairs, found in zip(split, counted)]
        done.append(growing)
    settled(spec.rounds, [Growing(0.0) for _ in range(classes)], [0])
    blocks.release()
    if blocks.path:
        remove_folder(blocks.spark, blocks.path)
    return done


def binned_blocks(rows: DataFrame, features: list[str], label: str, classes: list[str], edges: list[np.ndarray]) -> Blocks:
    """The ``rows`` cut into bins and dealt out evenly."""
    width, names = len(features), pa.array(classes)

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = [np.where(np.isnan(v), MISSING, v) for v in (batch.column(f).to_numpy(zero_copy_only=False).astype(float) for f in features)]
                x = np.stack([np.searchsorted(e, v) for e, v in zip(edges, values)], 1).astype(np.uint8)
                y = pa.compute.index_in(batch.column(label).cast(pa.string()), names).to_numpy(zero_copy_only=False).astype(np.uint8)
                parts = x, y, batch.column("row_key").to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts], names=["x", "y", "keys"])

    def joined(parts: Iterator) -> Iterator[Block]:
        """Blocks of a size that numpy handles well."""
        held, size = [], 0
        for part in itertools.chain(parts, [None]):
            if held and (part is None or size >= BLOCK_ROWS):
                x, y, keys = (np.frombuffer(b"".join(p), t) for p, t in zip(zip(*held), (np.uint8, np.uint8, np.uint64)))
                yield Block(np.ascontiguousarray(x.reshape(-1, width).T), y, keys, np.zeros((len(classes), len(y))))
                held, size = [], 0
            if part is not None:
                held.append(part)
                size += len(part["y"])

    ship_package(rows.sparkSession)
    tasks = max(1, min(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK)))
    dealt = rows.mapInArrow(binned, "x binary, y binary, keys binary").repartition(tasks)
    return Blocks(rows.sparkSession, dealt.rdd.mapPartitions(joined), max(map(len, edges)) + 1)


class SoftmaxModel:
    """Boosted trees for several classes; ``nodes`` has one row (see ``NODE_FIELDS``) per node of every tree."""

    binary = False

    def __init__(self, nodes: list[dict], features: list[str], classes: list[str], spec: "BoostSpec"):
        self.nodes, self.features, self.classes, self.spec = nodes, features, classes, spec
        self.path: str | None = None  # where it was last saved to or loaded from

    @classmethod
    def fit(cls, train: DataFrame, features: list[str], label: str, classes: list[str], spec: "BoostSpec") -> "SoftmaxModel":
        """Fit on the rows of ``train`` whose label is one of ``classes``."""
        values = [F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))).alias(c) for c in features]
        rows = train.where(F.col(label).isin(*classes)).select(*values, F.col(label).cast("string").alias(label))
        rows = rows.withColumn("row_key", F.xxhash64(*features, label))
        path = run_folder(train.sparkSession, "boosting")
        rows.write.parquet(path)
        rows = train.sparkSession.read.schema(rows.schema).parquet(path)
        try:
            edges = bin_edges(rows, features, spec.max_bins)
            rounds = grow(binned_blocks(rows, features, label, classes, edges), len(features), len(classes), spec)
        finally:
            remove_folder(train.sparkSession, path)
        nodes = []
        for t, turn in enumerate(rounds):
            for name, tree in zip(classes, turn):
                for i, f in enumerate(tree.feature):
                    inner = f >= 0
                    nodes.append({"class_name": name, "tree": t, "tree_weight": tree.weight, "node": i, "feature_index": f if inner else None,
                                  "threshold": float(edges[f][tree.bin[i]]) if inner else None, "left": tree.left[i] if inner else None,
                                  "right": tree.right[i] if inner else None, "is_leaf": not inner, "leaf_value": float(tree.value[i]),
                                  "gain": tree.gain[i] if inner else None, "cover": float(tree.cover[i])})
        return cls(nodes, features, list(classes), spec)

    def margins(self, df: DataFrame) -> DataFrame:
        """Add ``margin_<class>``, the sum of the class's trees."""
        ship_package(df.sparkSession)
        forest, classes = build_forest(self.nodes), self.classes

        @F.pandas_udf("array<double>")
        def summed(values: pd.Series) -> pd.Series:
            x = matrix_of(np.stack(values.to_numpy())) if len(values) else np.zeros((0, 1))
            return pd.Series(list(np.stack([sum(t.weight * tree_predict(t, x) for t in forest[c]) for c in classes], 1)))

        found = df.withColumn("_margins", summed(F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in self.features])))
        return found.select(*df.columns, *[F.col("_margins")[k].alias(f"margin_{c}") for k, c in enumerate(classes)])

    def predict_proba(self, df: DataFrame, prefix: str = "p_") -> DataFrame:
        """Add class probabilities ``p_<class>``."""
        margins = [F.col(f"margin_{c}") for c in self.classes]
        weights = [F.exp(m - F.greatest(*margins)) for m in margins]
        total = sum(weights[1:], weights[0])
        return self.margins(df).select(*df.columns, *[(w / total).alias(f"{prefix}{c.lower()}") for c, w in zip(self.classes, weights)])

    def save(self, path: str, spark: SparkSession) -> None:
        names = [f.split(" ")[0] for f in NODE_FIELDS.split(", ")]
        table = spark.createDataFrame([tuple(n[c] for c in names) for n in self.nodes], NODE_FIELDS)
        table.coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "nodes"))
        meta = {"features": self.features, "classes": self.classes, "rounds": self.spec.rounds, "binary": False, "spec": asdict(self.spec)}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(os.path.join(path, "metadata"))
        self.path = path

    @staticmethod
    def node_table(spark: SparkSession, path: str) -> DataFrame:
        """Every node of every tree from a saved model folder."""
        return spark.read.schema(NODE_FIELDS).parquet(os.path.join(path, "nodes"))


def matrix_of(values: np.ndarray) -> np.ndarray:
    """Feature rows as trees compare them: missing values are below all others."""
    return np.where(np.isnan(values), MISSING, values)


def staged_probabilities(forest: dict, classes: list[str], x: np.ndarray) -> np.ndarray:
    """Class probabilities (rows, rounds, classes) after each round."""
    return softmax(np.stack([staged_margins(forest[c], x) for c in classes], -1))


def bin_edges(rows: DataFrame, features: list[str], bins: int, sample: int = 200_000) -> list[np.ndarray]:
    """Thresholds per feature: one below all numbers, then quantiles of about ``sample`` rows.

    The rows are drawn by their own values, so their order doesn't matter.
    """
    most = min(bins, 255) - 1
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(3), "row_key"), 11) / F.lit(float(2**53))
    drawn = rows.where(draw < sample / max(rows.count(), 1)).select(*[F.when(~F.isnan(c), F.col(c)).alias(c) for c in features])
    found = drawn.agg(*[F.percentile(c, F.array(*[F.lit((i + 1) / most) for i in range(most)])).alias(c) for c in features]).first()
    return [np.unique([MISSING, *(found[c] or [])]) for c in features]
