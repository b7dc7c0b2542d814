"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.storage import saved
from pitchframe.llm.vectors import matrix
from pitchframe.sources.tables import ship_package

#: Larger entries are cut to this size, so that sums over a table fit 64 bits.
LARGEST = 2**40
BYTES_PER_TASK = 128 << 20


@dataclass(frozen=True)
class Whitening:
    """Mean and principal components of ``rows`` vectors of whole numbers.

    ``components`` has unit columns by falling ``deviations`` (the standard
    deviations along them); ``trace`` is the variance summed over dimensions.
    """

    rows: int
    sums: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    trace: float

    def centred(self, v: np.ndarray) -> np.ndarray:
        return (self.rows * v - self.sums) / self.rows

    def whiten(self, v: np.ndarray) -> np.ndarray:
        return self.centred(v) @ (self.components / self.deviations)

    def spread(self, v: np.ndarray) -> pa.Array:
        """Sum over dimensions of (rows * v - sums)^2, exact; null where it exceeds 64 bits."""
        off = self.rows * v - self.sums
        fits = (off.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
        return pa.array(np.where(fits, (off * off).sum(1), 0), pa.int64(), mask=~fits)


def summed(rows: DataFrame, work: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum of ``work`` (a matrix of vectors to ``size`` numbers) over all batches of the column ``v``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += work(matrix(batch.column("v")))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], names=["place", "part"])

    found = np.zeros(size)
    for place, part in rows.select("v").mapInArrow(run, "place long, part double").groupBy("place").agg(F.sum("part")).collect():
        found[place] = part
    return found


def bidiagonalise(gram: Callable[[np.ndarray], np.ndarray], width: int, wanted: int, tolerance: float = 1e-14, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Largest singular values of a tall matrix X and their right vectors: (values, columns).

    The k-th left vector is u = X w for a short w, so ``gram(w)``, one pass
    over the rows that forms X w and multiplies it by X transposed, does both
    products of a step and no vector as long as the table is ever stored.  New
    vectors are made orthogonal to all earlier ones on both sides.  When a
    direction is exhausted the next one starts at random, which finds equal
    singular values too.  Values of 0 are left out.
    """
    draw = np.random.default_rng(seed)
    right, short, products = np.zeros((width, 0)), np.zeros((width, 0)), np.zeros((width, 0))
    upper = np.zeros((width, width))

    def fresh() -> np.ndarray:
        v = draw.normal(size=width)
        for _ in range(3):
            v -= right @ (right.T @ v)
        return v / np.linalg.norm(v)

    v, largest = fresh(), 0.0
    for k in range(width):
        right = np.c_[right, v]
        # u = X v without its parts along earlier left vectors, by what X^T u was for them.
        along = products.T @ v
        w = v - short @ along
        product = gram(w)
        again = short.T @ product
        w, product = w - short @ again, product - products @ again
        upper[:k, k] = along + again
        length = np.sqrt(max(w @ product, 0.0))
        largest = max(largest, length)
        alive = length > 1e-12 * largest
        upper[k, k] = length if alive else 0.0
        short = np.c_[short, w / length if alive else 0 * w]
        products = np.c_[products, product / length if alive else 0 * w]
        if k + 1 == width:
            break
        rest = products[:, k].copy()
        for _ in range(2):
            rest -= right @ (right.T @ rest)
        after = np.linalg.norm(rest)
        v = rest / after if after > 1e-12 * largest else fresh()
        if k + 1 >= 2 * wanted:
            left, values, _ = np.linalg.svd(upper[: k + 1, : k + 1])
            if after * np.abs(left[k, :wanted]).max() <= tolerance * values[0] and after > 1e-12 * largest:
                break
    size = right.shape[1]
    _, values, turned = np.linalg.svd(upper[:size, :size])
    kept = values[:wanted] > 1e-10 * max(largest, 1e-300)
    return values[:wanted][kept], (right @ turned.T)[:, :wanted][:, kept]


def fit_whitening(rows: DataFrame, count: int, sums: np.ndarray, components: int = 32) -> Whitening:
    """Principal components of the whole-number vectors in column ``v``."""
    width = len(sums)
    mean = Whitening(count, sums, np.zeros((width, 0)), np.zeros(0), 0.0)

    def squares(v: np.ndarray) -> np.ndarray:
        return (mean.centred(v) ** 2).sum(0)

    def gram(w: np.ndarray) -> np.ndarray:
        def both(v: np.ndarray) -> np.ndarray:
            x = mean.centred(v)
            return x.T @ (x @ w)

        return summed(rows, both, width)

    trace = float(summed(rows, squares, width).sum()) / count
    if trace == 0:
        return mean
    values, columns = bidiagonalise(gram, width, min(components, width))
    return Whitening(count, sums, columns, values / np.sqrt(count), trace)


def identity_error(rows: DataFrame, fitted: Whitening) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity."""
    k = len(fitted.deviations)

    def moments(v: np.ndarray) -> np.ndarray:
        z = fitted.whiten(v)
        return np.concatenate((z.sum(0), (z.T @ z).ravel()))

    found = summed(rows, moments, k + k * k) / fitted.rows
    return float(np.abs(found[k:].reshape(k, k) - np.outer(found[:k], found[:k]) - np.eye(k)).max(initial=0))


def whole_numbers(vectors: DataFrame, id_col: str, vector_col: str, scale: float, offset: int) -> DataFrame:
    """(id, v) of all vectors of finite numbers, each entry c as the whole number floor(scale * c) + offset."""
    c = F.col(vector_col).cast("array<double>")
    bad = F.exists(c, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    most = F.lit(float(LARGEST))
    whole = F.transform(c, lambda x: F.floor(F.greatest(-most, F.least(most, x * F.lit(float(scale))))) + F.lit(offset))
    return vectors.where(F.col(vector_col).isNotNull() & ~bad & (F.size(vector_col) > 0)).select(F.col(id_col).alias("id"), whole.alias("v"))


def whiten_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 32, scale: float = 64, offset: int = 1_000_000,
) -> DataFrame:
    """Centre, rotate and scale vectors so that their components have variance 1 and no correlation.

    Returns (id, rows, deviation, whitened, explained, identity_error) for each
    vector of finite numbers: the number of vectors fitted, the exact squared
    distance from their mean times rows^2, up to ``components`` whitened
    values by falling variance, each one's share of the total variance, and
    the largest error of the result's covariance.  Directions without variance
    have no component.  Null vectors and those with a null or non-finite entry
    are left out.  Vectors of different lengths are fitted apart.
    """
    ship_package(vectors.sparkSession)
    rows = saved(whole_numbers(vectors, id_col, vector_col, scale, offset), "whitening")
    by_width = {r["width"]: r["n"] for r in rows.groupBy(F.size("v").alias("width")).agg(F.count("*").alias("n")).collect()}
    done = [_whitened(rows.where(F.size("v") == width) if len(by_width) > 1 else rows, n, width, components) for width, n in sorted(by_width.items())]
    if not done:
        fields = "rows long, deviation long, whitened array<double>, explained array<double>, identity_error double"
        return rows.select("id", *[F.lit(None).cast(t).alias(c) for c, t in (f.split(" ") for f in fields.split(", "))])
    whole = done[0]
    for part in done[1:]:
        whole = whole.unionByName(part)
    return whole


def _whitened(rows: DataFrame, count: int, width: int, components: int) -> DataFrame:
    # Few large tasks for the many passes; their number grows with the table.
    rows = rows.coalesce(1 + count * width * 8 // BYTES_PER_TASK)
    totals = rows.select(F.posexplode("v").alias("place", "x")).groupBy("place").agg(F.sum("x").alias("x")).orderBy("place").collect()
    fitted = fit_whitening(rows, count, np.array([r["x"] for r in totals], np.int64), components)
    error = identity_error(rows, fitted)
    explained = (fitted.deviations**2 / fitted.trace if fitted.trace else fitted.deviations).tolist()
    id_type = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                v = matrix(batch.column("v"))
                z = fitted.whiten(v)
                lists = pa.ListArray.from_arrays(np.arange(len(z) + 1, dtype=np.int32) * z.shape[1], z.ravel())
                yield pa.RecordBatch.from_arrays([batch.column("id"), fitted.spread(v), lists], names=["id", "deviation", "whitened"])

    made = rows.mapInArrow(run, f"id {id_type}, deviation long, whitened array<double>")
    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    return made.select("id", F.lit(count).cast("long").alias("rows"), "deviation", "whitened", shares.alias("explained"), F.lit(error).alias("identity_error"))
