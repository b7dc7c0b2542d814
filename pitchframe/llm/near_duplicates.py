"""Near-duplicate documents by MinHash (DartMinHash) and verified links."""

from __future__ import annotations

import math

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.batches import map_batches
from pitchframe.llm.linking import all_components
from pitchframe.llm.storage import probably_in, saved

WORDS = 5
_ODD = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)

_STEPS = np.arange(12, dtype=np.uint64) * _ODD[0]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _ODD[1]
    x = (x ^ (x >> np.uint64(27))) * _ODD[2]
    return x ^ (x >> np.uint64(31))


def shingle_hashes(text: str | None) -> np.ndarray:
    """Hashes of all runs of five words of a text; a shorter text is one run, a blank one has none."""
    words = (text or "").split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    runs = max(len(words) - WORDS + 1, min(len(words), 1))
    total = np.zeros(runs, np.uint64)
    for j in range(min(WORDS, len(words))):
        total = _mix(total + hashes[j : j + runs] * _ODD[j])
    return total


class DartSketch:
    """Weighted MinHash signatures of ``size`` coordinates.

    Darts fall on a plane of weight times rank for each element, at places
    that depend only on the element's hash.  A dart counts if it lies below
    the element's weight; of the darts that hash to a coordinate the one with
    the lowest rank is kept.  Two sets agree in a coordinate with probability
    equal to their weighted Jaccard similarity.  The plane is cut into strips
    of rank, so heavy sets look only at low ranks, where they already have
    enough darts for all coordinates.
    """

    def __init__(self, size: int, seed: int = 1):
        self.size = size
        self.darts = size * (math.log(size) + 2)
        draw = np.random.default_rng(seed)
        self.seed, *factors = draw.integers(0, 2**63, 1025, np.uint64) * np.uint64(2) + np.uint64(1)
        self.factors = np.array(factors)
        self.heights = np.array([2.0**-6, *(2.0**-k for k in range(6, 0, -1)), *[1.0] * (len(factors) - 7)])
        self.tops = np.cumsum(self.heights)
        at_most = [[math.exp(-h) * h**k / math.factorial(k) for k in range(12)] for h in self.heights[:8]]
        self.chances = (np.minimum(np.cumsum(at_most, 1), 1 - 2.0**-50) * 2.0**64).astype(np.uint64)

    def signature(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Kept dart of each coordinate for distinct ``elements`` with positive ``weights``."""
        if len(elements) == np.count_nonzero(weights == 1):
            hashes, room = _mix(elements + self.seed), None
        else:
            cells = np.ceil(weights).astype(np.int64)
            offset = np.arange(cells.sum()) - np.repeat(np.cumsum(cells) - cells, cells)
            hashes = _mix(np.repeat(elements, cells) + offset.astype(np.uint64) * _ODD[3] + self.seed)
            room = np.repeat(weights, cells) - offset
        most = self.darts / weights.sum()
        while True:
            strips = min(int(np.searchsorted(self.tops, most)) + 1, len(self.tops))
            coordinate, rank, dart = self._throw(hashes, room, strips)
            order = np.lexsort((rank, coordinate))
            coordinate = coordinate[order]
            first = np.concatenate(([True], coordinate[1:] != coordinate[:-1])) if len(order) else []
            if np.count_nonzero(first) == self.size or strips == len(self.tops):
                kept = np.zeros(self.size, np.uint64)
                kept[coordinate[first]] = dart[order][first]
                return kept
            most = 2 * self.tops[strips - 1]

    def _throw(self, hashes: np.ndarray, room: np.ndarray | None, strips: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Coordinate, rank and hash of each dart below its element's weight in the first strips.

        A strip's number of darts per cell has a Poisson distribution with the
        strip's height as its mean.
        """
        kind = np.minimum(np.arange(strips), 7)
        drawn = hashes[:, None] * self.factors[None, :strips]
        row, strip = np.nonzero(drawn > self.chances[kind, 0][None, :])
        found = drawn[row, strip]
        parts = []
        for k in range(1, 12):
            dart = _mix(found + _STEPS[k])
            rank = self.tops[strip] - self.heights[strip] * ((dart >> np.uint64(11)) * 2.0**-53)
            place = dart * _ODD[1]
            if room is not None:
                below = ((place << np.uint64(20)) >> np.uint64(11)) * 2.0**-53 < room[row]
                place, rank, dart = place[below], rank[below], dart[below]
            parts.append(((place >> np.uint64(44)) % np.uint64(self.size), rank, dart))
            again = np.nonzero(found > self.chances[kind[strip], k])[0]
            if not len(again):
                break
            row, strip, found = row[again], strip[again], found[again]
        return tuple(np.concatenate(p) for p in zip(*parts))


def band_keys(sketch: DartSketch, bands: int, text: str | None) -> np.ndarray:
    """Bucket of each band of a text's signature; none for a blank text.

    All runs weigh the same, however often they stand in the text, as in the
    set similarity that decides about links.
    """
    elements = np.unique(shingle_hashes(text))
    if not len(elements):
        return np.zeros(0, np.int64)
    kept = sketch.signature(elements, np.ones(len(elements))).reshape(bands, -1)
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in kept.T:
        keys = _mix(keys * _ODD[0] + column)
    return keys.view(np.int64)


def near_duplicate_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8, bands: int = 16, rows: int = 4,
) -> DataFrame:
    """Class of each document: (doc, class, copies), ``class`` being the smallest id in it.

    Documents belong together if a chain of links connects them; a link is a
    Jaccard similarity of ``threshold`` or more between their sets of five-word
    runs, or equal texts, which are collapsed first (``copies`` counts them).
    A null text is alone in its class, empty texts are equal; ids must be
    unique and not null.
    """
    def keys():
        sketch = DartSketch(bands * rows)
        return lambda texts: [[band_keys(sketch, bands, t) for t in texts]]

    def sets():
        return lambda texts: [[np.unique(shingle_hashes(t).astype(np.uint32)).view(np.int32) for t in texts]]

    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    copy = F.coalesce(F.md5("text"), F.concat(F.lit("null "), F.col("id").cast("string")))
    sketched = saved(map_batches(texts.withColumn("copy", copy), "text", keys, "keys array<long>"), "near-duplicates")
    distinct = sketched.groupBy("copy").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    firsts = saved(distinct, "near-duplicates")
    buckets = sketched.join(firsts.select("id"), "id").select(F.explode("keys").alias("bucket"), "id")

    def shingle_sets(ids: DataFrame) -> DataFrame:
        # Sets, not texts, meet the ids, and only those that most likely have one.
        return map_batches(probably_in(texts, "id", ids), "text", sets, "shingles array<int>").join(ids, "id")

    found = all_components(buckets, shingle_sets, threshold, "near-duplicates")
    classes = firsts.join(found, "id", "left").select("copy", F.coalesce("component", "id").alias("class"), "copies")
    return sketched.select("id", "copy").join(classes, "copy").select(F.col("id").alias("doc"), "class", "copies")


def one_of_each(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with the first document of each near-duplicate class; rows with a null id stay."""
    known = docs.where(docs[id_col].isNotNull())
    classes = near_duplicate_classes(known, id_col, **options)
    dropped = classes.where(F.col("doc") != F.col("class")).select(F.col("doc").alias(id_col))
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)
