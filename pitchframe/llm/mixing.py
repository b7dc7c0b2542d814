"""Mixing of sources to target shares by repeating documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.llm.storage import discard, saved

MOST_REPEATS = 3.0
SEEDS = 32


def count_words(text: str):
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Target size per source: (source, source_size, target) from (source, source_size).

    Sources in code point order, null last, take the weights in turn.  All
    targets sum to the sum of sizes, and none is above ``most_repeats`` times
    its source's size.  Sharing a capped source's excess again and again ends
    where every source has min(cap, level x weight) for one common level; with
    sources ordered by cap / weight, running sums give that level directly.
    The windows see one row per source, not per document.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights))
    caps = sizes.withColumn("weight", weight).withColumn("cap", most_repeats * F.col("source_size"))
    ranked = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before, everything = ranked.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = caps.withColumn("level", left / open_weight)
    fits = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything)
    target = F.least(F.col("cap"), F.coalesce(fits, F.lit(0.0)) * F.col("weight"))
    return level.select("source", "source_size", target.alias("target"))


def _copies(key: Column, seed: Column, rate: Column) -> Column:
    """Copies of a document at a rate: its whole part, and one more with the fraction's probability."""
    draw = F.shiftrightunsigned(F.xxhash64(seed, key), 11) / F.lit(float(2**53))
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def repeat_counts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: tuple[float, ...] = (1, 2, 3), most_repeats: float = MOST_REPEATS, seeds: int = SEEDS,
) -> DataFrame:
    """How often the mix takes each document: (row, size, source_size, target, copies).

    ``row`` holds all columns of the document.  A source's rate is its target
    over its size; each document is taken floor(rate) times, and once more
    with probability equal to the fraction, decided by a hash of its id and
    text, so reruns agree.  In a source of few or very unequal documents one
    draw can land far from the target, so the words that each of ``seeds``
    hash seeds would take are summed, and every source uses its closest seed.
    A null or empty text has size 0; a source without words has rate 0.  Null
    sources form one source of their own.
    """
    key = F.xxhash64(docs[id_col], docs[text_col])
    sized = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[source_col].alias("source"), count_words(text_col).alias("size"), key.alias("key"))
    slim = saved(sized.select("source", "size", "key"), "mixing")
    targets = saved(source_targets(slim.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats), "mixing")
    rates = targets.select(
        F.col("source").alias("of"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.least(F.lit(most_repeats), F.col("target") / F.col("source_size"))).otherwise(0.0).alias("rate"))
    same = F.col("source").eqNullSafe(F.col("of"))

    tried = slim.where("size > 0").join(rates, same).withColumn("seed", F.explode(F.sequence(F.lit(0), F.lit(seeds - 1))))
    taken = tried.groupBy("of", "target", "seed").agg(F.sum(F.col("size") * _copies(F.col("key"), F.col("seed"), F.col("rate"))).alias("taken"))
    best = taken.groupBy(F.col("of").alias("best_of")).agg(F.min_by("seed", F.struct(F.abs(F.col("taken") - F.col("target")), "seed")).alias("seed"))
    chosen = saved(rates.join(best, F.col("of").eqNullSafe(F.col("best_of")), "left").drop("best_of"), "mixing")
    discard(slim, targets)
    copies = _copies(F.col("key"), F.coalesce("seed", F.lit(0)), F.col("rate"))
    return sized.join(chosen, same, "left").select("row", "size", "source_size", "target", copies.alias("copies"))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it (see ``repeat_counts``)."""
    taken = repeat_counts(docs, **options).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
