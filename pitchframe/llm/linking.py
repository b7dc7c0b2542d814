"""Similar items from shared buckets: verified links and their connected components.

Items that share a banding bucket are candidates.  Comparing all pairs of a
bucket would cost the square of its size, so a bucket's members are compared
with a few hubs first, which joins most of a large group of copies:

1. Each bucket's smallest id is compared with every other member.
2. In buckets that still hold several components, the members outside the
   largest one are compared with that component's smallest id and with one of
   themselves, another one each time, until less than a fiftieth of a turn's
   comparisons finds a link.
3. All members still outside a bucket's largest component are compared with
   every member of the other components, so that no link between different
   components is missed.

Each item has a parity sketch: bit i tells whether an odd number of its
shingles hash to i.  Two sketches differ in at most as many bits as the sets
differ in shingles, so a few bit counts remove nearly all hopeless pairs, and
never a link, before any set is read.  Everything is DataFrame code; sets are
compared as arrays in the JVM.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.storage import discard, probably_in, saved

PARITY_WORDS = 16


def components(edges: DataFrame, job: str = "components") -> DataFrame:
    """Connected components of undirected ``edges`` (a, b): one row (id, component) per node.

    ``component`` is the smallest id of its component.  Each pass lets every
    node point its neighbours to the smallest id that it can see, alternating
    between larger and smaller neighbours, until all edges are stars around
    that id; paths shorten by a constant factor in each pass.
    """
    stars = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), job)
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("e"))
        old, stars = stars, saved(smaller.select("e.a", F.col("e.low").alias("b")).where("a <> b").distinct(), job)
        discard(old)
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def parity_sketches(sets: DataFrame) -> DataFrame:
    """(id, n, parity) of each (id, shingles): the number of shingles and the parity sketch, ``PARITY_WORDS`` longs."""
    h = F.col("h")
    bit = F.expr(f"shiftleft(1L, shiftright(h, {PARITY_WORDS.bit_length() - 1}) & 63)")
    words = [F.bit_xor(F.when(h.bitwiseAND(F.lit(PARITY_WORDS - 1)) == i, bit).otherwise(F.lit(0).cast("long"))) for i in range(PARITY_WORDS)]
    return sets.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("h")).groupBy("id", "n").agg(F.array(*words).alias("parity"))


def _could_link(left: str, right: str, threshold: float) -> Column:
    """Whether two sketches (``left.n``, ``left.parity``) leave room for a similarity of ``threshold``."""
    differ = sum(F.bit_count(F.get(f"{left}.parity", F.lit(i)).bitwiseXOR(F.get(f"{right}.parity", F.lit(i)))) for i in range(PARITY_WORDS))
    return differ * (1 + threshold) <= (F.col(f"{left}.n") + F.col(f"{right}.n")) * (1 - threshold) + 1e-6


def similar_pairs(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets have a Jaccard similarity of ``threshold`` or more.

    Only the sets that some pair needs are shuffled.
    """
    needed = probably_in(sets, "id", pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    left = needed.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = needed.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(left, "a").join(right, "b")
    shared = F.size(F.array_intersect("x", "y"))
    total = F.size("x") + F.size("y")
    fits = F.least(F.size("x"), F.size("y")) >= threshold * F.greatest(F.size("x"), F.size("y"))
    # ``shared`` stands once, as a join condition computes each mention anew.
    return both.where(fits & (shared * (1 + threshold) >= threshold * total - 1e-9)).select("a", "b")


def all_components(buckets: DataFrame, shingle_sets: Callable[[DataFrame], DataFrame], threshold: float, job: str) -> DataFrame:
    """Components (id, component) of items, with all links between members of one bucket.

    ``buckets`` has rows (bucket, id); ``shingle_sets`` gets a table of ids and
    returns (id, shingles) with each item's distinct shingle hashes.  Items
    that share no bucket are absent.  An empty input gives an empty result.
    """
    lows = buckets.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    live = saved(buckets.join(lows.select("bucket", "low"), "bucket").distinct(), job)
    found = saved(live.select("id", F.col("id").alias("component")).distinct(), job)
    sets = saved(shingle_sets(found.select("id")), job)
    sketches = saved(parity_sketches(sets), job)

    def linked(pairs: DataFrame) -> DataFrame:
        left, right = sketches.select(F.col("id").alias("a"), F.struct("n", "parity").alias("x")), sketches.select(F.col("id").alias("b"), F.struct("n", "parity").alias("y"))
        likely = saved(pairs.distinct().join(left, "a").join(right, "b").where(_could_link("x", "y", threshold)).select("a", "b"), job)
        links = saved(similar_pairs(likely, sets, threshold), job)
        discard(likely)
        return links

    links = linked(live.where("id <> low").select(F.col("id").alias("a"), F.col("low").alias("b")))
    found = _joined(found, links, job)
    for turn in itertools.count():
        rest = _outside_largest(_open_buckets(live, found))
        peers = rest.groupBy("bucket").agg(F.min_by("id", F.xxhash64("id", F.lit(turn))).alias("peer"))
        # One hub and one peer for each id, from whichever of its buckets.
        chosen = rest.join(peers, "bucket").groupBy("id").agg(F.min("hub").alias("hub"), F.min_by("peer", F.xxhash64("peer", F.lit(turn))).alias("peer"))
        others = chosen.select("id", F.explode(F.array("hub", "peer")).alias("other")).where("id <> other")
        pairs = saved(others.select(F.greatest("id", "other").alias("a"), F.least("id", "other").alias("b")).distinct(), job)
        links = linked(pairs)
        few = 50 * links.count() <= pairs.count()
        found = _joined(found, links, job)
        discard(pairs)
        if few:
            break

    members = saved(_open_buckets(live, found).join(sketches, "id"), job)
    m, c = members.alias("m"), _outside_largest(members).alias("c")
    apart = (F.col("m.bucket") == F.col("c.bucket")) & (F.col("m.component") != F.col("c.component"))
    joined = m.join(c, apart & _could_link("m", "c", threshold))
    likely = saved(joined.select(F.greatest("m.id", "c.id").alias("a"), F.least("m.id", "c.id").alias("b")).distinct(), job)
    found = _joined(found, saved(similar_pairs(likely, sets, threshold), job), job)
    discard(live, sets, sketches, members, likely)
    return found


def _joined(found: DataFrame, links: DataFrame, job: str) -> DataFrame:
    """``found`` (id, component) after joining the components that new ``links`` (a, b) connect; both tables are discarded."""
    if not links.head(1):
        discard(links)
        return found
    first, second = found.select(F.col("id").alias("a"), F.col("component").alias("x")), found.select(F.col("id").alias("b"), F.col("component").alias("y"))
    edges = links.join(first, "a").join(second, "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
    roots = components(edges, job).select(F.col("id").alias("component"), F.col("component").alias("root"))
    done = saved(found.join(roots, "component", "left").select("id", F.coalesce("root", "component").alias("component")), job)
    discard(found, links)
    return done


def _open_buckets(members: DataFrame, found: DataFrame) -> DataFrame:
    """Members (bucket, id, component) of the buckets that hold more than one component."""
    labelled = members.select("bucket", "id").join(found, "id")
    several = labelled.groupBy("bucket").agg(F.min("component").alias("p"), F.max("component").alias("q")).where("p < q")
    return labelled.join(several.select("bucket"), "bucket")


def _outside_largest(members: DataFrame) -> DataFrame:
    """Members outside their bucket's largest component, whose smallest id becomes ``hub``."""
    sizes = members.groupBy("bucket", "component").count()
    largest = sizes.groupBy("bucket").agg(F.max(F.struct("count", "component")).alias("most")).select("bucket", F.col("most.component").alias("hub"))
    return members.join(largest, "bucket").where("component <> hub")
