"""Removal of repeated and nearly repeated lines across a corpus."""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.linking import all_components
from pitchframe.llm.storage import probably_in, saved, split_by_ids

SHINGLE = 5


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row (doc, pos, line, id) per line with a visible character."""
    lines = docs.select(F.col(id_col).alias("doc"), F.posexplode(F.split(text_col, "\n")).alias("pos", "line"))
    return lines.where(F.col("line").rlike(r"\S")).withColumn("id", F.xxhash64("line"))


def _signed_lines(lines: DataFrame, bands: int, rows: int, seed: int) -> DataFrame:
    """One row (id, doc, pos, keys) per distinct line: its first place and its bucket in each band.

    A MinHash coordinate is the smallest of the middle bits of the shingle
    hashes times a fixed odd number, which orders them anew.  UTF-16 bytes make a shingle a slice at a known offset, whatever
    the line's length.  Lines meet in one shuffle, which their shingles reuse.
    """
    draw = random.Random(seed)
    factors = [2**30 + 2 * draw.getrandbits(29) + 1 for _ in range(bands * rows)]
    distinct = lines.groupBy("id").agg(F.min(F.struct("doc", "pos")).alias("at"), F.first("line").alias("line"))
    coded = distinct.select("id", "at.doc", "at.pos", F.encode("line", "UTF-16BE").alias("b"))
    places = coded.select("id", "doc", "pos", "b", F.explode(F.sequence(F.lit(0), _last_shingle(F.col("b")))).alias("i"))
    hashed = places.select("id", "doc", "pos", F.hash(F.substring("b", 2 * F.col("i") + 1, F.lit(2 * SHINGLE))).cast("long").alias("h"))
    signature = hashed.groupBy("id", "doc", "pos").agg(*[F.min((F.col("h") * F.lit(a)).bitwiseAND(F.lit(2**40 - 1))).alias(f"m{k}") for k, a in enumerate(factors)])
    keys = [F.xxhash64(F.lit(b), *[f"m{b * rows + r}" for r in range(rows)]) for b in range(bands)]
    return signature.select("id", "doc", "pos", F.array(*keys).alias("keys"))


def _last_shingle(b: Column) -> Column:
    return F.greatest(F.lit(0), (F.length(b) / 2).cast("int") - SHINGLE)


def _all_shingles(lines: DataFrame) -> DataFrame:
    """(id, shingles): hashes of all distinct character shingles of each line.

    The outer function holds the line's bytes, which would otherwise be copied
    from the row for each shingle.
    """
    def hashes(b: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), _last_shingle(b)), lambda i: F.hash(F.substring(b, 2 * i + 1, F.lit(2 * SHINGLE))))

    return lines.select("id", F.array_distinct(F.transform(F.array(F.encode("line", "UTF-16BE")), hashes)[0]).alias("shingles"))


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8, bands: int = 8, rows: int = 5, seed: int = 7,
) -> DataFrame:
    """Keep one line of each group of equal or nearly equal lines in the whole corpus.

    Lines whose signatures agree in one of the ``bands`` are candidates; an
    exact Jaccard similarity of ``threshold`` between all their character
    shingles links them, and connected lines are a group.  The line that stays
    is the first one of the document with the smallest id.  Lines without a
    visible character separate paragraphs and stay as they are.  Returns (row,
    text, lines, kept) per input row: its other columns as a struct, the
    remaining text, and the counts of lines before and after.  A null text
    stays null with counts of 0, an empty text stays empty; a document whose
    lines all stand elsewhere gets an empty text.  Ids must be unique; rows
    with a null id are returned unchanged.
    """
    lines = _lines(docs.where(F.col(id_col).isNotNull()), id_col, text_col)
    table = saved(_signed_lines(lines, bands, rows, seed), "line-dedup")

    def sets(ids: DataFrame) -> DataFrame:
        near = probably_in(lines.select("id", "line"), "id", ids).groupBy("id").agg(F.first("line").alias("line"))
        return _all_shingles(near.join(ids, "id"))

    groups = all_components(table.select(F.explode("keys").alias("bucket"), "id"), sets, threshold, "line-dedup")
    first = table.select("id", F.struct("doc", "pos").alias("at"))
    grouped = first.join(groups, "id")
    best = grouped.groupBy("component").agg(F.min("at").alias("best"))
    moved = saved(grouped.join(best, "component").where("at <> best").select("id", "best"), "line-dedup")
    keepers = first.join(moved, "id", "left").select("id", F.coalesce("best", "at").alias("at"))
    repeated = lines.select("id", F.struct("doc", "pos").alias("own")).join(keepers, "id").where("own <> at")
    dropped = saved(repeated.groupBy("own.doc").agg(F.collect_list("own.pos").alias("places")), "line-dedup")
    others = [docs[c] for c in docs.columns if c != text_col]
    return _rebuilt(docs.select(docs[id_col].alias("doc"), F.split(text_col, "\n").alias("parts"), F.struct(*others).alias("row")), dropped)


def with_unique_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """``docs`` with the same columns, its texts without repeated lines (see ``drop_repeated_lines``)."""
    done = drop_repeated_lines(docs, id_col, text_col, threshold)
    return done.select(*[F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])


def _rebuilt(parts: DataFrame, dropped: DataFrame) -> DataFrame:
    """The texts without the lines at the ``places`` of (doc, places); only texts that may lose a line are shuffled."""
    touched, whole = split_by_ids(parts, "doc", dropped.select("doc"))
    every = F.sequence(F.lit(0), F.size("parts") - 1)
    left = F.array_except(every, F.coalesce("places", F.array().cast("array<int>")))
    known = F.col("parts").isNotNull()
    cut = touched.join(dropped, "doc", "left").withColumn("left", left).select(
        "row", F.when(known, F.array_join(F.transform("left", lambda i: F.get("parts", i)), "\n")).alias("text"), "parts", F.size("left").alias("kept"))
    both = cut.unionByName(whole.select("row", F.array_join("parts", "\n").alias("text"), "parts", F.size("parts").alias("kept")))
    return both.select("row", "text", F.when(known, F.size("parts")).otherwise(0).alias("lines"), F.when(known, F.col("kept")).otherwise(0).alias("kept"))
