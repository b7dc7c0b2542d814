"""Language of texts from n-gram filters that answer for all languages at once."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.llm.batches import map_batches
from pitchframe.llm.storage import saved

GRAM = 4
SLOTS = 1 << 20
CHUNK = 1 << 20  # characters of one text in a piece
GATHERED = 1 << 17  # characters of several texts in a piece
UNDETERMINED = "und"


@lru_cache(1)
def _letters() -> np.ndarray:
    """Lower-case code point of each letter, 0 for all else."""
    folded = np.zeros(sys.maxunicode + 1, np.uint32)
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if char.isalpha():
            folded[code] = ord(char.lower()[0])
    return folded


def gram_hashes(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the letter n-grams of whole texts, in bounded pieces: (hashes, bounds).

    The n-grams of text i in a piece are ``hashes[bounds[i]:bounds[i + 1]]``.
    Other characters than letters count as word ends; n-grams that have
    fewer than two letters are left out.
    """
    def hashed(parts: list[tuple[int, str]]) -> tuple[np.ndarray, np.ndarray]:
        codes = _letters()[np.frombuffer(" ".join(["", *(p for _, p in parts), " " * GRAM]).encode("utf-32-le", "surrogatepass"), np.uint32)].astype(np.uint64)
        n = len(codes) - GRAM + 1
        h, blank = np.zeros(n, np.uint64), np.zeros(n, np.uint8)
        for j in range(GRAM):
            h = (h + codes[j : j + n]) * np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(29)
            blank += codes[j : j + n] == 0
        keep = blank <= GRAM - 2
        kept = np.concatenate(([0], np.cumsum(keep)))
        sizes = np.zeros(len(texts), np.int64)
        for i, p in parts:
            sizes[i] += len(p) + 1
        return h[keep], kept[np.minimum(np.concatenate(([0], np.cumsum(sizes))), n)]

    parts, size = [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text or ""), CHUNK):
            part = text[max(0, at - GRAM + 1) : at + CHUNK]
            if size + len(part) > GATHERED and parts:
                yield hashed(parts)
                parts, size = [], 0
            parts.append((i, part))
            size += len(part)
    if parts:
        yield hashed(parts)


def _slots(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return hashes & np.uint64(SLOTS - 1), (hashes >> np.uint64(40)) & np.uint64(SLOTS - 1)


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters of all languages, sliced by slot: bit l of a slot belongs to language l."""

    languages: tuple[str, ...]
    slots: np.ndarray
    false_rate: np.ndarray
    usual: int

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Best language and the share of the text's n-grams that it knows."""
        hits, total = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for hashes, bounds in gram_hashes(texts):
            first, second = _slots(hashes)
            known = self.slots[first] & self.slots[second]
            total += np.diff(bounds)
            for k in range(len(self.languages)):
                member = (known[:, k // 8] >> (k % 8)) & 1
                hits[:, k] += np.diff(np.concatenate(([0], np.cumsum(member, dtype=np.int64)))[bounds])
        true = np.clip((hits - total[:, None] * self.false_rate) / (1 - self.false_rate), 0, None)
        best = np.where(true.max(1, initial=0) > 0, true.argmax(1), self.usual) if self.languages else np.zeros(len(texts), int)
        score = np.minimum(1.0, true[np.arange(len(texts)), best] / np.maximum(total, 1)) if self.languages else total * 0
        letters = [bool(t) and bool(self.languages) and (n > 0 or any(map(str.isalpha, t))) for t, n in zip(texts, total)]
        return [self.languages[b] if x else UNDETERMINED for b, x in zip(best, letters)], [float(s) if x else 0.0 for s, x in zip(score, letters)]


def learn_languages(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", texts_per_language: int = 2000, grams_per_language: int = 20000, least_share: float = 0.1,
) -> LanguageFilters:
    """Build the filters from a bounded sample of labelled texts.

    About ``texts_per_language`` whole texts of each language are drawn by a
    hash; its ``grams_per_language`` most frequent n-grams go into its filter.  An n-gram
    whose rate is below ``least_share`` of its rate in another language is left
    out: it comes from quotations and wrong labels.
    Rows without a text or language are left out.
    """
    rows = labelled.select(labelled[lang_col].alias("lang"), labelled[text_col].alias("text")).where("lang is not null and text is not null")
    counts = saved(rows.groupBy("lang").agg(F.count("*").alias("n")), "language").withColumnRenamed("lang", "of")
    draw = F.shiftrightunsigned(F.xxhash64("text"), 11) / F.lit(float(2**53))
    sample = rows.join(counts, F.col("lang") == F.col("of")).where(draw < texts_per_language / F.col("n")).select("lang", "text")

    def grams():
        def one(texts):
            found = [np.zeros(0, np.uint64)] * len(texts)
            for hashes, bounds in gram_hashes(texts):
                found = [np.concatenate((f, hashes[a:b])) if b > a else f for f, a, b in zip(found, bounds, bounds[1:])]
            pairs = [np.unique(f, return_counts=True) for f in found]
            return [[h.view(np.int64) for h, _ in pairs], [n for _, n in pairs]]

        return one

    each = map_batches(sample, "text", grams, "grams array<long>, counts array<long>")
    each = each.select("lang", F.explode(F.arrays_zip("grams", "counts")).alias("g"))
    summed = each.groupBy("lang", F.col("g.grams").alias("gram")).agg(F.sum("g.counts").alias("n"))
    # The sample bounds what each of these windows sees.
    rated = summed.withColumn("rate", F.col("n") / F.sum("n").over(Window.partitionBy("lang")))
    rated = rated.withColumn("highest", F.max("rate").over(Window.partitionBy("gram")))
    own = rated.where(F.col("rate") >= least_share * F.col("highest"))
    top = own.withColumn("k", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
    learned = top.where(F.col("k") <= grams_per_language).groupBy("lang").agg(F.collect_list("gram").alias("grams"), F.sum("n").alias("n")).orderBy("lang").collect()
    slots = np.zeros((SLOTS, len(learned) // 8 + 1), np.uint8)
    for k, row in enumerate(learned):
        for place in _slots(np.array(row["grams"], np.int64).view(np.uint64)):
            slots[place, k // 8] |= 1 << (k % 8)
    filled = np.array([((slots[:, k // 8] >> (k % 8)) & 1).mean() for k in range(len(learned))])
    usual = max(range(len(learned)), key=lambda k: learned[k]["n"], default=0)
    return LanguageFilters(tuple(r["lang"] for r in learned), slots, filled**2, usual)


def identify_languages(docs: DataFrame, filters: LanguageFilters, text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """Replace the text by ``lang_pred`` and ``score``, the share of its n-grams that the language knows, or add them if ``keep_text``.

    Whole texts count.  A null text, or one without a letter, is ``und`` with
    score 0; letters that no language knows get the most common language with
    score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    return map_batches(docs, text_col, lambda: shared.value.predict, "lang_pred string, score double", keep_text)
