"""Alignment of two tokenizers over the same texts."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.batches import map_batches
from pitchframe.llm.bpe import SPLIT_PATTERN
from pitchframe.llm.storage import saved

SPACE = "▁"
#: White space of this length is more than the encoder's own split can take.
LONG_BLANK = re.compile(r"\s{5000}")
PART = 1 << 18
#: Both tokenizers start a new token at a single space between two words.
CUT = re.compile(r"(?<=\S) (?=\S)")


@dataclass(frozen=True)
class Vocabularies:
    """The files of a byte-level BPE (A, ``tokenizers`` JSON) and of a SentencePiece model (B)."""

    a: str
    b: bytes

    @staticmethod
    def read(a_path: str, b_path: str) -> "Vocabularies":
        with open(a_path, encoding="utf-8") as a, open(b_path, "rb") as b:
            return Vocabularies(a.read(), b.read())


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable Latin-1 stands for itself, the rest follows from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Aligner:
    """Encodes texts with both tokenizers and groups the tokens that cover the same bytes."""

    def __init__(self, files: Vocabularies):
        import sentencepiece
        import tiktoken

        self.b = sentencepiece.SentencePieceProcessor(model_proto=files.b)
        letters, rules = _byte_letters(), json.loads(files.a)
        special = {t["content"] for t in rules["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in rules["model"]["vocab"].items() if token not in special}
        merged = [rules["model"]["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in rules["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the byte-level vocabulary is not numbered in the order of its merges")
        self.a = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.word = tiktoken.Encoding("word", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b_bytes = [self._piece_bytes(i) for i in range(self.b.get_piece_size())]
        self.sizes = np.array([len(t) for t in self.a_bytes + self.b_bytes])
        # A token as it stands in the list of groups, after each of the separators.
        numbers = [*range(len(self.a_bytes)), *range(len(self.b_bytes))]
        self.written = [f"{mark}{i}" for mark in ",|;" for i in numbers]

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode()

    def encode_a(self, text: str) -> list[int]:
        if len(text) > 5000 and LONG_BLANK.search(text):
            return [i for word in regex.findall(SPLIT_PATTERN, text) for i in self.word.encode_ordinary(word)]
        return self.a.encode_ordinary(text)

    def align(self, texts: list[str]) -> tuple[list[tuple[int, int, int]], np.ndarray, np.ndarray, list[str]]:
        """Token and group counts, linked pairs, their text's number and the written groups of non-empty texts.

        All tokens of all texts are laid end to end, ordered by where they
        start; a group ends where a token starts at or after the end of all
        earlier ones.  Tokens that end together can only be the last ones of a
        group, so each group links its last A token with its last B token.
        """
        raw = [b" " + t.encode() for t in texts]
        a = [self.encode_a(" " + t) for t in texts]
        b = self.b.encode(texts, num_threads=1)
        good = [b"".join(map(self.a_bytes.__getitem__, x)) == r == b"".join(map(self.b_bytes.__getitem__, y)) for x, y, r in zip(a, b, raw)]
        a, b = [x if g else [] for x, g in zip(a, good)], [y if g else [] for y, g in zip(b, good)]
        n_a, n_b = [len(x) for x in a], [len(y) for y in b]
        first = np.fromiter(chain.from_iterable(a), np.int64, sum(n_a))
        second = np.fromiter(chain.from_iterable(b), np.int64, sum(n_b)) + len(self.a_bytes)
        if not len(first):
            return [(0, 0, 0)] * len(texts), np.zeros(0, np.int64), np.zeros(0, np.int64), [None] * len(texts)
        ids = np.concatenate((first, second))
        ends = np.concatenate((np.cumsum(self.sizes[first]), np.cumsum(self.sizes[second])))
        starts, is_b = ends - self.sizes[ids], np.arange(len(ids)) >= len(first)
        order = np.lexsort((is_b, starts))
        reached = np.maximum.accumulate(ends[order])
        breaks = np.concatenate(([True], starts[order][1:] >= reached[:-1]))
        group = np.empty(len(ids), np.int64)
        group[order] = np.cumsum(breaks) - 1
        order = np.lexsort((starts, is_b, group))
        ids, is_b, group = ids[order], is_b[order], group[order]
        new_group = np.concatenate(([True], group[1:] != group[:-1]))
        turn = np.concatenate(([False], is_b[1:] & ~is_b[:-1]))
        last_b = np.concatenate((new_group[1:], [True]))
        last_a = np.concatenate((turn[1:], [False]))
        pairs = (ids[last_a] << 32) | (ids[last_b] - len(self.a_bytes))
        marks = np.where(new_group, 2, np.where(turn, 1, 0))
        words = (marks * len(self.sizes) + ids).tolist()
        bounds = np.concatenate(([0], np.cumsum(np.add(n_a, n_b))))
        groups = np.concatenate(([0], np.cumsum(new_group)))[bounds]
        written = ["".join(map(self.written.__getitem__, words[x:y])) if g else None for x, y, g in zip(bounds, bounds[1:], good)]
        return list(zip(n_a, n_b, np.diff(groups).tolist())), pairs, np.repeat(np.arange(len(texts)), np.diff(groups)), written

    def rows(self, texts: list[str | None]) -> list[list]:
        """Columns of ``align_tokenizers`` before the corpus counts are known.

        Long texts go through in parts that both tokenizers treat alike, so
        memory is bounded by the part, not the text or the batch.
        """
        counts, digests = np.zeros((len(texts), 3), np.int64), [hashlib.sha256() for _ in texts]
        links: list[list[np.ndarray]] = [[] for _ in texts]
        failed = set()
        for numbers, parts in _parted(texts):
            found, pairs, of, written = self.align(parts)
            bounds = np.searchsorted(of, np.arange(len(parts) + 1))
            for k, i in enumerate(numbers):
                if written[k] is None:
                    failed.add(i)
                    continue
                links[i].append(pairs[bounds[k] : bounds[k + 1]])
                digests[i].update((written[k] if counts[i, 0] else written[k][1:]).encode())
                counts[i] += found[k]
        for i in failed:
            counts[i], links[i] = 0, []
        held = [np.unique(np.concatenate(x), return_counts=True) if x else (np.zeros(0, np.int64),) * 2 for x in links]
        written = [d.hexdigest() if n else "" for d, n in zip(digests, counts[:, 0])]
        return [*counts.T, written, [p for p, _ in held], [n for _, n in held]]


def _parted(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Parts of the texts, with the texts' numbers, in lists of about ``PART`` characters."""
    numbers, parts, size = [], [], 0
    for i, text in enumerate(texts):
        at = 0
        while at < len(text or ""):
            cut = CUT.search(text, at + PART) if len(text) - at > PART else None
            end = cut.start() if cut else len(text)
            numbers.append(i)
            parts.append(text[at:end])
            size += end - at
            at = end + 1
            if size >= PART:
                yield numbers, parts
                numbers, parts, size = [], [], 0
    if parts:
        yield numbers, parts


@lru_cache(1)
def _aligner(files: Vocabularies) -> Aligner:
    return Aligner(files)


def align_tokenizers(docs: DataFrame, files: Vocabularies, text_col: str = "text") -> DataFrame:
    """Replace the text by its tokens' alignment; the other columns pass through as struct ``row``.

    New columns: n_a, n_b (tokens), n_groups, groups_sha256 (a digest of all
    groups), pairs and times (the linked tokens, A's id in the upper half of a
    long, and how often the text links them).  Texts that are null, empty or
    not covered exactly by both tokenizers have zeros and an empty digest.
    """
    shared = docs.sparkSession.sparkContext.broadcast(files)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns if c != text_col]).alias("row"), docs[text_col].alias("text"))
    return map_batches(rows, "text", lambda: _aligner(shared.value).rows,
                       "n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<long>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often the corpus links each pair, and the most that any pair of the same B token has: (pair, links, most).

    Of two linked tokens one ends with the other's bytes, so there are no more
    pairs than the two vocabularies have bytes, however large the corpus.
    """
    each = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("p"))
    summed = each.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("links")).withColumn("b", F.col("pair").bitwiseAND(F.lit(2**32 - 1)))
    most = summed.groupBy("b").agg(F.max("links").alias("most"))
    return summed.join(most, "b").select("pair", "links", "most")


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add n_links, n_best and count_sum to aligned texts, in place of their pairs.

    ``n_best`` counts links whose pair is the corpus's most frequent one for
    its B token (ties included), ``count_sum`` adds up the pairs' counts.
    """
    table = counts.orderBy("pair").toArrow()
    shared = aligned.sparkSession.sparkContext.broadcast([table[c].to_numpy() for c in ("pair", "links", "most")])
    kept = [f for f in aligned.schema if f.name not in ("pairs", "times")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, links, most = shared.value
        for batch in batches:
            lists = batch.column("pairs")
            size = lists.value_lengths().to_numpy(zero_copy_only=False)
            times = batch.column("times").flatten().to_numpy(zero_copy_only=False)
            at = np.searchsorted(pair, lists.flatten().to_numpy(zero_copy_only=False))
            bounds = np.concatenate(([0], np.cumsum(size))).astype(np.int64)
            sums = [np.diff(np.concatenate(([0], np.cumsum(x)))[bounds]) for x in (times, times * (links[at] == most[at]), times * links[at])]
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in kept] + [pa.array(s, pa.int64()) for s in sums],
                                             names=[f.name for f in kept] + ["n_links", "n_best", "count_sum"])

    schema = aligned.drop("pairs", "times").schema
    for name in ("n_links", "n_best", "count_sum"):
        schema = schema.add(name, "long")
    return aligned.mapInArrow(run, schema)


def compare_tokenizers(docs: DataFrame, files: Vocabularies, text_col: str = "text") -> DataFrame:
    """Alignment of every text with its links scored by the whole corpus (see ``align_tokenizers``, ``score_links``)."""
    aligned = saved(align_tokenizers(docs, files, text_col), "alignment")
    return score_links(aligned, pair_counts(aligned))
