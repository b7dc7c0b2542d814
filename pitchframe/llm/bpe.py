"""Byte-level BPE: texts to token ids and back."""

from __future__ import annotations

import base64
from functools import lru_cache

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from pitchframe.llm.batches import WordCache, map_values

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class BytePairCodec:
    """Encodes by ranks without replaying merges.

    A split of a word into tokens is the one that merging gives exactly if
    merging would leave each two neighbours apart.  An Aho-Corasick automaton
    over the bytes (as Latin-1 characters) finds the longest token at a place;
    its prefixes follow, longest first, and a place from which no token fits
    is not entered again, so the work is linear in the word's length.
    """

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        self.tokens = _tokens(rank_file)
        self.ranks = {token: rank for rank, token in self.tokens.items()}
        self.words = regex.compile(pattern)
        self.places = ahocorasick.Automaton()
        self.shorter: dict[int, int | None] = {}
        for token, rank in self.ranks.items():
            self.places.add_word(token.decode("latin-1"), rank)
            prefixes = (self.ranks.get(token[:n]) for n in range(len(token) - 1, 0, -1))
            self.shorter[rank] = next((r for r in prefixes if r is not None), None)
        self.places.make_automaton()
        self.known = WordCache(lambda word: b"".join(i.to_bytes(4, "little") for i in self.word_ids(word.encode())))
        self.halves = lru_cache(None)(self._halves)
        self.apart = lru_cache(300_000)(self._stay_apart)

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for a single byte."""
        data = self.tokens[token]
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 2:
            _, i = min((self.ranks.get(a + b, len(self.ranks) + 256), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives these two tokens.

        Undoes the merges beside the seam, latest first.  The tokens would not
        have formed if a pair at the seam could merge before the merge undone
        last; of equal ranks the leftmost goes first.
        """
        tokens, ranks, halves = self.tokens, self.ranks, self.halves
        before = len(ranks) + 256
        while True:
            if ranks.get(tokens[left] + tokens[right], before) < before:
                return False
            inner, outer = halves(left), halves(right)
            if inner and (left > right or not outer):
                before, left = left, inner[1]
            elif outer:
                before, right = right + 1, outer[0]
            else:
                return True

    def word_ids(self, word: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        if word in self.ranks:
            return [self.ranks[word]]
        letters, tokens, apart = word.decode("latin-1"), self.tokens, self.apart
        path: list[int] = []
        closed: set[int] = set()
        at, before, size = 0, None, len(word)
        token = next(self.places.iter_long(letters))[1]
        while at < size:
            end = at + len(tokens[token])
            if end not in closed and (before is None or apart(before, token)):
                path.append(token)
                at, before = end, token
                token = next(self.places.iter_long(letters, at))[1] if at < size else None
                continue
            token = self.shorter[token]
            while token is None:
                closed.add(at)
                last = path.pop()
                at -= len(tokens[last])
                before = path[-1] if path else None
                token = self.shorter[last]
        return path

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.known.bounded().__getitem__, self.words.findall(text)))


def decode(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    """The bytes that packed token ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(2)
def _tokens(rank_file: bytes) -> dict[int, bytes]:
    return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, rank_file.splitlines())}


@lru_cache(2)
def _codec(rank_file: bytes) -> BytePairCodec:
    return BytePairCodec(rank_file)


def read_ranks(path: str) -> bytes:
    """The rank file of a vocabulary: one line of base64 token and rank each."""
    with open(path, "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, ranks: bytes, text_col: str = "text") -> DataFrame:
    """Replace the text by ``n_tokens`` and ``ids``, packed little-endian 32-bit token ids.

    Whole texts are encoded, without special tokens.  A null text counts as
    empty and has no tokens.
    """
    def make():
        codec = _codec(ranks)

        def one(text):
            ids = codec.encode(text or "")
            return len(ids) // 4, ids

        return one

    return map_values(docs, text_col, make, "n_tokens long, ids binary")


def decode_ids(encoded: DataFrame, ranks: bytes, ids_col: str = "ids") -> DataFrame:
    """Replace packed token ids by ``decoded``, the UTF-8 bytes of the text."""
    return map_values(encoded, ids_col, lambda: lambda ids: (decode(ids or b"", _tokens(ranks)),), "decoded binary")
