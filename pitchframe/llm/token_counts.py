"""Token counts of texts under a unigram vocabulary, without building the tokens."""

from __future__ import annotations

import math
import re
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame

from pitchframe.llm.batches import WordCache, map_values

SPACE = "▁"
UNKNOWN_PENALTY = 10.0


def read_pieces(path: str) -> tuple[tuple[str, float], ...]:
    """Pieces and log-probabilities of a SentencePiece model file.

    A unigram model has them as they are.  A merge-ranked (BPE) model has the
    merge's number instead; by Zipf's law the piece of rank r then gets
    -ln(r + 1), which keeps frequent pieces likely.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usual = [i for i in range(model.get_piece_size()) if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i))]
    scores = [model.get_score(i) for i in usual]
    ranked = all(s == int(s) and s <= 0 for s in scores)
    return tuple((model.id_to_piece(i), -math.log1p(-s) if ranked else s) for i, s in zip(usual, scores))


class UnigramCounter:
    """Counts the pieces of the most likely segmentation of a text.

    Each place of a word keeps the best score and the number of pieces that
    lead there.  Ties go to the piece that starts first, and a character
    without a piece of its own costs the lowest score less a penalty and
    counts as its UTF-8 bytes.  No piece runs over the start of a new word, so
    words are independent and their counts are remembered.
    """

    def __init__(self, pieces: tuple[tuple[str, float], ...]):
        self.places = ahocorasick.Automaton()
        for piece, score in pieces:
            self.places.add_word(piece, (len(piece), score))
        self.places.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.single = {piece for piece, _ in pieces if len(piece) == 1}
        self.crossing = any(SPACE in piece.lstrip(SPACE) for piece, _ in pieces)
        self.words = re.compile(f"{SPACE}(?:{SPACE}*[^{SPACE}]+|{SPACE}*)")
        self.known = WordCache(lambda word: self.word_count(SPACE + word))

    def word_count(self, word: str) -> int:
        """Number of pieces of one word with its leading spaces."""
        best, pieces = [0.0] + [-math.inf] * len(word), [0] * (len(word) + 1)
        odd = [i for i, c in enumerate(word) if c not in self.single]
        passed = 0
        for last, (size, score) in self.places.iter(word):
            while passed < len(odd) and odd[passed] < last:
                self._pass_unknown(word, odd[passed], best, pieces)
                passed += 1
            total = best[last + 1 - size] + score
            if total > best[last + 1]:
                best[last + 1] = total
                pieces[last + 1] = pieces[last + 1 - size] + 1
        for i in odd[passed:]:
            self._pass_unknown(word, i, best, pieces)
        return pieces[-1]

    def _pass_unknown(self, word: str, i: int, best: list[float], pieces: list[int]) -> None:
        if best[i] + self.unknown > best[i + 1]:
            best[i + 1] = best[i] + self.unknown
            pieces[i + 1] = pieces[i] + len(word[i].encode())

    def count(self, text: str) -> int:
        if not text:
            return 0
        if self.crossing:
            return self.word_count(SPACE + text.replace(" ", SPACE))
        known = self.known.bounded()
        if "  " not in text and SPACE not in text and text[0] != " " != text[-1]:
            return sum(map(known.__getitem__, text.split(" ")))
        return sum(known[word[1:]] for word in self.words.findall(SPACE + text.replace(" ", SPACE)))


@lru_cache(2)
def _counter(pieces: tuple[tuple[str, float], ...]) -> UnigramCounter:
    return UnigramCounter(pieces)


def count_tokens(docs: DataFrame, pieces: tuple[tuple[str, float], ...], text_col: str = "text") -> DataFrame:
    """Replace the text by ``n_tokens``; whole texts count, a null or empty text has none."""
    def make():
        # Finding the counter hashes the whole vocabulary, so this is done once a task.
        count = _counter(pieces).count
        return lambda text: (count(text or ""),)

    return map_values(docs, text_col, make, "n_tokens long")
