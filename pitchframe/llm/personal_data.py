"""Personal data in texts: spans of addresses, numbers and accounts."""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame

from pitchframe.llm.batches import map_values

#: Kinds in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "address", "account")
CUES = ("iban", "account number", "account no", "acct", "passport", "social security", "ssn", "customer id", "tax id")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
LETTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+-.")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
FOUR_PARTS = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
NUMBER_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])+")
DIALLED = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
USER_IN_ADDRESS = re.compile(r"://[^\s/@:\"'<>]+(?::[^\s/@\"'<>]*)?@[A-Za-z0-9.-]*[A-Za-z0-9]")
IDENTIFIER = re.compile(r"[ :#=.]{1,4}([A-Z0-9](?:[ -]?[A-Z0-9]){5,33})(?![A-Za-z0-9])")

#: Length of an IBAN by country.
IBAN_SIZES = {country: int(size) for size, countries in {
    "15": "NO", "16": "BE", "18": "DK FI FK FO GL NL SD", "19": "MK SI", "20": "AT BA EE KZ LT LU MN XK",
    "21": "CH HR LI LV", "22": "BG BH CR DE GB GE IE ME RS VA", "23": "AE GI IL IQ OM SO TL",
    "24": "AD CZ ES MD PK RO SA SE SK TN VG", "25": "LY PT ST", "26": "IS TR", "27": "BI DJ FR GR IT MC MR SM",
    "28": "AL AZ BY CY DO GT HN HU LB NI PL SV", "29": "BR EG PS QA UA", "30": "JO KW MU YE", "31": "MT SC", "32": "LC", "33": "RU",
}.items() for country in countries.split()}


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _iban(code: str) -> bool:
    return code[:2].isalpha() and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _iban_end(text: str, start: int, end: int) -> int:
    """Where the IBAN at ``start`` ends by its country's length, if words follow it up to ``end``."""
    size = IBAN_SIZES.get(text[start : start + 2], 0)
    places = [i for i in range(start, end) if text[i].isalnum()]
    return places[size - 1] + 1 if 0 < size < len(places) and places[size] > places[size - 1] + 1 else end


def _lowered(text: str) -> str:
    """The text in lower case with all characters at their places; only the dotted capital I would become two."""
    return text.replace("\u0130", "i").lower()


@lru_cache(1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign in ("@", "+", "://", *"0123456789"):
        found.add_word(sign, ("digit" if sign.isdigit() else sign, len(sign)))
    for cue in CUES:
        found.add_word(cue, ("cue", len(cue)))
    found.make_automaton()
    return found


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind, end) of a text in order, ``kind`` being a place in ``KINDS``.

    An automaton finds the anchors: at-signs, plus signs, schemes, digits and
    words that announce an identifier in any case.  A parser for each kind expands an
    anchor to its whole span and checks it.  Spans of a kind do not overlap;
    a span that fails its check is passed over as a whole.
    """
    spans: list[tuple[int, int, int]] = []
    past = [0] * len(KINDS)
    digit_before = -2

    def take(kind: int, start: int, end: int, holds: bool = True) -> None:
        past[kind] = end
        if holds:
            spans.append((start, kind, end))

    for last, (anchor, size) in _anchors().iter(_lowered(text)):
        at = last + 1 - size
        if anchor == "digit":
            starts_run = digit_before != at - 1
            digit_before = at
            if not starts_run:
                continue
            if at >= past[1] and (m := FOUR_PARTS.match(text, at)):
                take(1, at, m.end(), all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split(".")))
            if at >= past[2] and (m := NUMBER_GROUPS.match(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                take(2, at, m.end(), 12 <= len(digits) <= 19 and _luhn(digits))
        elif anchor == "@":
            start = at
            while start > past[0] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                take(0, start, m.end())
        elif anchor == "+":
            if at >= past[3] and (m := DIALLED.match(text, at)):
                take(3, at, m.end(), 9 <= sum(c.isdigit() for c in m[0]) <= 15)
        elif anchor == "://":
            start = at
            while start > past[4] and text[start - 1] in LETTERS:
                start -= 1
            if start < at and (m := USER_IN_ADDRESS.match(text, at)):
                take(4, start, m.end())
        elif at >= past[5] and (at == 0 or not text[at - 1].isalnum()) and (m := IDENTIFIER.match(text, last + 1)):
            is_iban = text[at : last + 1].lower() == "iban"
            end = _iban_end(text, m.start(1), m.end(1)) if is_iban else m.end(1)
            code = text[m.start(1) : end].replace(" ", "").replace("-", "")
            take(5, m.start(1), end, _iban(code) if is_iban else sum(c.isdigit() for c in code) >= 6)
    return sorted(spans)


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by ``spans``, an array of (start, kind, end) in code points, end exclusive.

    Whole texts are searched; a null or empty text has no spans.
    """
    def one(text):
        return ([{"start": s, "kind": KINDS[k], "end": e} for s, k, e in find_spans(text)] if text else [],)

    return map_values(docs, text_col, lambda: one, "spans array<struct<start:long,kind:string,end:long>>")
