"""Scalar column expressions shared by the jobs.

All functions return ``pyspark.sql.Column`` objects built from Spark's
built-in functions, so they stay inside whole-stage code generation.
Time helpers work on epoch values and never depend on the session time zone.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Tab to carriage return, the four separator controls, and all Unicode spaces and separators.
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if "\t" <= c <= "\r" or "\x1c" <= c <= "\x1f" or unicodedata.category(c) in ("Zs", "Zl", "Zp"))


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_team(c: str | Column) -> Column:
    """Club key: Unicode lower case, every space replaced by an underscore.

    Nothing else changes: no trimming, accents and hyphens are kept.
    """
    return F.replace(F.lower(col_of(c)), F.lit(" "), F.lit("_"))


def utc_midnight(date_col: str | Column) -> Column:
    """Timestamp of 00:00 UTC on the given date, independent of session zone."""
    return F.timestamp_seconds(F.unix_date(col_of(date_col)).cast("long") * F.lit(86400))


def utc_date(ts_col: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of session zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col_of(ts_col)) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def utc_year(ts_col: str | Column) -> Column:
    return F.year(utc_date(ts_col))


def iso_instant(ts_col: str | Column) -> Column:
    """ISO-8601 UTC instant text such as ``2024-11-10T00:00:00Z``."""
    c = col_of(ts_col)
    secs = F.unix_seconds(c)
    day = F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))
    sod = secs - F.unix_date(day).cast("long") * F.lit(86400)
    return F.format_string(
        "%sT%02d:%02d:%02dZ",
        F.date_format(day, "yyyy-MM-dd"),
        (sod / 3600).cast("int"),
        ((sod % 3600) / 60).cast("int"),
        (sod % 60).cast("int"),
    )


def whole_days_between(start_ts: str | Column, end_ts: str | Column) -> Column:
    """Whole days from start to end, rounded down (floor of micro difference)."""
    diff = F.unix_micros(col_of(end_ts)) - F.unix_micros(col_of(start_ts))
    return F.floor(diff / F.lit(MICROS_PER_DAY)).cast("long")


def whole_hours_between(start_ts: str | Column, end_ts: str | Column) -> Column:
    diff = F.unix_micros(col_of(end_ts)) - F.unix_micros(col_of(start_ts))
    return F.floor(diff / F.lit(3_600_000_000)).cast("long")


def implied_probabilities(home: str | Column, draw: str | Column, away: str | Column) -> list[Column]:
    """Margin-free (1/o_i) / sum(1/o_j) for one bookmaker's three prices.

    Null or zero in any price makes all three results null.  NaN prices
    propagate as NaN.
    """
    h, d, a = col_of(home), col_of(draw), col_of(away)
    ok = h.isNotNull() & d.isNotNull() & a.isNotNull() & (h != 0) & (d != 0) & (a != 0)
    ih, id_, ia = F.lit(1.0) / h, F.lit(1.0) / d, F.lit(1.0) / a
    total = ih + id_ + ia
    return [F.when(ok, x / total) for x in (ih, id_, ia)]


def favourite_label(home: str | Column, draw: str | Column, away: str | Column) -> Column:
    """Outcome with the lowest price; ties go to the first of H, D, A."""
    h, d, a = col_of(home), col_of(draw), col_of(away)
    return (
        F.when((h <= d) & (h <= a), F.lit("H"))
        .when(d <= a, F.lit("D"))
        .otherwise(F.lit("A"))
    )


def argmax_label(p_h: str | Column, p_d: str | Column, p_a: str | Column) -> Column:
    """Label with the largest probability; ties go to the first of H, D, A."""
    h, d, a = col_of(p_h), col_of(p_d), col_of(p_a)
    return (
        F.when((h >= d) & (h >= a), F.lit("H"))
        .when(d >= a, F.lit("D"))
        .otherwise(F.lit("A"))
    )


def probability_map(p_h: str | Column, p_d: str | Column, p_a: str | Column) -> Column:
    return F.map_from_arrays(
        F.array(F.lit("H"), F.lit("D"), F.lit("A")),
        F.array(col_of(p_h), col_of(p_d), col_of(p_a)),
    )


# Decimal number text: optional sign, digits with an optional fraction or a
# bare fraction, optional exponent.  'NaN' is accepted separately.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def trimmed(text: str | Column) -> Column:
    """Text without white space of any kind at its ends."""
    return F.btrim(col_of(text), F.lit(WHITE_SPACE))


def lenient_double(text: str | Column) -> Column:
    """Decimal text to double, white space around it ignored; 'NaN' to NaN; anything else null."""
    t = trimmed(text)
    return (
        F.when(t == F.lit("NaN"), F.lit(float("nan")))
        .when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
    )


def lenient_int(text: str | Column) -> Column:
    """Trimmed whole-number text to int, else null ('2.0' is null)."""
    t = trimmed(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def mean_logloss_term(p_actual: str | Column) -> Column:
    """-ln(clip(p, 1e-15, 1)) for a non-null probability."""
    p = col_of(p_actual)
    return -F.ln(F.least(F.greatest(p, F.lit(1e-15)), F.lit(1.0)))


def is_json_value(text: Column) -> Column:
    """True if the whole text is one JSON value with nothing behind it.

    The JSON parser ignores what follows a complete value, so the text is put
    inside an array and inside an object.  No trailing text fits both: after a
    comma the array takes only values, the object only named fields.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    held = F.try_parse_json(F.concat(F.lit('{"b":'), text, F.lit("}")))
    return listed.isNotNull() & held.isNotNull()
