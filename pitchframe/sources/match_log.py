"""Decoding of the match topic: one JSON match event per log message.

A message is accepted when its value is one JSON object holding only the
twenty event fields, with the required text fields as JSON strings, the
season as a JSON integer, goals as integers, result as a string, prices as
numbers (optional fields may be absent or null) and a valid ``yyyy-MM-dd``
match date.  Every other message is rejected with a reason, so accepted and
rejected rows partition the log by position.

Most values are plain: their fields stand in wire order, without escapes or
exponents.  One pattern tells so and checks every type, and the fields are then
read directly.  Any other value is parsed once into a VARIANT whose field types
decide, so a number is never silently accepted as a team name.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.columns import utc_midnight
from pitchframe.schemas import DECODED_COLUMNS, EVENT_FIELDS

_ALLOWED_KEYS = [j for j, _, _ in EVENT_FIELDS]

_TYPES = {"text": "STRING", "season": "BIGINT", "goals": "BIGINT|VOID", "result": "STRING|VOID", "price": r"BIGINT|DOUBLE|DECIMAL\([0-9,]+\)|VOID"}

#: How the type of a well-formed message reads: its fields are listed by name, only optional ones may be absent.
_WELL_FORMED = "^OBJECT<" + "".join(
    f"(?:{j}: (?:{_TYPES[kind]})(?:, |>$)){'' if kind in ('text', 'season') else '?'}" for j, _, kind in sorted(EVENT_FIELDS)) + "$"

_WHOLE = "-?(?:0|[1-9][0-9]{0,8})"
_TEXT = '"[^"\\\\' + "".join(f"\\x{c:02x}" for c in range(32)) + ']*"'
_PLAIN_TYPES = {"text": _TEXT, "season": _WHOLE, "goals": f"(?:{_WHOLE}|null)", "result": f"(?:{_TEXT}|null)",
                "price": r"(?:(?:0|[1-9][0-9]{0,8})(?:\.[0-9]{1,6})?|null)"}

#: A message with its fields in wire order whose values every JSON reader takes alike.
_PLAIN = r"^\{" + "".join(
    f'(?:"{j}": ?{_PLAIN_TYPES[kind]}' + r'(?:, ?(?=")|(?=\}\z)))' + ("" if kind in ("text", "season") else "?") for j, _, kind in EVENT_FIELDS) + r"\}\z"

_VALUES = {"season": "bigint", "goals": "bigint", "price": "double"}


def _failed_fields(message: Column) -> tuple[Column, Column, Column]:
    """Whether an object has an unknown field, lacks a required one, or has one of a wrong type."""
    fields = message.try_cast("map<string,variant>")
    unknown = F.size(F.array_except(F.map_keys(fields), F.array(*map(F.lit, _ALLOWED_KEYS)))) > 0
    missing, wrong = F.lit(False), F.lit(False)
    for name, _, kind in EVENT_FIELDS:
        found = F.coalesce(F.schema_of_variant(fields[name]), F.lit("VOID"))
        if kind in ("text", "season"):
            missing = missing | (found == "VOID")
        wrong = wrong | ((found != "VOID") & ~found.rlike(f"^(?:{_TYPES[kind]})$"))
    return unknown, missing, wrong


def decode_messages(log: DataFrame) -> DataFrame:
    """Every log row with its decoded fields and ``reject_reason`` (null = accepted).

    Keeps ``log_partition``, ``log_offset``, ``log_time``, ``msg_key`` and
    ``msg_value`` beside the event columns.  For a message that isn't plain, one
    look at its whole type tells whether it is well-formed; single fields are
    only looked at to name the fault of a rejected one.
    """
    keep = ["log_partition", "log_offset", "log_time", "msg_key", "msg_value"]
    raw = F.col("msg_value")
    # The JSON parser ignores what follows a complete value.  Inside an array
    # that ends with the text's own hash, nothing else can follow it.
    end = F.xxhash64(raw)
    listed = log.select(*keep, F.coalesce(raw.rlike(_PLAIN), F.lit(False)).alias("_plain")).select(*keep, "_plain", F.when(
        ~F.col("_plain"), F.try_parse_json(F.concat(F.lit("["), raw, F.lit(","), end.cast("string"), F.lit("]")))).alias("_listed"))
    parsed = listed.select(
        *keep, "_plain", F.coalesce(F.try_variant_get("_listed", "$[1]", "bigint") == end, F.lit(False)).alias("_parsed"),
        F.try_variant_get("_listed", "$[0]", "variant").alias("_v"))
    wire = "struct<" + ", ".join(f"{j}: {_VALUES.get(kind, 'string')}" for j, _, kind in EVENT_FIELDS) + ">"
    fields = F.when(F.col("_plain"), F.from_json(raw, wire)).otherwise(F.try_variant_get("_v", "$", wire))
    typed = parsed.select(*keep, "_plain", "_parsed", "_v", F.schema_of_variant("_v").alias("_type"), fields.alias("_f"))
    whole = [n for _, n, kind in EVENT_FIELDS if kind in ("season", "goals")]
    flagged = typed.select(
        *keep, "_plain", "_parsed", "_v", "_type", *[F.col("_f")[j].alias(n) for j, n, _ in EVENT_FIELDS],
    ).withColumn("match_date", F.try_to_date(F.col("match_date"), "yyyy-MM-dd"))
    too_large = reduce(or_, [F.coalesce(F.col(n) != F.col(n).try_cast("int").cast("bigint"), F.col(n).isNotNull()) for n in whole])
    unknown, missing, wrong = _failed_fields(F.col("_v"))
    well_formed = F.col("_plain") | (F.col("_parsed") & F.coalesce(F.col("_type").rlike(_WELL_FORMED), F.lit(False)) & ~too_large)
    reason = (
        F.when(well_formed & F.col("match_date").isNotNull(), F.lit(None).cast("string"))
        .when(raw.isNull() | (F.trim(raw) == ""), F.lit("empty"))
        .when(well_formed, F.lit("bad date"))
        .when(~F.col("_parsed"), F.lit("malformed"))
        .when(~F.coalesce(F.col("_type").startswith("OBJECT<"), F.lit(False)), F.lit("not an object"))
        .when(unknown, F.lit("unknown field"))
        .when(missing, F.lit("missing field"))
        .otherwise(F.lit("wrong type"))
    )
    row = F.struct(
        *[F.col(c) for c in keep],
        *[F.col(n).try_cast("int").alias(n) if n in whole else F.col(n) for _, n, _ in EVENT_FIELDS],
        utc_midnight("match_date").alias("event_timestamp"),
        reason.alias("reject_reason"),
    )
    # A one-element generator keeps later filters on reject_reason from being
    # pushed below this projection, which would inline the whole decode into
    # the filter condition and evaluate it twice per row.
    return flagged.select(F.inline(F.array(row)))


def accepted(decoded: DataFrame) -> DataFrame:
    """Events of accepted messages, with ``log_time`` kept for arrival order."""
    d = decoded.where(F.col("reject_reason").isNull())
    return d.select(*DECODED_COLUMNS[:2], "log_time", *DECODED_COLUMNS[2:])


def rejected(decoded: DataFrame) -> DataFrame:
    """The quarantine: rejected messages with position, key, value and reason."""
    return decoded.where(F.col("reject_reason").isNotNull()).select(
        "log_partition", "log_offset", "msg_key", "msg_value",
        F.col("reject_reason").alias("reason"),
    )


def accepted_events(log: DataFrame) -> DataFrame:
    """Decoded events of the log's accepted messages."""
    return accepted(decode_messages(log))


def event_decode(log: DataFrame) -> DataFrame:
    """Accepted events in the decoded-event column layout."""
    return accepted_events(log).select(*DECODED_COLUMNS)


def decode_rejects(log: DataFrame) -> DataFrame:
    """The log's rejected messages, each with its reason."""
    return rejected(decode_messages(log))


def read_log(spark, location: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Bounded read of the match topic: every message present when the job starts.

    ``fmt="parquet"`` reads an append-only log folder with columns
    ``log_partition, log_offset, log_time, msg_key, msg_value``; the file
    listing taken at planning time bounds the read.  ``fmt="kafka"`` reads a
    topic from the earliest to the latest offsets at start (needs the Kafka
    connector on the class path).
    """
    if fmt == "kafka":
        raw = (
            spark.read.format("kafka")
            .option("subscribe", location)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .options(**options)
            .load()
        )
        return raw.select(
            F.col("partition").alias("log_partition"),
            F.col("offset").alias("log_offset"),
            F.col("timestamp").alias("log_time"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("msg_value"),
        )
    return spark.read.format(fmt).options(**options).load(location)
