"""History CSV exports: folder reader and header-aware line parsing.

The exports arrive as one CSV file per league.  ``read_export_folder`` turns
a folder of files into ``(file_name, line_no, line)`` rows; ``scan_lines``
parses those rows into the 19 named text fields, finding columns by header
name per file, so column order and extra columns do not matter.  Quoting
follows RFC 4180 (a quoted field may hold commas, a doubled quote is one
quote).  Parsing is done with Spark's regular expression functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.schemas import CSV_HEADER

# One field after its comma: a quoted field (doubled quotes inside) or an
# unquoted run without commas.  Possessive quantifiers keep the match linear in
# the line length.
_FIELD = r',("(?:[^"]|"")*+"|[^,]*+)'


def read_export_folder(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Every file below ``folder`` as numbered lines (1-based, line ends removed).

    Each export file is read as one text value (files are one league each),
    then split into lines; a final line end does not create an empty line.
    """
    files = (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .text(folder, wholetext=True)
        .select(F.col("_metadata.file_path").alias("file_name"), F.col("value"))
    )
    body = F.regexp_replace(F.col("value"), r"(\r?\n)$", "")
    return files.select(
        "file_name", F.posexplode(F.split(body, r"\r?\n")).alias("pos", "line")
    ).select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def split_fields(line):
    """RFC 4180 fields of one line, quotes removed.

    A comma is put before the line, so that each field has exactly one and an
    empty first field counts.
    """
    parts = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.transform(
        parts,
        lambda p: F.when(
            p.startswith('"') & p.endswith('"') & (F.length(p) >= 2),
            F.replace(F.substring(p, F.lit(2), F.length(p) - F.lit(2)), F.lit('""'), F.lit('"')),
        ).otherwise(p),
    )


_REQUIRED = [name for name, _ in CSV_HEADER]


def _headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header names (BOM removed, trimmed)."""
    return lines.where(F.col("line_no") == 1).select(
        "file_name",
        F.transform(
            split_fields(F.regexp_replace(F.col("line"), r"^\uFEFF", "")), lambda h: F.trim(h)
        ).alias("_header"),
    )


def files_missing_columns(lines: DataFrame) -> DataFrame:
    """Export files whose header lacks any of the 19 required names."""
    missing = F.array_except(F.array(*[F.lit(n) for n in _REQUIRED]), F.col("_header"))
    return _headers(lines).select("file_name", missing.alias("missing_columns")).where(
        F.size("missing_columns") > 0
    )


def scan_lines(lines: DataFrame) -> DataFrame:
    """Data lines as ``file_name, line_no`` and the 19 fields as text.

    Line 1 of each file is its header; empty lines are skipped; files
    missing a required column give no rows (see ``files_missing_columns``).
    The header table has one row per file and is joined on ``file_name``.
    """
    required = F.array(*[F.lit(n) for n in _REQUIRED])
    complete = _headers(lines).where(F.size(F.array_except(required, F.col("_header"))) == 0)
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != "")).select(
        "file_name", "line_no", split_fields(F.col("line")).alias("_f")
    )
    j = data.join(complete, "file_name", "inner")
    return j.select(
        "file_name", "line_no",
        *[
            F.try_element_at("_f", F.array_position("_header", F.lit(name)).cast("int")).alias(col)
            for name, col in CSV_HEADER
        ],
    )
