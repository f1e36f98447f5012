"""Validation and lenient clean-up of landed text lines."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetrail.functions.text import SEQ_PATTERN, field, split_limited, strict_long

REASONS = ("missing_field", "bad_seq", "empty_serial", "empty_name")


def validate_attribute_lines(lines: DataFrame) -> DataFrame:
    """Check attribute lines and give each non-empty line a verdict.

    Empty lines are skipped and nothing is trimmed.  The first failing rule
    names the reason: fewer than four fields ``missing_field``; a second
    field that is not a 64-bit ``[+-]?[0-9]+`` ``bad_seq``; empty first field
    ``empty_serial``; empty third field ``empty_name``.  Good lines carry
    serial_num, seq, name and value (empty value as null) and a null reason;
    bad lines carry only the reason.  Columns: file, line_no, serial_num,
    seq, name, value, reason.  ``line_no`` is null for lines without one, such
    as those of plain text files.
    """
    parts = split_limited(F.col("line"), ",", 4)
    p = lines.where(F.col("line") != "").withColumn("_p", parts)
    seq = strict_long(field(F.col("_p"), 1))
    reason = (
        F.when(F.size("_p") < 4, F.lit("missing_field"))
        .when(~field(F.col("_p"), 1).rlike(SEQ_PATTERN) | seq.isNull(), F.lit("bad_seq"))
        .when(field(F.col("_p"), 0) == "", F.lit("empty_serial"))
        .when(field(F.col("_p"), 2) == "", F.lit("empty_name"))
    )
    good = reason.isNull()
    number = F.col("line_no") if "line_no" in lines.columns else F.lit(None).cast("bigint").alias("line_no")
    v = field(F.col("_p"), 3)
    return p.select(
        "file",
        number,
        F.when(good, field(F.col("_p"), 0)).alias("serial_num"),
        F.when(good, seq).alias("seq"),
        F.when(good, field(F.col("_p"), 2)).alias("name"),
        F.when(good & (v != ""), v).alias("value"),
        reason.alias("reason"),
        "line",
    )


def split_by_verdict(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Checked lines as two tables: good ones typed, and bad ones as text with the reason."""
    good = checked.where("reason is null").select("file", "line_no", "serial_num", "seq", "name", "value")
    return good, checked.where("reason is not null").select("file", "line_no", "line", "reason")


def join_verdicts(good: DataFrame, bad: DataFrame) -> DataFrame:
    """The verdict of every line from the two tables; bad lines have no typed fields."""
    both = good.unionByName(bad, allowMissingColumns=True)
    return both.select("file", "line_no", "serial_num", "seq", "name", "value", "reason")


def normalize_attribute_lines(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Lenient clean-up: split at every comma, keep four fields, upper-case
    the name; a line with fewer fields becomes ``UNKNOWN, 0, N/A, N/A``.

    Every row is kept, blank ones included.  A value holding commas is cut
    at the first of them.
    """
    parts = F.split(F.col("line"), re.escape(sep), -1)
    full = F.size(parts) >= 4
    return lines.select(
        "file",
        "line_no",
        F.when(full, field(parts, 0)).otherwise(F.lit("UNKNOWN")).alias("serial_num"),
        F.when(full, field(parts, 1).try_cast("bigint")).otherwise(F.lit(0).cast("bigint")).alias("seq"),
        F.when(full, F.upper(field(parts, 2))).otherwise(F.lit("N/A")).alias("name"),
        F.when(full, field(parts, 3)).otherwise(F.lit("N/A")).alias("value"),
    )


def normalize_event_lines(lines: DataFrame, status_index: int = 2, sep: str = ",") -> DataFrame:
    """Lenient clean-up of event lines: keep three fields; a shorter line
    becomes ``UNKNOWN, 0, U``.  The status is the field at ``status_index``
    (the third), untrimmed, with later fields dropped."""
    parts = F.split(F.col("line"), re.escape(sep), -1)
    full = F.size(parts) > status_index
    return lines.select(
        "file",
        "line_no",
        F.when(full, field(parts, 0)).otherwise(F.lit("UNKNOWN")).alias("serial_num"),
        F.when(full, field(parts, 1).try_cast("bigint")).otherwise(F.lit(0).cast("bigint")).alias("seq"),
        F.when(full, field(parts, status_index)).otherwise(F.lit("U")).alias("status"),
    )
