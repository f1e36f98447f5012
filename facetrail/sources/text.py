"""Landed text logs and delimited text tables.

Raw logs arrive as one row per line: ``file`` (landing path), ``line_no``
(1-based) and ``line``.  The parsers here turn them into typed tables with
built-in expressions only.  Malformed lines either fail the job (the check
sits in a filter, so it fires whatever columns are later selected) or are
reported, depending on the parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from facetrail.functions.text import fail_unless, field, split_limited, strict_long, strip_brackets, text_to_map

LANDED_COLUMNS = ["file", "line_no", "line"]

#: An attribute line of four fields or more whose ``seq`` surely fits in 64 bits.
PLAIN_ATTRIBUTE_LINE = r"\A[^,]*,[+-]?[0-9]{1,18},[^,]*,"


def read_landed(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read a landed table ``{root}/{table}.parquet`` of (file, line_no, line)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def _where_line(line: Column) -> Column:
    return F.concat(F.lit(" in line: "), F.coalesce(line, F.lit("<null>")))


def parse_attribute_lines(lines: DataFrame, keep_source: bool = True) -> DataFrame:
    """Attribute log lines ``serial,seq,name,value`` to typed rows.

    Blank lines are skipped.  The value is everything after the third comma,
    commas included; nothing is trimmed and an empty value stays empty
    text.  A non-blank line with fewer than four fields or a ``seq`` that is
    not a 64-bit integer (optional sign, digits) fails the job.
    """
    keep_source = keep_source and "line_no" in lines.columns
    line = F.col("line")
    parts = split_limited(line, ",", 4)
    # One match accepts nearly all lines; splitting them to check each field costs three times as much.
    ok = line.rlike(PLAIN_ATTRIBUTE_LINE) | ((F.size(parts) >= 4) & strict_long(field(parts, 1)).isNotNull())
    return (
        lines.where(line != "")
        .where(fail_unless(ok, F.concat(F.lit("malformed attribute line"), _where_line(line))))
        .select(*(["file", "line_no"] if keep_source else []), parts.alias("_p"))
        .select(
            *(["file", "line_no"] if keep_source else []),
            field(F.col("_p"), 0).alias("serial_num"),
            field(F.col("_p"), 1).try_cast("bigint").alias("seq"),
            field(F.col("_p"), 2).alias("name"),
            field(F.col("_p"), 3).alias("value"),
        )
    )


def parse_event_lines(lines: DataFrame, keep_source: bool = True) -> DataFrame:
    """Event log lines ``serial,seq,status`` to typed rows.

    Status is the untrimmed rest of the line after the second comma, so
    ``F,HDD-ERR 0x3F`` stays whole.  Blank lines are skipped; a line with
    fewer than three fields or a non-integer ``seq`` fails the job.
    """
    parts = split_limited(F.col("line"), ",", 3)
    src = ["file", "line_no"] if keep_source and "line_no" in lines.columns else []
    return (
        lines.where(F.col("line") != "")
        .select(*src, "line", parts.alias("_p"))
        .select(
            *src,
            "line",
            F.size("_p").alias("_n"),
            field(F.col("_p"), 0).alias("serial_num"),
            strict_long(field(F.col("_p"), 1)).alias("seq"),
            field(F.col("_p"), 2).alias("status"),
        )
        .where(
            fail_unless(
                (F.col("_n") >= 3) & F.col("seq").isNotNull(),
                F.concat(F.lit("malformed event line"), _where_line(F.col("line"))),
            )
        )
        .drop("line", "_n")
    )


def parse_retest_lines(lines: DataFrame) -> DataFrame:
    """Hand-keyed retest lines: the lines usable as events.

    A line is used when it has at least three comma-separated fields and an
    integer second field; its status is the untrimmed rest after the second
    comma.  Blank and shorter lines are skipped rather than failing, since
    the log is keyed by hand.
    """
    parts = split_limited(F.col("line"), ",", 3)
    return (
        lines.select("file", "line_no", parts.alias("_p"))
        .select(
            "file",
            "line_no",
            F.size("_p").alias("_n"),
            field(F.col("_p"), 0).alias("serial_num"),
            strict_long(field(F.col("_p"), 1)).alias("seq"),
            field(F.col("_p"), 2).alias("status"),
        )
        .where((F.col("_n") >= 3) & F.col("seq").isNotNull())
        .drop("_n")
    )


def serial_of_line(line: Column) -> Column:
    """The text before the first comma (the whole line if it has none)."""
    return F.substring_index(line, ",", 1)


def parse_map_text(lines: DataFrame, sep: str = ",", item_sep: str = ":", kv_sep: str = "#",
                   map_col: str = "attr") -> DataFrame:
    """Map-text profiles ``serial,status,k#v:k#v`` to (serial_num, status, map).

    The line splits at its first two separators; the map text decodes with
    :func:`facetrail.functions.text.text_to_map`.  Nothing is trimmed and an
    empty status stays empty text.
    """
    parts = split_limited(F.col("line"), sep, 3)
    keep = [c for c in ("file", "line_no") if c in lines.columns]
    return lines.select(
        *keep,
        field(parts, 0).alias("serial_num"),
        field(parts, 1).alias("status"),
        text_to_map(field(parts, 2), item_sep, kv_sep).alias(map_col),
    )


def parse_bracket_map_text(lines: DataFrame, sep: str = "\t", item_sep: str = ",", kv_sep: str = "#",
                           map_col: str = "attrs") -> DataFrame:
    """Bracket-map profiles ``serial<TAB>status<TAB>[k#v,k#v]`` to typed rows.

    The outer brackets are removed before the entries are decoded; ``[]``
    gives an empty map.
    """
    parts = split_limited(F.col("line"), sep, 3)
    keep = [c for c in ("file", "line_no") if c in lines.columns]
    return lines.select(
        *keep,
        field(parts, 0).alias("serial_num"),
        field(parts, 1).alias("status"),
        text_to_map(strip_brackets(field(parts, 2)), item_sep, kv_sep).alias(map_col),
    )


def read_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",") -> DataFrame:
    """Headerless, unquoted delimited text with a declared schema.

    Each line splits at the separator into exactly as many fields as the
    schema has (the last field keeps any further separators).  There is no
    quoting, so an empty field reads back as empty text, not null; a value
    that does not fit its declared type fails the job (ANSI cast).
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    parts = split_limited(F.col("value"), sep, len(schema.fields))
    return spark.read.text(path).select(
        *[field(parts, i).cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    )


def write_delimited(df: DataFrame, path: str, sep: str = ",", compression: str | None = None) -> None:
    """Write headerless, unquoted delimited lines; a null becomes an empty field.

    Fields are joined with ``concat_ws`` and written as plain text, so no
    quoting is ever added.  A separator inside any field but the last would
    shift the fields when read back, and fails the job.
    """
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    inner = F.concat(F.lit(""), *cols[:-1])
    df = df.where(fail_unless(~F.contains(inner, F.lit(sep)), F.concat(F.lit("separator inside a field: "), inner)))
    writer = df.select(F.concat_ws(sep, *cols).alias("value")).write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text files as (file, line) rows, one per line.

    Line terminators (``\\n``, ``\\r\\n``) are removed by Hadoop's line
    reader; nothing else is trimmed.  Use the landed tables when the line
    number within a file matters.
    """
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))


def read_attribute_log(spark: SparkSession, path: str) -> DataFrame:
    """Attribute text files to typed (serial_num, seq, name, value) rows."""
    return parse_attribute_lines(read_text_lines(spark, path), keep_source=False)


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """Event text files to typed (serial_num, seq, status) rows."""
    return parse_event_lines(read_text_lines(spark, path), keep_source=False)


def read_map_table(spark: SparkSession, path: str, sep: str = ",", item_sep: str = ":", kv_sep: str = "#",
                   map_col: str = "attr") -> DataFrame:
    """Map-text files (``serial,status,k#v:k#v``) to (serial_num, status, map)."""
    return parse_map_text(read_text_lines(spark, path).select("line"), sep, item_sep, kv_sep, map_col)


def read_bracket_map_table(spark: SparkSession, path: str, map_col: str = "attrs") -> DataFrame:
    """Tab-separated bracket-map files to (serial_num, status, map)."""
    return parse_bracket_map_text(read_text_lines(spark, path).select("line"), map_col=map_col)
