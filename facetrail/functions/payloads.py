"""Decoding byte-list payloads to text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MISSING_PAYLOAD = "N/A"


def bytes_to_binary(byte_list: Column) -> Column:
    """array<tinyint> (signed bytes) to a binary value, via hex digits."""
    digits = F.transform(byte_list, lambda b: F.lpad(F.hex(b.cast("int").bitwiseAND(255)), 2, "0"))
    return F.unhex(F.array_join(digits, ""))


def decode_payload(byte_list: Column, charset: str = "UTF-8") -> Column:
    """Decode signed-byte lists to text; each invalid UTF-8 sequence becomes
    U+FFFD and a null list gives the placeholder ``N/A``."""
    binary = bytes_to_binary(byte_list)
    if charset.upper().replace("-", "") == "UTF8":
        text = F.make_valid_utf8(binary.cast("string"))
    else:
        text = F.decode(binary, charset)
    return F.coalesce(text, F.lit(MISSING_PAYLOAD))


def decode_messages(df: DataFrame, bytes_col: str, out: str = "message", charset: str = "UTF-8") -> DataFrame:
    """Replace a byte-list column with ``struct<message:string>``."""
    others = [c for c in df.columns if c != bytes_col]
    return df.select(*others, F.struct(decode_payload(F.col(bytes_col), charset).alias("message")).alias(out))
