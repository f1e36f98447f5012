"""Column expressions for splitting landed text lines.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A test step number: optional sign, then decimal digits, nothing else.
SEQ_PATTERN = r"\A[+-]?[0-9]+\z"


def field(parts: Column, index: int) -> Column:
    """Zero-based element of a split array, null when the line is short."""
    return F.get(parts, index)


def strict_long(text: Column) -> Column:
    """Parse a signed decimal integer that fits in 64 bits, else null.

    Spark's own cast trims spaces, so the pattern check comes first; the
    ``try_cast`` then rejects values outside the 64-bit range.
    """
    return F.when(text.rlike(SEQ_PATTERN), text.try_cast("bigint"))


def fail_unless(ok: Column, message: Column) -> Column:
    """A filter condition that is true when ``ok`` holds and raises otherwise.

    Used in ``where`` so that the check cannot be pruned away by the
    optimizer the way an unselected column could.
    """
    return F.when(ok, F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))


def split_limited(text: Column, sep: str, limit: int) -> Column:
    """Split on a literal separator into at most ``limit`` parts."""
    return F.split(text, re.escape(sep), limit)


def text_to_map(text: Column, item_sep: str, kv_sep: str) -> Column:
    """Decode ``k#v:k#v`` style map text into a map<string,string>.

    Entries split at ``item_sep``; a key is separated from its value at the
    first ``kv_sep``.  ``k#`` gives an empty value and a bare ``k`` a null
    value.  Empty text gives an empty map and null text a null map.  A
    repeated key fails, following Spark's map key policy.
    """
    entries = F.filter(F.split(text, re.escape(item_sep)), lambda e: text != F.lit(""))
    pairs = F.transform(
        entries,
        lambda e: F.struct(
            F.substring_index(e, kv_sep, 1).alias("key"),
            F.when(F.instr(e, kv_sep) > 0, e.substr(F.instr(e, kv_sep) + 1, F.length(e))).alias("value"),
        ),
    )
    return F.when(text.isNotNull(), F.map_from_entries(pairs))


def strip_brackets(text: Column) -> Column:
    """Remove one leading ``[`` and one trailing ``]``."""
    return F.regexp_replace(F.regexp_replace(text, r"^\[", ""), r"\]$", "")


def landing_date(file: Column) -> Column:
    """The ``YYYY-MM-DD`` folder segment of a landing path, as text."""
    return F.regexp_extract(file, r"(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)", 2)
