"""Change histories: nesting, counting and summarising attribute rows.

All the counts here are mergeable aggregates (count, min, max, sum), so
Spark reduces each partition before the shuffle and a hot entity costs no
more than its share of the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by_seq(attrs: DataFrame, seq: str = "seq") -> DataFrame:
    """Rows per seq across all entities; repeats count and an unset seq counts as 0."""
    return attrs.groupBy(F.coalesce(F.col(seq), F.lit(0)).alias(seq)).agg(F.count(F.lit(1)).alias("n"))


def distinct_history(attrs: DataFrame, key: str = "serial_num", seq: str = "seq", name: str = "name",
                     value: str = "value") -> DataFrame:
    """Remove exact repeats of a change."""
    return attrs.select(key, seq, name, value).dropDuplicates([key, seq, name, value])


def last_seq(attrs: DataFrame, key: str = "serial_num", seq: str = "seq", out: str = "last_seq") -> DataFrame:
    """Highest seq per entity, never below 0."""
    return attrs.groupBy(key).agg(F.greatest(F.max(seq), F.lit(0).cast("bigint")).alias(out))


def nest_history(attrs: DataFrame, key: str = "serial_num", status: str = "P", seq: str = "seq",
                 name: str = "name", value: str = "value", attrs_col: str = "attributes") -> DataFrame:
    """One record per entity with all its changes, repeats included.

    Children are (seq, name, value) sorted by seq, then name, then value
    with null first; the status is a constant.  One entity's whole history
    is one output value, so its size is bounded by the longest history.
    """
    child = F.struct(F.col(seq).alias("seq"), F.col(name).alias("name"), F.col(value).alias("value"))
    return attrs.groupBy(key).agg(F.sort_array(F.collect_list(child)).alias(attrs_col)).select(
        key, F.lit(status).alias("status"), attrs_col)


def name_catalog(attrs: DataFrame, key: str = "serial_num", seq: str = "seq", name: str = "name") -> DataFrame:
    """Every attribute name in use with its line count, entity count and seq range."""
    return attrs.groupBy(name).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(key).alias("serials"),
        F.min(seq).alias("first_seq"),
        F.max(seq).alias("last_seq"),
    )


def changes_per_name(attrs: DataFrame, key: str = "serial_num", seq: str = "seq", name: str = "name",
                     value: str = "value") -> DataFrame:
    """Per entity and name: lines, distinct values and seq range.

    Distinct values are counted by first reducing to one row per
    (key, name, value), so no per-group set is ever held in memory.
    """
    per_value = attrs.groupBy(key, name, value).agg(
        F.count(F.lit(1)).alias("_n"), F.min(seq).alias("_lo"), F.max(seq).alias("_hi"))
    return per_value.groupBy(key, name).agg(
        F.sum("_n").alias("changes"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.min("_lo").alias("first_seq"),
        F.max("_hi").alias("last_seq"),
    )


def changes_around_event(events: DataFrame, attrs: DataFrame, key: str = "serial_num",
                         seq: str = "seq") -> DataFrame:
    """Per event whose entity has rows: rows at or before the event and rows after it.

    The rows are first counted per (key, seq), then joined to the event, so
    a hot entity reaches the join as one row per distinct seq.
    """
    per_seq = attrs.groupBy(key, seq).agg(F.count(F.lit(1)).alias("_n"))
    e = events.select(F.col(key), F.col(seq).alias("_event_seq"))
    joined = per_seq.join(e, on=key, how="inner")
    return joined.groupBy(key, "_event_seq").agg(
        F.sum(F.when(F.col(seq) <= F.col("_event_seq"), F.col("_n")).otherwise(0)).alias("before"),
        F.sum(F.when(F.col(seq) > F.col("_event_seq"), F.col("_n")).otherwise(0)).alias("after"),
    ).drop("_event_seq")
