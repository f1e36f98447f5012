"""How well a number separates two classes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _range_of(number: Column) -> Column:
    """A coarse range that never falls as the number grows: about 6% wide, apart by sign."""
    return F.floor(F.signum(number) * F.log1p(F.abs(number)) * 16)


def class_separation(rows: DataFrame, group: str, number: str, positive: str) -> DataFrame:
    """Per group, the share of (positive, negative) pairs in which the positive row has the greater number.

    Equal numbers count half, so 0.5 means no separation; it is null if a
    class has no rows.  Columns: group, positives, negatives, separation.
    No pairs are built: rows are counted per number, numbers are ordered
    within coarse ranges of a group, and the ranges' totals are ordered in
    turn, so a common group spreads over many tasks.
    """
    per_number = rows.groupBy(group, _range_of(F.col(number)).alias("_range"), number).agg(
        F.count_if(F.col(positive)).alias("_p"), F.count_if(~F.col(positive)).alias("_n"))
    lower = Window.partitionBy(group, "_range").orderBy(number).rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("_n").over(lower), F.lit(0))
    per_range = per_number.withColumn("_won", F.col("_p") * (below + F.col("_n") / 2)).groupBy(group, "_range").agg(
        F.sum("_p").alias("_p"), F.sum("_n").alias("_n"), F.sum("_won").alias("_won"))
    lower = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("_n").over(lower), F.lit(0)).cast("double")
    totals = per_range.withColumn("_won", F.col("_won") + F.col("_p") * below).groupBy(group).agg(
        F.sum("_p").alias("positives"), F.sum("_n").alias("negatives"), F.sum("_won").alias("_won"))
    pairs = F.col("positives").cast("double") * F.col("negatives")
    return totals.select(group, "positives", "negatives", F.when(pairs > 0, F.col("_won") / pairs).alias("separation"))
