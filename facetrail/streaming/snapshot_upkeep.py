"""Snapshots kept up to date from what newly landed lines change.

Lines are not kept.  What is kept are each unit's event and its collapsed
changes: until the event lands, the greatest value per name and step; from then
on, per name, the change that holds at the event and one of those after it.
A unit's earlier changes can no longer matter then, as a late line either
comes after the one that holds, and replaces it, or has no effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetrail.operators.snapshots import snapshot_as_of
from facetrail.sources.text import parse_attribute_lines, parse_event_lines, serial_of_line
from facetrail.streaming.runs import read_runs, runs_until, write_run

EVENTS = "serial_num string, seq bigint, status string"
CHANGES = "serial_num string, name string, seq bigint, value string"


def collapse_changes(changes: DataFrame, events: DataFrame) -> DataFrame:
    """The changes that can still matter to a snapshot, given the events known so far.

    The events grow with all that has landed, so they are sorted for the join and never broadcast.
    """
    known = events.groupBy("serial_num").agg(F.max("seq").alias("_until"))
    # Steps stay apart only while the event is unknown.
    part = F.when(F.col("_until").isNull(), F.struct(F.lit(0).alias("side"), F.col("seq").alias("step"))).otherwise(
        F.struct(F.when(F.col("seq") <= F.col("_until"), 1).otherwise(2).alias("side"), F.lit(None).cast("bigint").alias("step")))
    last = F.max(F.struct("seq", "value"))
    return (changes.join(known.hint("merge"), "serial_num", "left").groupBy("serial_num", "name", part.alias("_part")).agg(last.alias("_last"))
            .select("serial_num", "name", "_last.seq", "_last.value"))


def update_snapshots(lines: DataFrame, state: str, n: int, out: str) -> None:
    """Take in run ``n`` of landed lines and write the snapshots that it may change to ``out``.

    ``lines`` has kind (``attr`` or ``event``), file, line_no and line.  The
    work is that of the new lines and one pass over the collapsed changes; a
    second event of a unit fails the run.
    """
    spark = lines.sparkSession
    new_changes = parse_attribute_lines(lines.where("kind = 'attr'"), keep_source=False)
    new_events = parse_event_lines(lines.where("kind = 'event'"), keep_source=False)
    write_run(new_events, f"{state}/events", n, EVENTS)
    events = read_runs(spark, f"{state}/events", runs_until(n), EVENTS)
    write_run(new_changes, f"{state}/changes", n, CHANGES, lambda rows: collapse_changes(rows, events))
    # Both parsers have accepted every line by now, so its unit can be read off without parsing it again.
    touched = lines.where("line <> ''").select(serial_of_line(F.col("line")).alias("serial_num")).distinct()
    changes = read_runs(spark, f"{state}/changes", runs_until(n), CHANGES)
    found = snapshot_as_of(events.join(touched.hint("merge"), "serial_num", "left_semi"), changes, on_multiple="error")
    found.select("serial_num", "status", "seq", "attributes").write.mode("overwrite").parquet(out)
