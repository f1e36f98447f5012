"""Incremental batch ingest of landed files.

``ingest_snapshots`` keeps its own durable record of processed files: a run
takes the landed files not yet recorded, updates the snapshots of the units
they touch and, last, records the files.  Every output of run N lives in a
``run=N`` folder written with overwrite, so a run that stopped half way is
simply redone by the next call, without losing or double-counting a line.

``merge_latest`` upserts newly landed attribute lines into a table keyed by
(serial_num, name) that grows by runs: a merge writes its own rows and now and
then takes in earlier ones, however large the table is.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from facetrail.operators.snapshots import latest_attributes
from facetrail.sources.text import parse_attribute_lines
from facetrail.streaming.runs import read_runs, runs_until, write_run
from facetrail.streaming.sinks import latest_group
from facetrail.streaming.snapshot_upkeep import CHANGES, update_snapshots


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _unrecorded(landed: DataFrame, done: DataFrame | None) -> DataFrame:
    """The rows of files that no earlier run has recorded."""
    return landed if done is None else landed.join(done.select("kind", "file"), ["kind", "file"], "left_anti")


def _within(spans: Sequence[Row]) -> Column:
    """Whether a line's file can be new, as its name is within those of the new files of its kind.

    Files are mostly named in the order in which they land, so a scan can
    pass over the stored parts that hold only older ones.
    """
    return reduce(or_, [(F.col("kind") == s.kind) & (F.col("file").between(s.first, s.last) | F.col("file").isNull()) for s in spans])


def ingest_snapshots(spark: SparkSession, attr_lines: DataFrame, event_lines: DataFrame, state: str) -> int:
    """Process landed files not yet recorded under ``state``; returns how many.

    ``attr_lines`` and ``event_lines`` are the landed tables as they stand
    (file, line_no, line).  Lines of already processed files are ignored.
    """
    done = _read_or_none(spark, f"{state}/processed")
    landed = (attr_lines.select("file", "line_no", "line", F.lit("attr").alias("kind"))
              .unionByName(event_lines.select("file", "line_no", "line", F.lit("event").alias("kind"))))
    files = _unrecorded(landed.select("kind", "file").distinct(), done).persist()  # one row a file
    try:
        spans = files.groupBy("kind").agg(F.count(F.lit(1)).alias("n"), F.min("file").alias("first"), F.max("file").alias("last")).collect()
        if not spans:
            return 0
        run = 1 if done is None else done.agg(F.max("run")).first()[0] + 1
        fresh = _unrecorded(landed.where(_within(spans)), done)
        update_snapshots(fresh, state, run, f"{state}/snapshots/run={run}")
        files.hint("rebalance").write.mode("overwrite").parquet(f"{state}/processed/run={run}")
        return sum(span.n for span in spans)
    finally:
        files.unpersist()


def ingested_snapshots(spark: SparkSession, state: str) -> DataFrame:
    """The current snapshot of every unit: its row from the latest committed run."""
    committed = spark.read.parquet(f"{state}/processed").select("run").distinct()
    snaps = spark.read.parquet(f"{state}/snapshots").join(committed, "run", "left_semi")
    return latest_group(snaps.withColumnRenamed("run", "batch_id"), ["serial_num"]).select(
        "serial_num", "status", "seq", "attributes")


def _merges(spark: SparkSession, target: str) -> int:
    """How many merges of a table are complete."""
    done = _read_or_none(spark, f"{target}/merges")
    return 0 if done is None else done.agg(F.max("run")).first()[0]


def merge_latest(spark: SparkSession, lines: DataFrame, target: str) -> None:
    """Upsert the latest (seq, value) per (serial_num, name) of ``lines`` into ``target``.

    Merging the same lines twice, or in another order, gives the same
    table, since the winner per key is a maximum.  A merge counts once it is
    recorded, its last step.
    """
    n = _merges(spark, target) + 1
    write_run(parse_attribute_lines(lines, keep_source=False), f"{target}/rows", n, CHANGES, latest_attributes)
    spark.range(1).write.mode("overwrite").parquet(f"{target}/merges/run={n}")


def latest_table(spark: SparkSession, target: str) -> DataFrame:
    """The keyed latest-value table."""
    rows = read_runs(spark, f"{target}/rows", runs_until(_merges(spark, target)), CHANGES)
    return latest_attributes(rows).select("serial_num", "name", "seq", "value")
