"""Streaming jobs over landed files.

Each ``run_*`` function starts a query over a landing folder.  By default
it uses ``trigger(availableNow=True)``, waits until everything landed so
far is processed, and stops; calling it again with the same state folder
resumes from the checkpoint, picking up only new files.  Passing
``trigger={"processingTime": "1 minute"}`` instead returns the running
query for continuous operation.  Each ``*_table`` function reads the
current result from the state folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facetrail.operators.history import count_by_seq
from facetrail.operators.quality import join_verdicts, split_by_verdict, validate_attribute_lines
from facetrail.operators.reshape import pivot_to_map
from facetrail.plans.sql_common import ATTRS_CTE
from facetrail.sources.text import parse_attribute_lines
from facetrail.streaming.sinks import (batch_folder_writer, latest_group, latest_per_key, read_batches,
                                       run_until_caught_up, two_table_writer)
from facetrail.streaming.snapshot_upkeep import update_snapshots

LANDED_SCHEMA = "file string, line_no bigint, line string"
VIEWS_SCHEMA = "user_id string, session_id string, page string, time bigint"
PROPS_SCHEMA = "user_id string, session_id string, key string, value string, logged_at bigint"


def landed_stream(spark: SparkSession, source: str, schema: str = LANDED_SCHEMA, max_files: int = 1) -> DataFrame:
    """Parquet files as they land in ``source``, oldest first, a few per batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(source)


def _start(df: DataFrame, state: str, name: str, mode: str, partition_by=(), trigger: dict | None = None,
           sink=None, state_partitions: int | None = None):
    """Start the query; with no ``trigger`` run it until caught up and return.

    ``state_partitions`` sets how many shuffle (and state-store) partitions
    a new query gets; it is recorded in the checkpoint on the first batch
    and kept on restart.  It is applied to the session only while a
    catch-up run is going, then restored.
    """
    writer = (df.writeStream.queryName(name).outputMode(mode)
              .foreachBatch(sink or batch_folder_writer(f"{state}/sink", partition_by))
              .option("checkpointLocation", f"{state}/checkpoint"))
    if trigger:
        return writer.trigger(**trigger).start()
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.shuffle.partitions")
    if state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        run_until_caught_up(writer.trigger(availableNow=True).start())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    return None


# ------------------------------------------------------------ seq counts

def run_seq_counts(spark: SparkSession, source: str, state: str, max_files: int = 4,
                   trigger: dict | None = None, state_partitions: int | None = None):
    """Running count of attribute lines per test step (state: one counter per seq)."""
    counts = count_by_seq(parse_attribute_lines(landed_stream(spark, source, max_files=max_files),
                                                keep_source=False))
    return _start(counts, state, "seq_counts", "update", trigger=trigger,
                  state_partitions=state_partitions)


def seq_counts_table(spark: SparkSession, state: str) -> DataFrame:
    return latest_per_key(read_batches(spark, f"{state}/sink", "seq bigint, n bigint"), ["seq"])


# ------------------------------------------------------------ latest attributes

def run_latest_attributes(spark: SparkSession, source: str, state: str, max_files: int = 4,
                          trigger: dict | None = None, state_partitions: int | None = None):
    """Latest (seq, value) per unit and name; a late lower seq never overwrites."""
    attrs = parse_attribute_lines(landed_stream(spark, source, max_files=max_files), keep_source=False)
    best = attrs.groupBy("serial_num", "name").agg(F.max(F.struct("seq", "value")).alias("_b"))
    out = best.select("serial_num", "name", F.col("_b.seq").alias("seq"), F.col("_b.value").alias("value"))
    return _start(out, state, "latest_attributes", "update", trigger=trigger,
                  state_partitions=state_partitions)


def latest_attributes_table(spark: SparkSession, state: str) -> DataFrame:
    sink = read_batches(spark, f"{state}/sink", "serial_num string, name string, seq bigint, value string")
    return latest_per_key(sink, ["serial_num", "name"])


LATEST_PER_NAME_SQL = f"""
WITH {ATTRS_CTE}
SELECT serial_num, name, max(seq) AS seq, arg_max(value, struct_pack(s := seq, v := value)) AS value
FROM attrs GROUP BY serial_num, name"""


# ------------------------------------------------------------ session pivot

def run_session_pivot(spark: SparkSession, source: str, state: str, max_files: int = 4,
                      trigger: dict | None = None, state_partitions: int | None = None):
    """Latest value per session and key (greatest logged_at, then value)."""
    props = landed_stream(spark, source, PROPS_SCHEMA, max_files)
    best = props.groupBy("user_id", "session_id", "key").agg(F.max(F.struct("logged_at", "value")).alias("_b"))
    out = best.select("user_id", "session_id", "key", F.col("_b.logged_at").alias("logged_at"),
                      F.col("_b.value").alias("value"))
    return _start(out, state, "session_pivot", "update", trigger=trigger,
                  state_partitions=state_partitions)


def session_pivot_table(spark: SparkSession, state: str) -> DataFrame:
    sink = read_batches(spark, f"{state}/sink",
                        "user_id string, session_id string, key string, logged_at bigint, value string")
    latest = latest_per_key(sink, ["user_id", "session_id", "key"])
    return pivot_to_map(latest, ["user_id", "session_id"], "key", "value", order_by=["logged_at"], map_col="attrs")


# ------------------------------------------------------------ upload quarantine

def run_quarantine_uploads(spark: SparkSession, source: str, state: str, max_files: int = 4,
                           trigger: dict | None = None, state_partitions: int | None = None):
    """Validate uploads as they land; good lines go to a typed table, bad ones to a quarantine table."""
    checked = validate_attribute_lines(landed_stream(spark, source, max_files=max_files))
    return _start(checked, state, "quarantine_uploads", "append", trigger=trigger, state_partitions=state_partitions,
                  sink=two_table_writer(f"{state}/sink", "good", "quarantine", split_by_verdict))


def quarantine_table(spark: SparkSession, state: str) -> DataFrame:
    """The verdict of every line so far."""
    return join_verdicts(spark.read.parquet(f"{state}/sink/good").drop("batch_id"),
                         spark.read.parquet(f"{state}/sink/quarantine").drop("batch_id"))


# ------------------------------------------------------------ page dwell

#: Time units (seconds) of a session that are kept and revised together.
DWELL_STRETCH = 900
#: One row per view; ``first`` and ``last`` are the times of a stretch's first and last view, on the last view's row only.
DWELL_OUT = "user_id string, session_id string, stretch bigint, page string, len bigint, first bigint, last bigint"


def _view_dwells(views: Column) -> Column:
    """The views of a stretch, sorted, as (page, len, first, last); the last view has no dwell yet."""
    def dwell(view: Column, at: Column) -> Column:
        following = F.get(views, at + 1)["time"]
        edge = lambda time: F.when(following.isNull(), time)
        return F.struct(view["page"].alias("page"), F.coalesce(following - view["time"], F.lit(0)).alias("len"),
                        edge(F.get(views, F.lit(0))["time"]).alias("first"), edge(view["time"]).alias("last"))
    return F.transform(views, dwell)


def run_page_dwell(spark: SparkSession, source: str, state: str, max_files: int = 4,
                   trigger: dict | None = None, state_partitions: int | None = None):
    """Time on page per session, revised whenever a late view lands inside a session.

    A session is kept in stretches of ``DWELL_STRETCH``, each with a state of
    its own.  A view, however late, reads and rewrites only its stretch; the
    gaps between stretches are added when the table is read.  No view is
    dropped, so state lives as long as the session key.
    """
    views = landed_stream(spark, source, VIEWS_SCHEMA, max_files).withColumn("stretch", F.expr(f"time div {DWELL_STRETCH}L"))
    keys = ["user_id", "session_id", "stretch"]
    held = views.groupBy(*keys).agg(F.collect_list(F.struct("time", "page")).alias("views")).withColumn("views", F.array_sort("views"))
    out = held.select(*keys, F.inline(_view_dwells(F.col("views"))))
    return _start(out, state, "page_dwell", "update", trigger=trigger,
                  state_partitions=state_partitions)


def page_dwell_table(spark: SparkSession, state: str) -> DataFrame:
    """Time on page per session so far: the dwells within its stretches and the gaps from one stretch to the next."""
    session = ["user_id", "session_id"]
    sink = read_batches(spark, f"{state}/sink", DWELL_OUT).repartition(*session)  # serves all steps below
    later = Window.partitionBy(*session).orderBy(F.col("stretch").desc()).rangeBetween(Window.unboundedPreceding, -1)
    gap = F.min("first").over(later) - F.col("last")
    return (latest_group(sink, [*session, "stretch"]).withColumn("gap", gap)
            .groupBy(*session, "page").agg(F.sum(F.col("len") + F.coalesce("gap", F.lit(0))).alias("len")))


# ------------------------------------------------------------ snapshots

def _refresh_snapshots(state: str):
    """``foreachBatch`` step: take in the batch's lines and write the snapshots of the units it touched."""
    def step(batch: DataFrame, batch_id: int) -> None:
        update_snapshots(batch, state, batch_id + 1, f"{state}/snapshots/batch_id={batch_id}")
    return step


def run_snapshots(spark: SparkSession, attr_source: str, event_source: str, state: str, max_files: int = 4,
                  trigger: dict | None = None, state_partitions: int | None = None):
    """Snapshots kept current as attribute and event files land.

    A batch updates the snapshot of every unit it touches, so an
    earlier-step change that lands late revises the emitted snapshot.
    """
    attrs = landed_stream(spark, attr_source, max_files=max_files).withColumn("kind", F.lit("attr"))
    events = landed_stream(spark, event_source, max_files=max_files).withColumn("kind", F.lit("event"))
    return _start(attrs.unionByName(events), state, "snapshots", "append", trigger=trigger,
                  sink=_refresh_snapshots(state), state_partitions=state_partitions)


def snapshots_table(spark: SparkSession, state: str) -> DataFrame:
    snaps = read_batches(spark, f"{state}/snapshots",
                         "serial_num string, status string, seq bigint, attributes map<string,string>")
    return latest_group(snaps, ["serial_num"]).select("serial_num", "status", "seq", "attributes")
