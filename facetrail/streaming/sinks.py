"""Idempotent micro-batch sinks and readers of the tables they build."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def batch_folder_writer(path: str, partition_by: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=N``.

    Overwriting the batch's own folder makes a replayed batch idempotent.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(f"{path}/batch_id={batch_id}")
    return write


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All batch folders under ``path``, with their ``batch_id``."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema + ", batch_id bigint")
    return reader.parquet(path)


def two_table_writer(path: str, first: str, second: str, split) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to two tables below ``path``; ``split`` makes them from the batch."""
    def write(df: DataFrame, batch_id: int) -> None:
        for name, part in zip((first, second), split(df)):
            part.write.mode("overwrite").parquet(f"{path}/{name}/batch_id={batch_id}")
    return write


def latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep, for each key, the row written by the highest batch."""
    cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    best = F.max(F.struct(F.col("batch_id"), *[F.col(c) for c in cols]))
    return df.groupBy(*keys).agg(best.alias("_b")).select(*keys, *[F.col(f"_b.{c}").alias(c) for c in cols])


def latest_group(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep all rows of each key group written by that group's highest batch
    (for sinks that rewrite a whole group at once)."""
    top = F.max("batch_id").over(Window.partitionBy(*keys))
    return df.withColumn("_top", top).where(F.col("batch_id") == F.col("_top")).drop("_top", "batch_id")


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait, however long it takes, for an ``availableNow`` query to process everything landed so far."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
