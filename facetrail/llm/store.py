"""Intermediate tables in shared storage.

Writing a table and reading it back cuts the lineage: an executor lost later
costs the tasks that ran on it, not the passes over the corpus before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facetrail.workspace import new_folder


def written(df: DataFrame, label: str) -> DataFrame:
    """``df``, stored below the cluster's shared checkpoint folder and read back."""
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def corpus(spark: SparkSession, tables: str) -> DataFrame:
    """The documents table of a folder of tables."""
    return spark.read.parquet(f"{tables}/documents.parquet")


def text_key(text: str = "text") -> Column:
    """A 64-bit hash of the text; with the id it names a row of a corpus.

    Rows that share both are copies of one document, and every operator
    gives them the same result.
    """
    return F.xxhash64(F.col(text))
