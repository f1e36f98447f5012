"""Tables that grow by numbered runs, where no row is written often and no read opens many folders.

Run N is a folder ``run=N``, written once.  It holds the rows of run N alone
if N is odd; else also those of the runs before it that end where N's lowest
set bit says, as in a Fenwick tree: run 6 takes in run 5, run 8 takes in runs
5 to 7 and 1 to 4.  So after N runs at most log2(N) folders hold everything,
and a row has been written at most that many times, whatever the table's size.

A run reads only runs below it and replaces its own folder, so one that
stopped half way is simply done again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def runs_until(n: int) -> list[int]:
    """The runs that together hold the rows of runs 1 to n."""
    found = []
    while n > 0:
        found.append(n)
        n &= n - 1
    return found


def taken_in(n: int) -> list[int]:
    """The earlier runs whose rows run n takes in."""
    return [r for r in runs_until(n - 1) if r > n & (n - 1)]


def read_runs(spark: SparkSession, path: str, runs: list[int], schema: str) -> DataFrame:
    """The rows of the given runs; none if there are no runs."""
    folders = [f"{path}/run={r}" for r in runs]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def write_run(rows: DataFrame, path: str, n: int, schema: str, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Write run ``n`` from its own ``rows`` and the runs it takes in; ``merge`` leaves of them what later reads need."""
    earlier = read_runs(rows.sparkSession, path, taken_in(n), schema)
    merge(earlier.unionByName(rows)).write.mode("overwrite").parquet(f"{path}/run={n}")
