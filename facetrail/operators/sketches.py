"""Approximate answers with bounded error: distinct counts, quantiles and
heavy hitters.

Each is a mergeable summary, built per partition and combined in a
shuffle, so no task ever sees more than its partition plus small summaries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType



def approx_distinct_per_group(df: DataFrame, group: str | Sequence[str], col: str, out: str,
                              rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``col`` values per group."""
    groups = [group] if isinstance(group, str) else list(group)
    return df.groupBy(*groups).agg(F.approx_count_distinct(col, rsd).alias(out))


def approx_quantiles_per_group(df: DataFrame, group: str, col: str, probs: Sequence[float],
                               names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ``col`` per group (rank error about 1/accuracy),
    plus the exact number of values as ``pairs``."""
    q = F.percentile_approx(col, list(probs), accuracy)
    agg = df.groupBy(group).agg(F.count(col).alias("pairs"), q.alias("_q"))
    return agg.select(group, "pairs", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def _misra_gries(counts: pd.Series, k: int) -> pd.Series:
    """Keep at most ``k`` counters, lowering each by the (k+1)-th largest count."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts[counts > cut] - cut
    return kept


def frequent_items(df: DataFrame, col: str, out: str, min_share: float, counters: int) -> DataFrame:
    """Heavy hitters of ``col`` with Misra-Gries summaries.

    Each partition counts its own values and keeps ``counters`` of them; the
    summaries are added up per value in a shuffle.  An estimate undercounts
    by at most N / (counters + 1), N being the row count.  Values whose
    estimate reaches ``min_share`` of N are reported.
    """
    schema = StructType([StructField(col, StringType()), StructField(out, LongType())])

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = pd.Series(dtype="int64")
        for b in batches:
            vc = b[col].value_counts(dropna=False)
            acc = acc.add(vc, fill_value=0).astype("int64")
            if len(acc) > 4 * counters:
                acc = _misra_gries(acc, counters)
        acc = _misra_gries(acc, counters)
        yield pd.DataFrame({col: acc.index.astype(object), out: acc.to_numpy(dtype="int64")})

    merged = df.select(col).mapInPandas(summarize, schema).groupBy(col).agg(F.sum(out).alias(out))
    return merged.where(F.col(out) >= F.lit(min_share) * df.count())


from facetrail.worker_code import ship_by_value

ship_by_value(__name__)
