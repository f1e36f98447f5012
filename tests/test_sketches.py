import math
import random

from pyspark.sql import functions as F

from facetrail.operators.sketches import approx_distinct_per_group, approx_quantiles_per_group, frequent_items


def test_frequent_items_bounds(spark):
    rng = random.Random(3)
    rows = [("hot",)] * 3000 + [(f"w{i % 40}",) for i in range(4000)] + [(f"rare{rng.randrange(20000)}",) for _ in range(13000)]
    df = spark.createDataFrame(rows, "page string").repartition(6)
    n = df.count()
    exact = {r.page: r["count"] for r in df.groupBy("page").count().collect()}
    got = {r.page: r.views for r in frequent_items(df, "page", "views", min_share=0.001, counters=4000).collect()}
    for page, c in exact.items():
        if c > 0.002 * n:
            assert page in got
        if c < 0.0005 * n:
            assert page not in got
    for page, est in got.items():
        assert abs(est - exact[page]) <= 0.0005 * n


def test_distinct_and_quantiles_close_to_exact(spark):
    rows = [(f"g{g}", f"s{i}", i % 97) for g in range(3) for i in range(2000 * (g + 1))]
    df = spark.createDataFrame(rows, "g string, s string, v bigint")
    est = {r.g: r.serials for r in approx_distinct_per_group(df, "g", "s", "serials").collect()}
    assert all(abs(est[f"g{g}"] - 2000 * (g + 1)) <= 0.05 * 2000 * (g + 1) for g in range(3))
    q = {r.g: r for r in approx_quantiles_per_group(df, "g", "v", [0.5, 0.9], ["p50", "p90"]).collect()}
    for g in range(3):
        vals = sorted(i % 97 for i in range(2000 * (g + 1)))
        n = len(vals)
        for p, got in [(0.5, q[f"g{g}"].p50), (0.9, q[f"g{g}"].p90)]:
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == got]
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
        assert q[f"g{g}"].pairs == n
