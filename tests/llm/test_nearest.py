import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from facetrail.llm import nearest as module
from facetrail.llm.nearest import nearest


def exact(rows, queries, k=10):
    rows = {i: np.array(v, float) for i, v in rows if v is not None and None not in v and np.isfinite(v).all() and any(v)}
    return {q: sorted((np.sqrt(((v - rows[q]) ** 2).sum()), i) for i, v in rows.items() if i != q)[:k] for q in queries if q in rows}


@pytest.mark.parametrize("block", [4096, 100])
def test_recall_on_embeddings(spark, data_root, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK_VECTORS", block)
    table = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    truth = exact(rows, [i for i, _ in rows if i % 100 == 0])
    got = {}
    for r in nearest(table, F.col("vec_id") % 100 == 0).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.score, r.vec_id))
    assert got.keys() == truth.keys()
    hits = sum(len({i for _, _, i in got[q]} & {i for _, i in truth[q]}) for q in truth)
    assert hits >= 0.93 * sum(map(len, truth.values()))
    for q, found in got.items():
        assert [r for r, _, _ in sorted(found)] == list(range(1, len(found) + 1))
        scores = [(s, i) for _, s, i in sorted(found)]
        assert scores == sorted(scores)


def test_no_task_holds_all_queries(spark, monkeypatch):
    search = module.search_block

    def bounded(block, k, reach):
        assert sum(block.column("is_query").to_pylist()) < 100
        return search(block, k, reach)

    monkeypatch.setattr(module, "BLOCK_QUERIES", 50, raising=False)
    monkeypatch.setattr(module, "search_block", bounded)
    rows = [(i, [float(i), 1.0]) for i in range(400)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest(table, F.lit(True), k=2, reach=1.0).collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert {q: sorted(v) for q, v in got.items()} == exact(rows, range(400), 2)


def test_odd_vectors_ties_and_copies(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]), (100, [0.0, 1.0])]
    rows += [(200 + i, [1.0, 0.0]) for i in range(50)] + [(6, [1.0, 1.0]), (7, [-1.0, 0.0]), (300, [2.0, -0.0]), (8, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame(rows + rows[:1] + [(None, [1.0, 0.0])], "vec_id long, embedding array<float>")
    got = {}
    for r in nearest(table, F.col("vec_id") % 100 == 0).collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    truth = exact([r for r in rows if r[0] != 8], [0, 100, 200, 300])
    assert {q: sorted(v) for q, v in got.items()} == truth
    few = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest(few, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 1.0)]
    assert nearest(few.limit(0), F.lit(True)).collect() == []
