import itertools
from collections import Counter

from pyspark.sql import functions as F

from facetrail.llm.mixing import cuts, mix, mixed_documents, route, targets_by_weight
from tests.llm.corpora import frame, rows


def test_targets_stop_at_the_cap_and_share_the_rest():
    got = targets_by_weight({"a": 10, "b": 1000, "c": 1000}, {"a": 3, "b": 1, "c": 2}, 1500, 2)
    assert got["a"] == 20 and abs(got["c"] - 2 * got["b"]) < 1e-6 and abs(sum(got.values()) - 1500) < 1e-6


def test_flow_meets_overlapping_quotas_with_least_repetition():
    patterns = {("a",): 3, ("a", "b"): 4, ("b",): 2}

    def cost(taken):
        return sum(k for p, n in taken.items() for i in range(n) for k in [i // patterns[p] + 1])

    for a, b in itertools.product(range(0, 9, 2), repeat=2):
        taken = route(patterns, {"a": a, "b": b}, 2)
        best = min((cost(dict(zip(patterns, t))) for t in itertools.product(range(7), range(9), range(5))
                    if sum(t) == a + b and t[0] <= a and t[2] <= b), default=None)
        assert sum(taken.values()) == a + b and taken["a",] <= a and taken["b",] <= b
        assert cost(taken) == best


def test_sources_come_near_their_targets(spark):
    data = [(i, "w " * (i % 37), None, "abcdef"[i % 6] if i % 11 else None, 1, "", 1) for i in range(6000)]
    docs = frame(spark, data)
    got = mix(docs, F.array("source")).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in data)
    taken, target = Counter(), {}
    for r in got:
        assert r.taken <= 2 * r.size and r.size == r.doc_id % 37
        taken[r.sources[0]] += r.taken
        target[r.sources[0]] = r.target
    assert len(target) == 7 and all(abs(taken[s] - target[s]) <= 37 for s in target)
    repeated = Counter(r.doc_id for r in mixed_documents(docs, F.array("source")).collect())
    assert repeated == Counter({r.doc_id: r.repeats for r in got if r.repeats})
    assert sorted(got, key=str) == sorted(mix(docs.repartition(5), F.array("source")).collect(), key=str)


def test_odd_rows_and_empty_table(spark):
    got = mix(frame(spark), F.array("source")).collect()
    assert len(got) == len(rows()) and sum(r.taken for r in got) > 0
    assert mix(frame(spark, []), F.array("source")).collect() == []


def test_a_long_document_at_a_stretch_start_does_not_void_what_comes_before(spark):
    # 2000 documents in two stretches: the first holds 2000 words, the second opens with a long document.
    sized = [(["a"], i / 2000, 2 if i < 1000 else 5000 if i == 1000 else 1) for i in range(2000)]
    data = spark.createDataFrame(sized, "pattern array<string>, place double, size long")
    for extra, last in ((2020, 999), (1, 0), (2000, 999), (5000, 1000), (7010, 1010)):
        wanted = spark.createDataFrame([(["a"], 2000, extra)], "pattern array<string>, docs long, extra long")
        assert cuts(data, wanted).first().cut == last / 2000
