import random

from facetrail.operators.separation import class_separation


def test_separation_equals_all_pairs(spark):
    rng = random.Random(5)
    numbers = [0.0, -0.5, 0.5, 1e300, -1e300, float("inf"), 3.25, -3.25, 100.0, 101.0]
    rows = [(g, rng.choice(numbers), rng.random() < 0.4) for g in "ab" for _ in range(60)] + [("one class", 1.0, True)]
    got = {r.g: r for r in class_separation(spark.createDataFrame(rows, "g string, x double, hit boolean"), "g", "x", "hit").collect()}
    for g in "ab":
        hits, others = [[x for k, x, h in rows if k == g and h == side] for side in (True, False)]
        won = sum((a > b) + (a == b) / 2 for a in hits for b in others)
        assert (got[g].positives, got[g].negatives) == (len(hits), len(others))
        assert abs(got[g].separation - won / len(hits) / len(others)) < 1e-12
    assert got["one class"].separation is None
