"""Histories cut into stretches give what one ordered pass over each gives."""

import random
from collections import Counter, defaultdict

import pytest

from facetrail.operators.snapshots import attributes_as_of, validity_intervals, value_changes

STEPS = 4  # far below the length of a history, so that most of them are cut


@pytest.fixture(scope="module")
def histories():
    """Change rows made up for these tests: gaps longer than a stretch, ties, repeated rows and null values."""
    rng = random.Random(3)
    steps = [*range(0, 9), 15, 16, 40, 41, 42, 43, 90]
    rows = [(unit, rng.choice(steps), name, rng.choice(["a", "b", "c", None])) for unit in "uvw" for name in "xy" for _ in range(25)]
    return rows + rows[:5] + [("lone", 7, "x", "a")]


@pytest.fixture(scope="module")
def winners(histories):
    """(unit, name) -> [(seq, value)] in order, the greatest value of each step."""
    best = defaultdict(dict)
    for unit, seq, name, value in histories:
        held = best[unit, name].get(seq)
        best[unit, name][seq] = value if held is None else max(held, value or held)
    return {k: sorted(v.items()) for k, v in best.items()}


def attributes(spark, histories):
    return spark.createDataFrame(histories, "serial_num string, seq long, name string, value string")


def test_intervals(spark, histories, winners):
    want = [(u, n, s, after[0] if after else None, v) for (u, n), h in winners.items() for (s, v), after in zip(h, [*h[1:], None])]
    assert Counter(map(tuple, validity_intervals(attributes(spark, histories), steps=STEPS).collect())) == Counter(want)


def test_value_changes(spark, histories, winners):
    want = [(u, n, s, v, before[1] if before else None) for (u, n), h in winners.items()
            for before, (s, v) in zip([None, *h], h) if before is None or before[1] != v]
    assert Counter(map(tuple, value_changes(attributes(spark, histories), steps=STEPS).collect())) == Counter(want)


def test_values_as_of_several_events(spark, histories, winners):
    events = [(unit, seq, status) for unit in ["u", "v", "lone", "unknown"] for seq in (-1, 3, 12, 39, 42, 95) for status in "PF"]
    events.append(events[3])
    got = attributes_as_of(spark.createDataFrame(events, "serial_num string, seq long, status string"),
                           attributes(spark, histories), steps=STEPS)
    held = lambda history, at: next((v for s, v in reversed(history) if s <= at and v is not None), None)
    want = [(u, at, status, n, held(h, at)) for u, at, status in events for (unit, n), h in winners.items() if unit == u]
    assert Counter(map(tuple, got.collect())) == Counter(want)
