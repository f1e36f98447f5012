import pytest
from pyspark.sql import functions as F

from facetrail.operators import history, snapshots

EVENTS = [("latest", 10, "P"), ("boundary", 5, "P"), ("tie", 5, "F"), ("repeat", 5, "P"), ("case", 5, "P"),
          ("future", 1, "P"), ("no_history", 5, "P")]
CHANGES = [("latest", 1, "fw", "a"), ("latest", 9, "fw", "b"), ("latest", 11, "fw", "c"),
           ("boundary", 5, "fw", "a"), ("tie", 2, "temp", "9"), ("tie", 2, "temp", "10"),
           ("repeat", 1, "fw", "a"), ("repeat", 1, "fw", "a"), ("case", 1, "fw", "a"), ("case", 1, "FW", "b"),
           ("future", 2, "fw", "a"), ("no_event", 1, "fw", "a")]


@pytest.fixture()
def tables(spark):
    ev = spark.createDataFrame(EVENTS, "serial_num string, seq bigint, status string")
    at = spark.createDataFrame(CHANGES, "serial_num string, seq bigint, name string, value string")
    return ev, at


def test_snapshot_rules(tables):
    ev, at = tables
    got = {r.serial_num: r.attributes for r in snapshots.snapshot_as_of(ev, at).collect()}
    assert got == {"latest": {"fw": "b"}, "boundary": {"fw": "a"}, "tie": {"temp": "9"}, "repeat": {"fw": "a"},
                   "case": {"FW": "b", "fw": "a"}, "future": {}}


def test_two_events_fail(spark, tables):
    ev, at = tables
    twice = ev.unionByName(spark.createDataFrame([("latest", 3, "P")], ev.schema))
    with pytest.raises(Exception, match="more than one event"):
        snapshots.snapshot_as_of(twice, at).count()
    lonely = spark.createDataFrame([("ghost", 3, "P"), ("ghost", 4, "F")], ev.schema)
    with pytest.raises(Exception, match="more than one event"):
        snapshots.snapshot_as_of(lonely, at).count()


def test_each_event_gets_its_own_snapshot(spark, tables):
    _, at = tables
    ev = spark.createDataFrame([("latest", 1, "a"), ("latest", 10, "b"), ("latest", 12, "c"), ("latest", 12, "c")],
                               "serial_num string, seq bigint, status string").withColumn("id", F.monotonically_increasing_id())
    got = sorted((r.seq, r.attributes["fw"]) for r in snapshots.snapshot_as_of(ev, at, on_multiple="each").collect())
    assert got == [(1, "a"), (10, "b"), (12, "c"), (12, "c")]


def test_late_change_does_not_alter_snapshot(spark, tables):
    ev, at = tables
    before = {r.serial_num: r.attributes for r in snapshots.snapshot_as_of(ev, at).collect()}
    later = at.unionByName(spark.createDataFrame([("latest", 99, "fw", "z"), ("tie", 6, "new", "x")], at.schema))
    after = {r.serial_num: r.attributes for r in snapshots.snapshot_as_of(ev, later).collect()}
    assert before == after


def test_validity_interval_law(tables):
    ev, at = tables
    iv = snapshots.validity_intervals(at)
    joined = iv.join(ev.withColumnRenamed("seq", "s"), "serial_num").where(
        (F.col("valid_from") <= F.col("s")) & (F.col("valid_to").isNull() | (F.col("s") < F.col("valid_to"))))
    via_intervals = {(r.serial_num, r.name): r.value for r in joined.collect()}
    direct = {(r.serial_num, k): v for r in snapshots.snapshot_as_of(ev, at).collect() for k, v in r.attributes.items()}
    assert via_intervals == direct


def test_history_ops(tables):
    _, at = tables
    nested = {r.serial_num: r.attributes for r in history.nest_history(at).collect()}
    assert len(nested["repeat"]) == 2 and history.distinct_history(at).count() == len(CHANGES) - 1
    assert {r.seq: r.n for r in history.count_by_seq(at).collect()}[1] == 6
    assert {r.serial_num: r.last_seq for r in history.last_seq(at).collect()}["latest"] == 11


def test_cogroup_keeps_both_sides(tables):
    ev, at = tables
    rows = {r.serial_num: (len(r.events), len(r.attributes)) for r in snapshots.cogroup_entities(ev, at).collect()}
    assert rows["no_history"] == (1, 0) and rows["no_event"] == (0, 1) and rows["latest"] == (1, 3)


def test_as_of_plan_has_no_nested_loop_join(tables):
    ev, at = tables
    plan = snapshots.snapshot_as_of(ev, at)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
