"""Stream and incremental jobs: land files in two rounds, stop in between,
and compare the final tables with the batch operators on all rows."""

import random

from pyspark.sql import functions as F

from facetrail.operators import history, snapshots
from facetrail.sources.text import parse_attribute_lines, parse_event_lines
from facetrail.streaming import ingest, streams
from facetrail.streaming.runs import read_runs, runs_until, taken_in
from facetrail.streaming.snapshot_upkeep import CHANGES, EVENTS, update_snapshots
from facetrail.workspace import new_folder

ATTR_LINES = ["u1,5,fw,b", "u1,1,fw,a", "", "u2,3,temp,9", "u2,3,temp,10", "u1,+2,fw,c", "u1,5,fw,b",
              "u3,7,x,1", "u1,9,fw,late", "u2,1,temp,0"]
EVENT_LINES = ["u1,6,P", "u2,2,F", "u9,1,P"]


def landed(spark, lines, day):
    return spark.createDataFrame([(f"a/2026-03-0{day}/x.txt", i + 1, t) for i, t in enumerate(lines)],
                                 "file string, line_no bigint, line string")


def land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_stream_latest_and_counts_survive_restart(spark):
    src, st1, st2 = new_folder(spark, "src"), new_folder(spark, "st"), new_folder(spark, "st")
    land(landed(spark, ATTR_LINES[:5], 1), src)
    streams.run_latest_attributes(spark, src, st1)
    streams.run_seq_counts(spark, src, st2)
    land(landed(spark, ATTR_LINES[5:], 2), src)
    for _ in range(2):
        streams.run_latest_attributes(spark, src, st1)
        streams.run_seq_counts(spark, src, st2)
    attrs = parse_attribute_lines(landed(spark, ATTR_LINES, 1), keep_source=False)
    assert sorted(streams.latest_attributes_table(spark, st1).collect()) == sorted(
        snapshots.latest_attributes(attrs).collect())
    assert sorted(streams.seq_counts_table(spark, st2).collect()) == sorted(history.count_by_seq(attrs).collect())


def test_stream_snapshots_update_on_late_lines(spark):
    a_src, e_src, st = new_folder(spark, "a"), new_folder(spark, "e"), new_folder(spark, "st")
    land(landed(spark, ATTR_LINES[:4], 1), a_src)
    land(landed(spark, EVENT_LINES, 1), e_src)
    streams.run_snapshots(spark, a_src, e_src, st)
    land(landed(spark, ATTR_LINES[4:], 2), a_src)
    streams.run_snapshots(spark, a_src, e_src, st)
    want = snapshots.snapshot_as_of(parse_event_lines(landed(spark, EVENT_LINES, 1), keep_source=False),
                                    parse_attribute_lines(landed(spark, ATTR_LINES, 1), keep_source=False))
    got = {r.serial_num: r.attributes for r in streams.snapshots_table(spark, st).collect()}
    assert got == {r.serial_num: r.attributes for r in want.collect()} == {"u1": {"fw": "b"}, "u2": {"temp": "0"}}


def test_ingest_is_idempotent_and_resumes(spark):
    st = new_folder(spark, "ingest")
    a1, e1 = landed(spark, ATTR_LINES[:4], 1), landed(spark, EVENT_LINES, 1)
    a2 = a1.unionByName(landed(spark, ATTR_LINES[4:], 2))
    assert ingest.ingest_snapshots(spark, a1, e1, st) == 2
    assert ingest.ingest_snapshots(spark, a1, e1, st) == 0
    assert ingest.ingest_snapshots(spark, a2, e1, st) == 1
    got = {r.serial_num: r.attributes for r in ingest.ingested_snapshots(spark, st).collect()}
    assert got == {"u1": {"fw": "b"}, "u2": {"temp": "0"}}


def test_merge_latest_is_order_free_and_idempotent(spark):
    t1, t2 = new_folder(spark, "t"), new_folder(spark, "t")
    d1, d2 = landed(spark, ATTR_LINES[:5], 1), landed(spark, ATTR_LINES[5:], 2)
    for d in (d1, d2, d1):
        ingest.merge_latest(spark, d, t1)
    for d in (d2, d1):
        ingest.merge_latest(spark, d, t2)
    assert sorted(ingest.latest_table(spark, t1).collect()) == sorted(ingest.latest_table(spark, t2).collect())
    assert ingest.latest_table(spark, t1).where(F.col("serial_num") == "u1").first().value == "late"


def test_ingest_redoes_a_run_that_failed_half_way(spark):
    import pytest

    st = new_folder(spark, "ingest")
    a1, e1 = landed(spark, ATTR_LINES[:4], 1), landed(spark, EVENT_LINES, 1)
    assert ingest.ingest_snapshots(spark, a1, e1, st) == 2
    a2 = a1.unionByName(landed(spark, ATTR_LINES[4:], 2))
    # A made-up second event for u2 lands in a new file: the run stores what it changes, then fails.
    e_bad = e1.unionByName(spark.createDataFrame([("b/2026-03-02/y.txt", 1, "u2,9,F")], e1.schema))
    with pytest.raises(Exception, match="more than one event"):
        ingest.ingest_snapshots(spark, a2, e_bad, st)
    assert ingest.ingest_snapshots(spark, a2, e1, st) == 1
    assert read_runs(spark, f"{st}/events", runs_until(2), EVENTS).count() == 3
    got = {r.serial_num: r.attributes for r in ingest.ingested_snapshots(spark, st).collect()}
    assert got == {"u1": {"fw": "b"}, "u2": {"temp": "0"}}


def test_ingest_skips_stored_lines_of_old_files_but_no_late_file(spark, monkeypatch):
    src, st, plans = new_folder(spark, "src"), new_folder(spark, "ingest"), []

    def update(lines, *rest):
        plans.append(lines._jdf.queryExecution().optimizedPlan().toString())
        update_snapshots(lines, *rest)

    monkeypatch.setattr(ingest, "update_snapshots", update)
    events = landed(spark, EVENT_LINES, 1)
    # Made-up landing: day 2 comes last but one, after days 1 and 4, and then a line without a file.
    nameless = spark.createDataFrame([(None, 1, "u2,2,fan,on")], events.schema)
    for new, count in ((landed(spark, ATTR_LINES[:4], 1), 2), (landed(spark, ATTR_LINES[4:8], 4), 1), (landed(spark, ATTR_LINES[8:], 2), 1), (nameless, 1)):
        land(new, src)
        assert ingest.ingest_snapshots(spark, spark.read.parquet(src), events, st) == count
    assert "2026-03-02" in plans[2] and "2026-03-04" not in plans[2]
    got = {r.serial_num: r.attributes for r in ingest.ingested_snapshots(spark, st).collect()}
    assert got == {"u1": {"fw": "b"}, "u2": {"fan": "on", "temp": "0"}}
    assert spark.read.parquet(f"{st}/processed").count() == 5


def test_runs_hold_every_earlier_run_once():
    held = {}
    for n in range(1, 200):
        held[n] = [n] + [m for r in taken_in(n) for m in held[r]]
        whole = [m for r in runs_until(n) for m in held[r]]
        assert sorted(whole) == list(range(1, n + 1)) and len(runs_until(n)) <= n.bit_length()


def test_snapshots_follow_lines_in_any_order_and_keep_little(spark):
    rng = random.Random(5)
    attrs = [f"u{rng.randint(0, 5)},{rng.randint(-3, 30)},{rng.choice('abC')},{rng.choice(['1', '9', '10', ''])}" for _ in range(400)]
    events = [f"u{i},{rng.randint(0, 20)},P" for i in range(1, 7)]
    lines = [("attr", line) for line in attrs] + [("event", line) for line in events]
    rng.shuffle(lines)
    frame = lambda part: spark.createDataFrame([(k, "f", i, line) for i, (k, line) in enumerate(part)],
                                               "kind string, file string, line_no bigint, line string")
    state, size, found = new_folder(spark, "upkeep"), len(lines) // 5 + 1, {}
    for n in range(1, 6):
        for _ in range(1 + (n == 4)):  # a run done twice changes nothing
            update_snapshots(frame(lines[(n - 1) * size:n * size]), state, n, f"{state}/out-{n}")
        found |= {r.serial_num: r for r in spark.read.parquet(f"{state}/out-{n}").collect()}
        seen = lines[:n * size]
        part = lambda kind: frame([x for x in seen if x[0] == kind])
        want = snapshots.snapshot_as_of(parse_event_lines(part("event"), keep_source=False), parse_attribute_lines(part("attr"), keep_source=False))
        assert found == {r.serial_num: r for r in want.select("serial_num", "status", "seq", "attributes").collect()}
    # Of a unit whose event was known when run 4 took in all before it, at most two changes per name are left.
    early = [line.split(",")[0] for kind, line in lines[:4 * size] if kind == "event"]
    kept = read_runs(spark, f"{state}/changes", [4], CHANGES).where(F.col("serial_num").isin(early)).groupBy("serial_num", "name").count()
    assert early and kept.agg(F.max("count")).first()[0] <= 2


def test_a_run_reads_its_lines_once_each_for_events_changes_and_units(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for b in batches:
            read.add(b.num_rows)
            yield b

    # Odd lines, made up for this test: null, blank, repeated, and of a unit without a name.
    attrs, events = [*ATTR_LINES, None, ",1,fan,on", ",1,fan,on"], [*EVENT_LINES, None, "", ",4,P"]
    rows = [(kind, "f", i, line) for kind, lines in (("attr", attrs), ("event", events)) for i, line in enumerate(lines)]
    schema = "kind string, file string, line_no bigint, line string"
    state = new_folder(spark, "upkeep")
    update_snapshots(spark.createDataFrame(rows, schema).mapInArrow(counted, schema), state, 1, f"{state}/out")
    assert read.value == 3 * len(rows)
    got = {r.serial_num: r.attributes for r in spark.read.parquet(f"{state}/out").collect()}
    assert got == {"u1": {"fw": "b"}, "u2": {"temp": "0"}, "": {"fan": "on"}}
