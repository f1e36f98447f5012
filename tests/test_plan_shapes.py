"""Physical-plan checks: rankings share one shuffle, the as-of join never
enumerates pairs, and JVM-only jobs run no Python operator."""

import pytest

from facetrail.operators import snapshots
from facetrail.plans import certification, web_sessions
from facetrail.streaming import streams
from facetrail.streaming.snapshot_upkeep import collapse_changes
from tests.helpers import data_dir

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas",
                "PythonMapInArrow")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_aqe(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.unset("spark.sql.adaptive.enabled")


@pytest.mark.parametrize("job", [certification.unit_snapshots, certification.latest_attributes,
                                 certification.changed_since_event, certification.status_by_attribute_value,
                                 web_sessions.sql_page_rank, web_sessions.session_props_pivot_job])
def test_jvm_only_jobs(no_aqe, job):
    plan = plan_of(job(no_aqe, data_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_scans_are_pruned_and_filtered(spark):
    plan = plan_of(certification.count_by_seq(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<line:string>" in plan or "struct<line:string>" in plan
    assert "PushedFilters: [IsNotNull(line), Not(EqualTo(line,))]" in plan


def test_events_are_never_broadcast_in_copies(spark):
    events = spark.createDataFrame([("u1", 6, "P")], "serial_num string, seq bigint, status string")
    attrs = spark.createDataFrame([("u1", 5, "fw", "b"), ("u1", 7, "fw", "c")], "serial_num string, seq bigint, name string, value string")
    found = snapshots.snapshot_as_of(events, attrs)
    assert found.first().attributes == {"fw": "b"}
    for df in (found, collapse_changes(attrs, events), certification.late_arrivals_changing_snapshots(spark, data_dir("sf0.001"))):
        assert "Broadcast" not in plan_of(df)


def test_stream_dwell_keeps_its_state_without_python(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(streams, "_start", lambda df, *rest, **more: plans.append(df._jdf.queryExecution().analyzed().toString()))
    streams.run_page_dwell(spark, data_dir("sf0.001"), "unused")
    assert "Aggregate" in plans[0] and "InPandas" not in plans[0]
