"""What jobs promise beyond the rows they return."""

import pytest
from google.protobuf import descriptor_pb2
from pyspark.sql import functions as F

from facetrail.operators.snapshots import snapshot_as_of
from facetrail.plans import certification, profiles
from facetrail.sources.text import write_delimited
from tests.helpers import data_dir


def nested_descriptor(levels: int, recursive: bool = False) -> bytes:
    """A message M0 holding M1 and so on; a recursive one holds itself."""
    file = descriptor_pb2.FileDescriptorProto(name="api.proto", package="t", syntax="proto2")
    for i in range(levels):
        message = file.message_type.add(name=f"M{i}")
        message.field.add(name="n", number=1, type=5, label=1)
        if recursive or i + 1 < levels:
            message.field.add(name="next", number=2, type=11, label=1, type_name=f".t.M{i if recursive else i + 1}")
    return descriptor_pb2.FileDescriptorSet(file=[file]).SerializeToString()


def nested_row(levels: int):
    return (levels, nested_row(levels - 1)) if levels > 1 else (levels,)


def test_profile_entries_keep_null_apart_from_empty(spark):
    rows = profiles.verticalize_profiles_job(spark, data_dir("sf0.01"))
    assert rows.where("value is null").count() > 0 and rows.where("value = ''").count() > 0


def test_equal_events_each_get_a_snapshot(spark):
    events = spark.createDataFrame([("u", 2, "P"), ("u", 2, "P"), ("u", 9, "F")], "serial_num string, seq long, status string")
    attrs = spark.createDataFrame([("u", 1, "a", "x"), ("u", 5, "a", "y")], "serial_num string, seq long, name string, value string")
    got = snapshot_as_of(events, attrs, on_multiple="each").collect()
    assert sorted((r.seq, r.attributes["a"]) for r in got) == [(2, "x"), (2, "x"), (9, "y")]


def test_a_separator_inside_a_field_is_not_written(spark, tmp_path):
    df = spark.createDataFrame([("F,HDD", "x"), ("P", "a,b")], "status string, note string")
    with pytest.raises(Exception, match="separator inside a field"):
        write_delimited(df, f"{tmp_path}/bad")
    write_delimited(df.where("status = 'P'"), f"{tmp_path}/good")


def test_as_of_join_reads_the_log_once_and_gathers_no_history(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = certification.unit_snapshots(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("FileScan") == 2 and "Window" not in plan
