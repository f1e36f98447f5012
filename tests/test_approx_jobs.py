"""Approximate jobs checked against exact answers computed on the same tables."""

import math

import pytest
from pyspark.sql import functions as F

from facetrail.operators import snapshots
from facetrail.plans import certification, web_sessions
from tests.helpers import data_dir


def test_serials_per_name_within_five_percent(spark):
    folder = data_dir("sf0.01")
    est = {r.name: r.serials for r in certification.approx_serials_per_name(spark, folder).collect()}
    exact = {r.name: r.serials for r in certification.attribute_name_catalog(spark, folder).collect()}
    assert set(est) == set(exact)
    big = [n for n in exact if exact[n] >= 100]
    good = sum(abs(est[n] - exact[n]) <= 0.05 * exact[n] for n in big)
    assert good >= 0.95 * len(big)


def test_frequent_pages_bounds(spark):
    folder = data_dir("sf0.01")
    views = web_sessions.load_views(spark, folder)
    n = views.count()
    exact = {r.page: r["count"] for r in views.groupBy("page").count().collect()}
    got = {r.page: r.views for r in web_sessions.approx_frequent_pages(spark, folder).collect()}
    assert all(p in got for p, c in exact.items() if c > 0.002 * n)
    assert not any(p in got for p, c in exact.items() if c < 0.0005 * n)
    assert all(abs(v - exact[p]) <= 0.0005 * n for p, v in got.items())


def test_enforcing_repeated_event_check(spark):
    folder = data_dir("sf0.01")
    retests = spark.read.parquet(f"{folder}/retest_lines.parquet").where("line <> ''").select(
        F.substring_index("line", ",", 1).alias("serial_num"))
    with pytest.raises(Exception, match="more than one event"):
        snapshots.check_unique_events(retests).count()
    events = certification.load_events(spark, folder)
    assert snapshots.check_unique_events(events).count() == events.count()
    assert snapshots.repeated_events(events).count() == 0
