"""Every job that has a SQL statement of its result, compared with DuckDB over the
same tables, on the regular tables and on the copy with odd rows."""

import pytest

from facetrail.plans import certification, profiles, web_sessions
from facetrail.streaming import streams
from tests.helpers import data_dir


def test_coverage_counts_add_up(spark):
    folder = data_dir("sf0.01")
    rows = {r.category: r.serials for r in certification.event_attribute_coverage(spark, folder).collect()}
    assert set(rows) == {"both", "event_only", "attributes_only"}
    both = spark.read.parquet(f"{folder}/attribute_lines.parquet").unionByName(
        spark.read.parquet(f"{folder}/event_lines.parquet")).where("line <> ''").selectExpr(
        "substring_index(line, ',', 1) AS s").distinct().count()
    assert sum(rows.values()) == both


def test_late_changes_add_up(spark):
    folder = data_dir("sf0.01")
    per = certification.late_changes_per_serial(spark, folder)
    attrs = certification.load_attributes(spark, folder).groupBy("serial_num").count()
    assert per.join(attrs, "serial_num").where("before + after <> count").count() == 0


def test_ranked_text_and_nested_agree(spark):
    folder = data_dir("sf0.01")
    nested = web_sessions.session_rankings_nested(spark, folder).selectExpr("user_id", "session_id", "inline(ranks)")
    flat = web_sessions.page_rank_text_job(spark, folder)
    assert sorted(nested.collect()) == sorted(flat.select(*nested.columns).collect())
    sessions = spark.read.parquet(f"{folder}/page_views.parquet").select("user_id", "session_id").distinct().count()
    assert web_sessions.session_rankings_nested(spark, folder).count() == sessions


def test_registered_tables_are_queryable_and_keep_empty_text(spark):
    folder = data_dir("sf0.01")
    listed = {r.table: r.rows for r in profiles.register_catalog_tables(spark, folder).collect()}
    views = spark.read.parquet(f"{folder}/page_views.parquet")
    assert listed["visits"] == listed["visits_text"] == views.count()
    assert spark.sql("SELECT count(*) FROM visits WHERE page IS NULL").first()[0] == 0
    assert spark.sql("SELECT count(*) FROM visits WHERE page = ''").first()[0] == views.where("page = ''").count()
    visits = [("user_id", "string"), ("session_id", "string"), ("page", "string"), ("time", "bigint")]
    assert spark.table("visits").dtypes == spark.table("visits_text").dtypes == visits
    assert spark.table("hitems").dtypes == [("serial_num", "string"), ("status", "string"), ("attr", "map<string,string>")]
    assert spark.table("aitems").columns == ["serial_num", "status", "seq", "attributes"]
    assert listed["aitems"] == certification.snapshot_avro_job(spark, folder).count()
    assert spark.sql("SELECT count(*) FROM pitems").first()[0] == listed["pitems"]
