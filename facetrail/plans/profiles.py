"""Unit board profiles in map text, in two dialects.

``item_profiles`` lines are ``serial,status,k#v:k#v`` and
``bracket_profiles`` lines are ``serial<TAB>status<TAB>[k#v,k#v]``.  These
jobs parse them into map columns, merge a unit's updates in landing order,
and turn maps into rows or sorted pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetrail.operators.reshape import entry_counts, map_to_entries, merge_maps, unpivot_map
from facetrail.sources.catalog import register_external, register_view
from facetrail.sources.text import (parse_bracket_map_text, parse_map_text, read_delimited, read_landed,
                                    write_delimited)
from facetrail.workspace import new_folder


def parse_item_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Map-text profiles as (file, line_no, serial_num, status, attr map)."""
    return parse_map_text(read_landed(spark, root, "item_profiles"))


# DuckDB: map-text decoding with the same rules as the Spark parser.
ITEM_PROFILE_ENTRIES_CTE = """
lines AS (
  SELECT file, line_no, split_part(line, ',', 1) AS serial_num, split_part(line, ',', 2) AS status,
         regexp_extract(line, '(?s)^[^,]*,[^,]*,(.*)$', 1) AS maptext
  FROM item_profiles),
entries AS (
  SELECT file, line_no, serial_num, status, pos, split_part(e, '#', 1) AS name,
         CASE WHEN contains(e, '#') THEN substr(e, strpos(e, '#') + 1) END AS value
  FROM (SELECT *, unnest(string_split(maptext, ':')) AS e, generate_subscripts(string_split(maptext, ':'), 1) AS pos
        FROM lines WHERE maptext <> ''))"""


PARSE_ITEM_PROFILES_SQL = f"""
WITH {ITEM_PROFILE_ENTRIES_CTE}
SELECT l.file, l.line_no, l.serial_num, l.status,
  coalesce((SELECT map_from_entries(list(struct_pack(key := x.name, value := x.value) ORDER BY x.name)) FROM entries x
            WHERE x.file = l.file AND x.line_no = l.line_no), MAP()) AS attr
FROM lines l"""


def merge_profile_updates(spark: SparkSession, root: str) -> DataFrame:
    """Each unit's profile lines merged in landing order into one current map."""
    prof = parse_item_profiles(spark, root)
    return merge_maps(prof, ["serial_num"], ["attr"], order_by=["file", "line_no"], out="attr")


MERGE_PROFILE_UPDATES_SQL = f"""
WITH {ITEM_PROFILE_ENTRIES_CTE},
w AS (SELECT serial_num, name, arg_max_null(value, struct_pack(f := file, l := line_no)) AS value
      FROM entries GROUP BY ALL)
SELECT s.serial_num, coalesce(m.attr, MAP()) AS attr
FROM (SELECT DISTINCT serial_num FROM lines) s
LEFT JOIN (SELECT serial_num, map_from_entries(list(struct_pack(key := name, value := value) ORDER BY name)) AS attr
           FROM w GROUP BY serial_num) m USING (serial_num)"""


def profile_attribute_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each (name, value) across all profile lines, and distinct units."""
    return entry_counts(parse_item_profiles(spark, root), "attr")


PROFILE_ATTRIBUTE_COUNTS_SQL = f"""
WITH {ITEM_PROFILE_ENTRIES_CTE}
SELECT name, value, count(*) AS lines, count(DISTINCT serial_num) AS serials FROM entries GROUP BY name, value"""


def sql_unpivot_item_profiles(spark: SparkSession, root: str, table: str = "hitems") -> DataFrame:
    """Expose the map-text profiles as a SQL table and list one row per attribute in SQL."""
    prof = parse_item_profiles(spark, root).select("serial_num", "status", "attr")
    register_view(prof, table)
    return spark.sql(f"SELECT serial_num, status, name, value FROM {table} LATERAL VIEW explode(attr) e AS name, value")


SQL_UNPIVOT_ITEM_PROFILES_SQL = f"WITH {ITEM_PROFILE_ENTRIES_CTE} SELECT serial_num, status, name, value FROM entries"


def parse_bracket_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Bracket-map profiles as (file, line_no, serial_num, status, attrs map)."""
    return parse_bracket_map_text(read_landed(spark, root, "bracket_profiles"))


BRACKET_ENTRIES_CTE = """
lines AS (
  SELECT file, line_no, split_part(line, chr(9), 1) AS serial_num, split_part(line, chr(9), 2) AS status,
         regexp_replace(regexp_replace(regexp_extract(line, '(?s)^[^\t]*\t[^\t]*\t(.*)$', 1), '^\\[', ''), '\\]$', '') AS maptext
  FROM bracket_profiles),
entries AS (
  SELECT file, line_no, serial_num, status, pos, split_part(e, '#', 1) AS name,
         CASE WHEN contains(e, '#') THEN substr(e, strpos(e, '#') + 1) END AS value
  FROM (SELECT *, unnest(string_split(maptext, ',')) AS e, generate_subscripts(string_split(maptext, ','), 1) AS pos
        FROM lines WHERE maptext <> ''))"""


PARSE_BRACKET_PROFILES_SQL = f"""
WITH {BRACKET_ENTRIES_CTE}
SELECT l.file, l.line_no, l.serial_num, l.status,
  coalesce((SELECT map_from_entries(list(struct_pack(key := x.name, value := x.value) ORDER BY x.name)) FROM entries x
            WHERE x.file = l.file AND x.line_no = l.line_no), MAP()) AS attrs
FROM lines l"""


def profile_entries(spark: SparkSession, root: str) -> DataFrame:
    """Each bracket-map profile as an array of (key, value) pairs sorted by key."""
    return map_to_entries(parse_bracket_profiles(spark, root), "attrs", out="entries")


PROFILE_ENTRIES_SQL = f"""
WITH {BRACKET_ENTRIES_CTE}
SELECT l.file, l.line_no, l.serial_num, l.status,
  coalesce((SELECT list(struct_pack(key := x.name, value := x.value) ORDER BY x.name) FROM entries x
            WHERE x.file = l.file AND x.line_no = l.line_no), []) AS entries
FROM lines l"""


def verticalize_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Bracket-map profiles written as one comma text line per entry; returns the entries.

    The text has an empty field for a null value; the rows returned keep the null.
    """
    long = unpivot_map(parse_bracket_profiles(spark, root).select("serial_num", "status", "attrs"), "attrs")
    dst = new_folder(spark, "vertical")
    write_delimited(long, dst)
    return long


VERTICALIZE_SQL = f"WITH {BRACKET_ENTRIES_CTE} SELECT serial_num, status, name, value FROM entries"


def register_catalog_tables(spark: SparkSession, root: str) -> DataFrame:
    """Land visits text, map text, Avro snapshots and protobuf history
    records as folders, register each as a named SQL table, and list the
    tables with their kind and row count (counted through SQL)."""
    from facetrail.functions.records import fill_record_defaults
    from facetrail.plans.certification import write_snapshots
    from facetrail.plans.records import read_history_messages, write_history_records
    from facetrail.plans.web_sessions import VISITS_SCHEMA, load_views
    from facetrail.sources.avro import AVRO

    visits_dir = new_folder(spark, "visits-text")
    write_delimited(load_views(spark, root), visits_dir)
    for name in ("visits_text", "visits"):
        register_view(read_delimited(spark, visits_dir, VISITS_SCHEMA), name)
    prof_dir = new_folder(spark, "hitems-text")
    read_landed(spark, root, "item_profiles").select("line").write.text(prof_dir)
    register_view(parse_map_text(spark.read.text(prof_dir).withColumnRenamed("value", "line")), "hitems")
    snap_dir = write_snapshots(spark, root, new_folder(spark, "aitems"))
    register_external(spark, "aitems", snap_dir, AVRO, replace=True)
    hist_dir = new_folder(spark, "pitems")
    write_history_records(spark, read_landed(spark, root, "attribute_lines"), hist_dir)
    register_view(fill_record_defaults(read_history_messages(spark, hist_dir)), "pitems")
    kinds = [("visits_text", "delimited text"), ("visits", "delimited text"), ("hitems", "map text"), ("aitems", "avro"),
             ("pitems", "protobuf")]
    union = " UNION ALL ".join(f"SELECT '{t}' AS table, '{k}' AS kind, count(*) AS rows FROM {t}" for t, k in kinds)
    return spark.sql(union)
