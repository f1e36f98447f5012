"""Certification analytics for manufactured units.

Units log attribute changes ``serial,seq,name,value`` (``seq`` is the test
step, a logical clock) and one certification outcome ``serial,seq,status``.
These jobs parse the landed logs, build point-in-time snapshots of each
unit at its certification, and report on histories, coverage and faults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetrail.functions.text import landing_date
from facetrail.operators import history, quality, snapshots
from facetrail.operators.reshape import unpivot_map
from facetrail.operators.sketches import approx_distinct_per_group
from facetrail.plans.sql_common import ATTRS_CTE, EVENTS_CTE, SNAPSHOT_ENTRIES_CTE
from facetrail.sources.avro import SNAPSHOT_SCHEMA, read_avro, write_avro
from facetrail.sources.text import (parse_attribute_lines as parse_attr_text, parse_event_lines as parse_event_text,
                                    parse_retest_lines, read_attribute_log, read_event_log, read_landed, serial_of_line)
from facetrail.workspace import new_folder


def load_attributes(spark: SparkSession, root: str, keep_source: bool = False) -> DataFrame:
    """Typed attribute changes from ``attribute_lines`` (fails on malformed lines)."""
    return parse_attr_text(read_landed(spark, root, "attribute_lines"), keep_source=keep_source)


def load_events(spark: SparkSession, root: str, keep_source: bool = False) -> DataFrame:
    """Typed certification events from ``event_lines`` (fails on malformed lines)."""
    return parse_event_text(read_landed(spark, root, "event_lines"), keep_source=keep_source)


def _line_serials(spark: SparkSession, root: str, table: str) -> DataFrame:
    lines = read_landed(spark, root, table).where(F.col("line") != "")
    return lines.select(serial_of_line(F.col("line")).alias("serial_num"))


# ---------------------------------------------------------------- parsing

def parse_attribute_lines(spark: SparkSession, root: str) -> DataFrame:
    """The attribute log as a typed table, one row per non-blank line."""
    return load_attributes(spark, root, keep_source=True)


PARSE_ATTRIBUTE_LINES_SQL = f"WITH {ATTRS_CTE} SELECT * FROM attrs"


def parse_event_lines(spark: SparkSession, root: str) -> DataFrame:
    """The event log as a typed table, one row per non-blank line."""
    return load_events(spark, root, keep_source=True)


PARSE_EVENT_LINES_SQL = f"WITH {EVENTS_CTE} SELECT * FROM events"


def normalize_attribute_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lenient four-field clean-up of every attribute line."""
    return quality.normalize_attribute_lines(read_landed(spark, root, "attribute_lines"))


NORMALIZE_ATTRIBUTE_LINES_SQL = """
SELECT file, line_no,
  CASE WHEN len(string_split(line, ',')) >= 4 THEN split_part(line, ',', 1) ELSE 'UNKNOWN' END AS serial_num,
  CASE WHEN len(string_split(line, ',')) >= 4 THEN CAST(split_part(line, ',', 2) AS BIGINT) ELSE 0 END AS seq,
  CASE WHEN len(string_split(line, ',')) >= 4 THEN upper(split_part(line, ',', 3)) ELSE 'N/A' END AS name,
  CASE WHEN len(string_split(line, ',')) >= 4 THEN split_part(line, ',', 4) ELSE 'N/A' END AS value
FROM attribute_lines"""


def normalize_event_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lenient three-field clean-up of every hand-keyed retest line."""
    return quality.normalize_event_lines(read_landed(spark, root, "retest_lines"))


NORMALIZE_EVENT_LINES_SQL = """
SELECT file, line_no,
  CASE WHEN len(string_split(line, ',')) >= 3 THEN split_part(line, ',', 1) ELSE 'UNKNOWN' END AS serial_num,
  CASE WHEN len(string_split(line, ',')) >= 3 THEN CAST(split_part(line, ',', 2) AS BIGINT) ELSE 0 END AS seq,
  CASE WHEN len(string_split(line, ',')) >= 3 THEN split_part(line, ',', 3) ELSE 'U' END AS status
FROM retest_lines"""


def quarantine_attribute_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Validate repair-station uploads without failing on bad lines.

    Good lines go to a typed table and bad lines, with their text and reason,
    to a quarantine table.  Returns the verdict of every non-empty line, read
    back from both.
    """
    checked = quality.validate_attribute_lines(read_landed(spark, root, "attribute_uploads"))
    out = new_folder(spark, "uploads")
    tables = []
    for name, part in zip(("good", "quarantine"), quality.split_by_verdict(checked)):
        part.write.parquet(f"{out}/{name}")
        tables.append(spark.read.schema(part.schema).parquet(f"{out}/{name}"))
    return quality.join_verdicts(*tables)


QUARANTINE_ATTRIBUTE_UPLOADS_SQL = """
WITH p AS (
  SELECT file, line_no, line, string_split(line, ',') AS parts FROM attribute_uploads WHERE line <> ''),
r AS (
  SELECT *, CASE
    WHEN len(parts) < 4 THEN 'missing_field'
    WHEN NOT regexp_full_match(parts[2], '[+-]?[0-9]+') OR TRY_CAST(parts[2] AS BIGINT) IS NULL THEN 'bad_seq'
    WHEN parts[1] = '' THEN 'empty_serial'
    WHEN parts[3] = '' THEN 'empty_name' END AS reason FROM p)
SELECT file, line_no,
  CASE WHEN reason IS NULL THEN parts[1] END AS serial_num,
  CASE WHEN reason IS NULL THEN CAST(parts[2] AS BIGINT) END AS seq,
  CASE WHEN reason IS NULL THEN parts[3] END AS name,
  CASE WHEN reason IS NULL THEN nullif(regexp_extract(line, '(?s)^[^,]*,[^,]*,[^,]*,(.*)$', 1), '') END AS value,
  reason
FROM r"""


# ---------------------------------------------------------------- snapshots

def unit_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Each certified unit's attributes as of its event (fails on a unit with two events)."""
    snap = snapshots.snapshot_as_of(load_events(spark, root), load_attributes(spark, root), on_multiple="error")
    return snap.select("serial_num", "status", "seq", "attributes")


def write_snapshots(spark: SparkSession, root: str, dst: str, compression: str | None = "deflate") -> str:
    """Write the snapshots as Avro records with the snapshot schema; returns ``dst``."""
    write_avro(unit_snapshots(spark, root), dst, schema=SNAPSHOT_SCHEMA, compression=compression)
    return dst


def snapshot_logs(spark: SparkSession, attribute_log: str, event_log: str, dst: str) -> str:
    """Snapshots of the units in two text logs, written as Avro at ``dst``."""
    found = snapshots.snapshot_as_of(read_event_log(spark, event_log), read_attribute_log(spark, attribute_log), on_multiple="error")
    write_avro(found.select("serial_num", "status", "seq", "attributes"), dst, schema=SNAPSHOT_SCHEMA, compression="deflate")
    return dst


def snapshot_avro_job(spark: SparkSession, root: str) -> DataFrame:
    """Flagship job: unit snapshots at certification, written as Avro and read back."""
    dst = write_snapshots(spark, root, new_folder(spark, "snapshots"))
    return read_avro(spark, dst)


SNAPSHOT_SQL = f"""
WITH {ATTRS_CTE}, {EVENTS_CTE}, {SNAPSHOT_ENTRIES_CTE}
SELECT s.serial_num, s.status, s.seq,
  coalesce((SELECT map_from_entries(list(struct_pack(key := x.name, value := x.value) ORDER BY x.name))
            FROM entries x WHERE x.serial_num = s.serial_num), MAP()) AS attributes
FROM snap_events s"""


def snapshot_long(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots as one row per attribute; a unit with none known gives one null row."""
    return unpivot_map(unit_snapshots(spark, root), "attributes", outer=True)


SNAPSHOT_LONG_SQL = f"""
WITH {ATTRS_CTE}, {EVENTS_CTE}, {SNAPSHOT_ENTRIES_CTE}
SELECT s.serial_num, s.status, s.seq, x.name, x.value
FROM snap_events s LEFT JOIN entries x ON x.serial_num = s.serial_num"""


def unpivot_avro_snapshots_job(spark: SparkSession, root: str, schema_url: str | None = None) -> DataFrame:
    """Read the Avro snapshots and list one row per attribute of each snapshot."""
    dst = write_snapshots(spark, root, new_folder(spark, "snapshots"))
    snap = read_avro(spark, dst, schema_url=schema_url)
    return unpivot_map(snap.select("serial_num", "status", "attributes"), "attributes")


UNPIVOT_AVRO_SNAPSHOTS_SQL = f"""
WITH {ATTRS_CTE}, {EVENTS_CTE}, {SNAPSHOT_ENTRIES_CTE}
SELECT serial_num, status, name, value FROM entries"""


def snapshot_per_retest(spark: SparkSession, root: str) -> DataFrame:
    """A snapshot as of every usable retest line (many per unit)."""
    retests = parse_retest_lines(read_landed(spark, root, "retest_lines"))
    snap = snapshots.snapshot_as_of(retests, load_attributes(spark, root), on_multiple="each")
    return snap.select("file", "line_no", "serial_num", "status", "seq", "attributes")


SNAPSHOT_PER_RETEST_SQL = f"""
WITH {ATTRS_CTE},
r AS (
  SELECT file, line_no, split_part(line, ',', 1) AS serial_num, CAST(split_part(line, ',', 2) AS BIGINT) AS seq,
         regexp_extract(line, '(?s)^[^,]*,[^,]*,(.*)$', 1) AS status
  FROM retest_lines WHERE len(string_split(line, ',')) >= 3),
changes AS (SELECT serial_num, name, seq, max(value) AS value FROM attrs GROUP BY ALL),
entries AS (
  SELECT r.file, r.line_no, c.name, arg_max(c.value, c.seq) AS value
  FROM r JOIN changes c ON c.serial_num = r.serial_num AND c.seq <= r.seq GROUP BY ALL)
SELECT r.file, r.line_no, r.serial_num, r.status, r.seq,
  coalesce((SELECT map_from_entries(list(struct_pack(key := x.name, value := x.value) ORDER BY x.name))
            FROM entries x WHERE x.file = r.file AND x.line_no = r.line_no), MAP()) AS attributes
FROM r WHERE EXISTS (SELECT 1 FROM attrs a WHERE a.serial_num = r.serial_num)"""


def status_by_attribute_value(spark: SparkSession, root: str) -> DataFrame:
    """Pass/fail counts of certified units per attribute value held at certification.

    Counts straight from the per-(event, name) as-of values, without
    building and exploding snapshot maps.
    """
    events = snapshots.check_unique_events(load_events(spark, root))
    held = snapshots.attributes_as_of_one(events, load_attributes(spark, root), as_of="value").where(
        F.col("value").isNotNull())
    st = F.col("status")
    return held.groupBy("name", "value").agg(
        F.count(F.when(st == "P", 1)).alias("passed"),
        F.count(F.when(st == "F", 1)).alias("failed"),
        F.count(F.when(~st.isin("P", "F") | st.isNull(), 1)).alias("other"),
    )


STATUS_BY_ATTRIBUTE_VALUE_SQL = f"""
WITH {ATTRS_CTE}, {EVENTS_CTE}, {SNAPSHOT_ENTRIES_CTE}
SELECT name, value, count(*) FILTER (WHERE status = 'P') AS passed,
  count(*) FILTER (WHERE status = 'F') AS failed,
  count(*) FILTER (WHERE status IS NULL OR status NOT IN ('P', 'F')) AS other
FROM entries GROUP BY name, value"""


def changed_since_event(spark: SparkSession, root: str) -> DataFrame:
    """Attributes whose current value differs from the value at certification."""
    events = snapshots.check_unique_events(load_events(spark, root))
    held = snapshots.attributes_as_of_one(events, load_attributes(spark, root), as_of="at_event", latest="latest")
    return held.where(~F.col("at_event").eqNullSafe(F.col("latest"))).select(
        "serial_num", "name", "at_event", "latest")


CHANGED_SINCE_EVENT_SQL = f"""
WITH {ATTRS_CTE}, {EVENTS_CTE}, {SNAPSHOT_ENTRIES_CTE},
latest AS (SELECT serial_num, name, arg_max(value, seq) AS latest FROM changes GROUP BY ALL)
SELECT l.serial_num, l.name, x.value AS at_event, l.latest
FROM events e JOIN latest l ON l.serial_num = e.serial_num
LEFT JOIN entries x ON x.serial_num = e.serial_num AND x.seq = e.seq AND x.name = l.name
WHERE x.value IS DISTINCT FROM l.latest"""


def late_arrivals_changing_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Attribute lines that landed after their unit's event file yet fall at
    or before the event, and so change an already emitted snapshot."""
    attrs = load_attributes(spark, root, keep_source=True).withColumn("_day", landing_date(F.col("file")))
    events = load_events(spark, root, keep_source=True).select(
        "serial_num", F.col("seq").alias("event_seq"), landing_date(F.col("file")).alias("_event_day"))
    joined = snapshots.join_events(attrs, events, "serial_num", ["file", "line_no"])
    return joined.where((F.col("seq") <= F.col("event_seq")) & (F.col("_day") > F.col("_event_day"))).select(
        "file", "line_no", "serial_num", "seq", "name", "event_seq")


LATE_ARRIVALS_SQL = f"""
WITH {ATTRS_CTE}, {EVENTS_CTE}
SELECT a.file, a.line_no, a.serial_num, a.seq, a.name, e.seq AS event_seq
FROM attrs a JOIN events e ON a.serial_num = e.serial_num
WHERE a.seq <= e.seq
  AND regexp_extract(a.file, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) > regexp_extract(e.file, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1)"""


# ---------------------------------------------------------------- histories

def latest_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Each unit's current attributes as one map (last write wins per name)."""
    return snapshots.latest_attribute_map(load_attributes(spark, root))


LATEST_ATTRIBUTES_SQL = f"""
WITH {ATTRS_CTE},
w AS (SELECT serial_num, name, arg_max(value, struct_pack(s := seq, v := value)) AS value FROM attrs GROUP BY ALL)
SELECT serial_num, map_from_entries(list(struct_pack(key := name, value := value) ORDER BY name)) AS attributes
FROM w GROUP BY serial_num"""


def attribute_validity_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Each unit's attribute changes as step ranges during which a value held."""
    return snapshots.validity_intervals(load_attributes(spark, root))


VALIDITY_INTERVALS_SQL = f"""
WITH {ATTRS_CTE}
SELECT serial_num, name, seq AS valid_from,
  lead(seq) OVER (PARTITION BY serial_num, name ORDER BY seq) AS valid_to, value
FROM (SELECT serial_num, name, seq, max(value) AS value FROM attrs GROUP BY ALL)"""


def changes_per_name(spark: SparkSession, root: str) -> DataFrame:
    """Change and distinct-value counts per unit and attribute name."""
    return history.changes_per_name(load_attributes(spark, root))


CHANGES_PER_NAME_SQL = f"""
WITH {ATTRS_CTE}
SELECT serial_num, name, count(*) AS changes, count(DISTINCT value) AS distinct_values,
  min(seq) AS first_seq, max(seq) AS last_seq
FROM attrs GROUP BY serial_num, name"""


def count_by_seq(spark: SparkSession, root: str) -> DataFrame:
    """Attribute changes per test step across all units."""
    return history.count_by_seq(load_attributes(spark, root))


COUNT_BY_SEQ_SQL = f"WITH {ATTRS_CTE} SELECT seq, count(*) AS n FROM attrs GROUP BY seq"


def distinct_attribute_changes(spark: SparkSession, root: str) -> DataFrame:
    """Attribute changes with exact repeats removed."""
    return history.distinct_history(load_attributes(spark, root))


DISTINCT_CHANGES_SQL = f"WITH {ATTRS_CTE} SELECT DISTINCT serial_num, seq, name, value FROM attrs"


def last_seq_per_serial(spark: SparkSession, root: str) -> DataFrame:
    """Highest test step per unit, never below zero."""
    return history.last_seq(load_attributes(spark, root))


LAST_SEQ_SQL = f"WITH {ATTRS_CTE} SELECT serial_num, greatest(max(seq), 0) AS last_seq FROM attrs GROUP BY serial_num"


def attribute_name_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every attribute name in use, with line and unit counts and its seq range."""
    return history.name_catalog(load_attributes(spark, root))


NAME_CATALOG_SQL = f"""
WITH {ATTRS_CTE}
SELECT name, count(*) AS lines, count(DISTINCT serial_num) AS serials, min(seq) AS first_seq, max(seq) AS last_seq
FROM attrs GROUP BY name"""


def approx_serials_per_name(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct units per attribute name (HyperLogLog++, ~1% error)."""
    return approx_distinct_per_group(load_attributes(spark, root), "name", "serial_num", "serials", rsd=0.01)


def cogroup_serials(spark: SparkSession, root: str) -> DataFrame:
    """Each unit's events and attribute lines side by side, one row per serial."""
    events = load_events(spark, root).select("serial_num", "seq", "status")
    attrs = load_attributes(spark, root).select("serial_num", "seq", "name", "value")
    return snapshots.cogroup_entities(events, attrs)


COGROUP_SERIALS_SQL = f"""
WITH {ATTRS_CTE}, {EVENTS_CTE},
k AS (SELECT serial_num FROM events UNION SELECT serial_num FROM attrs),
e AS (SELECT serial_num, list(struct_pack(seq := seq, status := status) ORDER BY seq, status) AS events
      FROM events GROUP BY serial_num),
a AS (SELECT serial_num, list(struct_pack(seq := seq, name := name, value := value) ORDER BY seq, name, value)
             AS attributes FROM attrs GROUP BY serial_num)
SELECT k.serial_num, coalesce(e.events, []) AS events, coalesce(a.attributes, []) AS attributes
FROM k LEFT JOIN e USING (serial_num) LEFT JOIN a USING (serial_num)"""


def events_with_history(spark: SparkSession, root: str) -> DataFrame:
    """Certification events of units with at least one attribute line."""
    return snapshots.events_with_history(load_events(spark, root), _line_serials(spark, root, "attribute_lines"))


EVENTS_WITH_HISTORY_SQL = f"""
WITH {EVENTS_CTE}
SELECT serial_num, seq, status FROM events e
WHERE EXISTS (SELECT 1 FROM attribute_lines a WHERE a.line <> '' AND split_part(a.line, ',', 1) = e.serial_num)"""


def history_as_of_event(spark: SparkSession, root: str) -> DataFrame:
    """Each event paired with every change of its unit at or before it."""
    return snapshots.history_as_of(load_events(spark, root), load_attributes(spark, root)).select(
        "serial_num", "event_seq", "status", "seq", "name", "value")


HISTORY_AS_OF_SQL = f"""
WITH {ATTRS_CTE}, {EVENTS_CTE}
SELECT e.serial_num, e.seq AS event_seq, e.status, a.seq, a.name, a.value
FROM events e JOIN attrs a ON a.serial_num = e.serial_num AND a.seq <= e.seq"""


def late_changes_per_serial(spark: SparkSession, root: str) -> DataFrame:
    """Per certified unit, changes at or before certification and after it."""
    return history.changes_around_event(load_events(spark, root), load_attributes(spark, root))


LATE_CHANGES_SQL = f"""
WITH {ATTRS_CTE}, {EVENTS_CTE}
SELECT e.serial_num, count(*) FILTER (WHERE a.seq <= e.seq) AS before, count(*) FILTER (WHERE a.seq > e.seq) AS after
FROM events e JOIN attrs a ON a.serial_num = e.serial_num GROUP BY e.serial_num, e.seq"""


def event_attribute_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How many units have both an event and attribute lines, only one, or only the other."""
    ev = _line_serials(spark, root, "event_lines").select("serial_num", F.lit(1).alias("e"), F.lit(0).alias("a"))
    at = _line_serials(spark, root, "attribute_lines").select("serial_num", F.lit(0).alias("e"), F.lit(1).alias("a"))
    per = ev.unionByName(at).groupBy("serial_num").agg(F.max("e").alias("e"), F.max("a").alias("a"))
    sums = per.agg(
        F.count(F.when((F.col("e") == 1) & (F.col("a") == 1), 1)).alias("both"),
        F.count(F.when((F.col("e") == 1) & (F.col("a") == 0), 1)).alias("event_only"),
        F.count(F.when((F.col("e") == 0) & (F.col("a") == 1), 1)).alias("attributes_only"),
    )
    return sums.select(F.expr("stack(3, 'both', both, 'event_only', event_only, "
                              "'attributes_only', attributes_only) AS (category, serials)"))


EVENT_ATTRIBUTE_COVERAGE_SQL = """
WITH e AS (SELECT DISTINCT split_part(line, ',', 1) AS s FROM event_lines WHERE line <> ''),
a AS (SELECT DISTINCT split_part(line, ',', 1) AS s FROM attribute_lines WHERE line <> '')
SELECT 'both' AS category, (SELECT count(*) FROM e JOIN a USING (s)) AS serials
UNION ALL SELECT 'event_only', (SELECT count(*) FROM e WHERE s NOT IN (SELECT s FROM a))
UNION ALL SELECT 'attributes_only', (SELECT count(*) FROM a WHERE s NOT IN (SELECT s FROM e))"""


# ---------------------------------------------------------------- retests

def find_repeated_events(spark: SparkSession, root: str) -> DataFrame:
    """Units with more than one non-blank retest line, and how many."""
    return snapshots.repeated_events(_line_serials(spark, root, "retest_lines"))


FIND_REPEATED_EVENTS_SQL = """
SELECT split_part(line, ',', 1) AS serial_num, count(*) AS n FROM retest_lines WHERE line <> ''
GROUP BY 1 HAVING count(*) > 1"""


def retest_latest_status(spark: SparkSession, root: str) -> DataFrame:
    """Each retested unit's latest retest result by test step, and its line count."""
    rt = parse_retest_lines(read_landed(spark, root, "retest_lines"))
    return rt.groupBy("serial_num").agg(
        F.max(F.struct("seq", "status")).alias("_b"), F.count(F.lit(1)).alias("lines")
    ).select("serial_num", F.col("_b.seq").alias("seq"), F.col("_b.status").alias("status"), "lines")


RETEST_LATEST_STATUS_SQL = """
WITH r AS (
  SELECT split_part(line, ',', 1) AS serial_num, CAST(split_part(line, ',', 2) AS BIGINT) AS seq,
         regexp_extract(line, '(?s)^[^,]*,[^,]*,(.*)$', 1) AS status
  FROM retest_lines WHERE len(string_split(line, ',')) >= 3)
SELECT serial_num, max(seq) AS seq, arg_max(status, struct_pack(s := seq, t := status)) AS status, count(*) AS lines
FROM r GROUP BY serial_num"""


# ---------------------------------------------------------------- added reports

def attribute_value_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per unit and attribute, the test steps where the value really changed,
    with the value before; repeated writes of the same value are collapsed."""
    return snapshots.value_changes(load_attributes(spark, root))


ATTRIBUTE_VALUE_CHANGES_SQL = f"""
WITH {ATTRS_CTE},
c AS (SELECT serial_num, name, seq, max(value) AS value FROM attrs GROUP BY ALL),
m AS (SELECT *, lag(value) OVER (PARTITION BY serial_num, name ORDER BY seq) AS previous_value,
             row_number() OVER (PARTITION BY serial_num, name ORDER BY seq) AS rn FROM c)
SELECT serial_num, name, seq, value, previous_value FROM m
WHERE rn = 1 OR value IS DISTINCT FROM previous_value"""


def retest_vs_certification(spark: SparkSession, root: str) -> DataFrame:
    """Certified units that were retested: the certification result next to
    the latest retest result (highest step, then greatest status), and
    whether the two differ once trimmed and upper-cased."""
    cert = load_events(spark, root).select("serial_num", F.col("seq").alias("cert_seq"),
                                           F.col("status").alias("cert_status"))
    latest = retest_latest_status(spark, root).select(
        "serial_num", F.col("seq").alias("retest_seq"), F.col("status").alias("retest_status"),
        F.col("lines").alias("retests"))
    cert_norm, retest_norm = F.upper(F.trim("cert_status")), F.upper(F.trim("retest_status"))
    return cert.join(latest, "serial_num").withColumn("changed", ~cert_norm.eqNullSafe(retest_norm))


RETEST_VS_CERTIFICATION_SQL = f"""
WITH {EVENTS_CTE},
r AS (
  SELECT split_part(line, ',', 1) AS serial_num, CAST(split_part(line, ',', 2) AS BIGINT) AS seq,
         regexp_extract(line, '(?s)^[^,]*,[^,]*,(.*)$', 1) AS status
  FROM retest_lines WHERE len(string_split(line, ',')) >= 3),
l AS (SELECT serial_num, max(seq) AS retest_seq, arg_max(status, struct_pack(s := seq, t := status)) AS retest_status,
             count(*) AS retests FROM r GROUP BY serial_num)
SELECT e.serial_num, e.seq AS cert_seq, e.status AS cert_status, l.retest_seq, l.retest_status, l.retests,
       upper(trim(e.status)) IS DISTINCT FROM upper(trim(l.retest_status)) AS changed
FROM events e JOIN l USING (serial_num)"""
