"""Shared SQL fragments (DuckDB dialect) that parse the landed text logs the
same way the Spark parsers do; used by the SQL statements that restate the jobs."""

# Non-blank attribute lines as serial_num, seq, name, value (rest of line).
ATTRS_CTE = """
attrs AS (
  SELECT file, line_no,
         split_part(line, ',', 1) AS serial_num,
         CAST(split_part(line, ',', 2) AS BIGINT) AS seq,
         split_part(line, ',', 3) AS name,
         regexp_extract(line, '(?s)^[^,]*,[^,]*,[^,]*,(.*)$', 1) AS value
  FROM attribute_lines WHERE line <> '')"""

# Non-blank event lines as serial_num, seq, status (rest of line).
EVENTS_CTE = """
events AS (
  SELECT file, line_no,
         split_part(line, ',', 1) AS serial_num,
         CAST(split_part(line, ',', 2) AS BIGINT) AS seq,
         regexp_extract(line, '(?s)^[^,]*,[^,]*,(.*)$', 1) AS status
  FROM event_lines WHERE line <> '')"""

# Snapshot entries: per event and name, the value as of the event.
SNAPSHOT_ENTRIES_CTE = """
changes AS (SELECT serial_num, name, seq, max(value) AS value FROM attrs GROUP BY ALL),
entries AS (
  SELECT e.serial_num, e.status, e.seq, c.name, arg_max(c.value, c.seq) AS value
  FROM events e JOIN changes c ON c.serial_num = e.serial_num AND c.seq <= e.seq
  GROUP BY ALL),
snap_events AS (SELECT * FROM events e WHERE EXISTS (SELECT 1 FROM attrs a WHERE a.serial_num = e.serial_num))"""
