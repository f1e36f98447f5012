"""What certified units looked like, for finding the causes of failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facetrail.operators import snapshots
from facetrail.operators.reshape import merge_maps
from facetrail.operators.separation import class_separation
from facetrail.plans.certification import load_attributes, load_events, unit_snapshots
from facetrail.plans.sql_common import ATTRS_CTE, EVENTS_CTE, SNAPSHOT_ENTRIES_CTE
from facetrail.sources.text import parse_map_text, read_landed
from facetrail.workspace import new_folder

NUMBER = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def profile_vs_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each unit's current board profile beside what was known at its certification, name by name.

    Only units with both appear; a side that lacks a name gives null.
    """
    profiles = merge_maps(parse_map_text(read_landed(spark, root, "unit_profiles")), ["serial_num"], ["attr"],
                          order_by=["file", "line_no"], out="profile")
    both = profiles.join(unit_snapshots(spark, root), "serial_num")
    names = F.array_union(F.map_keys("profile"), F.map_keys("attributes"))
    return both.select("serial_num", "status", "profile", "attributes", F.explode(names).alias("name")).select(
        "serial_num", "status", "name", F.try_element_at("profile", F.col("name")).alias("profile_value"),
        F.try_element_at("attributes", F.col("name")).alias("snapshot_value"))


PROFILE_VS_SNAPSHOT_SQL = f"""
WITH {ATTRS_CTE}, {EVENTS_CTE}, {SNAPSHOT_ENTRIES_CTE},
lines AS (
  SELECT file, line_no, split_part(line, ',', 1) AS serial_num,
         string_split(regexp_extract(line, '(?s)^[^,]*,[^,]*,(.*)$', 1), ':') AS items
  FROM unit_profiles),
items AS (SELECT file, line_no, serial_num, unnest(items) AS e FROM lines WHERE items <> ['']),
profile AS (
  SELECT serial_num, split_part(e, '#', 1) AS name,
         arg_max_null(CASE WHEN contains(e, '#') THEN substr(e, strpos(e, '#') + 1) END,
                      struct_pack(f := file, l := line_no)) AS value
  FROM items GROUP BY ALL),
names AS (SELECT serial_num, name FROM profile UNION SELECT serial_num, name FROM entries)
SELECT serial_num, s.status, name, p.value AS profile_value, x.value AS snapshot_value
FROM names JOIN snap_events s USING (serial_num)
LEFT JOIN profile p USING (serial_num, name) LEFT JOIN entries x USING (serial_num, name)
WHERE serial_num IN (SELECT serial_num FROM lines)"""


def measurements_separating_failures(spark: SparkSession, root: str) -> DataFrame:
    """How well each numeric attribute, as it was at certification, tells failed units from passed ones."""
    events = snapshots.check_unique_events(load_events(spark, root))
    held = snapshots.attributes_as_of_one(events, load_attributes(spark, root), as_of="value")
    status = F.upper(F.trim("status"))
    judged = held.where((status.startswith("F") | (status == "P")) & F.col("value").rlike(NUMBER))
    rows = judged.select("name", (F.col("value").cast("double") + 0.0).alias("number"), status.startswith("F").alias("is_failed"))
    return class_separation(rows, "name", "number", "is_failed").withColumnsRenamed(
        {"positives": "failed", "negatives": "passed"})


MEASUREMENTS_SEPARATING_FAILURES_SQL = f"""
WITH {ATTRS_CTE}, {EVENTS_CTE}, {SNAPSHOT_ENTRIES_CTE},
rows AS (
  SELECT name, CAST(value AS DOUBLE) AS number, upper(trim(status)) LIKE 'F%' AS is_failed
  FROM entries
  WHERE (upper(trim(status)) LIKE 'F%' OR upper(trim(status)) = 'P')
    AND regexp_full_match(value, '[+-]?[0-9]+(\\.[0-9]+)?')),
f AS (SELECT name, number FROM rows WHERE is_failed),
p AS (SELECT name, number FROM rows WHERE NOT is_failed)
SELECT name, count(*) FILTER (WHERE is_failed) AS failed, count(*) FILTER (WHERE NOT is_failed) AS passed,
  (SELECT avg(CASE WHEN f.number > p.number THEN 1.0 WHEN f.number = p.number THEN 0.5 ELSE 0.0 END)
   FROM f JOIN p ON f.name = p.name WHERE f.name = rows.name) AS separation
FROM rows GROUP BY name"""


def failure_combinations(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of attribute values at certification that go with failure more than either value alone.

    A pair counts if at least one in a hundred failed units hold it.  Then
    each of its values is as common, so rarer values are left out before any
    pair is formed, and a unit never forms more pairs than common values allow.
    """
    status = F.upper(F.trim("status"))
    judged = unit_snapshots(spark, root).where(status.startswith("F") | (status == "P"))
    path = new_folder(spark, "judged-snapshots")
    judged.select("serial_num", status.startswith("F").alias("is_failed"), "attributes").write.parquet(path)
    units = spark.read.parquet(path)
    least = units.where("is_failed").count() / 100
    counts = [F.count_if("is_failed").alias("failed"), F.count_if(~F.col("is_failed")).alias("passed")]
    share = F.col("failed") / (F.col("failed") + F.col("passed"))
    held = units.select("serial_num", "is_failed", F.explode("attributes").alias("name", "value"))
    common = (held.groupBy("name", "value").agg(*counts).where((F.col("failed") > 0) & (F.col("failed") >= least))
              .select("name", "value", share.alias("share")))
    sets = (held.join(common, ["name", "value"]).groupBy("serial_num", "is_failed")
            .agg(F.array_sort(F.collect_list(F.struct("name", "value", "share"))).alias("items")))
    firsts = sets.select("is_failed", "items", F.posexplode("items").alias("place", "a"))
    pairs = firsts.select("is_failed", "a", F.explode(F.slice("items", F.col("place") + 2, F.size("items"))).alias("b"))
    return (pairs.groupBy("a", "b").agg(*counts).where(F.col("failed") >= least).withColumn("failed_share", share)
            .where("failed_share > a.share AND failed_share > b.share")
            .select(F.col("a.name").alias("name_a"), F.col("a.value").alias("value_a"), F.col("b.name").alias("name_b"),
                    F.col("b.value").alias("value_b"), "failed", "passed", "failed_share"))


FAILURE_COMBINATIONS_SQL = f"""
WITH {ATTRS_CTE}, {EVENTS_CTE}, {SNAPSHOT_ENTRIES_CTE},
judged AS (SELECT serial_num, upper(trim(status)) LIKE 'F%' AS bad FROM snap_events
           WHERE upper(trim(status)) LIKE 'F%' OR upper(trim(status)) = 'P'),
e AS (SELECT serial_num, bad, name, value FROM entries JOIN judged USING (serial_num)),
one AS (SELECT name, value, avg(CAST(bad AS INTEGER)) AS share FROM e GROUP BY ALL),
two AS (
  SELECT a.name AS name_a, a.value AS value_a, b.name AS name_b, b.value AS value_b,
         count(*) FILTER (WHERE a.bad) AS failed, count(*) FILTER (WHERE NOT a.bad) AS passed
  FROM e a JOIN e b ON a.serial_num = b.serial_num AND a.name < b.name GROUP BY ALL)
SELECT two.*, failed / (failed + passed) AS failed_share
FROM two JOIN one a ON a.name = name_a AND a.value = value_a JOIN one b ON b.name = name_b AND b.value = value_b
WHERE 100 * failed >= (SELECT count(*) FROM judged WHERE bad)
  AND failed / (failed + passed) > a.share AND failed / (failed + passed) > b.share"""


def tester_comparison(spark: SparkSession, root: str) -> DataFrame:
    """What each test station measures beside what all others do, attribute by attribute.

    A measurement belongs to the station that its unit was last logged at, by
    test step.  Only one row per station and attribute takes part in the comparison.
    """
    lines = load_attributes(spark, root).select("serial_num", "seq", "name", "value")
    stations = lines.where("name = 'TESTER_ID'")
    measured = lines.where((F.col("name") != "TESTER_ID") & F.col("value").rlike(NUMBER)).distinct()
    probes = measured.select("serial_num", "seq", F.col("name").alias("measure"), F.col("value").alias("text"))
    known = attributes_with_station(probes, stations)
    number = F.col("text").cast("double")
    per_station = known.groupBy("tester", F.col("measure").alias("name")).agg(
        F.count("*").alias("measurements"), F.avg(number).alias("mean"), F.sum(number).alias("total"), F.var_pop(number).alias("spread"),
        F.min(number).alias("low"), F.max(number).alias("high"))
    # Others are summed from both sides, as taking one station off the total would cost digits.
    every = Window.partitionBy("name")
    before = every.orderBy("tester").rowsBetween(Window.unboundedPreceding, -1)
    after = every.orderBy(F.desc("tester")).rowsBetween(Window.unboundedPreceding, -1)
    others = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0)) + F.coalesce(F.sum(c).over(after), F.lit(0))
    rows = per_station.withColumns({
        "others": others("measurements"), "others_total": others("total"), "n": F.sum("measurements").over(every),
        "centre": F.sum("total").over(every) / F.sum("measurements").over(every),
        "equal": F.min("low").over(every) == F.max("high").over(every)})
    apart = F.col("measurements") * (F.col("spread") + F.pow(F.col("mean") - F.col("centre"), F.lit(2)))
    return rows.select(
        "tester", "name", "measurements", "mean", F.when(F.col("others") > 0, F.col("others_total") / F.col("others")).alias("others_mean"),
        F.when(F.col("equal"), 0.0).otherwise(F.sqrt(F.sum(apart).over(every) / F.col("n"))).alias("stddev"))


def attributes_with_station(probes: DataFrame, stations: DataFrame) -> DataFrame:
    """``probes`` with the ``tester`` that their unit was at by then; those before any are left out."""
    return snapshots.attributes_as_of(probes, stations, as_of="tester").drop("name").where("tester IS NOT NULL")


TESTER_COMPARISON_SQL = f"""
WITH {ATTRS_CTE},
lines AS (SELECT DISTINCT serial_num, seq, name, value FROM attrs),
stations AS (SELECT serial_num, seq, max(value) AS tester FROM lines WHERE name = 'TESTER_ID' GROUP BY ALL),
m AS (
  SELECT tester, name, CAST(value AS DOUBLE) AS x
  FROM (SELECT * FROM lines WHERE name <> 'TESTER_ID' AND regexp_full_match(value, '[+-]?[0-9]+(\\.[0-9]+)?')) l
  ASOF JOIN stations s ON l.serial_num = s.serial_num AND l.seq >= s.seq),
t AS (SELECT tester, name, count(*) AS measurements, avg(x) AS mean FROM m GROUP BY ALL),
s AS (SELECT name, stddev_pop(x) AS stddev FROM m GROUP BY name)
SELECT t.*, (SELECT avg(x) FROM m WHERE m.name = t.name AND m.tester <> t.tester) AS others_mean, stddev
FROM t JOIN s USING (name)"""
