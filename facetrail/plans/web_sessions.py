"""Web-session analytics over page views and session key/value rows.

A session is a (user_id, session_id) pair.  Its views are ordered by time,
then page; the gap to the next view is time spent on the earlier view's
page.  These jobs rank pages by that dwell, summarise sessions and pivot
the key/value rows recorded during them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetrail.operators import sessions
from facetrail.operators.reshape import pivot_to_map
from facetrail.operators.sketches import approx_quantiles_per_group, frequent_items
from facetrail.sources.catalog import register_view
from facetrail.sources.text import read_delimited, write_delimited
from facetrail.workspace import new_folder

VISITS_SCHEMA = "user_id string, session_id string, page string, time bigint"
PAGE_RANK_SCHEMA = "user_id string, session_id string, rank int, len bigint, page string"


def load_views(spark: SparkSession, root: str) -> DataFrame:
    """The typed page-view table."""
    return spark.read.parquet(f"{root.rstrip('/')}/page_views.parquet").select("user_id", "session_id", "page", "time")


def load_session_props(spark: SparkSession, root: str) -> DataFrame:
    """Key/value rows recorded during sessions."""
    return spark.read.parquet(f"{root.rstrip('/')}/session_props.parquet")


# DuckDB: per session and page, total dwell and how many views had a next view.
DWELL_CTE = """
v AS (SELECT user_id, session_id, page, time,
             lead(time) OVER (PARTITION BY user_id, session_id ORDER BY time, page) AS next_time
      FROM page_views),
d AS (SELECT user_id, session_id, page, coalesce(sum(next_time - time), 0) AS len, count(next_time) AS with_next
      FROM v GROUP BY ALL)"""


def page_dwell(spark: SparkSession, root: str) -> DataFrame:
    """Total time on each page within each session (pages seen last get 0)."""
    return sessions.page_dwell(load_views(spark, root))


PAGE_DWELL_SQL = f"WITH {DWELL_CTE} SELECT user_id, session_id, page, len FROM d"


def view_durations(spark: SparkSession, root: str) -> DataFrame:
    """Each view with the next view's time in its session and the gap to it."""
    return sessions.view_durations(load_views(spark, root))


VIEW_DURATIONS_SQL = f"WITH {DWELL_CTE} SELECT user_id, session_id, page, time, next_time, next_time - time AS duration FROM v"


def write_page_ranks(views: DataFrame, dst: str) -> None:
    """Pages ranked 1..n per session by dwell, as comma text at ``dst``."""
    ranked = sessions.rank_pages_ordinal(views)
    write_delimited(ranked.select("user_id", "session_id", "rank", "len", "page"), dst)


def page_rank_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Pages ranked 1..n per session by dwell, written as comma text and read back."""
    dst = new_folder(spark, "page-ranks")
    write_page_ranks(load_views(spark, root), dst)
    return read_delimited(spark, dst, PAGE_RANK_SCHEMA)


PAGE_RANK_ORDINAL_SQL = f"""
WITH {DWELL_CTE}
SELECT user_id, session_id,
  CAST(row_number() OVER (PARTITION BY user_id, session_id ORDER BY len DESC, page) AS INTEGER) AS rank, len, page
FROM d WHERE with_next > 0"""


def per_session_udf_rank(spark: SparkSession, root: str) -> DataFrame:
    """The ordinal ranking computed by a pandas function called once per whole session."""
    return sessions.apply_per_session(load_views(spark, root), sessions.rank_session_pages,
                                      "rank int, len bigint, page string")


def session_rankings_nested(spark: SparkSession, root: str) -> DataFrame:
    """One row per session with its ranked pages as an array (empty for one-view sessions)."""
    return sessions.session_rankings(load_views(spark, root))


SESSION_RANKINGS_NESTED_SQL = f"""
WITH {DWELL_CTE},
r AS (SELECT user_id, session_id, page, len,
             row_number() OVER (PARTITION BY user_id, session_id ORDER BY len DESC, page) AS rank
      FROM d WHERE with_next > 0),
s AS (SELECT DISTINCT user_id, session_id FROM page_views)
SELECT s.user_id, s.session_id,
  coalesce((SELECT list(struct_pack(rank := CAST(r.rank AS INTEGER), len := r.len, page := r.page) ORDER BY r.rank)
            FROM r WHERE r.user_id = s.user_id AND r.session_id = s.session_id), []) AS ranks
FROM s"""


def top_page_per_session(spark: SparkSession, root: str) -> DataFrame:
    """The page that held each visitor longest in each session of two or more views."""
    return sessions.top_page(load_views(spark, root))


TOP_PAGE_SQL = f"""
WITH {DWELL_CTE}
SELECT user_id, session_id, arg_min(page, struct_pack(l := -len, p := page)) AS page, max(len) AS len
FROM d WHERE with_next > 0 GROUP BY user_id, session_id"""


def dwell_by_page(spark: SparkSession, root: str) -> DataFrame:
    """Total dwell and number of sessions per page across all sessions."""
    return sessions.dwell_by_page(load_views(spark, root))


DWELL_BY_PAGE_SQL = f"WITH {DWELL_CTE} SELECT page, sum(len) AS total_len, count(*) AS sessions FROM d GROUP BY page"


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Views, distinct pages, first and last time and span of every session."""
    return sessions.session_summary(load_views(spark, root))


SESSION_SUMMARY_SQL = """
SELECT user_id, session_id, count(*) AS views, count(DISTINCT page) AS pages, min(time) AS first_time,
  max(time) AS last_time, max(time) - min(time) AS span
FROM page_views GROUP BY user_id, session_id"""


def ordered_sessions(spark: SparkSession, root: str) -> DataFrame:
    """One row per session with its (time, page) views, newest first."""
    return sessions.ordered_sessions(load_views(spark, root))


ORDERED_SESSIONS_SQL = """
SELECT user_id, session_id, list(struct_pack(time := time, page := page) ORDER BY time DESC, page DESC) AS views
FROM page_views GROUP BY user_id, session_id"""


# Shared-rank page ranking in SQL over the registered visits table.
SQL_PAGE_RANK = """
SELECT user_id, session_id, page, len,
       CAST(rank() OVER (PARTITION BY user_id, session_id ORDER BY len DESC) AS INT) AS rank
FROM (
  SELECT user_id, session_id, page, coalesce(sum(next_time - time), 0) AS len
  FROM (
    SELECT user_id, session_id, page, time,
           lead(time) OVER (PARTITION BY user_id, session_id ORDER BY time, page) AS next_time
    FROM {table}) t
  GROUP BY user_id, session_id, page) s"""


def sql_page_rank(spark: SparkSession, root: str, table: str = "visits") -> DataFrame:
    """Register the page views as a SQL table and rank pages with shared ranks in SQL."""
    register_view(load_views(spark, root), table)
    return spark.sql(SQL_PAGE_RANK.format(table=table))


SQL_PAGE_RANK_SQL = SQL_PAGE_RANK.format(table="page_views").replace("AS INT)", "AS INTEGER)")


def visits_text_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write page views as headerless comma text and read them back with the visits schema."""
    dst = new_folder(spark, "visits")
    write_delimited(load_views(spark, root), dst)
    return read_delimited(spark, dst, VISITS_SCHEMA)


VISITS_SQL = "SELECT user_id, session_id, page, time FROM page_views"


def session_props_pivot_job(spark: SparkSession, root: str) -> DataFrame:
    """Each session's key/value rows pivoted to one map of the latest value per key."""
    return pivot_to_map(load_session_props(spark, root), ["user_id", "session_id"], "key", "value",
                        order_by=["logged_at"], map_col="attrs")


SESSION_PROPS_PIVOT_SQL = """
WITH w AS (SELECT user_id, session_id, key,
                  arg_max_null(value, struct_pack(t := logged_at, n := value IS NOT NULL, v := value)) AS value
           FROM session_props GROUP BY ALL)
SELECT user_id, session_id, map_from_entries(list(struct_pack(key := key, value := value) ORDER BY key)) AS attrs
FROM w GROUP BY user_id, session_id"""


def approx_dwell_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of per-session dwell for each page."""
    dw = sessions.page_dwell(load_views(spark, root))
    return approx_quantiles_per_group(dw, "page", "len", [0.5, 0.9], ["p50", "p90"], accuracy=10000)


def approx_frequent_pages(spark: SparkSession, root: str) -> DataFrame:
    """Most viewed pages with estimated view counts, from mergeable summaries.

    With 4,000 counters an estimate is at most 1/4001 of all views low;
    pages whose estimate reaches 0.1% of all views are reported.
    """
    return frequent_items(load_views(spark, root), "page", "views", min_share=0.001, counters=4000)


def session_entry_exit_pages(spark: SparkSession, root: str) -> DataFrame:
    """How many sessions enter on each page and leave on each page.

    A session's entry is its first view and its exit its last, in (time,
    page) order; both are mergeable min/max aggregates, so no session is
    ever sorted or collected.
    """
    views = load_views(spark, root)
    per_session = views.groupBy("user_id", "session_id").agg(
        F.min(F.struct("time", "page")).alias("_first"), F.max(F.struct("time", "page")).alias("_last"))
    return per_session.groupBy(F.col("_first.page").alias("entry_page"), F.col("_last.page").alias("exit_page")).agg(
        F.count(F.lit(1)).alias("sessions"))


SESSION_ENTRY_EXIT_SQL = """
WITH s AS (SELECT user_id, session_id, arg_min(page, struct_pack(t := time, p := page)) AS entry_page,
                  arg_max(page, struct_pack(t := time, p := page)) AS exit_page
           FROM page_views GROUP BY user_id, session_id)
SELECT entry_page, exit_page, count(*) AS sessions FROM s GROUP BY ALL"""


def sessionize_by_inactivity(spark: SparkSession, root: str) -> DataFrame:
    """Page views with sessions cut at 30 minutes of inactivity instead of the recorded ones."""
    views = load_views(spark, root).select("user_id", "page", "time")
    return sessions.sessions_by_inactivity(views).select("user_id", "session_no", "page", "time")


SESSIONIZE_BY_INACTIVITY_SQL = """
WITH v AS (SELECT *, time - lag(time) OVER (PARTITION BY user_id ORDER BY time) AS gap FROM page_views)
SELECT user_id, CAST(1 + count(*) FILTER (WHERE gap > 1800) OVER (PARTITION BY user_id ORDER BY time) AS BIGINT) AS session_no,
       page, time
FROM v"""


def campaign_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign, how many of its sessions get from search to a product, to checkout and to payment."""
    views, keys = load_views(spark, root), ["user_id", "session_id"]
    name = F.substring_index("page", "?", 1)
    step = F.when(name == "search", 1).when(name.startswith("product-"), 2).when(name == "checkout", 3).when(name == "payment", 4)
    campaigns = load_session_props(spark, root).where("key = 'campaign'").groupBy(*keys).agg(
        F.max(F.struct("logged_at", "value"))["value"].alias("campaign"))
    found = views.select(*keys).distinct().join(sessions.steps_reached(views, step, 4), keys, "left").join(campaigns, keys, "left")
    counts = found.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("sessions"), *[F.count_if(F.col("reached") >= k).alias(f"_{k}") for k in range(1, 5)])
    steps = F.array(*[F.struct(F.lit(k).alias("step"), "sessions", F.col(f"_{k}").alias("reached")) for k in range(1, 5)])
    return counts.select("campaign", F.inline(steps))


CAMPAIGN_FUNNEL_SQL = """
WITH v AS (SELECT user_id, session_id, time, split_part(page, '?', 1) AS name FROM page_views),
s AS (SELECT DISTINCT user_id, session_id FROM v),
c AS (SELECT user_id, session_id,
             arg_max_null(value, struct_pack(t := logged_at, n := value IS NOT NULL, v := value)) AS campaign
      FROM session_props WHERE key = 'campaign' GROUP BY ALL),
t1 AS (SELECT user_id, session_id, min(time) AS t FROM v WHERE name = 'search' GROUP BY ALL),
t2 AS (SELECT user_id, session_id, min(time) AS t FROM v JOIN t1 USING (user_id, session_id)
       WHERE starts_with(name, 'product-') AND time >= t GROUP BY ALL),
t3 AS (SELECT user_id, session_id, min(time) AS t FROM v JOIN t2 USING (user_id, session_id)
       WHERE name = 'checkout' AND time >= t GROUP BY ALL),
t4 AS (SELECT user_id, session_id, min(time) AS t FROM v JOIN t3 USING (user_id, session_id)
       WHERE name = 'payment' AND time >= t GROUP BY ALL),
r AS (SELECT 1 AS step, * FROM t1 UNION ALL SELECT 2, * FROM t2 UNION ALL SELECT 3, * FROM t3 UNION ALL SELECT 4, * FROM t4)
SELECT campaign, CAST(k.step AS INTEGER) AS step, count(*) AS sessions, count(r.t) AS reached
FROM s LEFT JOIN c USING (user_id, session_id) CROSS JOIN (SELECT unnest([1, 2, 3, 4]) AS step) k
LEFT JOIN r ON r.user_id = s.user_id AND r.session_id = s.session_id AND r.step = k.step
GROUP BY campaign, k.step"""


def session_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """How unusual each session's path through the pages is among all sessions' paths."""
    return sessions.path_surprise(load_views(spark, root))


SESSION_ANOMALY_SCORES_SQL = """
WITH v AS (SELECT user_id, session_id, page AS a,
                  lead(page) OVER (PARTITION BY user_id, session_id ORDER BY time, page) AS b FROM page_views),
m AS (SELECT * FROM v WHERE b IS NOT NULL),
p AS (SELECT *, count(*) OVER (PARTITION BY a, b) AS pair, count(*) OVER (PARTITION BY a) AS total FROM m)
SELECT user_id, session_id, count(*) AS moves, avg(ln(total / pair)) AS score FROM p GROUP BY user_id, session_id"""


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One row per user: activity over all sessions, the page that held them longest, and their latest properties."""
    views = load_views(spark, root)
    activity = sessions.session_summary(views).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("views").alias("views"),
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"))
    per_page = sessions.page_dwell(views).groupBy("user_id", "page").agg(F.sum("len").alias("len"))
    longest = per_page.groupBy("user_id").agg(F.min(F.struct(-F.col("len"), "page"))["page"].alias("top_page"))
    attrs = pivot_to_map(load_session_props(spark, root), ["user_id"], "key", "value", order_by=["logged_at"])
    none = F.lit(0).cast("bigint")
    return activity.join(longest, "user_id").join(attrs, "user_id", "full").select(
        "user_id", F.coalesce("sessions", none).alias("sessions"), F.coalesce("views", none).alias("views"),
        "first_time", "last_time", "top_page",
        F.coalesce("attrs", F.create_map().cast("map<string,string>")).alias("attrs"))


USER_PROFILES_SQL = f"""
WITH {DWELL_CTE},
pages AS (SELECT user_id, page, sum(len) AS len FROM d GROUP BY ALL),
tops AS (SELECT user_id, arg_min(page, struct_pack(l := -len, p := page)) AS top_page FROM pages GROUP BY user_id),
activity AS (SELECT user_id, count(DISTINCT session_id) AS sessions, count(*) AS views, min(time) AS first_time,
                    max(time) AS last_time FROM page_views GROUP BY user_id),
w AS (SELECT user_id, key, arg_max_null(value, struct_pack(t := logged_at, n := value IS NOT NULL, v := value)) AS value
      FROM session_props GROUP BY ALL),
maps AS (SELECT user_id, map_from_entries(list(struct_pack(key := key, value := value) ORDER BY key)) AS attrs
         FROM w GROUP BY user_id)
SELECT user_id, coalesce(sessions, 0) AS sessions, coalesce(views, 0) AS views, first_time, last_time, top_page,
       coalesce(attrs, MAP()) AS attrs
FROM (activity JOIN tops USING (user_id)) FULL JOIN maps USING (user_id)"""
