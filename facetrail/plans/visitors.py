"""What brings users to the site, what they look at together, and whether they come back."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facetrail.operators.snapshots import attributes_as_of
from facetrail.plans.web_sessions import load_session_props, load_views
from facetrail.workspace import new_folder

DAY = 86_400


def weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    """Users grouped by the week of their first visit, and how many of them are active in each week since.

    Weeks start on Monday, 00:00 UTC.  Only distinct (user, week) pairs are
    compared, so neither long sessions nor busy users weigh on a task.
    """
    # The epoch fell on a Thursday; week 0 is the one it lies in.
    week = F.floor((F.col("time") + 3 * DAY) / (7 * DAY)).cast("int")
    weeks = load_views(spark, root).select("user_id", week.alias("at")).distinct()
    counts = (weeks.withColumn("first", F.min("at").over(Window.partitionBy("user_id")))
              .groupBy("first", "at").agg(F.count("*").alias("active")))
    # From here on there is one row per pair of weeks.
    last = F.max("at").over(Window.partitionBy(F.lit(0)))
    cohorts = counts.withColumn("last", last).where("at = first").select(
        "first", F.col("active").alias("users"), F.explode(F.sequence("first", "last")).alias("at"))
    return cohorts.join(counts, ["first", "at"], "left").select(
        F.date_add(F.lit("1969-12-29").cast("date"), F.col("first") * 7).alias("cohort"), (F.col("at") - F.col("first")).alias("week"),
        "users", F.coalesce("active", F.lit(0).cast("long")).alias("active"))


WEEKLY_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT user_id, CAST(floor((time + 259200) / 604800) AS INTEGER) AS wk FROM page_views),
c AS (SELECT user_id, min(wk) AS first FROM w GROUP BY user_id),
cohorts AS (SELECT first, count(*) AS users FROM c GROUP BY first),
grid AS (SELECT first, users, unnest(generate_series(first, (SELECT max(wk) FROM w))) AS wk FROM cohorts),
active AS (SELECT first, wk, count(*) AS active FROM w JOIN c USING (user_id) GROUP BY ALL)
SELECT DATE '1969-12-29' + CAST(first * 7 AS INTEGER) AS cohort, CAST(wk - first AS INTEGER) AS week, users, coalesce(active, 0) AS active
FROM grid LEFT JOIN active USING (first, wk)"""


def campaign_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Payments credited to the campaigns that their users met before, by first, last and equally shared touch.

    A payment is never paired with its user's touches.  Every touch knows how
    many campaigns the user had met by then, so the last one before a payment
    tells who shares it: that many campaigns, in the order they were first met.
    """
    views = load_views(spark, root)
    payments = views.where(F.substring_index("page", "?", 1) == "payment").distinct()
    touches = (load_session_props(spark, root).where("key = 'campaign' AND value IS NOT NULL")
               .select("user_id", F.col("logged_at").alias("time"), F.col("value").alias("campaign")).distinct())
    met = (touches.groupBy("user_id", "campaign").agg(F.min("time").alias("time"))
           .withColumn("place", F.row_number().over(Window.partitionBy("user_id").orderBy("time", "campaign"))))
    steps = (touches.join(met.select("user_id", "time", "campaign", "place"), ["user_id", "time", "campaign"], "left")
             .groupBy("user_id", "time").agg(F.max("campaign").alias("campaign"), F.max("place").alias("place"))
             .withColumn("met", F.max("place").over(Window.partitionBy("user_id").orderBy("time"))))
    earliest = steps.groupBy("user_id").agg(F.min(F.struct("time", "campaign"))["campaign"].alias("first_campaign"))
    history = steps.select("user_id", "time", F.lit("touch").alias("name"), F.struct("campaign", "met").alias("value"))
    touched = (attributes_as_of(payments, history, "user_id", "time", as_of="last").where("last IS NOT NULL")
               .groupBy("user_id", "last").agg(F.count("*").alias("n")).join(earliest, "user_id"))
    shares = touched.groupBy("user_id", F.col("last.met").alias("place")).agg(F.sum("n").alias("n"))
    later = Window.partitionBy("user_id").orderBy(F.desc("place"))
    shared = met.join(shares, ["user_id", "place"], "left").withColumn("credit", F.sum(F.coalesce(F.col("n") / F.col("place"), F.lit(0.0))).over(later))
    none, count = F.lit(0).cast("long"), F.col("n")
    row = lambda rows, campaign, first, last, share: rows.select(
        campaign.cast("string").alias("campaign"), first.alias("first_touch"), last.alias("last_touch"), share.cast("double").alias("shared_touch"))
    nobody, one = F.lit(None), F.lit(1).cast("long")
    parts = [row(spark.range(1), nobody, none, none, none), row(payments, nobody, one, one, one), row(touched, nobody, -count, -count, -count),
             row(touched, F.col("first_campaign"), count, none, none), row(touched, F.col("last.campaign"), none, count, none),
             row(shared, F.col("campaign"), none, none, F.col("credit"))]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part)
    return together.groupBy("campaign").agg(*[F.sum(c).alias(c) for c in ("first_touch", "last_touch", "shared_touch")])


CAMPAIGN_ATTRIBUTION_SQL = """
WITH p AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT user_id, session_id, page, time FROM page_views
                                                      WHERE split_part(page, '?', 1) = 'payment')),
t AS (SELECT DISTINCT user_id, logged_at, value AS campaign FROM session_props WHERE key = 'campaign' AND value IS NOT NULL),
m AS (SELECT id, campaign, min(logged_at) AS met, max(logged_at) AS seen FROM p JOIN t ON p.user_id = t.user_id AND logged_at <= time GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY met, campaign DESC) AS f,
             row_number() OVER (PARTITION BY id ORDER BY seen DESC, campaign DESC) AS l, count(*) OVER (PARTITION BY id) AS n FROM m),
credits AS (SELECT campaign, CAST(f = 1 AS BIGINT) AS a, CAST(l = 1 AS BIGINT) AS b, 1.0 / n AS c FROM r
            UNION ALL SELECT DISTINCT campaign, 0, 0, 0 FROM t UNION ALL SELECT NULL, 0, 0, 0
            UNION ALL SELECT NULL, 1, 1, 1 FROM p WHERE id NOT IN (SELECT id FROM m))
SELECT campaign, CAST(sum(a) AS BIGINT) AS first_touch, CAST(sum(b) AS BIGINT) AS last_touch, CAST(sum(c) AS DOUBLE) AS shared_touch
FROM credits GROUP BY campaign"""


def related_pages(spark: SparkSession, root: str, most: int = 10) -> DataFrame:
    """The ``most`` pages that share sessions with each page most often, relative to how common both are.

    Each two pages of a session meet once, through a join that splits a long
    session over tasks, and are counted before they are shuffled.
    """
    seen = load_views(spark, root).select("user_id", "session_id", "page").distinct()
    holding = seen.groupBy("page").agg(F.count("*").alias("n"))
    both = (seen.withColumnRenamed("page", "a").join(seen.withColumnRenamed("page", "b"), ["user_id", "session_id"])
            .where("a < b").groupBy("a", "b").agg(F.count("*").alias("sessions")))
    sized = (both.join(holding.select(F.col("page").alias("a"), F.col("n").alias("n_a")), "a")
             .join(holding.select(F.col("page").alias("b"), F.col("n").alias("n_b")), "b")
             .withColumn("similarity", F.col("sessions") / (F.col("n_a") + F.col("n_b") - F.col("sessions"))))
    ways = F.array(F.struct(F.col("a").alias("page"), F.col("b").alias("related_page")),
                   F.struct(F.col("b").alias("page"), F.col("a").alias("related_page")))
    order = Window.partitionBy("page").orderBy(F.desc("similarity"), "related_page")
    return (sized.select(F.inline(ways), "sessions", "similarity").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= most).select("page", "related_page", "rank", "sessions", "similarity"))


RELATED_PAGES_SQL = """
WITH s AS (SELECT DISTINCT user_id, session_id, page FROM page_views),
n AS (SELECT page, count(*) AS n FROM s GROUP BY page),
b AS (SELECT x.page, y.page AS related_page, count(*) AS sessions
      FROM s x JOIN s y ON x.user_id = y.user_id AND x.session_id = y.session_id AND x.page <> y.page GROUP BY ALL),
r AS (SELECT b.*, sessions / (p.n + q.n - sessions) AS similarity
      FROM b JOIN n p ON p.page = b.page JOIN n q ON q.page = related_page)
SELECT page, related_page, CAST(row_number() OVER (PARTITION BY page ORDER BY similarity DESC, related_page) AS INTEGER) AS rank,
       sessions, similarity
FROM r QUALIFY rank <= 10"""


def closest_grouping(points: DataFrame, groups: int, starts: int) -> KMeansModel:
    """The tightest of several k-means groupings of the weighted vectors in ``features``, each from another start."""
    models = [KMeans(k=groups, maxIter=20, tol=0.001, weightCol="weight", solver="row", seed=seed).fit(points) for seed in range(1, starts + 1)]
    return min(models, key=lambda model: model.summary.trainingCost)


def user_segments(spark: SparkSession, root: str, groups: int = 6, starts: int = 5) -> DataFrame:
    """Users in segments of similar behaviour: how recently they came, how often, and how long they stayed.

    Sessions and time are compared by their logarithms, and all three
    measures weigh the same.  Which segment has which number is open.  The
    grouping is found on users counted in cells of a twentieth of a standard
    deviation, of which there are far fewer than users.
    """
    span = F.max("time") - F.min("time")
    users = (load_views(spark, root).groupBy("user_id", "session_id").agg(F.max("time").alias("last_time"), span.alias("time_spent"))
             .groupBy("user_id").agg(F.max("last_time").alias("last_time"), F.count("*").alias("sessions"), F.sum("time_spent").alias("time_spent")))
    path = new_folder(spark, "user-activity")
    users.write.parquet(path)
    users = spark.read.parquet(path)
    measures = [F.col("last_time").cast("double"), F.log("sessions"), F.log1p("time_spent")]
    moments = users.agg(*[f(m) for m in measures for f in (F.avg, F.stddev_pop, F.min, F.max)]).first()
    if moments[0] is None:
        return users.withColumn("segment", F.lit(0))
    scaled = [(m - F.lit(mean)) / F.lit(deviation) if low < high else F.lit(0.0)
              for m, (mean, deviation, low, high) in zip(measures, zip(*[iter(moments)] * 4))]
    cells = users.groupBy(F.array(*[F.round(m * 20) / 20 for m in scaled]).alias("cell")).agg(F.count("*").cast("double").alias("weight"))
    held = cells.select(array_to_vector("cell").alias("features"), "weight").persist()
    model = closest_grouping(held, groups, starts)
    held.unpersist()
    return model.transform(users.withColumn("features", array_to_vector(F.array(*scaled)))).select("user_id", "last_time", "sessions", "time_spent", (F.col("prediction") + 1).alias("segment"))
