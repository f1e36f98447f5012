"""User segments: exact activity columns, and a grouping nearly as tight as the best that many restarts find."""

import duckdb
import numpy as np

from facetrail.plans.visitors import user_segments
from tests.helpers import data_dir

ACTIVITY_SQL = """
SELECT user_id, max(l), count(*), sum(s) FROM (
  SELECT user_id, session_id, max(time) AS l, max(time) - min(time) AS s FROM page_views GROUP BY ALL) GROUP BY user_id"""


def scaled(rows):
    points = np.array([[last, np.log(n), np.log1p(spent)] for _, last, n, spent, *_ in rows], float)
    return (points - points.mean(0)) / np.where(points.std(0) > 0, points.std(0), 1)


def spread(points, segments):
    return sum(((points[segments == s] - points[segments == s].mean(0)) ** 2).sum() for s in np.unique(segments))


def lloyd(points, rng, groups=6):
    centres = points[rng.choice(len(points), groups, replace=False)]
    for _ in range(60):
        near = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
        centres = np.array([points[near == g].mean(0) if (near == g).any() else centres[g] for g in range(groups)])
    return spread(points, near)


def test_segments_are_tight_and_activity_is_exact(spark):
    folder = data_dir("sf0.1")
    rows = [tuple(r) for r in user_segments(spark, folder).collect()]
    con = duckdb.connect()
    con.execute(f"CREATE VIEW page_views AS SELECT * FROM read_parquet('{folder}/page_views.parquet')")
    assert sorted(r[:4] for r in rows) == sorted((u, l, n, int(s)) for u, l, n, s in con.execute(ACTIVITY_SQL).fetchall())
    points, segments = scaled(rows), np.array([r[4] for r in rows])
    assert set(segments) == set(range(1, 7))
    rng = np.random.default_rng(3)
    assert spread(points, segments) <= 1.05 * min(lloyd(points, rng) for _ in range(30))


def views(spark, folder, rows):
    spark.createDataFrame(rows, "user_id string, session_id string, page string, time long").write.parquet(f"{folder}/page_views.parquet")
    return sorted(tuple(r) for r in user_segments(spark, str(folder)).collect())


def test_equal_users_share_a_segment_and_repeats_do_not_count(spark, tmp_path):
    rows = [(u, s, "home", t) for u in "abc" for s, t in (("1", 5), ("1", 9), ("2", 9))]
    got = views(spark, tmp_path, rows + rows[:4])
    assert [r[:4] for r in got] == [(u, 9, 2, 4) for u in "abc"] and len({r[4] for r in got}) == 1


def test_no_users(spark, tmp_path):
    assert views(spark, tmp_path, []) == []
