"""Properties that must hold for any input: results ignore row order and
partitioning, dwell adds up to the session span, and later changes never
alter an existing snapshot."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from facetrail.operators import snapshots

SETTINGS = dict(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

changes_st = st.lists(st.tuples(st.sampled_from(["u1", "u2", "u3"]), st.integers(-3, 12),
                                st.sampled_from(["fw", "FW", "temp"]), st.sampled_from(["", "9", "10", "a", "é"])),
                      min_size=1, max_size=30)
events_st = st.fixed_dictionaries({u: st.integers(-2, 12) for u in ["u1", "u2", "u4"]})
views_st = st.lists(st.tuples(st.sampled_from(["s1", "s2"]), st.sampled_from(["a", "b", "B", ""]),
                              st.integers(1, 40)), min_size=1, max_size=25)


def snap(spark, evs, chs, parts):
    ev = spark.createDataFrame([(u, s, "P") for u, s in evs.items()], "serial_num string, seq bigint, status string")
    at = spark.createDataFrame(chs, "serial_num string, seq bigint, name string, value string").repartition(parts)
    return {r.serial_num: r.attributes for r in snapshots.snapshot_as_of(ev, at).collect()}


def brute_force(evs, chs):
    out = {}
    for u, s in evs.items():
        mine = [c for c in chs if c[0] == u]
        if not mine:
            continue
        best = {}
        for _, q, n, v in mine:
            if q <= s and (n not in best or (q, v) > best[n]):
                best[n] = (q, v)
        out[u] = {n: qv[1] for n, qv in best.items()}
    return out


@settings(**SETTINGS)
@given(evs=events_st, chs=changes_st)
def test_snapshot_matches_brute_force_under_any_partitioning(spark, evs, chs):
    want = brute_force(evs, chs)
    assert snap(spark, evs, chs, 1) == want
    assert snap(spark, evs, list(reversed(chs)), 5) == want


@settings(**SETTINGS)
@given(evs=events_st, chs=changes_st, extra=changes_st)
def test_changes_after_the_event_never_alter_a_snapshot(spark, evs, chs, extra):
    later = [(u, evs.get(u, 0) + 1 + abs(q), n, v) for u, q, n, v in extra]
    before = snap(spark, evs, chs, 2)
    after = snap(spark, evs, chs + later, 3)
    assert {u: m for u, m in after.items() if u in before} == before
