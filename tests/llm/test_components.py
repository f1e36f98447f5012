import random

from facetrail.llm.components import connected_components


def test_components_match_a_walk(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(160)]
    edges += [(i, i + 1) for i in range(1000, 1040)] + [(2000, 2001 + i) for i in range(200)]
    root = {n: n for e in edges for n in e if e[0] != e[1]}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if a != b and root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == root
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
