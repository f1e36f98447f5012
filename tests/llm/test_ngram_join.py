import random
import re
from collections import Counter

import pytest

from facetrail.llm import ngram_join
from facetrail.llm.ngram_join import join_by_ngrams
from tests.llm.corpora import frame, rows


def brute_force(data, n, percent):
    """All pairs of rows, then a walk along the links."""
    sets = []
    for r in data:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or ""))
        sets.append({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} - {()})
    links = [[j for j, t in enumerate(sets) if j != i and s and t and 100 * len(s & t) >= percent * len(s | t)] for i, s in enumerate(sets)]
    out = Counter()
    for i, s in enumerate(sets):
        seen, todo = {i}, [i]
        while todo:
            for j in links[todo.pop()]:
                if j not in seen:
                    seen.add(j)
                    todo.append(j)
        ids = [data[j][0] for j in seen if data[j][0] is not None]
        out[(data[i][0], len(s), min(ids, default=None), len(links[i]))] += 1
    return out


def near_copies(seed=1, n=150):
    """Copies of few texts with one to six words changed, so that links form chains."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    bases = [[word() for _ in range(k)] for k in (60, 90, 200)]
    data = []
    for i in range(n):
        text = list(rng.choice(bases))
        for _ in range(rng.randint(0, 6)):
            text[rng.randrange(len(text))] = word()
        data.append((1000 + i, " ".join(text[:len(text) - rng.randint(0, 9)]), None, None, 1, "", 1))
    return data


@pytest.mark.parametrize("cell", [2000, 12])
def test_groups_match_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(ngram_join, "CELL_DOCS", cell)
    data = rows() + near_copies()
    for n, percent in ((4, 85),) if cell == 12 else ((4, 85), (5, 80)):
        got = Counter((r.doc_id, r.n_shingles, r.component_id, r.n_links) for r in join_by_ngrams(frame(spark, data), n, percent).collect())
        assert got == brute_force(data, n, percent)


def test_loose_links_match_brute_force(spark):
    data = near_copies(seed=4, n=80)
    got = Counter((r.doc_id, r.n_shingles, r.component_id, r.n_links) for r in join_by_ngrams(frame(spark, data), 5, 50).collect())
    assert got == brute_force(data, 5, 50)


def test_bands_find_sets_at_the_limit():
    for percent in range(1, 101):
        bands, length = ngram_join.band_layout(percent)
        assert (1 - (percent / 100) ** length) ** bands <= 1.01e-5
    assert ngram_join.band_layout(85) == ngram_join.band_layout(80) == (32, 5)


def test_smallest_sets_that_can_link(spark):
    data = [(i, " ".join("abcdefghijkl"[:k]), None, None, 1, "", 1) for i, k in enumerate((7, 8, 9, 10, 11))]
    got = Counter((r.doc_id, r.n_shingles, r.component_id, r.n_links) for r in join_by_ngrams(frame(spark, data), 4, 80).collect())
    assert got == brute_force(data, 4, 80) and max(r[3] for r in got) > 0


def test_empty_table(spark):
    assert join_by_ngrams(frame(spark, [])).collect() == []
