import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from facetrail.llm.fill_middle import SPAN, ArrayContainer, BitmapContainer, BoundarySet, RunContainer, restored, transform
from tests.llm.corpora import frame, rows


def expected(doc_id, text):
    """(n, form, prefix, middle, suffix) by the rules as they read."""
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    plain = not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90
    form = "plain" if plain else "spm" if h[3] % 100 < 20 else "psm"
    return len(tokens), form, "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])


def test_every_container_selects_every_member():
    rng = np.random.default_rng(0)
    sparse, dense = rng.random(SPAN) < 0.01, rng.random(SPAN) < 0.5
    runs = np.zeros(SPAN, bool)
    runs[100:30_000], runs[40_000:65_536] = True, True
    for held in (sparse, dense, runs):
        members = np.flatnonzero(held)
        for kind in (ArrayContainer, BitmapContainer, RunContainer):
            made = kind(held)
            assert [made.select(k) for k in range(0, len(members), 97)] == members[::97].tolist()


def test_a_set_over_many_containers():
    rng = random.Random(1)
    draw = lambda n, *parts: "".join(rng.choice(parts) for _ in range(n))
    text = draw(60_000, "word ", "x", "é", "...", "\n", "𝔘") + ("word" * 200 + "é") * 300 + "-" * 140_000
    ends = np.cumsum([0, *map(len, re.findall(r"[A-Za-z]+|[^A-Za-z]", text))])
    held = BoundarySet(text)
    assert len({type(c) for c in held.containers}) == 3 and len(held) == len(ends)
    assert [held.select(k) for k in range(0, len(ends), 501)] == ends[::501].tolist()


def test_examples_against_the_rules_and_back(spark):
    texts = ["marks <P> in the text", "almost <P a mark> S>", "<", "<S", "日本語 and English <M", "a\r\n\tb", "one " * 300_000]
    data = rows() + [(1000 + i, t, None, None, 1, None, None) for i, t in enumerate(texts * 4)]
    made = transform(frame(spark, data)).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert len(made) == len(data)
    want = set()
    for r in data:
        n, form, prefix, middle, suffix = expected(r[0], r[1])
        output = {"plain": r[1] or "", "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        cut = (None, None) if form == "plain" else (len(prefix), len(middle))
        want.add((r[0], n, form, *cut, output, r[1] or ""))
    assert {tuple(r) for r in made} == want and {r.form for r in made} == {"plain", "psm", "spm"}


def test_an_output_is_split_once(spark):
    made = transform(frame(spark, rows())).select(restored(F.col("output"), F.col("form")).alias("back"))
    assert made._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_empty_table(spark):
    assert transform(frame(spark, [])).collect() == []
