"""Small corpora made up for these tests, odd rows included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_key string, words int"


def rows(seed: int = 0, n: int = 60) -> list[tuple]:
    """Documents of few words and lines, so that windows repeat; with nulls, copies, repeated rows and clashing columns."""
    rng = random.Random(seed)
    line = lambda: rng.choice(["a b C", "d", " a", "", "b c d a", "C\t"])
    texts = ["\n".join(line() for _ in range(rng.randint(1, 12))) for _ in range(n)]
    texts += [None, "", " \n\t ", texts[0], "x" * 5000, "the same words again " * 400, "one\ntwo\nthree\nfour\n" * 30]
    made = [(i if i % 17 else None, t, None, rng.choice(["web", "books", None]), 1, "own", i) for i, t in enumerate(texts)]
    return made + [made[3], made[3], (5, "another text\nof the\nsame id", None, "web", None, None, None)]


def frame(spark, data=None):
    return spark.createDataFrame(rows() if data is None else data, SCHEMA)
