import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from facetrail.llm.alignment import align, byte_level_tokens, common, gallop, piece_tokens
from tests.llm.corpora import frame, rows

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL, PIECES = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
TEXTS = [
    "Plain words, don't they align? 1234567 antidisestablishmentarianism", " space first", "space last ", "two  spaces", "tab\t and\n newline \n",
    "日本語のテキスト and émigré ﬁne", "<|endoftext|> </s> <s> <unk> <0x41>", "a ▁ sign", "▁", " ", "  x     y", "　 wide", "𝔘nicode 🎉🎉", "\x00 \x1c z",
    "words " * 100_000, "x" * 20_000,
]


def expected(texts):
    """Every text on its own: tokens with their byte ends, groups cut where both sides end, links counted over all texts."""
    first, second = Tokenizer.from_file(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    sides = (byte_level_tokens(first.get_vocab()), piece_tokens(second))
    found = []
    for text in texts:
        ids = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        if any(b"".join(t[i] for i in x) != b" " + text.encode() for t, x in zip(sides, ids)) if text else True:
            found.append((0, 0, [], []))
            continue
        ends = [np.cumsum([len(t[i]) for i in x]).tolist() for t, x in zip(sides, ids)]
        groups, at = [], [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            until = [e.index(end, a) + 1 for e, a in zip(ends, at)]
            groups.append([x[a:u] for x, a, u in zip(ids, at, until)])
            at = until
        found.append((*map(len, ids), groups, [(a[-1], b[-1]) for a, b in groups]))
    counts = Counter(link for f in found for link in f[3])
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for n_a, n_b, groups, links in found:
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
               hashlib.sha256(written.encode()).hexdigest() if written else "")


@pytest.mark.parametrize("seed", range(5))
def test_galloping_finds_what_a_binary_search_finds(seed):
    rng = np.random.default_rng(seed)
    a, b = (np.unique(rng.integers(0, top, n)) for top, n in ((5000, 40), (3000 * seed + 1, 900)))
    assert gallop(a, b).tolist() == np.searchsorted(b, a).tolist()
    for one, other in ((a, b), (b, a), (a, a), (a, b[:0])):
        at, there = common(one, other)
        assert one[at].tolist() == other[there].tolist() == sorted(set(one.tolist()) & set(other.tolist()))


def test_against_every_text_on_its_own(spark):
    rng = random.Random(3)
    mixed = ["".join(rng.choice(["the ", "cat", "é", " ", "\n", "123", "'s", ",", "ing "]) for _ in range(rng.randint(1, 60))) for _ in range(200)]
    data = [(i, t, None, None, None, None, None) for i, t in enumerate(TEXTS + mixed + [r[1] or "" for r in rows()] + ["", None])]
    got = {r[0]: tuple(r)[1:] for r in align(frame(spark, data), BYTE_LEVEL, PIECES).collect()}
    want = list(expected([r[1] or "" for r in data]))
    assert [got[i] for i in range(len(data))] == want
    assert got[TEXTS.index("▁")] == got[len(data) - 1] == (0, 0, 0, 0, 0, 0, "")


def test_empty_table(spark):
    assert align(frame(spark, []), BYTE_LEVEL, PIECES).collect() == []
