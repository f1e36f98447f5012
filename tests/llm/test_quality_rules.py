import re
from collections import Counter

from facetrail.llm.quality_rules import judge, keep_good
from tests.llm.corpora import frame, rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    """Brute force over one text."""
    words = WORD.findall(text or "")
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    again = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [l for l in (text or "").split("\n") if WORD.search(l)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))


def test_measures_match_brute_force(spark):
    data = rows(n=80) + [(900, "a | b & c # é " * 20, None, "web", 1, "", 1), (901, " ".join(map(str, range(60))), None, "web", 1, "", 1)]
    got = judge(frame(spark, data)).select("row.doc_id", "*").collect()
    fields = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    expected = Counter()
    for r in data:
        m = measured(r[1])
        expected[(r[0], *m, m[0] < 50 or 100 * m[4] > 50 * m[0])] += 1
    assert Counter(tuple(r[f] for f in fields) for r in got) == expected
    assert not any(r.kept and r.base_failed for r in got)


def test_a_failing_host_is_rejected_and_a_small_one_is_not(spark):
    good, bad = " ".join(f"w{i}" for i in range(60)), "too short"
    data = [(i, good if i % 100 == 0 else bad, None, "spam.example", 1, "", 1) for i in range(1000)]
    data += [(2000 + i, good, None, f"host{i % 30}", 1, "", 1) for i in range(900)]
    data += [(4000, good, None, "new.example", 1, "", 1), (4001, bad, None, "new.example", 1, "", 1)]
    kept = {r.row.doc_id: r.kept for r in judge(frame(spark, data)).collect()}
    assert {r.doc_id for r in keep_good(frame(spark, data)).collect()} == {i for i, k in kept.items() if k}
    assert not kept[0] and kept[4000] and not kept[4001] and all(kept[2000 + i] for i in range(900))


def test_symbol_junk_and_repeated_lines_fail_and_count_for_the_host(spark):
    words = [f"w{i}" for i in range(60)]
    good, symbols = " ".join(words), " | ".join(words)
    lines = "\n".join(["one line", "one line", "one line", *words])
    repeated = "\n".join(["one line"] * 4 + [good, good + " end"])
    data = [(i, t, None, "own.example", 1, "", 1) for i, t in enumerate([good, symbols, lines, repeated])]
    data += [(100 + i, symbols if i % 10 < 7 else good, None, "junk.example", 1, "", 1) for i in range(300)]
    data += [(1000 + i, good, None, f"host{i % 30}", 1, "", 1) for i in range(300)]
    got = {r.row.doc_id: r for r in judge(frame(spark, data)).collect()}
    assert [got[i].failed for i in range(4)] == [False, True, False, True] and not got[1].base_failed
    assert got[0].kept and not got[1].kept and not any(got[100 + i].kept for i in range(300))
    assert all(got[1000 + i].kept for i in range(300))


def test_empty_table(spark):
    assert judge(frame(spark, [])).collect() == []
