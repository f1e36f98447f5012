from facetrail.llm.line_dedup import deduplicate_lines, drop_repeated_lines
from tests.llm.corpora import frame, rows


def pieces(text):
    """(line, piece) in order: lines, those over 25 words cut after sentences and after 25 words."""
    for i, line in enumerate((text or "").split("\n")):
        words = line.split()
        if len(words) <= 25:
            yield i, " ".join(words)
            continue
        held = []
        for word in words:
            held.append(word)
            if word[-1] in ".!?" or len(held) == 25:
                yield i, " ".join(held)
                held = []
        if held:
            yield i, " ".join(held)


def expected(data, length=3):
    """Brute force: remember every window seen so far in document order."""
    docs = {(r[0], r[1]) for r in data}
    windows = []
    for doc_id, text in docs:
        held = [(k, piece) for k, (_, piece) in enumerate(pieces(text)) if piece]
        for w in zip(*[held[k:] for k in range(length)]) if len(held) >= length else [held] if held else []:
            windows.append((doc_id is None, doc_id or 0, text, w[0][0], w[-1][0], tuple(p for _, p in w)))
    return docs, windows


def test_later_windows_go_and_every_line_stays_somewhere(spark):
    data = rows()
    got = deduplicate_lines(frame(spark)).collect()
    assert len(got) == len(data)
    assert got[0].asDict().keys() == {"doc_id", "text", "lang", "source", "n_chars", "text_key", "words", "removed_lines"}
    docs, windows = expected(data)
    shared = {r[0] for r in data if sum(x[0] == r[0] for x in docs) > 1}  # their order is by hash
    seen, removed = set(), {}
    for no_id, doc_id, text, first, last, window in sorted(windows):
        if window in seen:
            removed.setdefault((None if no_id else doc_id, text), set()).update(range(first, last + 1))
        seen.add(window)
    by_words = {r.words: r for r in got if r.words is not None}
    checked = 0
    for r in data:
        if r[0] in shared or r[6] is None:
            continue
        gone = removed.get((r[0], r[1]), set())
        whole, left = {}, {}
        for k, (line, piece) in enumerate(pieces(r[1])):
            whole.setdefault(line, []).append(piece)
            if k not in gone:
                left.setdefault(line, []).append(piece)
        lines = (r[1] or "").split("\n")
        kept = None if r[1] is None else "\n".join(lines[i] if left[i] == whole[i] else " ".join(left[i]) for i in left)
        found = by_words[r[6]]
        assert (found.text and found.text.rstrip()) == (kept and kept.rstrip())
        assert found.removed_lines == sum(left.get(i) != whole[i] for i in whole)
        checked += bool(gone)
    assert checked > 20
    lines = lambda texts: {p for t in texts for _, p in pieces(t)} - {""}
    assert lines(r.text for r in got) == lines(r[1] for r in data)


def test_long_passages_on_one_or_two_lines_go(spark):
    words = lambda tag, n: " ".join(f"{tag}{i}" for i in range(n))
    one, two = words("a", 60), words("b", 26) + "\n" + words("c", 25)
    said = "First " + words("d", 9) + ". Second " + words("e", 9) + ". Third " + words("f", 9) + "."
    texts = [one, two, said, one, two, f"new\n{one}\nend", f"new\n{two}\nend", f"Own {words('g', 9)}. {said} More of it.", "short", "short"]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    got = {r.doc_id: (r.text, r.removed_lines) for r in deduplicate_lines(docs).collect()}
    assert [got[i] for i in range(3)] == [(t, 0) for t in texts[:3]]
    assert [got[i] for i in range(3, 10)] == [("", 1), ("", 2), ("new\nend", 1), ("new\nend", 2),
                                              (f"Own {words('g', 9)}. More of it.", 1), ("short", 0), ("", 1)]
    assert {r.doc_id for r in drop_repeated_lines(docs).collect()} == {0, 1, 2, 5, 6, 7, 8}


def test_empty_table(spark):
    assert deduplicate_lines(frame(spark, [])).collect() == []


def test_a_clashing_column_gives_way(spark):
    docs = spark.createDataFrame([(1, "a", 7), (2, "a", 7)], "doc_id int, text string, removed_lines int")
    got = deduplicate_lines(docs)
    assert got.columns == ["doc_id", "text", "removed_lines"] and sorted(map(tuple, got.collect())) == [(1, "a", 0), (2, "", 1)]
