import re

import pyarrow as pa
from hypothesis import given, settings, strategies as st

from facetrail.llm.words import WordReader, text_buffers, windows


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text("aAbBé \n\t", max_size=12)), max_size=8), st.integers(1, 9))
def test_words_and_windows_match_regular_expressions(texts, most_bytes):
    reader, words, grams = WordReader(), [], []
    for lo, hi, data, offsets in text_buffers(pa.array(texts, pa.string()), most_bytes):
        found = reader.read(data, offsets)
        hashes = found.hashes()
        raw = data.tobytes()
        for row in range(hi - lo):
            span = range(found.of_row[row], found.of_row[row + 1])
            words.append([(raw[found.start[i]:found.end[i]].decode(), int(hashes[i])) for i in span])
        keys, at = windows(hashes, found.of_row, 2)
        grams += [int(k) for k in keys]
        assert len(at) == sum(max(0, found.of_row[r + 1] - found.of_row[r] - 1) for r in range(hi - lo))
    fold = lambda s: re.sub("[A-Z]", lambda m: m[0].lower(), s)
    expected = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    assert [[w for w, _ in row] for row in words] == expected
    by_hash = {h: fold(w) for row in words for w, h in row}
    assert len(by_hash) == len({fold(w) for row in expected for w in row})
    pairs = [(fold(a), fold(b)) for row in expected for a, b in zip(row, row[1:])]
    assert len(set(grams)) == len(set(pairs)) and len(grams) == len(pairs)
