import hashlib
import os
from collections import Counter

from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from facetrail.llm.bpe import Encoder, decode, digest_tokens, encode
from tests.llm.corpora import frame, rows

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
with open(PATH, encoding="utf-8") as f:
    ENCODER = Encoder(f.read())
LIBRARY = Tokenizer.from_file(PATH)


def ids_of(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=600, deadline=None)
@given(st.text() | st.text("aAbnthe<|endoftext|>'s1 é\ń Σ", max_size=60) | st.text("abnthe", min_size=5, max_size=80))
def test_ids_match_the_library(text):
    assert list(memoryview(ENCODER.encode([text])[0]).cast("i")) == ids_of(text)


def test_columns_and_digests(spark):
    data = rows() + [(700, "It's <|endoftext|> 2024 the THE naïve “quote” 日本語", None, None, 1, "", 1)]
    docs = frame(spark, data)
    got = decode(encode(docs, PATH), PATH).collect()
    assert Counter((r.doc_id, tuple(r.ids), r.decoded) for r in got) == Counter(
        (r[0], tuple(ids_of(r[1])), LIBRARY.decode(ids_of(r[1]), skip_special_tokens=False)) for r in data)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert Counter(tuple(r) for r in digest_tokens(docs, PATH).collect()) == Counter(
        (r[0], len(i), sha(" ".join(map(str, i))), sha(LIBRARY.decode(i, skip_special_tokens=False))) for r in data for i in [ids_of(r[1])])
    assert digest_tokens(frame(spark, []), PATH).collect() == []
