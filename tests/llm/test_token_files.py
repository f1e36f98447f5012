import os
import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from facetrail.llm.token_files import PerfectHash, PieceEncoder, Shard, ShardWriter, read_documents, write_shards
from tests.llm.corpora import frame, rows

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(PATH)
with open(PATH, encoding="utf-8") as f:
    ENCODER = PieceEncoder(f.read())


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text("ab the\n\t\x1c é's12!<|endoftext|>", max_size=40) | st.text(), max_size=4))
def test_ids_match_the_library(texts):
    assert [i.tolist() for i in ENCODER.encode(texts)] == [LIBRARY.encode(t, add_special_tokens=False).ids for t in texts]


def test_hash_is_minimal_and_perfect():
    for n in (0, 1, 2, 63, 5000):
        keys = np.unique(np.random.default_rng(n).integers(0, 1 << 62, n).astype(np.uint64))
        assert sorted(PerfectHash.build(keys).slots(keys)) == list(range(len(keys)))


def test_documents_are_found_by_key(tmp_path):
    writer = ShardWriter(f"{tmp_path}/x/a.bin", "<u2")
    kept = {key: np.arange(key % 7) for key in range(-50, 5000, 3)}
    for key, ids in kept.items():
        writer.add(key, ids)
    writer.close()
    shard = Shard(f"{tmp_path}/x/a.bin")
    first, end = shard.find(np.arange(-60, 6000))
    for key, a, b in zip(range(-60, 6000), first, end):
        assert b - a == (key in kept)
        assert key not in kept or shard.document(a).tolist() == kept[key].tolist()


def test_round_trip_through_files(spark, tmp_path):
    data = rows()
    shards = write_shards(frame(spark, data).repartition(5), PATH, str(tmp_path), shards=5)
    assert shards.count() > 1
    got = sorted(read_documents(shards).collect(), key=lambda r: r.start)
    ids = {r[1]: [*LIBRARY.encode(r[1] or "", add_special_tokens=False).ids, 0] for r in data}
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == Counter(
        (r[0], len(ids[r[1]]), zlib.crc32(np.array(ids[r[1]], "<u4").tobytes())) for r in data)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    order = [(r.doc_id is None, r.doc_id or 0) for r in got]
    assert order == sorted(order)


def test_empty_table(spark, tmp_path):
    assert read_documents(write_shards(frame(spark, []), PATH, str(tmp_path))).collect() == []
