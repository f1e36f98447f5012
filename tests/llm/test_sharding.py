from collections import Counter

from facetrail.llm import sharding
from facetrail.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import frame, rows


def test_only_oversized_shards_split(spark):
    data, limit = rows(n=400), 3000
    got = assign_shards(frame(spark, data), limit).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in data)
    held, docs = Counter(), {}
    for r in got:
        held[r.shard] += r.bytes
        docs.setdefault(r.shard, []).append(r)
    assert sum(held.values()) == sum(len((r[1] or "").encode()) for r in data)
    for r in got:
        assert r.shard_bytes == held[r.shard] and r.shard_docs == len(docs[r.shard])
        assert r.shard_bytes <= limit or len({x.doc_id for x in docs[r.shard]}) == 1
    # No shard is the prefix of another, and two halves never fit together.
    names = sorted(held)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    for name in names:
        assert held[name] + sum(v for k, v in held.items() if k.startswith(name[:-1]) and k != name) > limit


def test_small_and_empty_tables(spark):
    assert {r.shard for r in assign_shards(frame(spark, rows()[:5])).collect()} == {"all"}
    assert assign_shards(frame(spark, [])).collect() == []


def test_splits_go_deeper_than_one_pass(spark):
    docs = spark.range(20000).selectExpr("id as doc_id", "'0123456789' as text")
    shards = assign_shards(docs, 100).select("shard", "shard_bytes").distinct().collect()
    assert max(len(r.shard) for r in shards) > 11 and all(r.shard_bytes <= 100 for r in shards)
    assert sum(r.shard_bytes for r in shards) == 200000


def test_documents_are_stored_whole_in_their_shards(spark):
    data, limit = rows(n=400), 3000
    docs = frame(spark, data)
    stored = write_shards(docs, limit)
    assert Counter(tuple(r)[:-1] for r in stored.collect()) == Counter(data)
    files = stored.selectExpr("shard", "_metadata.file_path as file").distinct().collect()
    assert len(files) == len({r.shard for r in files}) > 1 and all(f"/shard={r.shard}/" in r.file for r in files)
    assert Counter((r.doc_id, r.shard) for r in stored.collect()) == Counter((r.doc_id, r.shard) for r in assign_shards(docs, limit).collect())
    assert write_shards(frame(spark, [])).collect() == []


def test_a_large_directory_places_documents_alike(spark, monkeypatch):
    docs = frame(spark, rows(n=400))
    want = Counter(map(tuple, assign_shards(docs, 3000).collect()))
    monkeypatch.setattr(sharding, "MOST_BROADCAST", 0)
    assert Counter(map(tuple, assign_shards(docs, 3000).collect())) == want
    assert write_shards(docs, 3000).count() == docs.count()


def test_a_shard_column_gives_way(spark):
    docs = spark.createDataFrame([(1, "a", "old"), (2, None, None)], "doc_id long, text string, Shard string")
    stored = write_shards(docs)
    assert stored.columns == ["doc_id", "text", "shard"] and sorted(map(tuple, stored.collect())) == [(1, "a", "all"), (2, None, "all")]
