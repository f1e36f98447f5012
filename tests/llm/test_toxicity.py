import os
import zlib
from collections import Counter

from facetrail.llm.toxicity import score_labelled_corpus
from tests.llm.corpora import frame, rows


def test_held_out_documents_are_ranked_and_labelled_right(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    got = {r.doc_id: r for r in score_labelled_corpus(docs, labels).collect()}
    assert len(got) == docs.count()
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in got.items())
    truth = [(got[r.doc_id].score, r.toxic, got[r.doc_id].predicted) for r in labels.collect() if got[r.doc_id].held_out]
    toxic, clean = ([s for s, t, _ in truth if t == k] for k in (1, 0))
    assert len(toxic) > 20
    auc = sum((a > b) + 0.5 * (a == b) for a in toxic for b in clean) / len(toxic) / len(clean)
    right = sum(t == p for _, t, p in truth) / len(truth)
    assert auc > 0.95 and right > 0.95, (auc, right)


def test_odd_rows_and_missing_labels(spark):
    docs = frame(spark)
    for labels in ([], [(1, 1, 1)], [(i, 1, i % 2) for i in range(60)] + [(3, 1, None), (None, 1, 1)]):
        got = score_labelled_corpus(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
        assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows())
        assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    assert score_labelled_corpus(frame(spark, []), spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []
