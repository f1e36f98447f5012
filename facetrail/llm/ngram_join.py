"""Join documents whose word n-grams overlap, as a blocked sparse matrix product.

Rows of the matrix are documents, columns their distinct n-grams.  Entries of
the product with its transpose are overlap counts, which give the Jaccard
similarity; sizes alone rule out most pairs.  The product is only taken
within blocks of rows that can hold a link:

1. Each text becomes a set of n-gram hashes, a fingerprint of the set and
   min-hash band keys.  Texts of one fingerprint are one row of the matrix.
2. Rows that share a band key, directly or through others, form a cluster.
   Number and length of the bands follow from the similarity asked for, so
   that two sets just similar enough share none with probability below 1e-5
   (1e-8 at 0.85); unrelated sets rarely share one.
3. Inside a cluster, overlaps are counted exactly.  A large cluster is cut by
   set size and hash into cells of bounded size, and every two cells whose
   sizes allow a link meet in a task of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetrail.llm.components import connected_components
from facetrail.llm.store import corpus, text_key, written
from facetrail.llm.words import WordReader, mix, text_buffers, windows
from facetrail.worker_code import ship_by_value

#: Bands are as long as they can be while fewer than MOST_BANDS keep the odds of missing a link below MISSED.
LONGEST_BAND, FEWEST_BANDS, MOST_BANDS, MISSED = 5, 32, 128, 1e-5
#: Documents and n-grams that one cell of a cluster holds at most, on average.
CELL_DOCS, CELL_NGRAMS = 2000, 1_000_000
#: Values of the filter that keeps texts without near copies out of a shuffle; it never has more rows.
FILTER_SLOTS = 1 << 20


def ngram_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a text of fewer words is one n-gram."""
    reader = WordReader()
    for lo, hi, data, offsets in text_buffers(column):
        words = reader.read(data, offsets)
        hashes = words.hashes()
        grams, at = windows(hashes, words.of_row, n)
        cut = np.searchsorted(at, words.of_row)
        for row in range(hi - lo):
            first, last = words.of_row[row], words.of_row[row + 1]
            if 0 < last - first < n:
                short = np.append(hashes[first:last], np.uint64(last - first))
                yield windows(short, np.array([0, len(short)]), len(short))[0]
            else:
                yield np.unique(grams[cut[row]:cut[row + 1]])


def fingerprint(grams: np.ndarray) -> bytes:
    """16 bytes that stand for a set."""
    return np.array([mix(grams).sum(), mix(grams ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum()], np.uint64).tobytes()


def band_layout(percent: int) -> tuple[int, int]:
    """Number and length of the bands that find sets of this similarity."""
    for length in range(LONGEST_BAND, 0, -1):
        shared = min(percent / 100, 0.999) ** length
        bands = max(FEWEST_BANDS, math.ceil(math.log(MISSED) / math.log1p(-shared)))
        if bands <= MOST_BANDS:
            break
    return bands, length


def band_keys(sets: list[np.ndarray], seeds: np.ndarray) -> np.ndarray:
    """Keys of each set's bands of minima under random orders; ``seeds`` has a row per band, the result a row per set."""
    joined = np.concatenate(sets)
    firsts = np.cumsum([0, *map(len, sets[:-1])])
    keys = np.zeros((len(sets), len(seeds)), np.uint64)
    for i, seed in enumerate(seeds.ravel()):
        keys[:, i // seeds.shape[1]] += mix(np.minimum.reduceat(joined * seed, firsts) + np.uint64(i))
    return mix(keys)


def signatures(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """doc_id, text_key, n_shingles, digest and bands of each row; digest is null without words."""
    # Smaller sets only link when they are equal: one n-gram more is too much of their union.
    least = next((k for k in range(1, 1000) if 100 * k >= percent * (k + 1)), 1 << 60)
    bands_of, length = band_layout(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = (mix(np.arange(1, bands_of * length + 1, dtype=np.uint64)) | np.uint64(1)).reshape(bands_of, length)
        for batch in batches:
            sizes, digests, bands = [], [], []
            pending: list[tuple[int, np.ndarray]] = []

            def flush():
                if pending:
                    for (row, _), keys in zip(pending, band_keys([s for _, s in pending], seeds).view(np.int64)):
                        bands[row] = keys
                    pending.clear()

            held = 0
            for row, grams in enumerate(ngram_sets(batch.column("text"), n)):
                sizes.append(len(grams))
                digests.append(fingerprint(grams) if len(grams) else None)
                bands.append(None)
                if len(grams) >= least:
                    pending.append((row, grams))
                    held += len(grams)
                    if held > 1 << 18:
                        flush()
                        held = 0
            flush()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()),
                 pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "n_shingles", "digest", "bands"])

    return docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text").mapInArrow(
        sign, "doc_id long, text_key long, n_shingles long, digest binary, bands array<long>")


def clusters(signed: DataFrame) -> DataFrame:
    """(digest, cluster) for the sets that share a band with another set."""
    bands = signed.where("bands is not null").select("digest", F.posexplode("bands").alias("band", "key"))
    leaders = written(bands.groupBy("band", "key").agg(F.min("digest").alias("a"), F.max("digest").alias("last"))
                      .where("a != last").drop("last"), "band-leaders")
    edges = bands.join(leaders, ["band", "key"]).where("digest != a").select("a", F.col("digest").alias("b"))
    return connected_components(edges, "clusters").select(F.col("node").alias("digest"), F.col("root").alias("cluster"))


def with_cells(members: DataFrame, percent: int) -> DataFrame:
    """Add to each member of a cluster the tasks that it takes part in: ``task`` and, there, its ``side`` (0, 1).

    A cell is a size class and a hash share of it.  Sets can only link when
    their classes are equal or neighbours.  A cluster that fits one cell has
    one class.
    """
    total = members.groupBy("cluster").agg(F.count("*").alias("docs"), F.sum("n_shingles").alias("ngrams"))
    small = (F.col("docs") <= CELL_DOCS) & (F.col("ngrams") <= CELL_NGRAMS)
    per_class = F.floor(F.log(F.col("n_shingles").cast("double")) / F.log(F.lit(100.0 / percent + 1e-9)))
    classed = members.join(total.select("cluster", small.alias("small")), "cluster").withColumn(
        "class", F.when(F.col("small"), F.lit(0)).otherwise(per_class.cast("int"))).drop("small")
    shares = classed.groupBy("cluster", "class").agg(
        F.ceil(F.greatest(F.count("*") / CELL_DOCS, F.sum("n_shingles") / CELL_NGRAMS)).cast("int").alias("shares"))
    shares = written(shares, "cluster-classes")
    near = (shares.withColumn("other", F.explode(F.array(*[F.col("class") + d for d in (-1, 0, 1)])))
            .join(shares.select("cluster", F.col("class").alias("other"), F.col("shares").alias("other_shares")), ["cluster", "other"])
            .groupBy("cluster", "class", "shares").agg(F.collect_list(F.struct("other", "other_shares")).alias("others")))
    own = F.struct("class", F.pmod(F.xxhash64("digest"), "shares").cast("int").alias("share"))
    cells = F.flatten(F.transform("others", lambda o: F.transform(
        F.sequence(F.lit(0), o["other_shares"] - 1), lambda s: F.struct(o["other"].alias("class"), s.alias("share")))))
    return (classed.join(near, ["cluster", "class"]).withColumn("own", own).withColumn("other", F.explode(cells))
            .withColumn("task", F.struct("cluster", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
            .withColumn("side", (F.col("own") > F.col("other")).cast("int"))
            .select("doc_id", "text_key", "copies", "task", "side"))


def overlaps(task: pa.Table, n: int, percent: int) -> pa.Table:
    """Exact links among the texts of a task, as one edge per text to a text of its group, and its number of links."""
    rows: dict[bytes, tuple[np.ndarray, int, int]] = {}
    for chunk in task.to_batches():
        for grams, copies, side in zip(ngram_sets(chunk.column("text"), n), chunk.column("copies").to_pylist(),
                                       chunk.column("side").to_pylist()):
            rows.setdefault(fingerprint(grams), (grams, copies, side))
    digests = sorted(rows, key=lambda d: (len(rows[d][0]), d))
    sets = [rows[d][0] for d in digests]
    copies = np.array([rows[d][1] for d in digests])
    side = np.array([rows[d][2] for d in digests])
    size = np.array([len(s) for s in sets])
    crossing = side.any() and not side.all()
    # Compressed columns of the incidence matrix: the rows that hold each n-gram.
    entry_row = np.repeat(np.arange(len(sets), dtype=np.int32), size)
    column = np.unique(np.concatenate(sets), return_inverse=True)[1]
    by_column = entry_row[np.argsort(column, kind="stable")]
    first = np.concatenate([[0], np.cumsum(np.bincount(column))])
    root, links, at = np.arange(len(sets)), np.zeros(len(sets), np.int64), 0

    def find(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i, grams in enumerate(sets):
        columns = column[at:at + len(grams)]
        at += len(grams)
        held = np.concatenate([by_column[first[c]:first[c + 1]] for c in columns])
        shared = np.bincount(held, minlength=len(sets))
        linked = (100 * shared >= percent * (size + size[i] - shared)) & (shared > 0)
        linked[i] = False
        if crossing:
            linked &= side != side[i]
        partners = np.flatnonzero(linked)
        links[i] = copies[partners].sum()
        for j in partners:
            root[find(j)] = find(i)
    found = np.flatnonzero(links)
    return pa.table({"a": pa.array([digests[i] for i in found], pa.binary()),
                     "b": pa.array([digests[find(i)] for i in found], pa.binary()),
                     "links": pa.array(links[found], pa.int64())})


def join_by_ngrams(docs: DataFrame, n: int = 5, percent: int = 80, among: DataFrame | None = None) -> DataFrame:
    """Groups of documents linked by n-gram overlap, one row per row of ``docs``.

    ``docs`` needs doc_id and text.  Two texts link when ``percent`` of the
    union of their distinct n-grams is in both; A-Z count as a-z.  Returns
    doc_id, text_key, n_shingles, component_id (the smallest doc_id reachable by links),
    n_links (rows linked with this one) and first (whether id and text are those of the group's first row).  A text of fewer than n words
    has one n-gram, all of it; a null or blank text has none and no links.
    ``percent`` is from 1 to 100; below 10 the odds of missing a link are kept by more bands, at a cost.
    Rows that share an id keep their own links.  With ``among`` only rows
    whose doc_id it has take part.
    """
    signed = signatures(docs, n, percent)
    if among is not None:
        kept = among.select(F.col("doc_id").cast("long").alias("kept")).distinct()
        signed = signed.join(kept, F.col("doc_id").eqNullSafe(F.col("kept")), "left_semi")
    signed = written(signed, "ngram-signatures")
    sets = written(signed.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.min("n_shingles").alias("n_shingles"),
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("sample")), "ngram-sets")
    members = written(clusters(signed).join(sets, "digest")
                      .select("digest", "cluster", "n_shingles", "copies", "sample.doc_id", "sample.text_key"), "cluster-members")
    tasks = written(with_cells(members, percent), "cluster-tasks")
    # Most texts have no near copy.  A filter of fixed size keeps many of them
    # out of the shuffle; what it lets through by chance drops out in the join.
    slot = F.pmod(F.col("own_key"), F.lit(FILTER_SLOTS))
    slots = written(tasks.select(F.col("text_key").alias("own_key")).select(slot.alias("slot")).distinct(), "candidate-slots")
    texts = (docs.select(F.col("doc_id").cast("long").alias("own_id"), text_key().alias("own_key"), "text")
             .withColumn("slot", slot).join(F.broadcast(slots), "slot", "left_semi")
             .join(tasks, F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_key") == F.col("text_key")))
             .select("task", "side", "copies", "text"))
    edges = written(texts.groupBy("task").applyInArrow(lambda t: overlaps(t, n, percent), "a binary, b binary, links long"), "ngram-links")
    linked = connected_components(edges.select("a", "b"), "link-components").join(
        sets.select(F.col("digest").alias("node"), "first_id", "sample"), "node")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"), F.min("sample").alias("group_first"))
    groups = (linked.join(smallest, "root").select("node", "component_id", "group_first")
              .join(edges.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")), "node", "left"))
    placed = written(sets.join(groups, F.col("digest") == F.col("node"), "left").select(
        F.col("digest").alias("set"), F.coalesce("component_id", "first_id").alias("component_id"),
        F.coalesce("group_first", "sample").alias("group_first"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")), "ngram-groups")
    return (signed.join(placed, F.col("digest") == F.col("set"), "left")
            .select("doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
                    F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key") == F.col("group_first"), F.lit(True)).alias("first")))


def keep_first_of_group(docs: DataFrame, texts: DataFrame | None = None) -> DataFrame:
    """``docs`` with only the first document of each group of near-duplicates; a repeated row stays once.

    ``texts`` (doc_id, text) has what to compare instead of the texts that
    ``docs`` has now, such as whole texts that passages were cut from.  Then
    an id stays whole if any of its texts is the first of a group.
    """
    place = F.struct(F.col("doc_id").cast("long").alias("id"), F.col("text_key"))
    key = place if texts is None else F.struct(place["id"].alias("id"))
    firsts = join_by_ngrams(docs if texts is None else texts, among=None if texts is None else docs).where("first")
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id"), text_key().alias("text_key")).select("row", place.alias("place"), key.alias("key"))
    return keyed.join(firsts.select(key.alias("key")).distinct(), "key", "left_semi").dropDuplicates(["place"]).select("row.*")


def join_corpus_by_ngrams(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word n-grams."""
    return join_by_ngrams(corpus(spark, tables), n=4, percent=85).drop("text_key", "first")


ship_by_value(__name__)
