"""Split a corpus into shards of bounded size by extendible hashing.

Documents are placed by the leading bits of a hash.  A directory starts with
one shard for everything; only a shard that exceeds the byte limit is split,
on the next bit, until every one fits.  Adding documents later splits the
shards that overflow and leaves the others where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from facetrail.llm.store import corpus, text_key, written
from facetrail.workspace import new_folder

#: Bits examined in one pass over the sizes of the shards that are still too large.
BITS_A_PASS = 8
HASH_BITS = 62
#: Shards that a directory sent to every executor may have: about ten megabytes.
MOST_BROADCAST = 200_000


def leading(bits: Column, n: Column) -> Column:
    """The first n bits of a 62-bit hash, as a number."""
    return F.call_function("shiftright", bits, F.lit(HASH_BITS) - n)


def directory(sized: DataFrame, most_bytes: int) -> DataFrame:
    """Shards as (depth, prefix, shard_bytes, shard_docs) from rows of (place, bytes).

    A shard whose documents all share one hash cannot be split further and
    may exceed the limit: a single text longer than it, or copies of one row.
    """
    leaves, depth = None, 0
    open_rows = sized.withColumn("depth", F.lit(0)).withColumn("prefix", F.lit(0).cast("long"))
    while True:
        last = min(depth + BITS_A_PASS, HASH_BITS)
        fine = (open_rows.groupBy(leading(F.col("place"), F.lit(last)).alias("fine"))
                .agg(F.sum("bytes").alias("bytes"), F.count("*").alias("docs"),
                     F.min("place").alias("low"), F.max("place").alias("high")))
        # Sizes at every depth of this pass, from the sums at its deepest one.
        levels = (fine.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(last))))
                  .withColumn("prefix", F.expr(f"shiftright(fine, {last} - depth)"))
                  .groupBy("depth", "prefix")
                  .agg(F.sum("bytes").alias("shard_bytes"), F.sum("docs").alias("shard_docs"),
                       (F.min("low") == F.max("high")).alias("whole")))
        levels = written(levels, "shard-sizes")
        fits = (F.col("shard_bytes") <= most_bytes) | F.col("whole") | (F.col("depth") == HASH_BITS)
        parents = levels.where(~fits).select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        shards = levels.where(fits).withColumn("parent", F.expr("shiftright(prefix, 1)"))
        split = shards.join(parents, ["depth", "parent"], "left_semi")
        # The first level of a pass holds the root, or shards known to be too large.
        found = split.unionByName(shards.where(F.col("depth") == depth)) if depth == 0 else split
        found = found.select("depth", "prefix", "shard_bytes", "shard_docs")
        leaves = found if leaves is None else leaves.unionByName(found)
        large = levels.where(~fits & (F.col("depth") == last)).select("prefix")
        if last == HASH_BITS or large.isEmpty():
            return leaves
        open_rows = sized.join(large.withColumnRenamed("prefix", "open"),
                               leading(F.col("place"), F.lit(last)) == F.col("open"), "left_semi")
        depth = last


def document_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, place, bytes) of every document; a null text has no bytes."""
    return written(docs.select("doc_id", place_of().alias("place"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes")),
                   "document-sizes")


def place_of() -> Column:
    """The 62-bit hash of a document's id and text."""
    return F.call_function("shiftrightunsigned", F.xxhash64("doc_id", text_key()), F.lit(64 - HASH_BITS))


def with_shard(rows: DataFrame, shards: DataFrame) -> DataFrame:
    """``rows``, which have a ``place``, with the name, shard_bytes and shard_docs of their shard.

    A directory of up to ``MOST_BROADCAST`` shards goes to every executor, so
    rows stay where they are.  A larger one is joined to the places alone,
    and only then to the rows.
    """
    depths = sorted(row.depth for row in shards.select("depth").distinct().collect())
    # A document has one prefix per depth in use; exactly one of them is a shard.
    tried = F.explode(F.array(*[F.struct(F.lit(d).alias("depth"), leading(F.col("place"), F.lit(d)).alias("prefix"))
                                for d in depths]).cast("array<struct<depth:int,prefix:bigint>>"))
    name = F.when(F.col("depth") == 0, "all").otherwise(F.expr("lpad(bin(prefix), depth, '0')"))
    named = shards.select(F.struct("depth", "prefix").alias("at"), name.alias("shard"), "shard_bytes", "shard_docs")
    if shards.count() <= MOST_BROADCAST:
        return rows.withColumn("at", tried).join(F.broadcast(named), "at").drop("at", "place")
    placed = rows.select("place").distinct().withColumn("at", tried).join(named, "at").drop("at")
    return rows.join(placed, "place").drop("place")


def assign_shards(docs: DataFrame, most_bytes: int = 1 << 20) -> DataFrame:
    """One row per document with its shard: its hash prefix as bits (``all`` if nothing was split) and size.

    Sizes are UTF-8 bytes of the text; a null text has none.  Rows that share
    id and text share a shard.
    """
    sized = document_sizes(docs)
    shards = written(directory(sized, most_bytes), "shard-directory")
    return with_shard(sized, shards).select("doc_id", "shard", "bytes", "shard_bytes", "shard_docs")


def write_shards(docs: DataFrame, most_bytes: int = 1 << 20) -> DataFrame:
    """Store ``docs``, all columns, in one folder per shard in shared storage; returns them as read back.

    Adds the column ``shard``; a column of that name in ``docs`` gives way.
    """
    shards = written(directory(document_sizes(docs), most_bytes), "shard-directory")
    rows = docs.select(F.struct(*docs.drop("shard").columns).alias("doc"), place_of().alias("place"))
    dealt = with_shard(rows, shards).select("doc.*", "shard").repartition("shard")
    path = new_folder(docs.sparkSession, "shards")
    dealt.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(dealt.schema).parquet(path)


def shard_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Store the corpus in shards of at most a megabyte of text; every document's shard and the sizes found there."""
    stored = write_shards(corpus(spark, tables)).select(
        "doc_id", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"))
    shard = W.partitionBy("shard")
    return stored.withColumn("shard_bytes", F.sum("bytes").over(shard)).withColumn("shard_docs", F.count("*").over(shard))
