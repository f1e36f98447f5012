"""Remove passages that an earlier document already holds.

A document is a row of pieces: its lines, of which those over 25 words are
cut at the ends of sentences and wherever 25 words pass without one.  Every
three consecutive pieces form a window, and a text of fewer pieces is one
window.  So any two whole lines of over 50 words together fill a window, as
does any one.  A window that occurs more than once in the corpus keeps its
first occurrence, by document id and then position; the pieces under every
later one are removed.  Windows overlap, so a longer repeated passage is
covered as a whole.  A piece is only removed where an earlier copy of it
stays, so none is lost altogether.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from facetrail.llm.store import corpus, written
from facetrail.llm.words import WordReader, Words, text_buffers, windows
from facetrail.worker_code import ship_by_value

MOST_WORDS = 25
#: Text whose pieces are found together; working arrays take about 60 times as much.
BYTES_AT_ONCE = 1 << 18
#: What ends a sentence, and quotes and brackets that may close it.
SENTENCE_ENDS, CLOSERS = ".!?。！？", "\"')]»”’"


def ends_with(data: np.ndarray, ends: np.ndarray, characters: str) -> np.ndarray:
    """The size in bytes of the character before each of ``ends``, if it is one of the given ones, else 0."""
    size = np.zeros(len(ends), np.int64)
    for c in characters:
        raw = c.encode()
        held = ends >= len(raw)
        for k, byte in enumerate(reversed(raw), 1):
            held &= data[np.maximum(ends - k, 0)] == byte
        size[held] = len(raw)
    return size


def closes_sentence(data: np.ndarray, words: Words) -> np.ndarray:
    """Whether each word ends a sentence."""
    ends = words.end.copy()
    open_ = np.arange(len(ends))
    while len(open_):
        step = ends_with(data, ends[open_], CLOSERS)
        open_ = open_[step > 0]
        ends[open_] -= step[step > 0]
    return (ends_with(data, ends, SENTENCE_ENDS) > 0) & (ends > words.start)


def piece_windows_of(column: pa.Array, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, hashes and first and last byte (exclusive) of all windows of a text column.

    Pieces cover a text without gaps; a line feed belongs to the line that
    it opens.  Blank lines are passed over when windows are formed, and white
    space around a piece does not count.
    """
    reader = WordReader(fold_case=False)
    for lo, _, data, offsets in text_buffers(column, BYTES_AT_ONCE):
        words = reader.read(data, offsets)
        n = len(words.start)
        if not n:
            continue
        lines = np.sort(np.concatenate([offsets[:-1], np.flatnonzero(data == 10)]))
        line = np.searchsorted(lines, words.start, "right") - 1
        long = np.bincount(line)[line] > MOST_WORDS
        opens_line = np.append(True, line[1:] != line[:-1])
        fresh = opens_line | (long & np.append(True, closes_sentence(data, words)[:-1]))
        since = np.arange(n) - np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
        first = np.flatnonzero(fresh | (long & (since % MOST_WORDS == 0)))
        last = np.append(first[1:], n) - 1
        begin = np.where(opens_line[first], lines[line[first]], words.start[first])
        bounds = np.sort(np.concatenate([lines, begin, offsets[-1:]]))
        end = bounds[np.searchsorted(bounds, words.end[last])]
        hashes = words.hash_of(words.start[first], words.end[last])
        of_row = np.searchsorted(first, words.of_row)
        pieces = np.diff(of_row)
        for k in range(1, length + 1):
            keys, at = windows(hashes, of_row, k)
            row = np.searchsorted(of_row, at, "right") - 1
            if k < length:  # only the window of a text that has no more pieces
                held = pieces[row] == k
                keys, at, row = keys[held], at[held], row[held]
            yield lo + row, keys, begin[at] - offsets[row], end[at + k - 1] - offsets[row]


def text_mark() -> Column:
    """32 bits of the text's hash: enough to tell apart the few texts that share an id, and half of what would be shuffled."""
    return F.shiftright(F.xxhash64("text"), 32).cast("int")


def piece_windows(docs: DataFrame, length: int) -> DataFrame:
    """One row per window of ``length`` consecutive pieces: doc_id, text_key, its hash and the bytes that it spans."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, window, first, last in piece_windows_of(batch.column("text"), length):
                rows = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(rows), batch.column("text_key").take(rows), pa.array(window.view(np.int64)),
                     pa.array(first, pa.int32()), pa.array(last, pa.int32())],
                    ["doc_id", "text_key", "window", "first", "last"])

    return docs.select(F.col("doc_id").cast("long"), text_mark().alias("text_key"), "text").mapInArrow(
        cut, "doc_id long, text_key int, window long, first int, last int")


def repeated_spans(docs: DataFrame, length: int = 3) -> DataFrame:
    """Spans of bytes to remove per document: windows seen earlier, merged where they touch or overlap."""
    found = piece_windows(docs, length)  # used twice: cutting again takes less than half the corpus on disk
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key", "first")
    earliest = (found.groupBy("window").agg(F.min(place).alias("origin"), F.count("*").alias("places"))
                .where("places > 1").select("window", "origin"))
    later = found.join(written(earliest, "repeated-windows"), "window").where(place != F.col("origin"))
    key = ["doc_id", "text_key"]
    before = W.partitionBy(*key).orderBy("first", "last").rowsBetween(W.unboundedPreceding, -1)
    through = W.partitionBy(*key).orderBy("first", "last")
    opens = F.coalesce(F.col("first") > F.max("last").over(before), F.lit(True))
    return (later.select(*key, "first", "last").distinct()
            .withColumn("opens", opens.cast("int"))
            .withColumn("span", F.sum("opens").over(through))
            .groupBy(*key, "span").agg(F.min("first").alias("first"), F.max("last").alias("last")))


def deduplicate_lines(docs: DataFrame, length: int = 3) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with repeated passages cut from the text.

    Adds ``removed_lines``, the number of lines cut in whole or in part; a
    column of that name in ``docs`` gives way.  A null text stays null.  Rows
    with the same id and text are one document: both keep or lose the same
    passages.  A text may end up empty.
    """
    spans = (repeated_spans(docs, length).groupBy("doc_id", "text_key")
             .agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("spans"))
             .select(F.col("doc_id").alias("span_doc"), F.col("text_key").alias("span_text"), "spans"))
    cut = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("doc_id"), "text", text_mark().alias("text_key")).join(
        spans, F.col("doc_id").eqNullSafe(F.col("span_doc")) & (F.col("text_key") == F.col("span_text")), "left")
    raw = F.col("text").cast("binary")
    part = lambda first, last: F.substring(raw, (first + 1).cast("int"), (last - first).cast("int")).cast("string")
    # Each span with the text before it, back to the span before, and after it, up to the next.
    parts = F.transform("spans", lambda s, i: F.struct(
        part(F.coalesce(F.get("spans", i - 1)["last"], F.lit(0)), s["first"]).alias("before"), part(s["first"], s["last"]).alias("gone"),
        part(s["last"], F.coalesce(F.get("spans", i + 1)["first"], F.octet_length("text"))).alias("after")))
    cut = cut.withColumn("parts", F.when(F.col("spans").isNotNull(), parts))
    # The rest of a line whose beginning went with other lines starts a line of its own.
    joined = F.transform("parts", lambda p: F.when(
        F.contains(p["gone"], F.lit("\n")) & (p["after"] != "") & ~p["after"].startswith("\n"), F.concat(F.lit("\n"), p["after"])).otherwise(p["after"]))
    head = F.get("parts", F.lit(0))
    kept = F.concat(head["before"], F.array_join(joined, ""))
    kept = F.when((head["before"] == "") & ~head["gone"].startswith("\n"), F.regexp_replace(kept, r"\A\n", "")).otherwise(kept)
    breaks = lambda text: F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    # A span that begins within a line touches it, unless the span before did so already.
    touched = F.transform("parts", lambda p, i: breaks(p["gone"]) + (
        ~p["gone"].startswith("\n") & ((i == 0) | F.contains(p["before"], F.lit("\n")))).cast("int"))
    removed = F.aggregate(touched, F.lit(0), lambda a, n: a + n)
    return (cut.select("doc", F.when(F.col("spans").isNull(), F.col("text")).otherwise(kept).alias("new_text"), F.coalesce(removed, F.lit(0)).alias("n_removed"))
            .select(*[F.col("new_text").alias("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c != "removed_lines"],
                    F.col("n_removed").alias("removed_lines")))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated passages and without the documents of which nothing else was left; n_chars follows the text."""
    left = deduplicate_lines(docs).where((F.col("removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def deduplicate_corpus_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the passages that earlier documents hold."""
    return deduplicate_lines(corpus(spark, tables).select("doc_id", "text"))


ship_by_value(__name__)
