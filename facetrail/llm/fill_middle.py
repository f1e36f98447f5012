"""Fill-in-the-middle examples: a text's prefix and suffix first, its middle last.

A text may only be cut between tokens, where a run of letters is one token
and any other character is one.  The offsets where tokens end, with 0, are a
set of integers kept as a compressed bitmap index keeps them: containers of
65,536 consecutive offsets, each stored as a sorted array, a bitmap or a list
of runs, whichever is smallest, with the number of members before each.  The
offset after k tokens is member k: a search over those numbers finds the
container, and a selection inside it the offset.
"""

from __future__ import annotations

import hashlib
import struct
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facetrail.llm.store import corpus
from facetrail.llm.words import text_runs
from facetrail.worker_code import ship_by_value

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
SPAN = 1 << 16


class ArrayContainer:
    """Members as sorted 16-bit integers."""

    def __init__(self, held: np.ndarray):
        self.members = np.flatnonzero(held).astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.members[k])


class BitmapContainer:
    """Members as bits, with the number of members before each 64-bit word."""

    def __init__(self, held: np.ndarray):
        bits = np.zeros(SPAN // 8, np.uint8)
        packed = np.packbits(held, bitorder="little")
        bits[:len(packed)] = packed
        self.words = bits.view("<u8")
        self.before = np.cumsum(np.append(0, np.bitwise_count(self.words)), dtype=np.int32)

    def select(self, k: int) -> int:
        word = int(np.searchsorted(self.before, k, "right")) - 1
        bits = np.unpackbits(self.words[word:word + 1].view(np.uint8), bitorder="little")
        return 64 * word + int(np.flatnonzero(bits)[k - self.before[word]])


class RunContainer:
    """Members as runs of consecutive integers, with the number of members before each run."""

    def __init__(self, held: np.ndarray):
        padded = np.zeros(len(held) + 2, bool)
        padded[1:-1] = held
        edges = np.flatnonzero(padded[1:] != padded[:-1])
        self.first = edges[::2].astype(np.uint16)
        self.before = np.zeros(len(edges) // 2 + 1, np.int32)
        (edges[1::2] - edges[::2]).cumsum(out=self.before[1:])

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, "right")) - 1
        return int(self.first[run]) + k - int(self.before[run])


def container(held: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for the members that ``held`` marks."""
    runs = np.count_nonzero(held[1:] > held[:-1]) + int(held[0])
    sizes = {ArrayContainer: 2 * np.count_nonzero(held), BitmapContainer: SPAN // 8, RunContainer: 4 * runs}
    return min(sizes, key=sizes.get)(held)


class BoundarySet:
    """The offsets, counted in code points, where a text may be cut: 0 and the end of every token."""

    def __init__(self, text: str):
        if text.isascii():
            points = np.frombuffer(text.encode(), np.uint8)
        else:
            # A lone surrogate is no character of its own in a stored text, but must not stop the task.
            points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        letter = (points | 32) - points.dtype.type(97) < 26
        held = np.ones(len(points) + 1, bool)
        np.logical_not(letter[1:] & letter[:-1], out=held[1:-1])
        parts = [held[at:at + SPAN] for at in range(0, len(held), SPAN)]
        self.containers = [container(part) for part in parts]
        self.before = list(accumulate(map(np.count_nonzero, parts), initial=0))

    def __len__(self) -> int:
        return self.before[-1]

    def select(self, k: int) -> int:
        """The offset after k tokens."""
        at = bisect_right(self.before, k) - 1
        return at * SPAN + self.containers[at].select(k - self.before[at])


def draws(doc_id: int | None, seed: int) -> tuple[int, ...]:
    """Four numbers below 2**32 that depend on the seed and the id alone."""
    key = f"{seed}:{'' if doc_id is None else doc_id}"
    return struct.unpack(">4I", hashlib.sha256(key.encode()).digest()[:16])


def transform(docs: DataFrame, percent: int = 90, spm_percent: int = 20, seed: int = 1) -> DataFrame:
    """doc_id, n, form, prefix_chars, middle_chars and output of every row of ``docs``, which needs doc_id and text.

    Of all texts ``percent`` are rearranged: in form ``psm`` as prefix,
    suffix, middle and, for ``spm_percent`` of them, in form ``spm`` as
    suffix, prefix, middle, each part after its mark.  Form ``plain`` leaves
    the text as it is, also if it is empty or holds a mark itself.  ``n`` is
    the number of tokens; prefix_chars and middle_chars are code points, null in plain texts.
    A null text is empty.  Draws depend on the seed and the id, so
    rows of one id draw alike, and reruns agree; a null id draws as one.
    """
    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.column("doc_id").to_pylist(), batch.column("text").fill_null("").to_pylist()
            for lo, hi in text_runs(texts):
                rows = []
                for key, text in zip(keys[lo:hi], texts[lo:hi]):
                    ends = BoundarySet(text)
                    n = len(ends) - 1
                    one, other, form, order = draws(key, seed)
                    if not text or form % 100 >= percent or any(mark in text for mark in MARKS):
                        rows.append((n, "plain", None, None, text))
                        continue
                    first, last = (ends.select(k) for k in sorted((one % (n + 1), other % (n + 1))))
                    prefix, middle, suffix = text[:first], text[first:last], text[last:]
                    spm = order % 100 < spm_percent
                    parts = (SUFFIX, suffix, PREFIX, prefix) if spm else (PREFIX, prefix, SUFFIX, suffix)
                    rows.append((n, "spm" if spm else "psm", first, last - first, "".join((*parts, MIDDLE, middle))))
                made = zip(*rows)
                types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(lo, hi - lo), *(pa.array(c, t) for c, t in zip(made, types))],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from.  No part holds a mark, so the marks alone tell the parts."""
    order = lambda parts, *at: F.concat(*[F.get(parts, F.lit(i)) for i in at])
    # As an element of an array the parts have a name, so that an output is split once and not for each part.
    whole = F.transform(F.array(F.split(output, "<[PSM]>", -1)),
                        lambda parts: F.when(form == "psm", order(parts, 1, 3, 2)).otherwise(order(parts, 2, 3, 1)))
    return F.when(form.isin("psm", "spm"), F.get(whole, F.lit(0))).otherwise(output)


def transform_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Every document rearranged for infilling: where it was cut, and digests of the output and of the text restored from it."""
    made = transform(corpus(spark, tables))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


ship_by_value(__name__)
