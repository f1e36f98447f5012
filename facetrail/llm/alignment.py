"""Align the tokens of two tokenizers over the bytes of the same text.

Both lists of token ends are ascending.  The shorter one is looked up in the
longer by galloping: steps that double until they pass the value, then a
binary search between the last two.  Ends in both lists cut the tokens into
groups that cover the same bytes, and the ranks of those ends in the two
lists say which tokens each group holds.

No token of either vocabulary goes on over a space that follows another
character, so a text can be cut there and each distinct word is aligned once
in a worker.

A pair of tokens is linked where both end at one byte.  Then the bytes of one
are the tail of the other's, so the vocabularies alone bound the number of
possible pairs, however large the corpus.  They are listed once, and a pair is
a position in that list.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetrail.llm.bpe import byte_symbols
from facetrail.llm.store import corpus, written
from facetrail.llm.words import first_half, text_runs
from facetrail.worker_code import ship_by_value

#: Aligned words that a worker remembers, about 700 bytes each.
WORDS_KEPT = 200_000


def gallop(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """The number of values of ``long`` below each value of ``short``; both ascend.

    All values gallop in step, each from its own share of the way.
    """
    n = len(long)
    start = np.arange(len(short)) * n // max(len(short), 1)
    # low is a position whose value is below, or -1; high one whose value is not, or n.
    low, high = np.full(len(short), -1), np.full(len(short), n)
    forward = long[start] < short if n else np.zeros(len(short), bool)
    going, step = np.arange(len(short)), 1
    low[forward], high[~forward] = start[forward], start[~forward]
    while len(going):
        at = start[going] + np.where(forward[going], step, -step)
        inside = (at >= 0) & (at < n)
        going, at = going[inside], at[inside]
        below = long[at] < short[going]
        low[going[below]], high[going[~below]] = at[below], at[~below]
        going = going[below == forward[going]]
        step *= 2
    while True:
        open_ = np.flatnonzero(high - low > 1)
        if not len(open_):
            return high
        middle = (low[open_] + high[open_]) // 2
        below = long[middle] < short[open_]
        low[open_[below]], high[open_[~below]] = middle[below], middle[~below]


def common(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranks, in each of two ascending lists, of the values that are in both."""
    if len(a) > len(b):
        return common(b, a)[::-1]
    at = gallop(a, b)
    both = np.flatnonzero(at < len(b))
    both = both[b[at[both]] == a[both]]
    return both, at[both]


def byte_level_tokens(vocabulary: dict[str, int]) -> dict[int, bytes]:
    """The bytes of each token of a byte-level vocabulary."""
    byte = {c: b for b, c in enumerate(byte_symbols())}
    return {i: bytes(byte[c] for c in t) if all(c in byte for c in t) else t.encode() for t, i in vocabulary.items()}


def piece_tokens(pieces) -> dict[int, bytes]:
    """The bytes of each piece of a sentencepiece model."""
    return {i: bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
            for i in range(pieces.get_piece_size())}


def possible_pairs(a: dict[int, bytes], b: dict[int, bytes]) -> np.ndarray:
    """Sorted keys (a << 32 | b) of all tokens that can end at one byte: one is the tail of the other."""
    keys = set()
    for one, other, key in ((a, b, lambda i, j: i << 32 | j), (b, a, lambda i, j: j << 32 | i)):
        named: dict[bytes, list[int]] = {}
        for j, token in other.items():
            named.setdefault(token, []).append(j)
        for i, token in one.items():
            for at in range(len(token)):
                keys.update(key(i, j) for j in named.get(token[at:], ()))
    return np.array(sorted(keys), np.int64)


class Aligner:
    """Tokenizes texts with a byte-level and a sentencepiece model, and aligns the tokens."""

    def __init__(self, byte_level: str, pieces: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core, on which more threads only wait
        self.first = Tokenizer.from_str(byte_level)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        a, b = byte_level_tokens(self.first.get_vocab()), piece_tokens(self.second)
        self.bytes = [[t.get(i, b"") for i in range(max(t) + 1)] for t in (a, b)]
        self.sizes = [np.array([len(t) for t in table]) for table in self.bytes]
        self.names = list(map(str, range(max(map(len, self.bytes)))))
        self.pairs = possible_pairs(a, b)
        self.words: dict[str, tuple | None] = {}

    def align(self, texts: list[str]) -> list[tuple | None]:
        """For each text, with a space before it: groups as text, tokens of either side, and pairs; None if bytes get lost."""
        return [next(self.spelled([t], [e.ids], [ids]), None) for t, e, ids in zip(
            texts, self.first.encode_batch_fast([" " + t for t in texts], add_special_tokens=False), self.second.encode(texts, num_threads=1))]

    def learn(self, words: list[str]) -> None:
        """Align new words, all in one text.  Those that end in white space would share it with the next space."""
        odd = [w for w in words if not w or w[-1].isspace()]
        self.words.update(zip(odd, self.align(odd)))
        words = list(set(words).difference(odd))
        text = " ".join(words)
        found = list(self.spelled(words, *([side] for side in (self.first.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids,
                                                               self.second.encode(text))))) if words else []
        # One word whose bytes get lost spoils the text, and each is aligned alone.
        self.words.update(zip(words, found or self.align(words)))

    def spelled(self, words: list[str], a: list, b: list) -> Iterator[tuple]:
        """What ``align`` finds for each word, from the tokens of all words together; nothing if those do not spell them."""
        raw = [b" " + w.encode() for w in words]
        if any(b"".join(map(table.__getitem__, ids[0])) != b"".join(raw) for table, ids in zip(self.bytes, (a, b))):
            return
        tokens = [np.array(ids[0], np.int64) for ids in (a, b)]
        ends = [np.cumsum(size[t]) for size, t in zip(self.sizes, tokens)]
        ranks = common(*ends)
        linked = np.searchsorted(self.pairs, tokens[0][ranks[0]] << 32 | tokens[1][ranks[1]]).astype("<i4").tobytes()
        # A group holds what lies between a common end and the one before.  Every word ends at a common end.
        until = (np.searchsorted(ends[0][ranks[0]], np.cumsum([len(w) for w in raw])) + 1).tolist()
        names = [list(map(self.names.__getitem__, ids[0])) for ids in (a, b)]
        cuts = [np.concatenate([[0], r + 1]).tolist() for r in ranks]
        groups = [f"{names[0][a]}|{names[1][b]}" if c - a == d - b == 1 else ",".join(names[0][a:c]) + "|" + ",".join(names[1][b:d])
                  for a, c, b, d in zip(cuts[0], cuts[0][1:], cuts[1], cuts[1][1:])]
        lo = 0
        for hi in until:
            yield ";".join(groups[lo:hi]), cuts[0][hi] - cuts[0][lo], cuts[1][hi] - cuts[1][lo], linked[4 * lo:4 * hi]
            lo = hi

    def describe(self, texts: list[str]) -> Iterator[tuple[int, int, str, bytes]]:
        """Tokens of either side, groups as text and pairs of each text; nothing where bytes get lost."""
        # Spaces at an end or after white space may share a token with it: such a text is aligned as it is.
        whole = [i for i, t in enumerate(texts) if t and re.search(r"(?:^|\s) | $", t)]
        split = [t.split(" ") if t else [] for t in texts]
        for i in whole:
            split[i] = []
        aligned = dict(zip(whole, self.align([texts[i] for i in whole])))
        if len(self.words) > WORDS_KEPT:
            self.words = first_half(self.words)
        new = list(set().union(*split) - self.words.keys())
        for lo, hi in text_runs(new, 1 << 19):
            self.learn(new[lo:hi])
        for i, words in enumerate(split):
            parts = [aligned[i]] if i in aligned else list(map(self.words.__getitem__, words))
            if not parts or None in parts:
                yield 0, 0, "", b""
                continue
            groups, n_a, n_b, pairs = zip(*parts)
            yield sum(n_a), sum(n_b), ";".join(groups), b"".join(pairs)


def align(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every text, and how usual each link is in the corpus.

    ``docs`` needs doc_id and text.  ``byte_level`` is the path of a
    byte-level tokenizers file (A), ``pieces`` of a sentencepiece model (B) that puts a
    space before a text; A gets one too.  Special tokens are not added, and
    their strings in a text are plain text.  Returns per row doc_id, n_a and
    n_b (tokens), n_groups, n_links (pairs of tokens that end at one byte),
    n_best (links as frequent, counted over all rows, as any that their B token has),
    count_sum (the sum over links of how often their pair is linked) and
    groups_sha256, the digest of the groups written as ``a1,a2|b1;a3|b2,b3``.
    A text that is null or empty or whose tokens do not spell it has no
    tokens: zeros and an empty digest.  Repeated rows count as often as they occur.
    """
    spark = docs.sparkSession
    with open(byte_level, encoding="utf-8") as f, open(pieces, "rb") as g:
        described = spark.sparkContext.broadcast({"models": (f.read(), g.read())})

    def aligner() -> Aligner:
        held = described.value
        if "built" not in held:  # a worker keeps what it learned for its next tasks
            held["built"] = Aligner(*held["models"])
        return held["built"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").fill_null("").to_pylist()
            for lo, hi in text_runs(texts, 1 << 21):
                n_a, n_b, groups, pairs = zip(*aligner().describe(texts[lo:hi]))
                ends = np.cumsum([0, *(len(p) // 4 for p in pairs)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(lo, hi - lo), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()),
                     pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(pairs), "<i4")))],
                    ["doc_id", "n_a", "n_b", "groups_sha256", "pairs"])

    linked = written(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        link, "doc_id long, n_a long, n_b long, groups_sha256 string, pairs array<int>"), "token-links")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(batch.column("pairs").flatten().to_numpy(), minlength=len(total))
            found[:len(total)] += total
            total = found
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["pair", "links"])

    # At most one row for each possible pair of the vocabularies, a few hundred thousand.
    counted = linked.select("pairs").mapInArrow(count, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links")).toPandas()
    possible = aligner().pairs
    links = np.zeros(len(possible), np.int64)
    links[counted["pair"].to_numpy(np.int64)] = counted["links"]
    second = possible & 0xFFFFFFFF
    most = np.zeros(int(second.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, second, links)
    usual = spark.sparkContext.broadcast((links, links == most[second]))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = batch.column("pairs").flatten().to_numpy()
            ends = np.cumsum(np.append(0, batch.column("pairs").value_lengths().to_numpy()))
            within = lambda values: pa.array(np.diff(np.append(0, np.cumsum(values[pairs], dtype=np.int64))[ends]))
            n = pa.array(np.diff(ends), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["doc_id", "n_a", "n_b"]).columns, n, n, within(usual.value[1]), within(usual.value[0]), batch.column("groups_sha256")],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return linked.mapInArrow(rate, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def align_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two public vocabularies, in the folder TOKENIZER_DIR names, meet in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return align(corpus(spark, tables), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


ship_by_value(__name__)
