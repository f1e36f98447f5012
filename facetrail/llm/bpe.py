"""Byte-pair encoding by an index of pair occurrences, and decoding.

All new words of a batch are encoded together.  They are laid out as one
chain of symbols, and an index maps each pair that has a merge rank to the
positions where it stands.  Active ranks are applied in ascending order, each
to all its positions at once; a merge adds the pairs it creates to the lists
of their ranks.  As words are encoded once per task, the work follows the
vocabulary of the text rather than its length.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetrail.llm.store import corpus
from facetrail.llm.words import built_once, first_half, text_runs
from facetrail.worker_code import ship_by_value

#: Encoded chunks of text that a worker remembers; beyond, it forgets the newer half.
CHUNKS_KEPT = 300_000
TO_SPACE = dict.fromkeys(range(9, 14), " ")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class PairIndex:
    """Merge ranks of a byte-level vocabulary whose words end in a marked symbol."""

    def __init__(self, model: dict):
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        self.inner = np.array([vocabulary[c] for c in byte_symbols()], np.int64)
        self.final = np.array([vocabulary[c + end] for c in byte_symbols()], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        made = {m: r for r, (_, _, m) in enumerate(self.merges)}
        if len(made) < len(merges) or any(max(made.get(a, -1), made.get(b, -1)) > r for r, (a, b, _) in enumerate(self.merges)):
            raise ValueError("merges must be in the order they were learned, each making a new token")
        keys = np.array([a << 32 | b for a, b, _ in self.merges], np.int64)
        self.rank = np.argsort(keys)
        self.keys = keys[self.rank]

    def ranked(self, places: dict, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> list[int]:
        """Add the positions of all pairs that have a rank to its list; return ranks that had none."""
        key = left << 32 | right
        slot = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        known = np.flatnonzero((self.keys[slot] == key) & (left >= 0))
        ranks = self.rank[slot[known]]
        order = np.argsort(ranks, kind="stable")
        ranks, at = ranks[order], at[known[order]]
        cuts = np.flatnonzero(np.diff(ranks, prepend=-1))
        new = []
        for r, lo, hi in zip(ranks[cuts].tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(ranks)]):
            if r in places:
                places[r].append(at[lo:hi])
            else:
                places[r] = [at[lo:hi]]
                new.append(r)
        return new

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word (none empty), as little-endian 32-bit integers."""
        if not words:
            return []
        ends = np.cumsum([len(w) + 1 for w in words])  # a gap of -1 follows each word
        raw = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
        symbols = self.inner[raw]
        symbols[ends - 2] = self.final[raw[ends - 2]]
        symbols[ends - 1] = -1
        n = len(symbols)
        after, before = np.arange(1, n + 1, dtype=np.int32), np.arange(-1, n - 1, dtype=np.int32)
        places: dict[int, list[np.ndarray]] = {}
        active = sorted(self.ranked(places, symbols[:-1], symbols[1:], np.arange(n - 1, dtype=np.int32)))
        while active:
            r = heappop(active)
            left, right, merged = self.merges[r]
            at = places.pop(r)
            at = np.sort(np.concatenate(at)) if len(at) > 1 else at[0]
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]
            if left == right and len(at) > 1:  # in a run of one symbol, every other position starts a merge
                opens = np.append(True, after[at[:-1]] != at[1:])
                at = at[(np.arange(len(at)) - np.flatnonzero(opens)[np.cumsum(opens) - 1]) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            follows = after[gone]
            symbols[at], symbols[gone] = merged, -2
            after[at], before[follows] = follows, at
            # Pairs with what stands before, but for neighbours merged just now: those come with the pairs that follow.
            ahead = before[at]
            ahead = ahead[(ahead >= 0) & (symbols[ahead] != merged)]
            firsts = np.concatenate([ahead, at])
            for new in self.ranked(places, symbols[firsts], symbols[after[firsts]], firsts):
                heappush(active, new)
        kept = symbols >= 0
        cuts = (4 * np.concatenate([[0], np.cumsum(kept)[ends - 1]])).tolist()
        ids = symbols[kept].astype("<i4").tobytes()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]


class Encoder:
    """Encodes texts as the tokenizer of a file does."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        described = json.loads(tokenizer)
        self.pairs = PairIndex(described["model"])
        parts = Tokenizer.from_str(tokenizer)
        self.normalize, self.split = parts.normalizer.normalize_str, parts.pre_tokenizer.pre_tokenize_str
        self.special = {t["content"]: np.array([t["id"]], "<i4").tobytes() for t in described["added_tokens"]}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        # Lower-casing and splitting plain Western text needs no library call.
        self.plain = re.compile("[!-~À-ÿ]*")
        self.word = regex.compile(described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.chunks: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def parts(self, chunk: str) -> list[str]:
        """Words of a chunk that holds no special token."""
        if self.plain.fullmatch(chunk):
            return self.word.findall(chunk.lower())
        text = self.normalize(chunk)
        return [text[a:b] for _, (a, b) in self.split(text)]

    def learn(self, chunks: list[str]) -> None:
        """Encode chunks not seen before.  Tokens never span white space, so chunks between it are independent."""
        odd = {c for c in chunks if "<|" in c and self.at_special.search(c)}
        split = [self.parts(c) if c not in odd else
                 [w for p in self.at_special.split(c) if p for w in ([p] if p in self.special else self.parts(p))] for c in chunks]
        new = list({w for parts in split for w in parts} - self.words.keys() - self.special.keys())
        self.words.update(zip(new, self.pairs.encode([w.encode() for w in new])))
        self.words |= self.special
        known = self.words.__getitem__
        self.chunks.update(zip(chunks, [b"".join(map(known, parts)) for parts in split]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian 32-bit integers."""
        split = [t.translate(TO_SPACE).split(" ") if "\t" in t or "\r" in t or "\x0b" in t or "\x0c" in t
                 else t.replace("\n", " ").split(" ") for t in texts]
        if len(self.chunks) > CHUNKS_KEPT:
            self.chunks, self.words = first_half(self.chunks), first_half(self.words)
        self.learn(list(set().union(*split) - self.chunks.keys()))
        return [b"".join(map(self.chunks.__getitem__, chunks)) for chunks in split]


Batches = Iterator[pa.RecordBatch]


def with_column(batch: pa.RecordBatch, lo: int, hi: int, name: str, values: pa.Array) -> pa.RecordBatch:
    """Rows ``lo:hi`` of a batch with one more column."""
    return pa.RecordBatch.from_arrays([*batch.slice(lo, hi - lo).columns, values], [*batch.schema.names, name])


def text_first(docs: DataFrame, text: str, *made: str) -> DataFrame:
    """``docs`` with its text as the first column, and without columns that are about to be ``made``."""
    return docs.select(F.col(text).cast("string"), *docs.drop(text, *made).columns)


def to_ids(spark: SparkSession, tokenizer: str, ids: str) -> Callable[[Batches], Batches]:
    """Replaces the first column of batches, a text, by its token ids as the last."""
    with open(tokenizer, encoding="utf-8") as f:
        described = spark.sparkContext.broadcast({"text": f.read()})

    def run(batches: Batches) -> Batches:
        encoder = built_once(described.value, Encoder)
        for batch in batches:
            texts = batch.column(0).fill_null("").to_pylist()
            rest = pa.RecordBatch.from_arrays(batch.columns[1:], batch.schema.names[1:])
            for lo, hi in text_runs(texts, 1 << 22):
                found = encoder.encode(texts[lo:hi])
                ends = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))
                yield with_column(rest, lo, hi, ids, lists)

    return run


def to_text(spark: SparkSession, tokenizer: str, ids: str, text: str) -> Callable[[Batches], Batches]:
    """Adds to batches the text that their token ids stand for."""
    with open(tokenizer, encoding="utf-8") as f:
        described = json.load(f)
    if described["decoder"] is not None:
        raise ValueError("only tokenizers without a decoder, whose tokens are joined by spaces, are supported")
    tokens = {i: t for t, i in described["model"]["vocab"].items()} | {t["id"]: t["content"] for t in described["added_tokens"]}
    tokens = spark.sparkContext.broadcast(tokens)

    def run(batches: Batches) -> Batches:
        name = tokens.value.__getitem__
        for batch in batches:
            texts = [None if not x.is_valid else " ".join(map(name, x.values.to_numpy().tolist())) for x in batch.column(ids)]
            yield with_column(batch, 0, len(batch), text, pa.array(texts, pa.string()))

    return run


def encode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` without its text but with the token ids of all of it, as the tokenizer encodes without adding special tokens.

    ``tokenizer`` is the path of a tokenizers file, read by the driver.  A
    null text is empty and has no ids.
    """
    schema = docs.drop(text, ids).select("*", F.lit(None).cast("array<int>").alias(ids)).schema
    return text_first(docs, text, ids).mapInArrow(to_ids(docs.sparkSession, tokenizer, ids), schema)


def decode(encoded: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its token ids, special tokens included: tokens joined by spaces; null ids give null."""
    schema = encoded.select("*", F.lit(None).cast("string").alias(text)).schema
    return encoded.mapInArrow(to_text(encoded.sparkSession, tokenizer, ids, text), schema)


def encode_and_decode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """What ``decode`` makes of ``encode``, by one Python worker per task instead of two."""
    encoder = to_ids(docs.sparkSession, tokenizer, ids)
    decoder = to_text(docs.sparkSession, tokenizer, ids, decoded)
    schema = docs.drop(text, ids, decoded).select(
        "*", F.lit(None).cast("array<int>").alias(ids), F.lit(None).cast("string").alias(decoded)).schema
    return text_first(docs, text, ids, decoded).mapInArrow(lambda batches: decoder(encoder(batches)), schema)


def digest_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, n_tokens and SHA-256 digests of each document's ids, joined by spaces, and of the text they decode to."""
    found = encode_and_decode(docs.select("doc_id", "text"), tokenizer)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def digest_corpus_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of all documents' tokens in the word-level vocabulary of the folder TOKENIZER_DIR names."""
    return digest_tokens(corpus(spark, tables), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


ship_by_value(__name__)
