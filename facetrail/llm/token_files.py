"""Token ids in binary shards with an index by document key.

A shard file holds, in ascending key order, the bare ids of its documents,
followed by their offsets and keys and a minimal perfect hash over the keys:

* ids, 2 bytes each where the vocabulary allows it, else 4
* offsets (documents + 1) and keys, 8 bytes each
* the hash: levels of bits.  A key is placed at the first level where its bit
  is its own, and the number of bits set before it is its slot
* slots: a fingerprint of the key, and the first document of that key and the
  one after its last, 4 bytes each
* a footer with the size of every part

Looking up a key reads a few bits, one slot and two offsets, however many
documents there are; the fingerprint turns away keys that the shard lacks.
"""

from __future__ import annotations

import json
import os
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from facetrail.llm.store import corpus, text_key, written
from facetrail.llm.words import built_once, first_half, mix, text_runs
from facetrail.worker_code import ship_by_value
from facetrail.workspace import new_folder

#: Encoded words that a worker remembers, about 200 bytes each.
PIECES_KEPT = 1_200_000
SLOT = np.dtype([("mark", "<u4"), ("first", "<u4"), ("end", "<u4")])
SECTIONS = ("ids", "offsets", "keys", "bits", "levels", "slots")


class PerfectHash:
    """Distinct 64-bit keys to the numbers below their count, about 3 bits a key."""

    def __init__(self, bits: np.ndarray, levels: np.ndarray):
        self.bits, self.levels = bits, levels  # 64-bit words; first word of each level, and the end
        self.before = np.cumsum(np.append(0, np.bitwise_count(bits)), dtype=np.int64)

    @staticmethod
    def place(keys: np.ndarray, level: int, words: int) -> np.ndarray:
        return (mix(keys ^ mix(np.full(1, level + 1, np.uint64))) % np.uint64(64 * words)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        bits, levels = [], [0]
        while len(keys):
            words = 1 + len(keys) // 64 * 3 // 2
            at = cls.place(keys, len(levels) - 1, words)
            own = np.bincount(at, minlength=64 * words) == 1
            bits.append(np.packbits(own, bitorder="little").view("<u8"))
            levels.append(levels[-1] + words)
            keys = keys[~own[at]]
        return cls(np.concatenate(bits) if bits else np.zeros(0, "<u8"), np.array(levels, "<i8"))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for some of the keys that were not in the set."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (first, end) in enumerate(zip(self.levels, self.levels[1:])):
            at = self.place(keys[left], level, int(end - first))
            word, bit = first + (at >> 6), (at & 63).astype(np.uint64)
            own = (self.bits[word] >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(self.bits[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[own]] = (self.before[word] + below)[own]
            left = left[~own]
        return found


def marks(keys: np.ndarray) -> np.ndarray:
    """32-bit fingerprints, independent of the places that the hash gives."""
    return (mix(keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype("<u4")


class ShardWriter:
    """Writes one shard, document by document in key order; a null key comes last and is not indexed."""

    def __init__(self, path: str, dtype: str):
        self.files, self.path = FileSystem.from_uri(path)
        self.files.create_dir(posixpath.dirname(self.path), recursive=True)
        self.out, self.dtype = self.files.open_output_stream(self.path), dtype
        self.lengths, self.keys = [], []

    def add(self, key: int | None, ids: np.ndarray) -> None:
        self.out.write(ids.astype(self.dtype).tobytes())
        self.lengths.append(len(ids))
        self.keys.append(key)

    def close(self) -> None:
        keyed = np.array([k for k in self.keys if k is not None], np.int64)
        distinct, first, count = np.unique(keyed, return_index=True, return_counts=True)
        distinct = distinct.view(np.uint64)
        index = PerfectHash.build(distinct)
        slots = np.zeros(len(distinct), SLOT)
        at = index.slots(distinct)
        slots["mark"][at], slots["first"][at], slots["end"][at] = marks(distinct), first, first + count
        parts = [np.cumsum([0, *self.lengths], dtype="<i8"), keyed.astype("<i8"), index.bits, index.levels, slots]
        for part in parts:
            self.out.write(part.tobytes())
        footer = json.dumps({"dtype": self.dtype, "sizes": [sum(self.lengths) * np.dtype(self.dtype).itemsize, *(p.nbytes for p in parts)]}).encode()
        self.out.write(footer + len(footer).to_bytes(4, "little"))
        self.out.close()


class Shard:
    """An open shard."""

    def __init__(self, path: str):
        files, inner = FileSystem.from_uri(path)
        with files.open_input_file(inner) as f:
            data = f.read_buffer()
        size = int.from_bytes(data[len(data) - 4:].to_pybytes(), "little")
        footer = json.loads(data[len(data) - 4 - size:len(data) - 4].to_pybytes())
        dtypes = dict(zip(SECTIONS, (footer["dtype"], "<i8", "<i8", "<u8", "<i8", SLOT)))
        at = 0
        for name, n in zip(SECTIONS, footer["sizes"]):
            setattr(self, name, np.frombuffer(data[at:at + n], dtypes[name]))
            at += n
        self.index = PerfectHash(self.bits, self.levels)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each key its first document and the one after its last; both 0 for a key that is not there."""
        keys = keys.astype(np.int64).view(np.uint64)
        slot = self.index.slots(keys)
        held = slot >= 0
        entry = self.slots[slot[held]]
        held[held] = entry["mark"] == marks(keys[held])
        entry = self.slots[slot[held]]
        first, end = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        first[held], end[held] = entry["first"], entry["end"]
        return first, end

    def document(self, i: int) -> np.ndarray:
        return self.ids[self.offsets[i]:self.offsets[i + 1]]


class PieceEncoder:
    """Encodes whole texts with a byte-level tokenizer, each distinct word once.

    A token never goes on over a space that follows another character, so a
    text can be cut there and words can share one call.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core, on which more threads only wait
        self.tokenizer = Tokenizer.from_str(tokenizer)
        space = self.tokenizer.encode(" ", add_special_tokens=False).tokens[0]
        self.opens = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.opens[[i for t, i in self.tokenizer.get_vocab().items() if t.startswith(space)]] = True
        self.pieces: dict[str, bytes] = {}

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, pieces: set[str]) -> None:
        """Encode new words as they stand after a space."""
        odd = [p for p in pieces if p.split() != [p]]  # empty or with white space
        self.pieces.update(zip(odd, (i.tobytes() for i in self.ids([" " + p for p in odd]))))
        plain = list(pieces.difference(odd))
        for lo in range(0, len(plain), 20_000):
            run = plain[lo:lo + 20_000]
            ids = self.ids([" " + " ".join(run)])[0]
            cuts = (4 * np.append(np.flatnonzero(self.opens[ids]), len(ids))).tolist()
            raw = ids.tobytes()
            self.pieces.update(zip(run, [raw[a:b] for a, b in zip(cuts, cuts[1:])], strict=True))

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text as 32-bit integers."""
        # A space after other white space may share its token: such a text is encoded as it is.
        whole = [i for i, t in enumerate(texts) if re.search(r"\s ", t)]
        split = [t.split(" ") for t in texts]
        heads = self.ids([s[0] for s in split])
        heads_of = dict(zip(whole, self.ids([texts[i] for i in whole])))
        for i in whole:
            split[i] = [""]
        if len(self.pieces) > PIECES_KEPT:
            self.pieces = first_half(self.pieces)
        new = set().union(*(s[1:] for s in split)) - self.pieces.keys()
        if new:
            self.learn(new)
        known = self.pieces.__getitem__
        for i, (head, words) in enumerate(zip(heads, split)):
            yield heads_of[i] if i in heads_of else np.frombuffer(head.tobytes() + b"".join(map(known, words[1:])), "<u4")


def write_shards(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0,
                 shards: int | None = None) -> DataFrame:
    """Encode every text and write shards below ``folder``, storage that all executors share.

    ``docs`` needs doc_id and text, ``tokenizer`` is the path of a tokenizers
    file.  ``end_id`` follows each document; a null text is empty.  Documents
    are in ascending doc_id order over all shards, null ids last and equal ids by their text's
    hash.  Returns one row per shard: path, docs, tokens and start, the ids of
    all shards before it.  A task that runs again writes a new file; the
    result names the files of the attempts that counted.  Spark sizes the
    shards unless their number is given.
    """
    with open(tokenizer, encoding="utf-8") as f:
        described = docs.sparkSession.sparkContext.broadcast({"text": f.read()})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shard = None
        for batch in batches:
            if shard is None and len(batch):
                encoder = built_once(described.value, PieceEncoder)
                path = f"{folder}/ids-{uuid.uuid4().hex}.bin"
                shard = ShardWriter(path, "<u2" if len(encoder.opens) <= 1 << 16 else "<u4")
                first = batch.slice(0, 1)
            keys, texts = batch.column("doc_id").to_pylist(), batch.column("text").fill_null("").to_pylist()
            for lo, hi in text_runs(texts, 1 << 22):
                for key, ids in zip(keys[lo:hi], encoder.encode(texts[lo:hi])):
                    shard.add(key, np.append(ids, np.uint32(end_id)))
        if shard is not None:
            shard.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([path]), pa.array([len(shard.keys)], pa.int64()), pa.array([sum(shard.lengths)], pa.int64()),
                 pa.array([shard.keys[0]], pa.int64()), first.column("text_key")], ["path", "docs", "tokens", "first_id", "first_key"])

    order = [F.asc_nulls_last("doc_id"), F.asc("text_key")]
    found = written(docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text")
                     .repartitionByRange(*[shards] * bool(shards), *order).sortWithinPartitions(*order)
                     .mapInArrow(write, "path string, docs long, tokens long, first_id long, first_key long"), "token-shards")
    # One row per shard: the only place where all of them meet.
    before = W.orderBy(F.asc_nulls_last("first_id"), "first_key").rowsBetween(W.unboundedPreceding, -1)
    return found.select("path", "docs", "tokens", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def read_documents(shards: DataFrame) -> DataFrame:
    """Every document of the shards: doc_id, start (the ids of all documents before it), n_tokens and ids_crc32.

    Keyed documents are found through the shard's index.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                shard = Shard(path)
                keys = np.unique(shard.keys)
                first, end = shard.find(keys)
                documents = [(k, i) for k, a, b in zip(keys.tolist(), first.tolist(), end.tolist()) for i in range(a, b)]
                documents += [(None, i) for i in range(len(shard.keys), len(shard.offsets) - 1)]
                at = np.array([i for _, i in documents])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k for k, _ in documents], pa.int64()), pa.array(start + shard.offsets[at]),
                     pa.array(shard.offsets[at + 1] - shard.offsets[at]),
                     pa.array([zlib.crc32(shard.document(i).astype("<u4").tobytes()) for i in at], pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    # Given a number, Spark does not merge the few small rows into one task.
    return shards.select("path", "start").repartition(max(1, shards.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def store_corpus_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token ids of all documents, in the byte-level vocabulary of the folder TOKENIZER_DIR names, and read them back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_documents(write_shards(corpus(spark, tables), tokenizer, new_folder(spark, "token-ids")))


ship_by_value(__name__)
