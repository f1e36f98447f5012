"""Find license phrases and notices by voting along diagonals.

Hashes of all two consecutive words are joined to the positions where they
stand in the templates.  A hit votes for its diagonal, the offset between the
text and the template: a whole template found word by word puts all its votes
on one.  Words added or left out move the rest to a neighbouring diagonal, so
votes on near diagonals are merged into one span.  A span is then verified
in the order of the text: only a pair that stands later in the template than
all before it counts, and enough of the template's pairs must.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from facetrail.llm.store import corpus
from facetrail.llm.words import WordReader, text_buffers, windows
from facetrail.worker_code import ship_by_value

#: Everything but digits, letters and characters beyond ASCII parts words.
SEPARATORS = bytes(b for b in range(128) if not (48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123))

#: Phrases that count wherever their words stand consecutively, and the label of each.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Short declarations that name a license; they count like phrases, but only as notices.
DECLARATIONS = {
    "apache-2.0": ["apache license version 2", "apache license 2", "apache license v2", "apache software license version 2",
                   "apache software license 2", "apache version 2 0", "apache 2 0"],
    "mit": ["the mit license", "under mit license", "an mit license", "mit licensed", "identifier mit"],
    "bsd": ["bsd license", "bsd licensed", "bsd 2 clause", "bsd 3 clause", "2 clause bsd", "3 clause bsd"],
    "gpl": ["gnu gpl", "gpl license", "gpl version 2", "gpl version 3", "gpl v2", "gpl v3", "gpl 2 0", "gpl 3 0",
            "under gplv2", "under gplv3", "the gplv2", "the gplv3"],
    "creative-commons": ["creative commons attribution", "creative commons license", "creative commons zero", "under creative commons"],
    "mpl": ["mozilla public license", "mpl version 2 0", "mpl 2 0"],
    "isc": ["isc license", "isc licensed", "identifier isc"],
    "unlicense": ["the unlicense", "under unlicense", "identifier unlicense"],
}

#: Names that are words of other meanings too; they declare a license only after one of GRANTS.
SHORT_NAMES = {"mit": "mit", "gpl": "gpl", "isc": "isc", "bsd": "bsd", "mpl": "mpl"}
GRANTS = ("licensed under", "released under", "distributed under", "available under", "published under")

#: Clauses of common license texts; most of one must be present, in order.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache-2.0",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis "
    "without warranties or conditions of any kind either express or implied": "apache-2.0",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute "
    "sublicense and or sell copies of the software": "mit",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer "
    "in the documentation and or other materials provided with the distribution": "bsd",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software "
    "foundation": "gpl",
    "this work is licensed under a creative commons attribution": "creative-commons",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a compiled "
    "binary for any purpose commercial or non commercial and by any means": "unlicense",
}
LEAST_COVERED = 0.8
#: Words that a copy of a notice may have more or less than the notice itself.
MOST_SHIFT = 3


def pairs_of(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """The number of words of each text and the hashes of its consecutive word pairs."""
    reader = WordReader(SEPARATORS)
    for lo, hi, data, offsets in text_buffers(column):
        words = reader.read(data, offsets)
        keys, at = windows(words.hashes(), words.of_row, 2)
        cut = np.searchsorted(at, words.of_row)
        for row in range(hi - lo):
            yield int(words.of_row[row + 1] - words.of_row[row]), keys[cut[row]:cut[row + 1]]


def template_pairs(spark: SparkSession, phrases: dict, notices: dict) -> DataFrame:
    """(pair, template, label, exact, base, at, pairs): a row for every word pair of every template."""
    rows = []
    declared = {text.replace("license", spelling): label for label, texts in DECLARATIONS.items() for text in texts
                for spelling in ("license", "licence")}
    declared |= {f"{grant} {article}{name}": label for name, label in SHORT_NAMES.items() for grant in GRANTS for article in ("", "the ")}
    for exact, base, templates in ((True, True, phrases), (True, False, declared), (False, False, notices)):
        for text, label in templates.items():
            keys = next(pairs_of(pa.array([text])))[1].view(np.int64).tolist()
            rows += [(k, zlib.crc32(text.encode()), label, exact, base, i, len(keys)) for i, k in enumerate(keys)]
    return spark.createDataFrame(rows, "pair long, template long, label string, exact boolean, base boolean, at int, pairs int")


def rolling_pairs(docs: DataFrame) -> DataFrame:
    """(row, doc_id, n_words, place, pair) for every word pair of every text, and one row per text with a null pair."""
    def roll(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            ids, rows = batch.column("doc_id"), batch.column("row")
            for i, (n_words, keys) in enumerate(pairs_of(batch.column("text"))):
                held.append((i, n_words, keys))
                size += len(keys) + 1
                if size > 1 << 17 or i == len(ids) - 1:
                    lengths = np.array([len(k) + 1 for _, _, k in held])
                    take = pa.array(np.repeat([i for i, _, _ in held], lengths))
                    place = np.concatenate([np.arange(-1, n - 1) for n in lengths])
                    keys = np.concatenate([np.append(np.uint64(0), k) for _, _, k in held]).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [rows.take(take), ids.take(take), pa.array(np.repeat([n for _, n, _ in held], lengths), pa.int64()),
                         pa.array(place, pa.int64()), pa.array(keys, mask=place < 0)],
                        ["row", "doc_id", "n_words", "place", "pair"])
                    held, size = [], 0

    return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(
        roll, "row long, doc_id long, n_words long, place long, pair long")


def scan(docs: DataFrame, phrases: dict = PHRASES, notices: dict = NOTICES) -> DataFrame:
    """License phrases and notices of every document.

    ``docs`` needs doc_id and text; A-Z count as a-z.  Returns per row doc_id,
    n_words, n_base (places of ``phrases``), first_word and last_word (their
    smallest and largest start, null without any), base_labels, labels (those
    of declarations and notices too; sorted, joined by commas, empty if none) and score, the
    largest covered share of a template.  A null text is empty.
    """
    templates = template_pairs(docs.sparkSession, phrases, notices)
    # Templates are a few hundred rows that do not depend on the corpus.
    votes = (rolling_pairs(docs).join(F.broadcast(templates), "pair", "left")
             .where("template is not null or place < 0")
             .withColumn("diagonal", F.col("place") - F.col("at")))
    # A run of diagonals, each within reach of the one before, is one copy of a notice.
    near = W.partitionBy("row", "template").orderBy("diagonal")
    reach = F.when(F.col("exact"), 0).otherwise(MOST_SHIFT)
    opens = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(near) > reach, F.lit(True))
    runs = votes.withColumn("opens", opens.cast("int")).withColumn("span", F.sum("opens").over(near))
    before = W.partitionBy("row", "template", "span").orderBy("place", "at").rowsBetween(W.unboundedPreceding, -1)
    spans = (runs.withColumn("further", F.col("at") > F.coalesce(F.max("at").over(before), F.lit(-1)))
             .groupBy("row", "template", "span")
             .agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.first("label").alias("label"),
                  F.first("exact").alias("exact"), F.first("base").alias("base"), F.min("diagonal").alias("start"),
                  (F.count_if("further") / F.first("pairs")).alias("covered")))
    whole = F.col("exact") & (F.col("covered") == 1)
    base = whole & F.col("base")
    found = whole | (~F.col("exact") & (F.col("covered") >= LEAST_COVERED))
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return spans.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).alias("first_word"), F.max(F.when(base, F.col("start"))).alias("last_word"),
        labels(base).alias("base_labels"), labels(found).alias("labels"),
        F.coalesce(F.max(F.when(found, F.col("covered"))), F.lit(0.0)).alias("score")).drop("row")


def scan_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """License phrases and notices in all documents."""
    return scan(corpus(spark, tables))


ship_by_value(__name__)
