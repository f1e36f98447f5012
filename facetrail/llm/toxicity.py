"""Score documents for toxicity with boosted trees over dense text features.

A lexicon of abusive words and word beginnings is learned from labelled
documents: those that are far more frequent in toxic than in other text.
Each document is then described by lexicon densities, by how often lexicon
words stand near a second-person pronoun, and by rates of capitals,
punctuation and disguised words.  Gradient-boosted trees turn these into a
score, and isotonic regression makes the score a probability.  Half of the
documents that it is fitted on were kept from the trees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facetrail.llm.store import corpus, written
from facetrail.llm.words import WordReader, text_buffers
from facetrail.worker_code import ship_by_value

#: At most about so many labelled documents are used to learn from.
MOST_LABELLED = 50_000
#: A lexicon entry stands in at least so many toxic documents, and in so many
#: times as large a share of toxic documents as of others.
LEAST_TOXIC_DOCS, LEAST_RATIO = 4, 8.0
#: Of those, the lexicon keeps so many at most.
LEXICON_SIZE = 5000
#: Whole words and words' first bytes are entries, so that inflected and compound forms count.
BEGINNINGS = (None, 4, 5, 6)
NEAR_WORDS = 4
#: Second-person pronouns of English, French, German and Spanish.
SECOND_PERSON = ("you your yours yourself u tu toi ton ta tes te vous votre vos du dich dir dein deine deiner ihr euch euer "
                 "usted ustedes ti tus vosotros")
FEATURES = ("entries", "entry_density", "beginnings", "beginning_density", "near_second_person", "densest",
            "capitals", "shouted_words", "exclamations", "punctuation", "disguised", "log_words")
SEPARATORS = bytes(b for b in range(128) if not (48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123))


def unit_hashes(words) -> list[np.ndarray]:
    """Hashes of every word and of its beginnings, kept apart by kind."""
    return [words.hashes(k) + np.uint64(k or 0) for k in BEGINNINGS]


def learn_lexicon(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of abusive words, and of abusive word beginnings, from rows of text and label."""
    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, reader = batch.column("label").to_numpy(), WordReader(SEPARATORS)
            for lo, hi, data, offsets in text_buffers(batch.column("text")):
                words = reader.read(data, offsets)
                toxic: dict[int, list] = {0: [], 1: []}
                kinds = unit_hashes(words)
                for row in range(hi - lo):
                    own = slice(words.of_row[row], words.of_row[row + 1])
                    toxic[int(labels[lo + row] > 0)].append(np.unique(np.concatenate(
                        [k[own] & ~np.uint64(1) | np.uint64(i > 0) for i, k in enumerate(kinds)])))
                for label, found in toxic.items():
                    if found:
                        unit, docs = np.unique(np.concatenate(found), return_counts=True)
                        yield pa.RecordBatch.from_arrays([pa.array(unit.view(np.int64)), pa.array(np.full(len(unit), label)), pa.array(docs)],
                                                         ["unit", "label", "docs"])

    total = labelled.agg(F.count_if(F.col("label") > 0).alias("toxic"), F.count_if(F.col("label") == 0).alias("other")).first()
    if not total.toxic or not total.other:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    counted = (labelled.select("text", F.col("label").cast("double")).mapInArrow(units, "unit long, label long, docs long")
               .groupBy("unit").agg(F.sum(F.when(F.col("label") == 1, F.col("docs")).otherwise(0)).alias("toxic"),
                                    F.sum(F.when(F.col("label") == 0, F.col("docs")).otherwise(0)).alias("other")))
    ratio = (F.col("toxic") / total.toxic) / ((F.col("other") + 0.5) / total.other)
    best = (counted.where((F.col("toxic") >= LEAST_TOXIC_DOCS) & (ratio >= LEAST_RATIO))
            .orderBy(F.desc(F.col("toxic") * F.log(ratio)), "unit").limit(LEXICON_SIZE))
    found = np.sort(np.array([r.unit for r in best.select("unit").collect()], np.int64).view(np.uint64))
    return found[found & np.uint64(1) == 0], found[found & np.uint64(1) == 1]


def within(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return sorted_values[np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)] == values


def describe(docs: DataFrame, lexicon: tuple[np.ndarray, np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` without the text but with its ``features``, an array of doubles named in FEATURES."""
    whole, begun = lexicon
    kept = docs.drop(text).columns
    schema = docs.select(*kept, F.lit(None).cast("array<double>").alias("features")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(SEPARATORS)
        classes = np.zeros((256, 4), np.int64)  # letters, capitals, exclamation marks, other signs
        classes[[*range(65, 91), *range(97, 123), *range(192, 256)], 0] = 1
        classes[65:91, 1] = classes[[33], 2] = 1
        classes[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)], 3] = 1
        pronouns = SECOND_PERSON.encode()
        pronouns = np.sort(reader.read(np.frombuffer(pronouns, np.uint8), np.array([0, len(pronouns)])).hashes())
        for batch in batches:
            rows = []
            for lo, hi, data, offsets in text_buffers(batch.column(0)):
                words = reader.read(data, offsets)
                kinds = unit_hashes(words)
                entry = within(whole, kinds[0] & ~np.uint64(1))
                beginning = np.zeros(len(entry), bool)
                for k in kinds[1:]:
                    beginning |= within(begun, k | np.uint64(1))
                hit = entry | beginning
                second = within(pronouns, kinds[0])
                sums = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(classes[data], axis=0)])
                letters, capitals = (sums[words.end, i] - sums[words.start, i] for i in (0, 1))
                length = words.end - words.start
                shouted = (capitals == length) & (length > 2)
                # A digit inside a word of letters, or single letters parted by signs.
                signs = np.append(data, 32)[words.end]
                joined = (length == 1) & (signs > 32) & (signs < 65) & (signs != 44) & (signs != 46)
                disguised = ((letters > 1) & (letters < length)) | joined
                for row in range(hi - lo):
                    a, b = words.of_row[row], words.of_row[row + 1]
                    n = max(1, b - a)
                    at = np.flatnonzero(hit[a:b])
                    you = np.flatnonzero(second[a:b])
                    near = (np.searchsorted(you, at + NEAR_WORDS, "right") > np.searchsorted(you, at - NEAR_WORDS)).sum() if len(you) else 0
                    # The most entries among 50 consecutive words: a passage in a long document.
                    densest = (np.searchsorted(at, at + 50) - np.arange(len(at))).max(initial=0)
                    of_text = (sums[offsets[row + 1]] - sums[offsets[row]]).tolist()
                    size = max(1, int(offsets[row + 1] - offsets[row]))
                    n_entries, n_begun = int(entry[a:b].sum()), int(beginning[a:b].sum())
                    rows.append([n_entries, n_entries / n, n_begun, n_begun / n, near, densest, of_text[1] / max(1, of_text[0]),
                                 shouted[a:b].sum() / n, of_text[2] / size, of_text[3] / size, disguised[a:b].sum() / n, np.log1p(b - a)])
            values = pa.array(np.array(rows, np.float64).ravel())
            features = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * len(FEATURES)), values)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], features], [*kept, "features"])

    return docs.select(text, *kept).mapInArrow(run, schema)


def train(labelled: DataFrame, fold: Column):
    """(lexicon, trees, calibration) from rows of text and label (0 or 1).

    ``fold`` deals rows 0 to 3: the lexicon comes from folds 0 and 1, the
    trees from all but 3, the calibration from 2 and 3.  Returns no trees if there
    is only one label to learn from.
    """
    rows = written(labelled.select("text", F.col("label").cast("double"), fold.alias("fold")), "labelled-texts")
    lexicon = learn_lexicon(rows.where("fold < 2"))
    described = written(describe(rows, lexicon), "labelled-features").select("label", "fold", array_to_vector("features").alias("vector"))
    if described.where("fold != 3").select("label").distinct().count() < 2:
        return lexicon, None, None
    trees = GBTClassifier(featuresCol="vector", labelCol="label", maxDepth=3, maxIter=15, stepSize=0.3, seed=7).fit(
        described.where("fold != 3"))
    scored = trees.transform(described.where("fold >= 2")).select("label", vector_to_array("probability")[1].alias("raw"))
    calibration = None if scored.isEmpty() else IsotonicRegression(featuresCol="raw", labelCol="label").fit(scored)
    return lexicon, trees, calibration


def score(docs: DataFrame, model) -> DataFrame:
    """``docs`` without the text, with ``score``, the probability that the text is toxic, and ``predicted`` (0 or 1).

    The score is mostly the calibrated one; a small share of the trees' own
    keeps documents apart that calibration puts on one step.
    """
    lexicon, trees, calibration = model
    described = describe(docs, lexicon)
    if trees is None:
        return described.withColumn("score", F.lit(0.0)).withColumn("predicted", F.lit(0)).drop("features")
    found = trees.transform(described.withColumn("vector", array_to_vector("features")))
    found = found.withColumn("raw", vector_to_array("probability")[1])
    if calibration is not None:
        found = calibration.setPredictionCol("calibrated").transform(found)
    else:
        found = found.withColumn("calibrated", F.col("raw"))
    value = F.greatest(F.lit(0.0), F.least(F.lit(1.0), 0.9 * F.col("calibrated") + 0.1 * F.col("raw")))
    return (found.withColumn("score", value).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
            .select(*docs.drop("text").columns, "score", "predicted"))


def score_labelled_corpus(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted for all of ``docs`` (doc_id, text), learned from ``labels`` (doc_id, toxic).

    A fifth of the documents, by a checksum of their id, is held out: their
    labels are never read.  Of the others at most about MOST_LABELLED are
    used, chosen by a hash of the id.  A null text is empty.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    known = labels.where(~held_out & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("label"))
    share = min(1.0, MOST_LABELLED / max(1, known.count()))
    draw = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 20))
    # MOST_LABELLED bounds what is broadcast here.
    labelled = docs.select("doc_id", "text").join(F.broadcast(known.where(draw < int(share * (1 << 20)))), "doc_id")
    model = train(labelled, F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(4)))
    return score(docs.select("doc_id", held_out.alias("held_out"), "text"), model)


def score_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels table."""
    return score_labelled_corpus(corpus(spark, tables), spark.read.parquet(f"{tables}/labels.parquet"))


ship_by_value(__name__)
