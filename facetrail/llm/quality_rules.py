"""Quality rules for documents and for the hosts that they come from.

Rules judge each document by its words, symbols and lines.  The share of a host's documents that
fail is then shrunk towards the share of all hosts, so that a host of few
documents is not condemned by chance, and documents of a host that mostly
fails are rejected too.  Everything runs as built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facetrail.llm.store import corpus, written

WORD = r"[^\x20\x09-\x0D]+"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Symbols such as # or | per hundred words, and lines per hundred that repeat another.
MOST_SYMBOLS_PERCENT = 10
MOST_DUP_LINES_PERCENT = 34


def window_hashes(words: Column) -> Column:
    """A hash for each three consecutive words."""
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                         lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) >= 3, hashes).otherwise(F.array().cast("array<bigint>"))


def measures(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words of the whole text (null: none)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    found = docs.withColumn("_words", F.regexp_extract_all(text, F.lit(f"({WORD})")))
    found = found.withColumn("_windows", window_hashes(F.col("_words")))
    # Equal windows are neighbours once sorted; each then marks its three words.
    order = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    found = found.withColumn("_order", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), order))
    same = lambda x, i, step: F.coalesce(F.get("_order", i + step)["h"] == x["h"], F.lit(False))
    again = F.array_sort(F.transform(F.filter("_order", lambda x, i: same(x, i, -1) | same(x, i, 1)), lambda x: x["i"]))
    found = found.withColumn("_again", again)
    covered = F.aggregate(
        "_again", F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")))["n"]
    return found.select(
        *docs.columns,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Parameters of the beta distribution whose mean and variance the hosts' failure rates have."""
    row = hosts.agg(F.avg(F.col("failed") / F.col("docs")).alias("mean"),
                    F.var_pop(F.col("failed") / F.col("docs")).alias("variance")).first()
    mean = min(max(row.mean or 0.0, 0.001), 0.999)
    # With one host, or hosts that all agree, the prior weighs as much as 1000 documents.
    strength = min(mean * (1 - mean) / max(row.variance or 0.0, 1e-9) - 1, 1000.0)
    strength = max(strength, 1.0)
    return mean * strength, (1 - mean) * strength


def judge(docs: DataFrame, host: str = "source", most_failed: float | None = None, carried: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The measures of every document and the verdicts ``base_failed``, ``failed`` and ``kept``.

    ``docs`` needs text, the host column and the ``carried`` columns, which the
    result has as the struct ``row``, one per row of ``docs``.  ``base_failed`` holds with fewer than
    50 words or when over half of them are repeated; ``failed`` also with over
    one symbol to ten words or when over a third of the lines repeat another.
    A document that passes is still rejected when its host's shrunk failure
    rate exceeds ``most_failed``, by default the middle between the mean of the
    prior and 1: such a host is nearer to failing throughout than to the
    others.  A null host is a host of its own.
    """
    measured = written(
        measures(docs.select(F.struct(*carried).alias("row"), F.col(host).alias("host"), "text")).drop("text")
        .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS)
                    | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
        .withColumn("failed", F.col("base_failed") | (100 * F.col("n_symbols") > MOST_SYMBOLS_PERCENT * F.col("n_words"))
                    | (100 * F.col("n_dup_lines") > MOST_DUP_LINES_PERCENT * F.col("n_lines"))), "quality-measures")
    hosts = written(measured.groupBy("host").agg(F.count("*").alias("docs"), F.count_if("failed").alias("failed")),
                    "host-failures")
    failures, passes = beta_prior(hosts)
    if most_failed is None:
        most_failed = (1 + failures / (failures + passes)) / 2
    rates = hosts.select(F.col("host").alias("rated"),
                         ((F.col("failed") + failures) / (F.col("docs") + failures + passes)).alias("host_failure_rate"))
    return (measured.join(rates, F.col("host").eqNullSafe(F.col("rated")), "left").drop("rated")
            .withColumn("kept", ~F.col("failed") & (F.col("host_failure_rate") <= most_failed)))


def keep_good(docs: DataFrame, host: str = "source") -> DataFrame:
    """The rows of ``docs`` that the rules keep."""
    return judge(docs, host, carried=tuple(docs.columns)).where("kept").select("row.*")


def judge_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Quality measures and verdicts of all documents, with their source as the host."""
    return judge(corpus(spark, tables)).select("row.doc_id", "*").drop("row")
