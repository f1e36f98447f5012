"""Mix overlapping sources to target weights.

Documents are aggregated by membership pattern, the set of sources that they
belong to.  A min-cost flow then routes each pattern's words to the quotas of
its sources; taking a pattern's words a second time costs more than a first,
a third more than a second, so repetition is spread where it is needed least.
Last, each pattern's amount is met by whole documents in a seeded order.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from facetrail.llm.store import corpus, text_key, written

#: Documents that share a stretch of the seeded order when a cut is searched.
DOCS_A_STRETCH = 1000


def targets_by_weight(sizes: dict, weights: dict, total: float, most_repeats: float) -> dict:
    """Shares of ``total`` by weight, none above ``most_repeats`` times its source's size.

    What a source cannot take is shared again by weight among the others.
    """
    targets, open_sources, left = {}, {s for s in sizes if sizes[s] > 0}, float(total)
    while open_sources:
        weight = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if left * weights[s] / weight > most_repeats * sizes[s]}
        if not full:
            targets |= {s: left * weights[s] / weight for s in open_sources}
            break
        targets |= {s: float(most_repeats * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return {s: targets.get(s, 0.0) for s in sizes}


def route(patterns: dict, targets: dict, most_repeats: int) -> dict:
    """Words to take from each pattern (a tuple of sources) so that every source's quota is met at least cost.

    Min-cost flow by cheapest augmenting paths.  The nodes are patterns and
    sources.  A pattern offers its size ``most_repeats`` times over, the k-th
    time at cost k; quotas that cannot be met are filled as far as possible.
    """
    flow = {(p, s): 0 for p in patterns for s in p}
    taken, needed = dict.fromkeys(patterns, 0), {s: round(t) for s, t in targets.items()}
    members = {s: [p for p in patterns if s in p] for s in targets}
    start = object()
    # Path costs come from the round a pattern is in, so filling rounds in order is cheapest first.
    for level in range(1, most_repeats + 1):
        while True:
            # Search back from unmet quotas: a source may get words of a pattern that another source gives up.
            reached, queue = {s: start for s in needed if needed[s] > 0}, deque(s for s in needed if needed[s] > 0)
            end = None
            while queue and end is None:
                source = queue.popleft()
                for p in members[source]:
                    if p in reached:
                        continue
                    reached[p] = source
                    if taken[p] < level * patterns[p]:
                        end = p
                        break
                    for other in p:
                        if other not in reached and flow[p, other] > 0:
                            reached[other] = p
                            queue.append(other)
            if end is None:
                break
            path, node = [], end
            while node is not start:
                path.append(node)
                node = reached[node]
            # path: pattern, source, pattern, source, ...; inner sources hand their words over.
            amount = min([level * patterns[end] - taken[end], needed[path[-1]],
                          *(flow[path[i + 1], path[i]] for i in range(1, len(path) - 1, 2))])
            taken[end] += amount
            needed[path[-1]] -= amount
            for i in range(0, len(path), 2):
                flow[path[i], path[i + 1]] += amount
                if i:
                    flow[path[i], path[i - 1]] -= amount
    return taken


def cuts(sized: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each pattern the last place of the seeded order up to which documents come closest to the wanted words.

    ``sized`` has pattern, place (0 to 1) and size; ``wanted`` has pattern,
    docs and extra, the words to take.  Sums over stretches of the order lead
    to the stretch that holds the cut, and only that one is sorted.  If its
    first document is already too large, the cut is where the stretch before ends.
    """
    stretches = F.greatest(F.lit(1), F.ceil(F.col("docs") / DOCS_A_STRETCH))
    placed = (sized.join(wanted, "pattern").where("extra > 0")
              .withColumn("stretch", F.floor(F.col("place") * stretches)))
    order = W.partitionBy("pattern").orderBy("stretch")
    found = (placed.groupBy("pattern", "stretch").agg(
                 F.sum("size").alias("words"), F.first("extra").alias("extra"), F.max("place").alias("last"))
             .withColumn("before", F.sum("words").over(order) - F.col("words")).withColumn("full", F.lag("last").over(order))
             .where("before < extra and before + words >= extra").select("pattern", "stretch", "before", "full"))
    # Rows at one place are copies of one row, and stay together.
    here = (placed.join(found, ["pattern", "stretch"])
            .groupBy("pattern", "stretch", "place").agg(F.sum("size").alias("size"), F.first("extra").alias("extra"), F.first("before").alias("before"), F.first("full").alias("full"))
            .withColumn("until", F.col("before") + F.sum("size").over(W.partitionBy("pattern", "stretch").orderBy("place"))))
    return here.groupBy("pattern").agg(
        F.coalesce(F.max(F.when(F.col("until") - F.col("size") / 2 <= F.col("extra"), F.col("place"))), F.first("full")).alias("cut"))


def word_count(text: str = "text") -> Column:
    """Words of the whole text, those between white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def placed(docs: DataFrame, sources: Column, seed: int) -> DataFrame:
    """``docs`` with text_key, pattern (its sources, sorted) and place (0 to 1) in the seeded order, in a struct ``mix``."""
    key = text_key()
    place = F.expr(f"shiftrightunsigned(xxhash64({int(seed)}L, doc_id, xxhash64(text)), 11) / {float(1 << 53)}D")
    return docs.withColumn("mix", F.struct(key.alias("text_key"), F.array_sort(F.array_distinct(sources)).alias("pattern"), place.alias("place")))


def quotas(sized: DataFrame, share: float, weights: tuple, most_repeats: int) -> DataFrame:
    """One row per pattern: how often its documents are taken (``rounds``), and up to which place once more (``cut``)."""
    groups = sized.groupBy("pattern").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect()
    patterns = {tuple(g.pattern or ()): g.size for g in groups}
    sizes: dict = {}
    for p, size in patterns.items():
        for s in p:
            sizes[s] = sizes.get(s, 0) + size
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = targets_by_weight(sizes, {s: weights[i % len(weights)] for i, s in enumerate(ordered)},
                                share * sum(patterns.values()), most_repeats)
    taken = route(patterns, targets, most_repeats)
    plan = []
    for g in groups:
        p = tuple(g.pattern or ())
        rounds, extra = divmod(taken[p], g.size) if g.size else (1, 0)
        first = (sizes[p[0]], targets[p[0]]) if p else (0, 0.0)
        plan.append((g.pattern, g.docs, rounds, extra, *first))
    wanted = sized.sparkSession.createDataFrame(
        plan, "pattern array<string>, docs long, rounds long, extra long, source_size long, target double")
    cut = written(cuts(sized, wanted.select("pattern", "docs", "extra")), "mix-cuts")
    return wanted.join(cut, "pattern", "left").select(F.col("pattern").alias("quota"), "rounds", "source_size", "target", "cut")


REPEATS = "rounds + coalesce(cast(mix.place <= cut as bigint), 0)"


def mix(docs: DataFrame, sources: Column, share: float = 1.5, weights: tuple = (3, 1, 2), most_repeats: int = 2,
        seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs doc_id and text; ``sources`` is an array of the sources
    that a row belongs to (null may be one).  Sources weigh ``weights`` in
    turn, by code point with null last, and share ``share`` times the words
    of the corpus.  Returns doc_id, sources, size, repeats, taken (size times
    repeats) and, for a document's first source, source_size and target.
    Rows with the same id and text are taken alike.  Patterns and quotas pass
    through the driver: they are a configuration, one number per source, and
    do not grow with the corpus.
    """
    sized = written(placed(docs, sources, seed).select("doc_id", "mix", word_count().alias("size")), "document-words")
    wanted = quotas(sized.select("mix.pattern", "mix.place", "size"), share, weights, most_repeats)
    return (sized.join(F.broadcast(wanted), F.col("mix.pattern").eqNullSafe(F.col("quota")))
            .withColumn("repeats", F.expr(REPEATS))
            .select("doc_id", F.col("mix.pattern").alias("sources"), "size", "source_size", "target", "repeats",
                    (F.col("size") * F.col("repeats")).alias("taken")))


def mixed_documents(docs: DataFrame, sources: Column, share: float = 1.5, weights: tuple = (3, 1, 2), most_repeats: int = 2,
                    seed: int = 0) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, as ``mix`` decides."""
    keyed = placed(docs.select(F.struct("*").alias("row"), "doc_id", "text", sources.alias("sources")), F.col("sources"), seed)
    sized = written(keyed.select("mix.pattern", "mix.place", word_count().alias("size")), "document-words")
    wanted = quotas(sized, share, weights, most_repeats)
    return (keyed.join(F.broadcast(wanted), F.col("mix.pattern").eqNullSafe(F.col("quota")))
            .select("row", F.explode(F.expr(f"array_repeat(0, cast({REPEATS} as int))"))).select("row.*"))


def mix_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document a mix of the corpus by source takes, repeats counted."""
    mixed = mix(corpus(spark, tables), F.array("source"))
    return mixed.select("doc_id", F.get("sources", F.lit(0)).alias("source"), "size", "source_size", "target", "taken", "repeats")
