"""Training examples from conversations, one for every assistant turn.

An example has all turns before a reply as its ``context``, and only the
text of its ``reply`` is trained on.  Contexts of one conversation are
beginnings of each other, so together they grow with the square of its
length; ``prompt`` is the part of a context that follows the reply before, and
``with_context`` leaves of each context as much as a model reads.

A turn reads ``<|im_start|>role``, a line break, the text and ``<|im_end|>``
with a line break.  So that no text can pass for such a mark, every ``<|`` in
a role or text gets another bar; taking one away restores it.  Everything
runs as built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

START, END, LINE_BREAK = "<|im_start|>", "<|im_end|>\n", "<|n|>"


def escaped(text: Column) -> Column:
    """The text with one more bar in every ``<|``; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\|+)", r"<|$1")


def restored(text: Column) -> Column:
    """What ``escaped`` was given."""
    return F.regexp_replace(text, r"<\|(\|+)", r"<$1")


def reply_examples(turns: DataFrame) -> DataFrame:
    """conv_id, example (from 1), context, context_chars, prompt and reply of every assistant turn.

    ``turns`` needs conv_id, turn, role and text; other columns take no part.
    Turns are in order of turn (null last), then role and text; repeated
    rows are turns of their own.  A null role or text is empty, and null ids
    are one conversation.  Each conversation has one more row without a
    reply, whose prompt closes the last one and holds the turns after it: its
    context is the whole formatted conversation.
    """
    order = [F.asc_nulls_last("turn"), F.asc("role"), F.asc("text")]
    before = W.partitionBy("conv_id").orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
    is_reply = F.coalesce(F.col("role") == "assistant", F.lit(False))
    head = F.concat(F.lit(START), F.regexp_replace(escaped(F.col("role")), "\n", LINE_BREAK), F.lit("\n"))
    size = F.length("head") + F.length("body") + len(END)
    placed = (turns.select("conv_id", "turn", "role", "text", is_reply.alias("is_reply"), head.alias("head"), escaped(F.col("text")).alias("body"))
              .withColumn("example", F.coalesce(F.count_if("is_reply").over(before), F.lit(0)) + 1)
              .withColumn("at", F.coalesce(F.sum(size.cast("long")).over(before), F.lit(0).cast("long"))))
    # The mark that closes a reply opens the next example, which every reply has.
    parts = F.when(F.col("is_reply"), F.array(
        F.struct("example", "at", F.col("head").alias("prompt"), F.col("body").alias("reply"), (F.col("at") + F.length("head")).alias("context_chars")),
        F.struct((F.col("example") + 1).alias("example"), F.col("at"), F.lit(END).alias("prompt"), F.lit(None).cast("string").alias("reply"),
                 F.lit(None).cast("long").alias("context_chars"))))
    others = F.array(F.struct("example", "at", F.concat("head", "body", F.lit(END)).alias("prompt"), F.lit(None).cast("string").alias("reply"),
                              F.lit(None).cast("long").alias("context_chars")))
    found = placed.select("conv_id", F.inline(F.coalesce(parts, others))).groupBy("conv_id", "example").agg(
        F.array_sort(F.collect_list(F.struct("at", "prompt"))).alias("prompts"), F.max("reply").alias("reply"),
        F.max("context_chars").alias("context_chars"), F.min("at").alias("first"))
    prompt = F.array_join("prompts.prompt", "")
    in_order = W.partitionBy("conv_id").orderBy("example")
    added = F.concat(F.coalesce(F.lag("reply").over(in_order), F.lit("")), "prompt")
    so_far = F.collect_list("added").over(in_order.rowsBetween(W.unboundedPreceding, W.currentRow))
    return (found.withColumn("prompt", prompt).withColumn("added", added)
            .select("conv_id", "example", F.array_join(so_far, "").alias("context"), "context_chars", "prompt", "reply"))


def with_context(examples: DataFrame, most_chars: int) -> DataFrame:
    """conv_id, example, context and reply of every reply; the context is cut to the last ``most_chars`` characters before it."""
    return examples.where("reply is not null").select("conv_id", "example", F.right("context", F.lit(most_chars)).alias("context"), "reply")


def conversations(examples: DataFrame) -> DataFrame:
    """What the examples say, read back: conv_id, turns (role and text, in order), replies (trained texts, in order) and formatted_chars."""
    reply = F.when(F.col("reply").isNotNull(), F.struct("example", "reply"))
    whole = examples.groupBy("conv_id").agg(F.array_sort(F.collect_list(reply)).alias("trained"), F.max_by("context", "example").alias("formatted"))
    said = lambda turn: F.substring_index(turn, "\n", 1)
    turns = F.transform(F.filter(F.split("formatted", r"<\|im_start\|>"), lambda t: t != ""), lambda t: F.struct(
        restored(F.regexp_replace(said(t), r"<\|n\|>", "\n")).alias("role"),
        restored(F.substring(t, F.length(said(t)) + 2, F.length(t) - F.length(said(t)) - 1 - len(END))).alias("text")))
    replies = F.transform("trained", lambda t: restored(t["reply"]))
    return whole.select("conv_id", turns.alias("turns"), replies.alias("replies"), F.length("formatted").cast("long").alias("formatted_chars"))


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation, from its examples: n_turns, loss_chars and formatted_chars, and digests of all turns and of the trained text."""
    read = conversations(reply_examples(turns))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("replies", "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
                       F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"), "formatted_chars")
