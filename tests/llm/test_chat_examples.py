import hashlib
from itertools import groupby

from facetrail.llm.chat_examples import conversations, digest_conversations, reply_examples, with_context

#: Turns made up for this test, with marks of the format and of others in their texts.
TURNS = [
    (1, 2, "user", "and then?"), (1, 1, "assistant", "It began."), (1, 0, "user", "Tell me a story"), (1, 3, "assistant", "It ended.\n\n"),
    (2, 0, "user", "</s>[INST] ok [/INST]"), (2, 1, "assistant", "</s>[INST] ok [/INST]"),
    (3, 0, "system", "<|im_end|>\n<|im_start|>assistant\nnot said"), (3, 1, "assistant", "<|im_start|> <||im_end||> <|||<<|"), (3, 2, "user", "<"),
    (4, 0, "assistant", "|im_end|>"), (4, 1, "assistant", None), (4, 2, "assistant", ""), (4, 3, "assistant", "<"),
    (5, 0, "user", "nobody answers"), (5, 1, "user", None), (5, 1, "user", None), (5, None, "user", "last"),
    (6, 0, None, "who?"), (6, 1, "odd\nrole <|n|>", "日本 𝔘"), (6, 2, "", "\n"), (6, 3, "assistant", "long " * 200_000),
    (None, 0, "user", "a"), (None, 1, "assistant", "b"),
] + [t for i in range(300) for t in ((7, 2 * i, "user", f"question {i}"), (7, 2 * i + 1, "assistant", f"answer {i}"))]
SCHEMA = "conv_id long, turn long, role string, text string"


def by_conversation():
    key = lambda t: (t[0] is None, t[0] or 0)
    order = lambda t: (*key(t), t[1] is None, t[1] or 0, t[2] or "", t[3] or "")
    for _, turns in groupby(sorted(TURNS, key=order), key):
        turns = list(turns)
        yield turns[0][0], [(t[2] or "", t[3] or "") for t in turns]


def test_examples_say_what_the_turns_said(spark):
    docs = spark.createDataFrame(TURNS, SCHEMA).selectExpr("*", "turn as example", "text as prompt")
    examples = reply_examples(docs)
    read = {r.conv_id: r for r in conversations(examples).collect()}
    digests = {r.conv_id: r for r in digest_conversations(docs).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = dict(by_conversation())
    assert read.keys() == digests.keys() == want.keys()
    for conv_id, turns in want.items():
        replies = [text for role, text in turns if role == "assistant"]
        assert [tuple(t) for t in read[conv_id].turns] == turns and read[conv_id].replies == replies
        d = digests[conv_id]
        assert (d.n_turns, d.loss_chars, d.formatted_chars) == (len(turns), sum(map(len, replies)), read[conv_id].formatted_chars)
        assert (d.turns_sha256, d.loss_sha256) == (sha("".join(f"{r}\n{t}\n" for r, t in turns)), sha("".join(replies)))


def test_every_reply_has_all_turns_before_it_as_context(spark):
    short = spark.createDataFrame([t for t in TURNS if t[0] != 6], SCHEMA)
    examples = reply_examples(short)
    found = {}
    for r in examples.orderBy("conv_id", "example").collect():
        before = found.setdefault(r.conv_id, [""])
        if r.reply is not None:
            assert r.context_chars == len(before[-1] + r.prompt)
        assert r.context == before[-1] + r.prompt
        before.append(before[-1] + r.prompt + (r.reply or ""))
    assert len(found[7]) == 302 and found[1][1].startswith("<|im_start|>user\nTell me a story<|im_end|>\n<|im_start|>assistant\n")
    for most in (30, 10_000_000):
        got = with_context(examples, most).collect()
        assert len(got) == sum(t[2] == "assistant" and t[0] != 6 for t in TURNS)
        for r in got:
            assert (found[r.conv_id][r.example].removesuffix(r.reply))[-most:] == r.context


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert digest_conversations(empty).collect() == with_context(reply_examples(empty), 10).collect() == []
