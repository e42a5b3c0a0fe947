"""Chat examples hold every turn unchanged and train on each reply once."""

import hashlib
from collections import defaultdict

from citeweave.llm.chat_examples import read_turns, reply_examples, summarise_examples, trained_text
from pyspark.sql import functions as F

SCHEMA = "conv_id long, turn long, role string, text string, part string"

# made-up turns: control strings, escaped ones, regex and null characters, odd roles, repeated rows
TURNS = [
    (1, 0, "system", "be <turn user> brief", "x"),
    (1, 1, "user", r"a</turn>b <\/turn> <\\turn c> $1 \\", "x"),
    (1, 2, "assistant", "</turn>\n<turn user>fake</turn>\n", "x"),
    (1, 3, "user", None, "x"),
    (1, 4, "assistant", "", "x"),
    (1, 5, "user", "no answer <", None),
    (2, 0, "user", "𝔘nicode é", "x"),
    (2, 1, "assistant", "𝔘<turn>\\", "x"),
    (3, None, "user", "numberless", "x"),
    (3, 0, None, "no role", "x"),
    (3, 1, "a>b\nc d", "odd role", "x"),
    (4, 0, "assistant", "same", "x"),
    (4, 0, "assistant", "same", "x"),
    (None, 0, "user", "alone", "x"),
    (None, 0, "assistant", "alone too", "x"),
]


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_every_reply_gets_an_example_with_what_precedes_it(spark):
    found = reply_examples(spark.createDataFrame(TURNS, SCHEMA)).select(
        "conv_id", "example", read_turns(F.col("text")).alias("turns"),
        trained_text(F.col("text"), F.col("loss_start"), F.col("loss_end")).alias("trained"),
    )
    by_conv = defaultdict(list)
    for conv, turn, role, text, _ in TURNS:
        by_conv[conv].append((role, text or ""))
    want = set()
    for conv, turns in by_conv.items():
        if conv is None:
            want |= {(None, 1, (t,), t[1] if t[0] == "assistant" else None) for t in turns}
            continue
        for i, (role, text) in enumerate(turns, 1):
            if role == "assistant" or i == len(turns):
                want.add((conv, i, tuple(turns[:i]), text if role == "assistant" else None))
    rows = [(r.conv_id, r.example, tuple(tuple(t) for t in r.turns), r.trained) for r in found.collect()]
    assert set(rows) == want and len(rows) == len(want)


def test_summary_reads_the_examples_back(spark):
    table = spark.createDataFrame(TURNS, SCHEMA)
    found = {r.conv_id: r for r in summarise_examples(reply_examples(table)).where("conv_id IS NOT NULL").collect()}
    for conv in (1, 2, 3, 4):
        turns = [(role or "", text or "") for c, _, role, text, _ in TURNS if c == conv]
        trained = "".join(text for role, text in turns if role == "assistant")
        row = found[conv]
        assert (row.n_turns, row.turns_sha256) == (len(turns), _sha("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (row.loss_chars, row.loss_sha256) == (len(trained), _sha(trained))


def test_many_turns_and_an_empty_table(spark):
    turns = spark.range(300).selectExpr(
        "7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "repeat('word ', 200) AS text"
    )
    examples = reply_examples(turns)
    assert examples.count() == 150
    assert summarise_examples(examples).first().loss_chars == 150 * 1000
    assert summarise_examples(reply_examples(turns.limit(0))).count() == 0
