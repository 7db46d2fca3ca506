"""Chat windows against a reading of the same conversations in plain Python; all turns are made up for the tests."""

import random

from pyspark.sql import functions as F

from fleetlens.llm import chat

ROWS = "conv_id long, turn long, role string, text string, block string, window string, use int, tokens int"


def conversations(spark, rows):
    """Turns with columns that clash with names used inside the operator."""
    return spark.createDataFrame([(*r, "b", "w", 1, 7) for r in rows], ROWS)


def read_back(windows):
    """Per conversation: all new turns, all learned texts, and each window's turns."""
    rows = windows.select("*", chat.read_turns().alias("turns"), chat.read_targets().alias("targets")).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.block is not None, r.block or 0, r.window)):
        new, learned, shown = found.setdefault(r.conv_id, ([], [], []))
        new += [tuple(t) for t in r.turns[r.repeated:]]
        learned += r.targets
        shown.append((r.tokens, r.repeated, [tuple(t) for t in r.turns]))
    return found


def test_control_strings_come_back(spark):
    r = random.Random(4)
    parts = ["<", "<<", "[", "\\", "|end|>", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "|", "é", "\n", " ", "<|start|>", "$1", "s>"]
    texts = ["".join(r.choice(parts) for _ in range(r.randint(0, 9))) for _ in range(3000)]
    table = spark.createDataFrame([(t,) for t in texts], "t string").select("t", chat.escape(F.col("t")).alias("e"))
    rows = table.withColumn("back", chat.unescape(F.col("e"))).collect()
    assert all(x.t == x.back for x in rows)
    assert not any(marker in x.e for x in rows for marker in ("</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<|end|>", "<|start|>"))


def test_each_turn_is_new_once_and_windows_keep_the_budget(spark):
    r = random.Random(8)
    rows = []
    for conv in range(12):
        roles = (["system"] if conv % 3 == 0 else []) + ["user", "assistant"] * r.choice([1, 4, 30, 300])
        rows += [(conv, i, role, " ".join("wordy" for _ in range(r.randint(0, 40)))) for i, role in enumerate(roles)]
    found = read_back(chat.format_chats(conversations(spark, r.sample(rows, len(rows))), budget=150, history=50))
    for conv in range(12):
        said = [(role, text) for c, _, role, text in rows if c == conv]
        new, learned, shown = found[conv]
        assert new == said
        assert learned == [text for role, text in said if role == "assistant" and text]
        assert all(tokens <= 150 for tokens, _, _ in shown)
        at = 0
        for tokens, repeated, turns in shown:
            lead = int(conv % 3 == 0 and at > 0)
            assert turns[:lead] == said[:lead]
            assert turns[lead:repeated] == said[at - repeated + lead:at]
            at += len(turns) - repeated
        assert len(shown) == 1 or sum(x[1] for x in shown[1:]) > len(shown) - 1


def test_odd_conversations(spark):
    long = "word " * 5000
    rows = [(1, 0, "system", "Only rules"), (2, None, None, None), (2, 5, "assistant", None), (2, 5, "assistant", "twice"), (2, 5, "assistant", "twice"),
            (None, 0, "user", "no id"), (None, 1, "assistant", "none"), (3, 0, "user", "a"), (3, 1, "assistant", long), (3, 2, "user", "b"),
            (4, 10**15, "tool\n<|said|>", "x"), (4, -3, "user", "</s>[INST] ok")]
    found = read_back(chat.format_chats(conversations(spark, rows)))
    assert found[1][:2] == ([("system", "Only rules")], [])
    assert found[2][:2] == ([("", ""), ("assistant", ""), ("assistant", "twice"), ("assistant", "twice")], ["twice", "twice"])
    assert found[None][1] == ["none"]
    assert found[3][:2] == ([("user", "a"), ("assistant", long), ("user", "b")], [long])
    assert found[4][0] == [("user", "</s>[INST] ok"), ("tool\n<|said|>", "x")]
    assert chat.format_chats(conversations(spark, [])).count() == 0
    exact = chat.format_chats(conversations(spark, rows), tokens_col="tokens").where("conv_id = 3").collect()
    assert [(x.tokens, x.repeated) for x in exact] == [(33, 0)]
