"""Conversations as training texts of limited length.

A conversation becomes one or more windows.  Running totals of the turns' tokens choose which
consecutive turns are new in a window; before them it repeats the conversation's system turn and a
limited number of earlier turns.  Only assistant turns that are new are learned from, so each
counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands before a turn's role, between role and text, and after the text.
START, SAID, END = "<|start|>", "<|said|>", "<|end|>"
#: These and other markers that tokenizers commonly read as control tokens must not come out of a text.
CONTROL = r"\|[a-z_]{1,20}\|>|/?s>|/?INST\]|/?SYS>>"
#: Turn numbers that are formatted together, a power of two; the last HISTORY_TURNS of them are also history of the next ones.
BLOCK = 256
HISTORY_TURNS = 8
#: Tokens that the markers and the role of a turn take.
TURN_TOKENS = 4


def escape(text: Column) -> Column:
    r"""Add a backslash behind the first character of every control string: ``</s>`` becomes ``<\/s>``.

    One that has backslashes there already gets one more, so :func:`unescape` restores every text.
    """
    return F.regexp_replace(text, rf"(<<|<|\[)(\\*)({CONTROL})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"(<<|<|\[)\\(\\*)({CONTROL})", "$1$2$3")


def estimated_tokens(text: Column) -> Column:
    """About as many tokens as subword vocabularies need: up to five letters, three digits or one symbol each."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,5}|\p{N}{1,3}|[^\s\p{L}\p{N}]"))


def _turns(rows: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str, tokens_col: str | None) -> DataFrame:
    role, text = (escape(F.coalesce(F.col(c).cast("string"), F.lit(""))) for c in (role_col, text_col))
    tokens = estimated_tokens(F.col("text")) if tokens_col is None else F.coalesce(F.col(tokens_col), F.lit(0))
    return rows.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text"),
        *([F.col(tokens_col)] if tokens_col else [])).select(
        "conv", F.shiftright("turn", BLOCK.bit_length() - 1).alias("block"), "turn", "role", "text", (tokens + TURN_TOKENS).cast("long").alias("tokens"))


def _later_system_turns(turns: DataFrame) -> DataFrame:
    """The system turn of each conversation that has more than one block, for all its later blocks."""
    blocks = turns.groupBy("conv", "block").agg(F.min(F.struct("turn", "role")).alias("first"))
    first = blocks.groupBy("conv").agg(F.min(F.struct("block", "first")).alias("start"), F.count("*").alias("n")).where(
        (F.col("n") > 1) & (F.col("start.first.role") == "system")).select("conv", F.col("start.first.turn").alias("turn"))
    system = (turns.where("role = 'system'").join(first.withColumnRenamed("turn", "at").withColumnRenamed("conv", "of"),
                                                  F.col("conv").eqNullSafe(F.col("of")) & F.col("turn").eqNullSafe(F.col("at")))
              .groupBy("conv").agg(F.min(F.struct("turn", "role", "text", "tokens")).alias("system"), F.min("block").alias("own")))
    later = blocks.select(F.col("conv").alias("of"), F.col("block").alias("later"))
    return (system.join(later, F.col("conv").eqNullSafe(F.col("of")) & ~F.col("later").eqNullSafe(F.col("own")))
            .select("conv", F.col("later").alias("block"), F.lit(0).alias("use"), "system.*"))


def format_chats(rows: DataFrame, budget: int = 2048, history: int = 512, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text", tokens_col: str | None = None) -> DataFrame:
    """Windows of at most ``budget`` tokens: ``conv_id, block, window, tokens, repeated, text, loss``.

    ``text`` holds whole turns, each as ``<|start|>role<|said|>text<|end|>``, the first ``repeated``
    of which stand in an earlier window too: the system turn, if the conversation starts with one,
    and up to ``history`` tokens of the turns before.  ``loss`` lists start and length, in code
    points of ``text``, of what a model learns to say.  ``block`` and ``window`` order the windows
    of a conversation.  Every turn is new in exactly one window.

    Tokens are estimated unless ``tokens_col`` has exact counts.  A turn is never cut: one that
    exceeds the budget has a window to itself, with the system turn.  Turns are ordered by number,
    then role and text; null roles and texts count as empty, turns without a number come first, and
    a null conversation id is a conversation like any other.  Repeated rows stay.  Conversations are
    split every 256 turn numbers, so a very long one spreads over many tasks.
    """
    turns = _turns(rows, conv_col, turn_col, role_col, text_col, tokens_col)
    # use: 0 the system turn, 1 history from the block before, 2 the block's own turns
    own, next_one = F.struct("block", F.lit(2).alias("use")), F.struct((F.col("block") + 1).alias("block"), F.lit(1).alias("use"))
    tail = F.coalesce((F.pmod("turn", F.lit(BLOCK)) >= BLOCK - HISTORY_TURNS) & (F.col("role") != "system"), F.lit(False))
    dealt = turns.select("conv", F.inline(F.when(tail, F.array(own, next_one)).otherwise(F.array(own))),
                         "turn", "role", "text", "tokens")
    blocks = dealt.unionByName(_later_system_turns(turns)).groupBy("conv", "block").agg(
        F.sort_array(F.collect_list(F.struct("use", "turn", "role", "text", "tokens"))).alias("turns"))

    # ends[i] is the number of tokens before turn i.  A system turn leads; the turns from fresh on are the block's own.
    ends = F.aggregate("turns.tokens", F.array(F.lit(0).cast("long")), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))
    own_lead = (F.col("turns")[0]["use"] == 2) & (F.col("turns")[0]["role"] == "system")
    blocks = blocks.withColumns({"ends": ends, "own_lead": own_lead.cast("int"), "fresh": F.size(F.filter("turns.use", lambda u: u < 2))})
    blocks = blocks.where(F.col("fresh") < F.size("turns")).withColumn(
        "lead", F.greatest("own_lead", (F.col("turns")[0]["use"] == 0).cast("int")))

    def tokens(first: Column, last: Column) -> Column:
        return F.element_at("ends", last + 1) - F.element_at("ends", first + 1)

    room = F.lit(budget) - tokens(F.lit(0), F.col("lead"))
    start = F.col("fresh") + F.col("own_lead")
    cuts = F.aggregate(
        F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: i > start), F.array(start),
        lambda cuts, i: F.when(tokens(F.element_at(cuts, -1), i + 1) > F.col("room") - history, F.concat(cuts, F.array(i))).otherwise(cuts))
    blocks = blocks.withColumn("room", room).withColumn("cuts", cuts)

    def window(first: Column, number: Column) -> Column:
        last = F.coalesce(F.get("cuts", number + 1), F.size("turns"))
        left = F.least(F.lit(history), F.col("room") - tokens(first, last))
        earlier = F.size(F.filter(F.sequence(F.lit(0), first), lambda i: (i >= F.col("lead")) & (i < first) & (tokens(i, first) <= left)))
        new_lead = F.when(number == 0, F.col("own_lead")).otherwise(0)
        return F.struct(number.alias("window"), (F.col("lead") - new_lead + earlier).alias("repeated"), F.concat(
            F.slice("turns", F.lit(1), F.col("lead")), F.slice("turns", first - earlier + 1, last - first + earlier)).alias("shown"))

    windows = blocks.select("conv", "block", F.inline(F.transform("cuts", window)))
    marked = F.transform("shown", lambda t: F.concat(F.lit(START), t["role"], F.lit(SAID), t["text"], F.lit(END)))
    mask = F.aggregate(
        F.transform("shown", lambda t, i: F.struct(
            (F.length(t["role"]) + len(START + SAID)).alias("head"), F.length(t["text"]).alias("length"),
            ((i >= F.col("repeated")) & (t["role"] == "assistant") & (t["text"] != "")).alias("learned"))),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda done, t: F.struct(
            (done["at"] + t["head"] + t["length"] + len(END)).alias("at"),
            F.when(t["learned"], F.concat(done["spans"], F.array(F.struct((done["at"] + t["head"]).alias("start"), t["length"].alias("length")))))
            .otherwise(done["spans"]).alias("spans")),
        lambda done: done["spans"])
    return windows.select(
        F.col("conv").alias(conv_col), "block", "window", F.aggregate("shown.tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("tokens"),
        "repeated", F.array_join(marked, "").alias("text"), mask.alias("loss"))


def read_turns(text: str | Column = "text") -> Column:
    """The turns of a window as ``(role, text)``, with control strings as they were."""
    parts = F.split(text, r"<\|end\|>", -1)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda part: F.struct(
        unescape(F.regexp_extract(part, r"(?s)^<\|start\|>(.*?)<\|said\|>", 1)).alias("role"),
        unescape(F.regexp_replace(part, r"(?s)^<\|start\|>.*?<\|said\|>", "")).alias("text")))


def read_targets(text: str | Column = "text", loss: str | Column = "loss") -> Column:
    """The texts under the loss mask of a window, with control strings as they were."""
    whole = F.col(text) if isinstance(text, str) else text
    return F.transform(loss, lambda s: unescape(F.substring(whole, s["start"] + 1, s["length"])))
