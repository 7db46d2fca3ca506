"""Mixing of sources to target weights, dealt over output shards.

Every source is put in a random order and read from the start, again and again, until its target
is reached.  Runs of documents (blocks) are dealt to the shards by a splitting tree and shuffled
inside their shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fleetlens.llm.storage import store
from fleetlens.llm.text import WORD, word_count
from fleetlens.operators.prepare import global_rank

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SHARDS = 64
#: A source has LEVEL * LEVEL blocks; no running total covers more than LEVEL rows, or one block's documents.
LEVEL = 256


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to a table of ``(source_key, source_size)``.

    Sources take the weights in turn, in order of their key, and share the total size by weight.  A
    target stops at ``max_repeats`` times its source; what is left over is shared again by weight
    among the others until none is above.  Only sums reach the driver.
    """
    turn = F.element_at(F.lit(list(weights)), (F.col("turn") % len(weights) + 1).cast("int")).cast("double")
    table = store(global_rank(sizes, ["source_key"], "turn").select(
        "source_key", "source_size", turn.alias("weight"), (F.col("source_size") * float(max_repeats)).alias("most")))
    total, rate = table.agg(F.sum("source_size")).first()[0] or 0, 0.0
    while True:
        full = F.col("most") <= rate * F.col("weight")
        stopped, sharing = table.agg(F.sum(F.when(full, F.col("most")).otherwise(0.0)),
                                     F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        following = (total - stopped) / sharing if sharing else rate
        if following <= rate:
            return table.select("source_key", "source_size", F.least("most", F.col("weight") * rate).alias("target"))
        rate = following


def _before(group: list[str], order: str, value: str):
    w = W.partitionBy(*group).orderBy(order).rowsBetween(W.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(w), F.lit(0))


def deal_blocks(blocks: DataFrame, seed: int, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` to a table of blocks, given the columns that identify one.

    A node of the tree holds a number of blocks and halves it exactly; which blocks go left is a
    draw without replacement, so each source's quota splits by the multivariate hypergeometric
    distribution.  Halving one random order again and again gives just these draws: node ``k`` of
    ``m`` on a level holds the ranks from ``k * n / m`` to ``(k + 1) * n / m``, and the leaves are
    the shards.  Ranks come from counts per hash range, never from one sort of all blocks.
    """
    ids = blocks.columns
    drawn = blocks.withColumn("draw", F.xxhash64(F.lit(seed), F.lit("deal"), *ids)).withColumn(
        "range", F.shiftright("draw", 52))
    counts = drawn.groupBy("range").agg(F.count("*").alias("n"))
    # At most 4,096 ranges, whatever the number of blocks.
    ranges = counts.select("range", _before([], "range", "n").alias("before"), F.sum("n").over(W.partitionBy()).alias("all"))
    rank = F.col("before") + F.row_number().over(W.partitionBy("range").orderBy("draw", *ids))
    return (drawn.join(ranges, "range").withColumn("rank", rank)
            .select(*ids, F.expr(f"cast((rank * {shards} - 1) div all as int)").alias("shard")))


def plan_mix(docs: DataFrame, weights: tuple = WEIGHTS, max_repeats: int = MAX_REPEATS, shards: int = SHARDS,
             seed: int = 17, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
             whole: bool = False) -> DataFrame:
    """``docs`` with ``size, source_size, target, taken`` and ``copies``.

    Sizes count words; ``taken`` is how many words the mix takes from the document, repeats
    included, and ``copies`` says for each time it is read how many of its words are taken, in
    which ``shard`` and at which ``place`` there.  A source's taken words add up to its target,
    rounded: the last document is taken in part.  With ``whole`` it is taken whole or not at all,
    whichever is nearer to the target; only a first document of more than twice the target is
    still taken in part, as its source would have no text else.  Null sources are one source, last in order.
    Documents without words have no copies.  The same rows give the same mix again.  Columns that
    already have one of these names are replaced.
    """
    made = ["size", "source_size", "target", "taken", "copies"]
    draw = F.xxhash64(F.lit(seed), F.col(id_col))
    docs = docs.withColumns({
        "size": word_count(F.col(text_col)), "__draw": draw,
        "__source": F.when(F.col(source_col).isNull(), "b").otherwise(F.concat(F.lit("a"), F.col(source_col))),
        "__part": F.shiftright(draw, 56).cast("int"), "__block": F.shiftright(draw, 48).cast("int")})
    keys = ["__source", "__part", "__block"]
    blocks = store(docs.groupBy(*keys).agg(F.sum("size").alias("words")))
    parts = store(blocks.groupBy("__source", "__part").agg(F.sum("words").alias("part_words")))
    sources = source_targets(parts.groupBy(F.col("__source").alias("source_key")).agg(
        F.sum("part_words").alias("source_size")), weights, max_repeats).withColumnRenamed("source_key", "__source")
    parts = parts.withColumn("part_start", _before(["__source"], "__part", "part_words")).drop("part_words")
    read = F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("pass")
    placed = store(
        blocks.join(parts, ["__source", "__part"]).join(sources, "__source")
        .withColumn("block_start", F.col("part_start") + _before(["__source", "__part"], "__block", "words"))
        .drop("part_start", "words"))
    dealt = deal_blocks(placed.select("*", read).where(F.expr("pass * source_size + block_start < round(target)"))
                        .select(*keys, "pass"), seed, shards)
    shards_of = dealt.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("pass", "shard"))).alias("passes"))
    placed = placed.join(shards_of, keys, "left")

    start = F.col("block_start") + F.coalesce(F.sum("size").over(
        W.partitionBy(*keys).orderBy("__draw", id_col, "size").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))

    def words(repeat: Column) -> Column:
        before = repeat * F.col("source_size") + F.col("__start")
        left = F.round("target").cast("long") - before
        part = F.least(F.col("size"), left)
        return F.when((left > 0) & (2 * left >= F.col("size")), F.col("size")).when(before == 0, part).otherwise(0) if whole else part

    copies = F.filter(F.transform(F.coalesce("passes", F.array().cast("array<struct<pass:int,shard:int>>")), lambda p: F.struct(
        words(p["pass"]).cast("long").alias("words"),
        p["shard"].alias("shard"), F.xxhash64(F.lit(seed), F.lit("place"), F.col("__draw"), p["pass"]).alias("place"))),
        lambda c: c["words"] > 0)
    joined = docs.drop("source_size", "target", "taken", "copies").join(placed, keys, "left")
    return (joined.withColumn("__start", start).withColumn("copies", copies)
            .withColumn("taken", F.aggregate("copies", F.lit(0).cast("long"), lambda n, c: n + c["words"]))
            .select(*[c for c in docs.columns if c not in made and not c.startswith("__")], *made))


def write_order(mix: DataFrame, text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """One row per copy of :func:`plan_mix`, by shard and shuffled inside each.

    A copy taken in part has the first words of its text, white space between them unchanged, and
    its length in ``length_col`` if there is such a column.
    """
    rows = mix.select("*", F.inline("copies")).drop("copies", "target", "source_size", "taken")
    part = F.array_join(F.slice(F.regexp_extract_all(text_col, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)),
                                F.lit(1), F.col("words").cast("int")), "")
    cut = F.col("words") < F.col("size")
    rows = rows.withColumn(text_col, F.when(cut, part).otherwise(F.col(text_col)))
    if length_col in rows.columns:
        length = F.length(text_col).cast(rows.schema[length_col].dataType)
        rows = rows.withColumn(length_col, F.when(cut, length).otherwise(F.col(length_col)))
    return (rows
            .drop("size").repartition("shard").sortWithinPartitions("shard", "place").drop("place"))
