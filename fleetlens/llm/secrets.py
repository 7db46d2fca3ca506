"""Credentials in texts, told apart from widely copied examples by who holds them.

Positions are counted in code points.  Values never leave the operator, only their SHA-256.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import store

#: Kind, pattern, group that holds the value, and the least length of that group.  Kinds sort in this order.
KINDS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Long unlabelled values with letters and digits, kept only where a single owner has them.
OPAQUE = (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_-]{24,}={0,2}"
          r"(?![A-Za-z0-9+/_=-])")
_SPAN = "struct<start:int,kind:int,end:int,hash:string>"


def _spans(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    """All leftmost non-overlapping matches of ``pattern``, with their positions.

    The pieces between matches and the matches themselves alternate, so adding up their lengths
    gives the positions.
    """
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: F.length(m))
    pieces = F.zip_with(F.zip_with(F.transform(F.split(text, pattern, -1), lambda x: F.length(x)), found,
                                   lambda gap, size: F.struct(gap.alias("gap"), size.alias("size"))),
                        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)),
                        lambda p, value: F.struct(p["gap"].alias("gap"), p["size"].alias("size"), value.alias("value")))
    spans = F.aggregate(
        F.filter(pieces, lambda p: p["size"].isNotNull()),
        F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans")),
        lambda s, p: F.struct((s["at"] + p["gap"] + p["size"]).alias("at"), F.when(F.length(p["value"]) < least, s["spans"]).otherwise(
            F.concat(s["spans"], F.array(F.struct(
                (s["at"] + p["gap"]).alias("start"), F.lit(kind).alias("kind"),
                (s["at"] + p["gap"] + p["size"]).alias("end"), F.sha2(p["value"], 256).alias("hash"))))).alias("spans")),
        lambda s: s["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{_SPAN}>"))


def find_secrets(docs: DataFrame, max_example_owners: int = 1, id_col: str = "doc_id", owner_col: str = "source",
                 text_col: str = "text") -> DataFrame:
    """``(doc_id, secrets)`` for every row, ``secrets`` sorted by start, then kind.

    A secret has ``kind, start, end, hash`` and, counted over the whole corpus, the number of
    distinct ``owners`` and ``repositories`` (ids of one owner) that hold its value; ``live`` is
    true where at most ``max_example_owners`` owners do.  Matches of the named kinds always stay.
    Long values without a label (kind ``opaque``) are added outside them only where they are live,
    since a value that several owners have is an example, an identifier or a checksum.

    Null texts have no secrets; a null owner counts as one owner.  Repeated rows keep their number.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    named = F.concat(*[_spans(text, i, *k[1:]) for i, k in enumerate(KINDS)])
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(owner_col).alias("owner"), F.xxhash64(text).alias("text_key"),
                       named.alias("named"), _spans(text, len(KINDS), OPAQUE, 0, 0).alias("opaque"))
    outside = F.filter("opaque", lambda o: ~F.exists("named", lambda n: (n["start"] < o["end"]) & (o["start"] < n["end"])))
    rows = store(rows.withColumn("found", F.concat("named", outside)).drop("named", "opaque"))

    found = rows.select("doc_id", "text_key", "owner", F.inline("found"))
    holders = (found.select("hash", "owner", "doc_id").distinct().groupBy("hash", "owner").agg(F.count("*").alias("n"))
               .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories")))
    name = F.element_at(F.lit([k[0] for k in KINDS] + ["opaque"]), F.col("kind") + 1)
    live = F.col("owners") <= max_example_owners
    judged = (found.join(holders, "hash").where(live | (F.col("kind") < len(KINDS)))
              .groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set(F.struct(
                  "start", F.col("kind").alias("order"), name.alias("kind"), "end", "hash", "owners", "repositories",
                  live.alias("live")))).alias("secrets")))
    return rows.alias("r").join(judged.alias("j"), F.expr("r.doc_id <=> j.doc_id and r.text_key = j.text_key"), "left").select(
        "r.doc_id", F.coalesce("j.secrets", F.array().cast(judged.schema["secrets"].dataType)).alias("secrets"))


def span_list(secrets: Column) -> Column:
    """``kind:start:end`` of each secret, comma-joined."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
