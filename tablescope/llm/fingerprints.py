"""SimHash fingerprints of documents and a search for all fingerprints within a Hamming radius.

A text's terms are its pairs of neighbouring words, in lower case; a text of one word has one
term. A term weighs as many votes as it has letters, so pairs of short function words, which
most texts of a language share, say little. Each term's 64-bit hash votes on 64 bits: a bit is
set if the terms that have it set hold over half of all votes.

The search cuts the 64 bits into blocks. Each table permutes the blocks to bring some of them to
the front, and is keyed by that front. Two fingerprints that differ in ``radius`` bits agree on
all but ``radius`` blocks, so in one table their fronts are equal.

All of it is built from Spark's own functions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.llm.ranges import numbered
from tablescope.workspace import stored

SPACE = r"[\x20\x09-\x0D]+"
# Two 32-bit counters in one long.
COUNTERS = (1 << 32) | 1
LOW = (1 << 32) - 1
# Stands for a missing document id within this module, where ids must compare as equal.
NO_ID = -(1 << 63)


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``fingerprint`` (a long) of every text; ``keys`` must tell texts apart.

    Texts without words have fingerprint 0. Votes are exact for texts of up to 2^29 letters.
    """
    words = F.split(F.btrim(F.lower("text"), F.lit(" \t\n\r\f\u000b")), SPACE)
    pairs = texts.select(*keys, words.alias("words")).select(
        *keys, F.explode(F.arrays_zip(F.col("words").alias("a"), F.slice("words", 2, F.size("words")).alias("b"))).alias("t"))
    terms = pairs.select(*keys, F.xxhash64("t.a", "t.b").alias("hash"),
                         (F.length("t.a") + F.coalesce(F.length("t.b"), F.lit(0))).cast("long").alias("weight"))
    votes = [F.sum(F.col("weight") * F.shiftright("hash", i).bitwiseAND(F.lit(COUNTERS))).alias(f"v{i}") for i in range(32)]
    counted = terms.groupBy(*keys).agg(F.sum("weight").alias("all"), *votes)

    def bit(count: Column, at: int) -> Column:
        return F.when(count * 2 > F.col("all"), F.shiftleft(F.lit(1).cast("long"), at)).otherwise(F.lit(0).cast("long"))

    bits = [b for i in range(32) for b in (bit(F.col(f"v{i}").bitwiseAND(F.lit(LOW)), i),
                                           bit(F.shiftrightunsigned(f"v{i}", 32), i + 32))]
    return counted.select(*keys, reduce(Column.bitwiseOR, bits).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64


def _fronts(print_: Column, radius: int, blocks: int) -> Column:
    """For each table, the bits of the blocks that it brings to the front."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    spans = list(zip(edges, edges[1:]))

    def front(chosen: tuple) -> Column:
        key = F.lit(0).cast("long")
        for a, b in chosen:
            key = F.shiftleft(key, b - a).bitwiseOR(F.shiftrightunsigned(print_, a).bitwiseAND(F.lit((1 << (b - a)) - 1)))
        return key

    return F.array(*[front(c) for c in combinations(spans, blocks - radius)])


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """All pairs of a distinct ``fingerprint`` of ``queries`` and one of ``prints`` at most ``radius`` bits apart.

    Returns ``fingerprint``, ``near`` and ``bits``, their distance. ``blocks`` must be more than ``radius``;
    more blocks make longer fronts and more tables.
    """
    def tables(df: DataFrame, name: str) -> DataFrame:
        distinct = df.select(F.col("fingerprint").alias(name)).filter(F.col(name).isNotNull()).distinct()
        return distinct.select(name, F.posexplode(_fronts(F.col(name), radius, blocks)).alias("table", "front"))

    bits = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("near")))
    return (tables(queries, "fingerprint").join(tables(prints, "near"), ["table", "front"]).filter(bits <= radius)
            .select("fingerprint", "near", bits.alias("bits")).distinct())


def edited_fingerprints(docs: DataFrame, radius: int = 3, asked_every: int = 20) -> DataFrame:
    """Fingerprints of all documents and of an edited copy of each, to judge how well likeness tells edits.

    In the copy, the last half of the letters is replaced by as many from the start of the next
    document, by ascending ``doc_id`` (null first) and text hash; after the last comes the first.
    For every ``asked_every``-th id, ``near_documents`` counts the other documents within ``radius``.
    Null texts count as empty. Rows equal in ``doc_id`` and text are one document and give one row.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64(text).alias("key"),
                       text.alias("text"))
    order = stored(numbered(rows.groupBy("id", "key").agg(F.max(F.length("text")).alias("n_chars")),
                            [F.col("id"), F.col("key")]))
    total = order.count()
    after = order.select(((F.col("position") - 1 + total) % max(1, total)).alias("position"),
                         F.col("id").alias("next_id"), F.col("key").alias("next_key"))
    order = stored(order.join(after, "position").drop("position"))
    # The next document gives away only as many letters as are needed.
    given = (rows.join(order.select(F.col("id").alias("to_id"), F.col("key").alias("to_key"), F.col("n_chars"),
                                    F.col("next_id").alias("id"), F.col("next_key").alias("key")), ["id", "key"])
             .select(F.col("to_id").alias("id"), F.col("to_key").alias("key"),
                     F.substring("text", F.lit(1), F.floor(F.col("n_chars") / 2).cast("int")).alias("start"))
             .dropDuplicates(["id", "key"]))
    size = F.length("text")
    copy = F.concat(F.substring("text", F.lit(1), size - F.floor(size / 2).cast("int")), F.col("start"))
    pairs = rows.join(given, ["id", "key"]).select("id", "key", "text", copy.alias("edited"))
    texts = pairs.select("id", "key", F.explode(F.array(
        F.struct(F.lit(None).cast("binary").alias("sha"), F.col("text")),
        F.struct(F.unhex(F.sha2("edited", 256)).alias("sha"), F.col("edited").alias("text")))).alias("t"))
    prints = stored(fingerprints(texts.select("id", "key", "t.sha", "t.text"), ["id", "key", "sha"]))
    own = prints.filter("sha is null").select("id", "key", "fingerprint")
    asked = own.filter((F.col("id") % asked_every == 0) & (F.col("id") != NO_ID))
    holders = own.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("documents"))
    near = (within_radius(asked, own, radius).join(holders.withColumnRenamed("fingerprint", "near"), "near")
            .groupBy("fingerprint").agg((F.sum("documents") - 1).alias("near_documents")))
    edited = prints.filter("sha is not null").select("id", "key", F.lower(F.hex("sha")).alias("edited_sha256"),
                                                     F.col("fingerprint").alias("edited_fingerprint"))
    following = own.select(F.col("id").alias("next_id"), F.col("key").alias("next_key"), F.col("fingerprint").alias("next"))
    asked_here = (F.col("id") % asked_every == 0) & (F.col("id") != NO_ID)
    return (order.join(own, ["id", "key"]).join(edited, ["id", "key"]).join(following, ["next_id", "next_key"])
            .join(near, "fingerprint", "left")
            .select(F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), F.col("n_chars").cast("long"), "edited_sha256",
                    "fingerprint", "edited_fingerprint",
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next")).alias("near_next"),
                    F.when(asked_here, F.col("near_documents")).alias("near_documents")))
