"""Delete runs of lines that already occur earlier in a corpus.

Lines become numbers, and the places where they stand are sorted as suffixes of their
documents by prefix doubling: from the ranks of all runs of h lines, one distributed sort of
pairs of ranks gives the ranks of all runs of 2h lines. Only lines that occur twice take part,
as no other line can lie in a repeated run.

All suffixes that begin with the same run form an interval of that order, whose common prefix
is at least the run. Two ranks name it, even if its length is no power of two: that of its
first and that of its last h lines. In every interval the earliest place keeps its lines, and
all others lose them. The intervals looked at are those of the shortest runs with
``min_words`` words, ending or starting at any line. Together they cover every longer
repeated run to its last line, so maximal runs go as a whole, and ranks are needed for at most
``min_words`` lines.

Lines are compared without white space at their ends. Blank lines are skipped and stay.
"Earlier" goes by ``doc_id``, null last, then by line. Rows equal in ``doc_id`` and text count
as one document and all keep the same lines. Null texts stay null; a text that loses all its
lines becomes empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.llm.mixing import word_count
from tablescope.llm.ranges import numbered
from tablescope.operators.columns import col, quote
from tablescope.workspace import stored

DOCUMENT = ["doc_id", "text_key"]


def _lines(docs: DataFrame) -> DataFrame:
    """Every non-blank line: document, ``place`` among its non-blank lines, ``line`` (from 0), two hashes, ``words``."""
    trimmed = F.transform(F.split("text", "\n"), lambda x, i: F.struct(
        i.alias("line"), F.btrim(x, F.lit(" \t\r\f\u000b")).alias("content")))
    # The text's hash comes first, or it would be worked out again for every line.
    held = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"),
                       F.filter(trimmed, lambda x: x["content"] != "").alias("held"))
    held = held.select(*DOCUMENT, F.posexplode("held").alias("place", "it"))
    return held.select(*DOCUMENT, "place", "it.line", F.xxhash64("it.content").alias("hash"),
                       F.xxhash64(F.lit(1), "it.content").alias("hash2"), word_count(F.col("it.content")).alias("words"))


def _ranked(rows: DataFrame, by: list[str], name: str) -> DataFrame:
    """Add the rank of ``by`` in the order of its distinct values, from 1."""
    ranks = numbered(rows.select(*by).distinct(), [F.col(c) for c in by], name)
    return rows.join(stored(ranks.withColumn(name, F.col(name) + 1)), by)


def repeated_lines(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """Lines to delete: ``doc_id``, ``text_key`` (hash of the text), ``gone`` (line numbers from 0)."""
    lines = stored(_lines(docs))
    common = lines.groupBy("hash", "hash2").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1").drop("rows")
    rows = _ranked(lines.join(stored(common), ["hash", "hash2"]).dropDuplicates([*DOCUMENT, "place"]),
                   ["hash", "hash2"], "rank0").drop("hash", "hash2")
    # Neighbouring lines that both take part have the same difference of place and row number.
    rows = rows.withColumn("stretch", F.col("place") - F.row_number().over(
        Window.partitionBy(*DOCUMENT).orderBy("place")))
    along = Window.partitionBy(*DOCUMENT, "stretch").orderBy("place")
    level = 0
    while 2 << level <= min_words:
        after = F.coalesce(F.lead(f"rank{level}", 1 << level).over(along), F.lit(0))
        rows = stored(_ranked(rows.withColumn("after", after), [f"rank{level}", "after"], f"rank{level + 1}")
                      .drop("after"))
        level += 1
    runs = (rows.withColumn("total", F.sum("words").over(along))
            .withColumn("next_lines", F.collect_list("line").over(along.rowsBetween(0, min_words - 1)))
            .withColumn("run", F.array_compact(F.array(*[_run(n, min_words, along) for n in range(1, min_words + 1)])))
            .select(*DOCUMENT, "place", "next_lines", F.explode("run").alias("run"))
            .select(*DOCUMENT, "place", F.slice("next_lines", 1, F.col("run.lines")).alias("gone"), "run"))
    runs = stored(runs.select("*", F.struct(F.col("doc_id").isNull().alias("last"), *DOCUMENT, "place").alias("at")))
    first = runs.groupBy("run").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows")).filter("rows > 1")
    return (runs.join(stored(first.drop("rows")), "run").filter("at > first")
            .groupBy(*DOCUMENT).agg(F.array_distinct(F.flatten(F.collect_list("gone"))).alias("gone")))


def _run(lines: int, min_words: int, along) -> Column:
    """The interval of the run of ``lines`` lines from here, or null.

    It must have ``min_words`` words, and fewer without its first or without its last line.
    """
    level = lines.bit_length() - 1
    here = F.col("total") - F.col("words")
    end = F.lead("total", lines - 1).over(along)
    without_last = F.lead("total", lines - 2).over(along) if lines > 1 else here
    tight = (without_last - here < min_words) | (end - F.col("total") < min_words)
    return F.when((end - here >= min_words) & tight, F.struct(
        F.lit(lines).alias("lines"), F.col(f"rank{level}").alias("first"),
        F.lead(f"rank{level}", lines - (1 << level)).over(along).alias("last")))


def without_repeated_lines(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """``docs`` with later copies of repeated runs deleted from ``text``, and ``lines_deleted`` added.

    Other columns come through whatever their names; one called ``lines_deleted`` is replaced.
    """
    # Whether each line goes, up to the last that does, so that a line is looked up by its number.
    none, each = F.lit(-1), F.array_sort("gone")
    marks = F.flatten(F.zip_with(F.concat(F.array(none), F.slice(each, 1, F.size("gone") - 1)), each, lambda before, line:
                                 F.concat(F.array_repeat(F.lit(False), line - before - 1), F.array(F.lit(True)))))
    gone = repeated_lines(docs, min_words).select(
        F.col("doc_id").alias("gone_id"), F.col("text_key").alias("gone_key"), marks.alias("gone_marks"),
        F.size("gone").alias("n_gone"))
    row = docs.select(F.struct(*map(col, docs.columns)).alias("row"))
    found = row.join(gone, F.col("row.doc_id").cast("long").eqNullSafe(F.col("gone_id"))
                     & (F.xxhash64("row.text") == F.col("gone_key")), "left")
    kept = F.array_join(F.filter(F.split("row.text", "\n"),
                                 lambda x, i: ~F.coalesce(F.get("gone_marks", i), F.lit(False))), "\n")
    text = F.when(F.col("n_gone").isNull(), F.col("row.text")).when(kept.rlike(r"\S"), kept).otherwise("")
    return found.select(*[text.alias(c) if c == "text" else F.col(f"row.{quote(c)}")
                          for c in docs.columns if c != "lines_deleted"],
                        F.coalesce("n_gone", F.lit(0)).alias("lines_deleted"))
