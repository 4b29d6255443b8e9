"""Ingest of upload folders: headed CSV files of sales lines and labelled messages.

Files are read with Spark's splittable line reader, so a large file is spread
over many tasks. Exact line numbers come from each split's start offset: lines
are counted per (file, split), the counts of earlier splits of the same file are
added, and a row's index within its split completes the number. Lines are then
parsed with Spark's own CSV parser (``from_csv``) and validated by column
expressions; valid ones become typed rows and the rest go to a quarantine table
with a reason. No file content passes through the driver or sits in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Header line of sales files, and of labelled message files.
SALES_HEADER = "date,date_block_num,shop_id,item_id,item_price,item_cnt_day"
POSTS_HEADER = "id,keyword,location,text,target"
# Only these extensions are data, in any letter case.
CSV_OR_TXT = "*.{[cC][sS][vV],[tT][xX][tT]}"

INTEGER = r"^\s*[+-]?[0-9]+\s*$"
DECIMAL = r"^\s*[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\s*$"
# Field content never seen in real data, so empty fields read as "" and absent ones as null.
_NO_NULL_TEXT = "\u0000\u0001"


def _relative_name(path: Column, base: str) -> Column:
    """Path relative to ``base``, whatever URI scheme the listing reports."""
    base = base.rstrip("/")
    if base.startswith("file:"):
        base = base[len("file:"):].lstrip("/")
        base = "/" + base
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))  # the listing encodes paths
    return F.substr(decoded, F.locate(base + "/", decoded) + len(base) + 1)


def read_lines(spark: SparkSession, folder: str, glob: str | None = CSV_OR_TXT,
               relative_to: str | None = None, recursive: bool = True) -> DataFrame:
    """``(file_name, line_no, line, _blk)``: numbered lines of the files under ``folder``.

    Only a line feed ends a line; a carriage return before it is removed.
    ``file_name`` is the path relative to ``relative_to`` (default: ``folder``);
    ``_blk`` is the start offset of the split a line was read from.
    """
    reader = spark.read.option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    raw = reader.text(folder).select(
        "value", F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_blk"))
    return number_lines(raw, relative_to or folder)


def number_lines(raw: DataFrame, base: str) -> DataFrame:
    """Number the lines of a line-mode file scan ``(value, file_path, _blk)``.

    Rows of one split are consecutive within their task, so a row's index in its
    split is its id minus the split's smallest id. Per-split counts are small
    (one row per split), and a running sum over a file's splits gives each
    split's first line number.
    """
    rows = raw.select(_relative_name(F.col("file_path"), base).alias("file_name"), "_blk",
                      F.regexp_replace("value", r"\r\z", "").alias("line"),
                      F.monotonically_increasing_id().alias("_id"))
    splits = rows.groupBy("file_name", "_blk").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = F.sum("_n").over(Window.partitionBy("file_name").orderBy("_blk")
                              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = splits.select("file_name", "_blk", "_first", F.coalesce(before, F.lit(0)).alias("_before"))
    return rows.join(offsets, ["file_name", "_blk"]).select(
        "file_name", (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("int").alias("line_no"),
        "line", "_blk")


def csv_fields(text: Column, n: int) -> Column:
    """Struct ``_f1.._f{n+1}`` of a CSV record's fields, as strings.

    Double quotes group, a doubled quote is one quote. Empty fields are ``""``
    and missing ones null, so a record has exactly n fields when ``_f{n}`` is set
    and ``_f{n+1}`` is not.
    """
    schema = ", ".join(f"_f{i} string" for i in range(1, n + 2))
    opts = {"nullValue": _NO_NULL_TEXT, "emptyValue": "", "quote": '"', "escape": '"',
            "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    return F.from_csv(text, schema, opts)


# Where a CSV reader stands after a part of a record: at the start of a field, in an unquoted field,
# inside quotes, or after a quote that may close them. BEGIN and RESUME stand before the first part.
FIELD, PLAIN, QUOTED, CLOSED, BEGIN, RESUME = range(6)


def _read_parts(text: Column, begin: int) -> Column:
    """Read a record as its parts between quote characters: struct of the final ``state`` and the ``commas`` that separate.

    A quote opens a quoted field only at the start of a field; elsewhere in an unquoted field it
    is an ordinary character. Two quotes inside quotes are one.
    """
    def read(seen: Column, part: Column) -> Column:
        state = seen["state"]
        after_quote = (F.when(state.isin(FIELD, CLOSED, RESUME), QUOTED).when(state == QUOTED, CLOSED)
                       .when(state == BEGIN, FIELD).otherwise(PLAIN))
        outside = after_quote != QUOTED
        commas = F.length(part) - F.length(F.replace(part, F.lit(","), F.lit("")))
        return F.struct(
            F.when((part == "") | ~outside, after_quote).when(part.endswith(","), FIELD).otherwise(PLAIN).alias("state"),
            (seen["commas"] + F.when(outside, commas).otherwise(0)).alias("commas"))

    start = F.struct(F.lit(begin).alias("state"), F.lit(0).alias("commas"))
    return F.aggregate(F.split(text, '"', -1), start, read)


def csv_field_count(text: Column) -> Column:
    """Number of CSV fields: commas outside quoted sections, plus one."""
    return _read_parts(text, BEGIN)["commas"] + 1


def csv_field(f: Column, count: Column, i: int) -> Column:
    """Field ``i`` (1-based) as text: ``""`` when empty, null when the record is shorter."""
    return F.when(count >= i, F.coalesce(f.getField(f"_f{i}"), F.lit("")))


def _strip(c: Column) -> Column:
    """Remove surrounding white space (any of the six ASCII white-space characters)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _first_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line_no") == 1).select("file_name", F.col("line").alias("_header"))


def sales_lines(spark: SparkSession, folder: str, relative_to: str | None = None) -> DataFrame:
    """Numbered lines of the sales files of a folder: .csv/.txt names with the sales header."""
    return lines_of_headed_files(read_lines(spark, folder, CSV_OR_TXT, relative_to), SALES_HEADER)


def lines_of_headed_files(lines: DataFrame, header: str) -> DataFrame:
    """Lines of the files whose first line is ``header`` (files hold one upload each)."""
    headed = _first_lines(lines).where(F.col("_header") == header).select("file_name")
    return lines.join(headed, "file_name", "left_semi")


def parse_sales(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed sales rows and quarantined lines from numbered lines of sales files.

    Blank lines and repeated header lines are skipped. A data line is valid with
    exactly six fields, fields 2-4 empty or an integer, fields 5-6 empty, ``NA``
    or a decimal number (surrounding spaces allowed in numbers). Empty and
    ``NA`` become null; the date is kept as written. Returns ``(rows, quarantine)``
    where quarantine is ``(file_name, line_no, line, reason)``.
    """
    data = lines.where((F.trim("line") != "") & (F.col("line") != SALES_HEADER) & (F.col("line_no") > 1))
    f, count = F.col("_f"), F.col("_n")
    parsed = data.select("file_name", "line_no", "line", csv_fields(F.col("line"), 6).alias("_f"),
                         csv_field_count(F.col("line")).alias("_n"))
    names = SALES_HEADER.split(",")
    ints, reals = names[1:4], names[4:6]

    def field(i: int) -> Column:
        return csv_field(f, count, i)

    checks = [(count != 6, "field count")]
    typed = {names[0]: field(1)}
    for i, name in enumerate(ints, start=2):
        v = field(i)
        as_int = _strip(v).try_cast("int")
        ok = (v == "") | (v.rlike(INTEGER) & as_int.isNotNull())
        checks.append((~ok, f"{name} not an integer"))
        typed[name] = F.when(v != "", as_int)
    for i, name in enumerate(reals, start=5):
        v = field(i)
        ok = (v == "") | (v == "NA") | v.rlike(DECIMAL)
        checks.append((~ok, f"{name} not a number"))
        as_real = _strip(v).try_cast("double")
        typed[name] = F.when((v != "") & (v != "NA"), as_real)
    reason = None
    for bad, why in checks:
        reason = F.when(bad, why) if reason is None else reason.when(bad, why)
    judged = parsed.select("*", reason.alias("reason"))
    rows = judged.where(F.col("reason").isNull()).select(
        "file_name", "line_no", *[typed[n].alias(n) for n in names])
    quarantine = judged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return rows, quarantine


def read_raw_csv_folder(spark: SparkSession, folder: str, columns: Sequence[str],
                        relative_to: str | None = None) -> DataFrame:
    """Every .csv/.txt file of a folder as ``(file_name, line_no, *columns)`` raw text.

    The first line of each file is its header; later copies of it and blank lines
    are skipped. Fields split by CSV rules; missing trailing fields are null,
    extra ones dropped, empty fields null, others kept as written.
    """
    lines = read_lines(spark, folder, CSV_OR_TXT, relative_to)
    headers = _first_lines(lines)
    body = lines.where(F.col("line_no") > 1).join(headers, "file_name") \
        .where((F.col("line") != F.col("_header")) & (F.col("line") != ""))
    n = len(columns)
    parsed = body.select("file_name", "line_no", csv_fields(F.col("line"), n).alias("_f"),
                         csv_field_count(F.col("line")).alias("_n"))
    out = []
    for i, c in enumerate(columns, start=1):
        v = csv_field(F.col("_f"), F.col("_n"), i)
        out.append(F.when(v != "", v).alias(c))
    return parsed.select("file_name", "line_no", *out)


def _running(df: DataFrame, name: str, within: Column, of_split: Column, before) -> DataFrame:
    """Add ``name``, carried along each file in two levels, so that no window spans a file.

    ``within`` runs over the lines of a split. ``of_split`` sums a split up in one value, and
    ``before`` turns a window over a file's earlier splits (one row each) into what they leave.
    """
    local = df.withColumn("_local", within)
    totals = df.groupBy("file_name", "_blk").agg(of_split.alias("_total"))
    earlier = Window.partitionBy("file_name").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    return local.join(totals.select("file_name", "_blk", before(earlier).alias(name)), ["file_name", "_blk"])


def post_records(lines: DataFrame) -> DataFrame:
    """Group the numbered lines of labelled-message files into CSV records.

    A line break inside a quoted field continues the record. Whether a line ends inside quotes
    depends on whether it starts there, so both cases are read for every line. Either both end
    alike, and the line settles the matter, or the line keeps or swaps the case it starts in.
    The state after a line is that of the last line that settled it, swapped as often as lines
    since then swap. Returns ``(file_name, line_no, record, balanced)`` with the first line's number.

    A quote that never closes takes in the rest of its file; each of these lines is a row of its own, not ``balanced``.
    """
    fresh, resumed = (_read_parts(F.col("line"), begin)["state"] == QUOTED for begin in (BEGIN, RESUME))
    read = lines.select("*", fresh.alias("_fresh"), resumed.alias("_resumed"))
    swaps = (F.col("_fresh") & ~F.col("_resumed")).cast("int")
    read = read.withColumn("_swap", swaps)
    split = Window.partitionBy("file_name", "_blk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    read = _running(read, "_swaps", F.sum("_swap").over(split), F.sum("_swap"),
                    lambda w: F.coalesce(F.sum("_total").over(w), F.lit(0)))
    read = read.withColumn("_swaps", F.col("_swaps") + F.col("_local")).drop("_local")
    settled = F.when(F.col("_fresh") == F.col("_resumed"), (F.col("_fresh").cast("int") + F.col("_swaps")) % 2)
    read = read.withColumn("_settled", settled)
    read = _running(read, "_left", F.last("_settled", True).over(split),
                    F.max_by("_settled", F.when(F.col("_settled").isNotNull(), F.col("line_no"))),
                    lambda w: F.last("_total", True).over(w))
    inside = (F.coalesce("_local", "_left", F.lit(0)) + F.col("_swaps")) % 2
    ended = read.select("file_name", "_blk", "line_no", "line", inside.alias("_inside"), (1 - inside).alias("_end"))
    ended = _running(ended, "_records", F.sum("_end").over(split), F.sum("_end"),
                     lambda w: F.coalesce(F.sum("_total").over(w), F.lit(0)))
    record = F.col("_records") + F.col("_local") - F.col("_end")
    closed = ended.groupBy("file_name").agg(F.sum("_end").alias("_closed"))
    ended = ended.withColumn("_rec", record).join(closed, "file_name")
    unclosed_line = F.when(F.col("_rec") >= F.col("_closed"), F.col("line_no")).alias("_unclosed")
    return ended.groupBy("file_name", "_rec", unclosed_line).agg(
        F.min("line_no").alias("line_no"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))),
                                 lambda s: s["line"]), "\n").alias("record"),
        (F.max("_end") == 1).alias("balanced"),
    ).drop("_rec", "_unclosed")


def parse_posts(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed labelled messages and quarantined records from numbered lines.

    Valid records have exactly five fields, an integer id and a target of 0 or 1.
    Fields are not trimmed; empty fields are null; text keeps inner line breaks.
    Returns ``(rows, quarantine)``; quarantine is ``(file_name, line_no, record, reason)``.
    """
    recs = post_records(lines).where((F.col("line_no") > 1) & (F.col("record") != ""))
    parsed = recs.select("*", csv_fields(F.col("record"), 5).alias("_f"),
                         csv_field_count(F.col("record")).alias("_n"))
    f, count = F.col("_f"), F.col("_n")
    fid, tgt = csv_field(f, count, 1), csv_field(f, count, 5)
    id_ok = fid.rlike(r"^[+-]?[0-9]+$") & fid.try_cast("bigint").isNotNull()
    reason = (F.when(~F.col("balanced"), "unterminated quote")
              .when(count != 5, "field count")
              .when(~id_ok, "id not an integer")
              .when(~tgt.isin("0", "1"), "target not 0 or 1"))
    judged = parsed.select("*", reason.alias("reason"))

    def text(i: int) -> Column:
        v = csv_field(f, count, i)
        return F.when(v != "", v)

    rows = judged.where(F.col("reason").isNull()).select(
        "file_name", "line_no", fid.try_cast("bigint").alias("id"),
        text(2).alias("keyword"), text(3).alias("location"), text(4).alias("text"),
        tgt.cast("int").alias("target"))
    quarantine = judged.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "record", "reason")
    return rows, quarantine


def posts_lines(spark: SparkSession, folder: str, relative_to: str | None = None) -> DataFrame:
    """Numbered lines of the ``labelled_posts_*.csv`` files with the message header."""
    return lines_of_headed_files(read_lines(spark, folder, "labelled_posts_*.csv", relative_to), POSTS_HEADER)
