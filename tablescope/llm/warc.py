"""Write web pages as WARC 1.0 archives, and read archives of any size in parallel ranges.

Writing: one record per page. Pages with equal payloads share one response record, that of
the largest ``page_id``; the others become revisit records, which name it and leave the
payload out. Spark's text writer stores the records, so archives can go wherever Spark
can write.

Reading: a record can only be found from the one before it, as the words that open a record
may also stand in a payload. So ranges of a file are scanned at the same time for places that
look like a record; each such candidate has a successor, the place right after its content.
Following successors within a range tells where a chain leaves it. The ranges are then joined
up by pointer jumping from the start of the file, doubling the step each time. A second pass
reads each range from the one place where the chain from the start enters it. What is never
reached is payload. The chain ends at the first damaged or cut-off record.

Rows with a null ``page_id`` write records with an empty id, and can only be referred to if all
pages with their payload lack one; then all are responses. Rows that repeat write equal records.
"""

from __future__ import annotations

import base64
import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.storage import opened
from tablescope.workspace import stored

MAGIC = b"WARC/1.0\r\n"
END = "\r\n\r\n"
RANGE_BYTES = 1 << 26
BATCH_BYTES = 8_000_000
# RFC 4648 base32 digits, in order of their value.
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD = ("file string, offset long, type string, record_id string, refers_to string, target_uri string, "
          "payload_digest string, payload_bytes long, payload binary")


def sha1_base32(data: Column) -> Column:
    """SHA-1 of a text or binary column as 32 base32 digits."""
    sha = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(sha, at, size), 16, 32), size * 4 // 5, "0")
             for at, size in ((1, 15), (16, 15), (31, 10))]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def write_pages(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to archives in ``folder``.

    Payloads of fewer than ``min_revisit_bytes`` bytes are always written in full.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.octet_length(html).alias("bytes"),
                        sha1_base32(html).alias("digest"))
    shared = (rows.filter(F.col("bytes") >= min_revisit_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("pages")).filter("pages > 1"))
    rows = rows.join(stored(shared.drop("pages")), "digest", "left")
    revisit = F.coalesce((F.col("bytes") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("response"))
                         & F.col("response").isNotNull(), F.lit(False))

    def record_id(page: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit(END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    lines = [F.lit(MAGIC.decode().rstrip()), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
             F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("page_id"))),
             F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
             F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "")),  # left out if null
             F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
             F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record_id(F.col("response")))),
             F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"),
             F.lit("Content-Type: application/http; msgtype=response"),
             F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    record = F.concat(F.concat_ws("\r\n", *lines), F.lit(END), block)
    rows.select(record.alias("value")).write.option("lineSep", END).text(folder)


def header(f: BinaryIO, offset: int) -> tuple[dict[bytes, bytes], int] | None:
    """The header fields of the record at ``offset`` and the place of its content, or None if there is none."""
    f.seek(offset)
    if f.read(len(MAGIC)) != MAGIC:
        return None
    fields, size = {}, len(MAGIC)
    while line := f.readline():  # however long; lines of a payload end before the next place that looks like a record
        size += len(line)
        if line == b"\r\n":
            return (fields, offset + size) if fields.get(b"content-length", b"").isdigit() else None
        name, colon, value = line.partition(b":")
        if not colon or not line.endswith(b"\r\n"):
            return None
        fields[name.strip().lower()] = value.strip()
    return None


def successor(found: tuple[dict[bytes, bytes], int]) -> int:
    return found[1] + int(found[0][b"content-length"]) + len(END)


def open_archive(path: str) -> BinaryIO:
    files, inner = opened(path)
    return io.BufferedReader(files.open_input_file(inner), 1 << 20)


def exits(path: str, start: int, end: int) -> list[tuple[int, int]]:
    """Each candidate of a range with the place where the chain from it leaves the range; broken chains are left out."""
    nexts, at = {}, start
    with open_archive(path) as f:
        f.seek(start)
        data = f.read(end - start + len(MAGIC) - 1)
        while (at := data.find(MAGIC, at - start)) >= 0:
            at += start
            if found := header(f, at):
                nexts[at] = successor(found)
            at += 1
    leaves: dict[int, int] = {}
    for at in reversed(nexts):
        if (to := nexts[at] if nexts[at] >= end else leaves.get(nexts[at])) is not None:
            leaves[at] = to
    return list(leaves.items())


def records(path: str, entry: int, end: int) -> Iterator[dict]:
    """The records of a chain from ``entry`` that start before ``end``."""
    with open_archive(path) as f:
        while entry < end and (found := header(f, entry)):
            fields, at = found
            f.seek(at)
            block = f.read(successor(found) - len(END) - at)
            if at + len(block) < successor(found) - len(END):
                return
            http, _, payload = block.partition(END.encode())
            sizes = [v for k, _, v in (x.partition(b":") for x in http.split(b"\r\n")) if k.lower() == b"content-length"]
            kind = fields.get(b"warc-type", b"").decode()
            whole = kind != "revisit"
            told = {k: v.decode("utf-8", "replace") for k, v in fields.items()}
            yield {"file": path, "offset": entry, "type": kind, "record_id": told.get(b"warc-record-id"),
                   "refers_to": told.get(b"warc-refers-to"), "target_uri": told.get(b"warc-target-uri"),
                   "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode() if whole
                   else told.get(b"warc-payload-digest", "").removeprefix("sha1:"),
                   "payload_bytes": len(payload) if whole else int(sizes[0]) if sizes else None, "payload": payload}
            entry = successor(found)


def read_archives(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES, payloads: bool = True) -> DataFrame:
    """All records of the archives in ``folder``, in the columns of ``RECORD``.

    ``payload_digest`` is computed from the payload; for revisits, digest and size are those
    that the record tells of the payload it leaves out. ``payloads=False`` leaves ``payload`` null.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            found = exits(row["file"], row["start"], row["end"])
            yield pa.RecordBatch.from_pydict({"file": pa.array([row["file"]] * len(found), pa.string()),
                                              "offset": pa.array([a for a, _ in found], pa.int64()),
                                              "exit": pa.array([b for _, b in found], pa.int64())})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            rows, held = [], 0
            for record in records(row["file"], row["offset"], row["end"]):
                held += len(record["payload"]) + 1000
                rows.append(record if payloads else record | {"payload": None})
                if held >= BATCH_BYTES:
                    yield as_batch(rows)
                    rows, held = [], 0
            yield as_batch(rows)

    def as_batch(rows: list[dict]) -> pa.RecordBatch:
        kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
        return pa.RecordBatch.from_pydict({name: pa.array([r[name] for r in rows], kinds[kind])
                                           for name, kind in (c.split() for c in RECORD.split(", "))})

    files = stored(spark.read.format("binaryFile").load(folder).filter("length > 0")
                   .select(F.col("path").alias("file"), "length"))
    starts = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))
    ranges = files.select("file", "length", F.explode(starts).alias("start"))
    ranges = ranges.withColumn("end", F.least(F.col("start") + range_bytes, "length"))
    size = ranges.agg(F.count(F.lit(1)).alias("ranges"), F.max("start").alias("last")).first()
    tasks = max(1, size["ranges"])
    links = stored(ranges.repartition(tasks).mapInArrow(scan, "file string, offset long, exit long"))
    # A place matters from here on only if a chain enters a range there.
    entered = links.select("file", F.col("exit").alias("offset")).distinct()
    steps = stored(links.join(entered.union(files.select("file", F.lit(0).cast("long"))), ["file", "offset"], "left_semi"))
    reached = files.select("file", F.lit(0).cast("long").alias("offset"))
    for _ in range(((size["last"] or 0) // range_bytes).bit_length()):
        ahead = reached.join(steps, ["file", "offset"]).select("file", F.col("exit").alias("offset"))
        reached = stored(reached.union(ahead).distinct())
        onward = steps.select("file", F.col("offset").alias("exit"), F.col("exit").alias("further"))
        steps = stored(steps.join(onward, ["file", "exit"]).select("file", "offset", F.col("further").alias("exit")))
    entries = (reached.join(files, "file").filter("offset < length")
               .select("file", "offset", F.least((F.floor(F.col("offset") / range_bytes) + 1) * range_bytes, "length").alias("end")))
    return entries.repartition(tasks).mapInArrow(read, RECORD)
