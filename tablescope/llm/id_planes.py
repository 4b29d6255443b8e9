"""Files of token ids, stored as compressed byte planes.

A file holds whole documents, one after another. Their ids are cut into blocks of
``BLOCK_IDS``. Within a block, the first bytes of all ids stand together, then all second
bytes, and so on; each such plane is compressed on its own with zstandard. High bytes are
nearly constant, so their planes shrink to almost nothing. Layout:

    8 bytes    b"IDPLANES"
    blocks     the four planes of each block, from the lowest byte
    index      compressed JSON: "ids", "blocks" [offset, four plane sizes], "docs" [doc_id, number of ids]
    8 bytes    offset of the index, little-endian

Documents are written in ascending ``doc_id`` order, null first and repeated ids by text;
each row is a document of its own. A null text has only the end id.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.llm.storage import opened
from tablescope.llm.tokens import ENCODED_AT_ONCE, library_encoder, pack, slices
from tablescope.workspace import stored

MAGIC = b"IDPLANES"
BLOCK_IDS = 1 << 16
# A file is closed after so many ids (64 MB before compression), so that reading spreads over tasks.
FILE_IDS = 1 << 24
BATCH_BYTES = 8_000_000


class PlaneWriter:
    """Writes one file; at most a block of ids waits in memory."""

    def __init__(self, path: str, block_ids: int = BLOCK_IDS):
        files, inner = opened(path)
        self.path, self.out, self.block = path, files.open_output_stream(inner), block_ids * 4
        self.ids, self.blocks, self.docs, self.waiting = 0, [], [], bytearray()
        self.packer = zstandard.ZstdCompressor(level=3)
        self.at = self.put(MAGIC)

    def put(self, data: bytes) -> int:
        self.out.write(data)
        return len(data)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.docs.append((doc_id, len(ids) // 4))
        self.ids += len(ids) // 4
        self.waiting += ids
        while len(self.waiting) >= self.block:
            self.flush(bytes(self.waiting[:self.block]))
            del self.waiting[:self.block]

    def flush(self, ids: bytes) -> None:
        planes = np.frombuffer(ids, "u1").reshape(-1, 4).T
        packed = [self.packer.compress(np.ascontiguousarray(p).tobytes()) for p in planes]
        self.blocks.append((self.at, *map(len, packed)))
        self.at += self.put(b"".join(packed))

    def close(self) -> tuple[str, int]:
        """The file's path and its number of ids."""
        if self.waiting:
            self.flush(bytes(self.waiting))
        index = {"ids": self.ids, "blocks": self.blocks, "docs": self.docs}
        self.put(self.packer.compress(json.dumps(index).encode()) + self.at.to_bytes(8, "little"))
        self.out.close()
        return self.path, self.ids


def read_planes(path: str) -> Iterator[tuple[int | None, int, bytes]]:
    """Each document of a file: its id, the number of ids before it in the file, and its packed ids."""
    files, inner = opened(path)
    unpacker = zstandard.ZstdDecompressor()
    with files.open_input_file(inner) as f:
        end = f.size() - 8
        f.seek(end)
        at = int.from_bytes(f.read(8), "little")
        f.seek(at)
        index = json.loads(unpacker.decompress(f.read(end - at)))
        blocks, waiting, start = iter(index["blocks"]), bytearray(), 0
        for doc_id, size in index["docs"]:
            while len(waiting) < size * 4:
                offset, *sizes = next(blocks)
                f.seek(offset)
                planes = [np.frombuffer(unpacker.decompress(f.read(n)), "u1") for n in sizes]
                waiting += np.stack(planes, axis=1).tobytes()
            yield doc_id, start, bytes(waiting[:size * 4])
            del waiting[:size * 4]
            start += size


def write_token_files(docs: DataFrame, definition: str, folder: str, end_id: int, file_ids: int = FILE_IDS,
                      block_ids: int = BLOCK_IDS) -> DataFrame:
    """Encode every text of ``docs`` (``doc_id``, ``text``) and write the ids, each document closed by ``end_id``.

    ``definition`` is the JSON of a tokenizer of the tokenizers library. Texts are sorted,
    not ids, as they take less room in a shuffle. Returns the list of files, in document
    order: ``part``, ``number``, ``file``, ``ids``. Files that a failed task left behind are
    not on it.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, done = library_encoder(definition), None, []
        part, run = TaskContext.get().partitionId(), uuid.uuid4().hex[:12]
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for first, texts in slices(batch.column("text"), ENCODED_AT_ONCE):
                for i, ids in enumerate(encoder(texts), first):
                    writer = writer or PlaneWriter(f"{folder}/part-{part:06d}-{len(done):04d}-{run}.planes", block_ids)
                    writer.add(doc_ids[i], ids + pack([end_id]))
                    if writer.ids >= file_ids:
                        done.append(writer.close())
                        writer = None
        if writer:
            done.append(writer.close())
        if done:
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part] * len(done), pa.int32()), "number": pa.array(range(len(done)), pa.int32()),
                "file": pa.array([f for f, _ in done]), "ids": pa.array([n for _, n in done], pa.int64())})

    files, inner = opened(folder)
    files.create_dir(inner, recursive=True)
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(write, "part int, number int, file string, ids long"))


def read_token_files(files: DataFrame, with_ids: bool = True) -> DataFrame:
    """The documents of a list of files.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32`` of the
    packed ids, and the packed ``ids``, which ``with_ids=False`` leaves null.
    """
    names = ["doc_id", "start", "n_tokens", "ids_crc32", "ids"]

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 4 + [pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            rows, held = [], 0
            for doc_id, start, ids in read_planes(row["file"]):
                rows.append((doc_id, row["before"] + start, len(ids) // 4, crc32(ids), ids if with_ids else None))
                held += len(ids) if with_ids else 100
                if held >= BATCH_BYTES:
                    yield as_batch(rows)
                    rows, held = [], 0
            yield as_batch(rows)

    # One row per file, so the running total is small work for one task.
    before = F.sum("ids").over(Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    return placed.repartition(max(1, files.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")
