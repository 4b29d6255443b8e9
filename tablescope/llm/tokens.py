"""Token ids of whole texts, for tokenizers that never join characters across white space.

Texts are cut at ASCII white space. Each distinct chunk is encoded once per Python worker
and kept as packed little-endian unsigned 32-bit ids, so that a document's ids are the
joined bytes of its chunks.
"""

from __future__ import annotations

import ctypes
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from unicodedata import is_normalized, normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# The most chunks that a worker remembers, about 80 MB; beyond it, only those of the last texts stay.
REMEMBERED = 400_000
CHUNKS_PER_CALL = 1000
# New chunks are encoded, and ids put together, so many at a time: what that takes is freed before the next.
CHUNKS_AT_ONCE = 1 << 15
# Texts are encoded in slices of about so many bytes.
SLICE_BYTES = 2_000_000
# Larger slices repeat more of their words, which are then looked up once.
ENCODED_AT_ONCE = 6_000_000
# A text with special tokens keeps its case, as those are matched before lower-casing.
SPECIAL = "<|"
PUNCTUATION = ".,;:!?"
# Long texts are worked on in pieces of about so many bytes.
PIECE_BYTES = 1 << 20
WHITE_SPACE = re.compile(rb"[\x09-\x0d ]")


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of about ``size`` bytes, each with the index of its first; nulls become empty."""
    part, first, held = [], 0, 0
    for i, text in enumerate(texts.cast(pa.large_binary())):
        part.append(text.as_py() or b"")
        held += len(part[-1])
        if held >= size:
            yield first, part
            part, first, held = [], i + 1, 0
    if part:
        yield first, part


def pieces(text: bytes, size: int = PIECE_BYTES) -> Iterator[bytes]:
    """A text in pieces of about ``size`` bytes, cut at white space."""
    start = 0
    while len(text) - start > size:
        gap = WHITE_SPACE.search(text, start + size)
        end = gap.start() if gap else len(text)
        yield text[start:end]
        start = end
    yield text[start:]


def leaving_no_memory(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                      *caches: Callable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``work``, after which the worker clears ``caches`` and gives free memory back.

    Spark keeps Python workers for later tasks, whose stages would otherwise run beside what this one left.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from work(batches)
        finally:
            for cached in caches:
                cached.cache_clear()
            pa.default_memory_pool().release_unused()
            if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only the GNU C library has it
                trim(0)

    return run


def plain_names(docs: DataFrame) -> DataFrame:
    """``docs`` with columns called c0, c1..., as functions over Arrow batches don't take names with dots."""
    return docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])


class ChunkEncoder:
    """Packed ids of texts; ``encode`` gives those of chunks that are new."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], remembered: int = REMEMBERED):
        self.encode, self.remembered = encode, remembered
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        raw = pa.array(texts, pa.string())
        cased = pc.match_substring(raw, SPECIAL)
        cut = pc.ascii_split_whitespace(pc.if_else(cased, raw, pc.ascii_lower(raw)))
        chunks = cut.flatten().dictionary_encode()
        found = self.learn(chunks.dictionary.to_numpy(zero_copy_only=False).tolist())
        # Gather the ids of all chunks in text order from one table of the distinct chunks' ids.
        table, sizes = np.frombuffer(b"".join(found), "<u4"), np.array([len(f) // 4 for f in found], "i8")
        at, first = chunks.indices.to_numpy(), np.cumsum(sizes) - sizes
        ends = np.concatenate([[0], np.cumsum(sizes[at])])
        ids = np.empty(ends[-1], "<u4")
        for i in range(0, len(at), CHUNKS_AT_ONCE):
            some, begin, end = at[i:i + CHUNKS_AT_ONCE], ends[i], ends[min(i + CHUNKS_AT_ONCE, len(at))]
            ids[begin:end] = table[np.repeat(first[some] - ends[i:i + len(some)], sizes[some]) + np.arange(begin, end)]
        borders = ends[cut.offsets.to_numpy()].tolist()
        return [ids[a:b].tobytes() for a, b in zip(borders, borders[1:])]

    def learn(self, chunks: list[str]) -> list[bytes]:
        """Packed ids of distinct chunks. Punctuation after a letter or digit always starts a new token."""
        found = list(map(self.known.get, chunks))
        missing = [c for c, ids in zip(chunks, found) if ids is None]
        if len(self.known) + len(missing) > self.remembered:
            self.known = {c: ids for c, ids in zip(chunks, found) if ids is not None}
        known = self.known
        ended = {c: word for c in missing if (word := c.rstrip(PUNCTUATION)) != c
                 and normalize("NFC", word[-1:].lower()).isalnum() and SPECIAL not in c}
        new = dict.fromkeys(c for c in missing if c not in ended)
        for c, word in ended.items():
            new |= {w: None for w in (word, c[len(word):]) if w not in known}
        new = sorted(new)  # neighbours share their beginnings
        for i in range(0, len(new), CHUNKS_AT_ONCE):
            known.update(zip(new[i:i + CHUNKS_AT_ONCE], self.encode(new[i:i + CHUNKS_AT_ONCE])))
        known.update({c: known[word] + known[c[len(word):]] for c, word in ended.items()})
        return [known[c] if ids is None else ids for c, ids in zip(chunks, found)]


def pack(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def tokenizer_of(definition: str):
    """The tokenizer that a definition describes, built once per worker."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    return Tokenizer.from_str(definition)


@lru_cache(maxsize=2)
def library_encoder(definition: str) -> ChunkEncoder:
    """Encodes with the tokenizers library, without adding special tokens, truncating or padding."""
    tokenizer = tokenizer_of(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
    if suffix := json.loads(definition)["model"].get("end_of_word_suffix"):
        ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def one_by_one(chunks: list[str]) -> Iterator[bytes]:
        return (pack(e.ids) for e in tokenizer.encode_batch_fast(chunks, add_special_tokens=False))

    def together(words: list[str]) -> Iterator[bytes]:
        """Ids of plain words from one text that holds them all: each ends with a token that ends words."""
        ids = np.array(tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = (np.flatnonzero(ends_word[ids]) + 1) * 4
        if len(ends) != len(words):
            return one_by_one(words)
        data, ends = ids.tobytes(), ends.tolist()
        return (data[a:b] for a, b in zip([0, *ends], ends))

    def encode(chunks: list[str]) -> Iterator[bytes]:
        plain = [c for c in chunks if c.isalpha() and c == c.lower() and is_normalized("NFC", c)]
        known = {}
        for i in range(0, len(plain), CHUNKS_PER_CALL):
            known.update(zip(plain[i:i + CHUNKS_PER_CALL], together(plain[i:i + CHUNKS_PER_CALL])))
        rest = [c for c in chunks if c not in known]
        for i in range(0, len(rest), CHUNKS_PER_CALL):
            known.update(zip(rest[i:i + CHUNKS_PER_CALL], one_by_one(rest[i:i + CHUNKS_PER_CALL])))
        return map(known.__getitem__, chunks)

    return ChunkEncoder(encode)
