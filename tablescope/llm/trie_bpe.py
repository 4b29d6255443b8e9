"""Byte-pair encoding of many words at once by walking the trie of their symbols.

The encoding of a prefix is that of a shorter prefix followed by one last token. So each
trie node needs only its last token, and words with a common beginning share that work.
Sorted words visit the trie depth first: the nodes of the common beginning are still on
the stack, and only the rest of the word is new.

A token may follow another only if merging their joined text would give back the same two.
That fails when some merge across their border comes before the merges that use up the
pieces at the border; the pieces are the right edge of the first token's merge tree and the
left edge of the second's.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.llm.tokens import (CHUNKS_PER_CALL, ENCODED_AT_ONCE, REMEMBERED, ChunkEncoder, leaving_no_memory, pack, plain_names,
                                   slices, tokenizer_of)

NEVER = 1 << 60
# The most pairs of tokens whose fit is remembered, about 50 MB.
REMEMBERED_PAIRS = 400_000
# Where ids are written out, the writer needs memory too: workers remember fewer chunks and take smaller slices.
REMEMBERED_WRITING = 200_000


class TrieEncoder:
    """Encodes words of symbols for a vocabulary, a ranked list of merges and a mark for word ends."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]], word_end: str):
        self.vocabulary, self.word_end = vocabulary, word_end
        self.rank = {tuple(pair): r for r, pair in enumerate(merges)}
        self.made = {}
        for pair, r in self.rank.items():
            self.made.setdefault("".join(pair), (pair, r))
        self.inner_longest = max((len(t) for t in vocabulary if not t.endswith(word_end)), default=1)
        self.last_longest = max((len(t) - len(word_end) for t in vocabulary if t.endswith(word_end)), default=1)
        self.edges: dict[tuple[str, int], list[tuple[str, int]]] = {}
        self.fits: dict[tuple[str, str], bool] = {}

    def edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The pieces at one side of a token (0 left, 1 right), each with the rank of the merge that uses it up."""
        if (token, side) not in self.edges:
            pieces, used = [(token, NEVER)], token
            while used in self.made:
                pair, rank = self.made[used]
                used = pair[side]
                pieces.append((used, rank))
            self.edges[token, side] = pieces
        return self.edges[token, side]

    def fit(self, first: str, second: str) -> bool:
        """Whether the two tokens stay as they are side by side. Of equal merges, the left one comes first."""
        if len(self.fits) >= REMEMBERED_PAIRS:
            self.fits.clear()
        self.fits[first, second] = known = not any(
            (rank := self.rank.get((a, b))) is not None and rank < a_used and rank <= b_used
            for a, a_used in self.edge(first, 1) for b, b_used in self.edge(second, 0))
        return known

    def last_token(self, path: str, size: int, states: list[str], end: str) -> str:
        """The last token of the encoding of the first ``size`` letters of ``path``, given those of all shorter prefixes."""
        vocabulary, fits = self.vocabulary, self.fits
        for start in range(max(0, size - (self.last_longest if end else self.inner_longest)), size):
            token = path[start:size] + end
            if token in vocabulary:
                if not start:
                    return token
                known = fits.get((states[start], token))
                if known or known is None and self.fit(states[start], token):
                    return token
        raise ValueError(f"no token of the vocabulary ends {path[:size]!r}")

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Ids of each distinct word."""
        out: dict[str, list[int]] = {}
        path, states = "", [""]  # states[i] is the last token of path[:i]
        for word in sorted(set(words)):
            stem = word[:-1]
            shared = 0
            for a, b in zip(path, stem):
                if a != b:
                    break
                shared += 1
            del states[shared + 1:]
            for n in range(shared + 1, len(stem) + 1):
                states.append(self.last_token(stem, n, states, ""))
            path = stem
            token = self.last_token(word, len(word), states, self.word_end)
            ids, left = [self.vocabulary[token]], len(word) - len(token) + len(self.word_end)
            while left:
                token = states[left]
                ids.append(self.vocabulary[token])
                left -= len(token)
            out[word] = ids[::-1]
        return out


@lru_cache(maxsize=2)
def trie_encoder(definition: str, remembered: int = REMEMBERED) -> ChunkEncoder:
    """Packed ids of texts by the trie, for a tokenizer definition in the tokenizers library's format.

    The library normalises each distinct chunk and cuts it into words; special tokens are
    cut out first.
    """
    tokenizer, model = tokenizer_of(definition), json.loads(definition)
    trie = TrieEncoder(model["model"]["vocab"], map(tuple, model["model"]["merges"]), model["model"]["end_of_word_suffix"])
    special = {t["content"]: t["id"] for t in model["added_tokens"]}

    def words(chunks: list[str]) -> Iterator[list[str | int]]:
        """Words of chunks without special tokens. Those without other white space share the library's calls."""
        for i in range(0, len(chunks), CHUNKS_PER_CALL):
            some = chunks[i:i + CHUNKS_PER_CALL]
            cut: list[list[str | int]] = [[] for _ in some]
            joined, owner = tokenizer.normalizer.normalize_str(" ".join(some)), []
            for k, chunk in enumerate(joined.split(" ")):
                owner += [k] * (len(chunk) + 1)
            for word, (start, _) in tokenizer.pre_tokenizer.pre_tokenize_str(joined):
                cut[owner[start]].append(word)
            yield from cut

    def pieces(chunk: str) -> list[str | int]:
        """Words and the ids of special tokens, in order."""
        found = [(i, s) for s in special if (i := chunk.find(s)) >= 0]
        if found:
            at, token = min(found)
            return [*pieces(chunk[:at]), special[token], *pieces(chunk[at + len(token):])]
        return [w for w, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(chunk))]

    def encode(chunks: list[str]) -> Iterator[bytes]:
        odd = {c: pieces(c) for c in chunks if c.split() != [c] or any(s in c for s in special)}
        plain = words([c for c in chunks if c not in odd])
        cut = [odd[c] if c in odd else next(plain) for c in chunks]
        ids = trie.encode(w for w in chain.from_iterable(cut) if isinstance(w, str))
        for p in cut:
            yield pack(ids[p[0]] if len(p) == 1 and isinstance(p[0], str)
                       else [i for w in p for i in (ids[w] if isinstance(w, str) else [w])])

    return ChunkEncoder(encode, remembered)


class Decoder:
    """Text of packed ids: their tokens joined by spaces, as a tokenizer without a decoder does it."""

    def __init__(self, vocabulary: dict[str, int]):
        self.tokens = [""] * (max(vocabulary.values(), default=-1) + 1)
        for token, i in vocabulary.items():
            self.tokens[i] = token

    def __call__(self, ids: bytes) -> str:
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encoded(docs: DataFrame, definition: str, with_text: bool = True) -> DataFrame:
    """Packed ids of every text: the columns of ``docs`` and ``token_ids``, little-endian unsigned 32-bit.

    A null or blank text has no ids. A column that is already called ``token_ids`` is replaced. Unless ``with_text``,
    the column ``text`` is left out, which saves the way back from the Python workers.
    """
    docs = docs.drop("token_ids")
    text, plain = docs.columns.index("text"), plain_names(docs)
    kept = [i for i in range(len(docs.columns)) if with_text or i != text]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = trie_encoder(definition, REMEMBERED_WRITING)
        for batch in batches:
            for first, texts in slices(batch.column(text)):
                part = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([*map(part.column, kept), pa.array(encoder(texts), pa.binary())],
                                                 [*(part.schema.names[i] for i in kept), "token_ids"])

    schema = T.StructType([*(plain.schema[i] for i in kept), T.StructField("token_ids", T.BinaryType())])
    return plain.mapInArrow(leaving_no_memory(encode, trie_encoder), schema).toDF(*[docs.columns[i] for i in kept], "token_ids")


def token_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Encode every text, decode its ids, and give digests of both: one row per row of ``docs``.

    ``n_tokens``, ``ids_sha256`` of the packed ids and ``decoded_sha256`` of the decoded text in UTF-8.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = trie_encoder(definition)
        decode = Decoder(tokenizer_of(definition).get_vocab(with_added_tokens=True))
        for batch in batches:
            for first, texts in slices(batch.column("text"), ENCODED_AT_ONCE):
                ids = encoder(texts)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(texts)),
                    pa.array([len(i) // 4 for i in ids], pa.int64()),
                    pa.array([sha256(i).hexdigest() for i in ids]),
                    pa.array([sha256(decode(i).encode()).hexdigest() for i in ids])],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        leaving_no_memory(digest, trie_encoder), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
