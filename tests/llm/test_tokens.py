"""Token encoders against the tokenizers library, and round trips of token files."""

import hashlib
import os
import random
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablescope.llm import id_planes, trie_bpe
from tablescope.llm.tokens import CHUNKS_AT_ONCE, ChunkEncoder, library_encoder, pack, tokenizer_of

PIECES = ["a", "b", "the", "'s", "é", "Σ", "σ", "A", "1", "́", " ", "\n", "İ", "ß", "<|endoftext|>", "<|", "\x85", "中", ",",
          "!", "\U0001f600", "\x1c", "ʰ", "'ll", "ing"]
TEXTS = [(3, "Hello, wörld! it's 123"), (1, None), (2, ""), (2, "repeated id"), (5, "lo<|endoftext|>ng " * 3000), (None, "no id")]


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_encoders_equal_the_library(definition):
    @settings(max_examples=400, deadline=None)
    @given(st.lists(st.sampled_from(PIECES), max_size=12).map("".join))
    def equal(text):
        whole = pack(tokenizer_of(definition).encode(text, add_special_tokens=False).ids)
        assert library_encoder(definition)([text.encode()]) == [whole]
        assert trie_bpe.trie_encoder(definition)([text.encode()]) == [whole]

    equal()


def test_memory_of_chunks_stays_bounded():
    encoder = ChunkEncoder(lambda chunks: [pack([len(c)]) for c in chunks], remembered=3)
    for i in range(20):
        assert encoder([b"x%d aa" % i]) == [pack([1 + len(str(i)), 2])]
        assert len(encoder.known) <= 5


def test_new_chunks_are_encoded_in_bounded_groups():
    groups = []

    def encode(chunks):
        groups.append(len(chunks))
        return [pack([int(c[1:])]) for c in chunks]

    numbers = list(range(100_000))
    assert ChunkEncoder(encode)([" ".join(f"x{n}" for n in numbers).encode(), b"x7"]) == [pack(numbers), pack([7])]
    assert sum(groups) == len(numbers) and max(groups) <= CHUNKS_AT_ONCE


def test_encoded_without_text(spark, definition):
    docs = spark.createDataFrame([(1, "the cat", "web")], "doc_id long, text string, source string")
    bare = trie_bpe.encoded(docs, definition, with_text=False)
    assert bare.columns == ["doc_id", "source", "token_ids"]
    assert bare.collect() == trie_bpe.encoded(docs, definition).drop("text").collect()


def test_digests_equal_the_library(spark, definition):
    tokenizer = tokenizer_of(definition)
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_tokens, r.ids_sha256, r.decoded_sha256)
                 for r in trie_bpe.token_digests(docs, definition).collect())
    want = []
    for doc_id, text in TEXTS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want.append((doc_id or 0, len(ids), hashlib.sha256(pack(ids)).hexdigest(),
                     hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()))
    assert got == sorted(want)


def test_encoded_keeps_clashing_columns(spark, definition):
    docs = spark.createDataFrame([(1, "the cat", "old", 7)], "doc_id long, text string, token_ids string, `a.b` int")
    row = trie_bpe.encoded(docs, definition).first()
    assert row["a.b"] == 7 and len(row["token_ids"]) == 8


@pytest.mark.parametrize("file_ids", [10, 1 << 24])
def test_token_files_round_trip(spark, tmp_path, definition, file_ids):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    files = id_planes.write_token_files(docs, definition, f"file://{tmp_path}/x", end_id=2, file_ids=file_ids, block_ids=7)
    got = sorted(id_planes.read_token_files(files).collect(), key=lambda r: r.start)
    start = 0
    for row, (doc_id, text) in zip(got, sorted(TEXTS, key=lambda t: (t[0] or 0, t[1] or "")), strict=True):
        ids = pack([*tokenizer_of(definition).encode(text or "", add_special_tokens=False).ids, 2])
        assert (row.doc_id, row.start, row.n_tokens, bytes(row.ids), row.ids_crc32) == (
            doc_id, start, len(ids) // 4, ids, zlib.crc32(ids))
        start += row.n_tokens


def test_token_files_of_no_documents(spark, tmp_path, definition):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert id_planes.read_token_files(id_planes.write_token_files(docs, definition, f"{tmp_path}/x", 2)).count() == 0


def test_one_very_long_word(definition):
    source = random.Random(2)
    word = "".join(source.choice("abcdeiou") for _ in range(200_000))
    whole = pack(tokenizer_of(definition).encode(word, add_special_tokens=False).ids)
    assert trie_bpe.trie_encoder(definition)([word.encode()]) == [whole]
