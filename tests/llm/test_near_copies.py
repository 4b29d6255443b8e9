"""Fingerprints, their links and searches against brute force."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tablescope.llm import fingerprints, near_prints


def flipped(value, bits, source):
    for b in source.sample(range(64), bits):
        value ^= 1 << b
    return value


def signed(value):
    return int(np.uint64(value).astype("i8"))


@pytest.fixture(scope="module")
def prints():
    """Random fingerprints, each with neighbours a few bits away, which have neighbours of their own."""
    source, out = random.Random(3), {0}
    for _ in range(25):
        value = source.getrandbits(64)
        for _ in range(source.randrange(8)):
            out.add(value)
            value = flipped(value, source.randrange(1, 7), source)
    return np.array(sorted(out), "u8")


def smallest_reachable(near):
    label = np.arange(len(near))
    while True:
        lower = np.array([label[row].min() for row in near])
        if (lower == label).all():
            return label
        label = lower


@pytest.mark.parametrize("bucket", [4096, 2])
def test_links_connect_what_is_near(spark, prints, bucket):
    df = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long")
    links = near_prints.near_links(df, 4, 7, bucket).collect()
    place = {signed(p): i for i, p in enumerate(prints)}
    near = np.eye(len(prints), dtype=bool)
    for a, b in links:
        near[place[a], place[b]] = near[place[b], place[a]] = True
    true = np.bitwise_count(prints[:, None] ^ prints) <= 4
    assert not (near & ~true).any()
    assert (smallest_reachable(near) == smallest_reachable(true)).all()


def test_search_finds_all_within_radius(spark, prints):
    df = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long")
    asked = df.filter(F.pmod("fingerprint", F.lit(3)) == 0)
    got = {(r.fingerprint, r.near): r.bits for r in fingerprints.within_radius(asked, df, radius=3).collect()}
    want = {(signed(a), signed(b)): d for a in prints if signed(a) % 3 == 0 for b in prints
            if (d := int(np.bitwise_count(a ^ b))) <= 3}
    assert got == want


def test_simhash_counts_every_shingle():
    text = " ".join(random.Random(1).choice(["Ab", "cd", "é", "x"]) for _ in range(200))
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(197)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 197)
    assert near_prints.simhash(text.encode(), 4) == signed(want)
    assert near_prints.simhash(b" \n", 4) == 0
    assert near_prints.simhash(b"one", 4) == signed(xxhash.xxh64_intdigest(b"one", 42))


def test_groups_of_odd_documents(spark):
    long = " ".join(f"w{i}" for i in range(30_000))
    docs = spark.createDataFrame([(7, long), (3, long), (3, long), (9, None), (8, ""), (None, "alone here"), (None, long), (5, "other")],
                                 "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in near_prints.near_groups(docs).collect())
    assert got == [(0, 0), (0, 3), (3, 3), (3, 3), (5, 5), (7, 3), (8, 8), (9, 8)]
    kept = near_prints.without_near_copies(docs.withColumn("component_id", F.lit("mine"))).collect()
    assert sorted((r.doc_id or 0) for r in kept) == [0, 3, 5, 8]
    assert near_prints.near_groups(docs.limit(0)).count() == 0


def test_edited_copies(spark):
    docs = spark.createDataFrame([(1, "abcd efgh ijkl"), (2, "zz yy"), (2, "zz yy"), (None, "q"), (20, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in fingerprints.edited_fingerprints(docs).collect()}
    assert len(rows) == 4 and rows[1].n_chars == 14 and rows[20].near_documents == 0
    assert rows[20].fingerprint == 0 and rows[20].edited_fingerprint == 0 and rows[20].near_edited == 1
    sha = spark.range(1).select(F.sha2(F.lit("abcd efzz yy"), 256)).first()[0]
    assert rows[1].edited_sha256 == sha
    assert fingerprints.edited_fingerprints(docs.limit(0)).count() == 0
