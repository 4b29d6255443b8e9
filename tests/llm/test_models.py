"""Search, language labels and likelihoods against brute force, counts and held-out texts."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tablescope.llm import bit_slices, language, recurrent, tokens
from tablescope.sources.tables import read_table


def test_search_equals_all_products(spark):
    random = np.random.default_rng(1)
    table = np.round(random.normal(0, 0.2, (700, 9)), 1).astype("f4")  # coarse, so that scores tie
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "vec_id long, embedding array<float>")
    got = sorted(tuple(r) for r in bit_slices.top_products(vectors.repartition(3), F.col("vec_id") % 50 == 0, k=4).collect())
    whole, want = np.floor(table.astype("f8") * 256).astype("i8"), []
    for q in range(0, 700, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:4]
        want += [(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)]
    assert got == want


def test_search_of_odd_vectors(spark):
    nan = float("nan")
    rows = [(0, [1.0, 2.0]), (50, [1.0, -2.0]), (3, [9.0, 9.0]), (4, None), (5, [nan, 1.0]), (6, [None, 1.0]), (None, [1.0, 1.0]),
            (7, []), (8, [1.0]), (9, [9.0, 9.0]), (100, [float("inf"), 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = bit_slices.top_products(vectors, F.col("vec_id") % 50 == 0, k=2, scale=1).orderBy("query_id", "rank")
    assert [tuple(r) for r in got.collect()] == [(0, 1, 3, 27), (0, 2, 9, 27), (50, 1, 0, -3), (50, 2, 3, -9)]
    assert bit_slices.top_products(vectors.limit(0), F.col("vec_id") == 0).count() == 0


def test_search_with_components_of_any_size(spark):
    random = np.random.default_rng(5)
    table = random.normal(size=(120, 3)) * np.where(np.arange(120) % 4, 1.0, 10.0 ** random.integers(2, 200, 120))[:, None]
    table[7] = [262_144.0, 0.0, 0.0]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "vec_id long, embedding array<double>")
    got = sorted(tuple(r) for r in bit_slices.top_products(vectors.repartition(2), F.col("vec_id") % 5 == 0, k=4).collect())
    whole, want = [[int(x) * 256 if abs(x) > 2**52 else math.floor(x * 256) for x in v] for v in table.tolist()], []
    for q in range(0, 120, 5):
        scores = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in enumerate(whole) if i != q]
        want += [(q, rank, i, -s if abs(s) < 2**63 else None) for rank, (s, i) in enumerate(sorted(scores)[:4], 1)]
    assert got == want


def test_forward_backward_equals_all_paths():
    random = np.random.default_rng(2)
    scores, moves = random.normal(size=(7, 2)), random.normal(size=(2, 2))
    got = language.marginals(scores, np.array([3, 0, 4]), moves)[0]
    for start, size in ((0, 3), (3, 4)):
        total = np.zeros((size, 2))
        for path in np.ndindex(*[2] * size):
            weight = math.exp(sum(scores[start + i, k] for i, k in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
            total[range(size), path] += weight
        assert np.allclose(got[start:start + size], total / total.sum(axis=1, keepdims=True))


def test_languages_of_held_out_and_mixed_texts(spark, data_dir):
    docs = read_table(spark, f"{data_dir}/sf0.01", "documents")
    labeller = language.learn_languages(docs.filter("doc_id % 4 > 0"))
    got = language.with_languages(docs.filter("doc_id % 4 = 0"), labeller).join(docs, "doc_id").filter("lang_pred <> 'und'")
    right, total = got.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("lang")).first()
    assert right >= 0.97 * total > 100
    words = labeller.label_words("and the is of that with und der die ist von nicht")
    assert [k for _, k in words[:5]] == ["en"] * 5 and [k for _, k in words[-5:]] == ["de"] * 5


def test_languages_with_many_copies_of_one_text(spark):
    random = np.random.default_rng(4)
    # Made-up words: only a text that was learned from tells their language.
    words = ["".join(w) for w in random.choice(list("abcdefghijklmnop"), (80, 9))]
    rows = [(i, f"{w} " * 20, "xx" if i % 2 else "yy") for i, w in enumerate(words)]
    copies = [(100 + i, "same text", "xx" if i % 2 else "yy") for i in range(8000)]
    labeller = language.learn_languages(spark.createDataFrame(rows + copies, "doc_id long, text string, lang string"), sample=100)
    got = [labeller.label_words(text)[0][1] == lang for _, text, lang in rows]
    assert sum(got) >= 76


def test_languages_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, "xx"), (2, "12 !", "xx"), (None, "ab " * 40_000, "xx"), (2, "", None)],
                                 "doc_id long, text string, lang string")
    labeller = language.learn_languages(docs)
    got = sorted((r.doc_id or 0, r.lang_pred, round(r.score, 3)) for r in language.with_languages(docs, labeller).collect())
    assert got == [(0, "xx", 1.0), (1, "und", 0.0), (2, "und", 0.0), (2, "und", 0.0)]
    assert language.in_known_languages(docs, labeller, 0.5).collect()[0].lang == "xx"
    none = language.learn_languages(docs.limit(0))
    assert {r.lang_pred for r in language.with_languages(docs, none).collect()} == {"und"}


def test_likelihoods_beat_word_frequencies(spark, data_dir):
    docs = read_table(spark, f"{data_dir}/sf0.01", "documents")
    rows = recurrent.score_documents(docs, F.col("doc_id") % 5 > 0).collect()
    texts = {r.doc_id: [*(r.text or "").encode().lower().split(), None] for r in docs.collect()}
    uses = Counter(w for i, words in texts.items() if i % 5 for w in words)
    total = sum(uses.values())
    for r in rows:
        words = texts[r.doc_id]
        base = sum(math.log10((uses[w] + 0.5) / (total + 0.5 * (len(uses) + 1))) for w in words)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.train_tokens == total
        assert (r.n_tokens, r.n_known) == (len(words), sum(uses[w] > 0 for w in words))
    held_out = [r for r in rows if r.doc_id % 5 == 0]
    assert sum(r.score for r in held_out) > 0.95 * sum(r.base_score for r in held_out)


def test_network_gives_probabilities():
    network = recurrent.Network(np.full(recurrent.CLASSES + recurrent.TAILS + 1, 3.0), np.ones((recurrent.CLASSES, recurrent.CLASS_WORDS)))
    tokens = np.arange(recurrent.END + 1)
    scores = network.outputs(np.repeat(np.ones((1, recurrent.STATE), "f4"), len(tokens), axis=0), tokens)[0]
    assert math.isclose(np.exp(scores).sum(), 1, rel_tol=1e-4)
    long = np.array([*range(300), recurrent.END, 5, recurrent.END])
    both = network.score(long, np.array([301, 2]))
    assert np.allclose(both, [network.score(long[:301], np.array([301]))[0], network.score(long[301:], np.array([2]))[0]], rtol=1e-5)


def test_network_keeps_its_size():
    """Every score depends on it, so scores of different runs can only be compared if it stays."""
    assert (recurrent.STATE, recurrent.TAILS, recurrent.HEAD) == (32, 64, 8192)


def test_network_learns_from_whole_texts(spark):
    vocabulary, random = [f"word{i}" for i in range(5000)], np.random.default_rng(3)
    docs = spark.createDataFrame([(i, " ".join(random.permutation(vocabulary).tolist())) for i in range(5)], "doc_id long, text string")
    ones = np.ones((recurrent.CLASSES, recurrent.CLASS_WORDS))
    network = recurrent.Network(np.ones(recurrent.CLASSES + recurrent.TAILS + 1), ones)
    before = network.weights["inputs"].copy()
    recurrent.learn_together(network, docs.repartition(3), recurrent.Words([w.encode() for w in vocabulary]))
    changed = (network.weights["inputs"] != before).any(axis=1)
    assert changed[:5000].all() and np.isfinite(network.numbers()).all()


def test_network_learns_the_same_from_stored_tokens(spark):
    random = np.random.default_rng(6)
    docs = spark.createDataFrame([(i, " ".join(f"w{n}" for n in random.integers(0, 90, 40))) for i in range(30)],
                                 "doc_id long, text string").coalesce(1)
    words = recurrent.Words([f"w{n}".encode() for n in range(80)])
    networks = [recurrent.Network(np.ones(recurrent.CLASSES + recurrent.TAILS + 1), np.ones((recurrent.CLASSES, recurrent.CLASS_WORDS)))
                for _ in range(2)]
    rows = recurrent.with_tokens(docs, words)
    assert "text" not in rows.columns
    recurrent.learn_together(networks[0], docs, words)
    recurrent.learn_together(networks[1], rows, words)
    assert np.allclose(networks[0].numbers(), networks[1].numbers(), atol=1e-5)


def test_gradients_equal_small_changes():
    random = np.random.default_rng(7)
    network = recurrent.Network(random.integers(1, 99, recurrent.CLASSES + recurrent.TAILS + 1), np.ones((recurrent.CLASSES, recurrent.CLASS_WORDS)))
    states = random.uniform(-1, 1, (40, recurrent.STATE)).astype("f4")
    targets = np.append(random.integers(0, 300, 30), random.integers(recurrent.HEAD, recurrent.END + 1, 10))
    _, gradients, back = network.outputs(states, targets, 1)

    def slope(array, place):
        found = []
        for change in (0.01, -0.02):
            array[place] += change
            found.append(network.outputs(states, targets)[0].astype("f8").sum())
        array[place] += 0.01
        return (found[1] - found[0]) / 0.02

    for name, place in (("classes", (3, 0)), ("class_bias", 1), ("words", (1, 5, 7)), ("word_bias", (0, 9))):
        assert math.isclose(gradients[name][place], slope(network.weights[name], place), abs_tol=0.02)
    assert math.isclose(back[4, 2], slope(states, (4, 2)), abs_tol=0.02)


def test_likelihoods_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (None, "a b"), (2, "zz " * 30_000), (2, "a")], "doc_id long, text string")
    rows = recurrent.score_documents(docs, F.col("doc_id") == 2).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known) for r in rows) == [(0, 3, 2), (1, 1, 1), (2, 2, 2), (2, 30001, 30001)]
    assert all(np.isfinite(r.score) for r in rows)
    untrained = recurrent.score_documents(docs, F.lit(False)).collect()
    assert {r.n_known for r in untrained} == {0} and all(np.isfinite(r.score) for r in untrained)


def test_long_texts_are_labelled_in_pieces(spark, data_dir, monkeypatch):
    docs = read_table(spark, f"{data_dir}/sf0.001", "documents")
    labeller = language.learn_languages(docs)
    texts = [r.text.lower().encode() for r in docs.filter("length(text) > 3000").limit(8).collect()]
    whole = labeller.shares(texts)
    monkeypatch.setattr(language, "PIECE_BYTES", 1000)
    monkeypatch.setattr(language, "pieces", lambda text: tokens.pieces(text, 1000))
    assert len(texts) == 8 and np.allclose(labeller.shares(texts), whole, atol=1e-5)
