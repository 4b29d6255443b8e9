"""Repeated lines against a search over all runs, and mixes against their targets."""

import random

import pytest

from tablescope.llm import line_runs, mixing


def deleted(docs, min_words):
    """Lines in any run of lines with enough words that stands earlier, by trying every run."""
    first, gone, texts = {}, {}, []
    for doc_id, text in sorted(docs):
        texts.append((doc_id, [(i, x.strip()) for i, x in enumerate((text or "").split("\n")) if x.strip()]))
    runs = [(k, i, j) for k, (_, held) in enumerate(texts) for i in range(len(held)) for j in range(i + 1, len(held) + 1)]
    for k, i, j in runs:
        run = tuple(x for _, x in texts[k][1][i:j])
        first.setdefault(run, (k, i))
        if sum(len(x.split()) for x in run) >= min_words and first[run] < (k, i):
            gone.setdefault(texts[k][0], set()).update(line for line, _ in texts[k][1][i:j])
    return gone


@pytest.mark.parametrize("seed", range(3))
def test_later_copies_of_runs_go(spark, seed):
    source = random.Random(seed)
    lines = [" ".join(source.choice("abcdefgh") for _ in range(source.choice([1, 1, 2, 3, 6]))) for _ in range(9)]
    docs = [(i, "\n".join(source.choice([*lines, "", " "]) for _ in range(source.randrange(14)))) for i in range(40)]
    gone = deleted(docs, 5)
    got = line_runs.without_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert len(got) == 40 and gone
    for row in got:
        text = dict(docs)[row.doc_id]
        want = "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone.get(row.doc_id, ()))
        assert row.text == (want if want.strip() or not gone.get(row.doc_id) else "")
        assert row.lines_deleted == len(gone.get(row.doc_id, ()))


def test_lines_of_odd_documents(spark):
    line = "one two three four five six"
    docs = spark.createDataFrame([(1, line, 5), (2, None, 5), (3, "", 5), (None, f"{line}\r\nmine", 5), (1, line, 5)],
                                 "doc_id long, text string, gone_id int")
    got = sorted(((r.doc_id or 0, r.text, r.gone_id) for r in line_runs.without_repeated_lines(docs).collect()), key=str)
    assert got == [(0, "mine", 5), (1, line, 5), (1, line, 5), (2, None, 5), (3, "", 5)]
    assert line_runs.without_repeated_lines(docs.limit(0)).count() == 0


def test_many_repeated_lines_in_one_text(spark):
    text = "\n".join(["one two three four five six"] * 20_000)
    docs = spark.createDataFrame([(1, text), (2, f"{text}\nmine")], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.lines_deleted) for r in line_runs.without_repeated_lines(docs).collect()}
    assert got == {1: ("one two three four five six", 19_999), 2: ("mine", 20_000)}


def test_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), ("c", 100, 1.0), (None, 0, 5.0)],
                                  "source string, source_size long, weight double")
    got = {r.source: r.target for r in mixing.source_targets(sizes, share=1.5, most=2.0).collect()}
    # 315 words in all: a stops at 20, and 295 go 2 to 1 to b and c.
    assert got["a"] == 20 and got[None] == 0
    assert got["b"] == pytest.approx(295 * 2 / 3) and got["c"] == pytest.approx(295 / 3)


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 9), f"s{i % 4}" if i % 5 else None, i) for i in range(6000)],
                                 "doc_id long, text string, source string, size int")
    plan = mixing.mix_plan(docs)
    rows = plan.select("doc_id", "size", "source_size", "target", "copies").collect()
    taken, targets = {}, {}
    for r in rows:
        source = r.doc_id % 4 if r.doc_id % 5 else None
        assert r.copies <= 2
        taken[source] = taken.get(source, 0) + r.size * r.copies
        targets[source] = r.target
    assert taken == pytest.approx(targets, rel=0.06)
    again = {r.doc_id: r.copies for r in mixing.mix_plan(docs.repartition(5)).collect()}
    assert again == {r.doc_id: r.copies for r in rows}
    mix = mixing.mixed(docs)
    assert mix.columns == docs.columns and mix.count() == sum(again.values())
    assert mixing.mixed(docs.limit(0)).count() == 0
