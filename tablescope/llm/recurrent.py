"""Log-likelihood of whole documents under a gated recurrent language model.

The model reads a document word by word and keeps a state; from the state it gives the
probability of every possible next word, and of the end. The output is factored by classes:
first the class of the next word, then the word within its class.

* The ``HEAD`` most frequent words are dealt to classes by frequency. Within a class, the state
  decides.
* All other words, known or not, fall in classes by their last letters. Within a class, a word has
  the share of its count over the whole training corpus, plus a half; one more half stands for
  all words never seen.

So every count in the training corpus bears on the scores, however many words there are, while the
network stays small. Its weights are learned from all training texts by truncated backpropagation:
in each of a few rounds, every task goes through its share of the texts, starting from the same
weights, and the weights that the tasks arrive at are averaged. Scoring carries the state on over
texts of any length.

Words are runs of characters other than ASCII white space, with A to Z in lower case. A null text
is empty and has only its end.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructType

from tablescope.llm.sequences import side_by_side
from tablescope.llm.tokens import slices
from tablescope.workspace import stored

CLASSES, CLASS_WORDS = 64, 128
HEAD = CLASSES * CLASS_WORDS
TAILS = 64
END = HEAD + TAILS
# Counts of so many frequent words go to every task (about 10 MB); those of the others are joined.
CARRIED = 1 << 17
STATE = 32
# Learning: streams of text read side by side in each round, steps between updates, and rate. Every
# round takes another part of the texts. Fewer streams mean more updates, which count most at first.
STREAMS, STEPS, RATE = (64, 128, 256), 32, 0.1
# Tokens whose outputs are worked out at once when scoring.
SCORED = 1 << 12
# Weights are averaged in pieces of so many numbers.
PIECE = 1 << 12
SLICE_BYTES = 1 << 23
# Tokens of two bytes each, of about as many texts.
TOKEN_BYTES = SLICE_BYTES // 3
# Words counted before a task hands on its counts.
COUNTED = 500_000


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (UTF-8) and ``uses`` over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for _, texts in slices(batch.column("text")):
                for text in texts:
                    found.update(text.lower().split())
                if len(found) > COUNTED:
                    yield as_batch(found)
                    found.clear()
        yield as_batch(found)

    def as_batch(found: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())],
                                          ["word", "uses"])

    return docs.select("text").mapInArrow(count, "word binary, uses long").groupBy("word").agg(F.sum("uses").alias("uses"))


def frequent_words(counts: DataFrame) -> list:
    """The most frequent words with their uses, at most ``CARRIED``, from the most used down.

    A histogram of uses, in steps of 4%, finds how many uses a word must have.
    """
    step = F.floor(F.log2("uses") * 16)
    room, least = CARRIED, None
    for row in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        least = row["step"]
    if least is None:
        return []
    return sorted(counts.filter(step >= least).collect(), key=lambda r: (-r["uses"], r["word"]))


def tail_class(word: Column) -> Column:
    """Class of a word outside the head, by its last two bytes."""
    return F.crc32(F.substring(word, -2, 2)) % TAILS


# Weights that share one learning rate along an axis, which makes them cheaper to learn and to average.
SHARED = {"inputs": 1, "words": 1}


@dataclass
class Network:
    """Weights of the recurrent network; the tables of inputs already hold their products with the gates."""

    class_uses: np.ndarray  # training tokens per output class: heads, tails, end
    word_uses: np.ndarray  # head class x word
    weights: dict[str, np.ndarray] = field(default_factory=dict)
    squares: dict[str, np.ndarray] = field(default_factory=dict)  # of past gradients; one per word for its vectors

    def __post_init__(self) -> None:
        random = np.random.default_rng(0)

        def normal(*shape: int) -> np.ndarray:
            return random.normal(0, 0.1, shape).astype("f4")

        self.weights = {
            "inputs": normal(END, 3 * STATE), "gates": normal(STATE, 3 * STATE),
            "classes": normal(STATE, len(self.class_uses)), "class_bias": np.log(self.class_uses + 0.5).astype("f4"),
            "words": normal(CLASSES, STATE, CLASS_WORDS), "word_bias": np.log(self.word_uses + 0.5).astype("f4")}
        self.squares = {k: np.full_like(v.mean(axis=SHARED[k], keepdims=True) if k in SHARED else v, 1e-4)
                        for k, v in self.weights.items()}

    def numbers(self) -> np.ndarray:
        """All that is learned, as one row of numbers."""
        return np.concatenate([v.ravel() for part in (self.weights, self.squares) for v in part.values()])

    def take(self, numbers: np.ndarray) -> None:
        """Go on from what ``numbers`` gave."""
        for part in (self.weights, self.squares):
            for name, old in part.items():
                part[name], numbers = numbers[:old.size].reshape(old.shape).astype("f4"), numbers[old.size:]

    def read(self, tokens: np.ndarray) -> np.ndarray:
        """What the words read bring to the gates, as number x text."""
        return np.ascontiguousarray(self.weights["inputs"].take(np.minimum(tokens, END - 1), axis=0).swapaxes(-1, -2))

    def step(self, state: np.ndarray, given: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next state, as number x text, and the recurrent part of its candidate.

        ``given`` comes from ``read`` and is overwritten by update gates, reset gates and candidate.
        """
        old = self.weights["gates"].T @ state
        gates, reset, new = given[:2 * STATE], given[STATE:2 * STATE], given[2 * STATE:]
        gates += old[:2 * STATE]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        kept = old[2 * STATE:]
        new += reset * kept
        np.tanh(new, out=new)
        after = state - new
        after *= given[:STATE]
        after += new
        return after, kept

    def outputs(self, states: np.ndarray, targets: np.ndarray, texts: int = 0):
        """Natural log-probability of each target (for tails, of its class); to learn from ``texts``, also mean gradients.

        The gradients are those of the output's weights, and of each state.
        """
        w, at, gradients, back = self.weights, np.arange(len(targets)), {}, None
        group = np.where(targets < HEAD, targets // CLASS_WORDS, targets - HEAD + CLASSES).astype("i2")
        # The last column takes in the biases.
        wide = np.ones((len(states), STATE + 1), "f4")
        wide[:, :STATE] = states
        odds = to_odds(wide @ np.vstack([w["classes"], w["class_bias"]]))
        total = totals(odds)
        found = odds[at, group] / total
        if texts:
            # Shares are odds by their total. Dividing the narrower side of each product comes to the same.
            odds[at, group] -= total
            total = total[:, None] * texts
            by_class = (wide / total).T @ odds
            back = odds @ w["classes"].T
            back /= total
        order = np.argsort(group, kind="stable")
        cuts = np.searchsorted(group[order], np.arange(CLASSES + 1)).tolist()
        spans = [(k, a, b) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        rows = order[:cuts[-1]]
        wide, at, word, odds = wide[rows], at[:len(rows)], targets[rows] % CLASS_WORDS, np.empty((len(rows), CLASS_WORDS), "f4")
        for k, a, b in spans:
            logits = np.matmul(wide[a:b, :STATE], w["words"][k], out=odds[a:b])
            logits += w["word_bias"][k]
        total = totals(to_odds(odds))
        found[rows] *= odds[at, word] / total
        if texts:
            odds[at, word] -= total
            total = total[:, None] * texts
            wide /= total
            more, by_word = np.empty((len(rows), STATE), "f4"), np.zeros((CLASSES, STATE + 1, CLASS_WORDS), "f4")
            for k, a, b in spans:
                np.matmul(wide[a:b].T, odds[a:b], out=by_word[k])
                np.matmul(odds[a:b], w["words"][k].T, out=more[a:b])
            more /= total
            back[rows] += more
            gradients = {"classes": by_class[:STATE], "class_bias": by_class[STATE],
                         "words": by_word[:, :STATE], "word_bias": by_word[:, STATE]}
        return np.log(found), gradients, back

    def learn(self, streams: np.ndarray) -> None:
        """Truncated backpropagation: ``streams`` is step x text; the state is carried on, and cleared after an end."""
        width = streams.shape[1]
        state = np.zeros((STATE, width), "f4")
        for start in range(0, len(streams), STEPS):
            part = streams[start:start + STEPS]
            goes_on = (part != END).astype("f4")[:, None]
            given = self.read(part)
            states, kept = np.empty((2, len(part), STATE, width), "f4")
            for t in range(len(part)):
                states[t] = state
                state, kept[t] = self.step(state, given[t])
                state *= goes_on[t]
            _, gradients, back = self.outputs(states.swapaxes(1, 2).reshape(-1, STATE), part.ravel(), width)
            back = np.ascontiguousarray(back.reshape(len(part), width, STATE).swapaxes(1, 2))
            # What a change of the next state means for both gates and the candidate, worked out for all steps at once.
            update, reset, new = given.reshape(len(part), 3, STATE, width).swapaxes(0, 1)
            change = np.empty((len(part), 3, STATE, width), "f4")
            by_new = (1 - update) * (1 - new * new) * goes_on
            np.multiply((states - new) * goes_on, update * (1 - update), out=change[:, 0])
            np.multiply(by_new, reset, out=change[:, 2])
            np.multiply(change[:, 2], kept * (1 - reset), out=change[:, 1])
            update *= goes_on
            carry, gates = np.zeros_like(state), self.weights["gates"]
            for t in range(len(part) - 1, -1, -1):
                change[t] *= carry
                by_new[t] *= carry
                carry *= update[t]
                carry += gates @ change[t].reshape(-1, width)
                carry += back[t]
            change = change.reshape(len(part), -1, width)
            gradients["gates"] = (states @ change.swapaxes(1, 2)).sum(axis=0)
            change[:, 2 * STATE:] = by_new
            # Only the rows of words that were read change.
            rows, inputs = sums_by_key(np.minimum(part, END - 1).ravel(), change.swapaxes(1, 2).reshape(-1, 3 * STATE))
            self.update("inputs", inputs, rows)
            for name, gradient in gradients.items():
                self.update(name, gradient)

    def update(self, name: str, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
        np.clip(gradient, -1, 1, out=gradient)
        square = gradient * gradient
        self.squares[name][rows] += square.mean(axis=SHARED[name], keepdims=True) if name in SHARED else square
        gradient *= RATE / np.sqrt(self.squares[name][rows])
        self.weights[name][rows] -= gradient

    def score(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log-probability of each text; ``tokens`` holds one text after another, each with its end."""
        offsets, running, where = side_by_side(lengths)
        laid = np.empty_like(tokens)
        laid[where] = tokens
        found, state = np.empty(len(tokens)), np.zeros((STATE, len(lengths)), "f4")
        for first in range(0, len(running), STEPS):
            spans = list(zip(offsets[first:first + STEPS].tolist(), running[first:first + STEPS].tolist()))
            begin, end = spans[0][0], sum(spans[-1])
            states = np.empty((end - begin, STATE), "f4")
            for a, n in spans:
                state = state[:, :n]
                states[a - begin:a - begin + n] = state.T
                state = self.step(state, self.read(laid[a:a + n]))[0]
            for a in range(begin, end, SCORED):
                b = min(a + SCORED, end)
                found[a:b] = self.outputs(states[a - begin:b - begin], laid[a:b])[0]
        return np.add.reduceat(found[where], np.cumsum(lengths) - lengths)


def to_odds(logits: np.ndarray) -> np.ndarray:
    """Exponentials, in place. The bounds lie far beyond what a network learns, and within single precision."""
    np.clip(logits, -60, 60, out=logits)
    return np.exp(logits, out=logits)


def totals(odds: np.ndarray) -> np.ndarray:
    return odds @ np.ones(odds.shape[1], "f4")


def sums_by_key(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``keys`` and the sum of each one's ``rows``, which are overwritten: they are added in pairs, then pairs of pairs."""
    at = np.argsort(keys.astype("i2"), kind="stable")
    first = np.flatnonzero(np.diff(keys[at], prepend=-1))
    place = np.arange(len(at)) - np.repeat(first, np.diff(first, append=len(at)))
    left, step = np.flatnonzero(place), 1
    while len(left):
        odd = place[left] & step > 0
        add = left[odd]
        rows[at[add - step]] += rows[at[add]]
        left, step = left[~odd], 2 * step
    return keys[at[first]], rows[at[first]]


class Words:
    """Token numbers of frequent words, and if scores are to be made from them, what words and tail classes weigh (log10)."""

    def __init__(self, frequent: list[bytes], log_uses: np.ndarray | None = None, log_tails: np.ndarray | None = None):
        self.number = {w: i for i, w in enumerate(frequent)}
        self.token = np.array([*range(len(frequent[:HEAD])), *map(tail_token, frequent[HEAD:])], "i2")
        self.log_uses = np.zeros(len(frequent)) if log_uses is None else log_uses
        self.log_tails = np.append(np.zeros(TAILS) if log_tails is None else log_tails, 0)  # the end weighs nothing

    def tokens(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Tokens with the end, the numbers of frequent words, and the words that aren't frequent."""
        numbers = np.fromiter(map(self.number.get, words, repeat(-1)), "i8", len(words))
        tokens, known = np.full(len(words) + 1, END, "i2"), numbers >= 0
        rare = [words[i] for i in np.flatnonzero(~known).tolist()]
        numbers = numbers[known]
        tokens[:-1][known], tokens[:-1][~known] = self.token[numbers], [*map(tail_token, rare)]
        return tokens, numbers, rare


def tail_token(word: bytes) -> int:
    return HEAD + crc32(word[-2:]) % TAILS


def with_tokens(docs: DataFrame, words: Words, *others: Column) -> DataFrame:
    """Every text as ``tokens`` (16 bits each), with the round in which it may be learned from, and ``others``.

    Also ``n_tokens``, ``n_known`` (words that are frequent), ``base`` (log10 of their uses), ``within`` (log10 of the shares
    that frequent words have in their tail classes, and of one in their class for the rest) and ``rare``, all other words.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch.column("text"), SLICE_BYTES):
                cut = [words.tokens(t.lower().split()) for t in part]
                kept = batch.drop_columns("text").slice(first, len(part))
                yield pa.RecordBatch.from_arrays([
                    *kept.columns, pa.array([c[0].tobytes() for c in cut], pa.binary()),
                    pa.array([len(c[0]) for c in cut], pa.int64()), pa.array([len(c[1]) for c in cut], pa.int64()),
                    pa.array([words.log_uses[c[1]].sum() for c in cut], pa.float64()),
                    pa.array([words.log_uses[c[1][c[1] >= HEAD]].sum() - words.log_tails[c[0][c[0] >= HEAD] - HEAD].sum()
                              for c in cut], pa.float64()),
                    pa.array([c[2] for c in cut], pa.list_(pa.binary()))], kinds.names)

    # By row and not by text alone, so that copies of one text are dealt to all rounds.
    dealt = F.pmod(F.xxhash64("doc_id", "text"), F.lit(len(STREAMS))).alias("round")
    docs = docs.select(*others, dealt, "text")
    kinds = StructType([f for f in docs.schema if f.name != "text"])
    kinds = (kinds.add("tokens", "binary").add("n_tokens", "long").add("n_known", "long").add("base", "double")
             .add("within", "double").add("rare", ArrayType(BinaryType())))
    return docs.mapInArrow(number, kinds)


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``) by a model of the rows where ``training`` holds.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (add-half word frequencies) and ``score``, both log10 probabilities of the whole text.
    """
    learned = docs.filter(F.coalesce(training, F.lit(False)))
    counts = stored(word_counts(learned))
    texts = learned.count()
    top = frequent_words(counts)
    frequent, uses = [bytes(r["word"]) for r in top], np.array([r["uses"] for r in top], "i8")
    total = counts.agg(F.coalesce(F.sum("uses"), F.lit(0)).alias("uses"), F.count(F.lit(1)).alias("words")).first()
    all_tokens, distinct = total["uses"] + texts, total["words"] + (texts > 0)
    # What all words of a tail class weigh: their counts, a half each, and a half for unseen ones.
    weights, tail_uses = np.full(TAILS, 0.5), np.zeros(TAILS)
    for r in counts.groupBy(tail_class(F.col("word")).alias("tail")).agg(F.sum("uses").alias("uses"), F.count(F.lit(1)).alias("words")).collect():
        weights[r["tail"]] += r["uses"] + 0.5 * r["words"]
        tail_uses[r["tail"]] += r["uses"]
    for word, n in zip(frequent[:HEAD], uses[:HEAD].tolist()):
        weights[crc32(word[-2:]) % TAILS] -= n + 0.5
        tail_uses[crc32(word[-2:]) % TAILS] -= n
    head = np.zeros(HEAD)
    head[:len(uses[:HEAD])] = uses[:HEAD]
    head = head.reshape(CLASSES, CLASS_WORDS)
    network = Network(np.concatenate([head.sum(axis=1), tail_uses, [texts]]), head)
    network.weights["word_bias"][head == 0] = -30 if len(frequent) else 0  # places that no word fills
    words = Words(frequent, np.log10(uses + 0.5), np.log10(weights))
    # Words are looked up once, for learning and for scoring.
    rows = stored(with_tokens(docs, words, F.col("doc_id").cast("long"), F.coalesce(training, F.lit(False)).alias("learned"))
                  .withColumn("row", F.monotonically_increasing_id()))
    if texts:
        learn_together(network, rows.filter("learned"), words)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch.column("tokens"), TOKEN_BYTES):
                tokens, lengths = np.frombuffer(b"".join(part), "i2"), np.array([len(t) // 2 for t in part])
                kept = batch.drop_columns("tokens").slice(first, len(part))
                yield kept.append_column("network", pa.array(network.score(tokens, lengths) / np.log(10)))

    scored = stored(rows.select("row", "doc_id", "n_tokens", "n_known", "base", "within", "tokens").mapInArrow(
        score, "row long, doc_id long, n_tokens long, n_known long, base double, within double, network double"))
    # Words that no task carries are rare, so none of them is a hot key.
    rare = rows.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.coalesce("uses", F.lit(0)) + 0.5)).alias("logs"), F.count("uses").alias("known"))
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0)) + int(texts > 0)).alias("n_known"),
        F.lit(all_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + float(np.log10(texts + 0.5)) + logs - F.col("n_tokens") * float(np.log10(all_tokens + 0.5 * (distinct + 1)))).alias("base_score"),
        (F.col("network") + F.col("within") + logs).alias("score"))


def learn_together(network: Network, docs: DataFrame, words: Words) -> None:
    """Teach ``network`` all texts of ``docs``, each in one of the rounds. They are looked up in ``words`` if they aren't tokens yet."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = 0
        for batch in batches:
            for _, texts in slices(batch.column("tokens"), TOKEN_BYTES):
                tokens = np.frombuffer(b"".join(texts), "i2")
                network.learn(streams(tokens, width))
                learned += len(tokens)
        if learned:
            numbers = network.numbers()
            yield as_batch({i: numbers[i * PIECE:(i + 1) * PIECE] for i in range(pieces)}, dict.fromkeys(range(pieces), learned))

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        weights: Counter[int] = Counter()
        for row in (r for b in batches for r in b.to_pylist()):
            sums[row["piece"]] = sums.get(row["piece"], 0) + np.frombuffer(row["numbers"], "f4").astype("f8") * row["tokens"]
            weights[row["piece"]] += row["tokens"]
        yield as_batch({i: total / weights[i] for i, total in sums.items()}, weights)

    def as_batch(numbers: dict[int, np.ndarray], tokens: dict[int, int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array(list(numbers), pa.int32()), pa.array([tokens[i] for i in numbers], pa.int64()),
            pa.array([n.astype("f4").tobytes() for n in numbers.values()], pa.binary())], ["piece", "tokens", "numbers"])

    pieces, kinds = -(-len(network.numbers()) // PIECE), "piece int, tokens long, numbers binary"
    if "tokens" not in docs.columns:
        docs = with_tokens(docs, words)
    for part, width in enumerate(STREAMS):
        mine = docs.filter(F.col("round") == part).select("tokens")
        found = mine.mapInArrow(learn, kinds).repartition("piece").mapInArrow(average, kinds).collect()
        if found:
            network.take(np.concatenate([np.frombuffer(r["numbers"], "f4") for r in sorted(found)]))


def streams(tokens: np.ndarray, width: int) -> np.ndarray:
    """``tokens`` cut into ``width`` streams side by side, as step x stream; the last is filled up from the start."""
    return np.ascontiguousarray(np.resize(tokens, (width, -(-len(tokens) // width))).T)
