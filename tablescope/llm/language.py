"""Languages of words and documents, by a linear-chain conditional random field.

Every word has a score per language, the sum of learned weights of its features: its letter
trigrams with the word's borders, its first and last letters, and the word itself (the lexicon).
Learned transition weights say how likely a text changes from one language to another between two
words. The forward-backward algorithm turns both into the probability of each language for each
word, in view of the whole text. A document gets the language with the largest mean over its words.

Features are hashed from bytes of the lower-cased text, for all words of many texts at once. Runs of
``a`` to ``z`` and of non-ASCII characters count as words.

Training draws a bounded number of documents per language, and of each a bounded window, both picked
by hash. As such texts hold one language each, they are cut and joined into code-switched
sequences to learn transitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.llm.sequences import side_by_side, windows
from tablescope.llm.tokens import PIECE_BYTES, leaving_no_memory, pieces, plain_names, slices

UNKNOWN = "und"
BITS = 17
# Odd multipliers for hashing: trigrams, first letters, last letters, words.
MIX = np.array([2654435761, 2246822519, 3266489917, 668265263], "u8")
POWERS = np.cumprod(np.full(64, 1099511628211, "u8"))
# Texts are labelled in slices of about so many bytes. Large slices walk more texts side by side.
SLICE_BYTES = 1 << 22
# Training: documents per language, letters of each, words per sequence, sequences per step, and steps.
SAMPLE_DOCUMENTS = 600
WINDOW_LETTERS = 2000
SEQUENCE, BATCH, STEPS, RATE = 48, 64, 400, 0.2


@dataclass
class Words:
    """Features of the words of several texts."""

    text: np.ndarray  # the text that each word belongs to
    trigrams: np.ndarray  # of all words, one after another
    starts: np.ndarray  # where each word's trigrams start
    others: np.ndarray  # word x (first letters, last letters, word)
    spans: np.ndarray  # word x (start, end), in bytes of the joined texts


def features(texts: list[bytes]) -> Words:
    """Words of lower-cased UTF-8 texts."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", "u1")
    letter = ((data >= 97) & (data <= 122)) | (data >= 128)
    edge = np.diff(letter.view("i1"))
    first, end = np.flatnonzero(edge == 1) + 1, np.flatnonzero(edge == -1) + 1
    letters = np.where(letter, data, 32).astype("u8")
    at = np.flatnonzero(letter)
    lengths = end - first
    starts = np.cumsum(lengths) - lengths

    def bucket(code: np.ndarray, kind: int) -> np.ndarray:
        code = code * MIX[kind]
        return (((code ^ (code >> np.uint64(29))) >> np.uint64(4)) & np.uint64((1 << BITS) - 1)).astype("i4")

    def joined(places: Iterable[np.ndarray]) -> np.ndarray:
        code = np.uint64(0)
        for p in places:
            code = code * np.uint64(257) + letters[p]
        return code

    trigrams = bucket(joined((at - 1, at, at + 1)), 0)
    place = np.minimum(np.arange(len(at)) - np.repeat(starts, lengths), len(POWERS) - 1)
    word = np.add.reduceat(letters[at] * POWERS[place], starts) if len(starts) else np.zeros(0, "u8")
    prefix = joined(np.minimum(first + i, end) for i in range(4))
    suffix = joined(np.maximum(end - 1 - i, first - 1) for i in range(4))
    borders = np.cumsum([len(t) + 1 for t in texts])
    return Words(np.searchsorted(borders, first - 1, side="right"), trigrams, starts,
                 np.stack([bucket(prefix, 1), bucket(suffix, 2), bucket(word, 3)], axis=1), np.stack([first, end], axis=1) - 1)


def marginals(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray,
              count_moves: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each label for each word, and if asked for, expected transitions between neighbours.

    ``scores`` holds the words of one sequence after another. All sequences are walked side by side,
    from the longest to the shortest, so the ones still running at a step are the first ones.
    """
    offsets, running, where = side_by_side(lengths)
    word = np.empty_like(scores)
    word[where] = np.exp(scores - scores.max(axis=1, keepdims=True))
    move = np.exp(transitions).astype(scores.dtype)
    ahead, back = np.empty_like(word), np.ones_like(word)
    spans = list(zip(offsets[:-1].tolist(), running.tolist()))
    last = None
    for a, n in spans:
        now = word[a:a + n] if last is None else (last[:n] @ move) * word[a:a + n]
        last = ahead[a:a + n] = now / now.sum(axis=1, keepdims=True)
    for (a, _), (b, n) in zip(reversed(spans[:-1]), reversed(spans[1:])):
        now = (back[b:b + n] * word[b:b + n]) @ move.T
        back[a:a + n] = now / now.sum(axis=1, keepdims=True)
    both = ahead * back
    both /= both.sum(axis=1, keepdims=True)
    moves = np.zeros_like(move)
    for (a, _), (b, n) in zip(spans[:-1], spans[1:]) if count_moves else ():
        pair = ahead[a:a + n, :, None] * move * (word[b:b + n] * back[b:b + n])[:, None]
        moves += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    return both[where], moves


def chain(scores: np.ndarray, transitions: np.ndarray, before: np.ndarray | None, after: np.ndarray | None = None,
          back: bool = False):
    """The state after a stretch of one text's words, or with ``back``, its probabilities and the message to the word before.

    ``before`` is the state of the word before the stretch, and ``after`` the message from the word after it.
    """
    word, move = np.exp(scores - scores.max(axis=1, keepdims=True)), np.exp(transitions).astype(scores.dtype)
    ahead = np.empty_like(word)
    for i, w in enumerate(word):
        now = w if before is None else (before @ move) * w
        ahead[i] = before = now / now.sum()
    if not back:
        return before
    message = np.ones(word.shape[1], word.dtype) if after is None else after
    for i in range(len(word) - 1, -1, -1):
        ahead[i] *= message
        message = (message * word[i]) @ move.T
        message /= message.sum()
    return ahead / ahead.sum(axis=1, keepdims=True), message


class Labeller:
    """Labels words and texts with one of ``languages``."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.weights = np.zeros((4, 1 << BITS, len(languages)), "f4")
        self.transitions = np.zeros((len(languages), len(languages)), "f4")

    def scores(self, words: Words) -> np.ndarray:
        if not len(words.starts):
            return np.zeros((0, len(self.languages)), "f4")
        size = np.diff(np.append(words.starts, len(words.trigrams)))
        out = np.add.reduceat(self.weights[0][words.trigrams], words.starts, axis=0) / size[:, None].astype("f4")
        return out + sum(self.weights[1 + i][words.others[:, i]] for i in range(3))

    def fit(self, texts: list[bytes], labels: np.ndarray, seed: int = 0) -> None:
        """Learn from texts of one language each, joined into code-switched sequences."""
        random = np.random.default_rng(seed)
        words = features(texts)
        if not len(words.starts):
            return
        label, total = labels[words.text], np.append(words.starts, len(words.trigrams))
        squares, moved = np.full_like(self.weights, 1e-6), np.full_like(self.transitions, 1e-6)
        lengths = np.full(BATCH, SEQUENCE)
        for _ in range(STEPS):
            # A sequence goes on in its text, and jumps to any other place with a chance of 1 in 16.
            jump = random.random((BATCH, SEQUENCE)) < 1 / 16
            jump[:, 0] = True
            steps = np.arange(BATCH * SEQUENCE)
            origin = np.maximum.accumulate(np.where(jump.ravel(), steps, 0))
            chosen = (random.integers(len(label), size=BATCH * SEQUENCE)[origin] + steps - origin) % len(label)
            size = total[chosen + 1] - total[chosen]
            starts = np.cumsum(size) - size
            grams = words.trigrams[np.arange(size.sum()) - np.repeat(starts - total[chosen], size)]
            part = Words(chosen, grams, starts, words.others[chosen], words.spans[chosen])
            guess, moves = marginals(self.scores(part), lengths, self.transitions, count_moves=True)
            truth = np.eye(len(self.languages), dtype="f4")[label[chosen]]
            error = (truth - guess) / BATCH
            paired = truth.reshape(BATCH, SEQUENCE, -1)
            self.step(self.transitions, moved, (np.einsum("bti,btj->ij", paired[:, :-1], paired[:, 1:]) - moves) / BATCH)
            for kind, ids, gain in ((0, grams, np.repeat(error / size[:, None], size, axis=0)),
                                    *((1 + i, part.others[:, i], error) for i in range(3))):
                touched, where = np.unique(ids, return_inverse=True)
                gradient = np.stack([np.bincount(where, gain[:, j], len(touched)) for j in range(gain.shape[1])], axis=1)
                values, seen = self.weights[kind][touched], squares[kind][touched]
                self.step(values, seen, gradient)
                self.weights[kind][touched], squares[kind][touched] = values, seen

    @staticmethod
    def step(values: np.ndarray, squares: np.ndarray, gradient: np.ndarray) -> None:
        squares += gradient * gradient
        values += RATE * gradient / np.sqrt(squares)

    def shares(self, texts: list[bytes]) -> np.ndarray:
        """Mean probability of each language over the words of each text, and last, that of each word's own language.

        All are 0 for texts without words.
        """
        if long := {i for i, t in enumerate(texts) if len(t) > 2 * PIECE_BYTES}:
            out = self.shares([b"" if i in long else t for i, t in enumerate(texts)])
            for i in long:
                out[i] = self.long_shares(texts[i])
            return out
        held = [(w.text + i, self.scores(w)) for i, w in
                ((i, features(texts[i:i + 200])) for i in range(0, len(texts), 200))]
        text, scores = (np.concatenate(x) for x in zip(*held)) if held else (np.zeros(0, "i8"), np.zeros((0, 1), "f4"))
        lengths = np.bincount(text, minlength=len(texts))
        found = marginals(scores, lengths, self.transitions)[0]
        sums = np.stack([np.bincount(text, p, len(texts)) for p in (*found.T, found.max(axis=1, initial=0))], axis=1)
        return sums / np.maximum(lengths, 1)[:, None]

    def long_shares(self, text: bytes) -> np.ndarray:
        """The same for one long text, whose words are never all in memory.

        The way forward keeps only the state before each piece. The way back works out each piece's
        states once more, from the last piece to the first.
        """
        before = [None]
        for piece in pieces(text):
            scores = self.scores(features([piece]))
            before.append(chain(scores, self.transitions, before[-1]) if len(scores) else before[-1])
        sums, n, after = np.zeros(len(self.languages) + 1), 0, None
        for place, piece in reversed(list(enumerate(pieces(text)))):
            scores = self.scores(features([piece]))
            if len(scores):
                found, after = chain(scores, self.transitions, before[place], after, back=True)
                sums, n = sums + np.append(found.sum(axis=0, dtype="f8"), found.max(axis=1).sum(dtype="f8")), n + len(scores)
        return sums / max(n, 1)

    def label_words(self, text: str) -> list[tuple[str, str]]:
        """Each word of a text, lower-cased, with its language."""
        data = text.lower().encode()
        words = features([data])
        best = marginals(self.scores(words), np.array([len(words.starts)]), self.transitions)[0].argmax(axis=1)
        return [(data[a:b].decode(), self.languages[k]) for (a, b), k in zip(words.spans.tolist(), best.tolist())]


def learn_languages(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Labeller:
    """Learn from ``text`` and ``lang`` of ``docs``, from about ``sample`` different texts per language.

    Rows where either is null are left out.
    """
    known = docs.filter("lang is not null and text is not null")
    texts = known.select("lang", F.xxhash64("text").alias("text")).distinct()  # copies are drawn as one
    counts = {r["lang"]: r["count"] for r in texts.groupBy("lang").count().collect()}
    languages = sorted(counts)
    labeller = Labeller(languages)
    if not languages:
        return labeller
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample / counts[k]))])
    drawn = windows(known, share[F.col("lang")], WINDOW_LETTERS).limit(2 * sample * len(languages)).collect()
    drawn = sorted(drawn, key=lambda r: (r["lang"], r["text"]))
    random = np.random.default_rng(0).permutation(len(drawn))
    labeller.fit([drawn[i]["text"].lower().encode() for i in random],
                 np.array([languages.index(drawn[i]["lang"]) for i in random], "i8"))
    return labeller


def _labelled(labeller: Labeller, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of each text's language, or -1, its score, and how sure the languages of its words are on average."""
    lowered = [t.decode().lower() for t in texts]
    fit = np.array([bool(labeller.languages) and any(map(str.isalpha, t)) for t in lowered], bool)
    if not fit.any():
        return np.full(len(texts), -1), np.zeros(len(texts)), np.zeros(len(texts))
    shares = labeller.shares([t.encode() for t in lowered])
    best, sure = shares[:, :-1].argmax(axis=1), np.where(fit, shares[:, -1], 0.0)
    return np.where(fit, best, -1), np.where(fit, np.minimum(shares[np.arange(len(texts)), best], 1.0), 0.0), sure


def with_languages(docs: DataFrame, labeller: Labeller) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the mean probability of that language) of every row of ``docs``.

    Texts that are null or have no letter are ``und`` with score 0, as are all texts if no language was learned.
    """
    names = [*labeller.languages, UNKNOWN]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column("text"), SLICE_BYTES):
                best, score, _ = _labelled(labeller, texts)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(texts)),
                                                  pa.array([names[k] for k in best.tolist()], pa.string()),
                                                  pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(leaving_no_memory(label), "doc_id long, lang_pred string, score double")


def in_known_languages(docs: DataFrame, labeller: Labeller, least_sure: float) -> DataFrame:
    """The rows of ``docs`` whose words' languages have a mean probability of ``least_sure``; all columns come through.

    A text may mix languages, as long as the language of each word is clear.
    """
    text, plain = docs.columns.index("text"), plain_names(docs)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(text), SLICE_BYTES):
                best, _, sure = _labelled(labeller, texts)
                yield batch.slice(first, len(texts)).filter(pa.array((best >= 0) & (sure >= least_sure)))

    return plain.mapInArrow(leaving_no_memory(keep), plain.schema).toDF(*docs.columns)
