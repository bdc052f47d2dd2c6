"""Toxicity: a support vector machine with a string kernel over sentences.

Two words are alike as far as they share subsequences of three characters; each counts less the more
characters lie in its gaps. So an insult with characters between its letters stays close to the plain
one. A sentence is as close to a landmark as its closest word. The landmarks are words that toxic
documents hold far more often than others; by the Nyström method a sentence's
likeness to them becomes a vector in which the kernel is an inner product, and the machine is linear.
A document scores as the mean of its three worst words, each read as a sentence: one word that happens to
look like an insult is not enough.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweb.llm.quality import labelled_sample

DOCS_PER_CLASS = 1500          # labelled documents taken for training, of each class
SENTENCES_PER_CLASS = 4000     # labelled sentences taken for training, of each class
CANDIDATES = 400               # telling words that mark a sentence as toxic
LANDMARKS = 48
LEAST_LIKE = 0.06              # words less like every landmark count as unlike
ALIKE = 0.5                    # landmarks are less alike than this
FEWEST_SENTENCES = 4           # sentences of toxic documents that must hold a telling word
GAP, DECAY = 3, 0.75           # largest step between two characters; weight of each character in a gap
POWER = 2                      # of the likeness; a power of a kernel is a kernel, and sets close words apart
LETTERS = 64                   # character classes: a-z, the rest by remainder, and the start of a word
WORST_WORDS = 3                # words that a document is judged by
WORDS_KEPT = 300_000
SPACED = re.compile(r"(?<!\S)(?:[^\W\d_] ){3,}[^\W\d_](?!\S)")
EDGES = " .,;:!?\"'()[]{}*#$%&|<>-_"
START = "\1"                   # stands before each word, so that stems count more than endings
STEPS = [(i, j, DECAY ** (i + j - 2)) for i in range(1, GAP + 1) for j in range(1, GAP + 1)]
OTHERS = LETTERS - 28          # classes for letters beyond a-z: neighbours in an alphabet differ


def tokens(text: str | None) -> list[str]:
    """Lower-cased words with their punctuation; letters that stand alone in a row are one word."""
    return SPACED.sub(lambda m: m.group().replace(" ", ""), (text or "").lower()).split()


def letters(word: str) -> str:
    """A word without what is no letter: marks between its letters change nothing."""
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


@lru_cache(maxsize=1)
def classes() -> np.ndarray:
    """The class of each code point, 0 for the end of a word."""
    points = np.arange(0x110000)
    found = np.where((points >= ord("a")) & (points <= ord("z")), points - 96, 27 + points % OTHERS)
    found[0], found[ord(START)] = 0, LETTERS - 1
    return found.astype(np.uint8)


def subsequences(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row, code and weight of every gapped subsequence of three characters, scaled to its word."""
    data = [START + letters(w) for w in words]
    lengths = np.fromiter(map(len, data), np.int64, len(data))
    for size in np.unique(np.maximum(8, 1 << np.ceil(np.log2(np.maximum(lengths, 1))).astype(int))).tolist():
        rows = np.flatnonzero((lengths <= size) & (lengths > (size // 2 if size > 8 else 2)))
        step = max(1, 2_000_000 // size)
        for at in range(0, len(rows), step):
            some = rows[at:at + step]
            points = "".join(data[r].ljust(size, "\0") for r in some).encode("utf-32-le", "surrogatepass")
            chars = classes()[np.frombuffer(points, np.uint32)].reshape(-1, size).astype(np.int64)
            n = lengths[some][:, None]
            norm = np.sqrt(sum(np.maximum(n[:, 0] - i - j, 0) * w * w for i, j, w in STEPS))
            for i, j, weight in STEPS:
                codes = (chars[:, :size - i - j] * LETTERS + chars[:, i:size - j]) * LETTERS + chars[:, i + j:]
                row, col = np.nonzero(np.arange(size - i - j) < n - i - j)
                yield some[row], codes[row, col], weight / norm[row]


def vector_lengths(words: list[str]) -> np.ndarray:
    """Length of each word's vector; over 1 where a word repeats its subsequences."""
    found = [np.concatenate(x) for x in zip(*subsequences(words))]
    if not found:
        return np.ones(len(words))
    keys, at = np.unique(found[0] * LETTERS ** 3 + found[1], return_inverse=True)
    squares = np.bincount(at, found[2]) ** 2
    return np.sqrt(np.maximum(np.bincount(keys // LETTERS ** 3, squares, len(words)), 1))


@dataclass
class StringKernel:
    """Likeness of words to a list of landmarks."""

    landmarks: list[str]
    at: np.ndarray = field(init=False)      # row of ``weights`` for each code, 0 for codes of no landmark
    weights: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        found = [np.concatenate(x) for x in zip(*subsequences(self.landmarks))]
        codes, rows = np.unique(found[1], return_inverse=True)
        self.at = np.zeros(LETTERS ** 3, np.int32)
        self.at[codes] = np.arange(len(codes)) + 1
        self.weights = np.zeros((len(codes) + 1, len(self.landmarks)), np.float32)
        np.add.at(self.weights, (rows + 1, found[0]), found[2])
        self.weights /= vector_lengths(self.landmarks).astype(np.float32)

    def likeness(self, words: list[str]) -> np.ndarray:
        out = np.zeros((len(words), len(self.landmarks)), np.float32)
        for rows, codes, weight in subsequences(words):
            at = self.at[codes]
            if len(hit := np.flatnonzero(at)):
                rows = rows[hit]
                starts = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
                out[rows[starts]] += np.add.reduceat(self.weights[at[hit]] * weight[hit, None].astype(np.float32), starts)
        near = np.flatnonzero(out.max(1) ** POWER >= LEAST_LIKE)  # the others are unlike, whatever their length
        if len(near):
            out[near] /= vector_lengths([words[i] for i in near])[:, None]
        return out ** POWER


class Sentences:
    """Likeness of each sentence of a text to the landmarks; remembers words up to a bound."""

    def __init__(self, kernel: StringKernel):
        self.kernel, self.known = kernel, {}
        self.rows, self.ends = np.zeros((0, len(kernel.landmarks)), np.float32), np.zeros(0, bool)
        self.like = np.zeros(0, bool)  # whether a word is like any landmark

    def learn(self, texts: list[list[str]]) -> None:
        new = list(dict.fromkeys(filterfalse(self.known.__contains__, chain.from_iterable(texts))))
        if len(self.known) + len(new) > WORDS_KEPT:
            self.__init__(self.kernel)
            new = list(dict.fromkeys(chain.from_iterable(texts)))
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            rows = self.kernel.likeness(new)
            self.rows, self.like = np.concatenate([self.rows, rows]), np.concatenate([self.like, rows.max(1) >= LEAST_LIKE])
            self.ends = np.concatenate([self.ends, np.fromiter((w[-1] in ".!?" for w in new), bool, len(new))])

    def of(self, words: list[str]) -> np.ndarray:
        """A row for each sentence with a word like any landmark, and a row of zeros for the others."""
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        nothing = np.zeros((1, self.rows.shape[1]), np.float32)
        like = np.flatnonzero(self.like[at])
        if not len(like):
            return nothing
        sentence = np.cumsum(self.ends[at])[like] - self.ends[at[like]]
        starts = np.flatnonzero(np.concatenate([[True], sentence[1:] != sentence[:-1]]))
        return np.concatenate([nothing, np.maximum.reduceat(self.rows[at[like]], starts)])

    def words(self, words: list[str]) -> np.ndarray:
        """A row for each word that is like any landmark."""
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        return self.rows[at[self.like[at]]]


def in_batches(texts: pd.Series, characters: int = 1_000_000) -> Iterator[list[list[str]]]:
    waiting, size = [], 0
    for text in texts:
        waiting.append(tokens(text))
        size += len(text or "")
        if size >= characters:
            yield waiting
            waiting, size = [], 0
    yield waiting


def machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0) -> np.ndarray:
    """Weights, the bias last, of a linear machine with squared hinge loss; y is -1 or 1. Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weight = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)) * cost * 100
    ridge, w = np.eye(x.shape[1]), np.zeros(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(30):
        inside = y * (x @ w) < 1
        held = x[inside] * weight[inside, None]
        new = np.linalg.solve(ridge + held.T @ x[inside], held.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def calibrated(margin: np.ndarray, positive: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to chances."""
    x, a = np.stack([margin, np.ones(len(margin))], 1), np.zeros(2)
    target = np.where(positive, (positive.sum() + 1) / (positive.sum() + 2), 1 / ((~positive).sum() + 2))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ a, -30, 30)))
        a += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * a)
    return float(a[0]), float(a[1])


@dataclass
class ToxicityModel:
    """Landmarks with the weight of a sentence's likeness to each. Without landmarks all documents score 0."""

    kernel: StringKernel | None = None
    weights: np.ndarray | None = None
    bias: float = 0.0
    curve: tuple[float, float] = (1.0, 0.0)

    def fit(self, x: np.ndarray, y: np.ndarray) -> ToxicityModel:
        """Nyström: whiten the likeness to the landmarks by the landmarks' own, then fit the machine."""
        own, vectors = np.linalg.eigh(self.kernel.likeness(self.kernel.landmarks).astype(float))
        whiten = vectors[:, own > 1e-3] / np.sqrt(own[own > 1e-3])
        found = machine(x @ whiten, y)
        self.weights, self.bias = whiten @ found[:-1], float(found[-1])
        return self

    def worst(self, words: np.ndarray) -> tuple[float, np.ndarray]:
        """Margin and mean likeness of the worst words; where there are fewer, the others are like nothing."""
        margins = words @ self.weights
        worst = np.argsort(-margins, kind="stable")[:WORST_WORDS]
        likeness = words[worst[margins[worst] > 0]].sum(0) / WORST_WORDS
        return float(likeness @ self.weights + self.bias), likeness


def with_inserted(word: str, mark: str) -> str:
    return mark.join(word.strip(EDGES))


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """A model from bounded samples of labelled documents and their sentences; leave held-out rows out of ``labels``.

    Labels are of documents. The sentences of a toxic one that hold a telling word are taken as toxic,
    and all sentences of the others as harmless. The machine is then fitted again with the worst
    words of each document, which are what scores it.
    """
    sample = labelled_sample(docs.select(id_col, F.col(text_col).alias("__text")), labels, label, DOCS_PER_CLASS, id_col)
    split = F.pandas_udf(lambda texts: texts.map(tokens), "array<string>")
    said = sample.select(id_col, "label", split("__text").alias("words")).persist()
    sentence = F.explode(F.split(F.array_join("words", " "), r"(?<=[.!?]) ")).alias("sentence")
    each = said.select("label", sentence).distinct()  # so copies of a document count once
    plain = F.transform(F.split("sentence", " "), lambda w: F.trim(w, F.lit(EDGES)))
    held = each.select("label", F.explode(F.array_distinct(plain)).alias("word")).where(F.char_length("word") > 2).groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other"))
    sizes = {r.label: r["n"] for r in each.groupBy("label").agg(F.count("*").alias("n")).collect()}
    odds = F.log((F.col("toxic") + 0.5) / sizes.get(1, 1)) - F.log((F.col("other") + 0.5) / sizes.get(0, 1))
    telling = held.where(F.col("toxic") >= FEWEST_SENTENCES).where(odds > math.log(4)).orderBy((odds * F.sqrt("toxic")).desc(), "word")
    telling = [r.word for r in telling.limit(CANDIDATES).collect()]
    if not telling:
        said.unpersist()
        return ToxicityModel()
    holds = F.arrays_overlap(plain, F.array(*map(F.lit, telling)))
    pick = lambda rows: [r.sentence for r in rows.orderBy(F.xxhash64("sentence"), "sentence").limit(SENTENCES_PER_CLASS).collect()]
    toxic, other = pick(each.where("label = 1").where(holds)), pick(each.where("label = 0"))
    said.unpersist()

    model = ToxicityModel(StringKernel(different(telling, LANDMARKS)))
    reader = Sentences(model.kernel)
    # The same insults with characters put between their letters.
    hidden = [with_inserted(w, mark) for w in telling for mark in ("x", "e")]
    texts = [s.split() for s in toxic + hidden + other]
    reader.learn(texts)
    x = np.stack([reader.of(t).max(0) for t in texts])
    y = np.where(np.arange(len(texts)) < len(toxic) + len(hidden), 1.0, -1.0)
    model.fit(x, y)
    worst = sample.select(id_col, "label", worst_words(docs, model)("__text").alias("w")).select(id_col, "label", "w.*").collect()
    worst.sort(key=lambda r: (r[0], r.label))
    found, toxic_doc = np.array([r.likeness for r in worst]), np.array([r.label == 1 for r in worst])
    model.fit(np.vstack([x, found]), np.concatenate([y, np.where(toxic_doc, 1.0, -1.0)]))
    model.curve = calibrated(found @ model.weights + model.bias, toxic_doc)
    return model


def different(words: list[str], most: int) -> list[str]:
    """The first ``most`` words that are not much like an earlier one."""
    alike, chosen = StringKernel(words).likeness(words), []
    for i in range(len(words)):
        if len(chosen) < most and not (alike[i, chosen] >= ALIKE).any():
            chosen.append(i)
    return [words[i] for i in chosen]


def worst_words(docs: DataFrame, model: ToxicityModel):
    """A column function from a text to ``struct<margin double, likeness array<double>>`` of its worst words."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        reader = Sentences(sent.value.kernel)
        for texts in batches:
            found = []
            for some in in_batches(texts):
                reader.learn(some)
                found += [sent.value.worst(reader.words(words)) for words in some]
            yield pd.DataFrame({"margin": [m for m, _ in found], "likeness": [v.astype(float) for _, v in found]})

    return F.pandas_udf(read, "margin double, likeness array<double>")


def toxicity_score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> Column:
    """A column with the chance, 0 to 1, that a document is toxic.

    Null and empty texts have no words and score as low as any. Repeated rows score alike; an empty table has no scores.
    One insult among harmless words is not enough for a document, as words may look like one by chance.
    """
    if model.kernel is None:
        return F.lit(0.0)
    slope, offset = model.curve
    margin = worst_words(docs, model)(F.col(text_col))["margin"]
    return 1 / (1 + F.exp(-(margin * slope + offset)))
