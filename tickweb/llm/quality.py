"""Quality classifier: a factorisation machine over hashed words, structure and metadata.

A document is a sparse vector x: its distinct words hashed to buckets, statistics of its structure
and its declared length. Its score is

    w0 + <w, x> + 1/2 * sum over f of ((sum_i v_if x_i)^2 - sum_i v_if^2 x_i^2)

which covers every pairwise interaction through low-rank factors, in time linear in the number of
features. Training needs few labels: it takes at most ``ROWS_PER_CLASS`` of each class.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
RANK = 8
ROWS_PER_CLASS = 1500      # labelled rows taken for training, of each class
EPOCHS = 12
WORDS_KEPT = 500_000       # words whose bucket a worker remembers
STATISTICS = ("words", "word_length", "distinct", "symbols", "capitals", "digits", "stops", "short_lines",
              "repeated_lines", "declared_length")


class WordBuckets(dict):
    """Buckets of words by CRC-32, remembered up to a bound."""

    def __missing__(self, word: str) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = bucket = zlib.crc32(word.encode("utf-8", "replace")) % BUCKETS
        return bucket


def count(text: str, characters: str) -> int:
    return sum(map(text.count, characters))


def features(text: str | None, declared: float | None, buckets: WordBuckets) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of a document's features: the statistics follow the word buckets.

    Null and empty texts have no words. A null declared length counts as zero.
    """
    text = text or ""
    words = text.split()
    distinct = set(words)
    hashed = np.unique(np.fromiter(map(buckets.__getitem__, distinct), np.int64, len(distinct)))
    n, size = max(len(words), 1), max(len(text), 1)
    lines = [line for line in text.split("\n") if line.strip()]
    ascii_text = text.encode("ascii", "ignore")
    capitals = len(ascii_text) - len(ascii_text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    digits = len(ascii_text) - len(ascii_text.translate(None, b"0123456789"))
    values = np.array([
        math.log1p(len(words)) / 10, min(size / n / 10, 3), len(distinct) / n, min(count(text, "#*$%&|<>!") / n, 3),
        capitals / size, digits / size, min(count(text, ".,;") / n, 3),
        sum(len(line) < 40 for line in lines) / max(len(lines), 1), 1 - len(set(lines)) / max(len(lines), 1),
        math.log1p(max(declared or 0, 0)) / 20])
    weights = np.full(len(hashed), 1 / math.sqrt(max(len(hashed), 1)))
    return np.concatenate([hashed, BUCKETS + np.arange(len(STATISTICS))]), np.concatenate([weights, values])


@dataclass
class FactorisationMachine:
    """Bias, linear weights and factors; an untrained one scores every document 0.5."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray

    @staticmethod
    def new(seed: int = 1) -> FactorisationMachine:
        size = BUCKETS + len(STATISTICS)
        return FactorisationMachine(0.0, np.zeros(size), np.random.default_rng(seed).normal(0, 0.02, (size, RANK)))

    def margin(self, at: np.ndarray, x: np.ndarray) -> tuple[float, np.ndarray]:
        """The score before the logistic function, and the sums that its gradient needs."""
        weighted = self.factors[at] * x[:, None]
        sums = weighted.sum(0)
        return self.bias + self.linear[at] @ x + 0.5 * float((sums ** 2).sum() - (weighted ** 2).sum()), sums

    def score(self, at: np.ndarray, x: np.ndarray) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.margin(at, x)[0]))))

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray, int]], rate: float = 0.1, shrink: float = 1e-4,
            seed: int = 1) -> FactorisationMachine:
        """Logistic loss by AdaGrad, both classes weighing the same."""
        positives = sum(y for *_, y in rows)
        if not 0 < positives < len(rows):
            return self
        weight = {1: len(rows) / 2 / positives, 0: len(rows) / 2 / (len(rows) - positives)}
        seen_linear, seen_factors, seen_bias = np.full_like(self.linear, 1e-2), np.full_like(self.factors, 1e-2), 1e-2
        order = np.random.default_rng(seed)
        for _ in range(EPOCHS):
            for i in order.permutation(len(rows)):
                at, x, y = rows[i]
                margin, sums = self.margin(at, x)
                slope = weight[y] * (1 / (1 + math.exp(-max(-30.0, min(30.0, margin)))) - y)
                own = self.factors[at]
                g = slope * x + shrink * self.linear[at]
                h = slope * (x[:, None] * sums - own * (x ** 2)[:, None]) + shrink * own
                seen_bias += slope ** 2
                seen_linear[at] += g ** 2
                seen_factors[at] += h ** 2
                self.bias -= rate * slope / math.sqrt(seen_bias)
                self.linear[at] -= rate * g / np.sqrt(seen_linear[at])
                self.factors[at] = own - rate * h / np.sqrt(seen_factors[at])
        return self


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of ``folds`` parts, dealt by CRC-32 of its id as text; null ids don't."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, id_col: str = "doc_id") -> DataFrame:
    """Documents with ``label`` 0 or 1, at most ``per_class`` of each, chosen by a hash of the id.

    The chosen labels are few whatever the size of the tables, so they are sent to every task and the
    documents are not shuffled. An id with several labels counts once for each of them.
    """
    known = labels.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("__id"), F.col(label).cast("int").alias("label"))
    some = [known.where(F.col("label") == y).distinct().orderBy(F.xxhash64("__id"), "__id").limit(per_class) for y in (0, 1)]
    chosen = some[0].unionAll(some[1])
    return docs.join(F.broadcast(chosen), F.col(id_col) == F.col("__id")).drop("__id")


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id",
                  text_col: str = "text", length_col: str = "n_chars") -> FactorisationMachine:
    """A model of ``label`` from a bounded sample of ``labels``; leave held-out rows out of ``labels``."""

    @F.pandas_udf("at array<int>, x array<double>")
    def extract(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        buckets = WordBuckets()
        for texts, lengths in batches:
            found = [features(t, n, buckets) for t, n in zip(texts, lengths.fillna(0))]
            yield pd.DataFrame({"at": [a for a, _ in found], "x": [x for _, x in found]})

    plain = docs.select(id_col, F.col(text_col).alias("__text"), F.col(length_col).cast("double").alias("__length"))
    rows = labelled_sample(plain, labels, label, ROWS_PER_CLASS, id_col)
    got = rows.select(id_col, extract("__text", "__length").alias("f"), "label").select(id_col, "f.*", "label").collect()
    got.sort(key=lambda r: (r[0], r.label))
    return FactorisationMachine.new().fit([(np.array(r["at"]), np.array(r["x"]), r["label"]) for r in got])


def quality_score(docs: DataFrame, model: FactorisationMachine, text_col: str = "text", length_col: str = "n_chars") -> Column:
    """A column with the chance, 0 to 1, that a document's label is 1."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        buckets, machine = WordBuckets(), sent.value
        for texts, lengths in batches:
            yield pd.Series([machine.score(*features(t, n, buckets)) for t, n in zip(texts, lengths.fillna(0))], dtype=float)

    return score(F.col(text_col), F.col(length_col).cast("double"))
