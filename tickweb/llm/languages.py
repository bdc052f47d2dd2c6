"""Language of a text by hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A run of three letters becomes one vector too: the vectors of its letters,
rotated by their place in the run, are multiplied. The sum over all runs of a text is its profile, the sum over
the texts of a language is that of the language, and a text has the language whose profile is nearest by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE = 1024              # numbers in a profile
TEXTS_PER_LANGUAGE = 2000
RUNS_KEPT = 1 << 16      # runs of letters whose vectors a worker remembers
UNKNOWN = "und"
BLANK, WIDTH = 32, 21    # stands for all that is not a letter; bits of a code point


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


class RunVectors(dict):
    """Places of runs of three letters in a table of their vectors, which starts anew when it is full."""

    def __init__(self, size: int = RUNS_KEPT):
        super().__init__()
        self.table, self.letters = np.empty((size, SIZE), np.int8), {}

    def letter(self, point: int) -> np.ndarray:
        if point not in self.letters:
            self.letters[point] = np.random.default_rng(point).integers(0, 2, SIZE, dtype=np.int8) * 2 - 1
        return self.letters[point]

    def __missing__(self, run: int) -> int:
        mask = (1 << WIDTH) - 1
        first, second, third = map(self.letter, (run >> 2 * WIDTH, run >> WIDTH & mask, run & mask))
        self[run] = place = len(self)
        self.table[place] = np.roll(first, 2) * np.roll(second, 1) * third
        return place

    def bundle(self, runs: np.ndarray, times: np.ndarray) -> np.ndarray:
        """The sum of the vectors of ``runs``, each taken so many ``times``."""
        total = np.zeros(SIZE)
        for a in range(0, len(runs), len(self.table)):
            some = runs[a:a + len(self.table)].tolist()
            if len(self) + len(some) > len(self.table):
                self.clear()
                self.letters.clear()
            places = [self[run] for run in some]
            total += times[a:a + len(self.table)].astype(np.float32) @ self.table[places].astype(np.float32)
        return total


def letter_runs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of three letters in a text and how often each stands there.

    Case doesn't count. Whatever stands between letters, and the text's ends, count as one blank.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    row = np.full(len(points) + 2, BLANK, np.int64)
    row[1:-1] = np.where(letters()[points], points, BLANK)
    blank = row == BLANK
    row = row[np.concatenate([[True], ~(blank[1:] & blank[:-1])])]
    runs = np.sort((row[:-2] << 2 * WIDTH) | (row[1:-1] << WIDTH) | row[2:])
    first = np.flatnonzero(np.concatenate([[len(runs) > 0], runs[1:] != runs[:-1]]))
    return runs[first], np.diff(first, append=len(runs))


def profile(text: str | None, vectors: RunVectors) -> np.ndarray | None:
    """The profile of a text, of length 1; None if it has no letter."""
    runs, times = letter_runs(text or "")
    if not len(runs):
        return None
    total = vectors.bundle(runs, times)
    length = np.linalg.norm(total)
    return total / length if length else total


def train_languages(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang") -> dict[str, np.ndarray]:
    """The profile of each language, from about ``per_language`` of its texts, chosen by a hash of their id.

    Rows without language or id, or without a letter in their text, teach nothing; repeated rows count each.
    Leave held-out rows out of ``docs``. Without any row there are no languages.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("draw"))
    share = known.groupBy("lang").agg((F.lit(float(per_language)) / F.count("*")).alias("share"))
    # One row per language, far smaller than the profiles that every task gets anyway.
    drawn = known.join(F.broadcast(share), "lang").where(F.col("draw") / float(1 << 64) + 0.5 < F.col("share"))

    def bundles(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vectors, sums = RunVectors(), {}
        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"]):
                own = profile(text, vectors)
                if own is not None:   # whole numbers, so that their sum doesn't depend on its order
                    sums[lang] = sums.get(lang, 0) + np.rint(own * (1 << 24)).astype(np.int64)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "profile": list(sums.values())})

    parts = drawn.select("lang", "text").mapInPandas(bundles, "lang string, profile array<long>")
    rows = parts.select("lang", F.posexplode("profile")).groupBy("lang", "pos").agg(F.sum("col").alias("x")).collect()
    found: dict[str, np.ndarray] = {}
    for row in rows:
        found.setdefault(row.lang, np.zeros(SIZE))[row.pos] = row.x
    return {lang: found[lang] / np.linalg.norm(found[lang]) for lang in sorted(found) if found[lang].any()}


def language(docs: DataFrame, model: dict[str, np.ndarray], text_col: str = "text") -> Column:
    """A column with the ``lang_pred`` of every whole text and its ``score``, the cosine from 0 to 1.

    It is ``und`` with score 0 for null texts, texts without a letter, and a model without languages. Of equally near
    languages the first by name is taken.
    """
    names, sent = list(model), docs.sparkSession.sparkContext.broadcast(np.array(list(model.values())).reshape(len(model), SIZE))

    @F.pandas_udf("lang_pred string, score double")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vectors = RunVectors()
        for texts in batches:
            found = []
            for text in texts:
                own = profile(text, vectors) if names else None
                if own is None:
                    found.append((UNKNOWN, 0.0))
                else:
                    cosines = sent.value @ own
                    best = int(cosines.argmax())
                    found.append((names[best], float(min(max(cosines[best], 0), 1))))
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    return nearest(F.col(text_col))
