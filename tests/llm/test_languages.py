"""Language profiles against sums written out letter by letter, and on held-out made-up languages."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tickweb.llm import languages

SCHEMA = "doc_id long, text string, lang string, score string, draw string"
SYLLABLES = {"aa": ["ba", "ti", "ro", "ne", "lu"], "bb": ["ба", "ти", "ро", "не", "лу"], "cc": ["ba", "sch", "ung", "ein", "ro"]}


def prose(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 5))) for _ in range(n)).capitalize() + "."


def plain_profile(text):
    """Every run of three letters multiplied out and added, one after the other."""
    row = [" "]
    for c in text.lower() + " ":
        c = c if c.isalpha() else " "
        if c != " " or row[-1] != " ":
            row.append(c)
    vector = lambda c: np.random.default_rng(ord(c)).integers(0, 2, languages.SIZE, dtype=np.int8).astype(int) * 2 - 1
    return sum((np.roll(vector(a), 2) * np.roll(vector(b), 1) * vector(c) for a, b, c in zip(row, row[1:], row[2:])), np.zeros(languages.SIZE))


def test_profile_equals_plain_sum():
    rng = random.Random(1)
    small = languages.RunVectors(64)   # starts anew again and again
    for text in ["a", "Ab", "  x--Y 3z ", "\ud800 a", "ǅ İ ß", *[prose(rng, lang, 80) for lang in SYLLABLES]]:
        plain = plain_profile(text)
        for vectors in (languages.RunVectors(), small):
            assert np.allclose(languages.profile(text, vectors), plain / np.linalg.norm(plain), atol=1e-6)
    assert [languages.profile(t, small) for t in ("", None, "12 !?\n")] == [None] * 3


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, lang, rng.randrange(3, 60)), lang, "x", "y") for i, lang in enumerate(rng.choices(list(SYLLABLES), k=900))]
    odd = [(900, None, "aa", "x", "y"), (901, "", "aa", "x", "y"), (902, "12 ...", "bb", "x", "y"), (903, "ba ti", None, "x", "y"), (None, "ba ti", "zz", "x", "y")]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    model = languages.train_languages(docs.where("doc_id % 3 > 0 OR doc_id IS NULL"), per_language=100)
    assert list(model) == ["aa", "bb", "cc"]
    found = docs.select("doc_id", "lang", languages.language(docs, model).alias("f")).select("doc_id", "lang", "f.*").collect()
    assert len(found) == 905
    held_out = [r for r in found if r.doc_id is not None and r.doc_id < 900 and r.doc_id % 3 == 0]
    assert sum(r.lang == r.lang_pred for r in held_out) > 0.98 * len(held_out)
    assert [(r.lang_pred, r.score) for r in found if r.doc_id in (900, 901, 902)] == [("und", 0.0)] * 3
    assert all(0 <= r.score <= 1 for r in found)


def test_no_labelled_rows(spark):
    docs = spark.createDataFrame([(1, "ba ti", None, "x", "y")], SCHEMA)
    model = languages.train_languages(docs)
    assert model == {} and docs.select(languages.language(docs, model).alias("f")).select("f.*").collect() == [("und", 0.0)]
    assert docs.limit(0).select(languages.language(docs, model)).count() == 0
