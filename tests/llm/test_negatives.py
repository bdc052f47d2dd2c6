"""Hard negatives against scoring every pair. All vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tickweb.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def plain_negatives(rows):
    """Every anchor against every row."""
    known = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, label, _ in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a, (label, v) in known.items():
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in known.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(n, i) for n, i, other in scored if other != label and 30 * -p <= 100 * -n <= 90 * -p][:10]
            out |= {(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fits, 1)}
    return out


def made_up(rng, n, width=8):
    """Vectors around a few centres, with repeats, so that many scores tie."""
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(6)]
    rows = [(i, [c + rng.gauss(0, 0.3) for c in rng.choice(centres)], rng.randrange(4), "x") for i in range(n)]
    return [(i, rows[rng.randrange(n)][1] if rng.random() < 0.2 else v, label, x) for i, v, label, x in rows]


def found(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_equal_to_scoring_every_pair(spark, monkeypatch):
    rows = made_up(random.Random(3), 600)
    rows += [(601, None, 1, "x"), (610, [1.0] * 8, None, "x"), (620, [math.nan] + [1.0] * 7, 1, "x"), (630, [None] + [1.0] * 7, 1, "x"),
             (640, [math.inf] * 8, 1, "x"), (650, [0.0] * 8, 1, "x"), (660, [], 1, "x"), (661, [2.0] * 3, 2, "x")]
    expected = plain_negatives(rows)
    assert len(expected) > 1000 and found(spark, rows) == expected
    monkeypatch.setattr(negatives, "BLOCK", 16)
    assert found(spark, rows) == expected


def test_bounds_save_scores():
    """Near anchors hand down bounds that rule most rows out."""
    rng = np.random.default_rng(1)
    centre = rng.normal(0, 200, 32)
    import pyarrow as pa
    anchors = np.floor(centre + rng.normal(0, 1, (50, 32)))
    table = pa.table({"id": np.arange(50), "label": np.zeros(50, int), "vector": list(anchors), "positives": pa.array(
        [[{"id": 1, "score": int(a @ a)}] for a in anchors], pa.list_(pa.struct([("id", pa.int64()), ("score", pa.int64())])))})
    block = negatives.AnchorBlock(table, False, 10, (30, 90))
    rows = np.floor(rng.normal(0, 200, (2000, 32)))
    block.add(np.arange(100, 2100), np.ones(2000, int), rows)
    assert block.rescored < 0.2 * 49 * 2000
    for wanted, anchor in zip(block.wanted, anchors):
        scores = rows @ anchor
        fits = np.sort(scores[(scores >= 30 * (anchor @ anchor) / 100) & (scores <= 90 * (anchor @ anchor) / 100)])[::-1][:10]
        assert wanted[0].scores.tolist() == fits.tolist()


def test_empty_table(spark):
    assert found(spark, []) == set() == found(spark, [(1, [1.0], 1, "x")]) == found(spark, [(0, [1.0], 1, "x")])
