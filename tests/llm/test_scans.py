"""Scans and kernels against plain versions, and their time on long texts. All texts and credentials are made up for the tests."""

from __future__ import annotations

import base64
import itertools
import math
import random
import re
import time

import numpy as np
import pytest

from tickweb.llm import licenses, quality, secrets, toxicity


def test_places_of_phrases_equal_a_plain_search():
    rng, phrases = random.Random(1), licenses.automaton()
    pool = ["cc", "by", "general", "public", "license", "all", "rights", "reserved", "x"]
    for _ in range(300):
        words = rng.choices(pool, k=rng.randrange(30))
        plain = [i for i in range(len(words)) for p in licenses.BASE if words[i:i + len(p.split())] == p.split()]
        assert sorted(licenses.scan(rng.choice([" ", "-", "\n"]).join(words).title(), phrases)["places"]) == plain


def test_the_strictest_notice_counts_beside_a_tag():
    found = licenses.scan("SPDX-License-Identifier: MIT\nDo not distribute", licenses.automaton())
    assert (found["labels"], found["score"]) == (["mit", "reserved"], 0.0)


def test_plain_patterns_equal_their_description():
    rng = random.Random(2)
    pieces = ["password", "TOKEN", "api_key", "Apikey", "AKIA", "=", ": ", '"', " ", "é", "abcdef", "0123456789abcdef", "ABCDEFGH12345678", ".", "\n"]
    assign = r"""(?i:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for _ in range(500):
        text = "".join(rng.choices(pieces, k=rng.randrange(40)))
        plain = [(m.start(), m.end(), "assign") for m in re.finditer(assign, text) if len(m[1]) >= 6]
        plain += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        plain += [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert sorted(s for s in secrets.find_secrets(text) if s[2] in ("assign", "access", "hex")) == sorted(plain)


def test_long_texts_are_scanned_in_proportion_to_their_length():
    rng = random.Random(3)
    header = b"openssh-key-v1\0" + (4).to_bytes(4, "big") + b"none" + (10 ** 5).to_bytes(4, "big")
    broken = base64.b64encode(header + rng.randbytes(48 * 8000)).decode()
    lines = "\n".join(broken[i:i + 64] for i in range(0, len(broken), 64))
    start = time.perf_counter()
    for text in (lines, "ey" * 300_000, "eyJ." * 100_000, "MA" * 300_000):
        assert secrets.find_secrets(text) == []
    assert len(licenses.scan("all rights reserved. " * 80_000, licenses.automaton())["places"]) == 80_000
    assert time.perf_counter() - start < 20   # each took minutes when time grew with the square of the length


def plain_kernel(a: str, b: str) -> float:
    def vector(word):
        found, word = {}, "^" + word
        for i, j, k in itertools.combinations(range(len(word)), 3):
            if j - i <= toxicity.GAP and k - j <= toxicity.GAP:
                key = word[i] + word[j] + word[k]
                found[key] = found.get(key, 0) + toxicity.DECAY ** (k - i - 2)
        return found

    x, y = vector(a), vector(b)
    dot = lambda u, v: sum(w * v.get(k, 0) for k, w in u.items())
    return (dot(x, y) / math.sqrt(dot(x, x) * dot(y, y))) ** toxicity.POWER


def test_likeness_equals_a_plain_kernel():
    rng, landmarks = random.Random(4), ["idiot", "aaaa", "banana", "дурак"]
    words = ["".join(rng.choices("abinot", k=rng.randrange(3, 12))) for _ in range(100)] + ["idxiot", "привет", "дуурак", "aaaaaaaaa"]
    found = toxicity.StringKernel(landmarks).likeness(words)
    plain = np.array([[plain_kernel(w, m) for m in landmarks] for w in words])
    near = plain.max(1) >= 1.1 * toxicity.LEAST_LIKE   # words unlike all landmarks aren't scaled by their repetitions
    assert np.allclose(found[near], plain[near], atol=1e-3) and found.max() <= 1 + 1e-5
    assert found[words.index("привет"), 3] < 0.05 < found[words.index("дуурак"), 3]


def test_interactions_equal_all_pairs():
    rng = np.random.default_rng(5)
    machine = quality.FactorisationMachine(0.3, rng.normal(size=30), rng.normal(size=(30, 8)))
    at, x = np.array([1, 4, 9, 20]), rng.normal(size=4)
    pairs = sum(machine.factors[at[i]] @ machine.factors[at[j]] * x[i] * x[j] for i in range(4) for j in range(i))
    assert machine.margin(at, x)[0] == pytest.approx(0.3 + machine.linear[at] @ x + pairs)
