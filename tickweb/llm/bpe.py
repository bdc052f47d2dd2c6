"""Byte-level BPE encoding and decoding with the vocabulary of a published tokenizer.

A text is split into pieces (words with their leading space, numbers, punctuation, blanks) and
each piece is merged on its own. The ranks of a piece's adjacent pairs are the leaves of a
segment tree whose nodes hold the least (rank, position) below them. The root therefore names
the leftmost pair of the lowest rank; merging it changes three leaves, which are brought up to
the root in logarithmic time, until the root holds no mergeable pair.

Pieces of ordinary length are merged many at a time, one tree per row of a numpy array. A longer
piece gets a tree of its own. Each worker keeps the pieces it has met, up to a bound.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain, filterfalse

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The split pattern that the byte-level vocabularies were made with.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NONE = np.iinfo(np.int64).max
LONGEST_TOGETHER = 64        # pieces of more bytes are merged one by one
PIECES_KEPT = 400_000        # pieces a worker remembers before it starts afresh
CHARACTERS_AT_ONCE = 1_000_000


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the others follow from U+0100 on.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = (b for b in range(256) if b not in own)
    return {b: chr(b) for b in own} | {b: chr(0x100 + i) for i, b in enumerate(rest)}


class BytePairs:
    """Encoder and decoder for one vocabulary, given as the text of its ``tokenizer.json``."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, split = spec["model"], spec.get("pre_tokenizer") or {}
        if (model["type"] != "BPE" or spec.get("normalizer") or split.get("type") != "ByteLevel"
                or split.get("add_prefix_space") or model.get("ignore_merges")):
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        vocab, of_char = model["vocab"], {c: b for b, c in byte_characters().items()}
        self.first = np.array([vocab[c] for _, c in sorted(byte_characters().items())], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([(vocab[a] << 32) | vocab[b] for a, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self.rank = dict(zip(keys.tolist(), range(len(pairs))))
        self.bytes = {i: bytes(of_char[c] for c in t) for t, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes |= {i: t.encode() for t, i in self.special.items()}
        self.special_pattern = regex.compile("|".join(
            regex.escape(t) for t in sorted(self.special, key=len, reverse=True))) if self.special else None
        self.pieces = regex.compile(PIECES)
        self.special_ids = {t: i.to_bytes(4, "little") for t, i in self.special.items()}
        self.known = dict(self.special_ids)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of token ids; NONE where the pair never merges."""
        keys = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.order[at], NONE)

    def merge_together(self, pieces: list[bytes], size: int) -> list[bytes]:
        """Token ids (packed uint32) of pieces of at most ``size`` bytes, a power of two."""
        n, rows = len(pieces), np.arange(len(pieces))
        lengths = np.fromiter(map(len, pieces), np.int64, n)
        raw = np.frombuffer(b"".join(p.ljust(size, b"\0") for p in pieces), np.uint8).reshape(n, size)
        # One more column stands for what lies beyond either end of a piece.
        ids = np.full((n, size + 1), -1, np.int64)
        ids[:, :size] = np.where(np.arange(size) < lengths[:, None], self.first[raw], -1)
        after = np.tile(np.minimum(np.arange(size + 1) + 1, size), (n, 1))
        before = np.tile(np.arange(size + 1) - 1, (n, 1))
        before[:, 0] = size
        leaf = lambda rank, at: np.where(rank == NONE, NONE, rank * size + at)
        tree = np.full((n, 2 * size), NONE, np.int64)
        tree[:, size:] = leaf(self.ranks(ids[:, :size], ids[:, 1:]), np.arange(size))
        for node in range(size - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
        while len(rows := rows[tree[rows, 1] != NONE]):
            rank, at = np.divmod(tree[rows, 1], size)
            gone, prior = after[rows, at], before[rows, at]
            following = after[rows, gone]
            ids[rows, at] = self.merged[rank]
            ids[rows, gone] = -1
            after[rows, at] = following
            before[rows, following] = at
            tree[rows, size + at] = leaf(self.ranks(ids[rows, at], ids[rows, following]), at)
            tree[rows, size + gone] = NONE
            # Where no token precedes, its stand-in column has no leaf; the merged one is written again.
            known = np.where(prior < size, prior, at)
            tree[rows, size + known] = leaf(self.ranks(ids[rows, known], ids[rows, after[rows, known]]), known)
            up = np.stack([at, gone, known]) + size
            while up[0, 0] > 1:
                up >>= 1
                tree[rows, up] = np.minimum(tree[rows, 2 * up], tree[rows, 2 * up + 1])
        left = ids[:, :size] >= 0
        packed, ends = ids[:, :size][left].astype("<u4").tobytes(), 4 * np.cumsum(left.sum(1))
        return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def merge_alone(self, piece: bytes) -> bytes:
        """Token ids (packed uint32) of one piece of any length."""
        n, ids, rank = len(piece), self.first[np.frombuffer(piece, np.uint8)].tolist(), self.rank.get
        size = 1 << (n - 1).bit_length()
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        none = (NONE, 0)

        def leaf(at: int) -> tuple[int, int]:
            found = rank((ids[at] << 32) | ids[after[at]]) if after[at] < n else None
            return none if found is None else (found, at)

        tree = [none] * size + [leaf(i) for i in range(n)] + [none] * (size - n)
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def put(at: int, value: tuple[int, int]) -> None:
            node = at + size
            tree[node] = value
            while node > 1:
                node >>= 1
                least = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == least:
                    break
                tree[node] = least

        while tree[1] != none:
            found, at = tree[1]
            gone = after[at]
            ids[at], ids[gone] = int(self.merged[found]), -1
            after[at] = after[gone]
            if after[at] < n:
                before[after[at]] = at
            put(gone, none)
            put(at, leaf(at))
            if before[at] >= 0:
                put(before[at], leaf(before[at]))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def learn(self, pieces: set[str]) -> None:
        """Merge pieces and remember their ids."""
        by_size: dict[int, list[str]] = {}
        for p in pieces:
            n = len(p) if p.isascii() else len(p.encode())
            if n > LONGEST_TOGETHER:
                self.known[p] = self.merge_alone(p.encode())
            else:
                by_size.setdefault(1 << max(n - 1, 1).bit_length(), []).append(p)
        for size, some in by_size.items():
            for i in range(0, len(some), 20_000):
                part = some[i:i + 20_000]
                self.known.update(zip(part, self.merge_together([p.encode() for p in part], size)))

    def split(self, text: str) -> list[str]:
        """The pieces of a text; a special token that stands in it is one piece."""
        if not any(token in text for token in self.special):
            return self.pieces.findall(text)
        parts, start = [], 0
        for found in self.special_pattern.finditer(text):
            parts += [*self.pieces.findall(text[start:found.start()]), found.group()]
            start = found.end()
        return parts + self.pieces.findall(text[start:])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text as packed little-endian uint32."""
        parts = [self.split(text) for text in texts]
        if missing := set(filterfalse(self.known.__contains__, chain.from_iterable(parts))):
            if len(self.known) + len(missing) > PIECES_KEPT:  # what these texts need is learnt anew
                self.known, missing = dict(self.special_ids), set().union(*parts)
            self.learn(missing - self.special_ids.keys())
        return [b"".join(map(self.known.__getitem__, part)) for part in parts]

    def decode(self, ids: bytes) -> str:
        """The text of packed token ids; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def read_vocabulary(path: str | None = None) -> str:
    """The ``tokenizer.json`` at ``path``; by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def round_trip(spark: SparkSession, vocabulary: str):
    """A column function from a text to ``struct<token_ids binary, decoded string>``.

    ``token_ids`` holds little-endian unsigned 32-bit integers. A null text counts as empty. The
    vocabulary is sent to the executors once, so they need no file of their own.
    """
    sent = spark.sparkContext.broadcast(BytePairs(vocabulary))

    def convert(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = sent.value
        for texts in batches:
            ids: list[bytes] = []
            waiting: list[str] = []
            characters = 0
            for text in texts:
                waiting.append(text or "")
                characters += len(waiting[-1])
                if characters >= CHARACTERS_AT_ONCE:
                    ids += coder.encode(waiting)
                    waiting, characters = [], 0
            ids += coder.encode(waiting)
            yield pd.DataFrame({"token_ids": ids, "decoded": [coder.decode(i) for i in ids]})

    return F.pandas_udf(convert, "token_ids binary, decoded string")


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids and decoded text of every document.

    Returns the id, ``n_tokens``, ``token_ids`` and ``decoded``, one row for each row of ``docs``, in
    any order. Whole texts are encoded. Null and empty texts have no tokens. Repeated rows, null ids
    and other columns of ``docs`` make no difference; an empty table gives an empty result.
    """
    coded = docs.select(id_col, round_trip(docs.sparkSession, vocabulary)(F.col(text_col)).alias("coded"))
    return coded.select(id_col, (F.octet_length("coded.token_ids") / 4).cast("long").alias("n_tokens"),
                        "coded.token_ids", "coded.decoded")
