"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits, linked into groups.

Fingerprints are compared only near common anchors. The 64 bits are three parts, and four differing
bits leave at most one in some part. The anchors of a part are the words of a covering code: a Hamming
code on 15 bits, together with every value of the remaining bits. Each value is within one bit of an
anchor, its home. A fingerprint is copied to the homes of all values one bit away from its own part,
which lie within the covering radius plus the threshold (1 + 1 bits); there it meets every fingerprint
at home that differs from it by a bit in that part, and the whole 64 bits are compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweb.llm.components import connected_components
from tickweb.llm.groups import whole_groups
from tickweb.llm.text import lower_ascii
from tickweb.session import shared_dir

SEED = 42
PARTS = ((0, 21), (21, 21), (42, 22))   # first bit and number of bits
CODED = 15                              # bits of a part under the Hamming code
LARGEST_DISTANCE = 5                    # more would leave two differing bits in every part
PAIRS_AT_ONCE = 2_000_000
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fingerprint(text: str | None, shingle: int) -> int:
    """The signed 64-bit SimHash of a text; 0 if it has no words.

    Words are lower-cased in A-Z. A bit is set if it is set in over half of the hashes of all shingles,
    repeated ones included. A text of fewer words is one shingle.
    """
    words = WORD.findall(lower_ascii(text or ""))
    if not words:
        return 0
    data = [w.encode("utf-8", "replace") for w in words]
    joined = b" ".join(data)
    ends = np.cumsum(np.fromiter(map(len, data), np.int64, len(data)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(data))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], SEED) for i, j in zip(starts[:len(data) - size + 1].tolist(), ends[size - 1:].tolist())],
                      np.uint64)
    set_bits = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 100_000):
        bits = np.unpackbits(hashes[i:i + 100_000].view(np.uint8), bitorder="little").reshape(-1, 64)
        set_bits += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """A bigint column with the SimHash of a text column."""

    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return F.pandas_udf(hashed, "bigint")(text)


def hamming_homes() -> np.ndarray:
    """The nearest word of the Hamming code for each 15-bit value.

    The sum (exclusive or) of the positions of a value's set bits is zero for code words, and else
    names the bit to flip.
    """
    values, syndrome = np.arange(1 << CODED), np.zeros(1 << CODED, np.int64)
    for bit in range(CODED):
        syndrome ^= np.where(values >> bit & 1, bit + 1, 0)
    return np.where(syndrome > 0, values ^ (1 << np.maximum(syndrome - 1, 0)), values)


def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copies of each fingerprint: the anchor, the fingerprint, and whether the anchor is its home."""
    homes, low = hamming_homes(), (1 << CODED) - 1
    home = lambda part: (part & ~low) | homes[part & low]
    for batch in batches:
        for at in range(0, batch.num_rows, 20_000):
            prints = batch.column(0)[at:at + 20_000].to_numpy(zero_copy_only=False)
            for number, (first, bits) in enumerate(PARTS):
                part = (prints.view(np.uint64) >> np.uint64(first)).astype(np.int64) & ((1 << bits) - 1)
                own = home(part)
                near = np.stack([own, *[home(part ^ (1 << b)) for b in range(bits)]], axis=1)
                near.sort(axis=1)
                new = np.ones(near.shape, bool)
                new[:, 1:] = near[:, 1:] != near[:, :-1]
                rows, _ = np.nonzero(new)
                anchors = near[new]
                yield pa.RecordBatch.from_arrays(
                    [pa.array((number << 32) | anchors), pa.array(prints[rows]), pa.array(anchors == own[rows])],
                    names=["anchor", "fingerprint", "home"])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits of signed 64-bit values."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def spanning_links(prints: np.ndarray, home: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect whatever lies within ``distance`` around one anchor: fewer than its members."""
    label, links = np.arange(len(prints)), []
    for i in np.flatnonzero(home):
        near = np.flatnonzero(distances(prints, prints[i]) <= distance)
        groups, first = np.unique(label[near], return_index=True)
        if len(groups) > 1:
            links += [(int(prints[i]), int(prints[j])) for j in near[first] if label[j] != label[i]]
            label[np.isin(label, groups)] = groups[0]
    return links


def linker(distance: int):
    """Compares the fingerprints at each anchor; the rows must come grouped by anchor."""

    def compare(starts: np.ndarray, prints: np.ndarray, home: np.ndarray) -> list[tuple[int, int]]:
        ends = np.append(starts[1:], len(prints))
        group = np.repeat(np.arange(len(starts)), ends - starts)
        at_home = np.flatnonzero(home & (ends - starts > 1)[group])
        sizes = (ends - starts)[group[at_home]]
        found, i = set(), 0
        steps = np.cumsum(sizes)
        while i < len(at_home):  # find the anchors with any link, for many at once
            j = max(i + 1, int(np.searchsorted(steps, (steps[i - 1] if i else 0) + PAIRS_AT_ONCE)))
            some, n = at_home[i:j], sizes[i:j]
            left = np.repeat(some, n)
            right = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(starts[group[some]], n)
            close = (distances(prints[left], prints[right]) <= distance) & (left != right)
            found.update(np.unique(group[left[close]]).tolist())
            i = j
        return [link for g in sorted(found) for link in spanning_links(prints[starts[g]:ends[g]], home[starts[g]:ends[g]], distance)]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches):
            prints, home = (table.column(c).to_numpy() for c in ("fingerprint", "home"))
            pairs = np.array(compare(starts, prints, home), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return link


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Fingerprint and group of every row of ``docs``: the id, ``fingerprint`` (bigint) and ``component_id``.

    Rows link if their fingerprints differ in at most ``distance`` bits. ``component_id`` is the least
    non-null id reachable over links, the row's own included; null where there is none. Texts without
    words (null, empty or blank) share fingerprint 0. Equal fingerprints are compared once, so any
    number of copies costs no pairs. An empty table gives an empty result.
    """
    if not 0 <= distance <= LARGEST_DISTANCE:
        raise ValueError(f"the distance must be between 0 and {LARGEST_DISTANCE}")
    prints = docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle).alias("fingerprint"))
    shared_dir(docs.sparkSession)
    prints = prints.checkpoint()  # the texts are hashed once
    classes = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    copies = classes.select("fingerprint").mapInArrow(anchored, "anchor bigint, fingerprint bigint, home boolean")
    links = (copies.repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(linker(distance), "a bigint, b bigint"))
    roots = connected_components(links, "a", "b")
    joined = classes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    groups = joined.groupBy("root").agg(F.min("least").alias("component_id"))
    of_class = joined.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(of_class, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` with only the document of the least id of each near-duplicate group.

    Rows that share an id stay or go together, and rows without an id stay.
    """
    groups = near_duplicates(docs, shingle, distance, id_col, text_col)
    gone = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("__gone")).distinct()
    return docs.join(gone, F.col(id_col) == F.col("__gone"), "left_anti")
