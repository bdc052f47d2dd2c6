"""Hard negatives: for an anchor and one of its positives, other labels' rows that score almost as high.

Scores are inner products of vectors rounded down to whole multiples of 1/``scale``, so they are exact and don't depend
on the order of summation. Anchors are dealt to blocks of about ``BLOCK``, and every block meets all rows in ``SHARES``
shares, each read as a stream. The anchors of a block form a minimum spanning tree. A row's score with one anchor can
differ from its score with the next by no more than the distance of the two times the row's norm. So bounds are handed
down the tree, and only rows whose bounds overlap the scores still wanted by an anchor are scored with it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweb.session import shared_dir

BLOCK = 1024       # anchors compared at once
SHARES = 16        # tasks that share the rows for one block of anchors
STEP = 2048        # rows whose bounds are held at once
FOUND = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64()),
                   ("id", pa.int64()), ("score", pa.int64())])


def spanning_tree(vectors: np.ndarray) -> list[tuple[int, int, float]]:
    """Node, parent and distance for every row of ``vectors``, parents first; the root is its own parent."""
    squares = (vectors ** 2).sum(1)
    near, parent, left = np.full(len(vectors), np.inf), np.zeros(len(vectors), int), np.ones(len(vectors), bool)
    tree, at = [(0, 0, 0.0)], 0
    for _ in range(len(vectors) - 1):
        left[at] = False
        away = squares + squares[at] - 2 * (vectors @ vectors[at])
        closer = left & (away < near)
        near[closer], parent[closer] = away[closer], at
        at = int(np.where(left, near, np.inf).argmin())
        tree.append((at, int(parent[at]), float(np.linalg.norm(vectors[at] - vectors[parent[at]]))))
    return tree


def matrix(lists: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Lists of numbers as rows of ``width`` (or the longest) columns: short ones end in zeros, long ones are cut."""
    ends = lists.offsets.to_numpy()
    sizes, values = np.diff(ends), lists.values.to_numpy(zero_copy_only=False)[ends[0]:ends[-1]].astype(np.float64)
    longest = int(sizes.max(initial=0))
    if (sizes == longest).all():
        full = values.reshape(len(sizes), longest)
    else:
        full = np.zeros((len(sizes), longest))
        full[np.arange(longest) < sizes[:, None]] = values
    width = longest if width is None else width
    return full[:, :width] if longest >= width else np.pad(full, ((0, 0), (0, width - longest)))


class Wanted:
    """The best rows found so far for one anchor and positive: scores from ``low`` to ``high``, at most ``most``."""

    def __init__(self, low: float, high: float, most: int):
        self.low, self.high, self.most = low, high, most
        self.scores, self.ids = np.zeros(0), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.low) & (scores <= self.high)
        if not fits.any():
            return
        scores, ids = np.concatenate([self.scores, scores[fits]]), np.concatenate([self.ids, ids[fits]])
        best = np.lexsort((ids, -scores))[:self.most]
        self.scores, self.ids = scores[best], ids[best]
        if len(best) == self.most:
            self.low = self.scores[-1]


class AnchorBlock:
    """Anchors with what each one looks for, fed with rows piece by piece."""

    def __init__(self, anchors: pa.Table, same_label: bool, most: int, percent: tuple[int, int]):
        self.ids, self.labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        self.vectors = matrix(anchors["vector"].combine_chunks())
        self.tree, self.same_label = spanning_tree(self.vectors), same_label
        self.positives = [p or [] for p in anchors["positives"].to_pylist()]
        low, high = percent
        self.wanted = ([[Wanted(-math.inf, math.inf, most)] for _ in self.ids] if same_label else
                       [[Wanted(-(-low * p["score"] // 100), high * p["score"] // 100, most) for p in own] for own in self.positives])
        self.rescored = 0

    def add(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> None:
        """Search up to ``STEP`` rows."""
        norms = np.sqrt((rows ** 2).sum(1))
        low, high = np.empty((2, len(self.ids), len(rows)))
        for node, parent, distance in self.tree:
            wanted = self.wanted[node]
            if node == parent:
                low[node] = high[node] = rows @ self.vectors[node]
                scored = np.arange(len(rows))
            else:
                reach = distance * norms * (1 + 1e-9) + 0.5   # scores are whole, so half a point covers all rounding
                np.subtract(low[parent], reach, out=low[node])
                np.add(high[parent], reach, out=high[node])
                if not wanted:
                    continue
                scored = np.flatnonzero((high[node] >= min(w.low for w in wanted)) & (low[node] <= max(w.high for w in wanted)))
                low[node, scored] = high[node, scored] = rows[scored] @ self.vectors[node]
                self.rescored += len(scored)
            fits = (labels[scored] == self.labels[node]) == self.same_label
            fits &= ids[scored] != self.ids[node]
            for w in wanted:
                w.add(low[node, scored[fits]], ids[scored[fits]])

    def found(self) -> pa.RecordBatch:
        out = []
        for anchor, own, wanted in zip(self.ids.tolist(), self.positives, self.wanted):
            for p, w in zip(own or [{"id": None, "score": None}], wanted):
                out += [(anchor, p["id"], p["score"], i, int(s)) for i, s in zip(w.ids.tolist(), w.scores)]
        columns = zip(*out) if out else [[]] * len(FOUND)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, FOUND)], schema=FOUND)


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, bool, pa.Table]]:
    """Sorted rows cut where their block, share or kind changes."""
    for batch in batches:
        keys = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(int) for c in ("block", "share", "is_row")])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                yield (keys[0, a], keys[1, a]), bool(keys[2, a]), pa.Table.from_batches([batch.slice(a, b - a)])


def search(rows: DataFrame, anchors: DataFrame, same_label: bool, most: int, percent: tuple[int, int] = (0, 100)) -> DataFrame:
    """For each anchor (and each of its ``positives``) the best ``most`` rows of the same label, or of others.

    With positives, a row's score must lie within ``percent`` of the positive's. Ties go to the smaller id.
    """
    blocks = -(-anchors.count() // BLOCK)
    if not blocks:
        blocks = 1
    numbers = lambda n: F.explode(F.array_repeat(F.lit(0), n)) if n == 1 else F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    none = F.lit(None).cast("array<struct<id:long,score:long>>")
    left = anchors.select(part(blocks).alias("block"), numbers(SHARES).alias("share"), F.lit(False).alias("is_row"), "id", "label", "vector", "positives")
    right = rows.select(numbers(blocks).alias("block"), part(SHARES).alias("share"), F.lit(True).alias("is_row"), "id", "label", "vector",
                        none.alias("positives"))
    dealt = left.unionByName(right).repartition("block", "share").sortWithinPartitions("block", "share", "is_row")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, waiting, block = None, [], None
        for key, is_row, piece in pieces(batches):
            if key != now:
                if block:
                    yield block.found()
                now, waiting, block = key, [], None
            if not is_row:
                waiting.append(piece)
            elif waiting:
                block = AnchorBlock(pa.concat_tables(waiting), same_label, most, percent)
                waiting = []
            if block and is_row:
                ids, labels = piece["id"].to_numpy(), piece["label"].to_numpy()
                vectors = matrix(piece["vector"].combine_chunks(), block.vectors.shape[1])
                for a in range(0, len(ids), STEP):
                    block.add(ids[a:a + STEP], labels[a:a + STEP], vectors[a:a + STEP])
        if block:
            yield block.found()

    found = dealt.mapInArrow(run, "anchor_id long, positive_id long, positive_score long, id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def whole_vectors(rows: DataFrame, scale: int, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """Rows that can be scored, as id, label and a vector of whole numbers."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return (rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
            .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                    F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90),
                   scale: int = 256, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels.

    A negative's score is at least the first and at most the second ``percent`` of the positive's. Returned are anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score. Rows without id, label or vector, or with a
    null or non-finite component, take no part; missing components count as zero. Scores must stay below 2^53. Of anchors that
    share an id the least row stands for all; other rows that share one count singly. Empty tables give no rows.
    """
    known = whole_vectors(rows, scale, id_col, label_col, vector_col)
    anchors = (whole_vectors(rows.where(is_anchor), scale, id_col, label_col, vector_col)
               .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")).select("id", "own.*"))
    none = F.lit(None).cast("array<struct<id:long,score:long>>")
    same = search(known, anchors.withColumn("positives", none), True, positives)
    shared_dir(rows.sparkSession)  # the second search reads the positives twice
    best = same.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives")).checkpoint()
    other = search(known, anchors.join(best, F.col("id") == F.col("anchor_id")).drop("anchor_id"), False, negatives, percent)
    return other.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
