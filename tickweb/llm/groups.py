"""Reading sorted Arrow batches without splitting a group over two of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int = 1) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups, and the first row of each group.

    A group is a run of rows equal in the first ``keys`` columns; the rows must come sorted by them. Only the
    last group of a batch is held back for the next.
    """
    waiting: list[pa.RecordBatch] = []

    def starts(table: pa.Table) -> np.ndarray:
        new = np.zeros(table.num_rows, bool)
        new[:1] = True
        for column in table.columns[:keys]:
            codes = column.combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False)
            new[1:] |= codes[1:] != codes[:-1]
        return np.flatnonzero(new)

    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        ends = pa.Table.from_batches([waiting[0][:1], batch[-1:]])
        if len(starts(ends)) == 1:  # all one group so far
            continue
        table = pa.Table.from_batches(waiting)
        first = starts(table)
        yield table[:first[-1]], first[:-1]
        waiting = table[first[-1]:].to_batches()
    if waiting:
        table = pa.Table.from_batches(waiting)
        yield table, starts(table)
