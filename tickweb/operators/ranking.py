"""Ordering, positions and top-N per group.

Positions over a whole result are assigned without a single-partition window: the rows are
range-partitioned and sorted, each partition is counted, and the per-partition offsets (one
row per partition, so their size is bounded by the partition count) are broadcast back.

Top-N per group runs in two stages when a group may be hot: first per (group, salt), where
Spark's WindowGroupLimit also trims every map task before the shuffle, then per group over at
most ``n * salts`` survivors. The answer does not depend on the salt count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweb.session import shared_dir

OrderSpec = Sequence[Column | str]


def _cols(order: OrderSpec) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]


def with_position(df: DataFrame, order: OrderSpec, name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add a 1-based BIGINT position following ``order`` (which should be a total order).

    Every row gets the number of its range partition and its place there, and is then
    checkpointed to the shared checkpoint folder. Counting the partitions and numbering the
    rows both read that checkpoint, so they see the same partitions. The result is sorted by
    ``order`` within range partitions.
    """
    shared_dir(df.sparkSession)
    cols = _cols(order)
    ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    tagged = (ranged.sortWithinPartitions(*cols)
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    per_part = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"))
    running = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("__pid", "__first",
                              F.coalesce(F.sum("__n").over(running), F.lit(0)).alias("__offset"))
    return (tagged.join(F.broadcast(offsets), "__pid")
            .withColumn(name, (F.col("__offset") + F.col("__mid") - F.col("__first") + 1).cast("bigint"))
            .drop("__pid", "__mid", "__first", "__offset"))


def take_ordered(df: DataFrame, order: OrderSpec, n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with an INT position (a top-k report).

    Spark plans ``orderBy().limit()`` as TakeOrderedAndProject: each task keeps its own top
    ``n`` and only those rows are merged, so the numbering window sees at most ``n`` rows.
    """
    cols = _cols(order)
    top = df.orderBy(*cols).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*cols)).cast("int"))


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: OrderSpec, n: int,
                    rank_col: str = "rank", salt_by: Sequence[str] | None = None,
                    salts: int = 16) -> DataFrame:
    """The first ``n`` rows of each group of ``keys`` in ``order``, with an INT rank 1..n.

    Duplicates are kept (row_number, not rank). With ``salt_by`` (columns that spread the
    rows of one group, such as a record id) the work runs in two stages so that one hot group
    is ranked by many tasks.
    """
    keys = list(keys)
    cols = _cols(order)
    if salt_by:
        salted = df.withColumn("__salt", F.pmod(F.xxhash64(*salt_by), F.lit(salts)))
        w1 = Window.partitionBy(*keys, "__salt").orderBy(*cols)
        df = (salted.withColumn("__r", F.row_number().over(w1))
              .where(F.col("__r") <= n).drop("__r", "__salt"))
    w = Window.partitionBy(*keys).orderBy(*cols)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)


def smallest_n_list(df: DataFrame, keys: Sequence[str], value: str, n: int, out: str,
                    salt_by: Sequence[str] | None = None) -> DataFrame:
    """The ``n`` smallest non-null values of ``value`` per group as an ascending array."""
    ranked = top_n_per_group(df.where(F.col(value).isNotNull()), keys, [F.col(value).asc()], n,
                             rank_col="__rank", salt_by=salt_by)
    return ranked.groupBy(*keys).agg(F.sort_array(F.collect_list(value)).alias(out))
