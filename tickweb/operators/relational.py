"""Relational building blocks beyond single DataFrame calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cogroup(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
            left_out: str = "left_values", right_out: str = "right_values") -> DataFrame:
    """One row per key present on either side, with the sorted values of each side.

    Each side is grouped on its own first (with map-side partial aggregation), so the full
    outer join only sees one row per key and side. A missing side gives an empty list.
    """
    lg = left.groupBy(key).agg(F.sort_array(F.collect_list(left_value)).alias(left_out))
    rg = right.groupBy(key).agg(F.sort_array(F.collect_list(right_value)).alias(right_out))
    joined = lg.join(rg, key, "full")
    return joined.select(
        key,
        F.coalesce(left_out, F.array().cast(lg.schema[left_out].dataType)).alias(left_out),
        F.coalesce(right_out, F.array().cast(rg.schema[right_out].dataType)).alias(right_out),
    )


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    ``scalars`` must be a global aggregate (exactly one row), so broadcasting it is safe.
    """
    return (df.withColumn("__one", F.lit(1))
            .join(F.broadcast(scalars.withColumn("__one", F.lit(1))), "__one")
            .drop("__one"))
