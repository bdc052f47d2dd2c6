"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweb.session import shared_dir


def _to_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours ``v`` of every node ``u`` to the least node among them and ``u``."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    near = links.join(least, "u")
    moved = near.where("v > u") if larger_only else near
    own = near.select(F.col("u").alias("v"), "m")
    return moved.select("v", "m").unionAll(own).where("v <> m").distinct().select(F.col("v").alias("u"), F.col("m").alias("v"))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``root``, the least node that it is connected with, for every linked node but roots.

    Alternates two steps that shorten paths (each node's larger neighbours, then its smaller ones,
    are linked to the least node around) until every component is a star. The number of rounds grows
    with the logarithm of the longest path. Each round is written to the checkpoint folder, so a lost
    executor costs no more than the round at hand. Self-links and repeated links are harmless.
    """
    shared_dir(links.sparkSession)
    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct().checkpoint()
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == before or not state[0]:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        both = pairs.unionAll(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_least(both, larger_only=True)
        pairs = _to_least(large, larger_only=False).checkpoint()
