"""Benchmark decontamination: documents that hold passages of evaluation items, found by a prefix-filtered join.

Every ten consecutive words of an item are a window. To hold a window, a document must hold all of its
words, so one necessary word is enough to find candidates: the rarest over the documents. Each
document word is joined with the windows that it stands for. The word's place gives where the window
would have to begin; it must fit between the document's first and last word, and all words there must
equal the window's, in order.

The windows are far smaller than the documents and are sent to every task in blocks of bounded size,
one pass over the documents for each block. So no text is shuffled, and the document's words are at
hand when a candidate is checked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweb.llm.text import ALNUM_GAP, ascii_lower, row_key
from tickweb.session import shared_dir

WINDOW = 10
WINDOWS_PER_BLOCK = 200_000  # about 100 MB


def words(text: Column) -> Column:
    """Lower-cased words of a text in order; none for null.

    Splitting at the gaps is much faster than extracting each word. A gap at either end leaves an empty string, which is no word.
    """
    return F.coalesce(F.array_remove(F.split(ascii_lower(text), ALNUM_GAP), ""), F.array().cast("array<string>"))


def item_windows(items: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """Distinct windows with the ids of their items. A shorter item is one window; one without words has none."""
    split = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"), words(F.col(text_col)).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    each = split.where(F.size("w") > 0).select("item", "w", F.explode(starts).alias("s"))
    return (each.select("item", F.slice("w", F.col("s"), size).alias("window"))
            .groupBy("window").agg(F.collect_set("item").alias("items")))


def keyed_by_rarest(windows: DataFrame, docs: DataFrame, text_col: str) -> DataFrame:
    """Adds each window's rarest word over the documents, ``rare``, and its place in the window, ``offset``."""
    parts = windows.select("window", "items", F.posexplode("window").alias("offset", "rare"))
    vocabulary = parts.select("rare").distinct()
    met = docs.select(F.explode(words(F.col(text_col))).alias("rare"))
    counts = met.join(F.broadcast(vocabulary), "rare").groupBy("rare").count()
    order = Window.partitionBy("window").orderBy(F.coalesce("count", F.lit(0)), "rare", "offset")
    return (parts.join(counts, "rare", "left").withColumn("place", F.row_number().over(order))
            .where("place = 1").select("window", "items", "offset", "rare"))


def find_leaks(docs: DataFrame, items: DataFrame, size: int = WINDOW, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Words of benchmark items in every document.

    Returns one row per row of ``docs``: the id, ``n_words``, ``n_hit`` (words inside any occurrence of
    a window) and ``items`` (sorted ids, as text, of the items with such windows; a null id is empty).
    Null and wordless texts have no words and no hits. Repeated rows each get the same result. Without
    documents the result is empty, and without items nothing is hit.
    """
    shared_dir(docs.sparkSession)
    windows = item_windows(items, size, item_id_col, item_text_col).checkpoint()
    blocks = -(-windows.count() // WINDOWS_PER_BLOCK)
    keyed = keyed_by_rarest(windows, docs, text_col).checkpoint()
    key = row_key(id_col, text_col)
    split = docs.select(key.alias("key"), words(F.col(text_col)).alias("w"))
    placed = split.select("key", "w", F.posexplode_outer("w").alias("pos", "word"))
    begin = F.col("pos") - F.col("offset")
    fits = (F.col("word") == F.col("rare")) & (begin >= 0) & (begin + F.size("window") <= F.size("w"))
    same = F.slice("w", F.when(begin >= 0, begin + 1).otherwise(1), F.size("window")) == F.col("window")
    hits = [placed.join(F.broadcast(keyed.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == b)), fits & same)
            .select("key", begin.alias("begin"), F.size("window").alias("n"), "items") for b in range(max(blocks, 1))]
    found = reduce(DataFrame.unionAll, hits).groupBy("key").agg(
        F.collect_set(F.struct("begin", "n")).alias("at"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    # Occurrences in order: each adds the words that reach beyond the furthest end before it.
    covered = F.aggregate(F.array_sort("at"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda so_far, x: F.struct(
        (so_far["n"] + F.greatest(x["begin"] + x["n"] - F.greatest(so_far["end"], x["begin"]), F.lit(0))).alias("n"),
        F.greatest(so_far["end"], x["begin"] + x["n"]).alias("end")))["n"]
    counted = docs.select(F.col(id_col), key.alias("own"), F.size(words(F.col(text_col))).cast("long").alias("n_words"))
    return counted.join(found, F.col("own").eqNullSafe(F.col("key")), "left").select(
        id_col, "n_words", F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def without_leaks(docs: DataFrame, items: DataFrame, size: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a window of an item. Rows that share an id go together; rows without one stay."""
    leaked = find_leaks(docs, items, size, id_col, text_col).where("n_hit > 0").select(F.col(id_col).alias("__gone")).distinct()
    return docs.join(leaked, F.col(id_col) == F.col("__gone"), "left_anti")
