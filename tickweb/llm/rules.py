"""Quality rules: an ordered list of threshold conditions, learnt from labelled statistics.

Sequential covering finds one rule after another. A rule grows by the condition that best separates the
rejected documents it still covers from the good ones, and is then pruned on documents that it was not
grown on. What it covers is taken away before the next rule. The list becomes one Spark conditional
expression over the statistics, which are built from SQL functions, so no text leaves the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweb.llm.quality import labelled_sample
from tickweb.llm.text import BLANKS, let

WINDOW = 8
ROWS_PER_CLASS = 1500     # labelled rows taken for learning, of each class
MOST_RULES, MOST_CONDITIONS, THRESHOLDS = 12, 4, 24
FEWEST_COVERED = 5        # rejected documents that a rule must cover
LEAST_PRECISION = 0.9     # on the documents that a rule was pruned on

# What conditions may compare, as SQL over the statistics.
MEASURES = {
    "n_words": "n_words", "word_length": "word_chars / greatest(n_words, 1)", "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_words, 1)", "repeated_words": "n_repeat_words / greatest(n_words, 1)"}

Condition = tuple[str, str, float]  # measure, ">" or "<=", threshold


def repeated_words(words: Column) -> Column:
    """Words in windows of WINDOW words found twice or more, the first one included.

    Windows are compared by 64-bit hashes. Only texts with equal ones sort them to find their places.
    """
    hashes = let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        F.sequence(F.lit(1), F.size(h) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(h, i, WINDOW))))
    placed = lambda h: F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
    repeated = lambda z: F.filter(z, lambda e, i: F.coalesce(e["hash"] == F.get(z, i - 1)["hash"], F.lit(False))
                                  | F.coalesce(e["hash"] == F.get(z, i + 1)["hash"], F.lit(False)))
    starts = lambda h: F.array_sort(F.transform(let(placed(h), repeated), lambda e: e["at"]))
    covered = lambda h: F.aggregate(
        starts(h), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda so_far, s: F.struct((so_far["n"] + s + WINDOW - F.greatest(so_far["end"], s)).alias("n"), (s + WINDOW).alias("end")))["n"]
    return F.when(F.size(words) <= WINDOW, 0).otherwise(
        let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))


def statistics(text: Column) -> Column:
    """A struct of ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``; all zero for null."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    long = lambda value, name: value.cast("long").alias(name)
    return let(F.array_remove(F.split(text, BLANKS), ""), lambda words: F.struct(
        long(F.size(words), "n_words"), long(F.char_length(F.array_join(words, "")), "word_chars"),
        long(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), "n_symbols"),
        long(let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))), "n_dup_lines"),
        long(repeated_words(words), "n_repeat_words")))


def holds(row: dict, rule: Sequence[Condition]) -> bool:
    return all(row[m] > t if side == ">" else row[m] <= t for m, side, t in rule)


def grow(rejected: list[dict], good: list[dict]) -> list[Condition]:
    """Add the condition of the highest information gain until no good document is covered."""
    rule: list[Condition] = []
    while good and len(rule) < MOST_CONDITIONS:
        p, n = len(rejected), len(good)
        best, gain = None, 1e-9
        for measure in MEASURES:
            values = sorted({r[measure] for r in rejected} | {r[measure] for r in good})
            cuts = [(values[i] + values[i + 1]) / 2 for i in range(0, len(values) - 1, max(1, len(values) // THRESHOLDS))]
            for cut in cuts:
                above = sum(r[measure] > cut for r in rejected), sum(r[measure] > cut for r in good)
                for side, (a, b) in ((">", above), ("<=", (p - above[0], n - above[1]))):
                    if a and (g := a * (math.log2(a / (a + b)) - math.log2(p / (p + n)))) > gain:
                        best, gain = (measure, side, cut), g
        if best is None:
            break
        rule.append(best)
        rejected, good = [r for r in rejected if holds(r, [best])], [r for r in good if holds(r, [best])]
    return rule


def prune(rule: list[Condition], rejected: list[dict], good: list[dict]) -> tuple[list[Condition], float]:
    """The leading conditions that do best on other documents, and their precision there."""
    def worth(some: list[Condition]) -> tuple[float, float]:
        p, n = sum(holds(r, some) for r in rejected), sum(holds(r, some) for r in good)
        return (p - n) / (p + n + 1), p / (p + n) if p else 0.0

    best = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth)
    return best, worth(best)[1]


def learn_rules(rows: list[dict]) -> list[list[Condition]]:
    """An ordered list of rules for rejection from rows with the measures and ``label`` (0: reject)."""
    part = lambda label, other: [r for i, r in enumerate(rows) if r["label"] == label and (i % 3 == 0) == other]
    rejected, good, rejected_other, good_other = part(0, False), part(1, False), part(0, True), part(1, True)
    rules: list[list[Condition]] = []
    while len(rejected) >= FEWEST_COVERED and good and len(rules) < MOST_RULES:
        rule = grow(rejected, good)
        if not rule:
            break
        rule, precision = prune(rule, rejected_other, good_other)
        if precision < LEAST_PRECISION or sum(holds(r, rule) for r in rejected) < FEWEST_COVERED:
            break
        rules.append(rule)
        rejected, good, rejected_other, good_other = (
            [r for r in some if not holds(r, rule)] for some in (rejected, good, rejected_other, good_other))
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """One conditional expression over the statistics: false where a rule holds, else true."""
    test = lambda m, side, t: F.expr(MEASURES[m]) > t if side == ">" else F.expr(MEASURES[m]) <= t
    return reduce(lambda so_far, rule: F.when(reduce(Column.__and__, [test(*c) for c in rule]), F.lit(False)).otherwise(so_far),
                  reversed(rules), F.lit(True))


def train_rules(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id",
                text_col: str = "text") -> list[list[Condition]]:
    """Rules from a bounded sample of ``labels``. Without labels of both kinds there are none."""
    plain = docs.select(id_col, F.col(text_col).alias("__text"))
    rows = labelled_sample(plain, labels, label, ROWS_PER_CLASS, id_col).select(id_col, "label", statistics(F.col("__text")).alias("s"))
    measured = rows.select(id_col, "label", "s.*").select(
        F.xxhash64(id_col).alias("at"), "label", *[F.expr(sql).cast("double").alias(m) for m, sql in MEASURES.items()])
    return learn_rules(sorted((r.asDict() for r in measured.collect()), key=lambda r: tuple(r.values())))


def apply_rules(docs: DataFrame, rules: list[list[Condition]], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, the statistics and ``kept`` of every row of ``docs``.

    Null, empty and blank texts have no words and are judged like others. Repeated rows each get a row.
    """
    return docs.select(id_col, statistics(F.col(text_col)).alias("s")).select(id_col, "s.*").withColumn("kept", verdict(rules))
