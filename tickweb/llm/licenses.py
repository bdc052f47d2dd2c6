"""Licence scan: notices and identifier tags in texts, and what they allow.

An Aho-Corasick automaton finds all phrases in one pass over a text's words. An identifier tag is
followed by an expression such as ``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``, which a
shunting-yard parser evaluates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweb.llm.text import ALNUM_WORD, lower_ascii

WORD = re.compile(ALNUM_WORD)
TAG = "spdx license identifier"
TAGGED = re.compile(r"(?ai)spdx[^a-z0-9]+license[^a-z0-9]+identifier[^a-z0-9(\n]*")
TERM = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")

# Phrases whose places are counted, and the label of each.
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Further phrases that name a licence.
NOTICES = {
    "mit license": "mit", "apache license": "apache", "bsd license": "bsd", "isc license": "isc", "mozilla public license": "mpl",
    "lesser general public license": "lgpl", "affero general public license": "agpl", "eclipse public license": "epl",
    "cc by sa": "cc-by-sa", "cc by nc": "cc-by-nc", "cc by nd": "cc-by-nd", "cc0": "cc0", "public domain": "public-domain",
    "free documentation license": "gfdl", "do not distribute": "reserved"}
# How freely a text under a licence may be reused, by the beginning of its label.
FREEDOM = {"mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "cc0": 1.0, "public-domain": 1.0, "unlicense": 1.0, "cc-by-sa": 0.5,
           "cc-by-nc": 0.25, "cc-by-nd": 0.25, "cc-by": 0.9, "mpl": 0.6, "epl": 0.6, "lgpl": 0.5, "gpl": 0.4, "agpl": 0.4, "gfdl": 0.4,
           "reserved": 0.0}
UNKNOWN = 0.5
BINDS = {"or": 1, "and": 2, "with": 3}
# Identifiers hold a digit, a hyphen or two capitals, or are all capitals; other words do not go on with an expression.
IDENTIFIER = re.compile(r".*([0-9-]|[A-Z].*[A-Z])|[A-Z]\Z|(?i:(mit|isc|unlicense|zlib|ruby|vim|curl)\Z)")


def freedom(label: str) -> float:
    return next((FREEDOM[k] for k in sorted(FREEDOM, key=len, reverse=True) if label.startswith(k)), UNKNOWN)


def automaton() -> ahocorasick.Automaton:
    """Finds the phrases in a text's words, which are joined, led and followed by single spaces."""
    found = ahocorasick.Automaton()
    for phrase in {*BASE, *NOTICES, TAG}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def evaluate(expression: str) -> tuple[list[str], float] | None:
    """Licences of an expression and how freely it lets a text be reused; None if it names none.

    ``or`` leaves the choice (the freest counts), ``and`` binds to both (the strictest counts), and
    ``with`` adds an exception that eases its licence by half of what it withholds. The expression ends
    where no operator follows an operand, or no identifier an operator; what is left open there is dropped.
    """
    values: list[float] = []
    pending: list[str] = []
    names: list[str] = []

    def apply() -> None:
        operator, right, left = pending.pop(), values.pop(), values.pop()
        values.append(max(left, right) if operator == "or" else min(left, right) if operator == "and" else left + (1 - left) / 2)

    operand = True  # whether an operand is due
    for term in TERM.finditer(expression):
        word = term[0].lower()
        if operand:
            if word == "(":
                pending.append(word)
            elif word in BINDS or word == ")" or values and not IDENTIFIER.match(term[0]):
                break
            else:
                if not (pending and pending[-1] == "with"):
                    names.append(word.rstrip(".:"))
                values.append(freedom(word))
                operand = False
        elif word in BINDS:
            while pending and pending[-1] != "(" and BINDS[pending[-1]] >= BINDS[word]:
                apply()
            pending.append(word)
            operand = True
        elif word == ")" and "(" in pending:
            while pending[-1] != "(":
                apply()
            pending.pop()
        else:
            break
    if not values:
        return None
    while operand:  # an operator without its second operand, and brackets opened after it
        operand = pending.pop() == "("
    while pending:
        if pending[-1] == "(":
            pending.pop()
        else:
            apply()
    return names, values[0]


def expressions(text: str) -> Iterator[str]:
    """What follows each identifier tag, up to the next tag or the end of the line."""
    tags = [m.span() for m in TAGGED.finditer(text)]
    for (_, start), (end, _) in zip(tags, [*tags[1:], (len(text), 0)]):
        yield text[start:end].partition("\n")[0]


def scan(text: str | None, phrases: ahocorasick.Automaton) -> dict:
    """Words, places of base phrases, labels and score of one text."""
    words = WORD.findall(lower_ascii(text or ""))
    stream = f" {' '.join(words)} "
    places, base, labels, tagged = [], set(), set(), False
    before = at = 0  # blanks up to a place in the stream; one leads every word
    for end, phrase in phrases.iter(stream):
        if phrase in BASE:
            before, at = before + stream.count(" ", at, end), end
            places.append(before - phrase.count(" ") - 1)
            base.add(BASE[phrase])
        elif phrase == TAG:
            tagged = True
        else:
            labels.add(NOTICES[phrase])
    scores = [freedom(label) for label in base | labels]
    if tagged:
        for found in filter(None, map(evaluate, expressions(text))):
            labels.update(found[0])
            scores.append(found[1])
    return {"n_words": len(words), "places": places, "base_labels": sorted(base), "labels": sorted(base | labels),
            "score": min(scores, default=UNKNOWN)}


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices of every row of ``docs``.

    Returns the id, ``n_words``, ``places`` (the first word, from 0, of each base phrase, in any order),
    ``base_labels``, ``labels`` and ``score``: how freely the text may be reused, from 0 (all rights
    reserved) to 1; the strictest notice counts, and 0.5 stands for none. Null and empty texts have no
    words. Repeated rows each get a row, an empty table gives an empty result.
    """

    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        phrases = automaton()
        columns = ["n_words", "places", "base_labels", "labels", "score"]
        for texts in batches:
            yield pd.DataFrame([scan(t, phrases) for t in texts], columns=columns)

    find = F.pandas_udf(scanned, "n_words bigint, places array<bigint>, base_labels array<string>, labels array<string>, score double")
    return docs.select(id_col, find(F.col(text_col)).alias("found")).select(id_col, "found.*")
