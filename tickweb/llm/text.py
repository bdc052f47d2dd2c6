"""Word patterns and column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ASCII_LOWER = str.maketrans(UPPER, LOWER)

# A word of letters and digits: ASCII ones, and every character beyond ASCII.
ALNUM_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# What separates such words.
ALNUM_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# What separates words of any printed characters: space, tab, line breaks, \v and \f.
BLANKS = r"[\x20\x09-\x0D]+"


def lower_ascii(text: str) -> str:
    """Lower-case A-Z and leave every other letter as it is."""
    return text.lower() if text.isascii() else text.translate(ASCII_LOWER)


def ascii_lower(text: Column) -> Column:
    """``lower_ascii`` for a column.

    ``lower`` does that to a text of ASCII characters, and does it much faster.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def row_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart that share an id but not a text; rows equal in both give equal results."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text"))
