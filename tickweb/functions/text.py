"""Splitting text the way the landed files were written and read.

Line files are cut at ``\\n``, ``\\r\\n`` or ``\\r``; a final terminator ends the last line
instead of starting an empty one. Field and word splitting follow the JVM ``String.split``
rule the original jobs used: trailing empty tokens are dropped, leading and inner ones are
kept, an empty string gives one empty token and a string of only separators gives none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_BREAK = r"\r\n|\r|\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_lines(text: Column | str) -> Column:
    """The lines of a text as ``ARRAY<STRING>``; null or empty text has no lines."""
    t = _col(text)
    body = F.regexp_replace(t, r"(\r\n|\r|\n)\z", "")
    return F.when(t.isNull() | (t == ""), F.array().cast("array<string>")).otherwise(
        F.split(body, LINE_BREAK, -1))


def jvm_split(value: Column | str, sep: str) -> Column:
    """Split on a single literal separator with the JVM rule for trailing empty tokens.

    ``sep`` is one literal character (space, tab or comma).
    """
    v = _col(value)
    esc = "\\" + sep if sep in r".$|()[]{}^?*+\ " else sep
    stripped = F.regexp_replace(v, f"(?:{esc})+\\z", "")
    return (F.when(v.isNull(), F.lit(None).cast("array<string>"))
            .when(v == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, esc, -1)))


def code_points(value: Column | str) -> Column:
    """Each Unicode code point of a string as its own one-character string, in order."""
    return F.regexp_extract_all(_col(value), F.lit("(?s)."), 0)


def folder_label(path: Column | str) -> Column:
    """Name of the folder a file lies in, without what stands before its last equals sign (``day=20240101``).

    Plain cuts from the end: a regular expression would try every character of the path, for every line of the file.
    """
    folder = F.substring_index(F.substring_index(_col(path), "/", -2), "/", 1)
    return F.substring_index(folder, "=", -1)
