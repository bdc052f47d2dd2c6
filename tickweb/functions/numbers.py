"""Reading numbers that were landed as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Decimal text: optional sign, digits with an optional fraction (or a leading dot).
DECIMAL_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
WHOLE_TEXT = r"\A[+-]?[0-9]+\z"


def decimal_text(value: Column, dtype: T.DecimalType) -> Column:
    """Text to a decimal: one trailing ``%`` is dropped; ``-``, empty or other text gives null."""
    s = F.regexp_replace(value, r"%\z", "")
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast(dtype)).cast(dtype)


def whole_text(value: Column) -> Column:
    """Text to BIGINT when it is a whole number (an optional trailing ``%`` dropped), else null."""
    s = F.regexp_replace(value, r"%\z", "")
    return F.when(s.rlike(WHOLE_TEXT), s.try_cast("bigint")).cast("bigint")


def int_text(value: Column) -> Column:
    """Text that is an integer to INT, else null (absent marks, names, blanks)."""
    return F.when(value.rlike(WHOLE_TEXT), value.try_cast("int")).cast("int")
