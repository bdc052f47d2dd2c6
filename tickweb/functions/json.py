"""JSON texts as VARIANT values."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def json_object(text: Column) -> Column:
    """The text parsed as a VARIANT when it is one JSON object and nothing else, else null.

    The parser ignores what follows a complete value. So the text is read as the first element
    of an array with a second, known one; anything else in the text breaks the array or
    changes its elements.
    """
    def single(elements: Column) -> Column:
        first, last = F.get(elements, F.lit(0)), F.try_variant_get(F.get(elements, F.lit(1)), "$", "string")
        is_object = F.try_variant_get(first, "$", "map<string,variant>").isNotNull()
        return F.when((F.size(elements) == 2) & is_object & (last == "end"), first)

    array = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]')))
    return once(F.try_variant_get(array, "$", "array<variant>"), single)
