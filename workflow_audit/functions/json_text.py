"""Strict parsing of a string as exactly one JSON value. ``from_json`` alone ignores anything after the first value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from workflow_audit.functions.control import let

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def object_keys(text: Column | str) -> Column:
    """Return a JSON object's keys, including those with null values, or null unless the text is exactly one object.

    The text is wrapped in an array and followed by a sentinel element holding the text's hash. The input cannot forge
    that sentinel, so finding it proves that the parser consumed the entire text.
    """
    sentinel = F.md5(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',{"end":"'), sentinel, F.lit('"}]'))

    def extract_keys(objects: Column) -> Column:
        is_fully_parsed = (F.size(objects) == 2) & (
            F.try_element_at(F.get(objects, 1), F.lit("end")) == sentinel
        )
        return F.when(is_fully_parsed, F.map_keys(F.get(objects, 0)))

    return let(
        F.from_json(wrapped, "ARRAY<MAP<STRING, STRING>>", STRICT_JSON_OPTIONS),
        extract_keys,
    )
