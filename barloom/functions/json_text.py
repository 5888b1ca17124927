"""Strict parsing of JSON objects stored in string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.functions.columns import ColumnLike, quote

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: ColumnLike) -> Column:
    """Parse a well-formed JSON object into a map, returning null for any other input.

    A map distinguishes a missing key from a null value. ``from_json`` alone ignores trailing content, so
    the input is wrapped in an array with a sentinel, and is accepted only if the sentinel is the second and
    last element. The sentinel is a hash of the input, so the input can't contain it.

    Select the result as a top-level column. It is a single-row generator, which prevents the
    optimiser from inlining the parse into every filter and projection that reads a field.
    """
    sentinel = F.md5(text)

    def unwrap_if_valid(items: Column) -> Column:
        return F.when(
            (F.array_size(items) == 2) & (F.get(items, 1)["end"] == sentinel), items[0]
        )

    wrapped = F.concat(F.lit("["), text, F.lit(',{"end": "'), sentinel, F.lit('"}]'))
    parsed = F.from_json(wrapped, "array<map<string,string>>", STRICT_JSON_OPTIONS)
    return F.explode(F.transform(F.array(parsed), unwrap_if_valid))


def parse_list_field(text: ColumnLike, field: str, item_type: str) -> Column:
    """Parse a JSON object's field as an array of ``item_type``, returning null if it is not an array.

    A non-object element is parsed with all fields null and doesn't affect the other elements.
    """

    def parse_array(element_type: str) -> Column:
        return F.from_json(
            text, f"struct<{quote(field)}: array<{element_type}>>", STRICT_JSON_OPTIONS
        )[field]

    fallback = F.transform(
        parse_array("string"),
        lambda item: F.from_json(item, item_type, STRICT_JSON_OPTIONS),
    )
    return F.coalesce(parse_array(item_type), fallback)
