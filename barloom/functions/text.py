"""Text normalisation, slugs and surrogate keys."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.functions.columns import ColumnLike, as_column

NULL_KEY_PLACEHOLDER = "_surrogate_key_null_"
WORD_OR_SEPARATOR_PATTERN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"

# Regex replacements applied in order to slugify lower-case text. They behave the same in Python and Java.
SLUG_REWRITES = (("[ -]+", "_"), ("[^a-z0-9_]+", ""), ("^(?=[0-9])", "_"))


def normalize_ticker(text: ColumnLike) -> Column:
    """Trim surrounding spaces and convert to upper case. Tabs are preserved."""
    return F.upper(F.trim(text))


def title_case(text: ColumnLike) -> Column:
    """Capitalise every word, treating any non-alphanumeric character as a word boundary.

    Spark's ``initcap`` splits only on spaces and would return 'Health-care' for 'HEALTH-CARE'.
    """
    tokens = F.regexp_extract_all(text, F.lit(WORD_OR_SEPARATOR_PATTERN), 0)

    def capitalize(token: Column) -> Column:
        return F.concat(
            F.upper(F.substring(token, 1, 1)), F.lower(F.substr(token, F.lit(2)))
        )

    return F.array_join(F.transform(tokens, capitalize), "")


def slugify(text: ColumnLike) -> Column:
    """Convert each string to a safe column name: '3D Print - Ink' becomes '_3d_print_ink'."""
    slug = F.lower(text)
    for pattern, replacement in SLUG_REWRITES:
        slug = F.regexp_replace(slug, pattern, replacement)
    return slug


def slugify_name(text: str) -> str:
    """Apply the :func:`slugify` rules to a Python string."""
    slug = text.lower()
    for pattern, replacement in SLUG_REWRITES:
        slug = re.sub(pattern, replacement, slug)
    return slug


def surrogate_key(
    values: Sequence[ColumnLike], null_text: str = NULL_KEY_PLACEHOLDER
) -> Column:
    """Return the MD5 hash of the values, cast to strings and joined with '-'.

    Nulls are replaced with ``null_text`` to distinguish them from ''. Pass another system's
    placeholder, or '', to reproduce its keys.
    """
    if isinstance(values, (str, Column)) or not values:
        raise ValueError("expected a non-empty list of columns")
    key_parts = [
        F.coalesce(as_column(value).cast("string"), F.lit(null_text))
        for value in values
    ]
    return F.md5(F.concat_ws("-", *key_parts))
