"""Lenient URL parsing. The scheme is optional, and components are never percent-decoded.

Spark's ``parse_url`` requires well-formed input, but stored URLs are often malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.functions.columns import ColumnLike, as_column

# Scheme prefixes to strip from a URL, in this order.
APP_SCHEMES = ("android-app://",)
WEB_SCHEMES = ("http://", "https://")


def _strip_schemes(url: ColumnLike, schemes: tuple[str, ...]) -> Column:
    stripped_url = as_column(url)
    for scheme in schemes:
        stripped_url = F.replace(stripped_url, F.lit(scheme))
    return stripped_url


def url_host(url: ColumnLike) -> Column:
    """Extract the host and port: everything before the first '/' or '?' once the scheme is stripped."""
    return F.regexp_extract(
        _strip_schemes(url, APP_SCHEMES + WEB_SCHEMES), "^[^/?]*", 0
    )


def url_path(url: ColumnLike) -> Column:
    """Strip the scheme and return the text between the first '/' and the next '?', or all of it if neither occurs."""
    stripped_url = _strip_schemes(url, WEB_SCHEMES)
    return F.when(
        stripped_url.rlike("[/?]"), F.regexp_extract(stripped_url, "/([^?]*)", 1)
    ).otherwise(stripped_url)


def url_parameter(url: ColumnLike, name: str) -> Column:
    """Extract the value after the first 'name=' anywhere in the URL, up to the next '&'; null if empty."""
    value = F.substring_index(F.split_part(url, F.lit(f"{name}="), F.lit(2)), "&", 1)
    return F.when(value != "", value)
