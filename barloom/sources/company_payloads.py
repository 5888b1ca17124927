"""Parse company data provider responses, which are flat JSON objects with string values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.json_text import parse_object
from barloom.sources.rejects import has_empty_body, get_rejected_downloads

# The provider's JSON key for each raw company column, and the keys that indicate a throttled response.
PROVIDER_KEYS = {
    "ticker": "Symbol",
    "sector": "Sector",
    "industry": "Industry",
    "market_cap": "MarketCapitalization",
    "pe_ratio": "PERatio",
    "description": "Description",
}
THROTTLE_KEYS = ("Note", "Information")

# The width of the raw table's description column, in characters.
MAX_DESCRIPTION_LENGTH = 500


def parse_company_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each response body into the raw company columns, with a rejection ``reason`` if it is invalid.

    ``ticker`` is the symbol returned in the response; ``requested`` is the symbol from the request.
    """
    fields = F.col("fields")
    columns = {name: fields[key] for name, key in PROVIDER_KEYS.items()}
    columns["description"] = F.coalesce(
        F.substring(columns["description"], 1, MAX_DESCRIPTION_LENGTH), F.lit("")
    )
    rejection_reason = (
        F.when(has_empty_body(), "empty")
        .when(fields.isNull(), "malformed")
        .when(
            F.arrays_overlap(F.map_keys(fields), F.lit(list(THROTTLE_KEYS))),
            "throttled",
        )
        .when(columns["ticker"].isNull(), "no_data")
    )
    return payloads.withColumn("fields", parse_object("body")).select(
        "payload_id",
        F.col("ticker").alias("requested"),
        "fetched_at",
        rejection_reason.alias("reason"),
        *(column.alias(name) for name, column in columns.items()),
    )


def get_rejected_company_payloads(parsed_payloads: DataFrame) -> DataFrame:
    """Return the payloads rejected as 'empty', 'malformed', 'throttled' or 'no_data'."""
    return get_rejected_downloads(
        parsed_payloads, "company_payloads", "payload_id", "requested"
    )
