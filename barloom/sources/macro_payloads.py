"""Parse macro data provider responses: JSON objects containing a list of dated observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.dates import parse_day
from barloom.functions.json_text import parse_list_field, parse_object
from barloom.functions.numbers import parse_double
from barloom.operators.sizing import ensure_parallelism
from barloom.sources.rejects import has_empty_body, get_rejected_downloads

OBSERVATION_TYPE = "struct<date: string, value: string>"

# Indicator names for the series used by the models.
INDICATOR_NAMES = {"VIXCLS": "vix", "DGS10": "treasury_10y", "FEDFUNDS": "fed_rate"}

# Deduplication order: for each series and date, keep the observation that ranks highest by these columns.
OBSERVATION_ORDER_COLUMNS = ("fetched_at", "payload_id", "position")


def get_indicator_name(series_id: Column) -> Column:
    """Map a series ID to its indicator name, falling back to the lowercase ID."""
    name_map = F.map_from_arrays(
        F.lit(list(INDICATOR_NAMES)), F.lit(list(INDICATOR_NAMES.values()))
    )
    return F.coalesce(F.try_element_at(name_map, series_id), F.lower(series_id))


def parse_macro_payloads(
    payloads_df: DataFrame, max_observations: int | None = None
) -> DataFrame:
    """Parse each body into dated ``observations``, latest first, and a rejection ``reason`` if it is invalid.

    Values that are not finite numbers, such as the provider's '.', become null. ``max_observations``
    limits each payload to that many of its latest observations, including those with null values.
    """
    fields = F.col("fields")
    raw_observations = F.col("listed")

    def parse_observation(item: Column, position: Column) -> Column:
        return F.struct(
            parse_day(item["date"]).alias("date"),
            position.alias("position"),
            parse_double(item["value"]).alias("value"),
        )

    observations = F.sort_array(
        F.filter(
            F.transform(raw_observations, parse_observation),
            lambda item: item["date"].isNotNull(),
        ),
        asc=False,
    )
    reason = (
        F.when(F.col("is_empty"), "empty")
        .when(fields.isNull(), "malformed")
        .when(raw_observations.isNull() | (F.size(raw_observations) == 0), "no_data")
    )
    observations_field = parse_list_field("body", "observations", OBSERVATION_TYPE)
    id_columns = ("payload_id", "series_id", "fetched_at")
    return (
        ensure_parallelism(payloads_df, "payload_id")
        .withColumns({"is_empty": has_empty_body(), "fields": parse_object("body")})
        .withColumn(
            "listed", F.explode(F.array(F.when(fields.isNotNull(), observations_field)))
        )
        .select(
            *id_columns,
            reason.alias("reason"),
            (
                observations
                if max_observations is None
                else F.slice(observations, 1, max_observations)
            ).alias("observations"),
        )
    )


def explode_observations(parsed_df: DataFrame) -> DataFrame:
    """Return one row per observation with a non-null value."""
    observations_df = parsed_df.select(
        "series_id", "fetched_at", "payload_id", F.inline_outer("observations")
    )
    return observations_df.filter(F.col("value").isNotNull())


def get_rejected_macro_payloads(parsed_df: DataFrame) -> DataFrame:
    """Return the payloads rejected as 'empty', 'malformed' or 'no_data'."""
    return get_rejected_downloads(
        parsed_df, "macro_payloads", "payload_id", "series_id"
    )
