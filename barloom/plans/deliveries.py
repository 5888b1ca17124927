"""Change sets and merge rules for loading delivered rows into the raw tables.

Every change is stored with metadata columns that identify its delivery.
A merge uses them to check whether a delivery is newer than the stored row, so the raw tables end up
the same regardless of how deliveries are batched, ordered or replayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.dates import parse_leading_day
from barloom.functions.text import normalize_ticker
from barloom.operators.upsert import MergeRule
from barloom.plans.marts import BAR_KEY, BAR_RANKING
from barloom.plans.staging import (
    has_usable_close,
    has_usable_values,
    has_usable_volume,
    with_finite_prices,
)
from barloom.sources.macro_payloads import OBSERVATION_ORDER_COLUMNS, get_indicator_name
from barloom.sources.schemas import (
    TABLE_SCHEMAS,
    DELIVERY,
    INSERTED_COLUMN,
    LOAD_ID,
    LOADED_AT,
    MEASURE_COLUMNS,
    POSITION,
    REPRICED_IN_COLUMN,
)

# Validation classes for a delivered bar, in evaluation order.
INVALID_CLASSES = ("bad_key", "bad_close", "bad_volume")
VALID = "valid"


def _merge_ingested_at(stored: Column, incoming: Column) -> Column:
    """Keep the earliest ``ingested_at`` for rows inserted by a load, even if that delivery arrives last."""
    earliest = F.least(stored["ingested_at"], incoming["ingested_at"])
    return F.when(stored[INSERTED_COLUMN], earliest).otherwise(stored["ingested_at"])


def _merge_repriced_in(stored: Column, incoming: Column) -> Column:
    """Update the repricing marker only when the merge changes the close or volume.

    Most deliveries repeat the stored values and shouldn't trigger feature recomputation.
    """
    is_same = stored["close"].eqNullSafe(incoming["close"]) & stored[
        "volume"
    ].eqNullSafe(incoming["volume"])
    is_repriced = ~is_same & PRICE_MERGE.overwrites(stored, incoming)
    return F.when(is_repriced, incoming[REPRICED_IN_COLUMN]).otherwise(
        stored[REPRICED_IN_COLUMN]
    )


PRICE_MERGE = MergeRule(
    BAR_KEY,
    newer_by=(*DELIVERY, *BAR_RANKING),
    combine={REPRICED_IN_COLUMN: _merge_repriced_in},
)
COMPANY_MERGE = MergeRule(["ticker"], newer_by=(LOADED_AT, LOAD_ID))
MACRO_MERGE = MergeRule(
    ["series_id", "date"],
    update=("value", *DELIVERY),
    newer_by=DELIVERY,
    combine={"ingested_at": _merge_ingested_at},
)
CLOSE_MERGE = MergeRule(BAR_KEY, newer_by=("ingested_at", "close"))


def has_valid_key() -> Column:
    """Return whether a staged row has a ticker and a date string that starts with a valid date. Never null."""
    return F.col("ticker").isNotNull() & parse_leading_day("date").isNotNull()


def classify_delivery() -> Column:
    """Classify a staged row by its first failed check ('bad_key', 'bad_close', 'bad_volume'), or as 'valid'."""
    checks = (has_valid_key(), has_usable_close(), has_usable_volume())
    failures = [
        F.when(~check.eqNullSafe(True), name)
        for check, name in zip(checks, INVALID_CLASSES)
    ]
    return F.coalesce(*failures, F.lit(VALID))


def staged_price_changes(stage: DataFrame) -> DataFrame:
    """Build changes from staged bars with a valid key, keeping the raw ticker and the date as a string."""
    changes = with_finite_prices(stage.filter(has_valid_key())).select(
        "ticker",
        F.substring("date", 1, 10).alias("date"),
        *MEASURE_COLUMNS,
        F.col("ingested_at").alias(LOADED_AT),
    )
    return changes.withColumns(
        {LOAD_ID: F.lit(None).cast("bigint"), POSITION: F.lit(None).cast("int")}
    )


def file_price_changes(bars: DataFrame) -> DataFrame:
    """Build changes from parsed price files, versioned so that the latest file's last line takes precedence."""
    renames = dict(zip(("fetched_at", "file_id", "line_no"), DELIVERY))
    return bars.select(
        "ticker", F.col("date").cast("string"), *MEASURE_COLUMNS, *renames
    ).withColumnsRenamed(renames)


def company_changes(parsed_payloads: DataFrame) -> DataFrame:
    """Build changes from the valid company payloads."""
    renames = {"fetched_at": LOADED_AT, "payload_id": LOAD_ID}
    valid_payloads = parsed_payloads.filter(F.col("reason").isNull())
    return valid_payloads.select(
        *TABLE_SCHEMAS["company_info"], *renames
    ).withColumnsRenamed(renames)


def macro_changes(observations: DataFrame) -> DataFrame:
    """Return the latest value per series and date, with the earliest fetch time as ``ingested_at``."""
    latest = F.max(F.struct(*OBSERVATION_ORDER_COLUMNS, "value")).alias("newest")
    return (
        observations.groupBy("series_id", "date")
        .agg(latest, F.min("fetched_at").alias("ingested_at"))
        .select(
            "series_id",
            get_indicator_name(F.col("series_id")).alias("indicator"),
            "date",
            "newest.value",
            "ingested_at",
            *(
                F.col("newest")[field].alias(name)
                for field, name in zip(OBSERVATION_ORDER_COLUMNS, DELIVERY)
            ),
            F.lit(True).alias(INSERTED_COLUMN),
        )
    )


def delivered_closes(stage: DataFrame) -> DataFrame:
    """Return every valid staged close, with the ticker normalised and the date parsed."""
    return stage.filter(has_valid_key() & has_usable_values()).select(
        normalize_ticker("ticker").alias("ticker"),
        F.substring("date", 1, 10).try_cast("date").alias("date"),
        "close",
        "ingested_at",
    )
