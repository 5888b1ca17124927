"""Point-in-time (as-of) join."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.columns import named, quote
from barloom.functions.dates import seconds_since_year_one, as_timestamp_ntz
from barloom.operators.sizing import fits_broadcast, compute_table_size
from barloom.operators.skew import SALT, salt_hot_keys

# Time bucket width as a multiple of max_age. One in this many history rows is replicated to a second bucket.
BUCKET_WIDTH_FACTOR = 16
# Number of time slots per max_age, used to index a broadcast history.
SLOTS_PER_MAX_AGE = 16


def asof_join(
    requests: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    request_time: str,
    history_time: str,
    max_age: timedelta,
) -> DataFrame:
    """Join each request to the latest history row with the same key that is at most ``max_age`` old.

    Both ends of the age range are inclusive. Every request is returned exactly once, with the history's
    non-key columns added, or nulls if nothing matches. With no join keys, rows match on time alone. Ties
    between history rows with the same key and time resolve to the greatest row in struct order.

    Unlike a range join, this never matches a request to more than one row, regardless of ``max_age``.
    Any skew in the requests is handled. A history with many duplicates of a key and time should be
    deduplicated first.
    """
    if max_age < timedelta(0):
        raise ValueError("max_age must not be negative")
    value_columns = [name for name in history.columns if name not in keys]
    if conflicts := {name.lower() for name in value_columns} & {
        name.lower() for name in requests.columns
    }:
        raise ValueError(f"both sides have the columns {sorted(conflicts)}")

    left_df = requests.withColumn("_time", as_timestamp_ntz(named(request_time)))
    right_df = history.filter(
        " AND ".join(f"{quote(name)} IS NOT NULL" for name in (*keys, history_time))
    ).select(
        *map(named, keys),
        as_timestamp_ntz(named(history_time)).alias("_time"),
        F.struct(*map(named, value_columns)).alias("_row"),
    )
    if not keys and fits_broadcast(
        history.sparkSession,
        compute_table_size(history).bytes * (SLOTS_PER_MAX_AGE + 1),
    ):
        joined_df = _broadcast_asof_join(left_df, right_df, max_age)
    else:
        joined_df = _union_asof_join(left_df, right_df, keys, max_age)
    within_max_age = as_timestamp_ntz(F.col("_newest")[history_time]) + F.lit(
        max_age
    ) >= F.col("_time")
    return joined_df.withColumn(
        "_newest", F.when(within_max_age, F.col("_newest"))
    ).selectExpr(*map(quote, requests.columns), "_newest.*")


def _time_buckets(width: timedelta, *timestamps: Column) -> list[Column]:
    """Return each timestamp's bucket index for time buckets of the given width."""
    return [
        F.floor(seconds_since_year_one(ts) / max(1, math.ceil(width.total_seconds())))
        for ts in timestamps
    ]


def _union_asof_join(
    requests: DataFrame, history: DataFrame, keys: Sequence[str], max_age: timedelta
) -> DataFrame:
    """Union requests and history, sort by time within each key, and forward-fill the latest history row.

    This takes one shuffle. Each key is partitioned into time buckets, which also receive the history rows
    still within ``max_age`` at their start. Buckets that still have too many requests are salted.
    """
    time = F.col("_time")
    bucket, last_bucket = _time_buckets(
        BUCKET_WIDTH_FACTOR * max_age, time, time + F.lit(max_age)
    )
    requests, history = salt_hot_keys(
        requests.withColumn("_era", bucket),
        history.withColumn("_era", F.explode(F.sequence(bucket, last_bucket))),
        [*keys, "_era"],
    )
    running_window = (
        Window.partitionBy(*map(named, keys), "_era", SALT)
        .orderBy(time, F.asc_nulls_last("_row"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        requests.unionByName(history, allowMissingColumns=True)
        .withColumn("_newest", F.last("_row", ignorenulls=True).over(running_window))
        .filter(F.col("_row").isNull())
    )


def _broadcast_asof_join(
    requests: DataFrame, history: DataFrame, max_age: timedelta
) -> DataFrame:
    """Broadcast a small history with no join keys to avoid shuffling the requests.

    Each history row is replicated to the time slots where it can match, along with the next row's timestamp.
    """
    valid_from = F.col("_from")
    valid_until = F.col("_until")
    slot = F.col("_slot")
    first_slot, last_slot, superseded_slot, request_slot = _time_buckets(
        max_age / SLOTS_PER_MAX_AGE,
        valid_from,
        valid_from + F.lit(max_age),
        valid_until,
        F.col("_time"),
    )
    indexed_history = (
        history.withColumnRenamed("_time", "_from")
        .withColumn("_slot", F.explode(F.sequence(first_slot, last_slot)))
        .withColumn(
            "_until",
            F.lead(valid_from).over(
                Window.partitionBy(slot).orderBy(valid_from, "_row")
            ),
        )
        .filter(valid_until.isNull() | (superseded_slot >= slot))
    )
    is_latest = F.expr("_from <= _time AND (_time < _until OR _until IS NULL)")
    joined_df = requests.join(
        F.broadcast(indexed_history), [request_slot == slot, is_latest], "left"
    )
    return joined_df.withColumnRenamed("_row", "_newest")
