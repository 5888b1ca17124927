"""Data quality monitors for incoming bars: daily valid and invalid row counts, and price jump alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.upsert import MergeRule
from barloom.plans import deliveries
from barloom.plans.audits import close_jumps
from barloom.plans.marts import BAR_KEY
from barloom.plans.updates import Reach
from barloom.session import run_concurrently
from barloom.sources.warehouse import Warehouse
from barloom.streaming.runner import MicroBatch

LOAD_QUALITY = "monitoring.load_quality"
QUARANTINE = "rejects.quarantined_bars"
DELIVERED_CLOSES = "state.delivered_closes"
DELIVERED_MONTHS = "state.delivered_months"
JUMP_ALERTS = "monitoring.jump_alerts"


def count_load_quality(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Update the row counts per load date and quality class, and quarantine invalid rows with their class."""
    classified = batch.rows.withColumn("class", deliveries.classify_delivery())
    classes = (deliveries.VALID, *deliveries.INVALID_CLASSES)
    count_cols = {
        "n_rows": F.lit(1),
        **{f"n_{name}": (F.col("class") == name).cast("int") for name in classes},
    }
    increments = classified.withColumns(count_cols).select(
        F.col("ingested_at").cast("date").alias("load_date"), *count_cols
    )

    def sum_by_load_date(df: DataFrame) -> DataFrame:
        return df.groupBy("load_date").agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )

    run_concurrently(
        warehouse.spark,
        lambda: batch.fold_into(
            warehouse.table(LOAD_QUALITY), increments, sum_by_load_date
        ),
        lambda: batch.append_to(
            warehouse.table(QUARANTINE),
            classified.filter(F.col("class") != deliveries.VALID),
        ),
    )


def update_jump_alerts(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Raise or retract price jump alerts for the new, late and corrected bars in a batch.

    A bar can affect its own alert and that of the ticker's next bar. An index of the months in which each ticker
    has bars locates the adjacent bars across gaps of any length, so only the relevant months of closes are read
    and only the affected months of alerts are rewritten. All writes are idempotent.
    """
    incoming_closes = deliveries.delivered_closes(batch.rows)
    incoming_months = incoming_closes.select(
        "ticker", F.trunc("date", "month").alias("date"), F.lit(1).alias("n_bars")
    )
    closes = warehouse.table(DELIVERED_CLOSES)
    month_index = warehouse.table(DELIVERED_MONTHS)
    run_concurrently(
        warehouse.spark,
        lambda: closes.merge(incoming_closes, deliveries.CLOSE_MERGE),
        lambda: month_index.merge(incoming_months.distinct(), MergeRule(BAR_KEY)),
    )
    alerts = warehouse.table(JUMP_ALERTS).pinned()
    if not alerts.exists():
        alerts.replace(close_jumps(closes.read()))
        return

    scope = Reach(
        month_index.read_parts(month_index.parts_of(incoming_closes)),
        incoming_closes,
        lookback=1,
    )
    new_alerts = scope.stale(
        close_jumps(
            scope.needed(closes.read_parts(closes.periods_of(scope.needed_months)))
        )
    )
    alerts.rewrite_parts(
        alerts.periods_of(scope.stale_months),
        lambda existing: scope.current(existing).unionByName(new_alerts),
    )
