"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, arrival order or restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from barloom.queries import streams_sql
from barloom.streaming import jobs, loads, monitors
from tests.compare import assert_rows, values
from tests.samples import (
    parse_timestamp,
    make_bar,
    day,
    generate_random_walk,
    generate_weekdays,
    write_parquet,
)

EXPECTED_SQL_BY_JOB = {
    "price_files": streams_sql.STREAM_PRICE_FILES,
    "price_load": streams_sql.STREAM_INGEST_PRICES,
    "prices": streams_sql.STREAM_MERGE_PRICES,
    "macro": streams_sql.STREAM_MERGE_MACRO,
    "companies": streams_sql.STREAM_MERGE_FUNDAMENTALS,
    "live_indicators": streams_sql.STREAM_LATEST_FEATURES,
    "requests": streams_sql.STREAM_FEATURE_LOOKUP,
    "load_quality": streams_sql.STREAM_LOAD_QUALITY,
    "jump_alerts": streams_sql.STREAM_JUMP_ALERTS,
}


@pytest.fixture
def deliver(warehouse, tmp_path):
    """Return a helper that writes staged bars to a new landing file, runs a job and returns its output table."""
    landing_dir = tmp_path / "landing"

    def ingest_bars(job, ingested_at, *bars):
        file_name = f"{len(list(landing_dir.glob('*')))}.parquet"
        write_parquet(
            landing_dir / file_name,
            job.reads,
            [(*row, parse_timestamp(ingested_at)) for row in bars],
        )
        job.start(warehouse, str(landing_dir)).awaitTermination()
        return warehouse.read(job.writes)

    return ingest_bars


@pytest.mark.usefixtures("at_any_size")
def test_late_bars_and_corrections_raise_and_retract_alerts(deliver):
    def ingest_and_get_alert_dates(ingested_at, **closes):
        bars = [
            make_bar("A", f"2024-01-0{name[-1]}", close)
            for name, close in closes.items()
        ]
        return values(deliver(jobs.JUMP_ALERTS, ingested_at, *bars), "date")

    assert ingest_and_get_alert_dates("2024-01-05", on_1=1.0, on_3=20.0) == [
        day("2024-01-03")
    ]
    assert ingest_and_get_alert_dates("2024-01-05", on_2=5.0) == []
    assert ingest_and_get_alert_dates("2024-01-04", on_2=1.0) == []
    assert ingest_and_get_alert_dates("2024-01-06", on_2=1.5) == [day("2024-01-03")]


def test_single_ticker_batch_reads_and_writes_one_state_bucket(deliver, traffic):
    days = generate_weekdays("2024-01-01", 31)
    deliver(
        jobs.LIVE_INDICATORS,
        "2024-03-01",
        *(row for i in range(60) for row in generate_random_walk(f"T{i}", days[:30])),
    )
    io_stats = traffic()
    indicators_df = deliver(
        jobs.LIVE_INDICATORS, "2024-03-02", make_bar("T7", days[30], 5.0)
    )
    assert (
        len(io_stats.read["recent_closes"])
        == len(io_stats.written["recent_closes"] | io_stats.written["live_indicators"])
        == 1
    )
    assert (
        io_stats.rows_written["recent_closes"]
        == 20 * io_stats.rows_written["live_indicators"]
        <= 20 * 6
    )
    assert indicators_df.count() == 60 and values(
        indicators_df.filter("close = 5"), "date"
    ) == [days[30]]


def test_late_bar_reads_only_partitions_of_itself_and_adjacent_bars(deliver, traffic):
    halted_bars = [
        make_bar("HALTED", "2022-03-01", 1.0),
        make_bar("HALTED", "2022-05-02", 1.0),
        make_bar("HALTED", "2023-11-01", 50.0),
    ]
    assert (
        deliver(
            jobs.JUMP_ALERTS,
            "2024-01-05",
            *generate_random_walk("BUSY", generate_weekdays("2022-01-03", 500)),
            *halted_bars,
        ).count()
        == 1
    )
    io_stats = traffic()
    alerts_df = deliver(
        jobs.JUMP_ALERTS, "2024-01-06", make_bar("HALTED", "2023-02-01", 20.0)
    )
    assert (
        io_stats.read["delivered_closes"] == {202205, 202302, 202311}
        and len(io_stats.read["delivered_months"]) == 1
    )
    assert (
        io_stats.written["delivered_closes"] == {202302}
        and io_stats.rows_written["delivered_closes"] == 21
    )
    assert values(alerts_df, "date") == [day("2023-02-01")]


def test_restart_between_writes_does_not_duplicate_counts_or_quarantined_rows(
    deliver, warehouse, stop_before_commit
):
    bars = [
        make_bar("A", "2024-01-02", 1.0),
        make_bar(None, "2024-01-02", 0.0),
        make_bar("A", "2024-01-02", 1.0, None),
    ]
    stop_before_commit(monitors.QUARANTINE)
    with pytest.raises(StreamingQueryException):
        deliver(jobs.LOAD_QUALITY, "2024-01-02", *bars)
    assert_rows(
        deliver(jobs.LOAD_QUALITY, "2024-01-02"), [(day("2024-01-02"), 3, 1, 1, 0, 1)]
    )
    assert sorted(values(warehouse.read(monitors.QUARANTINE), "class")) == [
        "bad_key",
        "bad_volume",
    ]


def test_bars_with_invalid_keys_are_written_to_reject_table(deliver, warehouse):
    assert_rows(deliver(jobs.PRICES, "2024-01-02", make_bar("A", "NaT", 1.0)), [])
    assert values(warehouse.read(loads.REJECTED_PRICES), "date") == ["NaT"]
