"""Tests for reports and audits against manually calculated results."""

from math import log

import pytest

from barloom.plans import audits, market, revisions
from barloom.sources.company_payloads import parse_company_payloads
from barloom.sources.macro_payloads import explode_observations, parse_macro_payloads
from tests.compare import assert_rows
from tests.samples import (
    parse_timestamp,
    make_company_body,
    day,
    make_macro_body,
    generate_weekdays,
)

CLOSE_SCHEMA = "ticker string, date date, close double"
DAYS = generate_weekdays("2024-01-01", 30)


def test_price_adjustments_require_common_factor(frame):
    factors = {
        "SPLIT": {date: 0.25 for date in DAYS[5:]},
        "MERGED": {date: 10.0 for date in DAYS},
        "PAID": {date: 0.99 if date <= DAYS[19] else 1.0 for date in DAYS},
        "FEW": {date: 0.5 for date in DAYS[-9:]},
        "SPOILED": {date: 98.0 if date == DAYS[3] else 0.98 for date in DAYS},
        "TINY": {date: 0.9995 for date in DAYS},
        "RAISED": {date: 1.1 for date in DAYS},
        "CORRECTED": {date: 1.01 if date >= DAYS[-12] else 1.0 for date in DAYS},
        "NOISY": {date: 1 + date.day % 3 / 10 for date in DAYS},
    }
    stored_df = frame(
        CLOSE_SCHEMA, [(ticker, date, 80.0) for ticker in factors for date in DAYS]
    )
    incoming_df = frame(
        CLOSE_SCHEMA,
        [
            (ticker, date, 80 * x)
            for ticker, daily_factors in factors.items()
            for date, x in daily_factors.items()
        ],
    )
    expected = [
        ("SPLIT", "split", 0.25, DAYS[-1], 25, 5),
        ("MERGED", "reverse_split", 10.0, DAYS[-1], 30, 0),
        ("PAID", "dividend", 0.99, DAYS[19], 20, 0),
        ("SPOILED", "dividend", 0.98, DAYS[-1], 29, 0),
        ("TINY", "dividend", 0.9995, DAYS[-1], 30, 0),
        ("RAISED", "rise", 1.1, DAYS[-1], 30, 0),
    ]
    assert_rows(revisions.price_adjustments(stored_df, incoming_df), expected)


def test_detects_split_in_short_history_but_not_in_single_bar(frame):
    stored_rows = [("SHORT", date, 80.0) for date in DAYS[:4]] + [
        ("SINGLE", DAYS[0], 80.0)
    ]
    adjustments_df = revisions.price_adjustments(
        frame(CLOSE_SCHEMA, stored_rows),
        frame(CLOSE_SCHEMA, [(*row[:2], 40.0) for row in stored_rows]),
    )
    assert_rows(adjustments_df, [("SHORT", "split", 0.5, DAYS[3], 4, 0)])


def test_macro_revisions_include_reverted_values_and_ignore_duplicates_within_payload(
    frame,
):
    fetch_times = [parse_timestamp(f"2024-05-0{n}") for n in (1, 2, 3)]
    duplicates = [("2024-03-01", "1"), ("2024-03-01", "2")]
    bodies = [
        make_macro_body(("2024-04-01", value), *duplicates)
        for value in ("7.43", "7.44", "7.43")
    ]
    payloads_df = frame(
        "macro_payloads",
        [(n, "JOBS", fetch_times[n], body) for n, body in enumerate(bodies)],
    )
    revisions_df = revisions.macro_revisions(
        explode_observations(parse_macro_payloads(payloads_df))
    )
    assert_rows(
        revisions_df,
        [
            (
                "JOBS",
                day("2024-04-01"),
                7.43,
                fetch_times[0],
                7.43,
                fetch_times[2],
                7.43,
                7.44,
                3,
            )
        ],
    )


def test_rsi_backtest_buys_low_sells_high_and_keeps_open_position(frame):
    histories = {
        "TRADED": [10, 8, 4, 32, 64],
        "OPEN": [10, 8, 4],
        "NEVER": [1, 2],
        "SINGLE": [1],
    }
    closes_df = frame(
        CLOSE_SCHEMA,
        [
            (ticker, date, float(x))
            for ticker, prices in histories.items()
            for date, x in zip(DAYS, prices)
        ],
    )
    expected = [
        ("TRADED", 1, 2, log(4), log(6.4), log(2)),
        ("OPEN", 1, 1, log(0.5), log(0.4), log(2)),
        ("NEVER", 0, 0, 0.0, log(2), 0.0),
    ]
    assert_rows(market.backtest_rsi(closes_df), expected)


@pytest.mark.usefixtures("at_any_size")
def test_reverting_to_previous_sector_starts_new_validity_period(frame):
    fetch_times = [parse_timestamp(f"2024-01-{n:02}") for n in (7, 14, 21, 21, 28)]
    sectors = ["TECH", "TECH", "LOST", None, "TECH"]
    payloads = [
        (n, "A", fetch_times[n], make_company_body("A", sector))
        for n, sector in enumerate(sectors)
    ]
    history_df = revisions.classification_history(
        parse_company_payloads(frame("company_payloads", payloads))
    )
    expected = [
        ("TECH", fetch_times[0], fetch_times[2]),
        (None, fetch_times[2], fetch_times[4]),
        ("TECH", fetch_times[4], None),
    ]
    assert_rows(history_df.select("sector", "valid_from", "valid_to"), expected)


def test_counts_missing_trading_days_within_ticker_date_range(frame):
    bars = [("ALL", date, 1.0) for date in DAYS[:10]] + [
        ("SOME", DAYS[n], 1.0) for n in (2, 3, 3, 7)
    ]
    assert_rows(
        audits.missing_trading_days(frame(CLOSE_SCHEMA, bars)),
        [("SOME", DAYS[4], DAYS[6], 3)],
    )


def test_forward_fills_closes_over_weekend(frame):
    filled_df = market.forward_fill_closes(
        frame(
            CLOSE_SCHEMA, [("A", day("2024-01-05"), 1.0), ("A", day("2024-01-08"), 2.0)]
        )
    )
    expected = [(5, 1.0, False), (6, 1.0, True), (7, 1.0, True), (8, 2.0, False)]
    assert_rows(filled_df.selectExpr("day(date_day)", "close", "is_filled"), expected)
