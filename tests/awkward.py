"""A small synthetic dataset of edge cases. Many of the records are deliberately malformed."""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path

from tests.samples import (
    INF,
    NAN,
    parse_timestamp,
    make_bar,
    make_company,
    make_company_body,
    day,
    make_macro_body,
    make_price_body,
    make_macro_observation,
    generate_random_walk,
    generate_weekdays,
    write_parquet,
)

UNDECLARED_SCHEMAS = {
    "listing_periods": "ticker string, period_no int, venue string, valid_from date, valid_to date",
    "company_sites": "site_id bigint, ticker string, url string, lat double, lon double, "
    "is_head_office boolean, is_active boolean, staff int",
    "events": "event_id bigint, ts timestamp_ntz, event_type string, value double",
    "customer": "c_custkey bigint, c_nationkey int, c_mktsegment string",
    "nation": "n_nationkey int, n_regionkey int",
    "region": "r_regionkey int, r_name string",
}

MONDAY = parse_timestamp("2024-12-02 18:00")
TUESDAY = parse_timestamp("2024-12-03 18:00")
LAST_EVENING = parse_timestamp("2024-12-30 21:00")
INVALID_DATES = (
    "NaT",
    "2023-02-30",
    "12/03/2024",
    "",
    "2024-1-5",
    " 2024-01-05",
    "2024-01-05\n",
    "2024",
    None,
)
NUMERIC_EDGE_CASES = (
    "1250000.5",
    "-2.5",
    "1.2E9",
    " 7 ",
    "1,204",
    "NaN",
    "inf",
    "9223372036854775808",
    "None",
    "-",
    "",
)
MALFORMED_JSON = (
    None,
    "",
    " ",
    "null",
    "[]",
    "<html>",
    '{"Symbol": "AA',
    '{"Symbol": "AAA"} x',
    "{'a': 1}",
)

EDGE_CASE_BARS = [
    *(make_bar("AAA", text, 5.0) for text in INVALID_DATES),
    *(
        make_bar("BAD", "2024-11-29", close)
        for close in (None, NAN, INF, -INF, 0.0, -0.0, -1.0)
    ),
    *(
        make_bar(ticker, "2024-11-29", 35.0)
        for ticker in (None, None, "", "  ", "aaa\t")
    ),
    make_bar("BAD", "2024-11-27", 510.0, None),
    make_bar("BAD", "2024-11-26", 10.0, -1),
    make_bar("HUGE", "2024-11-26", 9.99, 2**40),
    ("TIE", "2024-11-25", None, 3.0, 1.0, 2.0, 5),
    ("TIE", "2024-11-25", NAN, 9.0, 4.0, 2.0, 5),
    ("TIE", "2024-11-25", 1.5, INF, 3.0, 2.0, 5),
    (None,) * 7,
]

GEOGRAPHY = {
    "nation": [(0, 0), (1, 4), (2, 4)],
    "region": list(enumerate(("AFRICA", "AMERICA", "ASIA", "EUROPE", "MIDDLE EAST"))),
}

TABLES = {
    "stock_prices": [
        *generate_random_walk("AAA", generate_weekdays("2023-06-01", 392)),
        *generate_random_walk(" bbb ", generate_weekdays("2023-06-01", 392)[::3]),
        *generate_random_walk(
            "GONE",
            generate_weekdays("2024-01-01", 10) + generate_weekdays("2024-05-01", 10),
        ),
        *(
            make_bar("FLAT", date, 0.1, 0)
            for date in generate_weekdays("2024-10-21", 30)
        ),
        *(
            make_bar("JUMP", date, close)
            for date, close in zip(
                generate_weekdays("2024-11-25", 5), (1.0, 10.0, 101.0, 1.0, 50.0)
            )
        ),
        make_bar("aaa", "2024-11-29", 1e4),
        *EDGE_CASE_BARS,
    ],
    "stock_prices_stage": [
        *(
            (*row, MONDAY)
            for row in [
                *EDGE_CASE_BARS,
                *generate_random_walk("NEW", generate_weekdays("2024-11-04", 25)),
            ]
        ),
        *(
            (*make_bar("FLAT", date, 0.05), TUESDAY)
            for date in generate_weekdays("2024-11-04", 22)
        ),
        (*make_bar("AAA", "2024-12-02 00:00:00-05:00", 90.0), TUESDAY),
        (*make_bar("AAA", "2024-12-02", 99.0), MONDAY),
        (*make_bar("AAA", "2024-12-03", 9100.0), LAST_EVENING),
        (*make_bar("AAA", "2024-03-05", None), MONDAY),
        (
            *make_bar("GONE", "2023-12-29", 80.0),
            parse_timestamp("2024-12-30 20:59:59.999999"),
        ),
        (*make_bar("JUMP", "2024-11-29", 50.0), MONDAY),
    ],
    "price_files": [
        (
            1,
            "AAA",
            MONDAY,
            make_price_body(
                "2024-11-29,1,2,3,4,5", "2024-12-02,n/a,,NaN,4e1,1200.9", "2024-12-0"
            ),
        ),
        (
            2,
            "AAA",
            MONDAY,
            make_price_body(
                "Ticker,AAA", "2024-12-02,7,8", "2024-12-02,9", line_end="\r\n"
            ),
        ),
        (
            3,
            "TIE",
            MONDAY,
            make_price_body(
                "2024-11-25 09:30,1,2,3,4,5,6",
                header="Price,VOLUME,x,close,Low,high,open",
            ),
        ),
        (
            4,
            "OLD",
            MONDAY,
            make_price_body(
                "2019-12-01,1,1,1,1,1", "2019-12-02,inf,1d,0x1,+.5,-3.7", ""
            ),
        ),
        (
            5,
            "AAA",
            TUESDAY,
            make_price_body("2024-12-02,1,1,1,1", header="Date,Open,High,Low,Close"),
        ),
        (6, "AAA", TUESDAY, make_price_body()),
        (7, "AAA", TUESDAY, ""),
        (8, "AAA", TUESDAY, None),
    ],
    "company_info": [
        make_company("AAA", "TECH"),
        make_company("AAA", "TECH"),
        make_company(" aaa", "health-care & 3D"),
        make_company("BBB", "HEALTH-CARE & 3D"),
        make_company("FLAT", ""),
        make_company("GONE", None),
        make_company(None, "None"),
        ("TOY", "ÉNERGIE", "Children's Toys", None, "N/A", ' "a", \\ \n\r\n\t🙂 '),
        ("INK", "  ", "3D Print - Ink Services", "1", "1", ""),
        *(
            (f"N{index}", "TECH", None, text, text, None)
            for index, text in enumerate(NUMERIC_EDGE_CASES)
        ),
    ],
    "company_payloads": [
        (
            1,
            "AAA",
            MONDAY,
            make_company_body("AAA", "RETAIL", Description="🙂" * 501, PERatio="None"),
        ),
        (2, "AAA", MONDAY, make_company_body("AAA", "ENERGY", Description=None)),
        (3, "AAA", TUESDAY, make_company_body("AAA", None)),
        (4, "AAA", LAST_EVENING, make_company_body("AAA", Note=None)),
        (
            5,
            "NEW",
            MONDAY,
            make_company_body("new", Description="é" * 600).replace(",", ",\n"),
        ),
        (6, "BBB", MONDAY, make_company_body(None)),
        (7, "BBB", MONDAY, '{"symbol": "BBB", "nested": {"Symbol": "BBB"}}'),
        (8, "BBB", MONDAY, '{"Information": "Slow down."}'),
        *(
            (100 + index, "AAA", LAST_EVENING, body)
            for index, body in enumerate(MALFORMED_JSON)
        ),
    ],
    "economic_indicators": [
        *(
            make_macro_observation(date, 15.0 + index)
            for index, date in enumerate(generate_weekdays("2024-11-20", 8))
        ),
        make_macro_observation("2024-11-29", 22.0),
        make_macro_observation("2024-11-29", 30.0, "vixcls", "VIX"),
        make_macro_observation("2024-11-27", NAN),
        make_macro_observation("2024-11-26", None),
        make_macro_observation("2024-11-25", 99.0, name=" vix"),
        make_macro_observation("2024-11-01", 4.6, "FEDFUNDS", "fed_rate"),
        make_macro_observation("2024-10-30", 4.2, "DGS10", "treasury_10y"),
        make_macro_observation("2024-02-03", 1.0, None, None),
        ("VIXCLS", "vix", None, 1.0, MONDAY),
    ],
    "macro_payloads": [
        (
            1,
            "VIXCLS",
            TUESDAY,
            make_macro_body(
                ("2024-11-29", "23"), ("2024-12-02", "1"), ("2024-12-02", "2")
            ),
        ),
        (
            2,
            "VIXCLS",
            MONDAY,
            make_macro_body(("2024-12-02", "3"), ("2024-12-03", "."), (None, "4")),
        ),
        (
            3,
            "New.1",
            MONDAY,
            make_macro_body(
                *((f"2024-11-{n:02}", "." if n > 12 else "1.5") for n in range(1, 15))
            ),
        ),
        (
            4,
            "DGS10",
            MONDAY,
            make_macro_body(
                *((text, "1") for text in INVALID_DATES), ("2024-12-02", None)
            ),
        ),
        (
            5,
            "DGS10",
            MONDAY,
            '{"observations": [7, null, {"date": "2024-12-02", "value": "4.25"}]}',
        ),
        (6, "DGS10", MONDAY, '{"observations": {"date": "2024-12-03", "value": "1"}}'),
        (7, "DGS10", MONDAY, make_macro_body()),
        (8, "DGS10", MONDAY, '{"error_code": 429}'),
        (
            9,
            "JOBS",
            MONDAY,
            '{"meta": {"a": 1, "a": 2}, "observations": [{"date": "2024-12-02", "value": "8"}]}',
        ),
        (10, "JOBS", TUESDAY, make_macro_body(("2024-12-02", "9")) + ',{"end": null}]'),
        *(
            (100 + index, "DGS10", TUESDAY, body)
            for index, body in enumerate(MALFORMED_JSON)
        ),
    ],
    "entity_rows": [
        (ticker, timestamp and parse_timestamp(timestamp))
        for ticker in ("AAA", "AAA", "aaa", "BBB", "GONE", "HUGE", "", None)
        for timestamp in (
            "2024-01-01 12:00",
            "2024-03-10 02:30",
            "2024-11-28 23:59:59.999999",
            "2024-11-29",
            "2024-11-30",
            "2024-11-30 00:00:00.000001",
            "2024-12-01",
            None,
        )
    ],
    "listing_periods": [
        ("AAA", 1, "GREY", day("2023-11-30"), day("2023-12-31")),
        ("AAA", 2, "grey", day("2023-12-31"), day("2024-01-01")),
        ("AAA", 2, "", day("2023-12-31"), day("2024-01-01")),
        ("AAA", 4, None, day("2024-02-29"), None),
        ("BBB", 2**31 - 1, "TEST", day("2024-05-01"), day("2024-05-01")),
        ("BBB", 2**31 - 1, "TEST", day("2024-06-01"), day("2022-05-31")),
        (None, 7, "HARBOUR", day("2020-01-01"), day("2020-02-01")),
        (None, 9, "HARBOUR", None, day("2020-02-01")),
        (None,) * 5,
    ],
    "company_sites": [
        (
            1,
            "AAA",
            "https://a.example:80/x/y?utm_source=s&utm_medium=",
            999.0,
            0.0,
            True,
            True,
            0,
        ),
        (
            2,
            "AAA",
            "android-app://example.app/p?xutm_source=é#top",
            10.0,
            20.0,
            True,
            False,
            -5,
        ),
        (
            3,
            "AAA",
            "a.example?next=http://b.example/z?q",
            -10.0,
            -160.0,
            True,
            None,
            None,
        ),
        (
            4,
            "AAA",
            "HTTPS://A.EXAMPLE/?utm_medium=1utm_medium=2",
            10.0,
            20.0,
            None,
            True,
            2**31 - 1,
        ),
        (5, "AAA", "a.example?q", 10.0, NAN, False, True, 1),
        (6, "", "", 90.0, 180.0, False, True, 1),
        (7, None, " ", 0.0, 0.0, True, True, 1),
        (8, *(None,) * 7),
    ],
    "events": [
        *(
            (n % 7, parse_timestamp(f"2024-01-01 00:{n % 60:02}"), "view", n % 11 / 4)
            for n in range(600)
        ),
        (1, MONDAY, "", 1.0),
        (2, MONDAY, None, 1.0),
        (3, None, "view", 1.0),
        *((4, MONDAY, "view", value) for value in (None, NAN, INF)),
    ],
    "customer": [
        (1, 0, "A"),
        (2, 1, "A"),
        (3, 2, "A"),
        (4, None, "B"),
        (5, 99, "B"),
        (6, 1, None),
    ],
    **GEOGRAPHY,
}

EMPTY_TABLES = {name: GEOGRAPHY.get(name, []) for name in TABLES}


def write_tables(data_dir: Path, tables: Mapping[str, list[tuple]]) -> Path:
    """Write each table to ``data_dir`` as Parquet and return the directory."""
    for name, rows in tables.items():
        write_parquet(
            data_dir / f"{name}.parquet", UNDECLARED_SCHEMAS.get(name, name), rows
        )
    return data_dir
