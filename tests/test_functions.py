"""Tests for column expressions against hand-computed values. The URLs and malformed JSON are synthetic."""

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from barloom.functions import dates, geo, json_text, numbers, text, urls
from tests.compare import values
from tests.samples import INF, NAN, parse_timestamp, day


@pytest.fixture
def check(frame):
    """Assert that a single-column function maps each key of ``cases`` to its value."""

    def assert_cases(function, cases, data_type="string"):
        results = values(
            frame(f"x {data_type}", [(key,) for key in cases]), function("x")
        )
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_parse_day_requires_strict_iso_format(check):
    invalid = [
        "2023-02-29",
        "2024-2-01",
        " 2024-02-01",
        "2024-02-01\n",
        "2024-02-01T",
        "0000-01-01",
        "",
        None,
    ]
    check(dates.parse_day, {"2024-02-29": day("2024-02-29"), **dict.fromkeys(invalid)})


def test_parse_leading_day_ignores_trailing_text(check):
    check(
        dates.parse_leading_day,
        {"2024-02-29 23:00-05:00": day("2024-02-29"), "2024-02-2,1": None},
    )


@pytest.mark.parametrize(
    ("part", "start", "end", "crossed"),
    [
        ("year", "2023-12-31", "2024-01-01", 1),
        ("quarter", "2024-01-01", "2024-03-31", 0),
        ("month", "2024-02-01", "2024-01-31", -1),
        ("week", "2024-12-01", "2024-12-02", 1),
        ("DAY", "1969-12-31 23:59", "1970-01-01 00:01", 1),
        ("hour", "2024-03-10 01:59", "2024-03-10 03:00", 2),
    ],
)
def test_date_diff_counts_calendar_boundaries(spark, part, start, end, crossed):
    assert values(
        spark.range(1),
        dates.date_diff(part, parse_timestamp(start), parse_timestamp(end)),
    ) == [crossed]


def test_add_periods_clamps_to_month_end(check):
    check(
        lambda x: dates.add_periods("month", 3, x),
        {day("2023-11-30"): parse_timestamp("2024-02-29"), None: None},
        "date",
    )


def test_rejects_unknown_date_parts():
    with pytest.raises(ValueError, match="fortnight"):
        dates.normalize_date_part("fortnight")


def test_parse_double_accepts_only_finite_decimals(check):
    invalid = [
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "1,204",
        "1d",
        "0x10",
        "\t1",
        "1\n",
        ".",
        "-",
        "",
        None,
    ]
    check(
        numbers.parse_double,
        {
            " -1.5 ": -1.5,
            "+.5": 0.5,
            "2.": 2.0,
            "1.2E3": 1200.0,
            **dict.fromkeys(invalid),
        },
    )


def test_parse_long_rounds_half_away_from_zero_without_precision_loss(check):
    cases = {
        "2.5": 3,
        "-2.5": -3,
        "0.49999999999999999999999": 0,
        "1.2E9": 1_200_000_000,
        "1e-999999999": 0,
    }
    boundary_cases = {
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "1e999999999": None,
    }
    check(numbers.parse_long, cases | boundary_cases)


def test_parse_long_supports_truncation(check):
    check(
        lambda x: numbers.parse_long(x, truncate=True),
        {"1200.9": 1200, "-3.7": -3, "n/a": None},
    )


def test_safe_arithmetic(frame):
    df = frame(
        "a double, b double", [(6.0, 3.0), (None, 3.0), (6.0, 0.0), (None, None)]
    )
    assert values(df, numbers.safe_add(["a", "b"])) == [9, 3, 6, 0]
    assert values(df, numbers.safe_subtract(["a", "b", "b"])) == [0, -6, 6, 0]
    assert values(df, numbers.safe_divide("a", "b")) == [2, None, None, None]


@pytest.mark.parametrize(
    "function", [numbers.safe_add, numbers.safe_subtract, text.surrogate_key]
)
@pytest.mark.parametrize("columns", ["close", []])
def test_columns_must_be_non_empty_list(function, columns):
    with pytest.raises(ValueError, match="list of columns"):
        function(columns)


def test_width_bucket_lower_bound_is_inclusive(check):
    cases = {
        -1.0: 0,
        0.0: 1,
        1.999: 1,
        2.0: 2,
        10.0: 6,
        INF: None,
        NAN: None,
        None: None,
    }
    check(lambda x: numbers.width_bucket(x, 0, 10, 5), cases, "double")


def test_title_case_splits_on_punctuation_but_not_digits(check):
    cases = {
        "HEALTH-CARE & 3D": "Health-Care & 3d",
        "éNERGIE  d'été": "Énergie  D'Été",
        "a_b": "A_B",
    }
    check(text.title_case, cases | {"": "", None: None})


def test_slugify_matches_between_spark_and_python(check):
    cases = {
        "3D Print - Ink": "_3d_print_ink",
        "Café & Co.": "caf__co",
        "&1": "_1",
        "é": "",
        "a\tb": "ab",
    }
    check(text.slugify, cases)
    assert {label: text.slugify_name(label) for label in cases} == cases


def test_surrogate_key_distinguishes_null_from_empty_string(frame):
    df = frame("a string, b bigint", [("", -1), (None, -1)])
    empty_hash, null_hash = (
        hashlib.md5(key.encode()).hexdigest()
        for key in ("--1", "_surrogate_key_null_--1")
    )
    assert values(df, text.surrogate_key(["a", "b"])) == [empty_hash, null_hash]
    assert values(df, text.surrogate_key(["a", "b"], null_text="")) == [
        empty_hash,
        empty_hash,
    ]


def test_url_parts(check):
    check(
        urls.url_host,
        {
            "https://a.test:80/x": "a.test:80",
            "android-app://b?c/d": "b",
            "HTTP://a": "HTTP:",
        },
    )
    check(
        urls.url_path,
        {"http://a.test/x/y?z/": "x/y", "a.test?q": "", "a.test": "a.test", None: None},
    )
    check(
        lambda x: urls.url_parameter(x, "k"),
        {"?k=1&k=2": "1", "?xk=a#b": "a#b", "?k=&j=1": None, "?j=1": None},
    )


def test_haversine_distance_is_exact_for_identical_and_antipodal_points(frame):
    df = frame(
        "a double, b double, c double, d double",
        [(10, 20, 10, 20), (10, 20, -10, -160), (0, 0, 90, 5)],
    )
    miles = [0, math.pi * 3961, math.pi * 3961 / 2]
    assert values(df, geo.haversine_distance(*"abcd")) == pytest.approx(miles, abs=1e-9)
    assert values(df, geo.haversine_distance(*"abcd", "km")) == pytest.approx(
        [m * 1.60934 for m in miles]
    )
    with pytest.raises(ValueError, match="unknown unit"):
        geo.haversine_distance(*"abcd", "furlong")


def test_parse_object_accepts_only_well_formed_json_objects(check):
    invalid = [
        '{"a": "1"} x',
        '{"a": "1"}{}',
        '[{"a": "1"}]',
        "{'a': '1'}",
        '{"a": NaN}',
        '{"a',
        "1",
        " ",
        None,
    ]
    invalid += ['{"a": "1"},{}]', '{"a": "1",}', "null"]
    check(
        json_text.parse_object,
        {
            '{"a": null,\n"b": "\\u00e9"}': {"a": None, "b": "é"},
            **dict.fromkeys(invalid),
        },
    )


def test_finite_checks_reject_nan_and_infinity(frame):
    df = frame("x double", [(1.0,), (NAN,), (-INF,), (None,)])
    assert values(df, numbers.finite_or_null(F.col("x"))) == [1.0, None, None, None]
    assert values(df, numbers.is_finite("x")) == [True, False, False, None]
