"""Tests for data quality check options not covered by the built-in queries, and for check suites."""

import pytest

from barloom.quality import checks, rules
from barloom.quality.suite import (
    ROW_RULES,
    TABLE_CHECKS,
    Check,
    load_bundled_suite,
    parse_suite,
    run_checks,
)
from tests.compare import assert_rows, values
from tests.samples import NAN, parse_timestamp, day


def test_row_rules_allow_nulls(frame):
    records = [(1, 0, 5, ""), (2, 6, 5, " "), (3, 9, None, "\t"), (4, None, None, None)]
    df = frame("id int, x int, cap int, text string", records)

    def get_failing_ids(rule):
        return values(df.filter(rule), "id")

    assert get_failing_ids(rules.is_null("x")) == [4]
    assert get_failing_ids(rules.out_of_range("x", 0, "cap")) == [2]
    assert get_failing_ids(rules.out_of_range("x", min_value=0, inclusive=False)) == [1]
    assert get_failing_ids(rules.is_empty_string("text")) == [1, 2]
    assert get_failing_ids(rules.is_empty_string("text", trim=False)) == [1]
    assert get_failing_ids(rules.is_false("< 9", column="x")) == [3]
    assert get_failing_ids(rules.differs("x", "cap + 1")) == [1]


def test_only_unique_combination_treats_nulls_as_equal(frame):
    df = frame("x int", [(1,), (1,), (2,), (None,), (None,)])
    assert_rows(checks.unique(df, "x"), [(1, 2)])
    assert_rows(checks.unique_combination(df, ["x"]), [(1, 2), (None, 2)])
    assert_rows(checks.accepted_values(df, "x", [2, None]), [(1, 2)])


def test_table_level_checks_on_empty_table(frame):
    empty_df = frame("x date")
    assert_rows(checks.at_least_one(empty_df, "x"), [("x", 0)])
    assert_rows(checks.not_constant(empty_df, "x"), [])
    assert_rows(checks.not_null_proportion(empty_df, "x", 0.5), [])
    assert_rows(checks.recency(empty_df, "x", "day", 1), [])
    assert_rows(checks.fewer_rows_than(empty_df, empty_df), [(0, 0, 1)])


def test_not_constant_flags_constant_groups(frame):
    rows = [
        ("nan", NAN),
        ("nan", NAN),
        ("mixed", NAN),
        ("mixed", 1.0),
        ("one", 1.0),
        ("one", None),
        ("none", None),
    ]
    assert_rows(
        checks.not_constant(frame("g string, x double", rows), "x", ["g"]),
        [("nan", NAN, 2), ("one", 1.0, 2)],
    )


def test_not_null_proportion_bounds_are_inclusive(frame):
    half_null_df = frame("x int", [(1,), (None,)])
    assert_rows(checks.not_null_proportion(half_null_df, "x", 0.5, 0.5), [])
    assert_rows(checks.not_null_proportion(half_null_df, "x", 0, 0.4), [(2, 0.5)])


def test_missing_groups_count_as_failures_only_in_strict_mode(frame):
    left_df = frame("g string", [("x",), ("x",), (None,)])
    right_df = frame("g string", [(None,)])
    expected_non_strict = [
        ("x", 2, None, None),
        (None, 1, None, None),
        (None, None, 1, None),
    ]
    assert_rows(checks.equal_rowcount(left_df, right_df, ["g"]), expected_non_strict)
    assert_rows(
        checks.equal_rowcount(left_df, right_df, ["g"], strict=True),
        [("x", 2, 0, 2), (None, 1, 1, 0)],
    )
    assert_rows(
        checks.fewer_rows_than(left_df, right_df, ["g"], strict=True),
        [("x", 2, 0, 2), (None, 1, 1, 1)],
    )


def test_recency_can_ignore_time_of_day(frame):
    df = frame("x timestamp_ntz", [(parse_timestamp("2024-03-09 08:00"),)])
    now = parse_timestamp("2024-03-10 09:00")
    assert_rows(
        checks.recency(df, "x", "day", 1, now=now),
        [(parse_timestamp("2024-03-09 08:00"), parse_timestamp("2024-03-09 09:00"))],
    )
    assert_rows(checks.recency(df, "x", "hour", 25, now=now), [])
    assert_rows(checks.recency(df, "x", "day", 1, ignore_time=True, now=now), [])


def test_sequential_values_on_ungrouped_integers_and_timestamps(frame):
    numbers_df = frame("x int", [(0,), (2,), (2,), (6,), (None,)])
    assert_rows(checks.sequential_values(numbers_df, "x", interval=2), [(2, 2), (6, 2)])
    hours_df = frame(
        "x timestamp_ntz",
        [(parse_timestamp(f"2024-03-10 0{hour}:30"),) for hour in (1, 2, 3, 5)],
    )
    assert_rows(
        checks.sequential_values(hours_df, "x", part="hour"),
        [(parse_timestamp("2024-03-10 05:30"), parse_timestamp("2024-03-10 03:30"))],
    )


@pytest.mark.usefixtures("at_any_size")
@pytest.mark.parametrize(
    ("options", "failing"),
    [
        ({}, [5, 9]),
        ({"zero_length": True}, [5]),
        ({"gaps": "not_allowed"}, [2, 5, 6, 9]),
        ({"gaps": "required", "zero_length": True}, [0, 5]),
    ],
)
def test_exclusive_ranges_gap_and_zero_length_options(frame, options, failing):
    ranges_df = frame(
        "g int, low int, high int",
        [(1, 0, 2), (1, 2, 4), (1, 5, 7), (1, 6, 8), (1, 9, 9)],
    )
    assert (
        sorted(
            values(
                checks.exclusive_ranges(ranges_df, "low", "high", ["g"], **options),
                "low",
            )
        )
        == failing
    )


@pytest.mark.parametrize(
    ("options", "statuses"),
    [
        ({}, ["pass", "error", "error"]),
        ({"severity": "warn"}, ["pass", "warn", "warn"]),
        ({"error_if": "> 10"}, ["pass", "warn", "error"]),
        ({"warn_if": ">10", "error_if": ">= 12"}, ["pass", "pass", "warn"]),
        ({"warn_if": "< 1", "error_if": "= 0"}, ["error", "pass", "pass"]),
    ],
)
def test_severities_and_thresholds(options, statuses):
    assert [
        Check("t", "not_null", **options).status(n) for n in (0, 10, 11)
    ] == statuses


@pytest.mark.parametrize(
    "options", [{"kind": "psychic"}, {"severity": "fatal"}, {"warn_if": "often"}]
)
def test_invalid_check_config_raises_on_construction(options):
    with pytest.raises(ValueError, match=next(iter(options.values()))):
        Check(**{"relation": "t", "kind": "not_null", **options})


@pytest.fixture
def relations(frame):
    schema = "ticker string, date date, close double"
    rows = [
        ("A", day("2024-01-01"), 1.0),
        ("A", day("2024-01-03"), 11.0),
        ("", None, 5.0),
    ]
    return {"a": frame(schema, rows), "b": frame(schema, rows[:1])}


# Maps each check type to its arguments and expected failure count on the ``relations`` fixture.
CASES_BY_CHECK_TYPE = {
    "not_null": ({"column": "date"}, 1),
    "accepted_range": ({"column": "close", "max_value": 4}, 2),
    "not_empty_string": ({"column": "ticker"}, 1),
    "expression_is_true": ({"expression": "close > 0"}, 0),
    "columns_equal": ({"actual": "close", "expected": "day(date)"}, 1),
    "unique": ({"column": "ticker"}, 1),
    "unique_combination": ({"columns": ["ticker", "date"]}, 0),
    "accepted_values": ({"column": "ticker", "values": ["A"]}, 1),
    "not_accepted_values": ({"column": "ticker", "values": ["A", "B"]}, 1),
    "not_null_proportion": ({"column": "date", "at_least": 0.7}, 1),
    "at_least_one": ({"column": "date", "group_by": ["ticker"]}, 1),
    "not_constant": ({"column": "close", "group_by": ["ticker"]}, 1),
    "relationships": ({"column": "close", "other": "b", "field": "close"}, 2),
    "cardinality_equality": ({"column": "ticker", "other": "b", "field": "ticker"}, 3),
    "equality": ({"other": "b"}, 4),
    "equal_rowcount": ({"other": "b"}, 2),
    "fewer_rows_than": ({"other": "b", "group_by": ["ticker"]}, 1),
    "recency": (
        {
            "column": "date",
            "part": "day",
            "interval": 1,
            "now": parse_timestamp("2024-01-05"),
        },
        1,
    ),
    "sequential_values": ({"column": "date", "part": "day"}, 1),
    "exclusive_ranges": ({"lower": "date", "upper": "date", "zero_length": True}, 2),
    "column_set": ({"columns": ["TICKER", "date", "volume"]}, 2),
    "close_jump": ({}, 1),
}


def test_suite_runs_every_check_type(relations):
    assert CASES_BY_CHECK_TYPE.keys() == (ROW_RULES | TABLE_CHECKS).keys()
    report = run_checks(
        relations,
        [
            Check("a", kind, arguments)
            for kind, (arguments, _) in CASES_BY_CHECK_TYPE.items()
        ],
    )
    actual = {
        result.check.kind: result.error or result.n_failures
        for result in report.results
    }
    assert actual == {
        kind: n_failures for kind, (_, n_failures) in CASES_BY_CHECK_TYPE.items()
    }


def test_check_error_does_not_abort_other_checks_in_same_scan(spark, relations):
    report = run_checks(
        relations,
        [Check("a", "not_null", {"column": name}) for name in ("typo", "ticker")],
    )
    assert_rows(
        report.to_frame(spark).select("n_failures", "status"),
        [(None, "error"), (0, "pass")],
    )
    assert report.errors == ["a_not_null_typo"]


def test_parsed_suite_filters_counts_and_stores_failing_rows(relations, warehouse):
    suite = parse_suite("""
        [[checks]]
        name = "cheap"
        relation = "a"
        kind = "accepted_range"
        arguments = { column = "close", max_value = 2 }
        where = "ticker = 'A'"
        failure_count = "sum(close)"
        severity = "warn"
    """)
    report = run_checks(relations, suite, keep_failures_in=warehouse)
    assert [(result.n_failures, result.status) for result in report.results] == [
        (11, "warn")
    ]
    assert not report.failed
    assert_rows(warehouse.read("failures.cheap"), [("A", day("2024-01-03"), 11.0)])
    with pytest.raises(ValueError, match="several checks"):
        run_checks(relations, suite * 2)


def test_bundled_suites_load():
    assert [len(load_bundled_suite(name)) for name in ("models", "raw")] == [17, 5]
