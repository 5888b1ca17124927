"""Tests for historical retrieval, materialization and online serving, using small test feature views."""

from datetime import timedelta

import pytest
from barloom.store.feature_store import FeatureStore
from barloom.store.views import FeatureView, UnknownFeatureError
from tests.compare import assert_rows
from tests.samples import parse_timestamp, day

SCORES = FeatureView(
    "scores",
    "features.price_features",
    ["ticker"],
    "date",
    timedelta(days=1),
    {"x": "double"},
)
RATES = FeatureView(
    "rates", "features.rates", [], "since", timedelta(days=30), {"rate": "double"}
)

SCHEMA = "ticker string, date date, x int"
THURSDAY = day("2021-12-30")
FRIDAY = day("2021-12-31")
MONDAY = day("2022-01-03")
HISTORY = [
    ("A", THURSDAY, 1),
    ("A", FRIDAY, 2),
    ("A", MONDAY, None),
    ("B", THURSDAY, 5),
    (None, FRIDAY, 9),
]


@pytest.fixture
def store(warehouse, frame):
    warehouse.store(SCORES.table, frame(SCHEMA, HISTORY))
    warehouse.store(
        RATES.table,
        frame(
            "since timestamp_ntz, rate double",
            [(parse_timestamp("2022-01-01 12:00"), 0.5)],
        ),
    )
    return FeatureStore(warehouse, [SCORES, RATES])


def test_historical_retrieval_is_point_in_time_correct_across_views(store, frame):
    expected = [
        ("A", parse_timestamp("2022-01-01"), 2.0, None),
        ("A", parse_timestamp("2022-01-01"), 2.0, None),
        ("A", parse_timestamp("2022-01-01 00:00:00.000001"), None, None),
        ("A", parse_timestamp("2022-01-02 23:59"), None, 0.5),
        (None, parse_timestamp("2022-01-01 12:00"), None, 0.5),
        ("A", None, None, None),
    ]
    training_df = store.historical(
        frame("entity_rows", [row[:2] for row in expected]), ["scores:x", "rates:rate"]
    )
    assert training_df.dtypes[2:] == [
        ("scores__x", "double"),
        ("rates__rate", "double"),
    ]
    assert_rows(training_df, expected)


@pytest.mark.parametrize("feature", ["weather:x", "scores:y", "x"])
def test_rejects_unknown_views_and_features(warehouse, frame, feature):
    store = FeatureStore(warehouse, [SCORES])
    for retrieve in (store.historical, store.online):
        with pytest.raises(UnknownFeatureError):
            retrieve(frame("entity_rows"), [feature])


def test_materialize_is_incremental_and_preserves_watermark_on_failure(
    store, stop_before_commit
):
    first_end = parse_timestamp("2021-12-31")
    second_end = parse_timestamp("2022-01-03 21:00")
    store.materialize("scores", first_end)
    stop_before_commit("online.scores")
    with pytest.raises(InterruptedError):
        store.materialize("scores", second_end)
    assert store.watermark("scores") == first_end
    assert_rows(
        store.latest_table("scores").read(),
        [("A", FRIDAY, 2.0, first_end), ("B", THURSDAY, 5.0, first_end)],
    )

    store.materialize("scores", second_end)
    assert (
        store.materialize("scores", second_end)
        == store.materialize("scores", first_end)
        == 0
    )
    assert store.materialize("scores", parse_timestamp("2022-02-01")) == 0
    assert store.watermark("scores") == parse_timestamp("2022-02-01")
    assert_rows(
        store.latest_table("scores").read(),
        [("A", MONDAY, None, second_end), ("B", THURSDAY, 5.0, first_end)],
    )


def test_online_retrieval_nulls_expired_values_but_returns_their_date(store, frame):
    store.materialize("scores", parse_timestamp("2021-12-31 21:00"))
    entities_df = frame("ticker string", [("A",), ("B",), ("C",), (None,)])
    online_df = store.online(
        entities_df,
        ["scores:x"],
        parse_timestamp("2022-01-01"),
        full_names=False,
        with_times=True,
    )
    assert online_df.columns == ["ticker", "scores__date", "x"]
    assert_rows(
        online_df,
        [
            ("A", FRIDAY, 2.0),
            ("B", THURSDAY, None),
            ("C", None, None),
            (None, None, None),
        ],
    )


def test_materialize_rejects_view_without_entities(store):
    with pytest.raises(ValueError, match="no entity"):
        store.materialize("rates", parse_timestamp("2022-01-02"))


def test_serving_skew_from_late_corrections_is_detected_and_fixed_by_full_refresh(
    store, warehouse, frame
):
    end = parse_timestamp("2021-12-31 21:00")
    warehouse.store(
        SCORES.table, frame(SCHEMA, [(ticker, THURSDAY, 1) for ticker in "ABCD"])
    )
    store.materialize("scores", end)
    corrected = [
        ("A", THURSDAY, 1),
        ("B", THURSDAY, None),
        ("C", FRIDAY, 1),
        ("E", FRIDAY, 1),
        ("A", MONDAY, 7),
    ]
    warehouse.store(SCORES.table, frame(SCHEMA, corrected))
    expected = [
        ("B", "restated", THURSDAY, THURSDAY, 1),
        ("C", "outdated", THURSDAY, FRIDAY, 0),
        ("D", "orphaned", THURSDAY, None, 1),
        ("E", "missing", None, FRIDAY, 1),
    ]
    assert_rows(store.serving_skew("scores"), expected)
    store.materialize("scores", end, full=True)
    assert_rows(store.serving_skew("scores"), [])
