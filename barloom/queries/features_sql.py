"""DuckDB SQL for training sets, online features and feature table refreshes."""

from barloom.plans.features import FEATURES
from barloom.queries.common_sql import TICKER_WINDOW, asof_lookup_sql, macro_values_sql
from barloom.queries.loads_sql import MERGE_STAGED_PRICES
from barloom.queries.models_sql import FCT_RETURNS, PRICE_FEATURES

_TRAINING_FEATURES = (
    "ma_5",
    "ma_20",
    "rsi_14",
    "volatility_20d",
    "vix_close",
    "return_1d",
)
_SERVING_FEATURES = ("ma_5", "rsi_14", "volatility_20d", "vix_close")

HISTORICAL_FEATURES = f"""
    WITH features AS MATERIALIZED ({PRICE_FEATURES})
    SELECT request.*, {", ".join(f"{name} AS price_features__{name}" for name in _TRAINING_FEATURES)}
    FROM entity_rows AS request LEFT JOIN {asof_lookup_sql("features", 1)} ON true"""

TRAINING_SET_PROFILE = f"WITH training AS MATERIALIZED ({HISTORICAL_FEATURES})" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS feature, count(*) AS n_rows, count(*) - count(price_features__{name}) AS n_null,
           min(price_features__{name}) AS min_value, max(price_features__{name}) AS max_value FROM training"""
    for name in _TRAINING_FEATURES
)

HISTORICAL_FEATURES_LONG_TTL = f"""
    WITH returns AS MATERIALIZED ({FCT_RETURNS}),
         yields AS ({macro_values_sql("treasury_10y")}), rates AS ({macro_values_sql("fed_rate")})
    SELECT request.*, price.date AS price_date, price.return_1d,
           yield.value AS treasury_10y, rate.value AS fed_rate
    FROM entity_rows AS request
    LEFT JOIN {asof_lookup_sql("returns", 30)} AS price ON true
    LEFT JOIN {asof_lookup_sql("yields", 30, same_ticker=False)} AS yield ON true
    LEFT JOIN {asof_lookup_sql("rates", 30, same_ticker=False)} AS rate ON true"""

FEATURE_COVERAGE_AUDIT = f"""
    WITH features AS MATERIALIZED ({FCT_RETURNS}),
    answered AS (
        SELECT *, (SELECT max(date) FROM features
                   WHERE features.ticker = request.ticker AND date <= request.event_timestamp) AS newest
        FROM entity_rows AS request)
    SELECT date_trunc('month', event_timestamp)::DATE AS month,
           CASE WHEN ticker IS NULL OR event_timestamp IS NULL THEN 'no_key'
                WHEN ticker NOT IN (SELECT ticker FROM features) THEN 'unknown_ticker'
                WHEN newest IS NULL THEN 'too_early'
                WHEN newest < event_timestamp - INTERVAL 24 HOUR THEN 'stale'
                ELSE 'hit' END AS outcome,
           count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers
    FROM answered GROUP BY 1, 2"""

_LATEST_FEATURES = f"""
    SELECT * FROM ({PRICE_FEATURES}) WHERE date <= DATE '2024-11-29'
    QUALIFY date = max(date) OVER (PARTITION BY ticker)"""

MATERIALIZE_INCREMENTAL = f"""
    SELECT *, CASE WHEN date <= DATE '2024-06-28' THEN TIMESTAMP '2024-06-28 21:00:00'
                   WHEN date <= DATE '2024-09-30' THEN TIMESTAMP '2024-09-30 21:00:00'
                   ELSE TIMESTAMP '2024-11-29 21:00:00' END AS materialized_at
    FROM ({_LATEST_FEATURES})"""

_FRESH_FEATURE_COLUMNS = ", ".join(
    f"CASE WHEN date >= TIMESTAMP '2024-11-28 21:00:00' THEN {name} END AS price_features__{name}"
    for name in _SERVING_FEATURES
)

ONLINE_FEATURES = f"""
    SELECT ticker, date AS feature_date, {_FRESH_FEATURE_COLUMNS}
    FROM (SELECT DISTINCT ticker FROM entity_rows WHERE ticker IS NOT NULL) LEFT JOIN ({_LATEST_FEATURES}) USING (ticker)"""

REFRESH_RESTATED_FEATURES = (
    f"WITH stock_prices AS ({MERGE_STAGED_PRICES}) {PRICE_FEATURES}"
)

_MISMATCH_COUNT = " + ".join(
    f"coalesce(abs(served.{name} - stored.{name}) > 1e-9, served.{name} IS DISTINCT FROM stored.{name})::INT"
    for name in FEATURES
)

SERVING_SKEW_AUDIT = f"""
    SELECT ticker,
           CASE WHEN served.date IS NULL THEN 'missing' WHEN stored.date IS NULL THEN 'orphaned'
                WHEN served.date <> stored.date THEN 'outdated' ELSE 'restated' END AS problem,
           served.date AS served_date, stored.date AS stored_date, {_MISMATCH_COUNT} AS n_differing
    FROM ({_LATEST_FEATURES}) AS served
    FULL JOIN (WITH stock_prices AS ({MERGE_STAGED_PRICES}) {_LATEST_FEATURES}) AS stored USING (ticker)
    WHERE served.date IS DISTINCT FROM stored.date OR n_differing > 0"""


def _average_rank_sql(column: str) -> str:
    tie_count = f"count(*) OVER (PARTITION BY feature, date, {column})"
    return f"rank() OVER (PARTITION BY feature, date ORDER BY {column}) + ({tie_count} - 1) / 2"


FEATURE_RANK_CORRELATIONS = f"""
    WITH labelled AS (
        SELECT * EXCLUDE (vix_close), lead(return_1d) OVER history AS label FROM ({PRICE_FEATURES}) {TICKER_WINDOW}),
    examples AS (
        SELECT feature, date, round(value, 6) AS value, round(label, 6) AS label
        FROM (UNPIVOT labelled ON COLUMNS(* EXCLUDE (ticker, date, label)) INTO NAME feature VALUE value)
        WHERE label IS NOT NULL),
    days AS (
        SELECT feature, date, count(*) AS n, corr(x, y) AS correlation
        FROM (SELECT feature, date, {_average_rank_sql("value")} AS x, {_average_rank_sql("label")} AS y FROM examples)
        GROUP BY feature, date HAVING count(DISTINCT x) > 1 AND count(DISTINCT y) > 1)
    SELECT feature, year(date)::INT AS year, count(*) AS n_days, sum(n)::BIGINT AS n_examples,
           avg(correlation) AS mean_correlation, stddev_samp(correlation) AS std_correlation
    FROM days GROUP BY 1, 2"""
