"""DuckDB SQL for the data models and their data quality checks."""

from barloom.queries.common_sql import (
    BARS,
    CLEAN_PRICES,
    SECTORS,
    TICKER_WINDOW,
    indicators_sql,
    close_jumps_sql,
    trailing_window_sql,
    parse_number_sql,
    macro_values_sql,
    title_case_sql,
)
from barloom.queries.loads_sql import (
    INGEST_FUNDAMENTALS,
    INGEST_MACRO,
    INGEST_PRICES,
    MERGE_STAGED_PRICES,
)

STG_PRICES = CLEAN_PRICES

STG_COMPANIES = f"""
    SELECT upper(trim(ticker, ' ')) AS ticker, {title_case_sql("sector")} AS sector,
           {title_case_sql("industry")} AS industry,
           CASE WHEN {parse_number_sql("market_cap")} IS NOT NULL
                THEN try_cast(round(try_cast(market_cap AS DECIMAL(38, 15))) AS BIGINT) END AS market_cap,
           {parse_number_sql("pe_ratio")} AS pe_ratio, description
    FROM company_info WHERE ticker IS NOT NULL"""

STG_MACRO = """
    SELECT upper(series_id) AS series_id, lower(indicator) AS indicator, date, value
    FROM economic_indicators WHERE date IS NOT NULL AND isfinite(value)"""

DIM_COMPANIES = STG_COMPANIES

FCT_DAILY_PRICES = f"""
    SELECT * FROM ({BARS}) LEFT JOIN (SELECT ticker, {title_case_sql("sector")} AS sector FROM ({SECTORS}))
    USING (ticker)"""

FCT_RETURNS = f"""
    SELECT ticker, date, close, ln(close / lag(close, 1) OVER history) AS return_1d,
           ln(close / lag(close, 5) OVER history) AS return_5d,
           ln(close / lag(close, 21) OVER history) AS return_21d
    FROM ({BARS}) {TICKER_WINDOW} QUALIFY return_1d IS NOT NULL"""

_WITH_VOLUME_RATIO = f"""
    SELECT *, volume / nullif(avg(volume) {trailing_window_sql(20)}, 0) AS volume_ratio FROM ({BARS}) {TICKER_WINDOW}"""

PRICE_FEATURES = f"""
    SELECT ticker, date, return_1d, ma_5, ma_20, ma_50, rsi_14, volatility_20d, volume_ratio,
           bb_upper, bb_lower, macd, macd_signal, price_vs_52w_high,
           avg(return_5d) OVER (PARTITION BY sector, date) AS sector_return_1w, vix.value AS vix_close
    FROM ({indicators_sql(_WITH_VOLUME_RATIO)})
    LEFT JOIN ({SECTORS}) USING (ticker) LEFT JOIN ({macro_values_sql("vix")}) AS vix USING (date)"""

_MODELS = f"""
    WITH stg_prices AS ({STG_PRICES}), stg_companies AS ({STG_COMPANIES}), stg_macro AS ({STG_MACRO}),
         dim_companies AS ({DIM_COMPANIES}), fct_daily_prices AS ({FCT_DAILY_PRICES}),
         fct_returns AS ({FCT_RETURNS}), price_features AS ({PRICE_FEATURES})"""

BUILD_ALL_MODELS = f"""{_MODELS}
    SELECT 'stg_prices' AS model, 'staging' AS layer, 'view' AS kind, count(*) AS n_rows FROM stg_prices
    UNION ALL SELECT 'stg_companies', 'staging', 'view', count(*) FROM stg_companies
    UNION ALL SELECT 'stg_macro', 'staging', 'view', count(*) FROM stg_macro
    UNION ALL SELECT 'dim_companies', 'mart', 'table', count(*) FROM dim_companies
    UNION ALL SELECT 'fct_daily_prices', 'mart', 'table', count(*) FROM fct_daily_prices
    UNION ALL SELECT 'fct_returns', 'mart', 'table', count(*) FROM fct_returns
    UNION ALL SELECT 'price_features', 'features', 'table', count(*) FROM price_features"""

_REQUIRED_COLUMNS = {
    "stg_prices": ("ticker", "date", "close"),
    "stg_companies": ("ticker",),
    "stg_macro": ("series_id", "date", "value"),
    "dim_companies": ("ticker",),
    "fct_daily_prices": ("ticker", "date", "close"),
    "fct_returns": ("ticker", "return_1d"),
}
_NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{model}', 'not_null', '{column}', count(*) - count({column}) FROM {model}"
    for model, columns in _REQUIRED_COLUMNS.items()
    for column in columns
)

RUN_MODEL_CHECKS = f"""{_MODELS}
    SELECT *, CASE WHEN n_failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
        {_NULL_COUNTS}
        UNION ALL SELECT 'stg_companies', 'unique', 'ticker', count(*)
                  FROM (SELECT ticker FROM stg_companies GROUP BY ticker HAVING count(*) > 1)
        UNION ALL SELECT 'dim_companies', 'unique', 'ticker', count(*)
                  FROM (SELECT ticker FROM dim_companies GROUP BY ticker HAVING count(*) > 1)
        UNION ALL SELECT 'stg_prices', 'accepted_range', 'close', count(*) FROM stg_prices WHERE close <= 0
        UNION ALL SELECT 'fct_daily_prices', 'close_jump', 'close', count(*) FROM ({close_jumps_sql(BARS)})
    ) AS checked(model, check_name, column_name, n_failures)"""

DAILY_RUN = f"""
    WITH stock_prices AS ({MERGE_STAGED_PRICES}), economic_indicators AS ({INGEST_MACRO}),
         company_info AS ({INGEST_FUNDAMENTALS})
    SELECT * FROM ({PRICE_FEATURES}) WHERE date <= DATE '2024-12-31'
    QUALIFY date = max(date) OVER (PARTITION BY ticker)"""

_LOADED = f"""
    stock_prices AS ({INGEST_PRICES}), economic_indicators AS ({INGEST_MACRO}),
    company_info AS ({INGEST_FUNDAMENTALS})"""


def _materialized_features_sql(watermark: str, end: str) -> str:
    landing_tables = ("price_files", "macro_payloads", "company_payloads")
    ctes = ", ".join(
        f"{name} AS (FROM main.{name} WHERE fetched_at <= TIMESTAMP '{end}')"
        for name in landing_tables
    )
    return f"""(
    WITH {ctes}, {_LOADED}
    SELECT *, TIMESTAMP '{end}' AS materialized_at FROM ({PRICE_FEATURES})
    WHERE date > TIMESTAMP '{watermark}' AND date <= TIMESTAMP '{end}')"""


DAILY_RUN_FROM_FILES = f"""
    FROM ({_materialized_features_sql("-infinity", "2024-12-20 21:00:00")}
          UNION ALL {_materialized_features_sql("2024-12-20 21:00:00", "2024-12-31 21:00:00")})
    QUALIFY date = max(date) OVER (PARTITION BY ticker)"""


def _view_stats_sql(phase: str) -> str:
    return f"""
    SELECT 'stg_prices' AS view_name, '{phase}' AS moment, count(*) AS n_rows, count(DISTINCT ticker) AS n_keys,
           max(date) AS newest_date FROM ({STG_PRICES})
    UNION ALL SELECT 'stg_companies', '{phase}', count(*), count(DISTINCT ticker), NULL FROM ({STG_COMPANIES})
    UNION ALL SELECT 'stg_macro', '{phase}', count(*), count(DISTINCT series_id), max(date) FROM ({STG_MACRO})"""


PUBLISH_STAGING_VIEWS = (
    f"{_view_stats_sql('before')} UNION ALL (WITH {_LOADED} {_view_stats_sql('after')})"
)
