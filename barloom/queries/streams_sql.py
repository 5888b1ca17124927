"""DuckDB SQL batch equivalents of the streaming jobs' final output tables."""

from barloom.queries.common_sql import (
    BARS,
    DATE_FROM_PREFIX,
    USABLE_VALUES,
    indicators_sql,
    close_jumps_sql,
    asof_lookup_sql,
)
from barloom.queries.loads_sql import (
    FILE_BARS,
    INGEST_FUNDAMENTALS,
    INGEST_MACRO,
    INGEST_PRICES,
    MERGE_STAGED_PRICES,
)

STREAM_PRICE_FILES = FILE_BARS
STREAM_INGEST_PRICES = INGEST_PRICES
STREAM_MERGE_PRICES = MERGE_STAGED_PRICES
STREAM_MERGE_MACRO = INGEST_MACRO
STREAM_MERGE_FUNDAMENTALS = INGEST_FUNDAMENTALS

DELIVERED_BARS = f"""
    SELECT upper(trim(ticker, ' ')) AS ticker, {DATE_FROM_PREFIX} AS date,
           first(close ORDER BY ingested_at DESC, close DESC) AS close
    FROM stock_prices_stage WHERE {USABLE_VALUES} AND {DATE_FROM_PREFIX} IS NOT NULL GROUP BY 1, 2"""

STREAM_LATEST_FEATURES = f"""
    SELECT ticker, date, close, return_1d, ma_5, ma_20, volatility_20d, rsi_14
    FROM ({indicators_sql(DELIVERED_BARS)}) QUALIFY date = max(date) OVER (PARTITION BY ticker)"""

STREAM_FEATURE_LOOKUP = f"""
    WITH features AS MATERIALIZED ({indicators_sql(BARS)})
    SELECT request.*, date AS feature_date, return_1d, ma_5
    FROM entity_rows AS request LEFT JOIN {asof_lookup_sql("features", 1)} ON true"""

STREAM_LOAD_QUALITY = f"""
    SELECT ingested_at::DATE AS load_date, count(*) AS n_rows, count(*) FILTER (fault IS NULL) AS n_valid,
           count(*) FILTER (fault = 'key') AS n_bad_key, count(*) FILTER (fault = 'close') AS n_bad_close,
           count(*) FILTER (fault = 'volume') AS n_bad_volume
    FROM (SELECT ingested_at, CASE WHEN ticker IS NULL OR {DATE_FROM_PREFIX} IS NULL THEN 'key'
                                   WHEN (isfinite(close) AND close > 0) IS NOT TRUE THEN 'close'
                                   WHEN (volume >= 0) IS NOT TRUE THEN 'volume' END AS fault
          FROM stock_prices_stage)
    GROUP BY 1"""

STREAM_JUMP_ALERTS = close_jumps_sql(DELIVERED_BARS)
