"""DuckDB SQL for the forecasting models' training examples."""

from barloom.queries.common_sql import BARS, TICKER_WINDOW, indicators_sql

NEXT_BAR_EXAMPLES = f"""
    SELECT ticker, date, return_1d, close / ma_20 AS price_vs_ma_20, price_vs_52w_high,
           lead(date) OVER history AS next_date, ln(lead(close) OVER history / close) AS next_return,
           lead(close) OVER history > close AS next_is_up
    FROM ({indicators_sql(BARS)}) {TICKER_WINDOW} QUALIFY next_date IS NOT NULL"""
