"""DuckDB SQL fragments shared by multiple queries."""


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses a strict yyyy-MM-dd string as a date, or null if it is invalid."""
    is_iso_date = (
        rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} >= '0001'"
    )
    return f"CASE WHEN {is_iso_date} THEN try_cast({expr} AS DATE) END"


def finite_or_null_sql(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_number_sql(expr: str) -> str:
    """Return SQL that parses a decimal string as a finite double, or null if it is invalid."""
    is_decimal = rf"regexp_full_match(trim({expr}, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    return f"CASE WHEN {is_decimal} THEN {finite_or_null_sql(f'try_cast({expr} AS DOUBLE)')} END"


def title_case_sql(expr: str) -> str:
    """Return SQL that converts a string to title case, character by character."""
    return rf"""CASE WHEN {expr} IS NOT NULL THEN coalesce(array_to_string([
        CASE WHEN i > 1 AND regexp_full_match({expr}[i - 1], '[\pL\pN]')
             THEN lower({expr}[i]) ELSE upper({expr}[i]) END
        FOR i IN range(1, length({expr}) + 1)], ''), '') END"""


def trailing_window_sql(n_rows: int) -> str:
    """Return an OVER clause for the trailing ``n_rows`` rows of the ``history`` window."""
    return f"OVER (history ROWS {n_rows - 1} PRECEDING)"


FINITE_PRICES = ", ".join(
    f"{finite_or_null_sql(name)} AS {name}" for name in ("open", "high", "low", "close")
)
BAR_TIEBREAK_ORDER = ", ".join(
    f"{name} DESC NULLS LAST" for name in ("close", "volume", "open", "high", "low")
)
USABLE_VALUES = "ticker IS NOT NULL AND isfinite(close) AND close > 0 AND volume >= 0"
DATE_FROM_PREFIX = parse_date_sql("left(date, 10)")
TICKER_WINDOW = "WINDOW history AS (PARTITION BY ticker ORDER BY date)"

CLEAN_PRICES = f"""
    SELECT upper(trim(ticker, ' ')) AS ticker, {parse_date_sql("date")} AS date, {FINITE_PRICES}, volume
    FROM stock_prices WHERE {USABLE_VALUES} AND {parse_date_sql("date")} IS NOT NULL"""

BARS = f"""
    SELECT * FROM ({CLEAN_PRICES})
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY {BAR_TIEBREAK_ORDER}) = 1"""

SECTORS = "SELECT upper(trim(ticker, ' ')) AS ticker, min(upper(sector)) AS sector FROM company_info GROUP BY 1"


def macro_values_sql(indicator: str) -> str:
    """Return SQL that selects an indicator's maximum finite value per date."""
    return f"""
    SELECT date, max(value) AS value FROM economic_indicators
    WHERE lower(indicator) = '{indicator}' AND isfinite(value) AND date IS NOT NULL GROUP BY date"""


def indicators_sql(bars_sql: str) -> str:
    """Return SQL that computes technical indicators from the close, omitting each ticker's first bar."""
    return f"""
    SELECT *, ma_20 + 2 * volatility_20d AS bb_upper, ma_20 - 2 * volatility_20d AS bb_lower,
           CASE WHEN falls = 0 THEN 100 ELSE 100 * rises / (rises + falls) END AS rsi_14,
           close / high_52w AS price_vs_52w_high
    FROM (
        SELECT *, avg(macd) {trailing_window_sql(9)} AS macd_signal,
               sum(CASE WHEN change > 0 THEN change ELSE 0 END) {trailing_window_sql(14)} AS rises,
               sum(CASE WHEN change < 0 THEN -change ELSE 0 END) {trailing_window_sql(14)} AS falls
        FROM (
            SELECT *, close - lag(close) OVER history AS change,
                   ln(close / lag(close) OVER history) AS return_1d,
                   ln(close / lag(close, 5) OVER history) AS return_5d,
                   avg(close) {trailing_window_sql(5)} AS ma_5,
                   avg(close) {trailing_window_sql(20)} AS ma_20,
                   avg(close) {trailing_window_sql(50)} AS ma_50,
                   stddev_samp(close) {trailing_window_sql(20)} AS volatility_20d,
                   avg(close) {trailing_window_sql(12)} - avg(close) {trailing_window_sql(26)} AS macd,
                   max(close) {trailing_window_sql(252)} AS high_52w
            FROM ({bars_sql}) {TICKER_WINDOW}
        ) {TICKER_WINDOW}
    ) WHERE change IS NOT NULL"""


def close_jumps_sql(bars_sql: str) -> str:
    """Return SQL that selects bars whose close exceeds ten times the previous close."""
    return f"""
    SELECT ticker, date, close, lag(close) OVER history AS prev_close, close / prev_close AS ratio
    FROM ({bars_sql}) {TICKER_WINDOW} QUALIFY ratio > 10"""


def asof_lookup_sql(relation: str, ttl_days: int, same_ticker: bool = True) -> str:
    """Return SQL for a lateral lookup of the latest row as of ``request.event_timestamp``, within ``ttl_days``."""
    return f"""LATERAL (
        SELECT * FROM {relation} AS known
        WHERE {"known.ticker = request.ticker" if same_ticker else "true"} AND known.date::TIMESTAMP
              BETWEEN request.event_timestamp - INTERVAL {ttl_days} DAY AND request.event_timestamp
        ORDER BY known.date DESC LIMIT 1)"""
