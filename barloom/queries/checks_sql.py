"""DuckDB SQL reference queries for the data quality checks."""

from barloom.queries.common_sql import (
    BARS,
    CLEAN_PRICES,
    FINITE_PRICES,
    USABLE_VALUES,
    close_jumps_sql,
)
from barloom.queries.loads_sql import COMPANY_RESPONSES

CHECK_CLOSE_JUMPS = close_jumps_sql(BARS)

CHECK_NOT_NULL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, ticker, date, close FROM stock_prices WHERE {name} IS NULL"
    for name in ("ticker", "date", "close")
)

CHECK_UNIQUE = """
    SELECT upper(trim(ticker, ' ')) AS ticker, count(*) AS n_rows
    FROM company_info WHERE ticker IS NOT NULL GROUP BY 1 HAVING n_rows > 1"""

CHECK_ACCEPTED_VALUES = """
    SELECT venue, count(*) AS n_records FROM listing_periods
    WHERE venue NOT IN ('NORTHBOARD', 'HARBOUR', 'MERIDIAN', 'OPENFLOOR', 'GREY') GROUP BY venue"""

CHECK_NOT_ACCEPTED_VALUES = " UNION ".join(
    f"SELECT '{name}' AS column_name, {name} AS value_field FROM company_info WHERE {name} IN ('None', '-', 'N/A')"
    for name in ("sector", "industry", "market_cap", "pe_ratio")
)

CHECK_ACCEPTED_RANGE = f"""
    WITH stage AS (SELECT ticker, date, ingested_at, {FINITE_PRICES}, volume FROM stock_prices_stage)
    SELECT 'close_positive' AS rule, ticker, date, ingested_at, close AS value FROM stage WHERE close <= 0
    UNION ALL
    SELECT 'open_within_day', ticker, date, ingested_at, open FROM stage WHERE open NOT BETWEEN low AND high
    UNION ALL
    SELECT 'volume_range', ticker, date, ingested_at, volume FROM stage WHERE volume NOT BETWEEN 0 AND 2000000000"""

CHECK_NOT_EMPTY_STRING = " UNION ALL ".join(
    f"""
    SELECT ticker, '{name}' AS column_name, {name} = '' AS fails_untrimmed
    FROM company_info WHERE trim({name}, ' ') = ''"""
    for name in ("sector", "industry", "description")
)

CHECK_NOT_NULL_PROPORTION = """
    SELECT ticker, count(*) AS n_rows, count(open) / count(*) AS not_null_proportion
    FROM stock_prices_stage GROUP BY ticker HAVING count(open) * 100 < count(*) * 99"""

CHECK_AT_LEAST_ONE = " UNION ALL ".join(
    f"""
    SELECT ticker, '{name}' AS column_name, count(*) AS n_rows
    FROM stock_prices GROUP BY ticker HAVING count({name}) = 0"""
    for name in ("open", "high", "low", "close", "volume")
)

CHECK_NOT_CONSTANT = """
    SELECT ticker, any_value(close) AS close, count(*) AS n_rows
    FROM stock_prices GROUP BY ticker HAVING count(DISTINCT stock_prices.close) = 1"""

CHECK_UNIQUE_COMBINATION = """
    SELECT ticker, date, count(*) AS n_rows FROM stock_prices GROUP BY ticker, date HAVING n_rows > 1"""

CHECK_EXPRESSION_IS_TRUE = f"""
    SELECT ticker, date, low, close, high
    FROM (SELECT ticker, date, {FINITE_PRICES} FROM stock_prices WHERE volume > 0)
    WHERE low > close OR close > high"""

CHECK_EXCLUSIVE_RANGES = """
    WITH ordered AS (
        SELECT ticker, valid_from, valid_to, lead(valid_from) OVER listing AS next_from,
               row_number() OVER listing = count(*) OVER (PARTITION BY ticker) AS is_last
        FROM listing_periods
        WINDOW listing AS (PARTITION BY ticker ORDER BY valid_from NULLS LAST, valid_to NULLS LAST))
    SELECT 'allowed' AS gaps, * EXCLUDE (is_last) FROM ordered
    WHERE (valid_from < valid_to AND (is_last OR valid_to <= next_from)) IS NOT TRUE
    UNION ALL SELECT 'not_allowed', * EXCLUDE (is_last) FROM ordered
    WHERE (valid_from < valid_to AND (is_last OR valid_to = next_from)) IS NOT TRUE
    UNION ALL SELECT 'required', * EXCLUDE (is_last) FROM ordered
    WHERE (valid_from <= valid_to AND (is_last OR valid_to < next_from)) IS NOT TRUE"""

CHECK_SEQUENTIAL_VALUES = """
    SELECT ticker, period_no, lag(period_no) OVER (PARTITION BY ticker ORDER BY period_no) AS previous_period_no
    FROM listing_periods WHERE period_no IS NOT NULL QUALIFY period_no <> previous_period_no::BIGINT + 1"""

CHECK_SEQUENTIAL_MONTHS = f"""
    SELECT ticker, month, lag(month) OVER (PARTITION BY ticker ORDER BY month) AS previous_month
    FROM (SELECT DISTINCT ticker, date_trunc('month', date)::DATE AS month FROM ({CLEAN_PRICES}))
    QUALIFY date_diff('month', previous_month, month) > 1"""

CHECK_RECENCY = """
    SELECT ticker, max(ingested_at) AS most_recent, TIMESTAMP '2024-12-30 21:00:00' AS threshold,
           most_recent::DATE < DATE '2024-12-30' AS fails_by_date
    FROM stock_prices_stage GROUP BY ticker HAVING most_recent < threshold"""

CHECK_RELATIONSHIPS_WHERE = """
    SELECT * FROM entity_rows WHERE ticker IS NOT NULL AND event_timestamp IS NOT NULL
    AND ticker NOT IN (SELECT ticker FROM company_info WHERE ticker IS NOT NULL AND sector IS NOT NULL)"""

CHECK_CARDINALITY_EQUALITY = f"""
    WITH raw AS (SELECT ticker, count(*) AS num_rows FROM stock_prices GROUP BY ticker),
         clean AS (SELECT ticker, count(*) AS num_rows FROM ({CLEAN_PRICES}) GROUP BY ticker)
    SELECT 'raw' AS side, * FROM (FROM raw EXCEPT FROM clean)
    UNION ALL SELECT 'clean', * FROM (FROM clean EXCEPT FROM raw)"""

CHECK_EQUALITY = """
    WITH a AS (SELECT ticker, date, close, volume FROM stock_prices),
         b AS (SELECT ticker, date, close, volume FROM stock_prices_stage)
    SELECT 'a_minus_b' AS which_diff, * FROM (FROM a EXCEPT FROM b)
    UNION ALL SELECT 'b_minus_a', * FROM (FROM b EXCEPT FROM a)"""

CHECK_EQUAL_ROWCOUNT = f"""
    SELECT date, count_a, count_b, abs(count_a - count_b) AS diff_count
    FROM (SELECT date, count(*) AS count_a FROM stock_prices GROUP BY date)
    FULL JOIN (SELECT date, count(*) AS count_b FROM stock_prices WHERE {USABLE_VALUES} GROUP BY date)
    USING (date)"""

CHECK_FEWER_ROWS_THAN = """
    SELECT ticker, ours AS count_our_model, theirs AS count_comparison_model,
           CASE WHEN ours > theirs THEN ours - theirs WHEN ours = theirs THEN 1 ELSE 0 END AS row_count_delta
    FROM (SELECT ticker, count(*) AS ours FROM stock_prices_stage GROUP BY ticker)
    FULL JOIN (SELECT ticker, count(*) AS theirs FROM stock_prices GROUP BY ticker) USING (ticker)"""

CHECK_COLUMNS_EQUAL = f"""
    SELECT payload_id, ticker AS expected, symbol AS actual FROM ({COMPANY_RESPONSES}) WHERE symbol <> ticker"""

CHECK_COLUMN_SET = """
    WITH declared(table_name, column_name) AS (
        SELECT 'stock_prices', unnest(['ticker', 'date', 'open', 'high', 'low', 'close', 'volume', 'adj_close'])
        UNION ALL SELECT 'company_info', unnest(['ticker', 'sector', 'industry', 'market_cap', 'pe_ratio'])
        UNION ALL SELECT 'economic_indicators', unnest(['series_id', 'indicator', 'date', 'value'])),
    present AS (
        SELECT table_name, lower(column_name) FROM information_schema.columns
        WHERE table_name IN (SELECT table_name FROM declared))
    SELECT *, 'missing' AS problem FROM (FROM declared EXCEPT FROM present)
    UNION ALL SELECT *, 'unexpected' FROM (FROM present EXCEPT FROM declared)"""

CHECK_SUITE_SEVERITY = """
    SELECT check_name, n_failures,
           CASE WHEN n_failures > error_above THEN 'error' WHEN n_failures > warn_above THEN 'warn'
                ELSE 'pass' END AS status
    FROM (
        SELECT 'ticker_not_null', count(*), 0, 0 FROM stock_prices_stage WHERE ticker IS NULL
        UNION ALL SELECT 'close_not_null', count(*), 0, 100 FROM stock_prices_stage WHERE close IS NULL AND volume > 0
        UNION ALL SELECT 'volume_not_negative', count(*), 10, 1000 FROM stock_prices_stage WHERE volume < 0
        UNION ALL SELECT 'company_unique', count(*), 0, NULL
                  FROM (SELECT ticker FROM company_info GROUP BY ticker HAVING count(ticker) > 1)
        UNION ALL SELECT 'site_unique', count(*), 0, 0
                  FROM (SELECT site_id FROM company_sites GROUP BY site_id HAVING count(site_id) > 1)
    ) AS counted(check_name, n_failures, warn_above, error_above)"""
