"""DuckDB SQL for the queries that deduplicate, pivot, union and generate tables."""

from barloom.queries.common_sql import BAR_TIEBREAK_ORDER

DEDUPLICATE_LATEST = f"""
    SELECT DISTINCT ON (ticker, date) * FROM stock_prices_stage ORDER BY ingested_at DESC, {BAR_TIEBREAK_ORDER}"""

PIVOT_COUNTS = """
    SELECT c_mktsegment, count(*) FILTER (r_name = 'AFRICA') AS africa,
           count(*) FILTER (r_name = 'AMERICA') AS america, count(*) FILTER (r_name = 'ASIA') AS asia,
           count(*) FILTER (r_name = 'EUROPE') AS europe, count(*) FILTER (r_name = 'MIDDLE EAST') AS middle_east
    FROM customer LEFT JOIN nation ON c_nationkey = n_nationkey LEFT JOIN region ON n_regionkey = r_regionkey
    GROUP BY c_mktsegment"""

PIVOT_BY_PATTERN = """
    SELECT upper(sector) AS sector,
           count(DISTINCT ticker) FILTER (contains(lower(industry), 'services')) AS n_services_tickers,
           count(DISTINCT ticker) FILTER (lower(industry) = 'children''s toys') AS n_childrens_toys_tickers,
           count(DISTINCT ticker) FILTER (starts_with(lower(industry), '3d')) AS n_3d_tickers
    FROM company_info GROUP BY 1"""

UNPIVOT_BARS = " UNION ALL ".join(
    f"SELECT ticker, date, '{name}' AS field_name, {name}::DOUBLE AS value FROM stock_prices"
    for name in ("high", "low", "close", "volume")
)

UNPIVOT_TO_TEXT = " UNION ALL ".join(
    f"SELECT site_id, '{name}' AS prop, {name}::VARCHAR AS val FROM company_sites"
    for name in ("ticker", "url", "is_head_office", "is_active", "staff")
)

STACKED_OBSERVATIONS = """
    SELECT * FROM (
        SELECT 'stock_prices' AS source_relation, ticker, date, close, volume::DOUBLE AS volume FROM stock_prices
        UNION ALL BY NAME
        SELECT 'stock_prices_stage' AS source_relation, ticker, date, close, volume::DOUBLE AS volume, ingested_at
        FROM stock_prices_stage
        UNION ALL BY NAME
        SELECT 'economic_indicators' AS source_relation, * REPLACE (date::VARCHAR AS date) FROM economic_indicators
    ) WHERE date IS NOT NULL"""

STAR_SELECT = """
    SELECT site_id, ticker, is_head_office, is_active, staff,
           sector AS company_sector_raw, industry AS company_industry_raw,
           market_cap AS company_market_cap_raw, pe_ratio AS company_pe_ratio_raw
    FROM company_sites LEFT JOIN company_info USING (ticker)"""

NULLCHECK_TABLE = "SELECT * REPLACE (nullif(ticker, '') AS ticker, nullif(url, '') AS url) FROM company_sites"

GENERATE_SERIES = (
    "SELECT row_number() OVER () AS generated_number FROM stock_prices_stage"
)

DATE_SPINE = """
    WITH hours AS (
        SELECT unnest(range(min(event_timestamp)::DATE, max(event_timestamp)::DATE + 1, INTERVAL 1 HOUR))
               AS date_hour
        FROM entity_rows)
    SELECT date_hour, count(event_timestamp) AS n_requests
    FROM hours LEFT JOIN entity_rows ON date_hour = date_trunc('hour', event_timestamp) GROUP BY date_hour"""

TOP_COLUMN_VALUES = """
    SELECT (row_number() OVER (ORDER BY count(*) DESC, ticker NULLS LAST))::INT AS position,
           ticker, count(*) AS n_rows
    FROM entity_rows WHERE event_timestamp IS NOT NULL GROUP BY ticker QUALIFY position <= 20"""

COLUMN_VALUE_SETS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, coalesce(list_sort(list_distinct(list({name}))), []) AS value_set,
           count(DISTINCT {name}) AS n_values, count({name}) < count(*) AS has_null FROM company_info"""
    for name in ("sector", "industry")
)

STAFF_BY_SITE_KIND = """
    SELECT ticker, is_head_office, is_active, count(*) AS n_sites, sum(staff)::BIGINT AS staff
    FROM company_sites GROUP BY 1, 2, 3"""
