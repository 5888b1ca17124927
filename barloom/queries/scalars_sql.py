"""DuckDB SQL for the scalar function queries."""

from barloom.queries.common_sql import FINITE_PRICES, parse_date_sql, finite_or_null_sql

INTERVALS_BETWEEN = """
    SELECT ticker, valid_from, valid_to, date_diff('day', valid_from, valid_to) AS n_days,
           date_diff('month', valid_from, valid_to) AS n_months, date_diff('year', valid_from, valid_to) AS n_years,
           date_trunc('month', valid_from)::DATE AS start_month, (valid_from + INTERVAL 3 MONTH)::DATE AS review_date
    FROM listing_periods"""


def _surrogate_key_sql(null_placeholder: str) -> str:
    parts = (
        f"coalesce({name}::VARCHAR, '{null_placeholder}')"
        for name in ("ticker", "date", "volume")
    )
    return f"md5(concat_ws('-', {', '.join(parts)}))"


SURROGATE_KEYS = f"""
    SELECT ticker, date, volume, {_surrogate_key_sql("_surrogate_key_null_")} AS surrogate_key, {_surrogate_key_sql("")} AS legacy_key
    FROM stock_prices"""

SAFE_ARITHMETIC = f"""
    SELECT ticker, date, ifnull(open, 0) + ifnull(high, 0) + ifnull(low, 0) + ifnull(close, 0) AS price_sum,
           ifnull(high, 0) - ifnull(low, 0) AS day_range, (close - low) / nullif(high - low, 0) AS range_position,
           close / nullif(volume, 0) AS close_per_share
    FROM (SELECT ticker, date, {FINITE_PRICES}, volume FROM stock_prices)"""

WIDTH_BUCKET_HISTOGRAM = f"""
    SELECT year(day)::INT AS year,
           CASE WHEN close < 10 THEN 0 WHEN close >= 510 THEN 21 ELSE floor((close - 10) / 25) + 1 END::INT AS bucket,
           count(*) AS n_rows, min(close) AS min_close, max(close) AS max_close
    FROM (SELECT {parse_date_sql("date")} AS day, {finite_or_null_sql("close")} AS close FROM stock_prices)
    WHERE day IS NOT NULL GROUP BY 1, 2"""

# The angle between unit vectors a and b is 2 * atan2(|a - b|, |a + b|).
HAVERSINE_DISTANCES = """
    WITH placed AS (
        SELECT *, cos(radians(lat)) * cos(radians(lon)) AS x, cos(radians(lat)) * sin(radians(lon)) AS y,
               sin(radians(lat)) AS z, min(site_id) FILTER (is_head_office) OVER (PARTITION BY ticker) AS head_id
        FROM company_sites
        WHERE ticker IS NOT NULL AND isfinite(lat + lon) AND abs(lat) <= 90 AND abs(lon) <= 180)
    SELECT a.site_id, b.site_id AS head_site_id,
           3961 * 2 * atan2(sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2 + (a.z - b.z) ^ 2),
                            sqrt((a.x + b.x) ^ 2 + (a.y + b.y) ^ 2 + (a.z + b.z) ^ 2)) AS distance_mi,
           distance_mi * 1.60934 AS distance_km
    FROM placed AS a JOIN placed AS b ON a.head_id = b.site_id"""

URL_PARTS = """
    SELECT site_id, split_part(split_part(no_scheme, '/', 1), '?', 1) AS url_host,
           CASE WHEN contains(no_web, '/') THEN split_part(no_web[instr(no_web, '/') + 1:], '?', 1)
                WHEN contains(no_web, '?') THEN '' ELSE no_web END AS url_path,
           nullif(split_part(split_part(url, 'utm_source=', 2), '&', 1), '') AS utm_source,
           nullif(split_part(split_part(url, 'utm_medium=', 2), '&', 1), '') AS utm_medium
    FROM (SELECT *, replace(replace(url, 'http://', ''), 'https://', '') AS no_web,
                 replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', '') AS no_scheme
          FROM company_sites)"""

SLUGIFY_LABELS = """
    SELECT industry, CASE WHEN kept[1] BETWEEN '0' AND '9' THEN '_' || kept ELSE kept END AS slug, n_rows
    FROM (SELECT industry, count(*) AS n_rows,
                 regexp_replace(regexp_replace(lower(industry), '[ -]+', '_', 'g'), '[^a-z0-9_]', '', 'g') AS kept
          FROM company_info WHERE industry IS NOT NULL GROUP BY industry)"""
