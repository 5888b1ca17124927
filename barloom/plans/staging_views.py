"""Spark SQL equivalents of the staging plans, needed because catalogs store views as SQL text."""

from __future__ import annotations

from barloom.functions.dates import ISO_DATE_PATTERN
from barloom.functions.numbers import DECIMAL_PATTERN
from barloom.functions.text import WORD_OR_SEPARATOR_PATTERN


def build_view_definitions(
    stock_prices: str, company_info: str, economic_indicators: str
) -> dict[str, str]:
    """Return the query for each staging view, given the SQL identifiers of the three raw tables."""
    return {
        "stg_prices": f"""
            SELECT upper(trim(ticker)) AS ticker, try_cast(date AS DATE) AS date, {_finite_or_null("open")} AS open,
                   {_finite_or_null("high")} AS high, {_finite_or_null("low")} AS low, double(close) AS close, bigint(volume) AS volume
            FROM {stock_prices}
            WHERE ticker IS NOT NULL AND close > 0 AND close < double('inf') AND volume >= 0
              AND date RLIKE r'{ISO_DATE_PATTERN}' AND try_cast(date AS DATE) IS NOT NULL""",
        "stg_companies": f"""
            SELECT upper(trim(ticker)) AS ticker, {_title_case("sector")} AS sector,
                   {_title_case("industry")} AS industry, {_parse_long("market_cap")} AS market_cap,
                   {_parse_double("pe_ratio")} AS pe_ratio, description
            FROM {company_info} WHERE ticker IS NOT NULL""",
        "stg_macro": f"""
            SELECT upper(series_id) AS series_id, lower(indicator) AS indicator, date(date) AS date,
                   double(value) AS value
            FROM {economic_indicators} WHERE date IS NOT NULL AND abs(value) < double('inf')""",
    }


def _finite_or_null(expr: str) -> str:
    return f"if(abs(double({expr})) < double('inf'), double({expr}), NULL)"


def _parse_double(expr: str) -> str:
    return f"if({expr} RLIKE r'{DECIMAL_PATTERN}', {_finite_or_null(f'try_cast({expr} AS DOUBLE)')}, NULL)"


def _parse_long(expr: str) -> str:
    magnitude = f"abs({_parse_double(expr)})"
    as_bigint = f"try_cast(try_cast({expr} AS DECIMAL(38, 0)) AS BIGINT)"
    return f"CASE WHEN {magnitude} < 0.1 THEN 0 WHEN {magnitude} < 1e19 THEN {as_bigint} END"


def _title_case(expr: str) -> str:
    capitalized = "upper(substr(piece, 1, 1)) || lower(substr(piece, 2))"
    return f"array_join(transform(regexp_extract_all({expr}, r'{WORD_OR_SEPARATOR_PATTERN}', 0), piece -> {capitalized}), '')"
