"""DuckDB SQL for the contents of the raw tables after each load."""

from barloom.queries.common_sql import (
    FINITE_PRICES,
    BAR_TIEBREAK_ORDER,
    DATE_FROM_PREFIX,
    parse_date_sql,
    parse_number_sql,
)

_MEASURES = ("open", "high", "low", "close", "volume")


def _upsert_sql(
    table: str, source_sql: str, keys: tuple[str, ...], update_cols: tuple[str, ...]
) -> str:
    select_exprs = (
        f"CASE WHEN new.{keys[0]} IS NULL THEN old.{name} ELSE new.{name} END AS {name}"
        for name in update_cols
    )
    return f"""
    SELECT {", ".join(keys)}, {", ".join(select_exprs)}
    FROM main.{table} AS old FULL JOIN ({source_sql}) AS new USING ({", ".join(keys)})"""


def _csv_field_sql(name: str) -> str:
    return parse_number_sql(f"string_split(line, ',')[list_position(header, '{name}')]")


def _json_objects_sql(table: str) -> str:
    return f"""
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc
    FROM {table}"""


_FILES = """
    SELECT *, string_split(replace(body, chr(13) || chr(10), chr(10)), chr(10)) AS lines,
           string_split(lower(lines[1]), ',') AS header,
           list_has_all(header, ['open', 'high', 'low', 'close', 'volume']) AS has_header
    FROM price_files"""

FILE_BARS = f"""
    SELECT file_id, line_no::INT AS line_no, ticker, {parse_date_sql("left(line, 10)")} AS date,
           {_csv_field_sql("open")} AS open, {_csv_field_sql("high")} AS high, {_csv_field_sql("low")} AS low,
           {_csv_field_sql("close")} AS close, try_cast(trunc({_csv_field_sql("volume")}) AS BIGINT) AS volume, fetched_at
    FROM (SELECT * EXCLUDE (body, lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
          FROM ({_FILES}) WHERE has_header)
    WHERE line_no > 1 AND date >= fetched_at::DATE - INTERVAL 5 YEAR"""

_LATEST_FILE_BARS = f"""
    SELECT * REPLACE (date::VARCHAR AS date) FROM ({FILE_BARS})
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, file_id DESC, line_no DESC) = 1"""

INGEST_PRICES = _upsert_sql(
    "stock_prices", _LATEST_FILE_BARS, ("ticker", "date"), _MEASURES
)

LATEST_STAGED_BARS = f"""
    SELECT * FROM (
        SELECT ticker, left(date, 10) AS date, {FINITE_PRICES}, volume, ingested_at
        FROM stock_prices_stage WHERE ticker IS NOT NULL AND {DATE_FROM_PREFIX} IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY ingested_at DESC, {BAR_TIEBREAK_ORDER}) = 1"""

MERGE_STAGED_PRICES = _upsert_sql(
    "stock_prices", LATEST_STAGED_BARS, ("ticker", "date"), _MEASURES
)

DATED_OBSERVATIONS = f"""
    SELECT payload_id, series_id, fetched_at, position,
           {parse_date_sql("(item ->> 'date')")} AS date, {parse_number_sql("(item ->> 'value')")} AS value
    FROM (SELECT payload_id, series_id, fetched_at, unnest(items) AS item, generate_subscripts(items, 1) AS position
          FROM (SELECT *, json_extract(doc, '$.observations[*]') AS items FROM ({_json_objects_sql("macro_payloads")})))
    WHERE date IS NOT NULL"""

_LATEST_MACRO_OBSERVATIONS = f"""
    SELECT series_id, date, min(fetched_at) AS ingested_at,
           first(value ORDER BY fetched_at DESC, payload_id DESC, position DESC) AS value
    FROM (SELECT * FROM ({DATED_OBSERVATIONS})
          QUALIFY row_number() OVER (PARTITION BY payload_id ORDER BY date DESC, position DESC) <= 10)
    WHERE value IS NOT NULL GROUP BY series_id, date"""

INGEST_MACRO = f"""
    SELECT series_id,
           CASE WHEN old.ingested_at IS NOT NULL THEN old.indicator
                WHEN series_id = 'VIXCLS' THEN 'vix'
                WHEN series_id = 'DGS10' THEN 'treasury_10y'
                WHEN series_id = 'FEDFUNDS' THEN 'fed_rate'
                ELSE lower(series_id) END AS indicator,
           date, coalesce(new.value, old.value) AS value, coalesce(old.ingested_at, new.ingested_at) AS ingested_at
    FROM main.economic_indicators AS old FULL JOIN ({_LATEST_MACRO_OBSERVATIONS}) AS new USING (series_id, date)"""

COMPANY_RESPONSES = f"""
    SELECT *, doc ->> 'Symbol' AS symbol, list_has_any(json_keys(doc), ['Note', 'Information']) AS throttled
    FROM ({_json_objects_sql("company_payloads")})"""

_LATEST_COMPANY_RESPONSES = f"""
    SELECT symbol AS ticker, doc ->> 'Sector' AS sector, doc ->> 'Industry' AS industry,
           doc ->> 'MarketCapitalization' AS market_cap, doc ->> 'PERatio' AS pe_ratio,
           left(coalesce(doc ->> 'Description', ''), 500) AS description
    FROM ({COMPANY_RESPONSES}) WHERE symbol IS NOT NULL AND NOT throttled
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, payload_id DESC) = 1"""

INGEST_FUNDAMENTALS = _upsert_sql(
    "company_info",
    _LATEST_COMPANY_RESPONSES,
    ("ticker",),
    ("sector", "industry", "market_cap", "pe_ratio", "description"),
)

LANDING_REJECTS = f"""
    SELECT * FROM (
        SELECT 'price_files' AS source, file_id AS landing_id, ticker AS requested,
               CASE WHEN coalesce(body, '') = '' THEN 'empty'
                    WHEN NOT has_header THEN 'bad_header'
                    WHEN list_count([{parse_date_sql("left(line, 10)")} FOR line IN lines[2:]]) = 0 THEN 'no_data'
               END AS reason
        FROM ({_FILES})
        UNION ALL
        SELECT 'macro_payloads', payload_id, series_id,
               CASE WHEN coalesce(body, '') = '' THEN 'empty'
                    WHEN doc IS NULL THEN 'malformed'
                    WHEN coalesce(json_array_length(doc, '$.observations'), 0) = 0 THEN 'no_data' END
        FROM ({_json_objects_sql("macro_payloads")})
        UNION ALL
        SELECT 'company_payloads', payload_id, ticker,
               CASE WHEN coalesce(body, '') = '' THEN 'empty'
                    WHEN doc IS NULL THEN 'malformed'
                    WHEN throttled THEN 'throttled'
                    WHEN symbol IS NULL THEN 'no_data' END
        FROM ({COMPANY_RESPONSES})
    ) WHERE reason IS NOT NULL"""
