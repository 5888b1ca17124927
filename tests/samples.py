"""Sample market data for tests. All tickers, companies, URLs and provider responses are synthetic."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from itertools import count, islice
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.sources.schemas import TABLE_SCHEMAS, get_schema_ddl

NAN, INF = math.nan, math.inf


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> tuple[pa.Table, StructType]:
    """Return the rows as an Arrow table with its Spark schema. ``schema`` is DDL or a declared table's name."""
    spark_schema = StructType.fromDDL(
        get_schema_ddl(schema) if schema in TABLE_SCHEMAS else schema
    )
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema


def write_parquet(path: Path, schema: str, rows: Iterable[tuple]) -> str:
    """Write tuples as one Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows)[0], path)
    return str(path)


def day(text: str) -> date:
    return date.fromisoformat(text)


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def generate_weekdays(start_date: str, n: int) -> list[date]:
    dates = (day(start_date) + timedelta(offset) for offset in count())
    return list(islice((dt for dt in dates if dt.weekday() < 5), n))


def make_bar(
    ticker: str | None,
    bar_date: date | str | None,
    close: float | None,
    volume: int | None = 100,
) -> tuple:
    """Build a raw price row with all OHLC prices set to ``close``."""
    return ticker, bar_date and str(bar_date), close, close, close, close, volume


def generate_random_walk(
    ticker: str, dates: Sequence[date], momentum: float = 0.0
) -> list[tuple]:
    """Generate raw price rows from a random walk seeded by the ticker."""
    rng = random.Random(ticker)
    close = 100.0
    log_return = 0.0
    rows = []
    for bar_date in dates:
        log_return = momentum * log_return + rng.gauss(0, 0.02)
        close *= math.exp(log_return)
        rows.append(make_bar(ticker, bar_date, round(close, 4), rng.randrange(1000)))
    return rows


def make_company(ticker: str | None, sector: str | None) -> tuple:
    return ticker, sector, "THINGS", "1000", "10", "Makes things."


def make_macro_observation(
    obs_date: date | str,
    value: float | None,
    series_id: str = "VIXCLS",
    name: str = "vix",
) -> tuple:
    return series_id, name, day(str(obs_date)), value, parse_timestamp("2024-01-01")


def make_macro_body(*observations: tuple[str | None, str | None]) -> str:
    return json.dumps(
        {
            "observations": [
                {"date": obs_date, "value": value} for obs_date, value in observations
            ]
        }
    )


def make_company_body(
    symbol: str | None, sector: str | None = "TECH", **extra_fields: str | None
) -> str:
    return json.dumps({"Symbol": symbol, "Sector": sector, **extra_fields})


def make_price_body(
    *lines: str, header: str = "Date,Open,High,Low,Close,Volume", line_end: str = "\n"
) -> str:
    return line_end.join([header, *lines])
