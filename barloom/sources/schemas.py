"""Declared schemas for the input tables, and readers that apply them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.sources.files import HadoopDirectory

PRICE_COLUMNS = ("open", "high", "low", "close")
MEASURE_COLUMNS = (*PRICE_COLUMNS, "volume")

_BAR_COLUMN_TYPES = {
    "ticker": "string",
    "date": "string",
    **dict.fromkeys(PRICE_COLUMNS, "double"),
    "volume": "bigint",
}
_DOWNLOAD_COLUMN_TYPES = {"fetched_at": "timestamp_ntz", "body": "string"}

TABLE_SCHEMAS = {
    "stock_prices": _BAR_COLUMN_TYPES,
    "company_info": dict.fromkeys(
        ("ticker", "sector", "industry", "market_cap", "pe_ratio", "description"),
        "string",
    ),
    "economic_indicators": {
        "series_id": "string",
        "indicator": "string",
        "date": "date",
        "value": "double",
        "ingested_at": "timestamp_ntz",
    },
    "stock_prices_stage": {**_BAR_COLUMN_TYPES, "ingested_at": "timestamp_ntz"},
    "price_files": {"file_id": "bigint", "ticker": "string", **_DOWNLOAD_COLUMN_TYPES},
    "macro_payloads": {
        "payload_id": "bigint",
        "series_id": "string",
        **_DOWNLOAD_COLUMN_TYPES,
    },
    "company_payloads": {
        "payload_id": "bigint",
        "ticker": "string",
        **_DOWNLOAD_COLUMN_TYPES,
    },
    "entity_rows": {"ticker": "string", "event_timestamp": "timestamp_ntz"},
}

# Raw tables that the load jobs merge into and the models read from.
RAW_TABLES = ("stock_prices", "company_info", "economic_indicators")

# Ingestion metadata stored with each raw row (null for rows not written by a load): the fetch time, the source
# file or payload and the position within it; the raw prices version in which a load last changed the row's
# close or volume; and whether a load inserted the row.
LOADED_AT, LOAD_ID, POSITION = DELIVERY = ("_loaded_at", "_load_id", "_position")
REPRICED_IN_COLUMN = "_repriced_in"
INSERTED_COLUMN = "_inserted"
# Stored with the features so that a sector mean can be recomputed without recomputing the per-ticker windows.
SECTOR_INPUT_COLUMNS = ("_sector", "_return_5d")


class SchemaError(ValueError):
    """Raised when a table is missing columns from its declared schema."""


def get_schema_ddl(table_name: str) -> str:
    """Return the declared schema of an input table as a DDL string."""
    return ", ".join(
        f"{column} {data_type}"
        for column, data_type in TABLE_SCHEMAS[table_name].items()
    )


def require_declared_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Validate that ``df`` has every column declared for ``table_name`` and return it. Extra columns are allowed."""
    actual_columns = {column.lower() for column in df.columns}
    if missing_columns := [
        column for column in TABLE_SCHEMAS[table_name] if column not in actual_columns
    ]:
        raise SchemaError(f"{table_name} lacks the declared columns {missing_columns}")
    return df


def get_input_path(data_dir: str, table_name: str) -> str:
    """Return a table's path in ``data_dir``: a Parquet file or directory named ``<table_name>.parquet``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def has_input(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    """Check whether the table exists in ``data_dir``."""
    return HadoopDirectory(spark, data_dir).has(f"{table_name}.parquet")


def read_with_declared_schema(
    spark: SparkSession, path: str, table_name: str
) -> DataFrame:
    """Read Parquet data with the schema declared for ``table_name``."""
    return spark.read.schema(get_schema_ddl(table_name)).parquet(path)


def read_with_schema_validation(
    spark: SparkSession, path: str, table_name: str
) -> DataFrame:
    """Read untrusted data with :func:`read_with_declared_schema` after validating its columns.

    A missing column raises an error instead of being read as null.
    """
    require_declared_columns(spark.read.parquet(path), table_name)
    return read_with_declared_schema(spark, path, table_name)


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return read_with_declared_schema(
        spark, get_input_path(data_dir, table_name), table_name
    )


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read any table from ``data_dir``, inferring the schema from its files."""
    return spark.read.parquet(get_input_path(data_dir, table_name))
