"""Read and write seeds: tables stored as CSV files with a header row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.columns import named
from barloom.functions.numbers import parse_double
from barloom.sources.warehouse import Warehouse

# Use RFC 4180 quoting and preserve surrounding whitespace. By default Spark escapes with a backslash and trims on write.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_seed(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files to a new directory, in the dialect that :func:`read_seed` expects."""
    df.write.options(**CSV_OPTIONS, quoteAll=True, lineSep="\n").csv(path)


def read_seed(
    spark: SparkSession, path: str, column_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read CSV files, casting the columns in ``column_types`` and leaving the rest as strings.

    Empty fields and fields that cannot be cast become null. Quoted fields may span lines, so each file
    is read by a single task: split a large seed into many files. All files must have the same header.
    """
    raw_df = spark.read.options(**CSV_OPTIONS, multiLine=True, enforceSchema=False).csv(
        path
    )
    declared_types = {
        name.lower(): data_type.lower()
        for name, data_type in (column_types or {}).items()
    }
    if unknown_columns := declared_types.keys() - {
        name.lower() for name in raw_df.columns
    }:
        raise ValueError(f"the seed at {path} has no columns {sorted(unknown_columns)}")

    def cast_column(name: str) -> Column:
        text = F.nullif(named(name), F.lit(""))
        data_type = declared_types.get(name.lower(), "string")
        return parse_double(text) if data_type == "double" else text.try_cast(data_type)

    return raw_df.select(*(cast_column(name).alias(name) for name in raw_df.columns))


def load_seed(
    warehouse: Warehouse,
    name: str,
    path: str,
    column_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite the table ``seeds.<name>`` with the CSV files at ``path`` and return its rows."""
    return warehouse.store(
        f"seeds.{name}", read_seed(warehouse.spark, path, column_types)
    )
