"""Read raw downloads stored as individual files rather than as rows of a Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from barloom.sources.schemas import TABLE_SCHEMAS, SchemaError


def read_downloads(
    reader: DataFrameReader | DataStreamReader, path: str, table_name: str
) -> DataFrame:
    """Read each file under ``path`` as a row of ``table_name``. Pass ``spark.read`` or ``spark.readStream``.

    The file name without its extension is the requested ticker or series, as in 2024-12-02/ACME.csv.
    The modification time, in UTC, is used as the fetch time. Spark skips zero-byte files.
    """
    if "body" not in TABLE_SCHEMAS[table_name]:
        raise SchemaError(
            f"{table_name} doesn't hold downloads, so it can't be read from plain files"
        )
    mtime_micros = F.unix_micros("_metadata.file_modification_time")
    # Spark percent-encodes the file name but leaves '+' unescaped.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    files = reader.text(str(path), wholetext=True, recursiveFileLookup=True)
    return files.select(
        F.xxhash64("_metadata.file_path", mtime_micros),
        F.regexp_replace(file_name, r"\.[^.]*(\.gz)?$", ""),
        F.timestamp_add(
            "microsecond", mtime_micros, F.lit("1970-01-01").cast("timestamp_ntz")
        ),
        "value",
    ).toDF(*TABLE_SCHEMAS[table_name])
