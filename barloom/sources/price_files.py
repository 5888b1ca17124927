"""Parse downloaded price files: unquoted CSV with case-insensitive headers and columns in any order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.dates import parse_day, parse_leading_day
from barloom.functions.numbers import parse_double, parse_long
from barloom.operators.sizing import ensure_parallelism
from barloom.sources.rejects import has_empty_body, get_rejected_downloads
from barloom.sources.schemas import MEASURE_COLUMNS, PRICE_COLUMNS

LINE_END_PATTERN = r"\r?\n"
DATED_LINE_PATTERN = r"\n(\d{4}-\d\d-\d\d)"
HISTORY_MONTHS = 60


def _parse_header() -> Column:
    first_line = F.regexp_replace(F.substring_index("body", "\n", 1), r"\r\z", "")
    return F.split(F.lower(first_line), ",")


def _header_has_all_measures() -> Column:
    return F.size(F.array_except(F.lit(list(MEASURE_COLUMNS)), _parse_header())) == 0


def parse_price_files(files_df: DataFrame) -> DataFrame:
    """Parse valid files into one row per bar, with its ``file_id``, ``line_no`` and ``fetched_at``.

    A bar is a line after the header that starts with a date at most five years before the download.
    Measures that are missing or not finite numbers become null, so a malformed line cannot fail the load.
    """
    lines_df = (
        ensure_parallelism(files_df, "file_id")
        .filter(_header_has_all_measures())
        .withColumn("header", _parse_header())
        .withColumns(
            {
                name: F.array_position("header", name).cast("int")
                for name in MEASURE_COLUMNS
            }
        )
        .select(
            "file_id",
            "ticker",
            "fetched_at",
            *MEASURE_COLUMNS,
            F.posexplode(F.split("body", LINE_END_PATTERN)),
        )
        .withColumns({"date": parse_leading_day("col"), "fields": F.split("col", ",")})
    )
    cutoff_date = F.add_months(F.col("fetched_at").cast("date"), -HISTORY_MONTHS)
    return lines_df.filter((F.col("pos") > 0) & (F.col("date") >= cutoff_date)).select(
        "file_id",
        (F.col("pos") + 1).alias("line_no"),
        "ticker",
        "date",
        *(
            parse_double(F.try_element_at("fields", name)).alias(name)
            for name in PRICE_COLUMNS
        ),
        parse_long(F.try_element_at("fields", "volume"), truncate=True).alias("volume"),
        "fetched_at",
    )


def get_rejected_price_files(files_df: DataFrame) -> DataFrame:
    """Return the files rejected as 'empty', 'bad_header' or 'no_data'."""
    # The first match is almost always a valid date, so checking it first avoids scanning the rest of the file.
    first_match = F.regexp_extract("body", DATED_LINE_PATTERN, 1)
    all_matches = F.regexp_extract_all("body", F.lit(DATED_LINE_PATTERN), 1)
    has_data = parse_day(first_match).isNotNull() | F.exists(
        all_matches, lambda text: parse_day(text).isNotNull()
    )
    reason = F.when(has_empty_body(), "empty").when(
        ~_header_has_all_measures(), "bad_header"
    )
    validated_df = files_df.withColumn("reason", reason.when(~has_data, "no_data"))
    return get_rejected_downloads(validated_df, "price_files", "file_id", "ticker")
