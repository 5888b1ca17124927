"""Table-level data quality checks. Each returns the failing rows or groups, so an empty result is a pass.

The two row count comparisons instead return every group, with a column holding its failure count.
Nulls in ``group_by`` columns form their own group.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from barloom.functions.columns import ColumnLike, named
from barloom.functions.dates import add_periods, as_timestamp_ntz
from barloom.operators.generate import literal_table
from barloom.operators.long_series import over_groups
from barloom.operators.skew import lookup_join
from barloom.operators.union import compare_row_counts, symmetric_difference
from barloom.quality.rules import find_violations

# Required comparison between a range's upper bound and the next range's lower bound, per gaps setting.
GAP_RULES = {
    "allowed": operator.le,
    "not_allowed": operator.eq,
    "required": operator.lt,
}


def _as_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def _to_columns(names: str | Sequence[str]) -> list[Column]:
    return [named(name) for name in _as_list(names)]


def unique_combination(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate combinations of ``columns`` with their count, ``n_rows``. Nulls compare equal."""
    return (
        rows.groupBy(*_to_columns(columns))
        .agg(F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )


def unique(rows: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values with their count, ``n_rows``."""
    return unique_combination(rows.filter(named(column).isNotNull()), [column])


def accepted_values(rows: DataFrame, column: str, values: Sequence[Any]) -> DataFrame:
    """Return non-null values that are not in ``values`` with their count, ``n_records``."""
    allowed = [value for value in values if value is not None]
    invalid_df = rows.filter(named(column).isNotNull() & ~named(column).isin(allowed))
    return invalid_df.groupBy(named(column)).agg(F.count("*").alias("n_records"))


def not_accepted_values(
    rows: DataFrame, column: str | Sequence[str], values: Sequence[Any]
) -> DataFrame:
    """Return the forbidden values found, as distinct (``column_name``, ``value_field``) pairs."""
    matches = [
        F.when(named(name).isin(list(values)), named(name).cast("string"))
        for name in _as_list(column)
    ]
    unpivoted_df = (
        rows.select(*matches)
        .toDF(*_as_list(column))
        .unpivot([], None, "column_name", "value_field")
    )
    return unpivoted_df.dropna().distinct()


def not_null_proportion(
    rows: DataFrame,
    column: str,
    at_least: float,
    at_most: float = 1,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return groups whose non-null proportion is outside the inclusive range [``at_least``, ``at_most``]."""
    proportion = F.try_divide(F.count(named(column)), F.count("*"))
    return (
        rows.groupBy(*_to_columns(group_by))
        .agg(F.count("*").alias("n_rows"), proportion.alias("not_null_proportion"))
        .filter(~F.col("not_null_proportion").between(at_least, at_most))
    )


def at_least_one(
    rows: DataFrame, column: str | Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return each group and ``column_name`` with no non-null values. Without ``group_by``, an empty table fails."""
    non_null_counts = F.struct(
        *(F.count(named(name)).alias(name) for name in _as_list(column))
    )
    counts_df = rows.groupBy(*_to_columns(group_by)).agg(
        F.count("*").alias("n_rows"), non_null_counts.alias("_filled")
    )
    all_null_rules = {name: F.col("_filled")[name] == 0 for name in _as_list(column)}
    return find_violations(counts_df, all_null_rules, "column_name").select(
        *_to_columns(group_by), "column_name", "n_rows"
    )


def not_constant(
    rows: DataFrame, column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return groups with exactly one distinct non-null value, along with that value and ``n_rows``.

    Comparing min and max gives the same result as a distinct count without the extra shuffle.
    """
    value = named(column)
    return (
        rows.groupBy(*_to_columns(group_by))
        .agg(
            F.min(value).alias(column),
            F.max(value).alias("_greatest"),
            F.count("*").alias("n_rows"),
        )
        .filter(value == F.col("_greatest"))
        .drop("_greatest")
    )


def relationships(
    rows: DataFrame,
    column: str,
    other: DataFrame,
    field: str,
    from_condition: ColumnLike = "true",
    to_condition: ColumnLike = "true",
) -> DataFrame:
    """Filter both tables, then return rows whose non-null foreign key ``column`` has no ``field`` match in ``other``."""
    parent_keys_df = (
        other.filter(to_condition).select(named(field).alias(column)).distinct()
    )
    child_df = rows.filter(from_condition).filter(named(column).isNotNull())
    return lookup_join(child_df, parent_keys_df, [column], "left_anti")


def cardinality_equality(
    rows: DataFrame,
    column: str,
    other: DataFrame,
    field: str,
    sides: Sequence[str] = ("a", "b"),
) -> DataFrame:
    """Return values whose row counts differ between the tables, with one row per ``side`` containing the value."""
    counts_df = compare_row_counts(
        rows.select(named(column)), other.select(named(field))
    )
    side_counts = [F.col("count_a").alias(sides[0]), F.col("count_b").alias(sides[1])]
    return (
        counts_df.filter(F.col("count_a") != F.col("count_b"))
        .unpivot([named(column)], side_counts, "side", "num_rows")
        .filter(F.col("num_rows") > 0)
        .select("side", named(column), "num_rows")
    )


def equality(
    rows: DataFrame,
    other: DataFrame,
    columns: Sequence[str] | None = None,
    count_repeats: bool = False,
) -> DataFrame:
    """Return the distinct rows found in only one of the tables, compared on ``columns`` (all by default)."""
    compare_cols = _to_columns(columns or rows.columns)
    return symmetric_difference(
        rows.select(*compare_cols),
        other.select(*compare_cols),
        count_repeats=count_repeats,
    )


def _join_group_counts(
    rows: DataFrame, other: DataFrame, group_by: Sequence[str], strict: bool
) -> DataFrame:
    """Return both tables' row counts per group.

    Without ``strict``, this follows full outer join semantics: a missing group has a null count and
    null keys never match. With ``strict``, a missing group has a count of 0 and matching is null-safe.
    """
    keys = _to_columns(group_by)
    counts_df = compare_row_counts(rows.select(*keys), other.select(*keys))
    if strict or not keys:
        return counts_df
    a, b = (F.nullif(F.col(name), F.lit(0)) for name in ("count_a", "count_b"))

    def make_pair(left: Column | None, right: Column | None) -> Column:
        return F.struct(F.lit(left).alias("count_a"), F.lit(right).alias("count_b"))

    has_null_key = reduce(operator.or_, (key.isNull() for key in keys))
    pairs = F.when(
        has_null_key, F.array(make_pair(a, None), make_pair(None, b))
    ).otherwise(F.array(make_pair(a, b)))
    return counts_df.select(*keys, F.inline(pairs)).dropna(
        how="all", subset=["count_a", "count_b"]
    )


def equal_rowcount(
    rows: DataFrame,
    other: DataFrame,
    group_by: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Return ``count_a``, ``count_b`` and their absolute difference, ``diff_count``, for each group.

    A group missing from one table counts as a difference only with ``strict``.
    """
    difference = F.abs(F.col("count_a") - F.col("count_b"))
    return _join_group_counts(rows, other, group_by, strict).withColumn(
        "diff_count", difference
    )


def fewer_rows_than(
    rows: DataFrame,
    other: DataFrame,
    group_by: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Return both row counts per group and ``row_count_delta``: the excess, 1 for equal counts, or 0 for a pass.

    A group missing from ``other`` fails only with ``strict``.
    """
    excess = F.col("count_a") - F.col("count_b")
    return (
        _join_group_counts(rows, other, group_by, strict)
        .withColumn(
            "row_count_delta",
            F.when(excess >= 0, F.greatest(excess, F.lit(1))).otherwise(0),
        )
        .withColumnsRenamed(
            {"count_a": "count_our_model", "count_b": "count_comparison_model"}
        )
    )


def recency(
    rows: DataFrame,
    column: str,
    part: str,
    interval: int,
    ignore_time: bool = False,
    group_by: Sequence[str] = (),
    now: datetime | None = None,
) -> DataFrame:
    """Return stale groups, whose ``most_recent`` value is older than ``threshold`` (``interval`` periods ago)."""
    comparison_type = "date" if ignore_time else "timestamp_ntz"
    threshold = add_periods(part, -interval, now or F.localtimestamp())
    return (
        rows.groupBy(*_to_columns(group_by))
        .agg(F.max(named(column)).cast(comparison_type).alias("most_recent"))
        .withColumn("threshold", threshold.cast(comparison_type))
        .filter(F.col("most_recent") < F.col("threshold"))
    )


def sequential_values(
    rows: DataFrame,
    column: str,
    interval: float = 1,
    part: str | None = None,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return non-null values that, in ascending order, do not equal ``previous_<column>`` plus ``interval``.

    If ``part`` is set, the values are dates or timestamps and ``interval`` is measured in that unit.
    """
    value = named(column)
    previous_name = f"previous_{column}"
    previous = named(previous_name)
    lagged_df = over_groups(
        rows.filter(value.isNotNull()).select(*_to_columns(group_by), value),
        _to_columns(group_by),
        [value],
        lambda df, window: df.withColumn(previous_name, F.lag(value).over(window)),
        preceding=1,
    )
    if part:
        return lagged_df.filter(
            as_timestamp_ntz(value) != add_periods(part, int(interval), previous)
        )
    return lagged_df.filter(
        previous.isNotNull() & ~value.eqNullSafe(F.try_add(previous, F.lit(interval)))
    )


def with_next_range(
    rows: DataFrame, lower: str, upper: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return each range with the next lower bound in its group, ``next_lower``, and an ``is_last`` flag."""

    def add_lead_columns(ranges_df: DataFrame, window: WindowSpec) -> DataFrame:
        is_last = F.lead(F.lit(False), 1, True).over(window)
        return ranges_df.withColumns(
            {"next_lower": F.lead(named(lower)).over(window), "is_last": is_last}
        )

    keys = _to_columns(group_by)
    bounds = _to_columns([lower, upper])
    order_by = [bound.asc_nulls_last() for bound in bounds]
    return over_groups(
        rows.select(*keys, *bounds), keys, order_by, add_lead_columns, following=1
    )


def violates_range_order(
    lower: str, upper: str, gaps: str = "allowed", zero_length: bool = False
) -> Column:
    """Return the failure predicate for :func:`exclusive_ranges`, to apply to :func:`with_next_range` output."""
    if gaps not in GAP_RULES:
        raise ValueError(f"unknown gaps setting {gaps!r}; use one of {list(GAP_RULES)}")
    has_valid_bounds = (
        named(lower) <= named(upper) if zero_length else named(lower) < named(upper)
    )
    satisfies_gap_rule = F.col("is_last") | GAP_RULES[gaps](
        named(upper), F.col("next_lower")
    )
    return ~(has_valid_bounds & satisfies_gap_rule).eqNullSafe(True)


def exclusive_ranges(
    rows: DataFrame,
    lower: str,
    upper: str,
    group_by: Sequence[str] = (),
    gaps: str = "allowed",
    zero_length: bool = False,
) -> DataFrame:
    """Return ranges that have a null bound, are inverted, overlap the next range or violate the gap rule.

    ``gaps`` is 'allowed', 'not_allowed' or 'required'. ``zero_length`` allows equal lower and upper bounds.
    """
    rule = violates_range_order(lower, upper, gaps, zero_length)
    return with_next_range(rows, lower, upper, group_by).filter(rule).drop("is_last")


def column_set(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each mismatched ``column_name`` and its ``problem`` ('missing' or 'unexpected'), ignoring case and order."""
    expected, actual = (
        {name.lower() for name in names} for names in (columns, rows.columns)
    )
    mismatches = [
        {
            "column_name": name,
            "problem": "missing" if name in expected else "unexpected",
        }
        for name in sorted(expected ^ actual)
    ]
    return literal_table(
        rows.sparkSession, mismatches, "column_name string, problem string"
    )
