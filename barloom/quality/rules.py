"""Row-level data quality rules. Each returns a predicate that is true for rows that violate the rule.

A row passes if the predicate evaluates to null. Rules are plain column expressions, so any number
of them can be evaluated in a single scan.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.columns import ColumnLike, as_column, as_expression, quote


def is_null(column: ColumnLike) -> Column:
    """Flag null values."""
    return as_column(column).isNull()


def out_of_range(
    column: ColumnLike,
    min_value: ColumnLike | float | None = None,
    max_value: ColumnLike | float | None = None,
    inclusive: bool = True,
) -> Column:
    """Flag out-of-range values. Bounds are numbers, columns or SQL expressions; a null bound is ignored."""
    value = as_column(column)
    lower = as_expression(min_value)
    upper = as_expression(max_value)
    return (
        (value < lower) | (value > upper)
        if inclusive
        else (value <= lower) | (value >= upper)
    )


def is_empty_string(column: ColumnLike, trim: bool = True) -> Column:
    """Flag empty strings, trimming leading and trailing spaces first by default."""
    return (F.trim(column) if trim else as_column(column)) == ""


def is_false(expression: ColumnLike, column: str | None = None) -> Column:
    """Flag rows where ``expression`` is false. With ``column``, it is a SQL suffix such as '> 0'."""
    return ~as_expression(
        expression if column is None else f"{quote(column)} {expression}"
    )


def differs(actual: ColumnLike, expected: ColumnLike) -> Column:
    """Flag rows where both values are non-null and unequal."""
    return as_expression(actual) != as_expression(expected)


def find_violations(
    df: DataFrame, rules: Mapping[str, Column], rule_column: str = "rule"
) -> DataFrame:
    """Return one row per input row and violated rule, with the rule name in ``rule_column``."""
    violated_rules = F.array(*(F.when(rule, name) for name, rule in rules.items()))
    failing_df = df.filter(reduce(operator.or_, rules.values()))
    return failing_df.withColumn(rule_column, F.explode(violated_rules)).filter(
        F.col(rule_column).isNotNull()
    )
