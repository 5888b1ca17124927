"""MERGE semantics on plain DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.columns import named
from barloom.operators.dedupe import max_row_per_key
from barloom.operators.skew import outer_join


@dataclass(frozen=True)
class MergeRule:
    """Configuration for merging incoming rows into stored rows.

    Attributes:
        keys: The merge key columns. A null key never matches.
        update: The columns to overwrite on a match, even with nulls. Defaults to all incoming columns.
        newer_by: Optional version columns. The row with the greatest version takes precedence, both among
            a key's incoming rows and over the stored row. This makes merges commutative, so late and
            replayed batches are safe. If omitted, incoming keys must be unique.
        combine: Per-column merge functions, applied on every match. Each receives the stored and the
            incoming row as two structs.
    """

    keys: Sequence[str]
    update: Sequence[str] | None = None
    newer_by: Sequence[str] = ()
    combine: Mapping[str, Callable[[Column, Column], Column]] = field(
        default_factory=dict
    )

    def winners(self, changes: DataFrame) -> DataFrame:
        """Deduplicate the changes to the latest row per key, if ``newer_by`` is set."""
        return (
            max_row_per_key(changes, self.keys, self.newer_by)
            if self.newer_by
            else changes
        )

    def overwrites(self, stored: Column, incoming: Column) -> Column:
        """Return whether an incoming row should overwrite the stored row it matches."""
        if not self.newer_by:
            return F.lit(True)
        old, new = (
            F.struct(*(row[name].alias(name) for name in self.newer_by))
            for row in (stored, incoming)
        )
        return new > old


def upsert(
    target: DataFrame,
    changes: DataFrame,
    rule: MergeRule,
    changes_bytes: int | None = None,
) -> DataFrame:
    """Update the target rows that match a change by key, and insert the unmatched changes.

    The target may contain duplicate keys. Columns found only in the changes are added. Target-only columns
    are preserved, and are null in inserted rows. If the changes are small, the target is not shuffled.

    Args:
        changes_bytes: A guaranteed upper bound on the size of the changes. If omitted, they are measured first.
    """
    joined, merged = _join_changes(target, changes, rule, changes_bytes)
    return joined.select(*(value.alias(name) for name, value in merged.items()))


def find_changed_keys(
    target: DataFrame,
    changes: DataFrame,
    rule: MergeRule,
    changes_bytes: int | None = None,
) -> DataFrame:
    """Return the keys of the rows that :func:`upsert` would insert or modify, ignoring stale and no-op changes."""
    if rule.newer_by and not rule.combine:
        required_columns = [named(name) for name in (*rule.keys, *rule.newer_by)]
        target = _evolve_schema(target, changes).select(required_columns)
        changes = changes.select(required_columns)
        rule = replace(rule, update=None)
    joined, merged = _join_changes(target, changes, rule, changes_bytes)
    differences = (
        ~value.eqNullSafe(named(name))
        for name, value in merged.items()
        if name not in rule.keys
    )
    return joined.filter(reduce(or_, differences, F.isnull("_is_stored"))).select(
        *map(named, rule.keys)
    )


def _join_changes(
    target: DataFrame, changes: DataFrame, rule: MergeRule, changes_bytes: int | None
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the target joined with the changes, and an expression for each column's merged value."""
    value_columns = [name for name in changes.columns if name not in rule.keys]
    update_columns = value_columns if rule.update is None else rule.update
    target = _evolve_schema(target, changes)
    stored = F.struct(*map(named, target.columns))
    incoming = F.col("_incoming")
    is_insert = F.isnull("_is_stored")
    is_match = incoming.isNotNull()
    is_update = F.col("_wins")

    def merge_column(name: str) -> Column:
        if name not in value_columns:
            return named(name)
        cases = F.when(is_insert, incoming[name])
        if name in rule.combine:
            cases = cases.when(is_match, rule.combine[name](stored, incoming))
        elif name in update_columns:
            cases = cases.when(is_update, incoming[name])
        return cases.otherwise(named(name))

    source = rule.winners(changes).select(
        *map(named, rule.keys), F.struct(*map(named, value_columns)).alias("_incoming")
    )
    joined = outer_join(
        target.withColumn("_is_stored", F.lit(True)), source, rule.keys, changes_bytes
    )
    joined = joined.withColumn("_wins", is_match & rule.overwrites(stored, incoming))
    return joined, {name: merge_column(name) for name in target.columns}


def _evolve_schema(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Add missing incoming columns to the target as nulls, and adopt the casing of the incoming names."""
    incoming_names = {name.lower(): name for name in changes.columns}
    target = target.toDF(
        *(incoming_names.get(name.lower(), name) for name in target.columns)
    )
    missing_fields = [
        column for column in changes.schema if column.name not in target.columns
    ]
    return target.withColumns(
        {column.name: F.lit(None).cast(column.dataType) for column in missing_fields}
    )
