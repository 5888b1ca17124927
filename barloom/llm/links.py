"""Aggregate a similarity join into link counts and connected components without materialising all pairs.

Tasks compare tiles of distinct items. For each item, a task emits the number of linked rows and the
root of its component within that task, so the output is never larger than the input, however dense
the links are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.components import connected_components
from barloom.llm.runtime import stored
from barloom.operators.skew import lookup_join

LINK_COUNTS_SCHEMA = "item bigint, n_links bigint, root bigint"


class LinkCounter:
    """Counts one task's links, weighted by each item's duplicate count, and tracks components with union-find."""

    def __init__(self, items: np.ndarray, copies: np.ndarray) -> None:
        self._order = np.argsort(items)
        self._rank = np.argsort(self._order)
        self._items, self._copies = items, copies
        self._n_links = np.zeros(len(items), np.int64)
        self._root = np.arange(len(items))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between the items at the given indices. Each pair must be added only once."""
        np.add.at(self._n_links, left, self._copies[right])
        np.add.at(self._n_links, right, self._copies[left])
        left, right = self._rank[left], self._rank[right]
        while (roots_differ := self._root[left] != self._root[right]).any():
            left = self._root[left[roots_differ]]
            right = self._root[right[roots_differ]]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(compressed := self._root[self._root], self._root):
                self._root = compressed

    def table(self) -> pa.Table:
        """Return the items with at least one link as a table matching :data:`LINK_COUNTS_SCHEMA`."""
        has_links = self._n_links > 0
        roots = self._items[self._order[self._root[self._rank[has_links]]]]
        return pa.table(
            {
                "item": self._items[has_links],
                "n_links": self._n_links[has_links],
                "root": roots,
            }
        )


def assign_components(members: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Replace the ``item`` and ``copies`` columns with ``n_links`` and ``component``.

    Args:
        members: Rows with ``item``, the minimum id among their exact duplicates, and the count ``copies``.
            Both are null for rows excluded from the join, which get a null component.
        link_counts: Combined output of each task's :class:`LinkCounter`.
    """
    link_counts = stored(link_counts)
    components = connected_components(
        link_counts.select("item", "root")
    ).withColumnRenamed("node", "item")
    linked_items = (
        link_counts.groupBy("item")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components, "item")
    )
    output_columns = {
        "n_links": F.expr("coalesce(n_links, 0) + coalesce(copies - 1, 0)"),
        "component": F.coalesce("component", "item"),
    }
    return (
        lookup_join(members, linked_items, ["item"])
        .withColumns(output_columns)
        .drop("item", "copies")
    )


def with_duplicate_counts(df: DataFrame, id_column: str) -> DataFrame:
    """Add ``item``, the minimum id among rows with the same ``digest``, and ``copies``, the number of such rows.

    Both are null where the id or the digest is null.
    """
    is_eligible = F.isnotnull(id_column) & F.isnotnull("digest")
    digest_groups = (
        df.filter(is_eligible)
        .groupBy("digest")
        .agg(F.min(id_column).alias("item"), F.count("*").alias("copies"))
    )
    return lookup_join(df, digest_groups.filter("copies > 1"), ["digest"]).withColumns(
        {
            "item": F.when(is_eligible, F.coalesce("item", id_column)),
            "copies": F.when(is_eligible, F.coalesce("copies", F.lit(1))),
        }
    )
