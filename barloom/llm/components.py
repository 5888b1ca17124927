"""Connected components with DataFrame operations only."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.runtime import stored
from barloom.operators.sizing import settle
from barloom.operators.skew import lookup_join


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` (minimum node id) for a two-column edge list, ignoring self-loops.

    Each iteration contracts the graph by merging every node into a representative, chosen from itself and its
    neighbours. This is normally the minimum id, which collapses a star centred on its minimum node at once.
    Every third iteration uses the minimum of a reseeded hash, which shortens any chain by a constant factor, so
    the iteration count is logarithmic. Hub nodes are pre-aggregated or salted, and every iteration is materialised.
    """
    edges_df = edges_df.toDF("a", "b")
    merge_history = []
    for iteration in count():
        remaining_df = (
            edges_df.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        # A checkpoint would keep Spark's size estimate, which joins multiply. Its digit count would triple each
        # iteration until that number alone exhausts driver memory. A stored table is estimated from its file sizes.
        edges_df, n_bytes = settle(remaining_df, stored)
        if not n_bytes:
            break
        neighbours_df = edges_df.selectExpr(
            "explode(array(a, b)) AS node", "array(a, b) AS ends"
        )
        neighbours_df = neighbours_df.selectExpr("node", "explode(ends) AS near")
        representative = (
            F.min_by("near", F.xxhash64(F.lit(iteration), "near"))
            if iteration and iteration % 3 == 0
            else F.min("near")
        )
        merge_history.append(
            settle(neighbours_df.groupBy("node").agg(representative.alias("merged")))
        )
        edges_df = _relabel_nodes(
            _relabel_nodes(edges_df, "a", *merge_history[-1]), "b", *merge_history[-1]
        )
    if not merge_history:
        return edges_df.toDF("node", "component")

    labels = merge_history.pop()
    while merge_history:
        labels = settle(_relabel_nodes(merge_history.pop()[0], "merged", *labels))
    members_df, n_bytes = labels
    component_ids_df = members_df.groupBy("merged").agg(
        F.min("node").alias("component")
    )
    return lookup_join(
        members_df, component_ids_df, ["merged"], "inner", n_bytes
    ).select("node", "component")


def _relabel_nodes(
    df: DataFrame, node_col: str, mapping_df: DataFrame, mapping_bytes: int
) -> DataFrame:
    """Replace each node in ``node_col`` with its representative. Unmapped nodes are unchanged."""
    joined_df = lookup_join(
        df,
        mapping_df.toDF(node_col, "successor"),
        [node_col],
        lookup_bytes=mapping_bytes,
    )
    return joined_df.withColumn(node_col, F.coalesce("successor", node_col)).drop(
        "successor"
    )
