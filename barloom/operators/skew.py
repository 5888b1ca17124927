"""Hot key detection and salted joins for skewed data.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle. It has no
effect when one side was just aggregated or deduplicated by the join key, as is typical for a lookup table,
and it never splits a full outer join or a window. This module therefore detects and salts hot keys explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from barloom.functions.columns import ColumnLike, named, quote
from barloom.operators.generate import literal_table
from barloom.operators.sizing import fits_broadcast, settle

SALT, PIECES = "_salt", "_pieces"

# A key is hot if it has more rows than an average shuffle partition, assuming at least this many partitions.
MIN_PARTITIONS = 2048
# Keys are counted in this many hash buckets per partition, which bounds the shuffle and result size.
BUCKETS_PER_PARTITION = 8

HOT_ROWS_SETTING = "spark.barloom.minHotKeyRows"
DEFAULT_HOT_ROWS = 20_000

# Types that are safe to hash into a salt. A float can differ in its last bit when a lost task is recomputed.
EXACT_TYPES = (DateType, IntegralType, StringType, TimestampNTZType, TimestampType)


class HotKeys:
    """The hash buckets of a DataFrame's keys that are too large for one task. Detection takes one scan.

    Args:
        default_min_rows: Row count that a hot bucket must exceed, unless overridden in the session config.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[ColumnLike],
        default_min_rows: int = DEFAULT_HOT_ROWS,
    ) -> None:
        conf = df.sparkSession.conf
        n_partitions = max(
            MIN_PARTITIONS, int(conf.get("spark.sql.shuffle.partitions"))
        )
        min_rows = int(conf.get(HOT_ROWS_SETTING, str(default_min_rows)))
        self._bucket = F.pmod(
            F.xxhash64(*keys), F.lit(n_partitions * BUCKETS_PER_PARTITION)
        )
        self._hot = (
            df.groupBy(self._bucket.alias("_bucket"))
            .agg(F.count("*").alias("n"))
            .selectExpr(
                "collect_list((_bucket, n)) AS counts",
                f"sum(n) / {n_partitions} AS share",
            )
            .selectExpr("inline(counts)", f"greatest(share, {min_rows}) AS piece_rows")
            .filter("n > piece_rows")
            .selectExpr("_bucket", f"ceil(n / piece_rows) AS {PIECES}")
            .collect()
        )

    def __bool__(self) -> bool:
        return bool(self._hot)

    def mark(self, df: DataFrame) -> DataFrame:
        """Add ``_pieces`` to any DataFrame with these key columns: the number of salts for hot keys, otherwise null."""
        if not self._hot:
            return df.withColumn(PIECES, F.lit(None).cast("int"))
        hot_buckets_df = literal_table(
            df.sparkSession, map(Row.asDict, self._hot), f"_bucket bigint, {PIECES} int"
        )
        return df.join(
            F.broadcast(hot_buckets_df), self._bucket == F.col("_bucket"), "left"
        ).drop("_bucket")

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split any DataFrame with these key columns into regular rows and hot-key rows."""
        marked_df = self.mark(df)
        is_hot = F.isnotnull(PIECES)
        return marked_df.filter(~is_hot).drop(PIECES), marked_df.filter(is_hot).drop(
            PIECES
        )


def _find_hot_join_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> HotKeys:
    """Find the hot keys of ``df``, hashing them as the common types that a join with ``other_df`` coerces them to."""
    common_types = (
        df.select(*map(named, keys)).union(other_df.select(*map(named, keys))).dtypes
    )
    return HotKeys(df, [named(key).cast(data_type) for key, data_type in common_types])


def salt_hot_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add ``_pieces`` and ``_salt`` to both sides, so that grouping by keys and salt spreads the hot keys of ``df``.

    Rows of ``other_df`` are replicated to every salt of their key, so no matches are lost. Regardless of
    skew, the replicas total at most one eighth of the bucket count. Each salt is derived deterministically
    from the row's values and input partition, so a retried task assigns the same salt.
    """
    hot_keys = _find_hot_join_keys(df, other_df, keys)
    row_salt = exploded_salts = F.lit(0)
    if hot_keys:
        hash_columns = [
            named(field.name)
            for field in df.schema
            if isinstance(field.dataType, EXACT_TYPES)
        ]
        n_salts = F.coalesce(PIECES, F.lit(1))
        row_salt = F.when(
            n_salts > 1, F.pmod(F.hash(F.spark_partition_id(), *hash_columns), n_salts)
        ).otherwise(0)
        exploded_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    return hot_keys.mark(df).withColumn(SALT, row_salt), hot_keys.mark(
        other_df
    ).withColumn(SALT, exploded_salts)


def _sized(lookup_df: DataFrame, lookup_bytes: int | None) -> tuple[DataFrame, bool]:
    """Return the lookup table, checkpointed if its size had to be measured, and whether it can be broadcast."""
    if lookup_bytes is None:
        lookup_df, lookup_bytes = settle(lookup_df)
    return lookup_df, fits_broadcast(lookup_df.sparkSession, lookup_bytes)


def _restore_column_order(joined_df: DataFrame, df: DataFrame) -> DataFrame:
    """Select the columns of ``df`` in their original order, then the joined columns, dropping the salting columns."""
    added_columns = [
        name for name in joined_df.columns if name not in (*df.columns, SALT, PIECES)
    ]
    return joined_df.selectExpr(*map(quote, [*df.columns, *added_columns]))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join ``df`` with a lookup table, broadcasting the table if it is small and salting hot keys otherwise.

    Args:
        how: 'left', 'inner', 'left_semi' or 'left_anti'.
        lookup_bytes: Known upper bound on the lookup table's size. If omitted, the size is measured first.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how!r} join would repeat the unmatched copies of salted lookup rows"
        )
    lookup_df, can_broadcast = _sized(lookup_df, lookup_bytes)
    if can_broadcast:
        return _restore_column_order(
            df.join(F.broadcast(lookup_df), list(keys), how), df
        )
    salted_df, replicated_df = salt_hot_keys(df, lookup_df, keys)
    return _restore_column_order(salted_df.join(replicated_df, [*keys, SALT], how), df)


def left_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join with skew on either side. For right-side hot keys, salt the right side and replicate the left."""
    hot_keys = _find_hot_join_keys(right_df, left_df, keys)
    if not hot_keys:
        return lookup_join(left_df, right_df, keys)
    (regular_left_df, hot_left_df), (regular_right_df, hot_right_df) = hot_keys.split(
        left_df
    ), hot_keys.split(right_df)
    unmatched_df = lookup_join(
        hot_left_df,
        hot_right_df.select(*map(named, keys)).distinct(),
        keys,
        "left_anti",
    )
    salted_df, replicated_df = salt_hot_keys(hot_right_df, hot_left_df, keys)
    matched_df = salted_df.join(replicated_df, [*keys, SALT]).drop(SALT, PIECES)
    return (
        lookup_join(regular_left_df, regular_right_df, keys)
        .unionByName(matched_df)
        .unionByName(unmatched_df, allowMissingColumns=True)
    )


def outer_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Full outer join ``df`` with a lookup table, using the same strategy as :func:`lookup_join`.

    Once a lookup row is replicated by broadcasting or salting, no single task can tell whether it is
    unmatched. Unmatched rows are instead found with an anti join against the distinct keys.
    """
    keys, key_columns = list(keys), [named(key) for key in keys]
    lookup_df, can_broadcast = _sized(lookup_df, lookup_bytes)
    if can_broadcast:
        joined_df = df.join(F.broadcast(lookup_df), keys, "left")
        matched_keys_df = (
            df.join(F.broadcast(lookup_df), keys, "left_semi")
            .select(key_columns)
            .distinct()
        )
        unmatched_df = lookup_df.join(F.broadcast(matched_keys_df), keys, "left_anti")
    else:
        salted_df, replicated_df = salt_hot_keys(df, lookup_df, keys)
        is_hot = F.col(PIECES).isNotNull()
        full_join_df = salted_df.withColumnRenamed(PIECES, "_row_pieces").join(
            replicated_df, [*keys, SALT], "full"
        )
        joined_df = full_join_df.filter(
            ~is_hot | F.col("_row_pieces").isNotNull()
        ).drop("_row_pieces")
        hot_keys_df = salted_df.filter(is_hot).select(key_columns).distinct()
        unmatched_df = replicated_df.filter(is_hot & (F.col(SALT) == 0)).join(
            hot_keys_df, keys, "left_anti"
        )
    return _restore_column_order(
        joined_df.unionByName(unmatched_df, allowMissingColumns=True), df
    )
