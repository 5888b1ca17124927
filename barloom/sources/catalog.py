"""Look up tables and views in the Spark catalog by name."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.columns import named, quote
from barloom.operators.union import union_relations

# Labels for Spark table types. Unlisted types fall back to their lowercase name.
KIND_LABELS = {
    "MANAGED": "table",
    "EXTERNAL": "external",
    "MATERIALIZED_VIEW": "materializedview",
}


class Relation(NamedTuple):
    schema: str
    name: str
    kind: str

    @property
    def identifier(self) -> str:
        """The quoted, schema-qualified SQL identifier."""
        return f"{quote(self.schema)}.{quote(self.name)}"


def _matches_ilike(pattern: str, name: str) -> bool:
    regex = "".join(
        {"%": ".*", "_": "."}.get(char, re.escape(char)) for char in pattern
    )
    return re.fullmatch(regex, name, re.IGNORECASE) is not None


def find_relations(
    spark: SparkSession, schema_pattern: str, name_pattern: str, exclude: str = ""
) -> list[Relation]:
    """Return the tables and views matching the schema and name patterns, skipping names that match ``exclude``.

    Patterns are case-insensitive, as in ILIKE: '%' matches any string and '_' matches any single character.
    """
    return sorted(
        Relation(
            schema.name,
            table.name,
            KIND_LABELS.get(table.tableType, table.tableType.lower()),
        )
        for schema in spark.catalog.listDatabases()
        if _matches_ilike(schema_pattern, schema.name)
        for table in spark.catalog.listTables(schema.name)
        if not table.isTemporary
        and _matches_ilike(name_pattern, table.name)
        and not _matches_ilike(exclude, table.name)
    )


def find_by_prefix(
    spark: SparkSession, schema: str, prefix: str, exclude: str = ""
) -> list[Relation]:
    """Return the tables and views in a schema whose names start with ``prefix`` (case-insensitive)."""
    relations = find_relations(spark, schema, "%", exclude)
    return [
        relation
        for relation in relations
        if relation.name.lower().startswith(prefix.lower())
    ]


def union_catalog_relations(
    spark: SparkSession, relations: Sequence[Relation], **options: Any
) -> DataFrame:
    """Union the relations, tagging each row with ``relation_name`` and ``relation_type``.

    Options are passed to :func:`barloom.operators.union.union_relations`.
    """
    tagged_tables = {
        f"{relation.schema}.{relation.name}": spark.table(
            relation.identifier
        ).withColumns(
            {
                "relation_name": F.lit(relation.name.lower()),
                "relation_type": F.lit(relation.kind),
            }
        )
        for relation in relations
    }
    return union_relations(tagged_tables, **options)


def summarize_relations(
    spark: SparkSession, relations: Sequence[Relation], key: str
) -> DataFrame:
    """Count the rows and distinct non-null ``key`` values in each non-empty relation."""
    return (
        union_catalog_relations(spark, relations)
        .groupBy("source_relation", "relation_name", "relation_type")
        .agg(F.count("*").alias("n_rows"), F.count_distinct(named(key)).alias("n_keys"))
    )
