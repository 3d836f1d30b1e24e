"""Parquet tables of a data folder, read with declared schemas.

Declaring the schema skips inference and pins types, so a column that is all
null in one file still reads as its intended type.  Column pruning and filter
pushdown reach the Parquet scan as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelspark import vocabulary as V


def table_path(root: str, name: str) -> str:
    """Location of table `name` under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_daily_reports(spark: SparkSession, root: str) -> DataFrame:
    """Daily feed: one row per published report, in publication order."""
    return read_table(spark, root, "daily_reports", V.DAILY_SCHEMA)


def read_annual_causes(spark: SparkSession, root: str) -> DataFrame:
    """Annual wide panel as exported: every column text."""
    return read_table(spark, root, "annual_causes", V.ANNUAL_TEXT_SCHEMA)


def read_year_documents(spark: SparkSession, root: str) -> DataFrame:
    """Nested JSON documents: year -> entity -> record."""
    return read_table(spark, root, "year_documents", V.DOCUMENT_SCHEMA)


def read_boundary_features(spark: SparkSession, root: str) -> DataFrame:
    """GeoJSON features, one per row, with a layer name."""
    return read_table(spark, root, "boundary_features", V.FEATURE_TABLE_SCHEMA)


def read_entity_list(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "entity_list", V.ENTITY_LIST_SCHEMA)


def read_area_groups(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "area_groups", V.AREA_GROUPS_SCHEMA)


def read_map_ignore(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "map_ignore", V.MAP_IGNORE_SCHEMA)
