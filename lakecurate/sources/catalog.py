"""Reading and registering tables through the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_external_table(spark: SparkSession, database: str, table: str, path: str,
                            fmt: str = "parquet") -> str:
    """Register the files at ``path`` as ``database.table`` without copying them."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    qualified = f"`{database}`.`{table}`"
    if spark.catalog.tableExists(f"{database}.{table}"):
        # Re-point an existing registration; only catalog metadata changes, no files.
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
        spark.catalog.refreshTable(f"{database}.{table}")
    else:
        spark.sql(f"CREATE TABLE {qualified} USING {fmt} LOCATION '{path}'")
    return f"{database}.{table}"


def read_catalog_table(spark: SparkSession, qualified_name: str) -> DataFrame:
    """Read a table by its catalog name."""
    return spark.table(qualified_name)
