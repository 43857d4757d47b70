"""Loading the stored tables the jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.functions.codes import CodeTable
from lakecurate.schemas import FEED_COLUMNS, FEED_SCHEMA, LOADER_COLUMNS, PURCHASE_SCHEMA
from lakecurate.session import (limit_listing_tasks, limit_scan_splits, limit_shuffle_reads,
                                use_job_time_zone)
from lakecurate.sources.tables import read_table, table_path


def prepare(spark: SparkSession) -> None:
    """Session settings every job needs."""
    use_job_time_zone(spark)
    limit_scan_splits(spark)
    limit_shuffle_reads(spark)
    limit_listing_tasks(spark)


def meter_feed(spark: SparkSession, tables: str) -> DataFrame:
    """The stored feed: 13 export columns plus feed_file, line_no and landed_at."""
    prepare(spark)
    return read_table(spark, tables, "meter_feed").select(*FEED_COLUMNS, *LOADER_COLUMNS)


def meter_feed_export_columns(spark: SparkSession, tables: str) -> DataFrame:
    """The stored feed read under the fixed 13-column all-string export schema."""
    prepare(spark)
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(tables, "meter_feed"))


def purchases(spark: SparkSession, tables: str) -> DataFrame:
    """The stored transactions under the fixed all-string export schema."""
    prepare(spark)
    return spark.read.schema(PURCHASE_SCHEMA).parquet(table_path(tables, "purchases"))


def cluster_metrics(spark: SparkSession, tables: str) -> DataFrame:
    prepare(spark)
    df = read_table(spark, tables, "cluster_metrics")
    return df.withColumns({c: F.col(c).cast("timestamp") for c in ("sampled_at", "received_at")})


def channel_codes(spark: SparkSession, tables: str) -> CodeTable:
    return CodeTable.from_frame(read_table(spark, tables, "channel_codes"))


def quality_codes(spark: SparkSession, tables: str) -> CodeTable:
    return CodeTable.from_frame(read_table(spark, tables, "quality_codes"))
