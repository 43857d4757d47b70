"""The transaction summary job: per-product totals and a per-country pivot, written as Parquet."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.operators.purchases import summarize_quantities
from lakecurate.plans.common import purchases
from lakecurate.plans.transactions import SUMMARY_COUNTRIES
from lakecurate.schemas import PURCHASE_SCHEMA
from lakecurate.session import scratch_path
from lakecurate.sources.delimited import scan_delimited


def summarize_transactions_job(spark: SparkSession, transactions: DataFrame, totals_path: str,
                               pivot_path: str, countries: list[str]) -> DataFrame:
    """Aggregate once, write totals and pivot (each overwriting), and return both read back and
    joined on product_id (NULL product matching NULL)."""
    summary = summarize_quantities(transactions, countries).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        summary.select("product_id", "total_quantity").write.mode("overwrite").parquet(totals_path)
        summary.select("product_id", *countries).write.mode("overwrite").parquet(pivot_path)
    finally:
        summary.unpersist()
    totals = spark.read.parquet(totals_path)
    pivot = spark.read.parquet(pivot_path).withColumnRenamed("product_id", "__product")
    joined = totals.join(pivot, F.col("product_id").eqNullSafe(F.col("__product")), "full")
    return joined.select(F.coalesce("product_id", "__product").alias("product_id"),
                         "total_quantity", *countries)


def summarize_text_folder(spark: SparkSession, landing: str, totals_path: str, pivot_path: str,
                          countries: list[str]) -> DataFrame:
    """Summarize all pipe-delimited transaction exports below ``landing``."""
    return summarize_transactions_job(spark, scan_delimited(spark, landing, PURCHASE_SCHEMA),
                                      totals_path, pivot_path, countries)


def summarize_transactions(spark: SparkSession, tables: str,
                           countries: list[str] | None = None) -> DataFrame:
    """Run the summary over the stored transactions, writing below the checkpoint folder."""
    base = scratch_path(spark, "transaction-summary")
    return summarize_transactions_job(spark, purchases(spark, tables), f"{base}/totals",
                                      f"{base}/pivot", countries or SUMMARY_COUNTRIES)
