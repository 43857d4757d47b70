"""Running per-product quantity totals over transaction exports as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakecurate.operators.purchases import quantity_value
from lakecurate.schemas import PURCHASE_SCHEMA
from lakecurate.sources.delimited import delimited_options
from lakecurate.streaming import changelog
from lakecurate.streaming.changelog import landed_files


def start_purchase_totals(spark: SparkSession, landing: str, totals_log: str, checkpoint: str,
                          files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep total quantity per product as streaming aggregation state; each batch's updated
    totals go to the changelog at ``totals_log``."""
    stream = landed_files(spark, PURCHASE_SCHEMA, files_per_batch).options(
        **delimited_options()).csv(landing)
    totals = stream.groupBy("product_id").agg(F.sum(quantity_value()).alias("total_quantity"))
    writer = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: changelog.write_batch(batch, batch_id,
                                                                          totals_log)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def current_totals(spark: SparkSession, totals_log: str) -> DataFrame:
    """The latest total of every product."""
    return changelog.current_rows(changelog.read_log(
        spark, totals_log, "product_id string, total_quantity double"), ["product_id"])
