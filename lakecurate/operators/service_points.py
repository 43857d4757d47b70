"""Which meter served which service point and account, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecurate.functions.parsing import account_key, parse_reading_timestamp
from lakecurate.operators.feed import filter_detail_records
from lakecurate.operators.sequences import with_previous


def exchange_timeline(feed: DataFrame) -> DataFrame:
    """The meters of each service point in order, and how long each ran alongside earlier ones.

    A meter overlaps with the latest end among all meters before it, not only with the one just
    before: a short-lived meter may lie wholly within the time of an older one. Readings are
    reduced to one row per point and meter before any are put in order.
    """
    rows = filter_detail_records(feed).select(
        "service_point_id", "meter_id",
        parse_reading_timestamp("reading_time").alias("reading_timestamp")).dropna()
    spans = rows.groupBy("service_point_id", "meter_id").agg(
        F.min("reading_timestamp").alias("first_reading"),
        F.max("reading_timestamp").alias("last_reading"))
    point = Window.partitionBy("service_point_id")
    order = point.orderBy("first_reading", "last_reading", "meter_id")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    end = F.least("last_reading", F.max("last_reading").over(earlier))
    overlap = F.greatest(F.unix_seconds(end) - F.unix_seconds("first_reading"), F.lit(0))
    return spans.select(
        "service_point_id", "meter_id", F.row_number().over(order).alias("position"),
        "first_reading", "last_reading", F.lag("meter_id").over(order).alias("previous_meter_id"),
        F.when(F.row_number().over(order) > 1, overlap).cast("long").alias("overlap_seconds"),
        F.count(F.lit(1)).over(point).alias("meters"))


def master_history(feed: DataFrame) -> DataFrame:
    """Per meter, the service point, account and multiplier that applied, from when to when.

    The latest landed line counts where a meter has several at one time. A new period begins
    wherever one of the three values differs from the meter's reading before; the last one is open.
    """
    values = ["service_point_id", "account_key", "service_multiplier"]
    rows = filter_detail_records(feed).select(
        "meter_id", parse_reading_timestamp("reading_time").alias("reading_timestamp"),
        "service_point_id", account_key("account_number").alias("account_key"),
        "service_multiplier", "landed_at", "feed_file", "line_no").dropna()
    latest = rows.groupBy("meter_id", "reading_timestamp").agg(
        F.max(F.struct("landed_at", "feed_file", "line_no", *values)).alias("line"))
    paired = with_previous(latest.select("meter_id", "reading_timestamp", *[
        F.col(f"line.{c}").alias(c) for c in values]), ["meter_id"], "reading_timestamp", values)
    same = F.lit(True)
    for c in values:
        same = same & F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    starts = paired.where(~same)
    order = Window.partitionBy("meter_id").orderBy("reading_timestamp")
    return starts.select("meter_id", F.col("reading_timestamp").alias("valid_from"),
                         F.lead("reading_timestamp").over(order).alias("valid_to"), *values)
