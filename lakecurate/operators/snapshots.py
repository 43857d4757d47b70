"""Readings in force at given times, and meters active over any range of days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecurate.session import utc_instant

# Size of a stored distinct-count summary, as a power of two; its error is about 0.8 %.
SUMMARY_BITS = 14


def first_at_or_after(time: Column, moments: list[dt.datetime]) -> Column:
    """The first of the ascending ``moments`` that is not before ``time``, NULL if all are.

    The comparisons form a balanced tree, so a long list costs few of them per row.
    """
    if len(moments) == 1:
        return F.when(time <= F.lit(moments[0]), F.lit(moments[0]))
    middle = len(moments) // 2
    return F.when(time <= F.lit(moments[middle - 1]), first_at_or_after(time, moments[:middle])
                  ).otherwise(first_at_or_after(time, moments[middle:]))


def readings_in_force(latest: DataFrame, cutoffs: list[dt.datetime]) -> DataFrame:
    """For each cutoff, the last usable reading of every meter and channel at or before it.

    Readings are first reduced to the last one between two cutoffs. A meter with very many readings
    is therefore spread over the cutoffs, and only these few rows per meter are put in order and
    carried on to later cutoffs.
    """
    moments = sorted({utc_instant(c) for c in cutoffs})
    keys, value = ["meter_id", "reading_type_desc"], F.col("reading_value")
    # Readings after the last cutoff are dropped at the end. A filter on "since" would be moved to where
    # times are still text, and each of its many comparisons would parse that text again.
    last = latest.where(value.isNotNull() & ~F.isnan(value)).withColumn(
        "since", first_at_or_after(F.col("reading_timestamp"), moments)).groupBy(
        *keys, "since").agg(F.max(F.struct(
            "reading_timestamp", "reading_value", "reading_quality_desc")).alias("line")).where(
        F.col("line.reading_timestamp") <= F.lit(moments[-1]))
    until = F.lead("since").over(Window.partitionBy(*keys).orderBy("since"))
    every = F.array(*[F.lit(m) for m in moments])
    held = last.withColumn("until", until).withColumn("cutoff", F.explode(F.filter(
        every, lambda m: (m >= F.col("since"))
        & (F.col("until").isNull() | (m < F.col("until"))))))
    return held.select(
        "cutoff", *keys, "line.*",
        (F.unix_seconds("cutoff") - F.unix_seconds("line.reading_timestamp")).alias("age_seconds"))


def daily_meter_summaries(curated: DataFrame) -> DataFrame:
    """(reading_day, meters): a small mergeable summary of the different meters of each day."""
    rows = curated.where("meter_id IS NOT NULL AND reading_datestamp IS NOT NULL")
    return rows.groupBy(F.col("reading_datestamp").alias("reading_day")).agg(
        F.hll_sketch_agg("meter_id", SUMMARY_BITS).alias("meters"))


def active_meters(summaries: DataFrame, days: dict[str, int]) -> DataFrame:
    """Estimated distinct meters of the calendar days that end with each summarized day.

    ``days`` maps the result columns to their numbers of days. Only summaries are read.
    """
    longest = max(days.values())
    # Each day's summary goes to all later days that look back on it.
    looked_at = summaries.withColumn("ago", F.explode(F.sequence(F.lit(0), F.lit(longest - 1)))
                                     ).withColumn("day", F.date_add("reading_day", F.col("ago")))
    merged = looked_at.groupBy("day").agg(
        F.max(F.col("ago") == 0).alias("has_rows"),
        *[F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < n, F.col("meters"))))
          .alias(name) for name, n in days.items()])
    return merged.where("has_rows").select(F.col("day").alias("reading_day"), *days)
