"""Reports over curated meter readings: latest values, daily and hourly energy, profiles.

Most reports start from :func:`latest_readings`, which keeps the most recently landed value of
each (meter, channel, interval). Lines are dealt out by all three, so a busy meter does not
concentrate in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecurate.functions.parsing import account_key
from lakecurate.operators.feed import DELIVERED, ENERGY_LABELS, RECEIVED
from lakecurate.operators.sequences import gaps_longer_than, with_previous

INTERVAL_KEY = ["meter_id", "reading_type_desc", "reading_timestamp"]
LATEST_COLUMNS = [
    "meter_id", "reading_type_desc", "reading_timestamp", "service_point_id", "account_number",
    "reading_value", "reading_quality_desc", "feed_file", "line_no", "landed_at",
]
INTERVAL_SECONDS = 900
INTERVALS_PER_DAY = 96
ESTIMATE = "Estimate"


def latest_readings(curated_lines: DataFrame, keep: list[str] | None = None,
                    only: list[str] | None = None) -> DataFrame:
    """One row per (meter, channel, interval): the line with the latest landed_at, then the
    greatest feed_file, then the greatest line_no. Lines without meter or timestamp are dropped.

    ``curated_lines`` are curated rows that still carry feed_file, line_no and landed_at. ``keep``
    names further columns to take from the chosen lines. With ``only``, the result has just the key
    and these columns, and no others are shuffled.
    """
    columns = LATEST_COLUMNS + (keep or []) if only is None else INTERVAL_KEY + only
    rows = curated_lines.where(F.col("meter_id").isNotNull()
                               & F.col("reading_timestamp").isNotNull())
    payload = [c for c in columns if c not in INTERVAL_KEY]
    order = ["landed_at", "feed_file", "line_no"]
    rest = [c for c in payload if c not in order]
    # Few lines replace another one. Merging them before the shuffle would sort every line twice.
    chosen = rows.repartition(*INTERVAL_KEY).groupBy(*INTERVAL_KEY).agg(
        F.max(F.struct(*[F.col(c) for c in order + rest])).alias("__latest"))
    return chosen.select(*INTERVAL_KEY, *[F.col(f"__latest.{c}").alias(c) for c in payload]) \
        .select(*columns)


def usable_energy(latest: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """Latest readings of the energy channels with a value that is neither NULL nor NaN."""
    labels = ENERGY_LABELS if labels is None else labels
    value = F.col("reading_value")
    return latest.where(F.col("reading_type_desc").isin(labels)
                        & value.isNotNull() & ~F.isnan(value))


def daily_energy(latest: DataFrame) -> DataFrame:
    """Per meter, UTC day and energy channel: summed energy, intervals and estimated intervals."""
    rows = usable_energy(latest)
    return (rows.withColumn("reading_day", F.to_date("reading_timestamp"))
            .groupBy("meter_id", "reading_day", "reading_type_desc")
            .agg(F.sum("reading_value").alias("energy"),
                 F.count(F.lit(1)).alias("intervals"),
                 F.count_if(F.col("reading_quality_desc") == F.lit(ESTIMATE)).alias("estimated"))
            .select("meter_id", "reading_day", "reading_type_desc", "energy", "intervals",
                    "estimated"))


def net_energy(daily: DataFrame) -> DataFrame:
    """Per meter and day: delivered, received and delivered minus received (missing side 0)."""
    wide = daily.groupBy("meter_id", "reading_day").agg(
        F.sum(F.when(F.col("reading_type_desc") == DELIVERED, F.col("energy"))).alias("delivered"),
        F.sum(F.when(F.col("reading_type_desc") == RECEIVED, F.col("energy"))).alias("received"),
    )
    net = F.coalesce(F.col("delivered"), F.lit(0.0)) - F.coalesce(F.col("received"), F.lit(0.0))
    return wide.select("meter_id", "reading_day", "delivered", "received", net.alias("net"))


def hourly_energy_by_account(latest: DataFrame) -> DataFrame:
    """Delivered energy per normalized account and UTC hour, with the number of meters."""
    rows = usable_energy(latest, [DELIVERED]).withColumn("account_key",
                                                         account_key("account_number"))
    return (rows.where(F.col("account_key").isNotNull())
            .withColumn("hour_start", F.date_trunc("hour", "reading_timestamp"))
            .groupBy("account_key", "hour_start")
            .agg(F.sum("reading_value").alias("energy"),
                 F.count_distinct("meter_id").alias("meters")))


def hourly_load_profile(latest: DataFrame) -> DataFrame:
    """Mean delivered energy per meter and hour of day, with reading and day counts."""
    rows = usable_energy(latest, [DELIVERED])
    return (rows.withColumn("hour_of_day", F.hour("reading_timestamp"))
            .groupBy("meter_id", "hour_of_day")
            .agg(F.avg("reading_value").alias("mean_energy"),
                 F.count(F.lit(1)).alias("readings"),
                 F.count_distinct(F.to_date("reading_timestamp")).alias("days")))


def interval_completeness(latest: DataFrame) -> DataFrame:
    """Per meter and day: distinct on-grid 15-minute delivered intervals present, and off-grid."""
    rows = latest.where(F.col("reading_type_desc") == DELIVERED)
    ts = F.col("reading_timestamp")
    on_grid = (F.minute(ts) % 15 == 0) & (F.second(ts) == 0) & \
        (F.unix_micros(ts) % F.lit(1_000_000) == 0)
    per_day = (rows.withColumn("reading_day", F.to_date(ts))
               .groupBy("meter_id", "reading_day")
               .agg(F.count_if(on_grid).alias("present"), F.count_if(~on_grid).alias("off_grid")))
    return per_day.select("meter_id", "reading_day", "present",
                          (F.col("present") / F.lit(float(INTERVALS_PER_DAY))).alias("completeness"),
                          "off_grid")


def meter_silence_gaps(latest: DataFrame, max_idle_seconds: float = 1800) -> DataFrame:
    """Spans longer than ``max_idle_seconds`` between consecutive delivered readings of a meter."""
    rows = latest.where(F.col("reading_type_desc") == DELIVERED)
    return gaps_longer_than(rows, ["meter_id"], "reading_timestamp", max_idle_seconds,
                            "gap_start", "gap_end", "gap_seconds")


def top_meters_by_energy(daily: DataFrame, k: int = 3) -> DataFrame:
    """Per day, the ``k`` meters with the most delivered energy (ties by meter_id).

    ``row_number() <= k`` lets Spark cut each day to k rows per task before the shuffle.
    """
    rows = daily.where(F.col("reading_type_desc") == DELIVERED)
    w = Window.partitionBy("reading_day").orderBy(F.col("energy").desc(), F.col("meter_id").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("reading_day", F.col("rank").cast("int").alias("rank"), "meter_id",
                         "energy")


def reading_extremes(curated: DataFrame) -> DataFrame:
    """Per meter and channel over readable values: count, min, max, mean, first and last time."""
    value = F.col("reading_value")
    rows = curated.where(value.isNotNull() & ~F.isnan(value))
    return rows.groupBy("meter_id", "reading_type_desc").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.avg(value).alias("mean_value"),
        F.min("reading_timestamp").alias("first_time"),
        F.max("reading_timestamp").alias("last_time"),
    )


def estimate_share_by_day(curated: DataFrame) -> DataFrame:
    """Per reading day: readings and how many are actual, estimated or of unknown quality."""
    q = F.col("reading_quality_desc")
    counts = curated.groupBy("reading_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(q == F.lit("Actual")).alias("actual"),
        F.count_if(q == F.lit(ESTIMATE)).alias("estimate"),
        F.count_if(q == F.lit("Unknown")).alias("unknown"),
    )
    return counts.withColumn("estimate_share", F.col("estimate") / F.col("readings"))


def late_readings_by_file(curated_lines: DataFrame, min_days: int = 2) -> DataFrame:
    """Per landed file: curated lines, lines whose day is ``min_days`` or more before landing,
    and the largest lateness in days. ``curated_lines`` hold one row per distinct line."""
    days_late = F.datediff(F.to_date("landed_at"), F.col("reading_datestamp"))
    return (curated_lines.withColumn("days_late", days_late)
            .groupBy("feed_file")
            .agg(F.max("landed_at").alias("landed_at"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("days_late") >= F.lit(min_days)).alias("late_lines"),
                 F.max("days_late").cast("int").alias("max_days_late")))


def complete_intervals(latest: DataFrame, max_gap_seconds: int = 14_400,
                       carry: list[str] | None = None) -> DataFrame:
    """Usable energy readings together with estimates for short runs of missing intervals.

    Consecutive readings t1 < t2 of a meter and channel that are a whole number n > 1 of
    intervals apart, at most ``max_gap_seconds``, get n - 1 rows on a straight line in between.
    Those are marked ``filled`` and take the ``carry`` columns from the reading at t1.
    """
    carry = carry or []
    rows = usable_energy(latest).select("meter_id", "reading_type_desc", "reading_timestamp",
                                        "reading_value", "reading_quality_desc", *carry)
    paired = with_previous(rows, ["meter_id", "reading_type_desc"], "reading_timestamp",
                           payload=["reading_value", *carry])
    gap = (F.unix_micros("reading_timestamp") - F.unix_micros("prev_reading_timestamp")) / 1e6
    step = F.lit(INTERVAL_SECONDS)
    fillable = (F.col("__gap") > step) & (F.col("__gap") <= F.lit(max_gap_seconds)) \
        & (F.col("__gap") % step == 0)
    n = F.when(fillable, (F.col("__gap") / step).cast("int")).otherwise(1)
    # Step n of a gap is the reading that ends it.
    steps = paired.withColumn("__gap", gap).withColumn("__n", n).withColumn(
        "__k", F.explode(F.sequence(F.lit(1), F.col("__n"))))
    filled = F.col("__k") < F.col("__n")
    v1, v2 = F.col("prev_reading_value"), F.col("reading_value")
    time = F.timestamp_micros(F.unix_micros("prev_reading_timestamp")
                              + F.col("__k").cast("long") * (INTERVAL_SECONDS * 1_000_000))
    return steps.select(
        "meter_id", "reading_type_desc",
        F.when(filled, time).otherwise(F.col("reading_timestamp")).alias("reading_timestamp"),
        F.when(filled, v1 + (v2 - v1) * F.col("__k") / F.col("__n")).otherwise(v2)
        .alias("reading_value"),
        F.when(filled, F.lit(ESTIMATE)).otherwise(F.col("reading_quality_desc"))
        .alias("reading_quality_desc"),
        *[F.when(filled, F.col(f"prev_{c}")).otherwise(F.col(c)).alias(c) for c in carry],
        filled.alias("filled"))


def fill_missing_intervals(latest: DataFrame, max_gap_seconds: int = 14_400) -> DataFrame:
    """Only the estimated rows of :func:`complete_intervals`."""
    return complete_intervals(latest, max_gap_seconds).where("filled").drop("filled")


def with_deviation(latest: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """Usable energy readings with their meter and channel's mean, population standard deviation
    and ``z``, their distance from the mean in such deviations; NULL where all values are equal.

    The statistics come from an aggregation joined back on the key.
    """
    rows = usable_energy(latest, labels)
    stats = rows.groupBy("meter_id", "reading_type_desc").agg(
        F.avg("reading_value").alias("mean_value"),
        F.stddev_pop("reading_value").alias("stddev_value"))
    z = F.when(F.col("stddev_value") > 0,
               (F.col("reading_value") - F.col("mean_value")) / F.col("stddev_value"))
    return rows.join(stats, ["meter_id", "reading_type_desc"]).withColumn("z", z)


def without_outliers(latest: DataFrame, labels: list[str] | None = None,
                     z_limit: float = 4.0) -> DataFrame:
    """Usable energy readings except those that :func:`reading_value_outliers` reports."""
    return with_deviation(latest, labels).where(
        F.col("z").isNull() | (F.abs("z") <= F.lit(float(z_limit)))).select(*latest.columns)


def reading_value_outliers(latest: DataFrame, z_limit: float = 4.0) -> DataFrame:
    """Readings more than ``z_limit`` population standard deviations from their meter and
    channel's mean."""
    rows = latest.select("meter_id", "reading_type_desc", "reading_timestamp", "reading_value")
    return (with_deviation(rows).where(F.abs("z") > F.lit(float(z_limit)))
            .select("meter_id", "reading_type_desc", "reading_timestamp", "reading_value",
                    "mean_value", "stddev_value", "z"))


TREND_ORIGIN = dt.date(2025, 1, 1)


def usage_trend(daily: DataFrame, origin: dt.date = TREND_ORIGIN) -> DataFrame:
    """Least-squares line of daily delivered energy against days since ``origin``, per meter."""
    rows = daily.where(F.col("reading_type_desc") == DELIVERED).select(
        "meter_id", F.datediff(F.col("reading_day"), F.lit(origin)).cast("double").alias("x"),
        F.col("energy").alias("y"))
    fit = rows.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_distinct("x").alias("__distinct_x"),
        F.covar_pop("x", "y").alias("__cxy"),
        F.var_pop("x").alias("__vx"),
        F.var_pop("y").alias("__vy"),
        F.avg("x").alias("__mx"),
        F.avg("y").alias("__my"),
    ).where(F.col("__distinct_x") >= 2)
    slope = F.col("__cxy") / F.col("__vx")
    r2 = F.when(F.col("__vy") > 0,
                F.col("__cxy") * F.col("__cxy") / (F.col("__vx") * F.col("__vy")))
    return fit.select("meter_id", "days", slope.alias("slope"),
                      (F.col("__my") - slope * F.col("__mx")).alias("intercept"),
                      r2.alias("r2"))


def pivot_channels(curated: DataFrame, labels: list[str]) -> DataFrame:
    """One row per meter, service point, day and timestamp with summed values per channel.

    Conditional sums make this one aggregation; a cell with no non-NULL value is NULL, and rows
    without a listed label still give their row.
    """
    rows = curated.where(F.col("reading_timestamp").isNotNull())
    keys = ["meter_id", "service_point_id", "reading_date", "reading_timestamp"]
    return rows.groupBy(*keys).agg(*[
        F.sum(F.when(F.col("reading_type_desc") == label, F.col("reading_value"))).alias(label)
        for label in labels])
