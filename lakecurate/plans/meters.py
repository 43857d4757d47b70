"""Meter feed jobs over the stored feed table.

The scalar parsers and decoders are reported per distinct stored line (feed_file, line_no); the
curation and its reports follow the curated dataset's rules. Reports built on the latest value of
each interval share :func:`latest_meter_readings`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.functions.parsing import (parse_double, parse_reading_date,
                                          parse_reading_timestamp, reading_date_key)
from lakecurate.operators import feed as ops
from lakecurate.operators import (billing, demand, graph, profiles, readings, revisions,
                                  service_points, similar_days, snapshots)
from lakecurate.plans.common import channel_codes, meter_feed, quality_codes
from lakecurate.schemas import CURATED_COLUMNS, FEED_COLUMNS, LOADER_COLUMNS
from lakecurate.sources.catalog import read_catalog_table, register_external_table
from lakecurate.sources.tables import table_path
from lakecurate.session import materialize, utc_instant


def _lines(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    return ops.distinct_lines(meter_feed(spark, tables).select(*ops.LINE_KEY, *columns))


def filter_detail_records(spark: SparkSession, tables: str) -> DataFrame:
    """Detail lines of the feed with all 16 stored columns."""
    return ops.filter_detail_records(meter_feed(spark, tables))


def reading_date_key_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per line: the reading-day key cut from the raw reading time."""
    return _lines(spark, tables, "reading_time").withColumn(
        "reading_date", reading_date_key("reading_time"))


def stamp_insert_date(spark: SparkSession, tables: str,
                      run_date: dt.date | None = None) -> DataFrame:
    """Per line: the load date of this run."""
    return _lines(spark, tables).withColumn("insert_date", F.lit(ops.resolve_run_date(run_date)))


def parse_reading_timestamp_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per line: the raw reading time and its parsed UTC timestamp."""
    return _lines(spark, tables, "reading_time").withColumn(
        "reading_timestamp", parse_reading_timestamp("reading_time"))


def parse_reading_date_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per line: the day key and its parsed date."""
    lines = _lines(spark, tables, "reading_time")
    return lines.select(*ops.LINE_KEY, reading_date_key("reading_time").alias("reading_date")) \
        .withColumn("reading_datestamp", parse_reading_date("reading_date"))


def cast_reading_value_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per line: the raw reading value and its double value."""
    return _lines(spark, tables, "reading_value").withColumn(
        "value", parse_double("reading_value"))


def decode_reading_type_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per line: the raw channel code and its label."""
    return ops.decode_reading_type(_lines(spark, tables, "reading_type"),
                                   channel_codes(spark, tables))


def decode_reading_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per line: the raw quality code and its label."""
    return ops.decode_reading_quality(_lines(spark, tables, "reading_quality"),
                                      quality_codes(spark, tables))


def derive_columns(spark: SparkSession, tables: str, run_date: dt.date | None = None) -> DataFrame:
    """Every distinct line, any record type, with the value typed and the curated columns."""
    lines = ops.distinct_lines(meter_feed(spark, tables))
    derived = ops.derive_columns(lines, channel_codes(spark, tables),
                                 quality_codes(spark, tables), run_date)
    return derived.select("feed_file", "line_no", *CURATED_COLUMNS)


def filter_energy_channels(spark: SparkSession, tables: str,
                           labels: list[str] | None = None) -> DataFrame:
    """Stored lines whose decoded channel is one of ``labels`` (default: energy channels)."""
    return ops.filter_energy_channels(meter_feed(spark, tables), channel_codes(spark, tables),
                                      labels)


def preview_rows(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The first ``n`` stored lines in (feed_file, line_no) order."""
    return ops.preview_rows(meter_feed(spark, tables), n)


def scan_catalog_meter_feed(spark: SparkSession, tables: str, database: str = "lake_raw",
                            table: str = "meter_feed") -> DataFrame:
    """Register the stored feed in the session catalog and read it back by name."""
    name = register_external_table(spark, database, table, table_path(tables, "meter_feed"))
    return read_catalog_table(spark, name).select(*FEED_COLUMNS, *LOADER_COLUMNS)


def validate_feed_trailers(spark: SparkSession, tables: str) -> DataFrame:
    """Write a report per landed file: counted detail lines against the trailer's count."""
    return materialize(ops.validate_feed_trailers(meter_feed(spark, tables)), "trailer-report")


def channel_code_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Raw channel codes on detail lines: counts, decoded label and whether curation keeps them."""
    return ops.channel_code_profile(meter_feed(spark, tables), channel_codes(spark, tables))


def curated_lines(spark: SparkSession, tables: str, run_date: dt.date | None = None,
                  labels: list[str] | None = None, distinct: bool = False,
                  keep_value_text: bool = False) -> DataFrame:
    """Curated rows that keep feed_file, line_no and landed_at (optionally one per line, and
    optionally with the raw value text as ``reading_value_text``)."""
    feed = meter_feed(spark, tables)
    if distinct:
        # Copies of a line are equal, so lines that curation drops need not be compared.
        wanted = ops.filter_energy_channels(ops.filter_detail_records(feed),
                                            channel_codes(spark, tables), labels)
        feed = ops.distinct_lines(wanted.select(*feed.columns))
    keep = list(LOADER_COLUMNS)
    if keep_value_text:
        feed = feed.withColumn("reading_value_text", F.col("reading_value"))
        keep.append("reading_value_text")
    return ops.curate_readings(feed, channel_codes(spark, tables), quality_codes(spark, tables),
                               run_date, labels, keep=keep)


def curated_rows(spark: SparkSession, tables: str, run_date: dt.date | None = None,
                 labels: list[str] | None = None) -> DataFrame:
    """The rows the curation job writes: 19 columns, repeated lines repeated."""
    return curated_lines(spark, tables, run_date, labels).select(*CURATED_COLUMNS)


def all_channel_rows(spark: SparkSession, tables: str,
                     run_date: dt.date | None = None) -> DataFrame:
    """Curated rows keeping every labelled channel."""
    labels = ops.all_channel_labels(channel_codes(spark, tables))
    return curated_rows(spark, tables, run_date, labels)


def quarantine_meter_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Write clean curated lines and those whose time or value cannot be read to their own tables.

    Returns the quarantined lines with the reason.
    """
    # Both tables come from one stored pass, so that the whole feed is shuffled only once.
    checked = materialize(ops.quarantine_reasons(
        curated_lines(spark, tables, distinct=True, keep_value_text=True)), "checked-readings")
    materialize(checked.where(F.col("reason").isNull()).drop("reason", "reading_value_text"),
                "clean-readings")
    return materialize(checked.where(F.col("reason").isNotNull()).select(
        "feed_file", "line_no", "meter_id", "reading_time",
        F.col("reading_value_text").alias("reading_value"), "reason"), "quarantined-readings")


def pivot_meter_channels(spark: SparkSession, tables: str) -> DataFrame:
    """Delivered and received energy side by side per meter, service point, day and time."""
    return readings.pivot_channels(curated_rows(spark, tables), ops.ENERGY_LABELS)


def pivot_all_channels(spark: SparkSession, tables: str) -> DataFrame:
    """Every labelled channel side by side per meter, service point, day and time."""
    labels = ops.all_channel_labels(channel_codes(spark, tables))
    return readings.pivot_channels(curated_rows(spark, tables, labels=labels), labels)


def latest_meter_readings(spark: SparkSession, tables: str) -> DataFrame:
    """The most recently landed reading of every meter, channel and interval."""
    return readings.latest_readings(curated_lines(spark, tables))


def _latest(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    """The latest readings with their key and just these ``columns``."""
    return readings.latest_readings(curated_lines(spark, tables), only=list(columns))


def daily_energy_by_meter(spark: SparkSession, tables: str) -> DataFrame:
    return readings.daily_energy(_latest(spark, tables, "reading_value", "reading_quality_desc"))


def net_energy_by_meter_day(spark: SparkSession, tables: str) -> DataFrame:
    return readings.net_energy(daily_energy_by_meter(spark, tables))


def hourly_energy_by_account(spark: SparkSession, tables: str) -> DataFrame:
    return readings.hourly_energy_by_account(_latest(spark, tables, "account_number", "reading_value"))


def hourly_load_profile(spark: SparkSession, tables: str) -> DataFrame:
    return readings.hourly_load_profile(_latest(spark, tables, "reading_value"))


def interval_completeness(spark: SparkSession, tables: str) -> DataFrame:
    return readings.interval_completeness(_latest(spark, tables))


def meter_silence_gaps(spark: SparkSession, tables: str, max_idle_seconds: float = 1800) -> DataFrame:
    return readings.meter_silence_gaps(_latest(spark, tables), max_idle_seconds)


def top_meters_by_energy(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    return readings.top_meters_by_energy(daily_energy_by_meter(spark, tables), k)


def meter_reading_extremes(spark: SparkSession, tables: str) -> DataFrame:
    return readings.reading_extremes(all_channel_rows(spark, tables))


def estimate_share_by_day(spark: SparkSession, tables: str) -> DataFrame:
    return readings.estimate_share_by_day(curated_rows(spark, tables))


def late_readings_by_file(spark: SparkSession, tables: str, min_days: int = 2) -> DataFrame:
    return readings.late_readings_by_file(curated_lines(spark, tables, distinct=True), min_days)


def fill_missing_intervals(spark: SparkSession, tables: str, max_gap_seconds: int = 14_400) -> DataFrame:
    latest = _latest(spark, tables, "reading_value", "reading_quality_desc")
    return readings.fill_missing_intervals(latest, max_gap_seconds)


def reading_value_outliers(spark: SparkSession, tables: str, z_limit: float = 4.0) -> DataFrame:
    return readings.reading_value_outliers(_latest(spark, tables, "reading_value"), z_limit)


def meter_usage_trend(spark: SparkSession, tables: str) -> DataFrame:
    return readings.usage_trend(daily_energy_by_meter(spark, tables))


def approx_distinct_meters_by_day(spark: SparkSession, tables: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct meters per reading day of the curated rows (HyperLogLog++)."""
    return curated_rows(spark, tables).groupBy("reading_date").agg(
        F.approx_count_distinct("meter_id", rsd).alias("meters"))


def approx_reading_quantiles(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 99th percentile of readable values per channel, exact counts."""
    value = F.col("reading_value")
    rows = all_channel_rows(spark, tables).where(value.isNotNull() & ~F.isnan(value))
    q = F.percentile_approx(value, [0.5, 0.99], accuracy)
    return rows.groupBy("reading_type_desc").agg(
        F.count(F.lit(1)).alias("readings"), q.alias("__q")).select(
        "reading_type_desc", "readings", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p99"))


def service_point_meter_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Meters linked through shared service points or accounts, with their group and its size."""
    return graph.meter_groups(meter_feed(spark, tables))


def meter_load_clusters(spark: SparkSession, tables: str, k: int = 4) -> DataFrame:
    """Meters grouped by the shape of their hourly delivered-energy profile."""
    return profiles.cluster_load_shapes(hourly_load_profile(spark, tables), k)


def monthly_account_billing(spark: SparkSession, tables: str) -> DataFrame:
    """Energy, peak and estimated share per account and month, with short gaps filled."""
    latest = readings.latest_readings(curated_lines(spark, tables), ["service_multiplier"])
    return billing.monthly_account_billing(latest)


def energy_changes_between_runs(spark: SparkSession, tables: str,
                                earlier_run: dt.datetime = dt.datetime(2025, 4, 1)) -> DataFrame:
    """Past days whose energy differs from what a run at ``earlier_run`` would have given."""
    return revisions.energy_changes(curated_lines(spark, tables), earlier_run)


def meter_exchange_timeline(spark: SparkSession, tables: str) -> DataFrame:
    """The meters of every service point in order, with their overlaps."""
    return service_points.exchange_timeline(meter_feed(spark, tables))


def meter_master_history(spark: SparkSession, tables: str) -> DataFrame:
    """Write the service point, account and multiplier of every meter over time as a table."""
    return materialize(service_points.master_history(meter_feed(spark, tables)), "meter-history")


def midnights(first: dt.date, last: dt.date) -> list[dt.datetime]:
    return [dt.datetime.combine(first, dt.time()) + dt.timedelta(days=i)
            for i in range((last - first).days + 1)]


def daily_meter_state(spark: SparkSession, tables: str,
                      cutoffs: list[dt.datetime] | None = None) -> DataFrame:
    """The reading in force of every meter and channel at each cutoff, by default at midnights."""
    labels = ops.all_channel_labels(channel_codes(spark, tables))
    latest = readings.latest_readings(curated_lines(spark, tables, labels=labels),
                                      only=["reading_value", "reading_quality_desc"])
    return snapshots.readings_in_force(latest, cutoffs or midnights(dt.date(2025, 1, 2),
                                                                    dt.date(2025, 4, 1)))


def rolling_active_meters(spark: SparkSession, tables: str) -> DataFrame:
    """Store a summary of each day's meters, and estimate weeks and months from the summaries."""
    summaries = materialize(snapshots.daily_meter_summaries(curated_rows(spark, tables)),
                            "daily-meters")
    return snapshots.active_meters(summaries, {"meters_7": 7, "meters_30": 30})


def coincident_peak_by_account(spark: SparkSession, tables: str, peaks: int = 5) -> DataFrame:
    """Each account's share of the hours in which all customers together drew most energy.

    Outliers are left out, as one faulty reading would otherwise make its hour a peak.
    """
    usual = readings.without_outliers(
        _latest(spark, tables, "account_number", "reading_value"), [ops.DELIVERED])
    return demand.coincident_peaks(
        materialize(readings.hourly_energy_by_account(usual), "account-hours"), peaks)


def hourly_load_forecast(spark: SparkSession, tables: str,
                         start: dt.datetime = dt.datetime(2025, 3, 18)) -> DataFrame:
    """Every account's expected energy per hour of the week from ``start``, known at that time.

    Lines that land at ``start`` or later have no influence.
    """
    landed = curated_lines(spark, tables).where(F.col("landed_at") < F.lit(utc_instant(start)))
    hourly = readings.hourly_energy_by_account(readings.latest_readings(landed))
    return demand.hourly_forecast(hourly, start)


def similar_load_days(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """For every complete meter-day, the days whose load shape is most similar."""
    return similar_days.similar_load_days(_latest(spark, tables, "reading_value"), k)
