"""Billing, revisions, meter exchanges, snapshots, sessions and level shifts on small built rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakecurate.operators import (billing, metrics, readings, revisions, service_points,
                                  snapshots)
from lakecurate.plans import meters

UTC = dt.timezone.utc


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def frame(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


LATEST = ("meter_id string, reading_type_desc string, reading_timestamp timestamp, "
          "reading_value double, reading_quality_desc string, account_number string, "
          "service_multiplier string")


def test_billing_peak_over_meters_ties_and_multipliers(spark):
    rows = [
        # Two meters of one account, written differently; the peak is the moment both draw most.
        # The hour between A's readings is filled with 3.75, 3.5 and 3.25.
        ("A", "KWH_DEL", at("2025-01-05 10:00"), 4.0, "Actual", "007", "1"),
        ("A", "KWH_DEL", at("2025-01-05 11:00"), 3.0, "Actual", "007", None),
        ("B", "KWH_DEL", at("2025-01-05 11:00"), 2.0, "Estimate", " 7 ", "NaN"),
        # An equal peak later in the month does not move the first one.
        ("B", "KWH_DEL", at("2025-01-06 11:00"), 0.5, "Actual", "7", "10"),
        # A gap of two intervals takes account and multiplier from the reading before it.
        ("C", "KWH_REC", at("2025-02-01 00:00"), 1.0, "Actual", "7", "40"),
        ("C", "KWH_REC", at("2025-02-01 00:45"), 4.0, "Actual", "8", "1"),
        ("D", "KWH_DEL", at("2025-02-01 00:45"), 9.0, "Actual", None, "1"),
    ]
    found = {(r[0], str(r[1])): tuple(r[2:]) for r in billing.monthly_account_billing(
        frame(spark, LATEST, rows)).collect()}
    naive = {k: tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r)
             for k, r in found.items()}
    assert naive == {
        ("7", "2025-01-01"): (24.5, 0.0, 5.0, dt.datetime(2025, 1, 5, 11), 7, 4),
        ("7", "2025-02-01"): (0.0, 40.0 + 80.0 + 120.0, None, None, 3, 2),
        ("8", "2025-02-01"): (0.0, 4.0, None, None, 1, 0)}


def test_energy_changes_name_added_removed_and_changed_intervals(spark):
    early, late = at("2025-03-01 00:00"), at("2025-05-01 00:00")

    def line(minute, landed, value, day="2025-02-01"):
        return ("M", "KWH_DEL", at(f"{day} 00:{minute}"), value, landed, "f", 1)

    rows = [line(15, early, 1.0), line(15, late, 2.0), line(30, early, 5.0), line(30, late, None),
            line(45, late, 7.0), line(15, early, 3.0, "2025-02-02"),
            line(15, late, 3.0, "2025-02-02"), line(15, late, 3.0, "2025-04-01"),
            line(15, late, float("nan"), "2025-02-03")]
    found = revisions.energy_changes(frame(spark, (
        "meter_id string, reading_type_desc string, reading_timestamp timestamp, "
        "reading_value double, landed_at timestamp, feed_file string, line_no long"), rows),
        dt.datetime(2025, 4, 1)).collect()
    assert [tuple(r) for r in found] == [
        ("M", dt.date(2025, 2, 1), "KWH_DEL", 1, 1, 1, 6.0, 9.0)]


def test_a_meter_inside_the_time_of_an_older_one_overlaps(spark):
    rows = [("D", "S", meter, time) for meter, times in {
        "old": ("20250101000000", "20250301000000"), "short": ("20250110000000", "20250111000000"),
        "new": ("20250228000000", "20250401000000")}.items() for time in times]
    found = {r["meter_id"]: (r["position"], r["previous_meter_id"], r["overlap_seconds"])
             for r in service_points.exchange_timeline(frame(spark, (
                 "record_type string, service_point_id string, meter_id string, "
                 "reading_time string"), rows)).collect()}
    assert found == {"old": (1, None, None), "short": (2, "old", 86_400),
                     "new": (3, "short", 86_400)}


def test_scaling_stops_at_its_limits(spark):
    values = [10, 10, 50, 90, 90, 90, None, 10]
    rows = [("c", at(f"2025-01-01 00:{5 * i:02}"), v and float(v)) for i, v in enumerate(values)]
    found = metrics.replay_scaling(frame(
        spark, "cluster_id string, window_start timestamp, avg_value double", rows), 2, 3)
    assert [tuple(r)[2:] for r in found.orderBy("window_start").collect()] == [
        (3, 1), (3, 0), (3, 0), (2, -1), (2, 0), (2, 0), (2, 0), (3, 1)]


def test_open_idle_spans_end_at_the_given_time(spark):
    rows = [("a", "AppsRunning", at("2025-01-01 10:00"), 1.0),
            ("a", "AppsRunning", at("2025-01-01 11:00"), 1.0),
            ("b", "AppsRunning", at("2025-01-01 11:40"), 1.0)]
    samples = frame(spark, "cluster_id string, metric_name string, sampled_at timestamp, value double",
                    rows)
    spans = {(r["cluster_id"], r["idle_seconds"]) for r in metrics.idle_gaps(
        samples, as_of=dt.datetime(2025, 1, 1, 12, 10)).collect()}
    assert spans == {("a", 3600.0), ("a", 4200.0)}


def test_first_moment_at_or_after_a_time(spark):
    moments = [at(f"2025-01-0{d} 00:00") for d in range(1, 8)]
    times = [m + dt.timedelta(seconds=s) for m in moments for s in (-1, 0, 1)]
    found = frame(spark, "t timestamp", [(t,) for t in times]).select(
        "t", snapshots.first_at_or_after(F.col("t"), moments).alias("m")).collect()
    for row in found:
        later = [m.replace(tzinfo=None) for m in moments if m.replace(tzinfo=None) >= row["t"]]
        assert row["m"] == (later[0] if later else None)


def test_gap_completion_reads_the_feed_once(spark, small):
    filled = readings.fill_missing_intervals(meters.latest_meter_readings(spark, small))
    filled.collect()
    plan = filled._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan") == 1


def test_lines_are_merged_only_after_the_shuffle(spark, small):
    for report in (meters.derive_columns, meters.latest_meter_readings, meters.daily_energy_by_meter):
        plan = report(spark, small)._jdf.queryExecution().sparkPlan().toString()
        before_the_shuffle = plan[plan.rindex("Exchange" if "Exchange" in plan else "Repartition"):]
        assert "Aggregate" not in before_the_shuffle


def test_latest_readings_can_have_only_some_columns(spark, small):
    lines = meters.curated_lines(spark, small)
    some = readings.latest_readings(lines, only=["reading_value"])
    assert some.columns == [*readings.INTERVAL_KEY, "reading_value"]
    want = readings.latest_readings(lines).select(*some.columns)
    assert some.exceptAll(want).isEmpty() and want.exceptAll(some).isEmpty()


def test_snapshots_do_not_parse_times_for_every_cutoff(spark, small):
    plan = meters.daily_meter_state(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.count("yyyyMMddHHmmssZ") < 5
