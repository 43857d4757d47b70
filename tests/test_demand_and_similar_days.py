"""System peaks, hourly forecasts, products bought together and similar load days."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakecurate.operators import demand
from lakecurate.plans import meters
from lakecurate.session import materialize

UTC = dt.timezone.utc
HOURLY = "account_key string, hour_start timestamp, energy double"


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def test_peaks_take_one_hour_a_day_and_the_earlier_of_equal_ones(spark):
    rows = [("a", at("2025-01-01 10:00"), 6.0), ("b", at("2025-01-01 10:00"), 2.0),
            ("b", at("2025-01-01 11:00"), 8.0), ("a", at("2025-01-02 09:00"), 8.0),
            ("b", at("2025-01-03 09:00"), 8.0), ("c", at("2025-01-03 10:00"), 1.0)]
    hourly = spark.createDataFrame(rows, HOURLY)
    found = {r[0]: tuple(r[1:]) for r in demand.coincident_peaks(hourly, 2).collect()}
    assert found == {"a": (14.0, 0.875), "b": (2.0, 0.125), "c": (0.0, 0.0)}
    idle = demand.coincident_peaks(hourly.withColumn("energy", F.lit(0.0))).collect()
    assert {tuple(r)[1:] for r in idle} == {(0.0, None)}
    assert demand.coincident_peaks(hourly.limit(0)).collect() == []


def test_forecast_uses_medians_of_the_hour_and_nothing_later(spark):
    rows = [("a", at(f"2025-01-0{d} 05:00"), v) for d, v in ((1, 1.0), (2, 2.0), (3, 9000.0))]
    rows += [("a", at("2025-01-03 06:00"), 4.0), ("a", at("2025-01-04 05:00"), 77.0),
             ("late", at("2025-01-04 00:00"), 1.0), ("b", at("2025-01-01 00:00"), float("inf"))]
    found = demand.hourly_forecast(spark.createDataFrame(rows, HOURLY), dt.datetime(2025, 1, 4), 30)
    energy = {(r[0], r[1]): r[2] for r in found.collect()}
    assert len(energy) == 60 and {k[0] for k in energy} == {"a", "b"}
    assert [energy["a", dt.datetime(2025, 1, 4, h)] for h in (4, 5, 6)] == [3.0, 2.0, 4.0]
    assert energy["a", dt.datetime(2025, 1, 5, 5)] == 2.0
    assert energy["b", dt.datetime(2025, 1, 4)] == 0.0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_is_better_than_mean_profiles(spark, data_root, folder):
    tables, start = f"{data_root}/{folder}", at("2025-03-18 00:00")
    actual = meters.hourly_energy_by_account(spark, tables).select(
        "account_key", "hour_start", F.col("energy").alias("actual"))
    past = actual.where(F.col("hour_start") < start)
    hour = F.hour("hour_start").alias("hour")
    profile = past.groupBy("account_key", hour).agg(F.avg("actual").alias("profile"))
    overall = past.groupBy("account_key").agg(F.avg("actual").alias("overall"))
    judged = meters.hourly_load_forecast(spark, tables).join(
        actual, ["account_key", "hour_start"]).withColumn("hour", F.hour("hour_start")).join(
        profile, ["account_key", "hour"], "left").join(overall, "account_key", "left")
    ours, plain = judged.agg(
        F.avg(F.abs(F.col("energy") - F.col("actual"))),
        F.avg(F.abs(F.coalesce("profile", "overall") - F.col("actual")))).first()
    assert ours <= plain


READINGS = ("meter_id string, reading_type_desc string, reading_timestamp timestamp, "
            "reading_value double")


def hourly_readings(spark, days: dict) -> object:
    return spark.createDataFrame(
        [(meter, "KWH_DEL", at(f"{day} 00:00") + dt.timedelta(hours=h), float(v))
         for (meter, day), values in days.items() for h, v in enumerate(values)], READINGS)


def check_neighbours(shapes: dict, found: list, k: int) -> float:
    """The share of true neighbours found; every row must show an exact, correctly ranked pair."""
    keys = sorted(shapes)
    units = np.array([shapes[x] for x in keys], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    similarity = units @ units.T
    np.fill_diagonal(similarity, -2)
    position = {x: i for i, x in enumerate(keys)}
    best = np.sort(similarity, axis=1)[:, ::-1][:, :min(k, len(keys) - 1)]
    rows: dict = {}
    for meter, day, rank, other, other_day, value in found:
        here, there = position[meter, str(day)], position[other, str(other_day)]
        assert here != there and value == pytest.approx(similarity[here, there], abs=1e-9)
        rows.setdefault(here, {})[rank] = (value, there)
    hits = 0
    for here, ranked in rows.items():
        values = [ranked[r][0] for r in range(1, len(ranked) + 1)]
        assert values == sorted(values, reverse=True) and len(values) <= k
        assert len({there for _, there in ranked.values()}) == len(values)
        hits += sum(v >= best[here, -1] - 1e-6 for v in values)
    return hits / best.size


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_most_similar_stored_days_are_found(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    hourly = meters.latest_meter_readings(spark, tables).where(
        "reading_type_desc = 'KWH_DEL' AND NOT isnan(reading_value)").groupBy(
        "meter_id", F.to_date("reading_timestamp").alias("day"),
        F.hour("reading_timestamp").alias("hour")).agg(F.sum("reading_value").alias("energy"))
    sums: dict = {}
    for meter, day, hour, energy in hourly.collect():
        sums.setdefault((meter, str(day)), {})[hour] = energy
    shapes = {key: [day[h] for h in range(24)] for key, day in sums.items()
              if len(day) == 24 and any(day.values())}
    found = meters.similar_load_days(spark, tables).collect()
    assert len(found) == 5 * len(shapes)
    assert check_neighbours(shapes, found, 5) >= 0.9
