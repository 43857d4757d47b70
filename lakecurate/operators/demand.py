"""System peaks with each account's share, and hourly forecasts of delivered energy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecurate.session import utc_instant

HOURS_PER_DAY = 24


def coincident_peaks(hourly: DataFrame, peaks: int = 5) -> DataFrame:
    """Each account's energy in the hours of highest system load, and its share of that load.

    ``hourly`` holds account_key, hour_start and energy; store it first, as it is read three times.
    Every day offers its highest hour, and the ``peaks`` highest of these count. Earlier hours win
    ties. Accounts without energy in those hours get 0.
    """
    system = hourly.groupBy("hour_start").agg(F.sum("energy").alias("load"))
    # The smallest negated load is the highest load, and among equals the earliest hour.
    highest = F.min(F.struct((-F.col("load")).alias("negated_load"), "hour_start"))
    top = (system.groupBy(F.to_date("hour_start")).agg(highest.alias("hour")).select("hour.*")
           .orderBy("negated_load", "hour_start").limit(peaks))
    total = top.agg(F.sum(-F.col("negated_load"))).scalar()
    accounts = hourly.join(F.broadcast(top), "hour_start", "left").groupBy("account_key").agg(
        F.coalesce(F.sum(F.when(F.col("negated_load").isNotNull(), F.col("energy"))), F.lit(0.0))
        .alias("peak_energy"))
    return accounts.withColumn("total", total).select(
        "account_key", "peak_energy",
        F.when(F.col("total") != 0, F.col("peak_energy") / F.col("total")).alias("peak_share"))


def hourly_forecast(hourly: DataFrame, start: dt.datetime, hours: int = 168) -> DataFrame:
    """Forecast every account's energy for each of the ``hours`` hours from ``start`` on.

    The forecast is the account's median at that hour of the day before ``start``, or its median
    over all hours where it has none. Medians keep the absolute error small and ignore the faulty
    readings, a thousand times too high, that would spoil a mean. An account whose energy was never
    finite gets 0.
    """
    begin = F.lit(utc_instant(start))
    finite = F.when(F.abs("energy") < float("inf"), F.col("energy"))
    history = hourly.where(F.col("hour_start") < begin).select(
        "account_key", F.hour("hour_start").alias("hour"), finite.alias("energy"))
    usual = history.groupBy("account_key").agg(
        F.coalesce(F.median("energy"), F.lit(0.0)).alias("overall"),
        F.array(*[F.median(F.when(F.col("hour") == h, F.col("energy")))
                  for h in range(HOURS_PER_DAY)]).alias("by_hour"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(hours - 1)))
    hour_start = F.date_trunc("hour", begin) + F.make_dt_interval(hours=F.col("ahead"))
    return usual.withColumn("ahead", ahead).withColumn("hour_start", hour_start).select(
        "account_key", "hour_start",
        F.coalesce(F.get("by_hour", F.hour("hour_start")), F.col("overall")).alias("energy"))
