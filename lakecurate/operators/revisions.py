"""What changed between two states of the meter feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecurate.operators.feed import ENERGY_LABELS
from lakecurate.operators.readings import INTERVAL_KEY
from lakecurate.session import utc_instant


def energy_changes(curated_lines: DataFrame, earlier_run: dt.datetime) -> DataFrame:
    """Per meter, day and energy channel: intervals that a run at ``earlier_run`` saw differently.

    One aggregation finds the latest line of every interval twice, once among the lines landed
    before the earlier run and once among all, so the feed is read once and nothing is joined. An
    interval counts as added or removed when only the later or only the earlier state has a usable
    value for it. Only days before the earlier run's date are compared, and unchanged ones left out.
    """
    run = F.lit(utc_instant(earlier_run))
    line = F.struct("landed_at", "feed_file", "line_no", "reading_value")
    rows = curated_lines.where(
        F.col("meter_id").isNotNull() & F.col("reading_type_desc").isin(ENERGY_LABELS)
        & (F.to_date("reading_timestamp") < F.to_date(run)))
    states = rows.groupBy(*INTERVAL_KEY).agg(
        F.max(F.when(F.col("landed_at") < run, line)).alias("before"), F.max(line).alias("after"))

    def usable(state: str):
        value = F.col(f"{state}.reading_value")
        return F.when(~F.isnan(value), value)

    before, after = F.col("value_before"), F.col("value_after")
    days = states.select(
        "meter_id", F.to_date("reading_timestamp").alias("reading_day"), "reading_type_desc",
        usable("before").alias("value_before"), usable("after").alias("value_after")).groupBy(
        "meter_id", "reading_day", "reading_type_desc").agg(
        F.count_if(before.isNull() & after.isNotNull()).alias("added"),
        F.count_if(before.isNotNull() & after.isNull()).alias("removed"),
        F.count_if(before != after).alias("changed"),
        F.sum(before).alias("energy_before"), F.sum(after).alias("energy_after"))
    return days.where("added + removed + changed > 0")
