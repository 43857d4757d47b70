"""Monthly billing figures per customer account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecurate.functions.parsing import account_key, parse_double
from lakecurate.operators.feed import DELIVERED, RECEIVED
from lakecurate.operators.readings import ESTIMATE, complete_intervals


def multiplier(text: Column | str) -> Column:
    """The factor from register value to energy; text that is no number counts as 1."""
    number = parse_double(text)
    return F.when(number.isNull() | F.isnan(number), F.lit(1.0)).otherwise(number)


def monthly_account_billing(latest: DataFrame, max_gap_seconds: int = 14_400) -> DataFrame:
    """Per account and month: energy, the account's peak over all its meters, and row counts.

    ``latest`` are latest readings that keep ``service_multiplier``. Short gaps are filled first,
    with the account and multiplier of the reading before the gap. Values are summed per account
    and time before months are formed, so an account with very many meters is pre-aggregated, and
    its peak is one moment for all of them. The earliest of several equal peaks counts.
    """
    rows = complete_intervals(latest, max_gap_seconds, ["account_number", "service_multiplier"])
    rows = rows.withColumns({
        "account_key": account_key("account_number"),
        "energy": F.col("reading_value") * multiplier("service_multiplier"),
    }).where(F.col("account_key").isNotNull())

    def energy_of(label: str) -> Column:
        return F.sum(F.when(F.col("reading_type_desc") == label, F.col("energy")))

    moments = rows.groupBy("account_key", "reading_timestamp").agg(
        energy_of(DELIVERED).alias("delivered"), energy_of(RECEIVED).alias("received"),
        F.count(F.lit(1)).alias("intervals"),
        F.count_if(F.col("reading_quality_desc") == ESTIMATE).alias("estimated"))
    peak = F.max(F.when(F.col("delivered").isNotNull(), F.struct(
        F.col("delivered").alias("energy"), (-F.unix_micros("reading_timestamp")).alias("before"))))
    months = moments.groupBy(
        "account_key", F.to_date(F.date_trunc("month", "reading_timestamp")).alias("month")).agg(
        F.coalesce(F.sum("delivered"), F.lit(0.0)).alias("delivered"),
        F.coalesce(F.sum("received"), F.lit(0.0)).alias("received"),
        peak.alias("peak"), F.sum("intervals").alias("intervals"),
        F.sum("estimated").alias("estimated"))
    return months.select(
        "account_key", "month", "delivered", "received", F.col("peak.energy").alias("peak_energy"),
        F.timestamp_micros(-F.col("peak.before")).alias("peak_at"), "intervals", "estimated")
