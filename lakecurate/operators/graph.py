"""Connected groups of meters linked through shared service points or accounts.

Meters are never paired with each other directly (a busy account would produce a quadratic
number of pairs). Every meter is linked to the smallest meter of each of its hubs (service points
and accounts), and the links' connected components are the groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecurate.functions.parsing import account_key
from lakecurate.operators.components import connected_components
from lakecurate.session import materialize


def meter_hub_links(feed: DataFrame) -> DataFrame:
    """Distinct (meter_id, hub) links from detail lines: service point 'S|...' and account 'A|...'."""
    rows = feed.where((F.col("record_type") == "D") & F.col("meter_id").isNotNull())
    by_point = rows.where(F.col("service_point_id").isNotNull()).select(
        "meter_id", F.concat(F.lit("S|"), F.col("service_point_id")).alias("hub"))
    keyed = rows.select("meter_id", account_key("account_number").alias("__acct"))
    by_account = keyed.where(F.col("__acct").isNotNull()).select(
        "meter_id", F.concat(F.lit("A|"), F.col("__acct")).alias("hub"))
    return by_point.unionByName(by_account).distinct()


def meter_groups(feed: DataFrame) -> DataFrame:
    """Per meter: group_id (smallest meter id of its connected group) and group_size."""
    links = materialize(meter_hub_links(feed), "meter-hubs")
    smallest = materialize(links.groupBy("hub").agg(F.min("meter_id").alias("first_meter")),
                           "hub-meters")
    groups = connected_components(links.join(smallest, "hub"), "meter_id", "first_meter")
    meters = feed.where((F.col("record_type") == "D") & F.col("meter_id").isNotNull()) \
        .select("meter_id").distinct()
    labels = meters.join(groups, F.col("meter_id") == F.col("node"), "left").select(
        "meter_id", F.coalesce("component", "meter_id").alias("group_id"))
    sizes = materialize(labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")),
                        "meter-group-sizes")
    return labels.join(sizes, "group_id").select("meter_id", "group_id", "group_size")
