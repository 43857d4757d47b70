"""Cluster metric samples: alarm windows, idle spans, lifetimes, lateness and estimates.

These re-aim two cluster-management rules at data: the scaling alarms, which average free memory
over five-minute windows and compare it with 15% and 75%, and the idle watchdog, which reports a
cluster that ran no application for longer than 30 minutes.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecurate.operators.sequences import gaps_longer_than, with_previous
from lakecurate.session import utc_instant

MEMORY_METRIC = "YARNMemoryAvailablePercentage"
ACTIVITY_METRIC = "AppsRunning"

# Defaults of the scaling alarms: window length in seconds and the low and high thresholds.
ALARM_PERIOD_SECONDS = 300
ALARM_LOW = 15.0
ALARM_HIGH = 75.0
# Default of the idle watchdog, in seconds.
MAX_IDLE_SECONDS = 1800


def _window_start(time_col: str, period_seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``time_col``."""
    micros = F.unix_micros(F.col(time_col).cast("timestamp"))
    size = F.lit(period_seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, size))


def memory_samples(metrics: DataFrame) -> DataFrame:
    return metrics.where(F.col("metric_name") == F.lit(MEMORY_METRIC))


def window_averages(metrics: DataFrame, period_seconds: int = ALARM_PERIOD_SECONDS) -> DataFrame:
    """Per cluster and window of free-memory samples: samples, mean, min and max value."""
    rows = memory_samples(metrics).withColumn("window_start",
                                              _window_start("sampled_at", period_seconds))
    return rows.groupBy("cluster_id", "window_start").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("value").alias("avg_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"))


def classify_windows(averages: DataFrame, period_seconds: int = ALARM_PERIOD_SECONDS,
                     low: float = ALARM_LOW, high: float = ALARM_HIGH) -> DataFrame:
    """Keep windows whose average is strictly below ``low`` (LOW) or above ``high`` (HIGH)."""
    avg = F.col("avg_value")
    alert = F.when(avg < F.lit(low), F.lit("LOW")).when(avg > F.lit(high), F.lit("HIGH"))
    return (averages.withColumn("alert", alert).where(F.col("alert").isNotNull())
            .select("cluster_id", "window_start",
                    (F.col("window_start") + F.expr(f"INTERVAL {period_seconds} SECONDS"))
                    .alias("window_end"),
                    "avg_value", "alert"))


def window_threshold_alerts(metrics: DataFrame, period_seconds: int = ALARM_PERIOD_SECONDS,
                            low: float = ALARM_LOW, high: float = ALARM_HIGH) -> DataFrame:
    """Windows of a cluster whose mean free memory breaches a threshold."""
    return classify_windows(window_averages(metrics, period_seconds), period_seconds, low, high)


def alert_episodes(alerts: DataFrame, period_seconds: int = ALARM_PERIOD_SECONDS) -> DataFrame:
    """Merge runs of back-to-back alert windows of the same kind into episodes.

    A window starts a new episode unless the same cluster's previous alert window of the same
    kind began exactly one period earlier. Episode ids are the running count of starts, taken per
    (cluster, alert) over the small alert table.
    """
    keys = ["cluster_id", "alert"]
    paired = with_previous(alerts.select(*keys, "window_start", "window_end", "avg_value"),
                           keys, "window_start")
    starts = (F.col("prev_window_start").isNull()
              | (F.unix_micros("window_start") - F.unix_micros("prev_window_start")
                 != F.lit(period_seconds * 1_000_000)))
    flagged = paired.withColumn("__start", F.when(starts, F.col("window_start")))
    w = Window.partitionBy(*keys).orderBy("window_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    tagged = flagged.withColumn("episode_start", F.max("__start").over(w))
    worst = F.when(F.col("alert") == "LOW", F.min("avg_value")).otherwise(F.max("avg_value"))
    return tagged.groupBy(*keys, "episode_start").agg(
        F.max("window_end").alias("episode_end"),
        F.count(F.lit(1)).alias("windows"),
        worst.alias("worst_value"))


def activity_times(metrics: DataFrame) -> DataFrame:
    """Distinct sample times per cluster at which at least one application was running."""
    return (metrics.where((F.col("metric_name") == F.lit(ACTIVITY_METRIC)) & (F.col("value") > 0))
            .select("cluster_id", F.col("sampled_at").cast("timestamp").alias("sampled_at"))
            .distinct())


def idle_gaps(metrics: DataFrame, max_idle_seconds: float = MAX_IDLE_SECONDS,
              as_of=None) -> DataFrame:
    """Spans between consecutive activity times longer than ``max_idle_seconds``.

    With ``as_of`` each cluster's last activity also opens a span ending at ``as_of``.
    """
    activity = activity_times(metrics)
    gaps = gaps_longer_than(activity, ["cluster_id"], "sampled_at", max_idle_seconds,
                            "idle_start", "idle_end", "idle_seconds")
    if as_of is None:
        return gaps
    closing = activity.groupBy("cluster_id").agg(F.max("sampled_at").alias("idle_start")) \
        .withColumn("idle_end", F.lit(utc_instant(as_of)))
    seconds = (F.unix_micros("idle_end") - F.unix_micros("idle_start")) / 1e6
    closing = closing.withColumn("idle_seconds", seconds).where(
        F.col("idle_seconds") > F.lit(float(max_idle_seconds)))
    return gaps.unionByName(closing)


def idle_time_share(metrics: DataFrame, max_idle_seconds: float = MAX_IDLE_SECONDS) -> DataFrame:
    """Per active cluster: first and last activity, span, idle seconds and share, gap count."""
    activity = activity_times(metrics)
    life = activity.groupBy("cluster_id").agg(F.min("sampled_at").alias("first_active"),
                                              F.max("sampled_at").alias("last_active"))
    gaps = gaps_longer_than(activity, ["cluster_id"], "sampled_at", max_idle_seconds,
                            "idle_start", "idle_end", "idle_seconds")
    idle = gaps.groupBy("cluster_id").agg(F.sum("idle_seconds").alias("idle_seconds"),
                                          F.count(F.lit(1)).alias("gaps"))
    span = (F.unix_micros("last_active") - F.unix_micros("first_active")) / 1e6
    out = life.join(idle, "cluster_id", "left").select(
        "cluster_id", "first_active", "last_active", span.alias("span_seconds"),
        F.coalesce("idle_seconds", F.lit(0.0)).alias("idle_seconds"),
        F.coalesce("gaps", F.lit(0)).cast("bigint").alias("gaps"))
    share = F.when(F.col("span_seconds") != 0, F.col("idle_seconds") / F.col("span_seconds"))
    return out.withColumn("idle_share", share)


def cluster_lifetimes(metrics: DataFrame) -> DataFrame:
    """Per cluster and metric: first and last sample, distinct sample times, all-NULL times."""
    per_time = metrics.groupBy("cluster_id", "metric_name", "sampled_at").agg(
        F.count("value").alias("__values"))
    per_metric = per_time.groupBy("cluster_id", "metric_name").agg(
        F.min("sampled_at").alias("first_sample"),
        F.max("sampled_at").alias("last_sample"),
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("__values") == 0).alias("null_values"))
    lifetime = (F.unix_micros("last_sample") - F.unix_micros("first_sample")) / 1e6
    return per_metric.withColumn("lifetime_seconds", lifetime)


def late_metric_samples(metrics: DataFrame, limit_seconds: float = 600) -> DataFrame:
    """Per cluster and metric: rows, rows delayed more than ``limit_seconds``, largest delay."""
    delay = (F.unix_micros("received_at") - F.unix_micros("sampled_at")) / 1e6
    return (metrics.withColumn("__delay", delay)
            .groupBy("cluster_id", "metric_name")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_if(F.col("__delay") > F.lit(float(limit_seconds))).alias("late_rows"),
                 F.max("__delay").alias("max_delay")))


SAMPLE_COLUMNS = ["cluster_id", "metric_name", "sampled_at", "value", "unit", "received_at"]


def dedup_metric_samples(metrics: DataFrame) -> DataFrame:
    """One sample per cluster, metric and time: earliest received, then smallest value, then
    unit (NULLs last). A struct minimum keeps this a map-side-combined aggregation."""
    keys = ["cluster_id", "metric_name", "sampled_at"]
    pick = F.min(F.struct(
        F.col("received_at"), F.col("value").isNull(), F.col("value"),
        F.col("unit").isNull(), F.col("unit"))).alias("__kept")
    kept = metrics.groupBy(*keys).agg(pick)
    return kept.select(*keys, F.col("__kept.value").alias("value"),
                       F.col("__kept.unit").alias("unit"),
                       F.col("__kept.received_at").alias("received_at"))


def approx_memory_percentiles(metrics: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile of free memory per cluster from a mergeable quantile sketch."""
    rows = memory_samples(metrics).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.95], accuracy)
    return rows.groupBy("cluster_id").agg(q.alias("__q")).select(
        "cluster_id", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p95"))


def replay_scaling(averages: DataFrame, min_nodes: int, max_nodes: int, step: int = 1,
                   low: float = ALARM_LOW, high: float = ALARM_HIGH) -> DataFrame:
    """Per cluster and window, the node count after it if every alarm moved it by ``step``.

    Little free memory adds nodes and much removes them, between the two limits. A limit makes each
    count depend on the one before, so a cluster's windows are walked in order; they are few.
    """

    def walk(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("window_start")
        counts, nodes = [], min_nodes
        for move in series["move"]:
            nodes = min(max(nodes + step * move, min_nodes), max_nodes)
            counts.append(nodes)
        counts = pd.Series(counts, index=series.index, dtype="int32")
        return pd.DataFrame({
            "cluster_id": series["cluster_id"], "window_start": series["window_start"],
            "nodes": counts, "change": counts.diff().fillna(counts - min_nodes).astype("int32")})

    avg = F.col("avg_value")
    move = F.when(avg < F.lit(low), 1).when(avg > F.lit(high), -1).otherwise(0)
    return averages.select("cluster_id", "window_start", move.alias("move")).groupBy(
        "cluster_id").applyInPandas(
        walk, "cluster_id string, window_start timestamp, nodes int, change int")
