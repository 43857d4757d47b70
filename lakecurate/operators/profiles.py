"""Load-shape clustering of meters and short-range forecasts of cluster memory."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecurate.operators.metrics import ALARM_HIGH, ALARM_LOW, ALARM_PERIOD_SECONDS
from lakecurate.session import checkpoint_root

HOURS = list(range(24))


def load_shapes(profile: DataFrame) -> DataFrame:
    """Per meter: 24 hourly shares of its mean daily delivered energy (missing hours are 0)."""
    wide = profile.groupBy("meter_id").pivot("hour_of_day", HOURS).agg(F.first("mean_energy"))
    cols = [F.coalesce(F.col(f"`{h}`"), F.lit(0.0)) for h in HOURS]
    total = sum(cols[1:], cols[0])
    shaped = wide.select("meter_id", total.alias("daily_energy"),
                         *[F.when(total > 0, c / total).otherwise(0.0).alias(f"h{h:02d}")
                           for h, c in zip(HOURS, cols)])
    return shaped


def cluster_load_shapes(profile: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Group meters with k-means on their normalized 24-hour load shape.

    Returns meter_id, load_cluster, peak_hour (hour with the largest share) and daily_energy
    (sum of the hourly means). k-means runs distributed in Spark ML on the per-meter vectors.
    """
    shapes = load_shapes(profile)
    features = VectorAssembler(inputCols=[f"h{h:02d}" for h in HOURS], outputCol="features")
    # k-means passes over the vectors many times; checkpoint them once to the shared folder so
    # each pass reads the small vector table instead of recomputing the profile.
    checkpoint_root(profile.sparkSession)
    vectors = features.transform(shapes).checkpoint()
    model = KMeans(k=k, seed=seed, featuresCol="features",
                   predictionCol="load_cluster").fit(vectors)
    clustered = model.transform(vectors)
    share_cols = [F.struct(F.col(f"h{h:02d}").alias("share"), F.lit(h).alias("hour"))
                  for h in HOURS]
    peak = F.greatest(*share_cols)["hour"]
    return clustered.select("meter_id", F.col("load_cluster").cast("int").alias("load_cluster"),
                            peak.cast("int").alias("peak_hour"), "daily_energy")


# A cluster without a window for longer than this has ended.
RUNNING_SECONDS = 1800


def memory_forecast(averages: DataFrame, fit_windows: int = 12, horizon: int = 3,
                    period_seconds: int = ALARM_PERIOD_SECONDS, low: float = ALARM_LOW,
                    high: float = ALARM_HIGH, running_seconds: int = RUNNING_SECONDS
                    ) -> DataFrame:
    """Forecast each running cluster's mean free memory for the next ``horizon`` windows.

    A cluster counts as running when its last window began at most ``running_seconds`` before the
    newest window of all clusters.

    A least-squares line is fitted to the cluster's last ``fit_windows`` window averages (time in
    window steps) and extended; forecasts are clipped to 0..100 percent and flagged LOW or HIGH
    when they cross the alarm thresholds.
    """
    rows = averages.where(F.col("avg_value").isNotNull())
    recent = Window.partitionBy("cluster_id").orderBy(F.col("window_start").desc())
    last = rows.withColumn("__age", F.row_number().over(recent)).where(
        F.col("__age") <= fit_windows)
    x = (F.unix_seconds("window_start") / F.lit(period_seconds)).cast("double")
    fit = last.withColumn("__x", x).groupBy("cluster_id").agg(
        F.max("window_start").alias("last_window"),
        F.max("__x").alias("__last_x"),
        F.count(F.lit(1)).alias("fitted_windows"),
        F.regr_slope("avg_value", "__x").alias("slope"),
        F.regr_intercept("avg_value", "__x").alias("intercept"),
        F.avg("avg_value").alias("__mean"))
    newest = rows.agg(F.max("window_start")).first()[0]
    fit = fit.where(F.unix_seconds("last_window") >= F.unix_seconds(F.lit(newest)) - running_seconds)
    steps = fit.withColumn("steps_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    raw = F.when(F.col("slope").isNull(), F.col("__mean")).otherwise(
        F.col("intercept") + F.col("slope") * (F.col("__last_x") + F.col("steps_ahead")))
    value = F.least(F.greatest(raw, F.lit(0.0)), F.lit(100.0))
    alert = F.when(value < low, F.lit("LOW")).when(value > high, F.lit("HIGH"))
    return steps.select(
        "cluster_id",
        (F.col("last_window") + F.make_dt_interval(
            secs=F.col("steps_ahead") * F.lit(period_seconds))).alias("window_start"),
        F.col("steps_ahead").cast("int").alias("steps_ahead"),
        value.alias("forecast_value"), alert.alias("expected_alert"), "fitted_windows")
