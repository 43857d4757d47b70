"""Consecutive events per key, computed without gathering a key's whole history in one task.

Gap, run and interpolation reports need, for each event, the previous event of the same key. A
plain ``lag`` over ``Window.partitionBy(key)`` sends every event of a key to one task, so one very
busy key (a third of the data, say) becomes a straggler. Here events are windowed per key *and*
time bucket instead; only the first event of a bucket needs the last event of an earlier bucket,
which comes from a small per-(key, bucket) summary with one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default time bucket: one day. A key's events are spread over at most (span / bucket) tasks.
DEFAULT_BUCKET_SECONDS = 86_400


def _bucket(time_col: str, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(time_col).cast("timestamp")) / F.lit(bucket_seconds * 1_000_000))


def with_previous(events: DataFrame, keys: list[str], time_col: str,
                  payload: list[str] | None = None,
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                  prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<time_col>`` (and ``prev_<p>`` for each payload column): the values of the
    key's previous event in time order, NULL for its first event.

    ``events`` must hold at most one row per (keys, time); deduplicate first if needed. Key
    columns are compared NULL-safely.
    """
    payload = payload or []
    carried = [time_col, *payload]
    b = "__bucket"
    event = F.struct(*[F.col(c) for c in carried])
    # Dealt out once; both the events and the summary of their buckets read the same shuffle.
    staged = events.withColumn(b, _bucket(time_col, bucket_seconds)).repartition(*keys, b)

    last_of_bucket = staged.groupBy(*keys, b).agg(F.max(event).alias("__last"))
    per_key = Window.partitionBy(*keys).orderBy(F.col(b))
    boundary = last_of_bucket.select(
        *[F.col(k).alias(f"__k_{k}") for k in keys], F.col(b).alias("__kb"),
        F.lag("__last").over(per_key).alias("__before"))

    within = Window.partitionBy(*keys, b).orderBy(F.col(time_col))
    paired = staged.withColumn("__in", F.lag(event).over(within))
    cond = [F.col(k).eqNullSafe(F.col(f"__k_{k}")) for k in keys] + [F.col(b) == F.col("__kb")]
    previous = F.coalesce("__in", "__before")
    return paired.join(boundary, on=cond, how="left").withColumn("__previous", previous).select(
        *events.columns, *[F.col(f"__previous.{c}").alias(f"{prefix}{c}") for c in carried])


def gaps_longer_than(events: DataFrame, keys: list[str], time_col: str, max_idle_seconds: float,
                     start_name: str, end_name: str, seconds_name: str,
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Spans between consecutive distinct event times of a key longer than ``max_idle_seconds``.

    Exactly ``max_idle_seconds`` is not a gap. Returns keys, start, end and the length in seconds
    (fractions kept).
    """
    times = events.select(*keys, F.col(time_col).cast("timestamp").alias(time_col)).distinct()
    paired = with_previous(times, keys, time_col, bucket_seconds=bucket_seconds)
    seconds = (F.unix_micros(F.col(time_col)) - F.unix_micros(F.col(f"prev_{time_col}"))) / 1e6
    return (paired.where(F.col(f"prev_{time_col}").isNotNull())
            .select(*keys, F.col(f"prev_{time_col}").alias(start_name),
                    F.col(time_col).alias(end_name), seconds.alias(seconds_name))
            .where(F.col(seconds_name) > F.lit(float(max_idle_seconds))))
