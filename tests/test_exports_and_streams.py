"""Plain-text exports, merges, compaction, versions and streams that start without usable rows."""

from __future__ import annotations

import datetime as dt
import math
import os
import threading

import pytest

from lakecurate.functions.codes import CodeTable, decode
from lakecurate.plans import meters
from lakecurate.plans.common import meter_feed
from lakecurate.schemas import FEED_COLUMNS
from lakecurate.session import MAX_SHUFFLE_BYTES, MAX_SPLIT_BYTES

DELIVERED_CODE = "0.0.2.4.1.1.12.0.0.0.0.0.0.0.0.3.72.0"


@pytest.mark.parametrize("most", [1, 5000])
def test_a_code_listed_twice_has_one_label(spark, most):
    table = spark.createDataFrame([("a", "y"), ("a", "x"), ("b", "z")], "code string, label string")
    codes = CodeTable.from_frame(table, max_inline=most)
    assert codes.inline == (most > 1)
    found = decode(spark.createDataFrame([("a",), ("c",)], "raw string"), "raw", "named", codes)
    assert sorted(r["named"] for r in found.collect()) == ["c", "x"]


def _land_a_file_per_sample(spark, workdir):
    """Twelve sample files: a cluster that works at minutes 0, 1 and 50 with little free memory, and
    one memory sample that arrives an hour late."""
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("c", metric, at + dt.timedelta(minutes=m), value, at + dt.timedelta(minutes=m + delay))
            for m, metric, value, delay in [
                *[(m, "AppsRunning", 1.0, 1) for m in (0, 1, 50)],
                *[(m, "YARNMemoryAvailablePercentage", 10.0, 1) for m in range(4)],
                (4, "YARNMemoryAvailablePercentage", 90.0, 60),
                *[(m, "AppsPending", 0.0, 1) for m in (100, 120, 140, 160)]]]
    samples = spark.createDataFrame(rows, "cluster_id string, metric_name string, sampled_at timestamp, "
                                          "value double, received_at timestamp")
    samples.coalesce(1).write.option("maxRecordsPerFile", 1).parquet(f"{workdir}/samples")
    return f"{workdir}/samples", samples.schema


def _batches_with_rows(query) -> int:
    query.awaitTermination()
    return len({p["batchId"] for p in query.recentProgress if p["numInputRows"] > 0})


def _land_a_file_per_line(spark, workdir, text):
    """Six landed exports with one reading each, of two days."""
    landing = f"{workdir}/landing"
    line = ["D", "M1", "S1", DELIVERED_CODE, "3.0.0", "", "1.5", "o", "a", "1", "N", "7", "note"]
    rows = [tuple([*line[:5], f"2025010{1 + i % 2}0{i}1500", *line[6:], f"f{i}", 2,
                   dt.datetime(2025, 1, 3, i, tzinfo=dt.timezone.utc)]) for i in range(6)]
    if text:
        os.makedirs(landing)
        for row in rows:
            with open(f"{landing}/{row[13]}.dat", "w", encoding="utf-8") as file:
                file.write("\n".join(["|".join(FEED_COLUMNS), "|".join(row[:13])]))
        return landing, None
    feed = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in FEED_COLUMNS)
                                 + ", feed_file string, line_no long, landed_at timestamp")
    feed.coalesce(1).write.option("maxRecordsPerFile", 1).parquet(landing)
    return landing, feed.schema


def test_feed_scans_are_cut_into_small_splits(spark, small):
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    try:
        for given, wanted in (("128m", str(MAX_SPLIT_BYTES)), ("1m", "1m")):
            spark.conf.set(setting, given)
            meter_feed(spark, small)
            assert spark.conf.get(setting) == wanted
    finally:
        spark.conf.set(setting, before)


def test_quarantine_reads_the_feed_once(spark, small, monkeypatch):
    inputs, store = [], meters.materialize
    monkeypatch.setattr(meters, "materialize",
                        lambda df, label: inputs.extend(df.inputFiles()) or store(df, label))
    assert meters.quarantine_meter_readings(spark, small).count() > 0
    assert sum("meter_feed" in name for name in inputs) == 1


def test_small_feed_files_share_a_task(spark, small, workdir):
    meter_feed(spark, small).repartition(40).write.parquet(f"{workdir}/meter_feed.parquet")
    wanted = {"spark.sql.files.maxPartitionBytes": "128m", "spark.sql.files.openCostInBytes": "4m"}
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        tasks = meter_feed(spark, workdir).rdd.getNumPartitions()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert tasks < 20


def test_shuffled_feed_lines_are_read_in_small_parts(spark, small):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    try:
        for given, wanted in (("64m", str(MAX_SHUFFLE_BYTES)), ("1m", "1m")):
            spark.conf.set(size, given)
            meter_feed(spark, small)
            assert spark.conf.get(size) == wanted
    finally:
        spark.conf.set(size, before)
