"""Curated dataset layout, overwrite scopes, partition pruning and plan shape."""

from __future__ import annotations

import datetime as dt
import os

from lakecurate.functions.codes import CodeTable
from lakecurate.operators.feed import curate_readings
from lakecurate.plans import meters
from lakecurate.plans.common import channel_codes, meter_feed, quality_codes


def _data_files(folder):
    return [n for n in os.listdir(folder) if n.endswith(".parquet")]


def _day_folders(path):
    return sorted(d for d in os.listdir(path) if d.startswith("reading_date="))


def test_curation_plan_is_native_and_pushes_filters(spark, small):
    plan = meters.curated_rows(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(record_type), EqualTo(record_type,D), In(reading_type" in plan


def test_code_table_above_inline_limit_uses_join(spark, small):
    codes = CodeTable.from_frame(spark.read.parquet(f"{small}/channel_codes.parquet"),
                                 max_inline=3)
    assert not codes.inline
    feed = meter_feed(spark, small)
    joined = curate_readings(feed, codes, quality_codes(spark, small))
    assert joined.count() == meters.curated_rows(spark, small).count()
