"""Parsers and decoders on small hand-built rows, including malformed ones."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from lakecurate.functions.codes import CodeTable
from lakecurate.functions.parsing import (account_key, country_key, parse_double,
                                          parse_payment_time, parse_reading_date,
                                          parse_reading_timestamp, reading_date_key)
from lakecurate.operators.feed import decode_reading_quality, decode_reading_type


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_reading_timestamp(spark):
    got = _one(spark, ["20250102141500", "20250102141500EST", "20250230001500", "20250101240000",
                       "202501011830", "2025-01-02T10:15:00", None, "202501021415001"],
               parse_reading_timestamp)
    assert got == [dt.datetime(2025, 1, 2, 14, 15), dt.datetime(2025, 1, 2, 14, 15), None, None,
                   None, None, None, None]


def test_reading_date_and_key(spark):
    assert _one(spark, ["202501011830", "20250230001500", "2025-01-02T10:15:00", None, "2025"],
                reading_date_key) == ["20250101", "20250230", "2025-01-", None, "2025"]
    got = _one(spark, ["20250101", "20250230", "2025-01-", None], parse_reading_date)
    assert got == [dt.date(2025, 1, 1), None, None, None]


def test_double_parsing(spark):
    got = _one(spark, ["1e3", " 0.5 ", "-0.5", "NaN", "ERR", "#N/A", "1,204", "-", "0x1F", None,
                       "1.5d", "Infinity", "+.5"], parse_double)
    assert got[:3] == [1000.0, 0.5, -0.5]
    assert math.isnan(got[3])
    assert got[4:] == [None, None, None, None, None, None, None, None, 0.5]


def test_payment_time_and_keys(spark):
    got = _one(spark, ["2025-01-28 08:01:44", "2025-01-28T08:01:44", "2025-01-28", "2025-02-30 00:00:00"],
               parse_payment_time)
    assert got == [dt.datetime(2025, 1, 28, 8, 1, 44), None, None, None]
    assert _one(spark, ["0990000017", "990000017 ", "0000", "  ", None], account_key) == \
        ["990000017", "990000017", "0", "", None]
    assert _one(spark, [" us ", "Österreich", None], country_key) == ["US", "ÖSTERREICH", None]


def test_decoders_inline_and_joined(spark):
    codes = spark.createDataFrame([("c1", "KWH_DEL"), ("c2", "VRMS_phaseB"), ("c3", "VRMS_phaseB")],
                                  "code string, label string")
    rows = spark.createDataFrame([("c1", "3.8.0"), ("c3", "3.0.0"), ("KWH_REC", "x"),
                                  (" c1", None), (None, "3.0.0")],
                                 "reading_type string, reading_quality string")
    quality = spark.createDataFrame([("3.8.0", "Estimate"), ("3.0.0", "Actual")],
                                    "code string, label string")
    for max_inline in (100, 1):
        channels = CodeTable.from_frame(codes, max_inline=max_inline)
        qualities = CodeTable.from_frame(quality, max_inline=max_inline)
        out = decode_reading_quality(decode_reading_type(rows, channels), qualities)
        got = sorted(out.collect(), key=lambda r: str(r["reading_type"]))
        assert [(r["reading_type_desc"], r["reading_quality_desc"]) for r in got] == [
            (" c1", "Unknown"), ("KWH_REC", "Unknown"), (None, "Actual"), ("KWH_DEL", "Estimate"),
            ("VRMS_phaseB", "Actual")]


def test_energy_channel_rewrite_keeps_pass_through_labels(spark):
    codes = spark.createDataFrame([("c1", "KWH_DEL"), ("c2", "KWH_REC"), ("c3", "KVARH")],
                                  "code string, label string")
    table = CodeTable.from_frame(codes)
    assert set(table.raw_values_decoding_to(["KWH_REC", "KWH_DEL"])) == {"c1", "c2", "KWH_REC",
                                                                         "KWH_DEL"}
