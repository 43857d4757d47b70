"""Queries without an exact SQL statement, checked against brute force or exact counterparts."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from lakecurate.operators.graph import meter_groups
from lakecurate.operators.sequences import with_previous
from lakecurate.plans import meters
from tests.sql_compare import duck


def _union_find(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for meter, hub in links:
        find(meter)
        if hub is not None:
            a, b = find(meter), find(("hub", hub))
            if a != b:
                parent[a] = b
    groups = {}
    for m in [k for k in parent if not isinstance(k, tuple)]:
        groups.setdefault(find(m), []).append(m)
    return {m: (min(ms), len(ms)) for ms in groups.values() for m in ms}


def test_meter_groups_match_union_find_on_made_up_rows(spark):
    # Made-up feed lines: a chain M1-SP1-M2-acct 7-M3, a meter exchange on SP9, padded and
    # zero-led account numbers, NULL links, and a non-detail line that must not link anything.
    rows = [
        ("D", "M1", "SP1", "0007"), ("D", "M2", "SP1", None), ("D", "M2", None, "7 "),
        ("D", "M3", None, "007"), ("D", "M9", "SP9", None), ("D", "M8", "SP9", None),
        ("D", "M5", None, None), ("H", "M6", "SP1", None), ("D", None, "SP1", "0007"),
        ("D", "M4", "SP4", "000"), ("D", "M4", "SP4", "000"),
    ]
    feed = spark.createDataFrame(rows, "record_type string, meter_id string, "
                                       "service_point_id string, account_number string")
    got = {r["meter_id"]: (r["group_id"], r["group_size"]) for r in meter_groups(feed).collect()}
    assert got == {"M1": ("M1", 3), "M2": ("M1", 3), "M3": ("M1", 3), "M8": ("M8", 2),
                   "M9": ("M8", 2), "M5": ("M5", 1), "M4": ("M4", 1)}


def test_meter_groups_match_union_find_on_feed(spark, small):
    got = {r["meter_id"]: (r["group_id"], r["group_size"])
           for r in meters.service_point_meter_groups(spark, small).collect()}
    con = duck(small)
    lines = con.execute("""
        SELECT meter_id, 'S|' || service_point_id FROM meter_feed
        WHERE record_type = 'D' AND meter_id IS NOT NULL
        UNION ALL
        SELECT meter_id, 'A|' || CASE WHEN regexp_matches(trim(account_number), '^0+$') THEN '0'
                                      ELSE ltrim(trim(account_number), '0') END
        FROM meter_feed WHERE record_type = 'D' AND meter_id IS NOT NULL
    """).fetchall()
    want = _union_find([(m, h) for m, h in lines])
    assert got == want


def test_previous_event_matches_plain_lag_with_a_hot_key(spark):
    rnd = random.Random(3)
    base = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("hot", base + dt.timedelta(seconds=rnd.randrange(0, 40 * 86400))) for _ in range(3000)]
    rows += [(f"k{i % 7}", base + dt.timedelta(seconds=rnd.randrange(0, 9 * 86400)))
             for i in range(500)]
    rows += [(None, base + dt.timedelta(seconds=s)) for s in (5, 90000, 200000)]
    df = spark.createDataFrame(rows, "key string, t timestamp").distinct()
    got = with_previous(df, ["key"], "t", bucket_seconds=3600)
    want = df.withColumn("prev_t", F.lag("t").over(Window.partitionBy("key").orderBy("t")))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _within(estimate, exact, rel):
    return estimate == exact if exact == 0 else abs(estimate - exact) <= rel * exact


def _rank_close(values, estimate, exact_q, tolerance=0.01):
    """The estimate's rank lies within tolerance * n of the exact percentile's rank."""
    values = sorted(values)
    n = len(values)
    lo = sum(v < estimate for v in values)
    hi = sum(v <= estimate for v in values)
    target = exact_q * n
    return lo - tolerance * n <= target <= hi + tolerance * n


def test_load_clusters_cover_every_profiled_meter(spark, small):
    clustered = meters.meter_load_clusters(spark, small, k=3)
    profiled = meters.hourly_load_profile(spark, small).select("meter_id").distinct()
    assert clustered.count() == profiled.count()
    assert clustered.where("load_cluster < 0 OR load_cluster >= 3 OR peak_hour NOT BETWEEN 0 AND 23") \
        .count() == 0
