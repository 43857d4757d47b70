"""Meter feed curation: from raw export lines to typed, labelled readings.

The curation is one projection over the scan: keep detail lines, keep the wanted channels, and
derive the typed and decoded columns. With inlined code tables the channel filter is rewritten
onto the raw ``reading_type`` column, so it is pushed into the scan together with the record
filter, and everything runs in one generated-code stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecurate.functions.codes import UNKNOWN_QUALITY, CodeTable, decode
from lakecurate.functions.parsing import (parse_double, parse_reading_date,
                                          parse_reading_timestamp, parse_whole_number,
                                          reading_date_key)
from lakecurate.schemas import CURATED_COLUMNS, FEED_COLUMNS

DETAIL_RECORD = "D"
HEADER_RECORD = "H"
TRAILER_RECORD = "T"

# Channel labels of delivered and received active energy, the channels curation keeps by default.
ENERGY_LABELS = ["KWH_REC", "KWH_DEL"]
DELIVERED = "KWH_DEL"
RECEIVED = "KWH_REC"

# Identity of one stored feed line; rows equal in these columns are copies of one line.
LINE_KEY = ["feed_file", "line_no"]


def resolve_run_date(run_date: dt.date | None) -> dt.date:
    """The load date: the given one, or today's date taken once on the driver for the run."""
    return run_date if run_date is not None else dt.date.today()


def distinct_lines(feed: DataFrame) -> DataFrame:
    """One row per stored line (feed_file, line_no); a file loaded twice counts once."""
    # Few lines have copies. Looking for them before the shuffle, too, would sort every line twice.
    return feed.repartition(*LINE_KEY).dropDuplicates(LINE_KEY)


def filter_detail_records(feed: DataFrame) -> DataFrame:
    """Keep detail lines: record_type exactly 'D' (case and spaces matter, NULL dropped)."""
    return feed.where(F.col("record_type") == F.lit(DETAIL_RECORD))


def decode_reading_type(df: DataFrame, channels: CodeTable) -> DataFrame:
    """Add reading_type_desc: the channel label, or the raw value when it is not a listed code."""
    return decode(df, "reading_type", "reading_type_desc", channels)


def decode_reading_quality(df: DataFrame, qualities: CodeTable) -> DataFrame:
    """Add reading_quality_desc: the quality label, or 'Unknown' (also for NULL)."""
    return decode(df, "reading_quality", "reading_quality_desc", qualities,
                  default=F.lit(UNKNOWN_QUALITY))


def filter_energy_channels(df: DataFrame, channels: CodeTable,
                           labels: list[str] | None = None) -> DataFrame:
    """Keep rows whose decoded channel label is one of ``labels`` (default: the energy channels)
    and add reading_type_desc.

    With an inlined code table the test becomes ``reading_type IN (...)`` on the raw value, which
    the scan can evaluate (and skip row groups with); the decoded label is then added.
    """
    labels = ENERGY_LABELS if labels is None else labels
    if channels.inline:
        raw = channels.raw_values_decoding_to(labels)
        return decode_reading_type(df.where(F.col("reading_type").isin(raw)), channels)
    return decode_reading_type(df, channels).where(F.col("reading_type_desc").isin(labels))


def derive_columns(df: DataFrame, channels: CodeTable, qualities: CodeTable,
                   run_date: dt.date | None = None) -> DataFrame:
    """Type reading_value and append the six curated columns, keeping every other column.

    reading_date is the unvalidated day key, insert_date the load date, reading_timestamp and
    reading_datestamp the parsed time and day, and the two descriptions the decoded codes.
    """
    run_date = resolve_run_date(run_date)
    day_key = reading_date_key("reading_time")
    out = df.withColumns({
        "reading_value": parse_double("reading_value"),
        "reading_date": day_key,
        "insert_date": F.lit(run_date),
        "reading_timestamp": parse_reading_timestamp("reading_time"),
        "reading_datestamp": parse_reading_date(day_key),
    })
    if "reading_type_desc" not in out.columns:
        out = decode_reading_type(out, channels)
    return decode_reading_quality(out, qualities)


def curate_readings(feed: DataFrame, channels: CodeTable, qualities: CodeTable,
                    run_date: dt.date | None = None, labels: list[str] | None = None,
                    keep: list[str] | None = None) -> DataFrame:
    """Detail lines of the wanted channels with the 19 curated columns (plus ``keep`` columns).

    Rows are neither deduplicated nor validated: a line stored twice is curated twice.
    """
    kept = filter_energy_channels(filter_detail_records(feed), channels, labels)
    derived = derive_columns(kept, channels, qualities, run_date)
    return derived.select(*CURATED_COLUMNS, *(keep or []))


# Column order of wide channel tables: the channel labels in the order of the meter export's code
# list (received and delivered energy, reactive and apparent energy, voltages, currents).
CHANNEL_LABEL_ORDER = [
    "KWH_REC", "KWH_DEL", "KVARH", "KVAH", "VRMS_phaseA", "VRMS_phaseB", "VRMS_phaseC",
    "IRMS_PhaseA", "IRMS_PhaseB", "IRMS_PhaseC",
]


def all_channel_labels(channels: CodeTable) -> list[str]:
    """Every distinct label of the channel code table: known labels in their standard order,
    then any others in text order, so wide tables have a stable column order."""
    labels = set(channels.labels())
    known = [lab for lab in CHANNEL_LABEL_ORDER if lab in labels]
    return known + sorted(labels - set(known))


def feed_lines(df: DataFrame) -> DataFrame:
    """The 13 export columns of a feed table."""
    return df.select(*FEED_COLUMNS)


def preview_rows(feed: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` lines in (feed_file, line_no) order; a top-k, not a full sort."""
    return feed.orderBy(*[F.col(c).asc() for c in LINE_KEY]).limit(n)


def validate_feed_trailers(feed: DataFrame) -> DataFrame:
    """Per landed file: counted non-header, non-trailer lines against the trailer's count.

    Lines are first reduced to one row per (feed_file, line_no), then counted per file. Both
    steps aggregate map-side before shuffling, so one very large file does not land whole in one
    task.
    """
    lines = feed.groupBy(*LINE_KEY).agg(
        F.first("record_type", ignorenulls=False).alias("record_type"),
        F.first("meter_id", ignorenulls=False).alias("meter_id"),
        F.max("landed_at").alias("landed_at"),
    )
    record = F.col("record_type")
    is_trailer = record == F.lit(TRAILER_RECORD)
    per_file = lines.groupBy("feed_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count_if(record.isNull() | ~record.isin(HEADER_RECORD, TRAILER_RECORD))
        .alias("detail_lines"),
        F.max(F.when(is_trailer, parse_whole_number("meter_id"))).alias("declared_count"),
        F.max(is_trailer).alias("has_trailer"),
    )
    status = (F.when(~F.coalesce(F.col("has_trailer"), F.lit(False)), F.lit("missing_trailer"))
              .when(F.col("declared_count") == F.col("detail_lines"), F.lit("ok"))
              .otherwise(F.lit("count_mismatch")))
    return per_file.select("feed_file", "landed_at", "detail_lines", "declared_count",
                           status.alias("status"))


def channel_code_profile(feed: DataFrame, channels: CodeTable) -> DataFrame:
    """Per raw channel code on distinct detail lines: lines, decoded label, kept flag, meters."""
    lines = filter_detail_records(distinct_lines(feed))
    per_code = lines.groupBy("reading_type").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("meter_id").alias("meters"),
    )
    decoded = decode_reading_type(per_code, channels)
    kept = F.coalesce(F.col("reading_type_desc").isin(ENERGY_LABELS), F.lit(False))
    return decoded.select("reading_type", "reading_type_desc", "lines", kept.alias("kept"),
                          "meters")


def quarantine_reasons(curated_lines: DataFrame) -> DataFrame:
    """Add ``reason`` to curated lines whose time or value cannot be read (NULL otherwise)."""
    value = F.col("reading_value")
    reason = (F.when(F.col("reading_timestamp").isNull(), F.lit("bad_time"))
              .when(value.isNull() | F.isnan(value), F.lit("bad_value")))
    return curated_lines.withColumn("reason", reason)
